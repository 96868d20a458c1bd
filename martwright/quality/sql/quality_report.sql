-- uses: staging_quality_report, mart_quality_report, check_one_current_version, reconcile_row_count, reconcile_revenue
SELECT * FROM staging_quality_report
UNION ALL
SELECT * FROM mart_quality_report
UNION ALL
SELECT 'dim_customer', NULL, 'one_current_version', count(*), count(*) = 0 FROM check_one_current_version WHERE failed
UNION ALL
SELECT 'fct_sales', NULL, 'reconcile_row_count', count(*), count(*) = 0 FROM reconcile_row_count
UNION ALL
SELECT 'fct_sales', NULL, 'reconcile_revenue', count(*), count(*) = 0 FROM reconcile_revenue
