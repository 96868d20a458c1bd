"""Run data quality checks on the models derived from the raw tables in `data_dir`.

Reports show which checks fail, and the `check_` queries return the violations. Neither raises on a failed
check; a job that must stop should call `QualityReport.raise_if_failed` or `Check.enforce`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from martwright.models.catalog import PublishedModels, open_models
from martwright.operators import checks
from martwright.plans import build
from martwright.plans.fact_loads import load_sales
from martwright.quality import reconciliation, suite
from martwright.quality.gate import run_checks
from martwright.runtime.frames import union_all
from martwright.sources.warehouse import Warehouse, open_quarantine, open_raw


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and run all 52 checks against the published models."""
    warehouse = Warehouse.scratch(spark, data_dir)
    models = build.build_star_schema(warehouse, intermediates=False)
    return run_checks(suite.ALL_CHECKS, models, warehouse.check_results).results


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 24 staging checks, which do not require a build."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return run_checks(
        suite.STAGING_CHECKS, PublishedModels(warehouse), warehouse.check_results
    ).results


def mart_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimensions and the sales fact, and run the 25 mart checks on them."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build.build_dimensions(warehouse)
    models = PublishedModels(warehouse)
    load_sales(warehouse.fct_sales, models)
    return run_checks(suite.MART_CHECKS, models, warehouse.check_results).results


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs in the staging models."""
    return _staging_violations(spark, data_dir, checks.Unique)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty tiers, store types and order statuses that are not accepted values."""
    return _staging_violations(spark, data_dir, checks.AcceptedValues)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in staged orders, order items and inventory snapshots."""
    return _staging_violations(spark, data_dir, checks.Relationships)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales rows with a null key, including null dimension keys, which relationship checks ignore."""
    keys = [
        "sales_key",
        "order_item_id",
        "date_key",
        "customer_key",
        "product_key",
        "store_key",
    ]
    failing = checks.list_failing_rows(
        [checks.NotNull("fct_sales", key) for key in keys], open_models(spark, data_dir)
    )
    return failing["fct_sales"].select(
        "order_item_id", "column_name", "order_id", "date_key"
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices, quantities, totals and margin ratios that are outside their declared ranges."""
    models = open_models(spark, data_dir)
    range_checks = [
        check
        for check in suite.ALL_CHECKS
        if isinstance(check, checks.AcceptedRange | checks.Between)
    ]
    # The enriched order items have the same rows and measures as the fact, but avoid its key lookups.
    tables = {"fct_sales": models.int_order_items_enriched}
    tables |= {
        check.model: models[check.model]
        for check in range_checks
        if check.model not in tables
    }

    def format_failures(model: str, df: DataFrame) -> DataFrame:
        row_id = col("product_id" if model == "stg_products" else "order_item_id")
        columns = [check.column for check in range_checks if check.model == model]
        value = coalesce(
            *(
                when(col("column_name") == name, col(name).cast("double"))
                for name in columns
            )
        )
        return df.select(
            "model", "column_name", row_id.alias("row_id"), value.alias("bad_value")
        )

    return union_all(
        format_failures(model, df)
        for model, df in checks.list_failing_rows(range_checks, tables).items()
    )


def check_one_current_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who do not have exactly one current row in the dimension."""
    return reconciliation.current_version_counts(
        open_models(spark, data_dir).dim_customer
    )


def reconcile_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with both counts if the sales fact and the raw order items have different row counts."""
    return suite.ROW_COUNTS_MATCH.violations(_raw_and_fact_lines(spark, data_dir))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with both totals if sales fact and raw order item revenue differ by more than a cent."""
    return suite.REVENUE_MATCHES.violations(_raw_and_fact_lines(spark, data_dir))


def reconciliation_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down raw line counts and revenue by batch and load outcome to diagnose a failed reconciliation."""
    raw = open_raw(spark, data_dir)
    return reconciliation.reconcile_raw_to_fact(
        raw.order_items, raw.orders, open_quarantine(spark, data_dir)
    )


def _staging_violations(
    spark: SparkSession, data_dir: str, kind: type[checks.Check]
) -> DataFrame:
    matching_checks = [
        check for check in suite.STAGING_CHECKS if isinstance(check, kind)
    ]
    return checks.list_violations(matching_checks, open_models(spark, data_dir))


def _raw_and_fact_lines(spark: SparkSession, data_dir: str) -> checks.TableProvider:
    """Return the tables to reconcile. Use order lines if no fact is stored, since key lookups preserve row counts."""
    models = open_models(spark, data_dir)
    if isinstance(models, PublishedModels):
        return models
    return {"raw_order_items": models.raw.order_items, "fct_sales": models.order_lines}
