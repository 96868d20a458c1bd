"""The daily job: ingest directories of CSV files, build the star schema and run data quality checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from martwright.functions.money import sum_money
from martwright.ingest.deliveries import Batch
from martwright.ingest.loader import LoadResult, load_batches
from martwright.models.catalog import Models
from martwright.operators.checks import Check
from martwright.plans.build import build_star_schema
from martwright.quality.gate import QualityReport, run_checks
from martwright.quality.suite import ALL_CHECKS
from martwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyRun:
    load: LoadResult
    quality: QualityReport

    @property
    def succeeded(self) -> bool:
        return self.load.succeeded and self.quality.passed


def run_daily(
    warehouse: Warehouse,
    batches: Sequence[Batch],
    *,
    intermediates: bool = True,
    names: bool = True,
    checks: Sequence[Check] = ALL_CHECKS,
) -> DailyRun:
    """Load the batches, update history, dimensions and facts, then run the checks and store their results.

    A failed file or check does not abort the run, so inspect the result. Every step is idempotent
    for the same batches, so an interrupted run can be resumed by repeating the call.
    """
    run_id = ",".join(sorted(batch.batch_id for batch in batches)) or None
    load_result = load_batches(warehouse, batches)
    models = build_star_schema(
        warehouse, intermediates=intermediates, run_id=run_id, names=names
    )
    return DailyRun(
        load_result, run_checks(checks, models, warehouse.check_results, run_id)
    )


def summarize_facts_by_day(models: Models) -> DataFrame:
    """Aggregate the sales and inventory facts by day, as a first sanity check after a run."""
    has_null_key = (
        col("customer_key").isNull()
        | col("product_key").isNull()
        | col("store_key").isNull()
    )
    sales_df = models.fct_sales.select(
        "date_key",
        "line_total",
        "gross_margin_amount",
        has_null_key.alias("is_unkeyed"),
    )
    inventory_df = models.fct_inventory_daily.select(
        "date_key", "is_below_reorder_point", lit(True).alias("is_stock")
    )
    return (
        sales_df.unionByName(inventory_df, allowMissingColumns=True)
        .groupBy("date_key")
        .agg(
            count("is_unkeyed").alias("sales_rows"),
            sum_money("line_total").alias("revenue"),
            sum_money("gross_margin_amount").alias("gross_margin"),
            count_if("is_unkeyed").alias("unkeyed_sales_rows"),
            count("is_stock").alias("inventory_rows"),
            count_if("is_below_reorder_point").alias("below_reorder_rows"),
        )
    )
