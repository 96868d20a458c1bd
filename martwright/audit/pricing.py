"""Validate order line totals, discounts and margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from martwright.functions.money import discount_at, is_ratio_in_unit_interval
from martwright.models.intermediate import legacy_margin

# Point-of-sale discount tiers, in percent.
DISCOUNT_STEPS = (0, 5, 10, 15, 20)


def reprice_lines(raw_items: DataFrame) -> DataFrame:
    """Infer the discount tier of each raw order line and flag missing or inconsistent amounts."""
    gross = col("unit_price") * col("quantity")
    tier = coalesce(
        *(
            when(discount_at(gross, pct) == col("discount_amount"), pct)
            for pct in DISCOUNT_STEPS
        )
    )
    expected_total = gross - col("discount_amount")
    validation_status = (
        when(expected_total.isNull() | col("line_total").isNull(), "INCOMPLETE")
        .when(col("line_total") != expected_total, "WRONG_TOTAL")
        .when(col("discount_pct").isNull(), "ODD_DISCOUNT")
        .otherwise("OK")
    )
    return raw_items.withColumn("discount_pct", tier).select(
        "order_item_id",
        col("_batch_id").alias("batch_id"),
        gross.cast("decimal(24,2)").alias("gross_amount"),
        "discount_pct",
        expected_total.alias("expected_total"),
        validation_status.alias("verdict"),
    )


def compare_margin_formulas(enriched_lines: DataFrame) -> DataFrame:
    """Return the correct and legacy margin ratios for reconciliation with older reports."""
    total = col("line_total")
    cost = col("unit_cost") * col("quantity")
    return enriched_lines.select(
        "order_item_id",
        col("gross_margin_pct").alias("true_ratio"),
        legacy_margin().alias("as_written"),
        is_ratio_in_unit_interval(total - cost, total).alias("true_in_range"),
        is_ratio_in_unit_interval(total * total - cost, total).alias(
            "as_written_in_range"
        ),
    )
