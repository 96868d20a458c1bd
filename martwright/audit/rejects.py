"""Audit why records were quarantined and which still need to be redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    split,
    transform,
    trim,
    when,
)

from martwright.functions.dates import month_start
from martwright.functions.text import is_blank, json_field
from martwright.operators.joins import lookup
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize
from martwright.sources.feeds import FEEDS
from martwright.sources.raw import RawTables


def summarise_reject_reasons(quarantine: DataFrame) -> DataFrame:
    """Count rejection reasons by file name and month. A record with several reasons counts once for each."""
    group_keys = ["source_file", "month_start"]
    # Error messages have low cardinality, so aggregate before splitting them into reasons.
    errors_df = quarantine.groupBy(
        "source_file",
        month_start("rejected_at").alias("month_start"),
        "validation_error",
    ).agg(count("*").alias("records"))
    reasons = transform(split("validation_error", ";"), lambda reason: trim(reason))
    reason_counts_df = (
        errors_df.withColumn("reasons", array_distinct(array_remove(reasons, "")))
        .withColumn("reason", explode("reasons"))
        .groupBy(*group_keys, "reason")
        .agg(
            F.sum("records").alias("records"),
            F.sum(when(size("reasons") == 1, col("records")).otherwise(0)).alias(
                "sole_reason_records"
            ),
        )
    )
    totals_df = errors_df.groupBy(*group_keys).agg(F.sum("records").alias("total"))
    joined_df = lookup(reason_counts_df, totals_df, group_keys, "inner")
    return joined_df.withColumn("share", col("records") / col("total")).drop("total")


def check_recovery_status(quarantine: DataFrame, raw: RawTables) -> DataFrame:
    """Report whether and when each rejected record's key was loaded into a raw table. Keyless feeds are skipped."""
    keyed_feeds = [feed for feed in FEEDS if feed.key]
    key_name = coalesce(
        *(when(col("source_file") == feed.file_name, feed.key) for feed in keyed_feeds)
    )
    record_key = json_field("raw_record", key_name).alias("record_key")
    keyed_df = quarantine.filter(
        col("source_file").isin([feed.file_name for feed in keyed_feeds])
    )
    rejected_df = materialize(
        keyed_df.select(
            "rejected_id", "source_file", record_key, "batch_id", "rejected_at"
        )
    )
    loaded_df = union_all(
        raw[feed].select(
            lit(feed.file_name).alias("source_file"),
            col(feed.key).alias("record_key"),
            "_batch_id",
            "_ingested_at",
        )
        for feed in keyed_feeds
    )
    recovered_at = F.min(
        when(col("_ingested_at") > col("rejected_at"), col("_ingested_at"))
    )
    outcome = (
        when(is_blank("record_key"), "NO_KEY")
        .when(bool_or(col("_batch_id") == col("batch_id")), "SAME_BATCH")
        .when(recovered_at.isNotNull(), "LOADED_LATER")
        .when(count("_batch_id") > 0, "LOADED_EARLIER")
        .otherwise("MISSING")
    )
    # A bad file can produce a million rejects for one key, all with the same outcome, so deduplicate before joining.
    join_keys = ["source_file", "record_key", "batch_id", "rejected_at"]
    outcomes_df = (
        lookup(
            rejected_df.select(*join_keys).distinct(),
            loaded_df,
            ["source_file", "record_key"],
        )
        .groupBy(*join_keys)
        .agg(
            outcome.alias("outcome"),
            when(outcome == "LOADED_LATER", recovered_at).alias("recovered_at"),
        )
    )
    return lookup(rejected_df, outcomes_df, join_keys, "inner", nulls_match=True).drop(
        "batch_id", "rejected_at"
    )
