"""Preflight checks on pending files, to tell the sender exactly what to fix before loading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    sort_array,
    transform,
    when,
)

from martwright.functions.csv import split_fields
from martwright.ingest.audit_trail import FileOutcome
from martwright.ingest.deliveries import ReceivedFiles
from martwright.ingest.inbox import Inbox
from martwright.ingest.loader import judge_feed
from martwright.operators.joins import lookup
from martwright.runtime.frames import create_local_df, union_all
from martwright.runtime.session import run_concurrently
from martwright.sources.csv_reader import FILE_NOT_FOUND_ERROR
from martwright.sources.feeds import FEEDS, Feed


def check_headers(inbox: Inbox) -> DataFrame:
    """Validate each file's header against its feed schema and count the file's data lines."""
    feeds_df = create_local_df(
        inbox.files.sparkSession,
        [(feed.file_name, list(feed.columns), feed.required) for feed in FEEDS],
        "source_file string, known array<string>, required array<string>",
    )
    line_counts_df = inbox.lines.groupBy("file_id").agg(count("*").alias("line_count"))
    files_df = lookup(
        lookup(inbox.headers(), feeds_df, "source_file"), line_counts_df, "file_id"
    )

    def sort_or_empty(names: Column) -> Column:
        is_comparable = col("known").isNotNull() & col("names").isNotNull()
        return when(is_comparable, sort_array(names)).otherwise(
            array().cast("array<string>")
        )

    lower_names = transform("names", lambda name: lower(name))
    schema_diff = {
        "missing_required": sort_or_empty(array_except("required", "names")),
        "missing_optional": sort_or_empty(
            array_except(array_except("known", "required"), lower_names)
        ),
        "unknown_columns": sort_or_empty(
            F.filter("names", lambda name: ~array_contains("known", lower(name)))
        ),
    }
    status = (
        when(col("known").isNull(), "NO_CONTRACT")
        .when(col("names").isNull(), "EMPTY")
        .when(size("missing_required") > 0, "MISSING_REQUIRED")
        .when(size("unknown_columns") > 0, "UNKNOWN_COLUMN")
        .otherwise("OK")
    )
    return (
        files_df.withColumn("names", split_fields(col("header")))
        .withColumns(schema_diff)
        .select(
            "batch_id",
            "source_file",
            status.alias("verdict"),
            *schema_diff,
            "line_count",
        )
        .fillna({"line_count": 0})
    )


def dry_run(received: ReceivedFiles) -> DataFrame:
    """Return the expected load outcome of each existing file, including unreadable and empty files."""

    def to_summary_row(outcome: FileOutcome) -> tuple:
        n_read = outcome.rows_read
        n_rejected = outcome.rows_rejected
        message = outcome.error_message or (
            f"{n_rejected} of {n_read} records rejected" if n_rejected else None
        )
        return (
            outcome.batch_id,
            outcome.source_file,
            n_read,
            n_read - n_rejected,
            n_rejected,
            outcome.status,
            message,
        )

    results = run_concurrently(
        received.spark, [partial(judge_feed, received, feed) for feed in FEEDS]
    )
    rows = [
        to_summary_row(outcome)
        for result in results
        for outcome in result.outcomes.values()
        if outcome.error_message != FILE_NOT_FOUND_ERROR
    ]
    count_fields = "rows_read bigint, rows_valid bigint, rows_rejected bigint"
    schema = f"batch_id string, source_file string, {count_fields}, status string, message string"
    return create_local_df(received.spark, rows, schema)


def find_type_errors(received: ReceivedFiles) -> DataFrame:
    """List values in otherwise valid records that violate their raw column type. Any one fails its file."""

    def find_feed_errors(feed: Feed) -> DataFrame:
        type_checks = [
            when(
                col_type.refuses(col(name)),
                array(lit(name), lit(col_type.problem), name),
            )
            for name, col_type in feed.columns.items()
        ]
        error = col("error")
        error_cols = [
            error[index].alias(name)
            for index, name in enumerate(["column_name", "problem", "bad_value"])
        ]
        checked_df = received.validated(feed).valid.withColumn(
            "error", explode(array(*type_checks))
        )
        return checked_df.filter(error.isNotNull()).select(
            "batch_id", "source_file", "record_no", *error_cols
        )

    return union_all(
        run_concurrently(
            received.spark, [partial(find_feed_errors, feed) for feed in FEEDS]
        )
    )
