"""The loader's audit tables: the quarantine for rejected records and the per-file run log."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit

from martwright.functions.csv import align_to_header
from martwright.functions.text import record_to_json
from martwright.ingest.deliveries import ReceivedFile
from martwright.operators.joins import lookup
from martwright.operators.validation import ERROR
from martwright.runtime.frames import create_local_df, union_all
from martwright.sources.feeds import FEEDS
from martwright.sources.warehouse import QUARANTINE_SCHEMA, Warehouse

SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"

RUN_LOG_SCHEMA = (
    "run_log_id bigint, batch_id string, source_file string, target_table string, status string, "
    "rows_read bigint, rows_loaded bigint, rows_rejected bigint, error_message string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz"
)
LAST_ID_PROPERTY = "last_id"


class FileOutcome(NamedTuple):
    """A file's load result, as recorded in the run log. Timestamps are per feed, not per file."""

    batch_id: str
    source_file: str
    target_table: str
    status: str
    rows_read: int
    rows_loaded: int
    rows_rejected: int
    error_message: str | None
    started_at: datetime | None = None
    finished_at: datetime | None = None


def quarantine(
    warehouse: Warehouse,
    files: Sequence[ReceivedFile],
    rejected_dfs: Sequence[DataFrame],
) -> None:
    """Write the files' rejected records to quarantine in full, overwriting any from an incomplete load.

    Each file reserves one id per record, so ids are unique without a sort or a count.
    """
    record_counts = (file.content.record_count for file in files)
    *id_offsets, last_id = accumulate(
        record_counts, initial=warehouse.quarantine.note(LAST_ID_PROPERTY, 0)
    )
    offsets_df = create_local_df(
        warehouse.spark,
        [
            (file.file_no, offset, file.delivery.feed.target_table)
            for file, offset in zip(files, id_offsets)
        ],
        "file_no int, id_before bigint, target_table string",
    )
    shared_columns = [
        "file_no",
        "batch_id",
        "source_file",
        "loaded_at",
        "record_no",
        "header",
        "fields",
        ERROR,
    ]
    records_df = lookup(
        union_all(df.select(*shared_columns) for df in rejected_dfs),
        offsets_df,
        "file_no",
        "inner",
    )
    warehouse.quarantine.replace_partitions(
        records_df.select(
            (col("id_before") + col("record_no")).alias("rejected_id"),
            "batch_id",
            "source_file",
            "target_table",
            record_to_json(
                "header", align_to_header(col("fields"), col("header"))
            ).alias("raw_record"),
            col(ERROR).alias("validation_error"),
            col("loaded_at").alias("rejected_at"),
            "record_no",
        ),
        partition_by=concat_ws("-", "batch_id", "source_file"),
        cleared=["-".join(file.delivery.identity) for file in files],
        notes={LAST_ID_PROPERTY: last_id},
    )


def log_outcomes(warehouse: Warehouse, outcomes: Sequence[FileOutcome]) -> None:
    """Append one run log row per file, which marks the file as processed."""
    last_id = warehouse.run_log.note(LAST_ID_PROPERTY, 0)
    rows = [(row_id, *outcome) for row_id, outcome in enumerate(outcomes, last_id + 1)]
    log_df = create_local_df(warehouse.spark, rows, RUN_LOG_SCHEMA).hint("rebalance")
    warehouse.run_log.append(log_df, notes={LAST_ID_PROPERTY: last_id + len(rows)})


def read_logged_outcomes(
    warehouse: Warehouse, batch_ids: Collection[str]
) -> dict[tuple[str, str], FileOutcome]:
    """Return the logged outcomes for the given batches, keyed by batch id and file name."""
    if not warehouse.run_log.exists():
        return {}
    log_df = (
        warehouse.run_log.read()
        .filter(col("batch_id").isin(*batch_ids))
        .select(*FileOutcome._fields)
    )
    return {
        (row.batch_id, row.source_file): FileOutcome(*row) for row in log_df.collect()
    }


def stored_rows_by_file(warehouse: Warehouse) -> DataFrame:
    """Return each file's run log entry with its actual raw and quarantine row counts, for reconciliation."""
    raw = warehouse.raw()
    lineage = {"_batch_id": "batch_id", "_source_file": "source_file"}
    tables = {
        "log_rows": warehouse.run_log.read_or_empty(RUN_LOG_SCHEMA).select(
            *lineage.values(), "status", "rows_read"
        ),
        "raw_rows": union_all(
            raw[feed].select(*lineage) for feed in FEEDS
        ).withColumnsRenamed(lineage),
        "quarantine_rows": warehouse.quarantine.read_or_empty(QUARANTINE_SCHEMA).select(
            *lineage.values()
        ),
    }
    tagged_dfs = [df.withColumn("counted_in", lit(name)) for name, df in tables.items()]
    return (
        union_all(tagged_dfs, allow_missing_columns=True)
        .groupBy(*lineage.values())
        .agg(
            F.max("status").alias("status"),
            F.max("rows_read").alias("rows_read"),
            *(count_if(col("counted_in") == name).alias(name) for name in tables),
        )
    )
