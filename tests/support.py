"""Test helpers for locating sample data and comparing results."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright.runtime.files import HadoopFileSystem
from martwright.sources.feeds import FEEDS
from martwright.sql_specs import build_spec_sql

# Forces each task to process multiple Arrow batches, as it would on production data.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
INPUT_TABLES = (
    *(feed.raw_table for feed in FEEDS),
    "rejected_records",
    "feed_files",
    "feed_lines",
)


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str, **filters: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view per input table. `filters` maps table names to SQL predicates."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        predicate = filters.get(table, "true")
        connection.sql(
            f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet' WHERE {predicate}"
        )
    return connection


def run_sql_spec(name: str, data_dir: str, **filters: str) -> pa.Table:
    """Run the named SQL spec in DuckDB and return the result as an Arrow table."""
    return (
        connect_duckdb(data_dir, **filters).sql(build_spec_sql(name)).to_arrow_table()
    )


def copy_tables_with_overrides(
    data_dir: str, output_dir: Path, **overrides: str
) -> str:
    """Copy the input tables to `output_dir`. `overrides` maps table names to queries that replace their contents."""
    connection = connect_duckdb(data_dir)
    for table in INPUT_TABLES:
        connection.sql(overrides.get(table, f"FROM {table}")).write_parquet(
            f"{output_dir}/{table}.parquet"
        )
    return str(output_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floating-point values."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    columns = actual.column_names
    if isinstance(expected, pa.Table):
        assert (
            columns == expected.column_names
        ), f"columns {columns}, expected {expected.column_names}"
        expected = expected.to_pylist()
    assert actual.num_rows == len(
        expected
    ), f"{actual.num_rows} rows, expected {len(expected)}"

    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in columns if name not in float_cols]

    def sort_key(row: dict) -> tuple:
        return [str(row[name]) for name in exact_cols], [
            (row[name] is None, row[name]) for name in float_cols
        ]

    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key), sorted(expected, key=sort_key)
    ):
        exact_match = all(actual_row[name] == expected_row[name] for name in exact_cols)
        assert exact_match and all(
            _is_close(actual_row[name], expected_row[name]) for name in float_cols
        ), f"{actual_row}, expected {expected_row}"


def _is_close(left: float | None, right: float | None) -> bool:
    return left == right or (
        None not in (left, right)
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class IOMetrics:
    read: int = 0
    shuffled: int = 0
    written: int = 0
    shuffled_bytes: int = 0


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[IOMetrics]:
    """Collect input, shuffle and output metrics for the Spark jobs in a block. Populated only after it exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = IOMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        stage = status_store.lastStageAttempt(stage_id)
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written += stage.outputRecords()


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a crash after a job writes the table's data but before it publishes the new version."""
    original_publish = HadoopFileSystem.publish_text

    def publish_or_raise(fs: HadoopFileSystem, path: str, text: str) -> None:
        if f"/{table_name}/versions/" in path:
            raise Stopped
        original_publish(fs, path, text)

    with patch.object(HadoopFileSystem, "publish_text", publish_or_raise):
        yield
