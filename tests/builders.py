"""Build small input tables from a few values. All names and addresses are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.ingest.inbox import FILES_SCHEMA, LINES_SCHEMA
from martwright.runtime.frames import create_local_df
from martwright.sources.feeds import FEEDS, LINEAGE_COLUMNS, Feed
from martwright.sources.raw import RawTables
from martwright.sources.warehouse import QUARANTINE_SCHEMA

SCHEMAS = {
    **{feed.raw_table: feed.raw_schema for feed in FEEDS},
    "rejected_records": QUARANTINE_SCHEMA,
    "feed_files": FILES_SCHEMA,
    "feed_lines": LINES_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,0)": pa.decimal128(10, 0),
}
PARSERS = {
    "string": str,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}
DEFAULTS = {
    "customer_id": "C1",
    "email": "ann@shop.example",
    "signup_date": "2025-01-01",
    "product_id": "P1",
    "sku": "SKU",
    "unit_price": "10.00",
    "store_id": "S1",
    "store_name": "Corner shop",
    "order_id": "O1",
    "order_date": "2026-07-01 10:00",
    "order_status": "COMPLETED",
    "order_item_id": "L1",
    "quantity": "1",
    "line_total": "10.00",
    "snapshot_date": "2026-07-01",
    "updated_at": "2026-07-01",
    "_ingested_at": "2026-07-02",
}


def make_raw_row(feed: Feed, values: dict) -> dict:
    """Build a raw row from `values`, filling in defaults. By default, rows with the same load time share a batch ID."""
    values = {**DEFAULTS, "_source_file": feed.file_name, **values}
    values.setdefault("_batch_id", f"batch {values['_ingested_at']}")
    column_types = {
        **{name: field_type.spark_type for name, field_type in feed.columns.items()},
        **LINEAGE_COLUMNS,
    }
    return {
        name: (
            None
            if values.get(name) is None
            else PARSERS.get(spark_type, Decimal)(str(values[name]))
        )
        for name, spark_type in column_types.items()
    }


def make_raw_df(spark: SparkSession, feed: Feed, *rows: dict) -> DataFrame:
    return create_local_df(
        spark, [list(make_raw_row(feed, row).values()) for row in rows], feed.raw_schema
    )


def make_raw_tables(spark: SparkSession, **rows_by_feed: list[dict]) -> RawTables:
    return RawTables(
        lambda feed: make_raw_df(spark, feed, *rows_by_feed.get(feed.name, []))
    )


def write_table(path: Path, schema: str, rows: list[dict]) -> None:
    columns = [column.split() for column in schema.split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows,
            pa.schema(
                [(name, ARROW_TYPES[spark_type]) for name, spark_type in columns]
            ),
        ),
        path,
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all nine input tables. Any missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(output_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(output_dir)
