"""Register published tables in the session catalog, so that they can be queried with plain SQL.

Each is registered as a view over an external table whose partitions point to the live directories. Dropping or
replacing either deletes no data. Each version gets new external tables, and the view switches to them only once
they are complete, so it never exposes a partial table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from martwright.runtime.files import without_globbing
from martwright.sources.table import (
    NULL_PARTITION,
    PARTITION_COLUMN,
    PARTITION_COLUMN_METADATA_KEY,
    Table,
)

# Columns with this prefix are internal and not part of a model's schema.
HIDDEN_PREFIX = "_unmatched_"
# A view's comment consists of the table path, this separator and the registered version number.
VERSION_SEPARATOR = " at version "


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_quote_sql_literal(location)}"
    )


def get_registered_version(table: Table, name: str) -> int | None:
    """Return the version registered under `name`, or None if `name` does not refer to this table."""
    catalog = table.spark.catalog
    comment = catalog.getTable(name).description if catalog.tableExists(name) else None
    match = re.fullmatch(
        rf"{re.escape(table.path)}(?:{VERSION_SEPARATOR}([0-9]+))?", comment or ""
    )
    return int(match[1] or 0) if match else None


def name_table(table: Table, name: str) -> None:
    """Register the table's latest version as the view `name`. Filters on its partition column, if any, prune partitions."""
    comment = _quote_sql_literal(
        f"{table.path}{VERSION_SEPARATOR}{table.version_number()}"
    )
    spark, schema, (owned, adopted) = table.spark, table.schema(), table.locations()
    partition_column = table.note(PARTITION_COLUMN_METADATA_KEY) or PARTITION_COLUMN
    stale_tables = _list_backing_tables(spark, name)
    generation_id = uuid.uuid4().hex
    backing_tables = [
        f"{name}__files_{generation_id}_{index}" for index in range(1 + len(adopted))
    ]

    columns_ddl = ", ".join(map(_format_column_ddl, schema))
    partitioned_ddl = (
        columns_ddl
        if partition_column in schema.names
        else f"{columns_ddl}, {PARTITION_COLUMN} string"
    )
    root = _quote_sql_literal(table.path)
    spark.sql(
        f"CREATE TABLE {backing_tables[0]} ({partitioned_ddl}) USING parquet PARTITIONED BY ({partition_column}) LOCATION {root}"
    )
    _add_partitions(spark, backing_tables[0], partition_column, owned)
    for backing_table, location in zip(backing_tables[1:], adopted.values()):
        spark.sql(
            f"CREATE TABLE {backing_table} ({columns_ddl}) USING parquet LOCATION {_quote_sql_literal(without_globbing(location))}"
        )

    select_list = ", ".join(
        f"`{column}`" for column in schema.names if not column.startswith(HIDDEN_PREFIX)
    )
    view_query = " UNION ALL ".join(
        f"SELECT {select_list} FROM {backing_table}" for backing_table in backing_tables
    )
    spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {comment} AS {view_query}")
    for backing_table in stale_tables:
        spark.sql(f"DROP TABLE IF EXISTS {backing_table}")


def _list_backing_tables(spark: SparkSession, name: str) -> list[str]:
    """List the external tables that `name_table` created for a view, including those from interrupted attempts."""
    namespace, _, view = name.rpartition(".")
    candidates = (
        row.tableName
        for row in spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{view}__files_*'"
        ).collect()
    )
    return [
        f"{namespace}.{table_name}"
        for table_name in candidates
        if re.fullmatch(rf"{view}__files_[0-9a-f]{{32}}_[0-9]+", table_name)
    ]


def _add_partitions(
    spark: SparkSession, table: str, column: str, locations: Mapping[str, str]
) -> None:
    specs = [
        f"PARTITION ({column} = {'NULL' if value == NULL_PARTITION else _quote_sql_literal(value)}) LOCATION {_quote_sql_literal(location)}"
        for value, location in locations.items()
    ]
    if specs:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(specs)}")


def _format_column_ddl(column: StructField) -> str:
    return f"`{column.name}` {column.dataType.simpleString()}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
