"""Column expressions shared by the models, built from native Spark SQL functions without UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column so callers can pass either, as with Spark's built-in functions."""
    return col(value) if isinstance(value, str) else value
