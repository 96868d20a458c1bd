"""Deterministic surrogate keys that any job can compute without a sequence or a lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from martwright.functions import ColumnOrName, as_column

# Null placeholder and separator used when concatenating key columns.
# Every stored key depends on both.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
PART_SEPARATOR = "-"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the MD5 hex digest of the concatenated columns. Format timestamps with `timestamp_text` first."""
    string_cols = [
        coalesce(as_column(col).cast("string"), lit(NULL_PLACEHOLDER)) for col in cols
    ]
    return md5(concat_ws(PART_SEPARATOR, *string_cols))
