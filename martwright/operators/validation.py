"""Row-level validation of text records: required values and duplicate keys.

Each rule appends a message to the `_validation_error` column, which is empty for a valid row.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, lit, when

from martwright.errors import MissingColumnsError
from martwright.functions.text import is_blank
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

ERROR = "_validation_error"


def is_rejected() -> Column:
    return col(ERROR) != ""


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows. Each row is in exactly one of `valid` and `rejected`."""

    rows: DataFrame

    @property
    def valid(self) -> DataFrame:
        return self.rows.filter(~is_rejected()).drop(ERROR)

    @property
    def rejected(self) -> DataFrame:
        return self.rows.filter(is_rejected())

    def counts(self, by: Sequence[str] = (), also: Sequence[Column] = ()) -> DataFrame:
        """Count the rows read, valid and rejected, and compute any aggregates in `also` in the same pass."""
        return self.rows.groupBy(*by).agg(
            count("*").alias("rows_read"),
            count_if(~is_rejected()).alias("rows_valid"),
            count_if(is_rejected()).alias("rows_rejected"),
            *also,
        )


def require_columns(columns: Collection[str], required_columns: Sequence[str]) -> None:
    """Raise `MissingColumnsError` listing any missing required columns. Names are case-sensitive."""
    if missing_columns := [name for name in required_columns if name not in columns]:
        raise MissingColumnsError(
            f"required columns are absent: {', '.join(missing_columns)}"
        )


def flag_blank_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Flag each required value that is null or only whitespace."""
    return _append_errors(
        df, {f"{name} is null/blank; ": is_blank(name) for name in required_columns}
    )


def flag_duplicate_keys(
    df: DataFrame, key: str, position_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Flag all but the first row per key, ordered by `position_column`. Nulls compare equal; keys are not trimmed.

    A malformed export can skew most of a file onto one key, so first positions are computed with an
    aggregate instead of a window. Only duplicate keys are joined back. There are usually few enough
    to broadcast, which avoids shuffling the input rows.
    """
    key_columns = [*within, key]
    duplicates_df = materialize(
        df.groupBy(*key_columns)
        .agg(F.min(position_column).alias("_first"), count("*").alias("_copies"))
        .filter(col("_copies") > 1)
        .drop("_copies")
    )
    joined_df = lookup(df, duplicates_df, key_columns, nulls_match=True)
    return _append_errors(
        joined_df,
        {f"duplicate {key} within file; ": col(position_column) > col("_first")},
    ).drop("_first")


def validate(
    df: DataFrame,
    required_columns: Sequence[str],
    key: str | None,
    position_column: str,
    within: Sequence[str] = (),
) -> ValidationResult:
    """Flag blank required values and duplicate keys. `within` lists the columns that identify the source file."""
    require_columns(df.columns, required_columns)
    df = flag_blank_values(df, required_columns)
    return ValidationResult(
        flag_duplicate_keys(df, key, position_column, within)
        if key in df.columns
        else df
    )


def _append_errors(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    existing_errors = col(ERROR) if ERROR in df.columns else lit("")
    messages = [when(is_invalid, message) for message, is_invalid in rules.items()]
    return df.withColumn(ERROR, concat_ws("", existing_errors, *messages))
