"""Feed column types with strict validation of string values before casting.

Spark's casts are lenient: `2026` is a date, `1e3` a decimal, and lengths are not enforced.
Loads must reject such values, so each type validates the format first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import length

# Accepted formats for dates, times and numbers.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


@dataclass(frozen=True)
class TextType:
    """A string type limited to `max_length` code points."""

    max_length: int
    spark_type = "string"
    problem = "TOO_LONG"

    def refuses(self, text: Column) -> Column:
        """Return true where `text` exceeds `max_length`. Nulls are always valid."""
        return text.isNotNull() & (length(text) > self.max_length)


@dataclass(frozen=True)
class ParsedType:
    """A type whose values must match the `spelling` regex and be castable to `spark_type`."""

    spark_type: str
    spelling: str
    problem: str

    def refuses(self, text: Column) -> Column:
        """Return true where `text` is malformed or cannot be cast. Nulls are always valid."""
        is_valid = (
            text.rlike(rf"\A{self.spelling}\z")
            & text.try_cast(self.spark_type).isNotNull()
        )
        return text.isNotNull() & ~is_valid


FieldType = TextType | ParsedType

DATE = ParsedType("date", DATE_PATTERN, "BAD_DATE")
TIMESTAMP = ParsedType(
    "timestamp_ntz", f"{DATE_PATTERN} {TIME_PATTERN}", "BAD_TIMESTAMP"
)
MONEY = ParsedType("decimal(12,2)", NUMBER_PATTERN, "BAD_NUMBER")
QUANTITY = ParsedType("decimal(10,0)", NUMBER_PATTERN, "BAD_NUMBER")
