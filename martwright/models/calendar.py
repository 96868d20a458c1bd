"""The warehouse calendar and its date dimension."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayname,
    dayofmonth,
    lit,
    month,
    monthname,
    quarter,
    year,
)

from martwright.functions import ColumnOrName
from martwright.functions.dates import date_key, as_date, fiscal_period, is_weekend


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse.

    Fact tables retain out-of-range rows, but their dates are treated as data entry errors: they do not
    advance the high-water mark or extend a time series. `fallback_mark` is the high-water mark for a
    fact table that exists but has no rows in range.
    """

    first_day: date = date(2024, 1, 1)
    last_day: date = date(2027, 12, 30)
    fallback_mark: date = date(2026, 1, 1)

    def to_json(self) -> dict[str, str]:
        return {name: day.isoformat() for name, day in asdict(self).items()}

    @classmethod
    def from_json(cls, iso_dates: dict[str, str]) -> Calendar:
        return cls(**{name: date.fromisoformat(day) for name, day in iso_dates.items()})

    def covers(self, column: ColumnOrName) -> Column:
        return as_date(column).between(self.first_day, self.last_day)

    def spine(self, spark: SparkSession) -> DataFrame:
        """Return a date spine with one `calendar_date` row per day."""
        offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        return offsets.select(
            date_add(lit(self.first_day), col("id").cast("int")).alias("calendar_date")
        )


CALENDAR = Calendar()

# Metadata key under which the warehouse calendar is stored on the date dimension table.
CALENDAR_METADATA_KEY = "calendar"


def build_date_dimension(date_spine: DataFrame) -> DataFrame:
    """Derive the date key and reporting attributes for each `calendar_date`."""
    day = col("calendar_date")
    return date_spine.select(
        date_key(day).alias("date_key"),
        day,
        dayname(day).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        month(day).alias("month_number"),
        monthname(day).alias("month_name"),
        quarter(day).alias("quarter"),
        year(day).alias("year"),
        is_weekend(day).alias("is_weekend"),
        fiscal_period(day).alias("fiscal_period"),
    )
