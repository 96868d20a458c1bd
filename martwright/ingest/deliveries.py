"""Read batches of feed files and validate their records against each feed's rules."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from martwright.functions.dates import utc_now
from martwright.operators.joins import lookup
from martwright.operators.validation import ValidationResult, validate
from martwright.runtime.frames import create_local_df
from martwright.sources.csv_reader import CsvFile, scan_csv
from martwright.sources.feeds import Feed


def fresh_batch_id() -> str:
    return "batch_" + uuid.uuid4().hex[-12:]


@dataclass(frozen=True)
class Batch:
    """A folder of feed files. `loaded_at` is the ingestion timestamp for its rows."""

    folder: str
    batch_id: str = field(default_factory=fresh_batch_id)
    loaded_at: datetime = field(default_factory=utc_now)


@dataclass(frozen=True)
class Delivery:
    """The file expected for one feed in a batch."""

    batch: Batch
    feed: Feed

    @property
    def path(self) -> str:
        return f"{self.batch.folder}/{self.feed.file_name}"

    @property
    def identity(self) -> tuple[str, str]:
        """The batch id and file name that identify this delivery in the audit tables."""
        return self.batch.batch_id, self.feed.file_name


@dataclass(frozen=True)
class ReceivedFile:
    """A scanned delivery, with checks of its header against the feed schema."""

    file_no: int
    delivery: Delivery
    content: CsvFile

    @property
    def missing_required(self) -> list[str]:
        """Required columns missing from the header. Matching is case-sensitive."""
        return [
            name
            for name in self.delivery.feed.required
            if name not in self.content.header
        ]

    @property
    def unknown_columns(self) -> list[str]:
        return [
            name
            for name in self.content.header
            if name.lower() not in self.delivery.feed.columns
        ]

    @property
    def can_be_validated(self) -> bool:
        return not self.content.problem and not self.missing_required

    @property
    def places(self) -> list[int | None]:
        """The header index of each feed column, or None if missing. Falls back to a case-insensitive match."""
        header = self.content.header
        index_by_name = {name.lower(): index for index, name in enumerate(header)}
        index_by_name |= {name: index for index, name in enumerate(header)}
        return [index_by_name.get(name) for name in self.delivery.feed.columns]


class ReceivedFiles:
    """Deliveries read in a single scan, even if their feeds, batches and headers differ."""

    def __init__(self, spark: SparkSession, deliveries: Sequence[Delivery]):
        self.spark = spark
        csv_files, self._records = scan_csv(
            spark, [delivery.path for delivery in deliveries]
        )
        self.files = [
            ReceivedFile(file_no, *pair)
            for file_no, pair in enumerate(zip(deliveries, csv_files))
        ]

    def of(self, feed: Feed) -> list[ReceivedFile]:
        return [file for file in self.files if file.delivery.feed is feed]

    def records(self, files: Sequence[ReceivedFile]) -> DataFrame:
        """Return the given files' records, joined with file metadata such as batch id, name and header."""
        metadata_df = create_local_df(
            self.spark,
            [
                (
                    file.file_no,
                    *file.delivery.identity,
                    file.delivery.batch.loaded_at,
                    file.content.header,
                    file.places,
                )
                for file in files
            ],
            "file_no int, batch_id string, source_file string, loaded_at timestamp_ntz, "
            "header array<string>, places array<int>",
        )
        records_df = self._records.filter(
            col("file_no").isin([file.file_no for file in files])
        )
        return lookup(records_df, metadata_df, "file_no", "inner")

    def validated(self, feed: Feed) -> ValidationResult:
        """Extract each feed column as a string column and validate the feed's records."""
        records_df = self.records(
            [file for file in self.of(feed) if file.can_be_validated]
        )
        fields = col("fields")
        positions = col("places")
        columns = {
            name: get(fields, get(positions, index))
            for index, name in enumerate(feed.columns)
        }
        return validate(
            records_df.withColumns(columns),
            feed.required,
            feed.key,
            "record_no",
            within=["file_no"],
        )


def to_raw_rows(valid_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast valid records to the raw table schema and add lineage columns."""
    return valid_df.select(
        *(
            col(name).cast(col_type.spark_type)
            for name, col_type in feed.columns.items()
        ),
        col("loaded_at").alias("_ingested_at"),
        col("source_file").alias("_source_file"),
        col("batch_id").alias("_batch_id"),
    )
