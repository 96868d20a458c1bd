"""Base class and helpers for streaming jobs: reading input, starting queries and detecting replays."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martwright.errors import MartwrightError
from martwright.functions.dates import utc_now
from martwright.runtime.files import without_globbing
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import scratch_scope
from martwright.sources.feeds import Feed
from martwright.sources.table import Table
from martwright.sources.warehouse import Warehouse

EPOCH_METADATA_KEY = "last_epoch"
EPOCHS_PER_COMPACTION = 100
EPOCHS_PER_CLEANUP = 100


class StreamingJob(ABC):
    """Base class for jobs that monitor a landing directory and update warehouse tables.

    Raw rows arrive as Parquet in `<landing>/<feed>/<arrival>/`; each arrival directory is moved in as a unit.
    `max_bytes_per_trigger` splits a backlog into micro-batches of about that size. If `retention` is set,
    the job periodically deletes files in its tables that have been unreferenced for at least that long.
    """

    name: ClassVar[str]
    feeds: ClassVar[tuple[Feed, ...]]
    output_mode: ClassVar[str] = "append"
    # Whether correctness requires all of an arrival's files to be in the same micro-batch.
    needs_whole_arrivals: ClassVar[bool] = False

    def __init__(
        self,
        warehouse: Warehouse,
        landing_dir: str,
        max_bytes_per_trigger: int | None = None,
        retention: timedelta | None = None,
    ):
        if max_bytes_per_trigger and self.needs_whole_arrivals:
            raise MartwrightError(
                f"{self.name} needs whole arrivals; land a backlog in steps instead"
            )
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.landing = landing_dir
        self.max_bytes_per_trigger = max_bytes_per_trigger
        self.grace = retention

    def source(self) -> DataFrame:
        """Union the job's feeds into one stream. Use `select_feed_rows` to extract a feed from a micro-batch."""
        feed_streams = [
            self.arrivals(feed).select(struct("*").alias(feed.name))
            for feed in self.feeds
        ]
        return union_all(feed_streams, allow_missing_columns=True)

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark replays an interrupted epoch on restart."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Trigger a micro-batch every `interval`, or process the available data and stop if it is omitted."""

        def process_batch(batch_df: DataFrame, epoch: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, epoch)
            if self.grace is not None and (epoch + 1) % EPOCHS_PER_CLEANUP == 0:
                self.clean_up(self.grace)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.warehouse.checkpoint_location(self.name))
            .trigger(**trigger)
            .start()
        )

    def clean_up(self, retention: timedelta) -> None:
        for table in self.warehouse.derived_tables():
            if table.path == self.output.path or table.path.startswith(
                self.state("").path
            ):
                table.clean_up(utc_now() - retention)

    def reader(self) -> DataStreamReader:
        rate_limit_options = (
            {"maxBytesPerTrigger": self.max_bytes_per_trigger}
            if self.max_bytes_per_trigger
            else {}
        )
        # Moving a file preserves its modification time, and by default Spark skips files older than a week.
        return self.spark.readStream.options(maxFileAge="36500d", **rate_limit_options)

    def arrivals(self, feed: Feed) -> DataFrame:
        return (
            self.reader()
            .schema(feed.raw_schema)
            .parquet(f"{without_globbing(self.landing)}/{feed.name}/*")
        )

    @property
    def output(self) -> Table:
        """The job's output table."""
        return self.warehouse.table("streaming", self.name)

    def state(self, name: str) -> Table:
        """Return the named table used to persist state between micro-batches."""
        return self.warehouse.table("streaming_state", f"{self.name}_{name}")


def select_feed_rows(batch_df: DataFrame, feed: Feed) -> DataFrame:
    return batch_df.filter(col(feed.name).isNotNull()).select(f"{feed.name}.*")


def append_epoch(
    table: Table,
    df: DataFrame,
    epoch: int,
    fold_every: int = EPOCHS_PER_COMPACTION,
    compact: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append rows to a partition named after the epoch, so that a replay overwrites them.

    Earlier epochs are never replayed, so their small files are periodically compacted into larger ones.
    If `compact` is given, previously compacted partitions are included and only the rows it returns are kept.
    """
    partitions = table.partitions()
    partitions_to_compact = [
        name for name in partitions if name.isdigit() and int(name) < epoch
    ]
    if len(partitions_to_compact) >= fold_every:
        partitions_to_compact += [
            name for name in partitions if compact and not name.isdigit()
        ]
        compacted_df = (
            compact(table.read(partitions_to_compact))
            if compact
            else table.read(partitions_to_compact).hint("rebalance")
        )
        table.append(
            compacted_df, partition=f"before-{epoch}", cleared=partitions_to_compact
        )
    table.append(df, partition=str(epoch))


def is_epoch_committed(table: Table, epoch: int) -> bool:
    """Return whether the epoch has already been committed to the table, which indicates a replay."""
    return table.note(EPOCH_METADATA_KEY, -1) >= epoch
