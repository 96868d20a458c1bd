"""Backfill a new streaming job from the historical data in the raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martwright.functions.dates import timestamp_ntz_literal
from martwright.ingest.deliveries import Batch
from martwright.operators.history import extracts_to_df, list_extracts
from martwright.operators.joins import lookup
from martwright.runtime.files import HadoopFileSystem
from martwright.runtime.frames import union_all
from martwright.runtime.session import run_concurrently
from martwright.sources.feeds import CUSTOMERS, Feed
from martwright.sources.raw import RawTables
from martwright.streaming.files import FeedLoader
from martwright.streaming.job import StreamingJob


def backfill(job: StreamingJob, raw: RawTables, steps: int = 2) -> None:
    """Land the job's feeds in `steps` equal ingestion-time intervals, running the job after each.

    More steps produce smaller micro-batches. Each run resumes from the previous run's checkpoint.
    """
    dfs_by_feed = {feed: _with_arrival_time(raw[feed], feed) for feed in job.feeds}
    arrival_times_df = union_all(
        df.select("_arrives_at") for df in dfs_by_feed.values()
    )
    min_time, max_time = arrival_times_df.agg(
        F.min("_arrives_at"), F.max("_arrives_at")
    ).first()
    boundaries = (
        [min_time + (max_time - min_time) * step / steps for step in range(1, steps)]
        if min_time
        else []
    )
    step_index = sum(
        (
            (col("_arrives_at") >= timestamp_ntz_literal(boundary)).cast("int")
            for boundary in boundaries
        ),
        lit(0),
    )

    def write_to_landing(feed: Feed, step: int) -> None:
        step_df = (
            dfs_by_feed[feed].filter(step_index == step).select(*raw[feed].columns)
        )
        step_df.write.parquet(f"{job.landing}/{feed.name}/backfill-{step}")

    for step in range(len(boundaries) + 1):
        run_concurrently(
            job.spark, [partial(write_to_landing, feed, step) for feed in job.feeds]
        )
        job.start().awaitTermination()


def land_batches(job: FeedLoader, batches: Sequence[Batch]) -> None:
    """Move CSV batch directories into the landing directory and run the loader."""
    fs = HadoopFileSystem(job.spark)
    for batch in batches:
        if fs.exists(batch.folder):
            fs.move(batch.folder, f"{job.landing}/{batch.folder.rpartition('/')[2]}")
    job.start().awaitTermination()


def _with_arrival_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Add `_arrives_at`: the row's ingestion time or, for a full extract, the extract's latest ingestion time."""
    if feed is not CUSTOMERS:
        return df.withColumn("_arrives_at", col("_ingested_at"))
    extracts_df = extracts_to_df(df.sparkSession, list_extracts(df))
    return lookup(df, extracts_df, "_batch_id", "inner").withColumnRenamed(
        "_run_time", "_arrives_at"
    )
