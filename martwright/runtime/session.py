"""Create a Spark session and submit independent jobs to it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Parquet data is several times larger in memory than on disk; broadcast decisions should use the in-memory size.
    "spark.sql.sources.fileCompressionFactor": "4",
    # A nightly batch compresses so well that the defaults would process it in only one or two tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # By default, partition discovery on a date-partitioned table starts one listing task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column expression takes longer than many of the jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly run or micro-batch generates more than the 100 classes that the codegen cache holds by default.
    # They also compile faster without artifact isolation, as there are no session JARs to search.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with skew join handling enabled and off-heap streaming state.

    Leave `master` unset under `spark-submit`. `DEFAULT_SETTINGS` overrides the cluster config, and `settings`
    overrides both. Every job also accepts an externally created session.
    """
    builder = SparkSession.builder.appName("martwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle.

    Results are returned in input order. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
