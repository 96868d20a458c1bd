"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MartwrightError
from martwright.runtime.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_in: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise MartwrightError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage, deleted on scope exit or, without a scope, on application exit."""
    if scope_dir := _scope_folder.get():
        return HadoopFileSystem(spark).new_folder(scope_dir, prefix)
    return HadoopFileSystem(spark).new_folder(
        get_checkpoint_dir(spark), f"martwright-{prefix}", remove_at_exit=True
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created inside the block on exit, so long-running jobs do not fill the disk.

    A DataFrame materialized inside the block must not be used after it.
    """
    with HadoopFileSystem(spark).temporary_folder(
        get_checkpoint_dir(spark), "martwright-scope"
    ) as scope_dir:
        token = _scope_folder.set(scope_dir)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(
    df: DataFrame, replacing: DataFrame | None = None, compression: str | None = None
) -> DataFrame:
    """Write `df` to a scratch directory as Parquet and return a DataFrame that reads it back.

    This truncates the lineage like a checkpoint, but also allows downstream column pruning and gives
    the optimizer accurate size statistics, so a small result is broadcast and a large one is not.
    In a loop, pass the previous result as `replacing`; its files are deleted and it must not be used again.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "rows")
    df.write.parquet(scratch_dir, mode="append", compression=compression)
    if replacing is not None and replacing in _materialized_in:
        HadoopFileSystem(spark).remove_if_own(_materialized_in.pop(replacing))
    materialized_df = spark.read.schema(df.schema).parquet(scratch_dir)
    _materialized_in[materialized_df] = scratch_dir
    return materialized_df
