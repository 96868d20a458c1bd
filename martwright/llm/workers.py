"""Run this package's NumPy code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.runtime.files import HadoopFileSystem
from martwright.runtime.scratch import get_checkpoint_dir

BATCH_BYTES = 4 << 20

Columns = dict[str, "np.ndarray | pa.Array | list"]

_contexts_with_library: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors so they can import it without installing it. Runs once per SparkContext."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source_path in sorted(package_dir.rglob("*.py")):
                zip_file.writestr(
                    str(source_path.relative_to(package_dir.parent)),
                    source_path.read_bytes(),
                )
        fs = HadoopFileSystem(spark)
        staging_dir = fs.new_folder(
            get_checkpoint_dir(spark), "martwright-code", remove_at_exit=True
        )
        fs.publish_bytes(f"{staging_dir}/martwright_sources.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{staging_dir}/martwright_sources.zip")
    _contexts_with_library.add(spark.sparkContext)


def text_or_empty(text: Column | str) -> Column:
    """Sanitize text input for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def slice_by_bytes(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most `max_bytes`. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches by the byte size of their `text` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    text: Column | str,
    max_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to batches of non-null texts as an Arrow UDF, returning a struct column matching `schema_ddl`."""
    ship_library(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def evaluate(texts: pa.Array) -> pa.Array:
        batches = [
            _to_record_batch(func(texts[row_slice]), arrow_schema)
            for row_slice in slice_by_bytes(texts, max_bytes)
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return arrow_udf(evaluate, spark_schema)(text_or_empty(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through `func`, which yields any number of batches matching `schema_ddl`."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded.

    The partition count is fixed because AQE would coalesce these small but compute-heavy partitions.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = df.repartition(n_partitions, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches(
            [_to_record_batch(func(group), arrow_schema)]
        ),
        spark_schema,
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not isinstance(values, pa.Array):
            return pa.array(values, data_type)
        return values if values.type == data_type else values.cast(data_type)

    return pa.RecordBatch.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )
