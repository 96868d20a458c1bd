"""The inbox of CSV files pending ingestion, stored as two tables.

`feed_files` has one row per file, including its header line. `feed_lines` has one row per record.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, lit, lpad, when

from martwright.functions import csv
from martwright.ingest.deliveries import Batch
from martwright.operators.joins import lookup
from martwright.runtime.files import HadoopFileSystem
from martwright.runtime.frames import create_local_df
from martwright.runtime.scratch import create_scratch_dir

FILES_SCHEMA = "file_id bigint, batch_id string, source_file string, received_at timestamp_ntz, header_line string"
LINES_SCHEMA = "line_id bigint, file_id bigint, line_text string"

LINES_PER_PART = 1_000_000


@dataclass(frozen=True)
class Inbox:
    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Inbox:
        return cls(
            spark.read.schema(FILES_SCHEMA).parquet(f"{data_dir}/feed_files.parquet"),
            spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/feed_lines.parquet"),
        )

    def headers(self) -> DataFrame:
        """Return the files with a `header` column: the header line without its BOM, or null if blank."""
        header = csv.strip_byte_order_mark(col("header_line"))
        return self.files.withColumn("header", when(~csv.is_empty_line(header), header))

    def unpack(
        self,
        only: Collection[str] | None = None,
        lines_per_part: int = LINES_PER_PART,
        line_sep: str = "\n",
    ) -> list[Batch]:
        """Write the files to `<batch id>/<file name>` in scratch space and return the batches, oldest first.

        Each file becomes a directory of part files, each with a header, so large files are written in parallel.
        A file without a header is written as an empty file. A batch's timestamp is its latest `received_at`.
        """
        spark = self.files.sparkSession
        fs = HadoopFileSystem(spark)
        root = create_scratch_dir(spark, "inbox")
        all_files = self.headers().collect()
        selected_files = [
            file for file in all_files if only is None or file.source_file in only
        ]
        headers = {
            file.file_id: file.header_line
            for file in selected_files
            if file.header is not None
        }
        self._write_parts(headers, f"{root}/parts", lines_per_part, line_sep)

        batches: dict[str, Batch] = {}
        for file in sorted(all_files, key=lambda file: file.received_at):
            batch_dir = f"{root}/batches/{quote(file.batch_id, safe='')}"
            batches[file.batch_id] = Batch(batch_dir, file.batch_id, file.received_at)
        for file in selected_files:
            parts_dir = f"{root}/parts/file_id={file.file_id}"
            destination = (
                f"{batches[file.batch_id].folder}/{quote(file.source_file, safe='')}"
            )
            if fs.exists(parts_dir):
                fs.move(parts_dir, destination)
            else:
                fs.publish_text(destination, "")
        return sorted(
            batches.values(), key=lambda batch: (batch.loaded_at, batch.batch_id)
        )

    def _write_parts(
        self,
        header_lines: dict[int, str],
        output_dir: str,
        lines_per_part: int,
        line_sep: str,
    ) -> None:
        headers_df = create_local_df(
            self.files.sparkSession,
            header_lines.items(),
            "file_id bigint, line_text string",
        )
        lines_df = self.lines.filter(col("file_id").isin(*header_lines))
        partition_cols = ["file_id"]
        if (n_ranges := math.ceil(self.lines.count() / lines_per_part)) > 1:
            # Compute the range bounds up front so lines and headers get the same partitions without persisting.
            bounds = lines_df.approxQuantile(
                "line_id", [i / n_ranges for i in range(1, n_ranges)], 0.05 / n_ranges
            )
            bucket = _bucket_index(col("line_id"), sorted(set(bounds)))
            lines_df = lines_df.withColumn(
                "range", lpad(bucket.cast("string"), 10, "0")
            )
            partition_cols.append("range")
            headers_df = lookup(
                headers_df, lines_df.select(*partition_cols).distinct(), "file_id"
            ).fillna({"range": "0"})
        (
            lines_df.unionByName(headers_df, allowMissingColumns=True)
            .repartition(*partition_cols)
            .sortWithinPartitions(*partition_cols, asc_nulls_first("line_id"))
            .drop("line_id")
            .write.partitionBy(*partition_cols)
            .text(output_dir, lineSep=line_sep)
        )


def _bucket_index(value: Column, bounds: Sequence[float], offset: int = 0) -> Column:
    """Count the sorted `bounds` below `value` using binary search. Nulls go to the first bucket."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    upper_index = _bucket_index(value, bounds[mid + 1 :], offset + mid + 1)
    return when(value > bounds[mid], upper_index).otherwise(
        _bucket_index(value, bounds[:mid], offset)
    )
