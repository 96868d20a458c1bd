"""Load CSV files continuously as they land."""

from __future__ import annotations

import json
from datetime import timedelta
from functools import cached_property
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.dates import utc_now
from martwright.ingest.deliveries import Batch, Delivery
from martwright.ingest.loader import load_deliveries
from martwright.runtime.files import HadoopFileSystem, without_globbing
from martwright.sources.feeds import CUSTOMERS, FEED_BY_FILE_NAME, FEEDS
from martwright.sources.table import Table
from martwright.streaming.job import StreamingJob

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class FeedLoader(StreamingJob):
    """Load each file moved into `<landing>/<batch id>/` exactly once, ignoring unrecognized file names.

    The stream contains only the paths of new files. The batch loader reads the contents, because it needs
    each file's header and row order, and its run log prevents duplicate loads. Batches that land together are
    timestamped in order of their customer extracts' modification times, which determines the customer history order.
    """

    name = "feed_loader"
    feeds = FEEDS

    @property
    def output(self) -> Table:
        return self.warehouse.run_log

    @property
    def _pattern(self) -> str:
        return f"{without_globbing(self.landing)}/*/{{{','.join(FEED_BY_FILE_NAME)}}}"

    def source(self) -> DataFrame:
        file_reader = (
            self.reader()
            .format("binaryFile")
            .schema(FILE_SCHEMA)
            .option("recursiveFileLookup", True)
        )
        return file_reader.load(self._pattern).select("path")

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        landing_dir = HadoopFileSystem(self.spark).qualified(self.landing)
        now = utc_now()
        file_mtimes = {
            tuple(
                unquote(urlparse(uri).path)
                .removeprefix(self._landing_path)
                .split("/")[:2]
            ): mtime
            for mtime, uri in sorted(self._files_of(epoch))
        }
        batch_mtimes = {
            folder: file_mtimes.get((folder, CUSTOMERS.file_name), mtime)
            for (folder, _), mtime in file_mtimes.items()
        }
        batches = {
            folder: Batch(
                f"{landing_dir}/{folder}",
                unquote(folder),
                now + timedelta(microseconds=index),
            )
            for index, folder in enumerate(
                sorted(batch_mtimes, key=lambda folder: (batch_mtimes[folder], folder))
            )
        }
        load_deliveries(
            self.warehouse,
            [
                Delivery(batches[folder], FEED_BY_FILE_NAME[file_name])
                for folder, file_name in file_mtimes
            ],
        )

    @cached_property
    def _landing_path(self) -> str:
        fs = HadoopFileSystem(self.spark)
        return unquote(urlparse(fs.uri(fs.qualified(self.landing))).path) + "/"

    def _files_of(self, epoch: int) -> list[tuple[int, str]]:
        """Read the modification time and URI of each file in a micro-batch from the checkpoint.

        The micro-batch DataFrame omits empty files, which must also be logged.
        """
        fs = HadoopFileSystem(self.spark)
        checkpoint_dir = self.warehouse.checkpoint_location(self.name)

        def read_log_offset(epoch_id: int) -> int:
            if epoch_id < 0:
                return -1
            return json.loads(
                fs.read_text(f"{checkpoint_dir}/offsets/{epoch_id}").splitlines()[-1]
            )["logOffset"]

        new_offsets = range(read_log_offset(epoch - 1) + 1, read_log_offset(epoch) + 1)
        log_paths = [
            f"{without_globbing(checkpoint_dir)}/sources/0/{{{offset},{offset}.compact}}"
            for offset in new_offsets
        ]
        entries_df = self.spark.read.schema(
            "timestamp long, path string, batchId long"
        ).json(log_paths)
        return [
            tuple(entry)
            for entry in entries_df.filter(col("batchId").isin(*new_offsets))
            .drop("batchId")
            .collect()
        ]
