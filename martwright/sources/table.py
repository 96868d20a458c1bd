"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory in place deletes the old data before the new data is durable. Instead,
each write goes to a new directory and is then committed by publishing a small, numbered JSON manifest
that lists the table's current directories:

    <table>/data/<write id>/_partition=<name>/*.parquet
    <table>/versions/0000000007.json

A job that stops before committing leaves the table unchanged, and readers keep the version they opened.
Writes never delete data; `Table.clean_up` handles directories that are no longer referenced.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from martwright.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotFoundError,
)
from martwright.functions.dates import utc_now
from martwright.operators.joins import lookup
from martwright.runtime.files import HadoopFileSystem, without_globbing
from martwright.runtime.frames import create_local_df, union_all
from martwright.runtime.sizes import is_large, scan_count

log = logging.getLogger(__name__)

DATA_DIR = "data"
PARTITION_COLUMN = "_partition"
NULL_PARTITION = "other"
# Metadata key for the column, if any, whose values are the partition names. Filters on it prune partitions.
PARTITION_COLUMN_METADATA_KEY = "partition_column"
# Fact tables consist largely of hexadecimal keys, which Spark's default codec compresses poorly.
COMPRESSION = "zstd"
# The Parquet v2 writer enables delta encoding for IDs and timestamps.
PARQUET_WRITE_OPTIONS = {"compression": COMPRESSION, "parquet.writer.version": "v2"}

CommitMetadata = Mapping[str, Any]


class PartitionLocations(NamedTuple):
    """Storage locations of table-owned and adopted partitions, keyed by partition name."""

    own: dict[str, str]
    adopted: dict[str, str]


class CleanupResult(NamedTuple):
    """Cleanup outcome. `left` lists expired directories written by other runs, which only an operator may delete."""

    bytes_freed: int
    left: list[str]


@dataclass(frozen=True)
class Version:
    """The manifest of one committed table version."""

    number: int = 0
    columns: list[dict] = field(default_factory=list)
    folders: dict[str, str] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    published_at: str = datetime.min.isoformat()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.columns})


def repartition_for_write(df: DataFrame, partition_by: Column) -> DataFrame:
    """Add the partition column and rebalance on it: one task for a small partition, several for a large one."""
    return df.withColumn(PARTITION_COLUMN, partition_by).hint(
        "rebalance", PARTITION_COLUMN
    )


class Table:
    """A Parquet table with atomic commits. Assumes a single writer at a time.

    Writes accept `notes`: small JSON metadata values committed together with the data. Jobs record
    their progress there, which makes an interrupted job safe to retry. `on_publish` runs after each commit.
    Partitioned writes apply `repartition_for_write`, unless the input already has `PARTITION_COLUMN`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_publish: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self._files = HadoopFileSystem(spark)
        self._on_publish = on_publish

    def exists(self) -> bool:
        return self.version_number() > 0

    def version_number(self) -> int:
        return self._latest().number

    def partitions(self) -> list[str]:
        return sorted(self._latest().folders)

    def note(self, key: str, default: Any = None) -> Any:
        return self._latest().notes.get(key, default)

    def schema(self) -> StructType:
        return self._latest().schema

    def locations(self) -> PartitionLocations:
        root = self._files.qualified(self.path)
        folders = self._latest().folders
        owned = {
            name: f"{root}/{folder}"
            for name, folder in folders.items()
            if folder.startswith(f"{DATA_DIR}/")
        }
        return PartitionLocations(
            owned,
            {name: folder for name, folder in folders.items() if name not in owned},
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        version = self._latest()
        if not version.number:
            raise TableNotFoundError(f"no table has been published at {self.path}")
        if not (column := version.notes.get(PARTITION_COLUMN_METADATA_KEY)):
            return self._scan(version, partitions)
        # Partitions from different writes have different parent directories, which Spark rejects by default.
        df = self._scan(
            version,
            partitions,
            basePath=f"{self.path}/{DATA_DIR}",
            ignoreInvalidPartitionPaths="true",
        )
        if PARTITION_COLUMN not in df.columns:
            return df
        return df.withColumn(
            column, col(PARTITION_COLUMN).try_cast(version.schema[column].dataType)
        ).drop(PARTITION_COLUMN)

    def read_in_slices(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like `read`, but with smaller tasks for sorting. The data compresses so well that default-sized tasks would spill."""
        df = self.read(partitions)
        version = self._latest()
        if (num_scans := scan_count(df)) <= 1:
            return df
        folders = (
            folder
            for name, folder in version.folders.items()
            if partitions is None or name in partitions
        )
        files = [
            without_globbing(file)
            for folder in folders
            for file in self._files.data_files(self._locate(folder))
        ]
        file_groups = (
            files[offset::num_scans] for offset in range(min(num_scans, len(files)))
        )
        return union_all(
            self.spark.read.schema(version.schema).parquet(*paths)
            for paths in file_groups
        )

    def read_all_files(self) -> DataFrame:
        """Read every data file in the table's data directory, including unreferenced files."""
        return self.spark.read.schema(self.schema()).parquet(
            without_globbing(f"{self.path}/{DATA_DIR}"), recursiveFileLookup=True
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist yet."""
        return (
            self.read() if self.exists() else self.spark.read.schema(schema).parquet()
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: Column | None = None,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the table with `df`, discarding the previous schema and commit metadata."""
        empty_version = Version(self._latest().number)
        self._publish(
            empty_version,
            df.drop(PARTITION_COLUMN).schema,
            self._write(df, partition_by),
            notes,
        )

    def append(
        self,
        df: DataFrame,
        partition: str | None = None,
        cleared: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Append `df` as a single partition and drop the partitions listed in `cleared`.

        Passing `partition` makes the write idempotent: a retry overwrites the same partition.
        """
        base_version = self._latest()
        ((write_id, folder),) = self._write(df, None).items()
        notes = {**(notes or {}), PARTITION_COLUMN_METADATA_KEY: None}
        self._publish(
            base_version, df.schema, {partition or write_id: folder}, notes, cleared
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partition_by: Column,
        cleared: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `cleared`.

        New columns are added to the schema; untouched partitions read them as null.
        """
        self._publish(
            self._latest(),
            df.drop(PARTITION_COLUMN).schema,
            self._write(df, partition_by),
            notes,
            cleared,
        )

    def rewrite(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply `transform` to each partition in which `filter_rows` matches a row. Both must preserve all columns.

        An adopted partition is rewritten into the table's own storage; the external data is not modified.
        """
        version = self._latest()
        if not version.folders:
            return
        affected_partitions = {
            name
            for (name,) in filter_rows(self._scan_labelled(version))
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }
        if not affected_partitions:
            return
        # Rewrite large partitions individually to avoid a shuffle and a sort.
        candidates = (
            affected_partitions
            if is_large(self._scan(version, affected_partitions))
            else ()
        )
        large_partitions = {
            name for name in candidates if is_large(self._scan(version, [name]))
        }
        written_folders = {}
        for name in sorted(large_partitions):
            (folder,) = self._write(
                transform(self._scan(version, [name])), None
            ).values()
            if (
                not self.spark.read.schema(version.schema)
                .parquet(without_globbing(self._locate(folder)))
                .isEmpty()
            ):
                written_folders[name] = folder
        if small_partitions := affected_partitions - large_partitions:
            partition_by = col(PARTITION_COLUMN)
            written_folders |= self._write(
                repartition_for_write(
                    transform(self._scan_labelled(version, small_partitions)),
                    partition_by,
                ),
                partition_by,
            )
        self._publish(
            version, version.schema, written_folders, None, affected_partitions
        )

    def adopt(self, parquet_path: str, schema: str) -> None:
        """Register external Parquet data as a partition, without copying or modifying it."""
        if not self._files.exists(parquet_path):
            raise TableNotFoundError(f"there is nothing to adopt at {parquet_path}")
        location = self._files.qualified(parquet_path)
        self._publish(
            self._latest(),
            StructType.fromDDL(schema),
            {location: location},
            {PARTITION_COLUMN_METADATA_KEY: None},
        )

    def superseded_folders(self, cutoff: datetime = datetime.max) -> list[str]:
        """List table-owned directories that have been unreferenced since `cutoff`. Do not call during a write."""
        version = self._latest()
        referenced = set(version.folders.values())
        while (
            version.number > 1 and datetime.fromisoformat(version.published_at) > cutoff
        ):
            version = self._version(version.number - 1)
            referenced.update(version.folders.values())
        owned = []
        for write_dir in self._files.entries(f"{self.path}/{DATA_DIR}"):
            partitions = [
                f"{DATA_DIR}/{write_dir.name}/{entry.name}"
                for entry in self._files.folders(write_dir.path)
            ]
            owned += (
                partitions
                if referenced.intersection(partitions)
                else [f"{DATA_DIR}/{write_dir.name}"]
            )
        return [self._locate(folder) for folder in owned if folder not in referenced]

    def clean_up(self, cutoff: datetime) -> CleanupResult:
        """Delete the `superseded_folders` written by this process, and report the rest."""
        bytes_freed, skipped_folders = 0, []
        for folder in self.superseded_folders(cutoff):
            size = self._files.size(folder)
            if self._files.remove_if_own(folder):
                bytes_freed += size
            else:
                skipped_folders.append(folder)
        return CleanupResult(bytes_freed, skipped_folders)

    def _scan(
        self, version: Version, partitions: Collection[str] | None, **options: str
    ) -> DataFrame:
        selected_partitions = [
            name for name in version.folders if partitions is None or name in partitions
        ]
        folders = [
            without_globbing(self._locate(version.folders[name]))
            for name in selected_partitions
        ]
        return (
            self.spark.read.schema(version.schema).options(**options).parquet(*folders)
        )

    def _scan_labelled(
        self, version: Version, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Scan the table and add each row's partition name, derived from its source file path."""
        owned, adopted = (
            {self._files.uri(path): name for name, path in locations.items()}
            for locations in self.locations()
        )
        file_path = col("_metadata.file_path")
        adopted_matches = (
            when(concat(file_path, lit("/")).startswith(f"{uri}/"), uri)
            for uri in adopted
        )
        folder = coalesce(*adopted_matches, regexp_replace(file_path, "/[^/]*$", ""))
        partitions_df = create_local_df(
            self.spark,
            (owned | adopted).items(),
            f"_folder string, {PARTITION_COLUMN} string",
        )
        joined_df = lookup(
            self._scan(version, partitions).withColumn("_folder", folder),
            partitions_df,
            "_folder",
        )
        unknown_folder_error = raise_error(
            concat(lit("the scan returned a folder that is no partition: "), "_folder")
        )
        return joined_df.withColumn(
            PARTITION_COLUMN, coalesce(PARTITION_COLUMN, unknown_folder_error)
        ).drop("_folder")

    def _version(self, number: int) -> Version:
        return (
            Version(**json.loads(self._files.read_text(self._version_file(number))))
            if number
            else Version()
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010}.json"

    def _latest(self) -> Version:
        """Binary search the contiguous version numbers for the latest. Streaming creates too many versions to list."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return self._version(
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _locate(self, folder: str) -> str:
        """Resolve a manifest path. Table-owned paths are relative, so that the table can be moved or copied."""
        return f"{self.path}/{folder}" if folder.startswith(f"{DATA_DIR}/") else folder

    def _write(self, df: DataFrame, partition_by: Column | None) -> dict[str, str]:
        """Write to a new directory and return the relative path of each partition written."""
        write_id = uuid.uuid4().hex
        folder = f"{DATA_DIR}/{write_id}"
        if partition_by is None:
            df.write.options(**PARQUET_WRITE_OPTIONS).parquet(self._locate(folder))
        else:
            partitioned_df = (
                df
                if PARTITION_COLUMN in df.columns
                else repartition_for_write(df, partition_by)
            )
            partitioned_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
                self._locate(folder), partitionBy=PARTITION_COLUMN
            )
        partition_dirs = (
            [] if partition_by is None else self._files.folders(self._locate(folder))
        )
        self._files.record_as_own(
            [
                self._files.qualified(self._locate(folder)),
                *(entry.path for entry in partition_dirs),
            ]
        )
        if partition_by is None:
            return {write_id: folder}
        return {
            unquote(
                entry.name.removeprefix(f"{PARTITION_COLUMN}=")
            ): f"{folder}/{entry.name}"
            for entry in partition_dirs
        }

    def _publish(
        self,
        base_version: Version,
        schema: StructType,
        folders: Mapping[str, str],
        notes: CommitMetadata | None,
        cleared: Collection[str] = (),
    ) -> None:
        existing_types = {
            column.name: column.dataType.simpleString()
            for column in base_version.schema
        }
        for column in schema:
            if (
                column.name in existing_types
                and existing_types[column.name] != column.dataType.simpleString()
            ):
                raise SchemaMismatchError(
                    f"{self.path} stores {column.name} as {existing_types[column.name]}"
                )
        retained_folders = {
            name: folder
            for name, folder in base_version.folders.items()
            if name not in cleared
        }
        version = Version(
            number=base_version.number + 1,
            columns=base_version.columns
            + [
                column.jsonValue()
                for column in schema
                if column.name not in existing_types
            ],
            folders={**retained_folders, **folders},
            notes={**base_version.notes, **(notes or {})},
            published_at=utc_now().isoformat(),
        )
        try:
            self._files.publish_text(
                self._version_file(version.number), json.dumps(asdict(version))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed while this write was running"
            ) from error
        log.info("published version %d of %s", version.number, self.path)
        if self._on_publish:
            self._on_publish(self)
