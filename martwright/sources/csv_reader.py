"""Read multiple CSV files with headers as strings, numbering the records in file order.

Spark's CSV reader expects the same header in every file, does not number records, and reads each
file in a single task when multiline fields are enabled. The feeds need per-file headers, record
numbers and parallel reads, so files are read as splittable text instead:

1. A split cannot know whether it starts inside a quoted field, so the task that scans it numbers
   its records for both initial quote states.
2. One summary row per split, processed in file order, determines the actual initial state and the
   number of preceding records.
3. The few multiline records are reassembled; no other lines are shuffled.

Outside quotes, LF, CRLF and a lone CR all terminate a record.
A path may also be a directory of part files that each start with the header. It is treated as one
file, ordered by part file name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Iterator, NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    get,
    is_valid_utf8,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    right,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.errors import UnreadableFileError
from martwright.functions import csv
from martwright.operators.joins import lookup
from martwright.runtime.files import HadoopFileSystem, without_globbing
from martwright.runtime.frames import create_local_df, union_all
from martwright.runtime.scratch import materialize

FILE_NOT_FOUND_ERROR = "source file not found"
NO_HEADER_ERROR = "the file has no header"
TOO_LONG = "a record is too long; a quote may be out of place"
MAX_RECORD_BYTES = 16 << 20
SNIFF_BYTES = 8192
# The full text is materialized twice: once as lines and once as records.
TEXT_COMPRESSION = "zstd"

_SPLIT_KEY = ["file_no", "part_no", "split_start"]
_QUOTE_STATE_COLUMNS = {False: "if_outside", True: "if_inside"}


@dataclass(frozen=True)
class CsvFile:
    """Metadata for one scanned file. `problem` holds the error message if the file is unreadable."""

    header: tuple[str, ...] = ()
    record_count: int = 0
    problem: str | None = None


class CsvScan(NamedTuple):
    """Scan result: `files` in input path order, and the `records` of the readable files.

    `records` has the columns `file_no` (index into `files`), `record_no` (1-based within the file) and
    `fields` (a variable-length array, with null markers replaced by null).
    """

    files: list[CsvFile]
    records: DataFrame


def scan_csv(
    spark: SparkSession, paths: Sequence[str], max_record_bytes: int = MAX_RECORD_BYTES
) -> CsvScan:
    """Scan all files together, reporting unreadable files without failing the others.

    A record larger than `max_record_bytes` is never assembled or truncated; its file is reported as unreadable.
    """
    fs = HadoopFileSystem(spark)
    parts_by_file = {file_no: fs.data_files(path) for file_no, path in enumerate(paths)}
    errors = {
        file_no: FILE_NOT_FOUND_ERROR
        for file_no, path in enumerate(paths)
        if not (parts_by_file[file_no] or fs.exists(path))
    }
    lines_df, read_errors = _read_lines(spark, parts_by_file)
    splits_df, parse_errors = _resolve_split_states(lines_df)
    errors |= read_errors | parse_errors

    assembled_df = _assemble_records(
        lines_df.filter(~col("file_no").isin(*errors)), splits_df, max_record_bytes
    )
    records_df = materialize(assembled_df, compression=TEXT_COMPRESSION)
    metadata = _collect_file_metadata(records_df) | {
        file_no: CsvFile(problem=message) for file_no, message in errors.items()
    }
    csv_files = [
        metadata.get(file_no, CsvFile(problem=NO_HEADER_ERROR))
        for file_no in range(len(paths))
    ]
    is_readable = col("file_no").isin(
        [file_no for file_no, file in enumerate(csv_files) if not file.problem]
    )
    return CsvScan(
        csv_files,
        records_df.filter(is_readable & ~col("is_header")).select(
            "file_no", "record_no", "fields"
        ),
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one file into string columns named by its header, plus `record_no`."""
    (file,), records_df = scan_csv(spark, [path])
    if file.problem:
        raise UnreadableFileError(f"{path}: {file.problem}")
    columns = [
        get("fields", index).alias(name) for index, name in enumerate(file.header)
    ]
    return records_df.select(*columns, "record_no")


def _read_lines(
    spark: SparkSession, parts_by_file: dict[int, list[str]]
) -> tuple[DataFrame, dict[int, str]]:
    """Materialize the lines of all files, skipping and reporting any file that fails to read.

    Split boundaries depend on the number of executors, so without materialization a second
    scan could split the files differently.
    """
    fs = HadoopFileSystem(spark)
    errors: dict[int, str] = {}
    while True:
        remaining = {
            file_no: paths
            for file_no, paths in parts_by_file.items()
            if file_no not in errors
        }
        try:
            return (
                materialize(
                    _scan_lines(spark, remaining), compression=TEXT_COMPRESSION
                ),
                errors,
            )
        except (Py4JJavaError, PySparkException) as error:
            failure_messages = "\n".join(
                line for line in str(error).splitlines() if "FAILED_READ_FILE" in line
            )
            new_errors = {
                file_no: f"could not read {path}"
                for file_no, paths in remaining.items()
                for path in paths
                if urlparse(fs.uri(path)).path in failure_messages
            }
            if not new_errors:
                raise
            errors |= new_errors


def _scan_lines(spark: SparkSession, parts_by_file: dict[int, list[str]]) -> DataFrame:
    """Return each `line` in file order with its `ending` (CR or LF). For CRLF, the CR may remain in `line`."""
    fs = HadoopFileSystem(spark)
    separators = {
        file_no: _detect_line_separator(fs, paths[0])
        for file_no, paths in parts_by_file.items()
        if paths
    }

    def scan_with_separator(line_sep: str) -> DataFrame:
        paths = [
            path
            for file_no, file_sep in separators.items()
            if file_sep == line_sep
            for path in parts_by_file[file_no]
        ]
        # Override the session config so that an unreadable file fails instead of being silently truncated.
        reader = spark.read.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        return reader.text(list(map(without_globbing, paths)), lineSep=line_sep).select(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_block_start").alias("split_start"),
            is_valid_utf8("value").alias("is_text"),
            explode(csv.split_terminated_lines(col("value"), line_sep)).alias("ended"),
        )

    lines_df = union_all(
        map(scan_with_separator, {"\n", *separators.values()})
    ).withColumns(
        {"line": left("ended", length("ended") - 1), "ending": right("ended", lit(1))}
    )
    part_rows = [
        (file_no, part_no, fs.uri(path))
        for file_no in parts_by_file
        for part_no, path in enumerate(parts_by_file[file_no])
    ]
    parts_df = create_local_df(spark, part_rows, "file_no int, part_no int, uri string")
    unlisted_file_error = raise_error(
        concat(lit("the scan returned a file that was not listed: "), "uri")
    )
    joined_df = lookup(_with_both_quote_states(lines_df), parts_df, "uri")
    return joined_df.withColumn(
        "file_no", coalesce("file_no", unlisted_file_error)
    ).drop("uri")


def _detect_line_separator(fs: HadoopFileSystem, path: str) -> str:
    """Detect the line separator to split on. A wrong guess yields the same records but loses parallelism."""
    try:
        sample = fs.head(path, SNIFF_BYTES).replace(b"\r\n", b"\n")
    except Py4JJavaError:
        return "\n"
    return "\r" if sample.count(b"\r") > sample.count(b"\n") else "\n"


def _with_both_quote_states(lines_df: DataFrame) -> DataFrame:
    """Annotate each line for both initial states of its split: outside quotes and inside quotes.

    Each state records whether the line `continues` a record, whether it `ends_inside` quotes, and how many
    records have `begun` in the split so far. `lines_df` must come directly from the scan.
    """
    line = col("line")
    transitions = struct(
        xxhash64("uri", "split_start").alias("split"),
        csv.ends_inside_quotes(line, starts_inside=False).alias("from_outside"),
        csv.ends_inside_quotes(line, starts_inside=True).alias("from_inside"),
        "is_empty",
    )
    numbered_df = lines_df.withColumns(
        {"line_no": monotonically_increasing_id(), "is_empty": csv.is_empty_line(line)}
    )
    annotated_df = numbered_df.withColumn("cases", _propagate_quote_state(transitions))
    return annotated_df.select(
        "uri",
        "split_start",
        "line_no",
        "line",
        "ending",
        "is_empty",
        "is_text",
        "cases.*",
    )


def _propagate_quote_state(transitions: Column) -> Column:
    """Propagate the quote state across a task's lines. A window function would shuffle and sort all the text.

    Each line preserves, toggles or unconditionally sets the state. The current state is therefore the last one
    set (or the split's initial state), toggled once per toggling line since. Only flags are sent to Python.
    """
    state_columns = list(_QUOTE_STATE_COLUMNS.values())
    state_fields = ["continues", "ends_inside", "begun"]

    def compute_quote_states(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_split_id, states = None, []
        for batch in batches:
            split_ids, *flags = (
                column.to_numpy(zero_copy_only=False) for column in batch.flatten()
            )
            chunks = []
            for indices in np.split(
                np.arange(len(split_ids)),
                np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
            ):
                if split_ids[indices[0]] != last_split_id:
                    last_split_id = split_ids[indices[0]]
                    states = [(False, 0), (True, 0)]
                from_outside, from_inside, is_empty = (flag[indices] for flag in flags)
                toggle_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
                last_set_index = np.maximum.accumulate(
                    np.where(from_outside == from_inside, np.arange(len(indices)), -1)
                )
                state_arrays = []
                for in_quotes, record_count in states:
                    ends_inside = (
                        np.where(
                            last_set_index < 0,
                            in_quotes,
                            (from_outside ^ toggle_parity)[last_set_index],
                        )
                        ^ toggle_parity
                    )
                    is_continuation = np.append(in_quotes, ends_inside[:-1])
                    state_arrays.append(
                        [
                            is_continuation,
                            ends_inside,
                            record_count + np.cumsum(~is_continuation & ~is_empty),
                        ]
                    )
                states = [
                    (ends_inside[-1], record_counts[-1])
                    for _, ends_inside, record_counts in state_arrays
                ]
                structs = [
                    pa.StructArray.from_arrays(arrays, state_fields)
                    for arrays in state_arrays
                ]
                chunks.append(pa.StructArray.from_arrays(structs, state_columns))
            yield pa.concat_arrays(chunks)

    return_type = ", ".join(
        f"{name} struct<continues boolean, ends_inside boolean, begun long>"
        for name in state_columns
    )
    return arrow_udf(compute_quote_states, return_type).asNondeterministic()(
        transitions
    )


def _resolve_split_states(lines_df: DataFrame) -> tuple[DataFrame, dict[int, str]]:
    """Resolve each split's initial quote state and record offset from one summary row per split."""
    end_states = [
        struct(
            max_by(f"{state_column}.ends_inside", "line_no"),
            F.max(f"{state_column}.begun"),
        ).alias(state_column)
        for state_column in _QUOTE_STATE_COLUMNS.values()
    ]
    summaries_df = lines_df.groupBy(*_SPLIT_KEY).agg(
        bool_and("is_text").alias("is_text"), *end_states
    )
    resolved_splits, errors, part_offsets = [], {}, {}
    for (file_no, _), splits in groupby(
        sorted(summaries_df.collect()), key=lambda split: split[:2]
    ):
        in_quotes, record_count = False, 0
        for split in splits:
            resolved_splits.append(
                (*split[:3], in_quotes, record_count, part_offsets.get(file_no, 0))
            )
            in_quotes, split_record_count = split[_QUOTE_STATE_COLUMNS[in_quotes]]
            record_count += split_record_count
            if not split.is_text:
                errors[file_no] = "the file is not UTF-8 text"
        if in_quotes:
            errors[file_no] = "a quoted field is never closed"
        part_offsets[file_no] = part_offsets.get(file_no, 0) + max(record_count - 1, 0)
    schema = "file_no int, part_no int, split_start long, inside boolean, begun_before long, in_earlier_parts long"
    return create_local_df(lines_df.sparkSession, resolved_splits, schema), errors


def _assemble_records(
    lines_df: DataFrame, splits_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Assemble lines into records and parse their `fields`, which is null for records over `max_bytes`."""
    quote_state = when(col("inside"), col("if_inside")).otherwise(col("if_outside"))
    index_in_part = col("begun_before") + quote_state["begun"] - 1
    numbered_df = lookup(lines_df, splits_df, _SPLIT_KEY, "inner").withColumns(
        {
            "is_header": index_in_part == 0,
            "record_no": col("in_earlier_parts") + index_in_part,
            "is_fragment": quote_state["continues"] | quote_state["ends_inside"],
        }
    )
    record_key = ["file_no", "part_no", "is_header", "record_no"]
    line_bytes = octet_length("line") + 1
    single_line_df = numbered_df.filter(~col("is_fragment") & ~col("is_empty"))
    single_line_df = single_line_df.select(
        *record_key, when(line_bytes <= max_bytes, col("line")).alias("line")
    )

    # Sum the sizes first, so that the lines between two stray quotes are never collected into an oversized row.
    fragments_df = numbered_df.filter("is_fragment")
    oversized_df = (
        fragments_df.groupBy(*record_key)
        .agg(F.sum(line_bytes).alias("bytes"))
        .filter(col("bytes") > max_bytes)
    )
    text = concat_ws("", "line", when(quote_state["ends_inside"], col("ending")))
    fragment = struct("split_start", "line_no", text.alias("text"))
    sorted_fragments = sort_array(collect_list(when(col("bytes").isNull(), fragment)))
    multiline_df = lookup(fragments_df, oversized_df, record_key).groupBy(*record_key)
    multiline_df = multiline_df.agg(
        nullif(array_join(sorted_fragments["text"], ""), lit("")).alias("line")
    )
    records_df = single_line_df.unionByName(multiline_df).select(
        *record_key, csv.split_fields(col("line")).alias("fields")
    )
    fields = col("fields")
    values = when(col("is_header"), fields).otherwise(csv.replace_null_markers(fields))
    return records_df.withColumns(
        {"fields": values, "width": csv.populated_width(fields)}
    )


def _collect_file_metadata(records_df: DataFrame) -> dict[int, CsvFile]:
    file_stats_df = records_df.groupBy("file_no").agg(
        collect_set(when(col("is_header"), col("fields"))).alias("headers"),
        bool_or(col("fields").isNull()).alias("has_long_record"),
        F.max("record_no").alias("record_count"),
        F.max("width").alias("width"),
        max_by("record_no", "width").alias("widest_record"),
    )
    return {
        stats.file_no: _parse_file_metadata(stats) for stats in file_stats_df.collect()
    }


def _parse_file_metadata(stats: Row) -> CsvFile:
    if stats.has_long_record:
        return CsvFile(problem=TOO_LONG)
    header, *other_headers = stats.headers
    if other_headers:
        return CsvFile(problem="the parts of the file have different headers")
    if stats.width > len(header):
        return CsvFile(
            problem=f"record {stats.widest_record} has more fields than the header"
        )
    return CsvFile(_disambiguate_column_names(header), stats.record_count)


def _disambiguate_column_names(header: Sequence[str]) -> tuple[str, ...]:
    """Add a suffix to duplicate column names, so that no field is lost to a name collision."""
    names: list[str] = []
    for name in header:
        while name in names:
            name += ".1"
        names.append(name)
    return tuple(names)
