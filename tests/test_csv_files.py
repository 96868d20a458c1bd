"""Tests for the CSV reader and writer. The malformed files are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
from random import Random

import pytest

from martwright.errors import UnreadableFileError
from martwright.functions.csv import NULL_MARKERS
from martwright.runtime.files import BYTES_PER_CALL, HadoopFileSystem
from martwright.runtime.frames import create_local_df
from martwright.sources.csv_reader import (
    NO_HEADER_ERROR,
    FILE_NOT_FOUND_ERROR,
    TOO_LONG,
    read_csv,
    scan_csv,
)
from martwright.sources.csv_writer import read_exported_csv, write_csv
from tests.support import (
    SMALL_ARROW_BATCH_CONF,
    rows_moved,
    settings,
    collect_sorted_tuples,
)

FIELDS = [
    "",
    "a",
    " b ",
    "NA",
    "x,y",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
    "\n",
    "\n\n \n",
    "a\r\nb",
    '",\n"',
    "å😀",
]


def write_and_scan_csv(spark, base_dir, contents: dict[str, bytes], paths=None):
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(content)
    files, records_df = scan_csv(
        spark, [str(base_dir / name) for name in paths or contents]
    )
    return files, collect_sorted_tuples(records_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_handles_split_boundaries_inside_quoted_fields(spark, tmp_path, line_end):
    rng = Random(7)
    records = [rng.choices(FIELDS, k=3) for _ in range(300)]
    records[150][1] = "a field longer than a split\n" * 30
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["a", "b", "c"], *records])

    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "97",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with settings(spark, small_split_conf | SMALL_ARROW_BATCH_CONF):
        (file,), actual = write_and_scan_csv(
            spark, tmp_path, {"big.csv": buffer.getvalue().encode()}
        )
    assert (file.header, file.record_count) == (("a", "b", "c"), 300)
    expected = [
        [None if field in NULL_MARKERS else field for field in record]
        for record in records
    ]
    assert actual == [
        (0, record_no, record) for record_no, record in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("usual", [b"\n", b"\r"])
def test_handles_mixed_line_endings_and_preserves_quoted_newlines(
    spark, tmp_path, usual
):
    content = b"a" + usual * 9 + b'1\r2\n3\r\n"4\r5\n6\r\n7\r"\r"\r\r\n\n"\n\r8'
    _, actual = write_and_scan_csv(
        spark, tmp_path, {"plain.csv": content, "packed.csv.gz": gzip.compress(content)}
    )
    assert [fields for _, _, fields in actual] == [
        ["1"],
        ["2"],
        ["3"],
        ["4\r5\n6\r\n7\r"],
        ["\r\r\n\n"],
        ["8"],
    ] * 2


def test_oversized_record_fails_only_its_own_file(spark, tmp_path):
    contents = {
        "stray": b'a\n"1\n' + b"2\n" * 600 + b'3"\n',
        "wide": b"a" * 1200,
        "sound": b'a\n"1\n2"\n',
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files, records_df = scan_csv(
        spark, [str(tmp_path / name) for name in contents], max_record_bytes=1000
    )
    assert [file.problem for file in files] == [TOO_LONG, TOO_LONG, None]
    assert collect_sorted_tuples(records_df) == [(2, 1, ["1\n2"])]


def test_shuffles_only_multiline_records(spark, tmp_path):
    (tmp_path / "large.csv").write_bytes(
        b"a,b\n" + (b'1,"x,y"\n\n' * 4999 + b'2,"two\nlines"\n') * 4
    )
    with rows_moved(spark) as metrics:
        (file,), _ = scan_csv(spark, [str(tmp_path / "large.csv")])
    assert file.record_count == 20_000
    assert 0 < metrics.shuffled < 100


@pytest.mark.parametrize("characters", [0, 1, BYTES_PER_CALL, BYTES_PER_CALL + 1])
def test_read_text_and_head_handle_chunk_boundaries(spark, tmp_path, characters):
    text = "漢" * characters
    path = tmp_path / "small"
    path.write_bytes(text.encode())
    assert HadoopFileSystem(spark).read_text(str(path)) == text
    for size in (0, 2, BYTES_PER_CALL, BYTES_PER_CALL + 1, 10 * BYTES_PER_CALL):
        assert HadoopFileSystem(spark).head(str(path), size) == text.encode()[:size]


def test_tolerates_nonstandard_csv(spark, tmp_path):
    content = (
        '\ufeff\n \nid,size\n1,12" wide\n\t\n2\n3,"N/A",,""\n4,a"b"c\n5,"x"y'.encode()
    )
    path = tmp_path / "a b [1] 100%.csv"
    path.write_bytes(content)
    records = collect_sorted_tuples(read_csv(spark, str(path)), "id", "size")
    assert records == [
        ("1", '12" wide'),
        ("2", None),
        ("3", None),
        ("4", 'a"b"c'),
        ("5", "xy"),
    ]


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    _, actual = write_and_scan_csv(
        spark, tmp_path, {"long.csv": b'id,text\n1,"' + b'a"",' * 200_000 + b'"\n'}
    )
    assert actual == [(0, 1, ["1", 'a",' * 200_000])]


def test_reports_unreadable_files_without_affecting_valid_files(spark, tmp_path):
    contents = {
        "empty.csv": b"",
        "overflow.csv": b"a,b\n1,2\n1,2,,3\n",
        "unclosed.csv": b'a,b\n1,"2\n3,4\n',
        "latin1.csv": b"a,b\n1,\xe5\n",
        "damaged.csv.gz": b"not gzip at all",
        "sound.csv.gz": gzip.compress(b"a,b\n1,2\n"),
    }
    files, actual = write_and_scan_csv(
        spark, tmp_path, contents, [*contents, "absent.csv"]
    )
    assert [file.problem for file in files] == [
        NO_HEADER_ERROR,
        "record 2 has more fields than the header",
        "a quoted field is never closed",
        "the file is not UTF-8 text",
        f"could not read file:{tmp_path}/damaged.csv.gz",
        None,
        FILE_NOT_FOUND_ERROR,
    ]
    assert actual == [(5, 1, ["1", "2"])]


def test_reads_directory_of_part_files_as_single_file(spark, tmp_path):
    contents = {
        "same/2": b"a\n3\n",
        "same/0": b"a\n1\na\n",
        "same/1": b"a\n",
        "same/_SUCCESS": b"x",
    }
    contents |= {"mixed/0": b"a\n1\n", "mixed/1": b"b\n2\n"}
    (_, mixed_header_file), actual = write_and_scan_csv(
        spark, tmp_path, contents, ["same", "mixed"]
    )
    assert actual == [(0, 1, ["1"]), (0, 2, ["a"]), (0, 3, ["3"])]
    assert "different headers" in mixed_header_file.problem


def test_read_csv_names_columns_from_header(spark, tmp_path):
    (tmp_path / "one.csv").write_text("id,id,name\n007,8,nan\n")
    (row,) = read_csv(spark, str(tmp_path / "one.csv")).collect()
    assert row.asDict() == {"id": "007", "id.1": "8", "name": None, "record_no": 1}
    with pytest.raises(UnreadableFileError, match=FILE_NOT_FOUND_ERROR):
        read_csv(spark, str(tmp_path / "other.csv"))


def test_export_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    df = create_local_df(
        spark, enumerate([*FIELDS, "\r", "#note", None]), "id int, text string"
    )
    write_csv(df, str(tmp_path / "export"))
    expected = [(row_id, text or None) for row_id, text in collect_sorted_tuples(df)]
    assert (
        collect_sorted_tuples(
            read_exported_csv(spark, str(tmp_path / "export"), "id int, text string")
        )
        == expected
    )

    records = []
    for part_file in (tmp_path / "export").glob("*.csv"):
        records += csv.DictReader(
            io.StringIO(part_file.read_bytes().decode(), newline="")
        )
    assert (
        sorted((int(record["id"]), record["text"] or None) for record in records)
        == expected
    )
