"""Tests for table commits and key-based merges."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from martwright.errors import (
    ConcurrentWriteError,
    DuplicateKeyError,
    SchemaMismatchError,
    TableNotFoundError,
)
from martwright.operators.merge import Partitioning, merge_into, upsert
from martwright.runtime.frames import create_local_df
from martwright.sources.table import Table
from tests.support import Stopped, stopping_before_publishing, collect_sorted_tuples

PARTITION_BY_PART = Partitioning("part", lambda part: part)


@pytest.fixture
def rows(spark):
    return (
        lambda *records, schema="id string, part string, amount int": create_local_df(
            spark, records, schema
        )
    )


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "table [1]"))
    table.replace(
        rows(("a", "1/x", 1), ("b", "2", 2), ("c", "3", 3), (None, "3", 4)),
        PARTITION_BY_PART.expression,
    )
    return table


def test_table_does_not_exist_before_first_commit(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert not table.exists()
    assert table.read_or_empty("id int").collect() == []
    with pytest.raises(TableNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(snapshot_df.select("id").filter("id = 'a'"))
    assert snapshot_df.count() == 4
    assert collect_sorted_tuples(table.read()) == [("a",)]
    assert len(table.superseded_folders()) == 1


def test_table_can_be_moved_after_multiple_commits(table, rows, tmp_path):
    for version in range(2, 10):
        table.append(
            rows(("d", "4", version)), partition="x", notes={"version": version}
        )
        assert table.note("version") == version
    moved_table = Table(table.spark, str(Path(table.path).rename(tmp_path / "moved")))
    assert collect_sorted_tuples(moved_table.read(["2", "x"]), "amount") == [(2,), (9,)]


def test_append_to_named_partition_is_idempotent(table, rows):
    for partition in ("x", "x", None, None):
        table.append(rows(("d", "4", 5)), partition=partition)
    assert table.read().filter("id = 'd'").count() == 3


def test_column_type_change_requires_full_overwrite(table, rows):
    string_amount_df = rows(
        ("d", "4", "five"), schema="id string, part string, amount string"
    )
    with pytest.raises(SchemaMismatchError, match="amount as int"):
        table.append(string_amount_df)
    table.replace(string_amount_df)
    assert collect_sorted_tuples(table.read()) == [("d", "4", "five")]


def test_external_data_is_read_in_place_and_excluded_from_cleanup(
    table, rows, tmp_path
):
    external_path = str(tmp_path / "outside")
    with pytest.raises(TableNotFoundError):
        table.adopt(external_path, "id string")
    rows(("d", "4", 5)).write.parquet(external_path)
    for _ in range(2):
        table.adopt(external_path, "id string")
    assert table.read().count() == 5
    table.replace(rows())
    assert all(folder.startswith(table.path) for folder in table.superseded_folders())


def test_concurrent_write_rejects_later_commit(table, rows, monkeypatch):
    original_write = table._write

    def write_after_concurrent_commit(*args):
        Table(table.spark, table.path).append(rows(("fast", "4", 5)))
        return original_write(*args)

    monkeypatch.setattr(table, "_write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("slow", "4", 5)))
    assert collect_sorted_tuples(table.read().filter("part = '4'"), "id") == [("fast",)]


def test_merge_moves_row_and_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.read(["3"]).inputFiles()
    merge_into(table, rows(("a", "2", 10), ("d", None, 5)), ["id"], PARTITION_BY_PART)
    assert collect_sorted_tuples(table.read()) == [
        (None, "3", 4),
        ("a", "2", 10),
        ("b", "2", 2),
        ("c", "3", 3),
        ("d", None, 5),
    ]
    assert table.partitions() == ["2", "3", "other"]
    assert table.read(["3"]).inputFiles() == unaffected_files
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "_partition=1%2Fx",
        "_partition=2",
    ]


@pytest.mark.parametrize(
    ("nulls_match", "amounts"), [(False, [(4,), (40,)]), (True, [(40,)])]
)
def test_null_keys_match_only_in_null_safe_merge(table, rows, nulls_match, amounts):
    merge_into(
        table, rows((None, "2", 40)), ["id"], PARTITION_BY_PART, nulls_match=nulls_match
    )
    assert collect_sorted_tuples(table.read().filter("id IS NULL"), "amount") == amounts


@pytest.mark.parametrize(("key", "nulls_match"), [("a", False), (None, True)])
def test_merge_rejects_duplicate_source_keys(table, rows, key, nulls_match):
    original_rows = collect_sorted_tuples(table.read())
    with pytest.raises(DuplicateKeyError):
        merge_into(
            table,
            rows((key, "2", 10), (key, "3", 11)),
            ["id"],
            PARTITION_BY_PART,
            nulls_match=nulls_match,
        )
    assert collect_sorted_tuples(table.read()) == original_rows


def test_merge_deletes_row_that_fails_keep_condition(table, rows):
    merge_into(
        table, rows(("b", "2", 0)), ["id"], PARTITION_BY_PART, keep=col("amount") > 0
    )
    assert collect_sorted_tuples(table.read(), "id") == [(None,), ("a",), ("c",)]


def test_merge_is_atomic_and_idempotent(table, rows):
    original_rows = collect_sorted_tuples(table.read())
    changes_df = rows(("a", "2", 10), ("d", "2", 5))
    with stopping_before_publishing(table.name), pytest.raises(Stopped):
        merge_into(table, changes_df, ["id"], PARTITION_BY_PART)
    assert collect_sorted_tuples(table.read()) == original_rows
    for _ in range(2):
        merge_into(table, changes_df, ["id"], PARTITION_BY_PART)
        assert collect_sorted_tuples(table.read(), "id", "amount") == [
            (None, 4),
            ("a", 10),
            ("b", 2),
            ("c", 3),
            ("d", 5),
        ]


def test_merge_schema_evolution_is_additive(table, rows):
    changes_df = rows(
        ("b", "2", "x"), ("d", "2", "y"), schema="id string, part string, tag string"
    )
    merge_into(table, changes_df, ["id"], PARTITION_BY_PART)
    merged_rows = collect_sorted_tuples(
        table.read().dropna(subset="id"), "id", "amount", "tag"
    )
    assert merged_rows == [
        ("a", 1, None),
        ("b", 2, "x"),
        ("c", 3, None),
        ("d", None, "y"),
    ]


def test_upsert_preserves_target_column_type(rows):
    merged_df = upsert(
        rows(("a", "1", 1)),
        rows(("a", "1", 2), schema="id string, part string, amount bigint"),
        ["id"],
    )
    assert dict(merged_df.dtypes)["amount"] == "int"
