"""Tests for hash sharding against a reference implementation that splits buckets recursively."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from martwright.llm.queries import hashed_shards
from martwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    load_sample_rows,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples

ROWS = [(doc_id, generate_text(1 + doc_id % 12, doc_id)) for doc_id in range(600)]


def get_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def compute_reference_shards(
    bucket: list[tuple], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if (
        len(bucket) < 2
        or sum(get_size_bytes(text) for _, text, _ in bucket) <= max_bytes
    ):
        return {doc_id: f"b{prefix}" for doc_id, _, _ in bucket}
    child_buckets = (
        [row for row in bucket if f"{row[2] % 2**64:064b}"[len(prefix)] == bit]
        for bit in "01"
    )
    left, right = (
        compute_reference_shards(child, max_bytes, prefix + bit)
        for child, bit in zip(child_buckets, "01")
    )
    return left | right


@pytest.mark.parametrize("max_bytes", [70, 1500, 10**6])
def test_splits_only_oversized_buckets(spark, max_bytes):
    docs_df = make_documents_df(spark, ROWS)
    sharded_df = assign_shards(docs_df, max_bytes)
    expected = compute_reference_shards(
        docs_df.select("doc_id", "text", xxhash64("doc_id")).collect(), max_bytes
    )
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard_id") == sorted(
        expected.items()
    )
    assert not re.search("Python|Arrow", get_physical_plan(sharded_df))


def test_written_shards_respect_size_limit_with_skewed_keys(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *ROWS[:200],
        *[(7, "the same row again")] * 150,
        *[(None, None)] * 600,
    ]
    written_df = write_shards(
        make_documents_df(spark, rows), str(tmp_path / "shards"), max_bytes=500
    )
    actual = written_df.select("doc_id", "text", "shard_id").collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for shard_id in {row.shard_id for row in actual}:
        row_sizes = [
            get_size_bytes(row.text) for row in actual if row.shard_id == shard_id
        ]
        assert len(row_sizes) == 1 or sum(row_sizes) <= 500
        assert (
            len(list((tmp_path / "shards" / f"shard_id={shard_id}").glob("*.parquet")))
            == 1
        )


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )


def test_query_lists_every_document(spark):
    actual = collect_sorted_tuples(
        hashed_shards(spark, get_sample_data_dir("sf0.001")), "doc_id", "text_bytes"
    )
    assert actual == [
        (doc_id, len(text.encode())) for doc_id, text in sorted(load_sample_rows())
    ]
