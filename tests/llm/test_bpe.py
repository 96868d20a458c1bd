"""Tests for BPE encoding against tiktoken and for the encode/decode round trip."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
import tiktoken

from martwright.errors import MartwrightError
from martwright.llm import bpe
from martwright.llm.queries import MULTILINGUAL_RANKS, bpe_round_trip, tokenizer_file
from martwright.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    load_sample_rows,
)
from tests.support import (
    SMALL_ARROW_BATCH_CONF,
    get_sample_data_dir,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.read(tokenizer_file(MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    pattern = bpe.WORD_PATTERN.pattern
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "MAX_COMMON_WORDS", 2000)
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("aaeth's 0 é漢🙂.\n\t\xa0\u2003\x1d", k=300))
        for _ in range(100)
    ]
    long_words = [
        generate_text(size, size).replace(" ", "") for size in (90, 100, 110, 3000)
    ]
    tied_merge_texts = [
        char * size for char in "a =" for size in (*range(1, 20), 511, 512, 513)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*random_texts, *long_words, *tied_merge_texts], 100),
    ]
    encoded_df = bpe.encode(make_documents_df(spark, rows).coalesce(2), vocabulary)
    with settings(spark, SMALL_ARROW_BATCH_CONF):
        actual = encoded_df.withColumn("bytes", bpe.decode("ids", vocabulary)).collect()
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_round_trip_query_returns_expected_digests(spark, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sorted(load_sample_rows())
    ]
    assert (
        collect_sorted_tuples(bpe_round_trip(spark, get_sample_data_dir("sf0.001")))
        == expected
    )


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(
    spark, vocabulary
):
    ids_df = create_local_df(
        spark,
        [(None,), ([],), ([vocabulary.ranks[b"\xe6"]],), ([-1, None, 10**6],)],
        "ids array<int>",
    )
    assert collect_sorted_tuples(ids_df.select(bpe.decode("ids", vocabulary))) == [
        (None,),
        (b"",),
        (b"\xe6",),
        ("\ufffd".encode() * 3,),
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []
    with pytest.raises(MartwrightError, match="256 single bytes"):
        bpe.Vocabulary({b"a": 0})
