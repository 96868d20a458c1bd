"""Tests for suffix-array repetition metrics against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.queries import repetition_rules
from martwright.llm.repetition import (
    drop_repetitive,
    longest_repeat_lengths,
    repetition_profile,
)
from martwright.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    generate_text,
    load_sample_rows,
    words_of,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples


def find_repeated_ngram_positions(words: list[str], size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(size)
    }


def assert_repetition_metrics(text: str | None, profile) -> None:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_positions = find_repeated_ngram_positions(words, 3)
    five_gram_positions = find_repeated_ngram_positions(words, 5)
    assert (profile.n_words, profile.word_chars) == (len(words), sum(map(len, words)))
    assert profile.n_symbols == sum(character in "#*$%&|<>" for character in text or "")
    assert (profile.n_dup_lines, profile.n_repeat_words) == (
        len(lines) - len(set(lines)),
        len(trigram_positions),
    )
    assert profile.base_failed == (
        len(words) < 50 or 2 * len(trigram_positions) > len(words)
    )
    assert [
        pos for start, end in profile.repeated_spans for pos in range(start, end)
    ] == sorted(five_gram_positions)
    assert profile.covered_fraction * profile.word_chars == pytest.approx(
        sum(len(words[pos]) for pos in five_gram_positions)
    )
    assert not (profile.base_failed and profile.kept)


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=40), min_size=1, max_size=4))
def test_longest_repeat_lengths_match_brute_force(texts):
    def find_longest_repeat(text: str, pos: int) -> int:
        other_suffixes = [
            text[start:] for start in range(len(text) + 1) if start != pos
        ]
        sizes = range(len(text) - pos + 1)
        return max(
            size
            for size in sizes
            if any(
                suffix.startswith(text[pos : pos + size]) for suffix in other_suffixes
            )
        )

    actual = longest_repeat_lengths(
        split_words(pa.array([" ".join(text) for text in texts]))
    )
    assert actual.tolist() == [
        find_longest_repeat(text, pos) for text in texts for pos in range(len(text))
    ]


def test_metrics_on_edge_case_texts(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 100_000,
        *("".join(rng.choices("ab#é  \n", k=400)) for _ in range(30)),
    ]
    for text, profile in zip(
        texts, apply_to_texts(spark, texts, repetition_profile("text"))
    ):
        assert_repetition_metrics(text, profile)


def test_query_on_sample_documents(spark):
    texts = dict(load_sample_rows())
    rows = repetition_rules(spark, get_sample_data_dir("sf0.001")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert_repetition_metrics(texts[row.doc_id], row)


def test_each_threshold_rejects_texts_that_pass_base_rules(spark):
    texts = [
        f"{generate_text(20, 1)} {generate_text(300, 2)} {generate_text(20, 1)}",
        f"{generate_text(46, 1)} {generate_text(100, 2)} {generate_text(46, 1)}",
        f"{generate_text(201, 1)} {generate_text(3000, 2)} {generate_text(201, 1)}",
    ]
    profiles = apply_to_texts(spark, texts, repetition_profile("text"))
    actual = [
        (profile.base_failed, profile.longest_repeat, profile.kept)
        for profile in profiles
    ]
    assert actual == [(False, 20, True), (False, 46, False), (False, 201, False)]


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (50, generate_text(60, 1)),
            (50, generate_text(60, 1)),
            (None, generate_text(50, 2)),
        ],
    )
    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.schema == docs_df.schema
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        (11,),
        (50,),
        (50,),
    ]
    assert drop_repetitive(make_documents_df(spark, [])).count() == 0
