"""Tests for language model scoring: unigram parity with SQL, probability normalization and held-out scores."""

from __future__ import annotations

from dataclasses import replace
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10

from martwright.llm import lm_scoring, maxent
from martwright.llm.lm_scoring import (
    END_TOKEN,
    Lexicon,
    ModelSettings,
    score_texts,
    train_language_model,
)
from martwright.llm.maxent import MaxentModel, Tokens
from martwright.llm.queries import is_held_out, language_model_scores, read_documents
from martwright.runtime.frames import create_local_df
from martwright.sql_specs import build_spec_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows, get_sample_data_dir

SMALL_MODEL_SETTINGS = ModelSettings(width=4, feature_rows=1024, frequent_words=40)


def assert_unigram_scores(scores_df: DataFrame, docs_df: DataFrame) -> None:
    connection = duckdb.connect()
    connection.register("documents", docs_df.select("doc_id", "text").toArrow())
    expected = connection.sql(build_spec_sql("unigram_scores")).to_arrow_table()
    assert_same_rows(scores_df.select(*expected.column_names), expected)


def test_query_matches_sql_and_outperforms_unigram_model_on_held_out_text(spark):
    scores_df = language_model_scores(spark, get_sample_data_dir("sf0.01"))
    assert_unigram_scores(
        scores_df, read_documents(spark, get_sample_data_dir("sf0.01"))
    )
    gains = [
        row.score - row.base_score for row in scores_df.filter("held_out").collect()
    ]
    assert np.mean(np.array(gains) > 0) > 0.9


def test_scores_edge_case_rows_when_most_words_use_rare_word_join(spark):
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((100 + seed, generate_text(50, seed).title()) for seed in range(40)),
        ],
    )
    scores_df = score_texts(
        docs_df,
        train_language_model(docs_df.filter(~is_held_out(10)), SMALL_MODEL_SETTINGS),
    )
    assert_unigram_scores(scores_df.withColumn("held_out", is_held_out(10)), docs_df)
    assert all(-np.inf < row.score < 0 for row in scores_df.collect())


def test_model_learns_word_order_and_skip_grams_and_probabilities_sum_to_one(spark):
    def generate_phrases(seed: int, endings: dict[str, str]) -> str:
        rng = Random(seed)
        return " ".join(
            f"{first} x{rng.random()} {endings[first]}"
            for first in rng.choices(list(endings), k=40)
        )

    train_endings = {"if": "then", "either": "or"}
    swapped_endings = {"if": "or", "either": "then"}
    train_df = make_documents_df(
        spark, [(seed, generate_phrases(seed, train_endings)) for seed in range(600)]
    )
    model = train_language_model(
        train_df, replace(SMALL_MODEL_SETTINGS, tokens_per_task=20_000)
    )
    scores_df = score_texts(
        make_documents_df(
            spark,
            [
                (1, generate_phrases(-1, train_endings)),
                (2, generate_phrases(-1, swapped_endings)),
            ],
        ),
        model,
    )
    matching_row, swapped_row = sorted(scores_df.collect())
    assert (
        matching_row.score > matching_row.base_score + 20
        and matching_row.score > swapped_row.score + 10
    )

    unigram = model.lexicon.unigram()
    all_outcomes = Tokens(
        np.tile([1, 2, 0], 16), np.repeat(np.arange(16), 3), np.full(16, 3)
    )
    gains = MaxentModel(unigram, model.weights).log10_gains(all_outcomes)[2::3]
    assert unigram.sum() == pytest.approx(1) and (
        unigram * 10**gains
    ).sum() == pytest.approx(1, abs=1e-5)


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_MODEL_SETTINGS)
    assert score_texts(make_documents_df(spark, []), model).collect() == []
    [row] = score_texts(make_documents_df(spark, [(1, "never seen")]), model).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (
        3,
        0,
        0,
        pytest.approx(0, abs=1e-6),
    )


def test_training_uses_scatter_add_only_for_duplicate_row_indices(monkeypatch):
    rng = np.random.default_rng(1)
    tokens = Tokens(
        rng.integers(50_000, size=5000), rng.integers(1024, size=5000), np.array([5000])
    )
    model = MaxentModel(
        np.full(1024, 1 / 1024), np.zeros((2, 3, 1 << 15, 32), np.float32)
    )
    update_counts = np.zeros(len(model.table), np.int64)
    add_spy = Mock(wraps=np.add)
    monkeypatch.setattr(maxent, "np", SimpleNamespace(**{**vars(np), "add": add_spy}))
    model.learn(tokens, update_counts, 0.1)
    scattered_bytes = sum(
        updates.nbytes
        for (target, _, updates), _ in add_spy.at.call_args_list
        if target is not update_counts
    )
    assert update_counts.sum() == 2 * 3 * 5000 and np.array_equal(
        model.table.any(axis=1), update_counts > 0
    )
    assert scattered_bytes < 0.1 * update_counts.sum() * model.table[0].nbytes


@pytest.mark.parametrize("distinct_rows", [1, 50, 6000])
def test_batched_updates_match_sequential_updates(distinct_rows):
    rng = np.random.default_rng(2)
    model = MaxentModel(
        np.full(16, 1 / 16), rng.standard_normal((2, 3, 1024, 4), np.float32)
    )
    expected = model.table.copy()
    for size in (3 * maxent.TOKENS_PER_BATCH, 3, 900):
        row_indices = rng.integers(distinct_rows, size=size)
        updates = rng.standard_normal((size, 4), np.float32)
        model._add_steps(row_indices, model.table[row_indices], updates)
        for row_index, update in zip(row_indices, updates):
            expected[row_index] += update
    assert np.array_equal(model.table, expected)


def test_batches_share_frequent_word_lookup_without_changing_scores(monkeypatch):
    frequent_words = [END_TOKEN, "ka", "line", "one"]
    lexicon = Lexicon(pa.array(frequent_words), np.array([9, 7, 5, 3]), 30, 8, 16)
    weights = np.random.default_rng(3).standard_normal((2, 3, 1024, 4), np.float32)
    batches = [
        pa.record_batch({"doc_id": [1, 2], "text": [text or "", " one "]})
        for text in EDGE_CASE_TEXTS
    ]
    monkeypatch.setattr(pc, "index_in", Mock(wraps=pc.index_in))

    def collect_scores(*input_batches: pa.RecordBatch) -> list[dict]:
        scored_batches = lm_scoring._score_batches(
            iter(input_batches), lexicon, weights
        )
        return [
            row
            for scored_batch in scored_batches
            for row in pa.table(scored_batch).to_pylist()
        ]

    combined_scores = collect_scores(*batches)
    assert pc.index_in.call_count == 1
    assert combined_scores == [
        row for batch in batches for row in collect_scores(batch)
    ]
    for row, text in zip(combined_scores[::2], EDGE_CASE_TEXTS, strict=True):
        assert row["n_tokens"] == len(words_of(text)) + 1
        assert row["rare"] == [
            word for word in words_of(text) if word not in frequent_words
        ]

    monkeypatch.setattr(lm_scoring, "LOOKUP_BYTES", 1000)
    pc.index_in.reset_mock()
    assert collect_scores(*batches) == combined_scores and pc.index_in.call_count == 3


def test_rare_word_aggregation_is_exact_beyond_long_range(spark):
    counts_df = create_local_df(
        spark, [("0", 1), ("1", 7), ("2", 10**17)], "word string, count long"
    )
    repeated_words_df = spark.range(20_000).select(
        (col("id") % 3).alias("row"), (col("id") % 5).cast("string").alias("word")
    )
    words_df = repeated_words_df.union(
        create_local_df(spark, [(3, "unknown")], "row long, word string")
    )
    log_count = log10(coalesce("count", lit(0)) + 0.1).cast("decimal(18, 15)")
    expected_df = (
        words_df.join(counts_df, "word", "left")
        .groupBy("row")
        .agg(count("count"), F.sum(log_count))
    )
    assert sorted(
        lm_scoring._aggregate_rare_words(words_df, counts_df).collect()
    ) == sorted(expected_df.collect())
