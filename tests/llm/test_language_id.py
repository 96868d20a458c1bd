"""Tests for language identification on held-out data and on mixtures of three synthetic languages."""

from __future__ import annotations

import zlib

import pytest

from martwright.errors import MartwrightError
from martwright.llm.language_id import (
    LanguageProfiles,
    identify_language,
    filter_by_language,
    train_language_profiles,
)
from martwright.llm.queries import language_mixtures, read_documents
from martwright.runtime.frames import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    generate_text,
)
from tests.support import get_sample_data_dir, collect_sorted_tuples

SYLLABLES = {
    "aa": "ka lo mi ru te sa no vi pe du",
    "bb": "sch ung ä ei tz ber ge",
    "cc": "ção ña ez os que ill",
}
LABELLED_SCHEMA = "text string, lang string"


def generate_multilingual_text(**word_counts: int) -> str:
    return " ".join(
        generate_text(count, 1000 + count, SYLLABLES[lang])
        for lang, count in word_counts.items()
    )


@pytest.fixture(scope="module")
def profiles(spark) -> LanguageProfiles:
    rows = [
        (generate_text(200, seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return train_language_profiles(
        create_local_df(
            spark,
            [*rows, (None, "aa"), ("ignored", None), ("ignored", "und")],
            LABELLED_SCHEMA,
        )
    )


def test_identifies_languages_and_their_proportions(spark, profiles):
    texts = [
        generate_multilingual_text(bb=5).upper(),
        generate_multilingual_text(aa=70, cc=30),
        generate_multilingual_text(aa=40, bb=100, cc=60),
        generate_multilingual_text(aa=2000, bb=1),
    ]
    expected = [
        {"bb": 1},
        {"aa": 0.7, "cc": 0.3},
        {"bb": 0.5, "cc": 0.3, "aa": 0.2},
        {"aa": 1},
    ]
    for prediction, expected_proportions in zip(
        apply_to_texts(spark, texts * 5, identify_language("text", profiles)),
        expected * 5,
    ):
        assert [lang for lang, _ in prediction.languages] == list(expected_proportions)
        assert dict(prediction.languages) == pytest.approx(
            expected_proportions, abs=0.02
        )
        assert (prediction.lang_pred, prediction.score) == tuple(
            prediction.languages[0]
        )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "\u0301 ½", "привет мир как дела"]
    predictions = apply_to_texts(spark, texts, identify_language("text", profiles))
    for text, prediction in zip(texts, predictions):
        assert (prediction.lang_pred in SYLLABLES) == any(map(str.isalpha, text or ""))
        assert 0 <= prediction.score <= (prediction.lang_pred != "und")
    assert predictions[-1].score == 0


def test_filter_keeps_confident_matches_and_preserves_schema(spark, profiles):
    valid_rows = [
        (1, generate_multilingual_text(aa=30)),
        (1, generate_multilingual_text(aa=30)),
        (None, generate_multilingual_text(bb=30)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *valid_rows,
            (2, None),
            (3, "1 2 3"),
            (4, "привет мир " * 9),
            (5, generate_multilingual_text(aa=50, bb=50, cc=50)),
        ],
    )
    assert filter_by_language(docs_df, profiles).schema == docs_df.schema
    assert collect_sorted_tuples(filter_by_language(docs_df, profiles), "doc_id") == [
        (None,),
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(
        filter_by_language(docs_df, profiles, languages=["bb"]), "doc_id"
    ) == [(None,)]


def test_handles_ties_and_empty_training_data_and_rejects_too_many_languages(spark):
    tied_df = create_local_df(
        spark, [("same words", "y"), ("same words", "x")], LABELLED_SCHEMA
    )
    for train_df, expected_lang in ((tied_df, "x"), (tied_df.limit(0), "und")):
        [prediction] = apply_to_texts(
            spark,
            ["same words"],
            identify_language("text", train_language_profiles(train_df)),
        )
        assert prediction.lang_pred == expected_lang
    with pytest.raises(MartwrightError, match="more than 1"):
        train_language_profiles(tied_df, max_languages=1)


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rows = (
        language_mixtures(spark, data_dir)
        .join(read_documents(spark, data_dir).drop("text"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) >= 0.98
