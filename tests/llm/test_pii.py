"""Tests for PII detection: parity with reference regexes, tagger gradient checks and held-out evaluation.

All addresses, numbers and keys in this file are synthetic test data.
"""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.pii import network
from martwright.llm.pii.detect import WINDOW, find_personal_data, redact, spans_by_text
from martwright.llm.pii.labelling import label_corpus, generate_synthetic_examples
from martwright.llm.pii.patterns import PATTERN_KINDS, find_pattern_spans
from martwright.llm.queries import personal_data, read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    apply_to_texts,
    make_documents_df,
    generate_text,
    load_sample_rows,
)
from tests.support import get_sample_data_dir

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SAMPLE_SECRET_KEY = "3fa85c09d1e74b6a92c0f5e81d7b34a6c9e2f017"


def find_reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return {"email": True, "card": 13 <= len(digits) <= 19 and luhn % 10 == 0}.get(
            kind, 9 <= len(digits) <= 15
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark) -> network.Tagger:
    return network.train_tagger(
        label_corpus(read_documents(spark, get_sample_data_dir("sf0.01")))
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+ (1🙂",
                "b.c",
                "@d.e",
                "0255.",
                "256",
                "1.2.",
                "4111111111111111",
                "+12345",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == find_reference_spans("".join(parts))


def test_patterns_avoid_excessive_backtracking_on_long_inputs():
    assert (
        find_pattern_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1 " + "9" * 9000 + ".1.1.1"
        )
        == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = network.Tagger(
        *(weights.astype(float) for weights in network.init_tagger(3, 4, rng))
    )
    symbols = rng.integers(0, 128, (6, 2))
    tags = np.array([[0, 1, 7, 7, 0, 0], [8, 0, 0, 3, 9, 9]]).T
    symbols[4, 0] = network.PADDING

    def evaluate(weights: network.Tagger) -> tuple:
        return network.loss_and_gradients(
            weights, symbols, tags, np.full((2, 4, 2), 0.3)
        )

    for name, gradient in evaluate(tagger)[1]._asdict().items():
        perturbation = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            evaluate(
                tagger._replace(**{name: getattr(tagger, name) + sign * perturbation})
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_decode_returns_highest_scoring_path():
    rng = np.random.default_rng(0)
    tagger = network.init_tagger(3, 4, rng)._replace(
        transitions=rng.standard_normal(network.FORBIDDEN_TRANSITIONS.shape)
    )
    transitions = tagger.transitions + network.FORBIDDEN_TRANSITIONS
    emissions = rng.standard_normal((3, len(network.TAGS), 20))
    emissions[:, 0] += 1.5
    windows, tags, _ = network.decode(tagger, emissions.copy())
    decoded = dict(zip(windows, map(tuple, tags)))
    assert 0 < len(decoded) < 20
    for window in range(20):
        paths = product(network.TAGS, repeat=3)
        path_scores = {
            path: emissions[range(3), path, window].sum()
            + sum(map(transitions.item, pairwise(path)))
            for path in paths
        }
        assert decoded.get(window, (0, 0, 0)) == max(path_scores, key=path_scores.get)


def test_held_out_precision_and_recall(tagger):
    examples = generate_synthetic_examples(
        [text[:1500] for _, text in load_sample_rows()], 250, seed=7
    )
    results = spans_by_text(pa.array([example.text for example in examples]), tagger)
    predicted_spans = {
        (i, *span[:3]) for i, (_, spans) in enumerate(results) for span in spans
    }
    expected_spans = {
        (i, *span) for i, example in enumerate(examples) for span in example.spans
    }
    assert sum(
        len(find_pattern_spans(example.text)) for example in examples
    ) < 0.5 * len(expected_spans)
    assert len(predicted_spans & expected_spans) > 0.93 * max(
        len(predicted_spans), len(expected_spans)
    )


def test_detects_full_secret_across_window_boundaries(tagger):
    prefixes = [
        generate_text(200, 1)[:size] + ' token = "'
        for size in range(WINDOW - 120, WINDOW + 10)
    ]
    results = spans_by_text(
        pa.array(
            [
                f'{prefix}{SAMPLE_SECRET_KEY * 2}" {generate_text(50, 2)}'
                for prefix in prefixes
            ]
        ),
        tagger,
    )
    assert [spans for _, spans in results] == [
        [("secret", len(prefix), len(prefix) + 80, False)] for prefix in prefixes
    ]


def test_redacts_pii_and_preserves_clean_and_edge_case_texts(spark, tagger):
    pii_text = f'🙂 write to ana@mail.example or call (212) 555-0147 today and set token = "{SAMPLE_SECRET_KEY}" first'
    clean_text = "On 2024-03-15 version 2.10.1 cost $45.99 and order 4111111111111112 went to 300.1.2.3 at noon."
    redacted = apply_to_texts(
        spark, [pii_text, clean_text, *EDGE_CASE_TEXTS], redact("text", tagger)
    )
    assert redacted == [
        '🙂 write to [EMAIL] or call [PHONE] today and set token = "[SECRET]" first',
        clean_text,
        *EDGE_CASE_TEXTS,
    ]
    spans_col = find_personal_data("text", tagger)
    assert [
        row[0]
        for row in make_documents_df(spark, EDGE_CASE_ROWS).select(spans_col).collect()
    ] == [[]] * len(EDGE_CASE_ROWS)
    assert make_documents_df(spark, []).select(spans_col).collect() == []


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_generates_training_examples_from_empty_or_edge_case_input(spark, rows):
    examples = label_corpus(make_documents_df(spark, rows), max_passages=100)
    assert len(examples) == 100
    assert all(
        np.isfinite(weights).all()
        for weights in network.train_tagger(examples, steps=2)
    )


def test_query_on_sample_documents(spark):
    texts = dict(load_sample_rows("sf0.01"))
    for row in personal_data(spark, get_sample_data_dir("sf0.01")).collect():
        text = texts.pop(row.doc_id)
        pattern_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        secret_spans = [
            f"secret:{match.start()}:{match.end()}"
            for match in re.finditer("[0-9A-Fa-f]{40}", text)
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in pattern_spans)
            for kind in PATTERN_KINDS
        )
        assert row.spans == ",".join(pattern_spans + secret_spans)
    assert not texts
