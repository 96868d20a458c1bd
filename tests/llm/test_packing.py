"""Tests for sequence packing against naive best-fit decreasing and whole-document tokenization."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.errors import MartwrightError
from martwright.llm.best_fit import plan_best_fit
from martwright.llm.packing import assemble_sequences, pack_documents, pack_pieces
from martwright.llm.queries import PACKING_TOKENIZER, packed_pieces, tokenizer_file
from martwright.runtime.frames import create_local_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, load_sample_rows
from tests.support import (
    SMALL_ARROW_BATCH_CONF,
    get_sample_data_dir,
    collect_sorted_tuples,
)
from tests.support import settings as session_settings


def compute_best_fit_lengths(lengths: list[int], window: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= window]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def assert_best_fit(placements: list[tuple[int, int, int]], window: int) -> None:
    """Assert that (sequence_id, offset, length) placements are contiguous and match best-fit sequence lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert sorted(sequence_lengths.values()) == compute_best_fit_lengths(
        [length for _, _, length in placements], window
    )


def assert_packed(pieces: list, rows: list[tuple], window: int) -> None:
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = {
            start: ids[start : start + window] for start in range(0, len(ids), window)
        }
        expected.update(
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        )
    assert (
        Counter(
            (row.doc_id, row.start, row.length, row.ids_crc32, row.doc_tokens)
            for row in pieces
        )
        == expected
    )
    assert_best_fit(
        [(row.sequence_id, row.offset, row.length) for row in pieces], window
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(1, 25)), st.integers(16, 40))
def test_plan_matches_naive_best_fit_decreasing(histogram, window):
    plan = plan_best_fit(histogram, window)
    placements = []
    for length, count in histogram.items():
        for piece_index in range(count):
            step = max(
                step
                for step in plan
                if step.length == length and step.first_piece <= piece_index
            )
            window_offset, slot = divmod(
                piece_index - step.first_piece, step.per_window
            )
            placements.append(
                (step.first_window + window_offset, step.offset + slot * length, length)
            )
    assert_best_fit(placements, window)


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices("ath's 0  é漢🙂.\n\xa0\u2003", k=rng.randrange(200)))
        for _ in range(200)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(random_texts + ["a common text"] * 150, 100)]
    docs_df = make_documents_df(spark, rows)
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    packed_df = pack_documents(docs_df, tokenizer_path, end_id=1, window=100)
    pieces = packed_df.collect()
    assert_packed(pieces, rows, 100)
    with session_settings(spark, SMALL_ARROW_BATCH_CONF):
        assert collect_sorted_tuples(
            pack_documents(docs_df.repartition(3), tokenizer_path, end_id=1, window=100)
        ) == collect_sorted_tuples(packed_df)

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, window=100).collect()
    }
    assert all(
        sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.tokens :].tolist() == [7] * (
            100 - row.tokens
        )


def test_query_on_sample_documents(spark):
    assert_packed(
        packed_pieces(spark, get_sample_data_dir("sf0.001")).collect(),
        load_sample_rows(),
        2048,
    )


def test_handles_empty_input_and_rejects_invalid_input(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), tokenizer_file(PACKING_TOKENIZER), end_id=1
        ).collect()
        == []
    )
    with pytest.raises(MartwrightError, match="byte-level"):
        pack_documents(
            make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json"), end_id=1
        )
    with pytest.raises(MartwrightError, match="length"):
        pack_pieces(
            create_local_df(spark, [(1, 9)], "doc_id long, length long"),
            ["doc_id"],
            window=8,
        )
