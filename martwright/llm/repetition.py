"""Quality filters that reject repetitive texts, using a word-level suffix array.

An LCP interval (a range of adjacent suffixes with a common prefix) represents all occurrences of one repeated
substring. The deepest interval containing a suffix gives the longest repeat starting at that position, and the
union of those spans is the repeated part of the text. Each text is evaluated independently, without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from martwright.llm.arrays import segment_sums
from martwright.llm.words import EncodedTexts, split_words
from martwright.llm.workers import Columns, apply_text_udf

PROFILE_FIELDS = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, covered_fraction double, longest_repeat long, repeated_spans array<struct<start long, end long>>
"""
SYMBOLS = "[#*$%&|<>]"
SHORT_REPEAT_WORDS = 3
SORT_BATCH_BYTES = 1 << 20

_has_word = re.compile(rb"[^\x20\x09-\x0D]").search


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter. Lengths are in words, and coverage counts every occurrence of a repeat."""

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat: int = 5
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def repetition_profile(
    text: Column | str, limits: RepetitionLimits = RepetitionLimits()
) -> Column:
    """Return a struct column with each text's repetition metrics and filter result.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their code points, and characters in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words inside a repeat of three or more words.
    - `base_failed`: `n_words` is below `min_words`, or `n_repeat_words` exceeds `max_short_repeat_percent` of it.
    - `repeated_spans`: the union of all maximal repeats of at least `min_repeat` words, as word positions.
    - `covered_fraction`: the fraction of `word_chars` in those spans.
    - `longest_repeat`: length of the longest repeat, in words.
    - `kept`: the base checks pass, and `covered_fraction` and `longest_repeat` are within their limits.

    Occurrences may overlap. For a null or empty text, all metrics are 0 and `kept` is false. A text of n words
    takes O(n log n) memory, regardless of how repetitive it is.
    """
    return apply_text_udf(
        partial(_compute_repetition_stats, limits=limits),
        PROFILE_FIELDS,
        text,
        SORT_BATCH_BYTES,
    )


def drop_repetitive(
    docs: DataFrame,
    text_col: str = "text",
    limits: RepetitionLimits = RepetitionLimits(),
) -> DataFrame:
    """Return the rows that pass the repetition filter, with all columns. Duplicate rows are kept or dropped together."""
    return docs.filter(repetition_profile(text_col, limits)["kept"])


def _compute_repetition_stats(texts: pa.Array, limits: RepetitionLimits) -> Columns:
    words = split_words(texts)
    n_words, text_indices = words.counts, words.owners
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[
        words.codes
    ]
    word_chars = segment_sums(word_lengths, words.bounds, np.int64)

    repeat_lengths = longest_repeat_lengths(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, repeat_lengths)
    n_repeat_words = segment_sums(
        _repeat_coverage_mask(repeat_lengths, SHORT_REPEAT_WORDS),
        words.bounds,
        np.int64,
    )
    coverage_mask = _repeat_coverage_mask(repeat_lengths, limits.min_repeat)
    coverage = segment_sums(
        word_lengths * coverage_mask, words.bounds, np.int64
    ) / np.maximum(word_chars, 1)

    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_short_repeat_percent * n_words
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(symbol_counts, words.bounds, np.int64),
        "n_dup_lines": [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed
        & (coverage <= limits.max_covered_fraction)
        & (longest_repeat <= limits.max_longest_repeat),
        "covered_fraction": coverage,
        "longest_repeat": longest_repeat,
        "repeated_spans": _mask_to_spans(coverage_mask, text_indices, words.bounds),
    }


def longest_repeat_lengths(words: EncodedTexts) -> np.ndarray:
    """For each word position, return the length of the longest sequence starting there that repeats in its text."""
    text_indices = words.owners
    word_positions = np.arange(len(text_indices)) + text_indices
    # Give each text a disjoint alphabet and a unique end sentinel so the whole batch can be sorted at once.
    symbols = -1 - np.arange(len(text_indices) + len(words.counts))
    symbols[word_positions] = text_indices * len(words.vocabulary) + words.codes
    suffixes, ranks = _build_suffix_array(symbols)
    lcp = np.concatenate(
        [[0], _common_prefix_lengths(suffixes[:-1], suffixes[1:], ranks), [0]]
    )
    max_lcp = np.empty(len(symbols), np.int64)
    max_lcp[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    return max_lcp[word_positions]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build a suffix array by prefix doubling, skipping already sorted suffixes (Larsson and Sadakane, 2007).

    Also returns each suffix's rank by its first 1, 2, 4, ... symbols. The last symbol must be unique.
    """
    suffixes = np.arange(len(symbols))
    rank = np.empty(len(symbols), np.int32)
    ranks: list[np.ndarray] = []
    tied, keys = suffixes.copy(), symbols
    while len(tied):
        order = np.argsort(keys)
        keys, suffixes[tied] = keys[order], suffixes[tied[order]]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) * len(symbols)
            + rank[starts + (1 << len(ranks))]
        )
        ranks.append(rank.copy())
    return suffixes, ranks


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, ranks: list[np.ndarray]
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix pair by binary lifting, highest bit first."""
    lcp = np.zeros(len(left), np.int64)
    pairs, pairs_by_level = np.arange(len(left)), []
    for rank in ranks:
        pairs = pairs[rank[left[pairs]] == rank[right[pairs]]]
        pairs_by_level.append(pairs)
    for level in reversed(range(len(ranks))):
        pairs, rank = pairs_by_level[level], ranks[level]
        offsets = lcp[pairs]
        lcp[pairs] = offsets + (
            rank[left[pairs] + offsets] == rank[right[pairs] + offsets]
        ) * (1 << level)
    return lcp


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a boolean mask of the words inside a maximal repeat of at least `min_words` words."""
    positions = np.arange(len(repeat_lengths))
    # A repeat one word shorter than the previous one is just its suffix, so it is not maximal.
    is_maximal = np.diff(repeat_lengths, prepend=0) >= 0
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (is_maximal & (repeat_lengths >= min_words))
        )
        > positions
    )


def _mask_to_spans(
    mask: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    labels = (text_indices + 1) * mask
    starts = np.flatnonzero(mask & (np.diff(labels, prepend=0) != 0))
    ends = np.flatnonzero(mask & (np.diff(labels, append=0) != 0)) + 1
    text_starts = offsets[text_indices[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), spans
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(_has_word, text.split(b"\n")))
    return len(lines) - len(set(lines))
