"""Detect PII by running the regex patterns and the tagger over whole texts in Spark tasks, without a shuffle.

The tagger processes every character in overlapping windows that are decoded in batches. Within each text,
spans split at a window boundary are merged, and overlaps are resolved by keeping the set of spans with the
highest total log-odds.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import isnotnull, when

from martwright.llm.arrays import (
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
    segment_sums,
)
from martwright.llm.pii.network import (
    INSIDE,
    PADDING,
    Tagger,
    decode,
    encode_symbols,
    tag_scores,
)
from martwright.llm.pii.patterns import KINDS, Span, is_plausible, find_pattern_spans
from martwright.llm.workers import apply_text_udf

SPANS_TYPE = "array<struct<kind string, start long, end long, by_pattern boolean>>"
WINDOW = 512
OVERLAP = 48
WINDOW_BATCH_SIZE = 1000
MIN_LOG_ODDS = 4.0
# A span that starts or ends mid-word is expanded to the word boundary, by at most this many characters per side.
MAX_WIDENING = 64


class Candidate(NamedTuple):
    """A candidate span decoded from the window starting at offset `window`."""

    window: int
    start: int
    end: int
    kind: str
    odds: float


def find_personal_data(text: Column | str, tagger: Tagger) -> Column:
    """Return an array of PII spans with code point offsets, sorted by kind (in `KINDS` order) and then start.

    All pattern matches are included and flagged `by_pattern`. Tagger spans are added if they pass validation
    for their kind, are not fully covered by pattern matches, and overlap no match of the same kind.
    Null or empty text has no spans.
    """
    return _apply_span_udf(text, tagger, SPANS_TYPE, lambda _, spans: spans)


def redact(text: Column | str, tagger: Tagger) -> Column:
    """Replace each PII span with its kind, e.g. `[EMAIL]`. Overlapping spans are merged; nulls are preserved."""
    return when(isnotnull(text), _apply_span_udf(text, tagger, "string", _redact_spans))


def spans_by_text(texts: pa.Array, tagger: Tagger) -> Iterator[tuple[str, list[tuple]]]:
    """Yield each text in a batch with its (kind, start, end, by_pattern) spans."""
    strings = texts.to_pylist()
    candidates = _decode_windows(strings, tagger)
    data, offsets = flat_bytes(texts)
    # Prefilter: every pattern requires a digit or an at sign.
    may_match = segment_sums(
        (data - np.uint8(ord("0")) < 10) | (data == ord("@")), offsets, bool
    )
    for index, text in enumerate(strings):
        pattern_spans = find_pattern_spans(text) if may_match[index] else []
        tagger_spans = (
            _additional_spans(
                _reconcile_candidates(text, candidates[index]), pattern_spans, len(text)
            )
            if index in candidates
            else []
        )
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in tagger_spans
        ]
        yield text, sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _apply_span_udf(
    text: Column | str,
    tagger: Tagger,
    result_type: str,
    build_result: Callable[[str, list], object],
) -> Column:
    tagger_broadcast = SparkSession.active().sparkContext.broadcast(tagger)

    def evaluate(texts: pa.Array) -> dict[str, list]:
        return {
            "result": [
                build_result(*text_and_spans)
                for text_and_spans in spans_by_text(texts, tagger_broadcast.value)
            ]
        }

    return apply_text_udf(evaluate, f"result {result_type}", text)["result"]


def _decode_windows(texts: list[str], tagger: Tagger) -> dict[int, list[Candidate]]:
    """Return candidate spans keyed by text index, omitting texts with no candidates."""
    symbols = encode_symbols("".join(texts))
    lengths = np.array([len(text) for text in texts], np.int64)
    stride = WINDOW - OVERLAP
    text_offsets = lengths_to_offsets(lengths)
    window_counts = np.maximum(-(-(lengths - OVERLAP) // stride), lengths > 0)
    all_text_indices = np.repeat(np.arange(len(texts)), window_counts)
    all_starts = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    candidates = defaultdict(list)
    sizes = np.minimum(lengths[all_text_indices] - all_starts, WINDOW)
    window_view = sliding_window_view(np.pad(symbols, (0, WINDOW)), WINDOW)
    # Batch windows of similar length together to minimize padding.
    size_order = np.argsort(sizes, kind="stable")
    for batch_start in range(0, len(size_order), WINDOW_BATCH_SIZE):
        batch = size_order[batch_start : batch_start + WINDOW_BATCH_SIZE]
        text_indices = all_text_indices[batch]
        starts = all_starts[batch]
        timesteps = np.arange(sizes[batch[-1]])[:, None]
        windows = window_view[
            text_offsets[text_indices] + starts, : len(timesteps)
        ].T.copy()
        windows[timesteps >= sizes[batch]] = PADDING
        for window_index, tags, log_odds in zip(
            *decode(tagger, tag_scores(tagger, windows))
        ):
            text_index = int(text_indices[window_index])
            offset = int(starts[window_index])
            tags = tags[: lengths[text_index] - offset]
            boundaries = np.flatnonzero(
                np.concatenate([[True], tags[1:] < INSIDE.start, [True]])
            )
            for segment in np.flatnonzero(tags[boundaries[:-1]]):
                start, end = boundaries[segment : segment + 2].tolist()
                kind = KINDS[(tags[start] - 1) % len(KINDS)]
                candidates[text_index].append(
                    Candidate(
                        offset,
                        offset + start,
                        offset + end,
                        kind,
                        log_odds[start:end].sum(),
                    )
                )
    return candidates


def _reconcile_candidates(text: str, candidates: list[Candidate]) -> list[Span]:
    """Merge the candidates from all of a text's windows into validated, non-overlapping spans."""
    all_candidates, truncated_by_window = [], {}
    for current in sorted(candidates):
        previous = truncated_by_window.get(current.window - (WINDOW - OVERLAP))
        all_candidates.append(current)
        if previous and current.start < previous.end <= current.end:
            extension_log_odds = (
                current.odds
                * (current.end - previous.end)
                / (current.end - current.start)
            )
            kind = max(previous, current, key=lambda candidate: candidate.odds).kind
            current = Candidate(
                current.window,
                min(previous.start, current.start),
                current.end,
                kind,
                previous.odds + extension_log_odds,
            )
            all_candidates.append(current)
        if current.end == current.window + WINDOW:
            truncated_by_window[current.window] = current
    expanded = (
        _expand_span(text, candidate)
        for candidate in all_candidates
        if candidate.odds >= MIN_LOG_ODDS
    )
    return _select_disjoint_spans(
        [
            span
            for span in expanded
            if is_plausible(span.kind, text[span.start : span.end])
        ]
    )


def _expand_span(text: str, span: Candidate) -> Candidate:
    def splits_word(position: int) -> bool:
        adjacent_chars = text[max(position - 1, 0) : position + 1]
        return (
            len(adjacent_chars) == 2
            and adjacent_chars.isascii()
            and adjacent_chars.isalnum()
        )

    start, end = span.start, span.end
    while span.start - start < MAX_WIDENING and splits_word(start):
        start -= 1
    while end - span.end < MAX_WIDENING and splits_word(end):
        end += 1
    return span._replace(start=start, end=end)


def _select_disjoint_spans(candidates: list[Candidate]) -> list[Span]:
    """Select the non-overlapping spans with the highest total log-odds (weighted interval scheduling)."""
    candidates = sorted(candidates, key=lambda span: span.end)
    ends = [span.end for span in candidates]
    best_scores = [0.0]
    for span in candidates:
        best_scores.append(
            max(
                best_scores[-1], span.odds + best_scores[bisect_right(ends, span.start)]
            )
        )
    selected, remaining = [], len(candidates)
    while remaining:
        span = candidates[remaining - 1]
        if best_scores[remaining] > best_scores[remaining - 1]:
            selected.append(Span(span.kind, span.start, span.end))
            remaining = bisect_right(ends, span.start)
        else:
            remaining -= 1
    return selected


def _additional_spans(
    tagger_spans: list[Span], pattern_spans: list[Span], text_length: int
) -> Iterator[Span]:
    kind_masks = np.zeros(text_length, np.uint8)
    for kind, start, end in pattern_spans:
        kind_masks[start:end] |= 1 << KINDS.index(kind)
    for span in tagger_spans:
        span_masks = kind_masks[span.start : span.end]
        if (
            not span_masks.all()
            and not (span_masks & (1 << KINDS.index(span.kind))).any()
        ):
            yield span


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
