"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one row, whose band hashes are shuffled into buckets.
2. Buckets are grouped by their minimum id, the anchor. A text is shuffled once per anchor group rather
   than once per band or pair. Texts that share no bucket are never shuffled.
3. Large anchor groups are split into tiles. Each tile compares the full n-gram sets of the pairs whose first
   shared bucket belongs to its group, so every candidate pair is verified exactly once.
4. Pairs are never materialized as rows. Each tile returns link counts and an edge from each linked text to
   its local component root, and these edges are merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from martwright.errors import MartwrightError
from martwright.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from martwright.llm.classes import (
    LINK_SUMMARY_FIELDS,
    TILE_KEYS,
    content_digest,
    replicate_to_tiles,
    assign_duplicate_classes,
    summarise_links,
)
from martwright.llm.words import EncodedTexts, split_words, hash_words
from martwright.llm.workers import Columns, map_groups, apply_text_udf, text_or_empty
from martwright.operators.joins import lookup
from martwright.operators.sieve import BloomFilter
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize

SKETCH_BATCH_BYTES = 1 << 19
ROWS_PER_STEP = 128
PAIRS_PER_STEP = 4096
NGRAMS_PER_STEP = 1 << 14


@dataclass(frozen=True)
class JaccardSettings:
    """Settings for linking texts whose word n-gram sets have a Jaccard similarity of at least `threshold`.

    Each block holds roughly `block_texts` texts or `block_words` words.
    """

    ngram: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 1024
    block_words: int = 500_000

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) that meets `target_recall` for pairs at the threshold."""
        for rows_per_band in range(self.max_hashes, 0, -1):
            collision_prob = min(max(self.threshold**rows_per_band, 1e-12), 1 - 1e-12)
            bands = math.ceil(
                math.log1p(-self.target_recall) / math.log1p(-collision_prob)
            )
            if bands * rows_per_band <= self.max_hashes:
                return bands, rows_per_band
        raise MartwrightError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.target_recall}"
        )


def similarity_classes(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `class_id` (the connected component's minimum id), `n_links` and `kept` for every row.

    `n_links` counts the other rows that meet the similarity threshold, including duplicate texts and rows.
    Word comparison is case-sensitive. A text with fewer than `ngram` words is treated as one n-gram. Rows with
    null, empty or blank text have no links, and rows with a null id have no links and a null class. Both are
    kept. Other columns are ignored. Counting links among m distinct near-duplicates takes O(m^2) time,
    distributed across tiles.
    """
    sketches, classes = _find_classes(docs, settings, id_col, text_col)
    return lookup(sketches.select("id", "digest"), classes, "digest").select(
        col("id").alias("doc_id"),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("leads") & (col("id") == col("class_id")), lit(True)).alias(
            "kept"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the minimum id from each class of `similarity_classes`, preserving all columns."""
    classes = materialize(_find_classes(docs, settings, id_col, text_col)[1])
    rows = docs.select(*_identity_columns(id_col, text_col), struct("*").alias("row"))
    bloom_filter = BloomFilter(classes, "digest")
    candidates = lookup(bloom_filter.passed(rows), classes, "digest")
    representatives = candidates.filter(col("leads") & (col("id") == col("class_id")))
    deduped = representatives.groupBy("digest").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    output_dfs = (
        bloom_filter.stopped(rows),
        candidates.filter(col("class_id").isNull()),
        deduped,
    )
    return union_all(df.select("row") for df in output_dfs).select("row.*")


def _identity_columns(id_col: str, text_col: str) -> list[Column]:
    digest = when(col(id_col).isNotNull(), content_digest(text_or_empty(text_col)))
    return [col(id_col).cast("long").alias("id"), digest.alias("digest")]


def _find_classes(
    docs: DataFrame, settings: JaccardSettings, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the MinHash sketch of every row and the duplicate class of every linked digest."""
    hash_bands = partial(_sketch, ngram=settings.ngram, banding=settings.banding())
    sketch = apply_text_udf(
        hash_bands, "words long, bands array<long>", text_col, SKETCH_BATCH_BYTES
    ).alias("sketch")
    sketches = materialize(
        docs.select(*_identity_columns(id_col, text_col), sketch).select(
            "id", "digest", "sketch.*"
        )
    )
    deduped = materialize(
        sketches.filter(col("digest").isNotNull() & (col("words") > 0))
        .groupBy("digest", "words", "bands")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    doc_buckets = deduped.select("id", explode("bands").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("id").alias("anchor"), count("*").alias("texts")
    )
    collisions = lookup(
        doc_buckets, bucket_stats.filter(col("texts") > 1), "bucket", "inner"
    )
    memberships = collisions.groupBy("anchor", "id").agg(
        collect_set("bucket").alias("own_buckets")
    )
    members = materialize(lookup(memberships, deduped, "id", "inner"))

    block_fraction = greatest(
        col("words") / settings.block_words, lit(1 / settings.block_texts)
    )
    n_blocks = members.groupBy("anchor").agg(
        ceil(F.sum(least(block_fraction, lit(1)))).alias("blocks")
    )
    texts = BloomFilter(members, "id").passed(
        docs.select(
            *_identity_columns(id_col, text_col), text_or_empty(text_col).alias("text")
        )
    )
    texts = texts.groupBy("digest").agg(F.first("text").alias("text"))
    blocked = lookup(members, n_blocks, "anchor", "inner").withColumn(
        "block", pmod(xxhash64("digest"), "blocks")
    )
    tiles = replicate_to_tiles(blocked.join(texts, "digest"))
    link_summaries = map_groups(
        tiles,
        ["anchor", *TILE_KEYS],
        partial(_verify_tile, settings=settings),
        LINK_SUMMARY_FIELDS,
    )
    return sketches, assign_duplicate_classes(deduped, link_summaries)


def _ngrams(words: EncodedTexts, ngram: int) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the n-gram count of each text, and one array of word codes for each position within the n-grams.

    Texts shorter than `ngram` words are padded with an out-of-vocabulary code.
    """
    lengths = np.maximum(words.counts, ngram)
    offsets = lengths_to_offsets(lengths)
    counts = lengths - ngram + 1
    padded = np.full(offsets[-1], len(words.vocabulary))
    padded[concat_ranges(offsets[:-1], words.counts)] = words.codes
    starts = concat_ranges(offsets[:-1], counts)
    return counts, (padded[pos:][starts] for pos in range(ngram))


def _sketch(texts: pa.Array, ngram: int, banding: tuple[int, int]) -> Columns:
    words = split_words(texts)
    counts, columns = _ngrams(words, ngram)
    word_hashes = np.append(hash_words(words.vocabulary), np.uint64(0))
    ngram_hashes = np.zeros(counts.sum(), np.uint64)
    for codes in columns:
        ngram_hashes = ngram_hashes * np.uint64(0x9E3779B97F4A7C15) + word_hashes[codes]
    hashes = mix64(ngram_hashes).astype(np.uint32)
    starts = lengths_to_offsets(counts)[:-1]

    # Multiplying by an odd number permutes the 32-bit hashes, which are already well mixed.
    multipliers = (
        mix64(np.arange(1, math.prod(banding) + 1)).astype(np.uint32) | np.uint32(1)
    ).reshape(banding)
    permuted = np.empty_like(hashes)
    bands = mix64(np.arange(1, len(multipliers) + 1))[:, None]
    for row in multipliers.T:
        minhashes = [
            np.minimum.reduceat(np.multiply(hashes, multiplier, out=permuted), starts)
            for multiplier in row
        ]
        bands = mix64(bands ^ np.stack(minhashes))
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(multipliers)
    return {
        "words": words.counts,
        "bands": pa.ListArray.from_arrays(offsets, bands.T.ravel().view(np.int64)),
    }


def _verify_tile(tile: pa.Table, settings: JaccardSettings) -> Columns:
    left, right = _candidate_pairs(tile)
    adjacency = np.zeros((tile.num_rows, tile.num_rows), bool)
    if len(left):
        is_match = (
            _jaccard(tile["text"].combine_chunks(), left, right, settings.ngram)
            >= settings.threshold
        )
        adjacency[left[is_match], right[is_match]] = adjacency[
            right[is_match], left[is_match]
        ] = True
    return summarise_links(tile, adjacency)


def _candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs across the tile's two blocks whose first shared bucket belongs to this anchor group."""
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(tile.num_rows, -1)
    in_group = np.isin(bands, pc.list_flatten(tile["own_buckets"]).to_numpy())
    low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    left_rows, right_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    candidates = np.zeros((len(left_rows), len(right_rows)), bool)
    for start in range(0, len(left_rows), ROWS_PER_STEP):
        rows = left_rows[start : start + ROWS_PER_STEP, None]
        first = (bands[rows] == bands[right_rows]).argmax(axis=2)
        candidates[start : start + ROWS_PER_STEP] = in_group[rows, first] & (
            bands[rows, first] == bands[right_rows, first]
        )
    left, right = np.nonzero(np.triu(candidates, 1) if low == high else candidates)
    return left_rows[left], right_rows[right]


def _jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each text pair. N-grams are compared by their words, not by hash."""
    words = split_words(texts)
    counts, columns = _ngrams(words, ngram)
    ngram_ids = next(columns)
    for codes in columns:
        ngram_ids = np.unique(
            ngram_ids * (len(words.vocabulary) + 1) + codes, return_inverse=True
        )[1]
    postings = np.sort(
        ngram_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    ngram_ids, text_ids = np.divmod(
        postings[np.diff(postings, prepend=-1) > 0], len(texts)
    )
    set_sizes = np.bincount(text_ids)

    # Only n-grams shared by multiple texts contribute to an intersection, so the bitsets track only those.
    is_shared = np.bincount(ngram_ids) > 1
    text_ids = text_ids[is_shared[ngram_ids]]
    bits = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    overlap = np.zeros(len(left), np.int64)
    for first_bit in range(0, is_shared.sum(), NGRAMS_PER_STEP):
        chunk = slice(*np.searchsorted(bits, [first_bit, first_bit + NGRAMS_PER_STEP]))
        cols, bit_offsets = np.divmod(bits[chunk] - first_bit, 64)
        bitsets = np.zeros((len(texts), cols[-1] + 1), np.uint64)
        np.bitwise_or.at(
            bitsets,
            (text_ids[chunk], cols),
            np.uint64(1) << bit_offsets.astype(np.uint64),
        )
        for start in range(0, len(left), PAIRS_PER_STEP):
            pairs = slice(start, start + PAIRS_PER_STEP)
            overlap[pairs] += np.bitwise_count(
                bitsets[left[pairs]] & bitsets[right[pairs]]
            ).sum(axis=1, dtype=np.int64)
    return overlap / (set_sizes[left] + set_sizes[right] - overlap)
