"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

`aggregate` applies the ranked merges to the bytes of each distinct word, looking up ranks in a literal map.
A bounded number of common words are encoded once per job and broadcast. Each task batches its texts into
blocks, encodes the remaining distinct words in each block, and reassembles the documents with `flatten`.
Texts and ids are never shuffled, so frequent words do not cause key skew.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

from martwright.errors import MartwrightError
from martwright.llm.arrays import flat_bytes
from martwright.llm.expressions import constant, let
from martwright.llm.words import EncodedTexts, split_into_chunks
from martwright.llm.workers import Columns, rebatch_by_bytes, map_batches, text_or_empty

# Pre-tokenization pattern for GPT-2-style vocabularies. Each match is a word; merges never cross words.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BLOCK_BYTES = 8 << 20
BLOCK_FIELDS = """
    words array<array<int>>, merged_words array<array<int>>, docs array<struct<doc_id long, codes array<int>>>
"""
# Approximate number of texts sampled for common words. The sample affects performance only, never results.
COMMON_WORD_TEXTS = 10_000
MAX_COMMON_WORDS = 1 << 19
MAX_COMMON_WORD_LENGTH = 24
# The `aggregate` fold copies the word on every merge, so its cost is quadratic in word length.
MAX_FOLD_WORD_LENGTH = 512
# Spark map lookups are linear scans, so the rank map is split into a prime number of small buckets.
RANK_BUCKETS = 32_749

# A cell is one token of a word, bit-packed so that the minimum cell is the leftmost lowest-ranked pair.
# From high to low bits: the rank of its merge with the next token, its position in the word, and its token id.
ID_BITS, PLACE_BITS = 20, 10
RANK_SHIFT = ID_BITS + PLACE_BITS
NO_TOKEN = (1 << ID_BITS) - 1
NO_MERGE = NO_TOKEN << RANK_SHIFT
# Each byte is paired with the next byte or this end-of-word sentinel, so one lookup gives its initial cell.
WORD_END = 256


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks. A token's rank is also its id."""

    ranks: dict[bytes, int]

    def __post_init__(self):
        if (
            any(bytes([byte]) not in self.ranks for byte in range(256))
            or max(self.ranks.values()) >= NO_TOKEN
        ):
            raise MartwrightError(
                f"a vocabulary needs all 256 single bytes, and ranks below {NO_TOKEN}"
            )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a driver-local vocabulary file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def merges(self) -> Iterator[tuple[int, int, int]]:
        """Yield (left id, right id, merged id) for every token pair whose concatenation is also a token."""
        for token, rank in self.ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self.ranks and token[split:] in self.ranks:
                    yield self.ranks[token[:split]], self.ranks[token[split:]], rank


def encode(
    docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, including rows with a null or duplicate id.

    Other columns are ignored. Null or empty text produces no tokens, and there are no special tokens.
    Among pairs of equal rank, the leftmost merges first. Words longer than `MAX_FOLD_WORD_LENGTH` bytes
    are encoded with an equivalent heap-based algorithm while their block is built.
    """
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")
    )
    merge = partial(_apply_merges, first_cells=_initial_cells(vocabulary))
    merged_words = let(
        _rank_map(vocabulary),
        lambda ranks: transform("words", lambda word: merge(word, ranks)),
    )
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (_common_words(texts, merged_words), vocabulary.ranks)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _build_block(batch, *broadcast.value)
            for batch in rebatch_by_bytes(batches, BLOCK_BYTES)
        )

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(doc: Column) -> Column:
            ids = flatten(transform(doc["codes"], lambda code: encoded_words[code]))
            return struct(doc["doc_id"].alias("doc_id"), ids.alias("ids"))

        return transform("docs", assemble_document)

    blocks = map_batches(texts, build_blocks, BLOCK_FIELDS)
    return blocks.select(
        inline(let(concat(merged_words, "merged_words"), assemble_documents))
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. A null array returns null; null or unknown ids become U+FFFD."""
    tokens: list[str | None] = [None] * (max(vocabulary.ranks.values()) + 1)
    for token, rank in vocabulary.ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    # Casts between binary and string preserve the bytes, and only strings can be concatenated in linear time.
    id_to_token = constant(tokens, "array<binary>").cast("array<string>")
    return array_join(
        transform(ids, lambda token_id: get(id_to_token, token_id)), "", "\ufffd"
    ).cast("binary")


def _rank_map(vocabulary: Vocabulary) -> Column:
    buckets: list[dict[int, int]] = [{} for _ in range(RANK_BUCKETS)]
    for left_id, right_id, merged_id in vocabulary.merges():
        pair = (left_id << ID_BITS) + right_id
        buckets[pair % RANK_BUCKETS][pair] = merged_id << RANK_SHIFT
    return constant(buckets, "array<map<string, bigint>>").cast(
        "array<map<bigint, bigint>>"
    )


def _initial_cells(vocabulary: Vocabulary) -> Column:
    """Build a lookup table from (byte, next byte or `WORD_END`) to its initial cell, with the position unset."""
    ranks = vocabulary.ranks
    byte_tokens = [bytes([byte]) for byte in range(256)]
    pair_ranks = (
        [*(ranks.get(left + right, NO_TOKEN) for right in byte_tokens), NO_TOKEN]
        for left in byte_tokens
    )
    cells = [
        (rank << RANK_SHIFT) + ranks[left]
        for left, row in zip(byte_tokens, pair_ranks)
        for rank in row
    ]
    return constant(cells, "array<bigint>")


def _apply_merges(word: Column, rank_map: Column, first_cells: Column) -> Column:
    """Repeatedly merge a word's lowest-ranked pair until none can merge, using at most one step per byte.

    Spark interprets lambdas node by node, so repeated subexpressions are bound once with `let`.
    """
    id_mask = NO_TOKEN
    pos_id_mask = (1 << RANK_SHIFT) - 1

    def get_rank(left_id: Column, right_id: Column) -> Column:
        rank = let(
            shiftleft(left_id, ID_BITS) + right_id,
            lambda pair: rank_map[pair % RANK_BUCKETS][pair],
        )
        return coalesce(rank, lit(NO_MERGE))

    def merge_pair(cells: Column, best: Column, idx: Column) -> Column:
        """Merge the cells at `idx` and `idx + 1`, and recompute the ranks of the two adjacent pairs."""
        new_id = shiftright(best, RANK_SHIFT)
        prev_cell = cells[idx - 1]
        new_cell = (
            get_rank(new_id, get(cells, idx + 2).bitwiseAND(id_mask))
            + best.bitwiseAND(pos_id_mask - id_mask)
            + new_id
        )
        new_prev_cell = get_rank(
            prev_cell.bitwiseAND(id_mask), new_id
        ) + prev_cell.bitwiseAND(pos_id_mask)
        tail = F.slice(cells, idx + 3, MAX_FOLD_WORD_LENGTH)
        segments = array(
            F.slice(cells, 1, idx - 1), array(new_prev_cell, new_cell), tail
        )
        return flatten(when(idx > 0, segments).otherwise(array(array(new_cell), tail)))

    def merge_step(cells: Column, _: Column) -> Column:
        def index_of(pos_id: Column) -> Column:
            # Counting is much cheaper than `array_position`, which exits via an exception inside a lambda.
            return F.size(
                F.filter(cells, lambda cell: cell.bitwiseAND(pos_id_mask) < pos_id)
            )

        def merge_if_ranked(best: Column) -> Column:
            merged = let(
                let(best.bitwiseAND(pos_id_mask), index_of),
                lambda idx: merge_pair(cells, best, idx),
            )
            return when(best < NO_MERGE, merged).otherwise(cells)

        return let(array_min(cells), merge_if_ranked)

    def extract_token_ids(cells: Column) -> Column:
        return transform(cells, lambda cell: cell.bitwiseAND(id_mask).cast("int"))

    initial_cells = transform(
        word, lambda byte_pair, pos: first_cells[byte_pair] + shiftleft(pos, ID_BITS)
    )
    return aggregate(word, initial_cells, merge_step, extract_token_ids)


def _common_words(texts: DataFrame, merged_words: Column) -> pa.Table:
    """Encode up to `MAX_COMMON_WORDS` short words from a sample of texts, returning `word` and `ids` columns."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {"word": _pretokenize(batch["text"]).vocabulary}
            for batch in rebatch_by_bytes(batches, BLOCK_BYTES)
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            {
                "word": _single_row_list_array(batch["word"]),
                "words": _single_row_list_array(_byte_pairs(batch["word"])),
            }
            for batch in batches
        )

    sample = texts.select("text").sample(
        min(1.0, COMMON_WORD_TEXTS / max(texts.count(), 1)), seed=0
    )
    words = map_batches(sample, extract_words, "word string").filter(
        octet_length("word") <= MAX_COMMON_WORD_LENGTH
    )
    words = (
        words.distinct()
        .limit(MAX_COMMON_WORDS)
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
    )
    blocks = map_batches(
        words, build_blocks, "word array<string>, words array<array<int>>"
    )
    encoded = blocks.select("word", merged_words.alias("ids")).toArrow()
    return pa.table(
        {
            name: pc.list_flatten(encoded[name]).combine_chunks()
            for name in encoded.column_names
        }
    )


def _build_block(
    batch: pa.RecordBatch, common_words: pa.Table, ranks: dict[bytes, int]
) -> Columns:
    """Pack a batch into one row: distinct words to encode, pre-encoded words, and documents as indices into both."""
    words = _pretokenize(batch["text"])
    positions = pc.index_in(common_words["word"], words.vocabulary)
    common_idx = positions.drop_null().to_numpy()
    long_idx = np.flatnonzero(
        pc.binary_length(words.vocabulary).to_numpy() > MAX_FOLD_WORD_LENGTH
    )
    unmerged_idx = np.delete(
        np.arange(len(words.vocabulary)), np.concatenate([common_idx, long_idx])
    )

    ids = common_words["ids"].filter(positions.is_valid()).combine_chunks()
    long_word_ids = [
        _merge_long_word(word.encode(), ranks)
        for word in words.vocabulary.take(long_idx).to_pylist()
    ]
    codes = np.argsort(np.concatenate([unmerged_idx, common_idx, long_idx])).astype(
        np.int32
    )[words.codes]
    docs = pa.StructArray.from_arrays(
        [batch["doc_id"], _list_array(words.bounds, codes)], ["doc_id", "codes"]
    )
    return {
        "words": _single_row_list_array(
            _byte_pairs(words.vocabulary.take(unmerged_idx))
        ),
        "merged_words": _single_row_list_array(
            pa.concat_arrays([ids, pa.array(long_word_ids, ids.type)])
        ),
        "docs": _single_row_list_array(docs),
    }


def _pretokenize(texts: pa.Array) -> EncodedTexts:
    """Split texts into `WORD_PATTERN` matches. Chunks of a space followed by ASCII letters take a fast path."""
    chunks = split_into_chunks(texts)
    is_word = pc.match_substring_regex(chunks.vocabulary, r"\A [A-Za-z]+\z").to_numpy(
        zero_copy_only=False
    )
    chunks_to_split = chunks.vocabulary.filter(~is_word).to_numpy(zero_copy_only=False)
    matches = pa.array(
        map(WORD_PATTERN.findall, chunks_to_split), pa.list_(pa.string())
    )
    single_words = _list_array(
        np.arange(is_word.sum() + 1),
        chunks.vocabulary.filter(is_word).cast(pa.string()),
    )
    chunk_words = pa.concat_arrays([matches, single_words])
    encoded = chunk_words.flatten().dictionary_encode()
    positions = np.argsort(np.argsort(is_word, kind="stable"))
    codes = _list_array(chunk_words.offsets, encoded.indices).take(
        positions[chunks.codes]
    )
    return EncodedTexts(
        encoded.dictionary,
        codes.values.to_numpy(),
        codes.offsets.to_numpy()[chunks.bounds],
    )


def _byte_pairs(words: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(words)
    next_bytes = np.roll(data, -1).astype(np.int32)
    next_bytes[offsets[1:] - 1] = WORD_END
    return _list_array(offsets, data * np.int32(WORD_END + 1) + next_bytes)


def _single_row_list_array(values: pa.Array) -> pa.Array:
    return _list_array([0, len(values)], values)


def _list_array(offsets, values) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def _merge_long_word(word: bytes, ranks: dict[bytes, int]) -> np.ndarray:
    """Encode one word in O(n log n) using a heap of merges and a linked list of tokens indexed by byte offset."""
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and next_start[start] < size:
            end = next_start[next_start[start]]
            if word[start:end] in ranks:
                heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(size):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if next_start[start] and next_start[next_start[start]] == end:
            next_start[next_start[start]] = 0
            next_start[start], prev_start[end] = end, start
            push_candidate(prev_start[start])
            push_candidate(start)
    return np.array(
        [
            ranks[word[start : next_start[start]]]
            for start in range(size)
            if next_start[start]
        ],
        np.int32,
    )
