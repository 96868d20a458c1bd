"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

This is best-fit packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) over the whole
corpus rather than per partition. Spark counts and numbers the pieces by length; a bounded-size plan maps
each number to a sequence and offset. Token ids are stored as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    floor,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from tokenizers import Tokenizer

from martwright.errors import MartwrightError
from martwright.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)
from martwright.llm.best_fit import plan_best_fit
from martwright.llm.positions import with_positions
from martwright.llm.words import split_into_chunks
from martwright.llm.workers import Columns, rebatch_by_bytes, map_batches, text_or_empty
from martwright.runtime.frames import create_local_df
from martwright.runtime.scratch import materialize

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
PIECE_FIELDS = "doc_id long, start long, length long, doc_tokens long, ids binary"
TOKENIZE_BATCH_BYTES = 8 << 20
CHUNKS_PER_CALL = 256
# Each task clears its cache of encoded chunks once the chunks exceed this size.
CHUNK_CACHE_BYTES = 16 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Output columns: `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `ids_crc32`, `sequence_id`, `offset`.

    `end_id` is appended to each document's token ids, so null or empty text yields only that id. Documents
    longer than `window` are split into full windows and a remainder. Sequences are numbered from 0 and
    filled without gaps. Every row is packed, even with a null or duplicate id. Other columns are ignored,
    and empty input returns no pieces. Pieces of equal length are ordered by a hash, so the result does not
    depend on partitioning.
    """
    pieces = tokenize_and_split(docs, tokenizer_path, end_id, window, doc_id, text)
    materialized = materialize(pieces.withColumn("ids_crc32", crc32("ids")))
    return pack_pieces(materialized, ["doc_id", "start", "ids_crc32"], window)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = SEQUENCE_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `window` tokens.

    `tokenizer_path` must point to a byte-level `tokenizers` file on the driver.
    """
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_byte_level_definition(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = _ChunkTokenizer(definition_broadcast.value)
        for batch in rebatch_by_bytes(batches, TOKENIZE_BATCH_BYTES):
            ids, offsets = tokenizer.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // window)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            lengths = np.minimum(token_counts[doc_indices] - starts, window)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": binary_array(ids, lengths_to_offsets(lengths)),
            }

    return map_batches(
        docs.select(col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")),
        tokenize_batches,
        PIECE_FIELDS,
    )


def pack_pieces(
    pieces: DataFrame, key_columns: list[str], window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length` from 1 to `window`. `key_columns` break ties."""
    length_counts = pieces.groupBy(
        when(col("length").between(1, window), col("length"))
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise MartwrightError(f"every piece needs a length from 1 to {window}")
    plan = create_local_df(
        pieces.sparkSession,
        plan_best_fit(histogram, window),
        "length long, first_piece long, first_window long, per_window long, offset long",
    )
    steps_by_length = plan.groupBy("length").agg(
        collect_list(struct(*plan.columns[1:])).alias("steps")
    )
    matching_step = array_max(
        F.filter("steps", lambda step: step["first_piece"] <= col("position"))
    )
    numbered = with_positions(pieces, "length", key_columns, few_groups=True)
    planned = numbered.join(broadcast(steps_by_length), "length").withColumn(
        "step", matching_step
    )
    index_in_step = col("position") - col("step.first_piece")
    per_window = col("step.per_window")
    return planned.select(
        *pieces.columns,
        (col("step.first_window") + floor(index_in_step / per_window)).alias(
            "sequence_id"
        ),
        (col("step.offset") + index_in_step % per_window * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, window: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`.

    `ids` is padded to `window`, `tokens` is the unpadded token count, and `pieces` holds each piece's location.
    """
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("tokens")
    )
    padding = unhex(
        repeat(
            lit(ID_TYPE.type(pad_id).tobytes().hex()),
            (window - col("tokens")).cast("int"),
        )
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _read_byte_level_definition(path: str) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_cross_chunk_tokens = any(
        {*" .,"} & {*token["content"]} or token["rstrip"]
        for token in config.get("added_tokens", [])
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config.get("normalizer")
        or has_cross_chunk_tokens
    ):
        raise MartwrightError(f"{path} is not a plain byte-level tokenizer")
    return definition


class _ChunkTokenizer:
    """Tokenizer wrapper that caches each distinct chunk's ids. Output matches tokenizing the whole text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._known.nbytes > CHUNK_CACHE_BYTES:
            self._forget()
        chunks = split_into_chunks(texts)
        cache_indices = (
            pc.index_in(chunks.vocabulary, self._known)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        self._learn(chunks.vocabulary.filter(is_cache_miss))
        starts = self._bounds[cache_indices][chunks.codes]
        lengths = np.diff(self._bounds)[cache_indices][chunks.codes]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[chunks.bounds],
        )

    def _forget(self) -> None:
        self._known, self._ids, self._bounds = (
            pa.array([], pa.large_string()),
            np.zeros(0, ID_TYPE),
            lengths_to_offsets([]),
        )

    def _learn(self, chunks: pa.Array) -> None:
        chunk_texts = chunks.to_numpy(zero_copy_only=False).tolist()
        batches = (
            [chunk_texts[start : start + CHUNKS_PER_CALL]]
            for start in range(0, len(chunk_texts), CHUNKS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode_batch_fast(batch, True, add_special_tokens=False)[
                0
            ].ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), flat_bytes(chunks)[1][1:]
        )
        self._bounds = np.append(self._bounds, len(self._ids) + ends)
        self._known, self._ids = pa.concat_arrays([self._known, chunks]), np.append(
            self._ids, ids
        )
