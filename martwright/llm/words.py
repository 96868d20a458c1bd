"""Dictionary-encode batches of texts so that each distinct word is processed once per batch."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from martwright.llm.arrays import binary_array, lengths_to_offsets, flat_bytes

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts. Text `i` consists of the words `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array) -> EncodedTexts:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D) and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    empty_code = pc.index(vocabulary, "").as_py()
    if empty_code >= 0:
        # Drop the empty tokens produced by leading or trailing whitespace.
        is_empty = codes == empty_code
        offsets = offsets - np.searchsorted(np.flatnonzero(is_empty), offsets)
        codes = codes[~is_empty]
        codes -= codes > empty_code
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
    return EncodedTexts(vocabulary, codes, offsets)


def list_words(texts: pa.Array) -> EncodedTexts:
    """Split like `split_words`, but without hashing. The vocabulary may contain duplicates and unused empty strings."""
    tokens = pc.ascii_split_whitespace(texts)
    offsets = lengths_to_offsets(pc.list_value_length(tokens).to_numpy())
    vocabulary = tokens.flatten()
    codes = np.flatnonzero(pc.binary_length(vocabulary).to_numpy() > 0)
    return EncodedTexts(
        vocabulary, codes.astype(np.int32), np.searchsorted(codes, offsets)
    )


def split_into_chunks(texts: pa.Array) -> EncodedTexts:
    """Split texts losslessly before each space that follows non-whitespace and each period or comma that follows a-z.

    The pre-tokenization pattern of byte-level tokenizers never matches across these boundaries, so the chunks
    can be tokenized independently.
    """
    data, offsets = flat_bytes(texts)
    space_positions = np.flatnonzero(data[2:] == 0x20) + 2
    prev_bytes = data[space_positions - 1]
    is_safe = (prev_bytes > 0x20) & (
        (prev_bytes < 0x80) | ~np.isin(data[space_positions - 2], WIDE_SPACE_BYTES)
    )
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    after_letter = data[punct_positions - 1] - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[is_safe]] = is_boundary[
        punct_positions[after_letter]
    ] = is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = binary_array(data, chunk_offsets).dictionary_encode()
    return EncodedTexts(
        encoded.dictionary.cast(pa.large_string()),
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, offsets),
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across batches and machines."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
