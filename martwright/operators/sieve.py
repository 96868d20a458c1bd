"""A Bloom filter backed by a small DataFrame, used to prefilter a large table before a shuffle join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from martwright.operators.joins import semi_join

# The filter has at most this many rows of two longs, regardless of the key count. The false positive
# rate is about 3% at eight keys per word, and rises beyond that.
BLOOM_FILTER_WORDS = 1 << 21
BITS_PER_KEY = 3


class BloomFilter:
    """Matches every row whose key is in `keys_df`, plus a few false positives. Key types must be identical."""

    def __init__(
        self,
        keys_df: DataFrame,
        on: str | Sequence[str],
        words: int = BLOOM_FILTER_WORDS,
    ):
        self._on = [on] if isinstance(on, str) else list(on)
        self._words = words
        word_index, mask = self._probe()
        self._table = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
            bit_or(mask).alias("_sieve_bits")
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter (the complement of `passed`)."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_index, mask = self._probe()
        all_bits_set = col("_sieve_bits").bitwiseAND(mask) == mask
        return df.join(
            broadcast(self._table),
            (word_index == col("_sieve_word")) & all_bits_set,
            how,
        )

    def _probe(self) -> tuple[Column, Column]:
        key_hash = xxhash64(*self._on)
        bit_positions = (
            shiftright(key_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        return pmod(key_hash, self._words), reduce(
            lambda mask, bit: mask.bitwiseOR(bit), bits
        )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter `df` for an inner or semi join with `keys_df`, so that few unmatched rows are shuffled.

    The filter is skipped if `keys_df` is within the auto-broadcast threshold, since that join needs no shuffle.
    """
    broadcast_threshold = (
        keys_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    is_broadcast = (
        keys_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= broadcast_threshold
    )
    return df if is_broadcast else BloomFilter(keys_df, on).passed(df)


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Like `semi_join`, for selective joins: most unmatched rows are dropped at the scan, before the shuffle."""
    return semi_join(bloom_prefilter(df, other_df, on), other_df, on)
