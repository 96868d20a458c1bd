"""Partition a corpus into size-limited shards using extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose id hash starts with a given bit prefix. Only oversized buckets are split,
on the next bit, so other shards stay unchanged as the corpus grows. A directory indexed by the leading bits
maps each document to its bucket. Everything runs as DataFrame operations, so buckets stay distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    lit,
    lpad,
    monotonically_increasing_id,
    nullif,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from martwright.errors import MartwrightError
from martwright.llm.positions import with_positions
from martwright.operators.joins import lookup
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize

SHARD_BYTES = 16 << 20
HASH_BITS = 60
BITS_PER_PASS = 10
# A directory row takes about 60 bytes. Directories above this threshold use a shuffle join.
MAX_BROADCAST_SLOTS = 500_000


@dataclass(frozen=True)
class BucketDirectory:
    """Hash directory whose `slots` map each `slot` (the leading `bits` of a hash) to buckets (`depth`, `prefix`).

    A shallow bucket spans several slots. Unlike in classic extendible hashing, unusually deep buckets share
    a slot, so two large documents with similar hashes cannot repeatedly double the directory size.
    """

    slots: DataFrame
    bits: int
    buckets: int
    has_overflow: bool


def assign_shards(
    docs: DataFrame,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `shard_id` and `shard_depth` (the bucket depth) to every row, replacing columns with those names.

    A row's size is the UTF-8 byte length of its text (0 for null) plus one terminator byte. Shard `b01` holds
    hashes starting with the bits 01; if the id is null, the text is hashed instead. Rows with the same id cannot
    be split by hash, so if they exceed the limit they overflow into `b01-1`, `b01-2` and so on. Only a single-row
    shard can exceed the limit. Empty input produces no shards. Buckets do not depend on input partitioning.
    """
    if max_bytes < 1:
        raise MartwrightError("max_bytes must be positive")
    input_df = docs.drop("shard_id", "shard_depth")
    key_hash = when(col(id_col).isNull(), xxhash64(text_col)).otherwise(
        xxhash64(id_col)
    )
    hashed_df = input_df.select(
        shiftrightunsigned(key_hash, 64 - HASH_BITS).alias("hash"),
        (coalesce(octet_length(text_col), lit(0)).cast("long") + 1).alias("bytes"),
        struct("*").alias("row"),
    )
    directory = build_directory(hashed_df.select("hash", "bytes"), max_bytes)
    bucketed_df = assign_buckets(hashed_df, directory)
    paged_df = bucketed_df.filter(col("page_rows").isNull()).withColumn("page", lit(0))
    if directory.has_overflow:
        paged_df = paged_df.unionByName(
            _assign_overflow_pages(bucketed_df.filter(col("page_rows").isNotNull()))
        )
    prefix_bits = substring(lpad(F.bin("hash"), HASH_BITS, "0"), lit(1), col("depth"))
    shard_id = concat_ws(
        "-", concat(lit("b"), prefix_bits), nullif(col("page"), lit(0))
    )
    return paged_df.select(
        "row.*", shard_id.alias("shard_id"), col("depth").alias("shard_depth")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard under the new directory `path`, and return a DataFrame that reads them."""
    sharded_df = assign_shards(docs, max_bytes, id_col, text_col)
    sharded_df.repartition("shard_id").write.partitionBy("shard_id").parquet(path)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def build_directory(row_sizes: DataFrame, max_bytes: int) -> BucketDirectory:
    """Split buckets of (`hash`, `bytes`) rows until each fits in `max_bytes` or holds a single hash value.

    Each pass resolves `BITS_PER_PASS` levels of splits. Later passes process only rows in oversized buckets.
    """
    leaf_dfs = []
    pending_df = materialize(row_sizes)
    for start_depth in range(0, HASH_BITS + 1, BITS_PER_PASS):
        end_depth = min(start_depth + BITS_PER_PASS - 1, HASH_BITS)
        nodes = materialize(
            _compute_prefix_splits(pending_df, start_depth, end_depth, max_bytes)
        )
        split_nodes = nodes.filter("splits")
        parents = split_nodes.select(
            (col("depth") + 1).alias("depth"), col("prefix").alias("parent")
        )
        unsplit_nodes = nodes.filter(~col("splits")).withColumn(
            "parent", shiftright("prefix", 1)
        )
        leaf_dfs += [
            unsplit_nodes.filter(col("depth") == start_depth),
            unsplit_nodes.join(parents, ["depth", "parent"], "left_semi"),
        ]
        pending_prefixes = split_nodes.filter(col("depth") == end_depth).select(
            "prefix"
        )
        if pending_prefixes.isEmpty():
            break
        prefixed_df = pending_df.withColumn("prefix", _leading_bits(lit(end_depth)))
        pending_df = materialize(
            lookup(prefixed_df, pending_prefixes, "prefix", "left_semi").drop("prefix")
        )

    buckets = materialize(union_all(leaf_dfs).select("depth", "prefix", "page_rows"))
    n_buckets, max_depth, n_overflow = buckets.agg(
        count("*"), F.max("depth"), count("page_rows")
    ).first()
    global_depth = min(max_depth or 0, n_buckets.bit_length() + 1)
    pad_bits, excess_bits = (
        greatest(diff, lit(0))
        for diff in (global_depth - col("depth"), col("depth") - global_depth)
    )
    first_slot = _shift_bits(
        "shiftleft", _shift_bits("shiftright", col("prefix"), excess_bits), pad_bits
    )
    last_slot = first_slot + _shift_bits("shiftleft", lit(1).cast("long"), pad_bits) - 1
    return BucketDirectory(
        buckets.withColumn("slot", explode(sequence(first_slot, last_slot))),
        global_depth,
        n_buckets,
        n_overflow > 0,
    )


def assign_buckets(df: DataFrame, directory: BucketDirectory) -> DataFrame:
    """Join each row to its bucket by `hash` prefix."""
    can_broadcast = (1 << directory.bits) + directory.buckets <= MAX_BROADCAST_SLOTS
    slots = broadcast(directory.slots) if can_broadcast else directory.slots
    slotted_df = df.withColumn("slot", _leading_bits(lit(directory.bits)))
    return lookup(
        slotted_df,
        slots,
        "slot",
        "inner",
        where=_leading_bits(col("depth")) == col("prefix"),
    )


def _compute_prefix_splits(
    row_sizes: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Compute the `splits` flag and overflow `page_rows` of each non-empty prefix of `start_depth` to `end_depth` bits."""
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.max("largest").alias("largest"),
        F.min("low").alias("low"),
        F.max("hash").alias("hash"),
    ]
    row_stats = row_sizes.withColumns({"largest": col("bytes"), "low": col("hash")})
    prefix_stats = row_stats.groupBy(_leading_bits(lit(end_depth))).agg(*agg_exprs)
    exploded_df = prefix_stats.withColumn(
        "depth", explode(sequence(lit(start_depth), lit(end_depth)))
    )
    nodes = exploded_df.groupBy(
        "depth", _leading_bits(col("depth")).alias("prefix")
    ).agg(*agg_exprs)
    is_oversized = (col("bytes") > max_bytes) & (col("bytes") > col("largest"))
    page_rows = greatest(floor(max_bytes / col("largest")), lit(1))
    return nodes.select(
        "depth",
        "prefix",
        (is_oversized & (col("low") < col("hash"))).alias("splits"),
        when(is_oversized, page_rows).alias("page_rows"),
    )


def _assign_overflow_pages(df: DataFrame) -> DataFrame:
    # This id is the only tiebreaker between duplicate rows. Materialize it so it is stable across task retries.
    numbered_df = materialize(df.withColumn("number", monotonically_increasing_id()))
    page = floor(col("position") / col("page_rows"))
    return with_positions(numbered_df, "hash", ["number"]).select(
        *df.columns, page.alias("page")
    )


def _leading_bits(n_bits: Column) -> Column:
    return _shift_bits("shiftright", col("hash"), HASH_BITS - n_bits)


def _shift_bits(func_name: str, value: Column, n_bits: Column) -> Column:
    """Call a SQL shift function by name, since the Python API does not accept a column as the shift amount."""
    return call_function(func_name, value, n_bits)
