"""Exact item co-occurrence counts that avoid generating every pair in very large baskets.

The input is always `memberships`: distinct rows of `basket` and `item`. Pairs are generated directly
only for baskets of bounded size. Oversized baskets are still counted in full, using the strategies
described in each function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    bit_xor,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from martwright.operators.dedupe import top_per_key
from martwright.operators.joins import lookup, semi_join, anti_join
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize

# Maximum number of items collected into a single row.
MAX_REGULAR_BASKET_SIZE = 128


def frequent_itemsets(
    memberships: DataFrame,
    min_baskets: int,
    max_size: int,
    ordinary_size: int = MAX_REGULAR_BASKET_SIZE,
) -> DataFrame:
    """Return all sets of 2 to `max_size` `items` whose support count, `baskets`, is at least `min_baskets`.

    Itemsets grow one item at a time. Each iteration keeps only the occurrences of frequent itemsets,
    then finds frequent pairs among the items that follow the same `prefix`.
    """
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    projected = semi_join(memberships, frequent_items, "item").withColumn(
        "prefix", F.slice(array("item"), 1, 0)
    )
    pair_key = ["prefix", "first", "second"]
    itemsets = []
    for _ in range(2, max_size + 1):
        occurrences = _candidate_pair_occurrences(
            materialize(projected), min_baskets, ordinary_size
        )
        pair_counts = occurrences.groupBy(*pair_key).agg(count("*").alias("baskets"))
        frequent_pairs = materialize(pair_counts.filter(col("baskets") >= min_baskets))
        itemsets.append(
            frequent_pairs.select(
                concat("prefix", array("first", "second")).alias("items"), "baskets"
            )
        )
        projected = lookup(occurrences, frequent_pairs, pair_key, "left_semi").select(
            array_append("prefix", col("first")).alias("prefix"),
            "basket",
            col("second").alias("item"),
        )
    return union_all(itemsets)


def neighbour_counts(
    memberships: DataFrame, ordinary_size: int = MAX_REGULAR_BASKET_SIZE
) -> DataFrame:
    """Count the distinct `neighbours` that share a basket with each `item`, omitting items with none.

    Items in exactly the same oversized baskets have the same neighbours in those baskets, so they
    are grouped into equivalence classes and counted per class.
    """
    oversized = _find_oversized_baskets(memberships, ["basket"], ordinary_size)
    pairs = (
        _generate_basket_pairs(anti_join(memberships, oversized, "basket"), ["basket"])
        .drop("basket")
        .distinct()
    )
    partial_counts = []
    if not oversized.isEmpty():
        oversized_rows = semi_join(memberships, oversized, "basket")
        # Two independent 64-bit digests of an item's set of oversized baskets.
        digests = [
            bit_xor(xxhash64(lit(seed), "basket")).alias(f"digest_{seed}")
            for seed in (1, 2)
        ]
        item_classes = materialize(
            oversized_rows.groupBy("item").agg(struct(*digests).alias("class"))
        )
        class_sizes = (
            lookup(oversized_rows, item_classes, "item", "inner")
            .groupBy("basket", "class")
            .count()
        )
        basket_classes = class_sizes.select(
            "basket", struct("class", "count").alias("item")
        )
        class_pairs = materialize(
            _generate_tiled_pairs(basket_classes, ["basket"], ordinary_size)
            .drop("basket")
            .distinct()
        )

        intra_class = item_classes.groupBy("class").agg(
            (count("*") - 1).alias("neighbours")
        )
        inter_class = _symmetrize_pairs(class_pairs).select(
            "item.class", col("other.count").alias("neighbours")
        )
        class_totals = (
            intra_class.union(inter_class)
            .groupBy("class")
            .agg(F.sum("neighbours").alias("neighbours"))
        )
        partial_counts.append(
            lookup(item_classes, class_totals, "class", "inner").drop("class")
        )
        pairs = _exclude_oversized_basket_pairs(pairs, item_classes, class_pairs)
    partial_counts.append(
        _symmetrize_pairs(pairs).select("item", lit(1).alias("neighbours"))
    )
    return (
        union_all(partial_counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _exclude_oversized_basket_pairs(
    pairs: DataFrame, item_classes: DataFrame, class_pairs: DataFrame
) -> DataFrame:
    """Return the pairs whose items do not share an oversized basket."""
    for side in ("first", "second"):
        pairs = lookup(pairs, item_classes.toDF(side, f"{side}_class"), side)
    candidates = pairs.filter(
        col("first_class").isNull()
        | ~col("first_class").eqNullSafe(col("second_class"))
    )
    cooccurring = (
        _symmetrize_pairs(class_pairs)
        .select("item.class", "other.class")
        .toDF("first_class", "second_class")
    )
    return anti_join(candidates, cooccurring, ["first_class", "second_class"]).select(
        "first", "second"
    )


def _candidate_pair_occurrences(
    df: DataFrame, min_baskets: int, ordinary_size: int
) -> DataFrame:
    """Return all occurrences of the pairs whose support could reach `min_baskets`.

    Each item's `min_baskets - 1` largest oversized baskets are deferred, since they alone cannot make
    a pair frequent. A frequent pair must also occur in another basket, so the deferred baskets are
    probed only for pairs found elsewhere, at a fixed number of lookups per pair.
    """
    basket_key = ["prefix", "basket"]
    oversized = _find_oversized_baskets(df, basket_key, ordinary_size)
    if oversized.isEmpty():
        return _generate_basket_pairs(df, basket_key)

    oversized_rows = materialize(lookup(df, oversized, basket_key, "inner"))
    largest = top_per_key(
        oversized_rows,
        ["prefix", "item"],
        [desc("size"), asc("basket")],
        min_baskets - 1,
        "place",
    )
    deferred = materialize(largest.select(*basket_key, "item"))
    remaining = anti_join(oversized_rows, deferred, [*basket_key, "item"]).drop("size")
    pairs = materialize(
        _generate_basket_pairs(
            anti_join(df, oversized, basket_key), basket_key
        ).unionByName(_generate_tiled_pairs(remaining, basket_key, ordinary_size))
    )

    def probe(deferred_col: str, probe_col: str, target: DataFrame) -> DataFrame:
        candidates = pairs.select("prefix", "first", "second").distinct()
        joined = lookup(
            candidates,
            deferred.withColumnRenamed("item", deferred_col),
            ["prefix", deferred_col],
            "inner",
        )
        return semi_join(
            joined,
            target.withColumnRenamed("item", probe_col),
            [*basket_key, probe_col],
        )

    return union_all(
        [
            pairs,
            probe("first", "second", target=oversized_rows),
            probe("second", "first", target=remaining),
        ]
    )


def _find_oversized_baskets(
    df: DataFrame, basket_key: Sequence[str], ordinary_size: int
) -> DataFrame:
    sizes = df.groupBy(*basket_key).agg(count("*").alias("size"))
    return materialize(sizes.filter(col("size") > ordinary_size))


def _generate_basket_pairs(df: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Generate the item pairs (`first` < `second`) in each basket. Baskets must not be oversized."""
    return (
        df.groupBy(*basket_key)
        .agg(sort_array(collect_list("item")).alias("items"))
        .select(*basket_key, "items", posexplode("items").alias("place", "first"))
        .select(
            *basket_key,
            "first",
            explode(F.slice("items", col("place") + 2, size("items"))).alias("second"),
        )
    )


def _generate_tiled_pairs(
    df: DataFrame, basket_key: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair the remaining items of oversized baskets (`first` < `second`) using a self-join salted by tile."""
    tile_counts = df.groupBy(*basket_key).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    tiled = lookup(df, tile_counts, basket_key, "inner")
    left = tiled.select(
        *basket_key,
        col("item").alias("first"),
        pmod(xxhash64("item"), "tiles").alias("tile"),
    )
    right = tiled.select(
        *basket_key,
        col("item").alias("second"),
        explode(sequence(lit(0), col("tiles") - 1)).alias("tile"),
    )
    return lookup(
        left, right, [*basket_key, "tile"], "inner", where=col("first") < col("second")
    ).drop("tile")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = [("first", "second"), ("second", "first")]
    return pairs.select(
        inline(
            array(
                *(
                    struct(col(src).alias("item"), col(dst).alias("other"))
                    for src, dst in directions
                )
            )
        )
    )
