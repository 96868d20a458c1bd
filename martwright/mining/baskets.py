"""Market basket analysis. A basket is the set of distinct products in one completed order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from martwright.functions.money import safe_divide
from martwright.operators.cooccurrence import frequent_itemsets, neighbour_counts
from martwright.operators.graph import basket_pagerank
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize
from martwright.runtime.session import run_concurrently


def basket_contents(sales: DataFrame) -> DataFrame:
    """Return one row per `basket` and purchased `item`, excluding returns and zero-quantity lines."""
    purchases = sales.filter(col("quantity") > 0)
    return materialize(
        purchases.select(
            col("order_id").alias("basket"), col("product_id").alias("item")
        ).distinct()
    )


def pair_affinity(basket_items: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least `min_baskets` baskets."""
    pairs = frequent_itemsets(basket_items, min_baskets, max_size=2).select(
        col("items")[0].alias("product_a"),
        col("items")[1].alias("product_b"),
        col("baskets").alias("baskets_both"),
    )
    item_counts = basket_items.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
            "inner",
        )
    confidence = col("baskets_both") / col("baskets_a")
    return pairs.withColumns(
        {
            "confidence_a_to_b": confidence,
            "confidence_b_to_a": col("baskets_both") / col("baskets_b"),
            "lift": confidence * _count_baskets(basket_items) / col("baskets_b"),
        }
    )


def frequent_sets(
    basket_items: DataFrame, min_baskets: int = 10, max_size: int = 4
) -> DataFrame:
    """Return frequent itemsets and their support, as candidates for product bundles."""
    return frequent_itemsets(basket_items, min_baskets, max_size).select(
        col("items").alias("product_ids"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(_count_baskets(basket_items))).alias("support"),
    )


def anchor_scores(basket_items: DataFrame) -> DataFrame:
    """Score each product's centrality in the co-purchase graph. Delisting an anchor product also hurts other sales."""
    degrees, scores = run_concurrently(
        basket_items.sparkSession,
        [
            lambda: materialize(neighbour_counts(basket_items)),
            partial(basket_pagerank, basket_items),
        ],
    )
    return degrees.join(scores, "item").withColumnRenamed("item", "product_id")


def _count_baskets(basket_items: DataFrame) -> int:
    return basket_items.select("basket").distinct().count()
