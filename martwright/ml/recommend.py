"""Recommend products that a customer has not bought yet.

A product's score is its popularity, weighted by the customer's affinity for its category relative to
the average customer. The weighting preserves popularity order within a category, so the exact top N
can be computed from the top of a few rankings, without scoring the full catalog.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from martwright.functions.dates import as_date
from martwright.models.calendar import CALENDAR, Calendar
from martwright.operators.dedupe import top_per_key
from martwright.operators.joins import lookup
from martwright.operators.ranking import with_running_totals
from martwright.runtime.scratch import materialize

# Smoothing prior for category affinity, expressed as a number of purchases by the average customer.
PRIOR_PURCHASES = 8
ALL_CATEGORIES = "*"
# Rankings are split into bitmap pages with one bit per product. A page must fit in a 64-bit integer.
PAGE_SIZE = 64


def recommend(
    sales: DataFrame,
    dim_product: DataFrame,
    cutoff: date,
    top_n: int = 10,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Return the `top_n` active products for each customer, based on purchases before `cutoff`."""
    order_date = as_date("order_date")
    training_sales = sales.filter(
        (col("quantity") > 0)
        & (order_date >= calendar.first_day)
        & (order_date < cutoff)
    )
    purchases = materialize(
        training_sales.select("customer_id", "product_id").distinct()
    )
    rankings = _rank_by_popularity(purchases, dim_product)
    bitmaps = materialize(_build_purchase_bitmaps(purchases, rankings))

    affinities = _category_affinities(bitmaps, rankings)
    candidates = lookup(
        _top_unpurchased_candidates(bitmaps, top_n),
        rankings,
        ["chart", "place"],
        "inner",
    )
    # Avoid duplicates: categories the customer buys from are already covered by their own rankings.
    scored = (
        lookup(candidates, affinities, ["customer_id", "category"])
        .filter((col("chart") != ALL_CATEGORIES) | col("taste").isNull())
        .withColumn("score", col("buyers") * coalesce("taste", lit(1.0)))
    )
    top_products = top_per_key(
        scored, ["customer_id"], [desc("score"), asc("product_id")], top_n, "pick_rank"
    )
    return top_products.select("customer_id", "pick_rank", "product_id")


def _rank_by_popularity(purchases: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Rank active products per category and overall. `chart` names the ranking; `place` is the zero-based rank."""
    category = concat(lit("category:"), coalesce("category", lit("")))
    active_products = dim_product.filter("is_active").select(
        "product_id", category.alias("category")
    )
    buyer_counts = (
        purchases.groupBy("product_id")
        .agg(count("*").alias("buyers"))
        .join(active_products, "product_id")
        .withColumn("chart", explode(array("category", lit(ALL_CATEGORIES))))
    )
    ranked = with_running_totals(
        buyer_counts, [desc("buyers"), asc("product_id")], {"place": lit(1)}, ["chart"]
    )
    return materialize(ranked.withColumn("place", col("place") - 1))


def _build_purchase_bitmaps(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    """Build a bitmap of purchased ranks per customer, ranking and page. Every customer gets the overall ranking."""
    purchase_bits = lookup(purchases, rankings, "product_id", "inner").select(
        "customer_id",
        "chart",
        expr(f"place div {PAGE_SIZE}").alias("page"),
        expr(f"shiftleft(1L, int(place % {PAGE_SIZE}))").alias("bought"),
    )
    defaults = purchases.select("customer_id", lit(ALL_CATEGORIES), lit(0), lit(0))
    return (
        purchase_bits.union(defaults)
        .groupBy("customer_id", "chart", "page")
        .agg(bit_or("bought").alias("bought"))
    )


def _top_unpurchased_candidates(bitmaps: DataFrame, top_n: int) -> DataFrame:
    """Return at least the first `top_n` unpurchased ranks for each customer and ranking.

    Candidates are on the first page, or on a page that follows one with too few unset bits. A customer
    who bought most of the catalog therefore produces many rows rather than one large array.
    """
    needs_next_page = bit_count("bought") > PAGE_SIZE - top_n
    purchased_page = struct("page", "bought", lit(False).alias("is_wanted"))
    candidate_pages = [
        struct(page.alias("page"), lit(0).alias("bought"), lit(True).alias("is_wanted"))
        for page in (lit(0), when(needs_next_page, col("page") + 1).otherwise(0))
    ]
    bit_positions = sequence(
        lit(0), least(bit_count("bought") + top_n, lit(PAGE_SIZE)) - 1
    )
    return (
        bitmaps.select(
            "customer_id", "chart", inline(array(purchased_page, *candidate_pages))
        )
        .groupBy("customer_id", "chart", "page")
        .agg(bit_or("bought").alias("bought"), bool_or("is_wanted").alias("is_wanted"))
        .filter("is_wanted")
        .withColumn("slot", explode(bit_positions))
        .filter(bit_get("bought", col("slot")) == 0)
        .select(
            "customer_id",
            "chart",
            (col("page") * PAGE_SIZE + col("slot")).alias("place"),
        )
    )


def _category_affinities(bitmaps: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute each customer's category affinity as the lift over having no purchases in that category."""
    totals = (
        rankings.filter(col("chart") == ALL_CATEGORIES)
        .groupBy("category")
        .agg(F.sum("buyers").alias("buyers"))
    )
    (total_buyers,) = totals.agg(F.sum("buyers")).first()
    purchase_counts = (
        bitmaps.filter(col("chart") != ALL_CATEGORIES)
        .groupBy("customer_id", col("chart").alias("category"))
        .agg(F.sum(bit_count("bought")).alias("purchases"))
    )
    prior = PRIOR_PURCHASES * col("buyers") / lit(total_buyers)
    return lookup(purchase_counts, totals, "category", "inner").select(
        "customer_id", "category", (1 + col("purchases") / prior).alias("taste")
    )
