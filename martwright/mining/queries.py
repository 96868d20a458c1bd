"""Market basket and identity resolution queries over `data_dir`, a built warehouse or a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.mining import baskets, identity
from martwright.models.catalog import open_models
from martwright.sources.feeds import CUSTOMERS


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that occur in at least three baskets, with confidence and lift."""
    return baskets.pair_affinity(
        baskets.basket_contents(open_models(spark, data_dir).sales)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to four products that occur in at least ten baskets."""
    return baskets.frequent_sets(
        baskets.basket_contents(open_models(spark, data_dir).sales)
    )


def anchor_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph and its number of co-purchased products."""
    return baskets.anchor_scores(
        baskets.basket_contents(open_models(spark, data_dir).sales)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to an identity cluster based on shared emails and phones."""
    return identity.cluster_accounts(open_models(spark, data_dir).newest(CUSTOMERS))


def customer_fuzzy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of likely duplicate accounts that share no email or phone, with the match evidence."""
    return identity.find_fuzzy_matches(open_models(spark, data_dir).newest(CUSTOMERS))
