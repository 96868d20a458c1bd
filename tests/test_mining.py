"""Test basket analysis, graph algorithms and identity resolution against brute force. Personal data is synthetic."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from martwright.mining import queries
from martwright.mining.identity import (
    build_account_profiles,
    find_fuzzy_matches,
    score_pairs,
)
from martwright.models.catalog import open_models
from martwright.operators.cooccurrence import frequent_itemsets, neighbour_counts
from martwright.operators.graph import basket_pagerank, connected_components
from martwright.runtime.frames import create_local_df
from martwright.sources.feeds import CUSTOMERS
from tests.builders import make_raw_df
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    run_sql_spec,
    collect_sorted_tuples,
)


def generate_baskets() -> list[list[int]]:
    rng = Random(3)
    sizes = [1, 2, 2, 3, 4] * 12 + [5, 6, 7, 9, 12, 16, 20]
    return [
        sorted(rng.sample(range(22 if size > 4 else 26), size)) for size in sizes
    ] + [[90], [91, 92]]


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return create_local_df(spark, rows, "basket int, item int")


def compute_exact_pagerank(baskets) -> tuple[dict, dict]:
    """Solve the PageRank linear system and return the scores and neighbour counts, both keyed by item."""
    items = sorted({item for basket in baskets if len(basket) > 1 for item in basket})
    index_by_item = {item: i for i, item in enumerate(items)}
    weights = np.zeros((len(items), len(items)))
    for basket in baskets:
        for src, dst in combinations(basket, 2):
            weights[index_by_item[src], index_by_item[dst]] += 1
    weights += weights.T
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(items), 0.15 / len(items)))
    return dict(zip(items, scores)), dict(zip(items, (weights > 0).sum(axis=0)))


@pytest.mark.parametrize("ordinary_size", [4, 100])
def test_frequent_itemsets_are_exact_for_any_basket_size_threshold(
    spark, ordinary_size
):
    baskets = generate_baskets()
    counts = Counter(
        itemset
        for basket in baskets
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    itemsets_df = frequent_itemsets(
        make_basket_items_df(spark, baskets),
        min_baskets=3,
        max_size=4,
        ordinary_size=ordinary_size,
    )
    assert collect_sorted_tuples(itemsets_df) == sorted(
        (list(itemset), count) for itemset, count in counts.items() if count >= 3
    )


@pytest.mark.parametrize("ordinary_size", [4, 10, 100])
def test_neighbour_counts_are_exact_for_any_basket_size_threshold(spark, ordinary_size):
    _, expected = compute_exact_pagerank(generate_baskets())
    assert (
        dict(
            neighbour_counts(
                make_basket_items_df(spark, generate_baskets()), ordinary_size
            ).collect()
        )
        == expected
    )


def test_oversized_baskets_are_not_exploded_into_pairs(spark):
    """Enumerating all item pairs in the two oversized baskets would produce billions of rows."""
    size = 60_000
    baskets = [
        range(size),
        range(size),
        *([item, item + 1] for item in range(0, size, 2)),
    ]
    basket_items_df = make_basket_items_df(spark, baskets)
    assert (
        frequent_itemsets(basket_items_df, min_baskets=3, max_size=3).count()
        == size // 2
    )
    assert collect_sorted_tuples(
        neighbour_counts(basket_items_df).groupBy("neighbours").count()
    ) == [(size - 1, size)]


def test_pagerank_converges_on_slow_mixing_graph(spark):
    star_and_path = (
        [[0, leaf] for leaf in range(1, 9)]
        + [[node, node + 1] for node in range(10, 18)]
        + [[50]]
    )
    expected, _ = compute_exact_pagerank(star_and_path)
    assert dict(
        basket_pagerank(make_basket_items_df(spark, star_and_path)).collect()
    ) == pytest.approx(expected, rel=0.001)


def test_anchor_product_scores_match_exact_pagerank(spark, data_dir):
    baskets = defaultdict(list)
    for row in run_sql_spec("basket_contents", data_dir).to_pylist():
        baskets[row["order_id"]].append(row["product_id"])
    expected_scores, expected_neighbour_counts = compute_exact_pagerank(
        baskets.values()
    )
    rows = queries.anchor_product_scores(spark, data_dir).collect()
    assert {row.product_id: row.neighbours for row in rows} == expected_neighbour_counts
    assert {row.product_id: row.score for row in rows} == pytest.approx(
        expected_scores, rel=0.001
    )
    assert sum(row.score for row in rows) == pytest.approx(1)


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = Random(5).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2999)),
        (3001, 3002),
        (3002, 3000),
    ]
    edges += [(3000, 3001), (3001, 3000), (4000, 4000)]
    components_df = connected_components(
        create_local_df(spark, edges, "one int, other int")
    )
    assert collect_sorted_tuples(components_df) == [
        (node, node // 1000 * 1000) for node in [*range(1000), *range(2000, 3003)]
    ]


def make_accounts_df(spark, accounts):
    columns = (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "address_line1",
        "postal_code",
    )
    return make_raw_df(
        spark, CUSTOMERS, *(dict(zip(columns, account)) for account in accounts)
    )


@pytest.mark.parametrize(
    "strangers",
    [[], [("A0", "Ivo", "Brandt", "ivo.brandt77@three.example", None, "9 Elm Way")]],
)
def test_duplicate_accounts_match_despite_name_collisions_or_partial_names(
    spark, strangers
):
    accounts = [
        (
            "A1",
            "Ivo",
            "Brandt",
            "ivo.brandt@one.example",
            None,
            "1200 North Harbour Street",
        ),
        (
            "A2",
            "Ivo",
            "Brandt",
            "ivobrandt@two.example",
            None,
            "1200 Nrth Harbor Street",
        ),
        ("B1", "Marta", "Quill", "mq@one.example", None, "12 Fen Lane"),
        ("B2", "Marta", "-", "marta@two.example", None, "12 Fen Lane"),
    ]
    matches_df = find_fuzzy_matches(make_accounts_df(spark, accounts + strangers))
    assert collect_sorted_tuples(matches_df, "customer_id", "matched_customer_id") == [
        ("A2", "A1"),
        ("B2", "B1"),
    ]


def test_fuzzy_matches_equal_brute_force_scoring_of_same_name_pairs(spark):
    rng = Random(2)

    def add_typos(text: str) -> str:
        return "".join(
            char if rng.random() < 0.93 else rng.choice(["", "x", char + "q"])
            for char in text
        )

    streets = [
        "1200 North Harbour Street",
        "7 Old Mill Row",
        "45 Lower Cathedral Gardens East, Flat 12",
    ] * 30
    accounts = [
        (f"A{i:02}", "Ivo", "Brandt", f"{i}@one.example", None, add_typos(street))
        for i, street in enumerate(streets)
    ]
    accounts_df = make_accounts_df(spark, accounts)
    id_pairs = [(right[0], left[0]) for left, right in combinations(accounts, 2)]
    all_pairs_df = create_local_df(
        spark, id_pairs, "customer_id string, matched_customer_id string"
    )
    expected = (
        score_pairs(all_pairs_df, build_account_profiles(accounts_df))
        .filter("probability >= 0.5")
        .toArrow()
    )
    assert 200 < expected.num_rows < len(id_pairs) / 3
    assert_same_rows(find_fuzzy_matches(accounts_df, tile=4).drop("evidence"), expected)


def test_duplicate_accounts_match_with_typos_in_both_name_and_address(spark):
    accounts = [
        ("A1", "Marta", "Quill", "a@one.example", None, "12 Fen Lane", "40213"),
        ("A2", "Marta", "Qiull", "b@one.example", None, "12 Fenn Lane", "40213"),
        ("A3", "Osric", "Quill", "c@one.example", None, "12 Fen Lame", "40213"),
        (
            "A4",
            "Martha",
            "Quill",
            "d@one.example",
            None,
            "12 Cathedral Gardens",
            "40213",
        ),
        ("B1", "Ivo", "Brandt", "e@one.example", None, "3 Mill Row", "71305"),
        ("B2", "Ivo", "Brant", "f@one.example", None, "3 Mill Row", "1305"),
        ("C1", "Nell", "Ashby", "g@one.example", None, "Rose Cottage", "88120"),
        ("C2", "Nel", "Ashby", "h@one.example", None, "Rose Cottage", "88102"),
    ]
    matches_df = find_fuzzy_matches(make_accounts_df(spark, accounts))
    expected = [
        (f"{prefix}2", f"{prefix}1", ["LIKE_NAME_LIKE_ADDRESS"]) for prefix in "ABC"
    ]
    assert (
        collect_sorted_tuples(
            matches_df, "customer_id", "matched_customer_id", "evidence"
        )
        == expected
    )


def test_fuzzy_matching_avoids_all_pairs_comparison_for_common_names(spark):
    rng = Random(4)
    addresses = [
        (f"{rng.randrange(9999)} High Street", str(rng.randrange(10**5)))
        for _ in range(1500)
    ]
    accounts = [
        (f"A{i}", "Jo", "Smith", f"jo.smith{i}@one.example", None, *address)
        for i, address in enumerate(addresses)
    ]
    assert (
        find_fuzzy_matches(make_accounts_df(spark, accounts), min_probability=0).count()
        < len(accounts) / 10
    )


def test_fuzzy_matching_tolerates_typos_and_rejects_coincidental_matches(spark):
    accounts = [
        (
            "A1",
            "Märta",
            "Quill",
            "marta.quill@one.example",
            "555-010-1111",
            "12 Fen Lane",
        ),
        ("A2", "Marta", "Qiull", "mq@two.example", None, "12 fen lane."),
        ("A3", "Marta", "Quill", "MARTA.QUILL@one.example", None, "12 Fen Lane"),
        ("A4", "Osric", "Quill", "osric@one.example", "555-010-2222", "12 Fen Lane"),
        ("B1", "Ivo", "Brandt", "ivo.brandt@one.example", "555-010-3456", "3 Mill Row"),
        ("B2", "Ivo", "Brandt", "ivobrandt+shop@two.example", "555-010-3465", None),
        (
            "B3",
            "Ivo",
            "Brandt",
            "ivo.brandt@elsewhere.test",
            "917-888-2190",
            "871 Harbour Walk",
        ),
        ("C1", None, None, "x@one.example", None, "3 Mill Row"),
        ("C2", None, None, "y@one.example", None, "3 Mill Row"),
    ]
    matches_df = find_fuzzy_matches(make_accounts_df(spark, accounts))
    assert collect_sorted_tuples(
        matches_df, "customer_id", "matched_customer_id", "evidence"
    ) == [
        ("A2", "A1", ["SAME_ADDRESS_LIKE_NAME"]),
        ("A3", "A2", ["SAME_ADDRESS_LIKE_NAME"]),
        ("B2", "B1", ["SAME_MAILBOX_LIKE_NAME", "SAME_NAME_LIKE_PHONE"]),
        # B3's address conflicts with B1's, but B2 has no address to penalize the match.
        ("B3", "B2", ["SAME_MAILBOX_LIKE_NAME"]),
    ]


def test_fuzzy_matching_finds_known_duplicates_without_shared_email_or_phone(spark):
    data_dir = get_sample_data_dir("sf0.1")
    clusters = run_sql_spec("customer_identity_clusters", data_dir).to_pylist()
    cluster_by_customer = {row["customer_id"]: row["cluster_id"] for row in clusters}
    contact_overrides = {
        "email": concat("email", "customer_id"),
        "phone": lit(None).cast("string"),
    }
    matches = find_fuzzy_matches(
        open_models(spark, data_dir).newest(CUSTOMERS).withColumns(contact_overrides)
    ).collect()
    true_positive_ids = {
        row.customer_id
        for row in matches
        if cluster_by_customer[row.customer_id]
        == cluster_by_customer[row.matched_customer_id]
    }
    assert len(true_positive_ids) >= 0.8 * len(matches)
    assert len(true_positive_ids) >= 0.5 * (
        len(cluster_by_customer) - len(set(cluster_by_customer.values()))
    )
