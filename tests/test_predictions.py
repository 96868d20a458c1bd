"""Evaluate the models on held-out data and check for data leakage."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from martwright.ml import queries
from martwright.ml.recommend import PRIOR_PURCHASES, recommend
from martwright.models.catalog import Models
from tests.builders import make_raw_tables
from tests.support import (
    assert_same_rows,
    copy_tables_with_overrides,
    get_sample_data_dir,
    run_sql_spec,
    collect_sorted_tuples,
)

SCALES = ["sf0.01", "sf0.1"]


def compute_roc_auc(probabilities: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    ("query", "least_area", "greatest_bias"),
    [
        (queries.stockout_risk_model, 0.85, 0.1),
        (queries.customer_churn_model, 0.85, 0.15),
        (queries.refund_risk_model, 0.6, 0.03),
    ],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, scale, query, least_area, greatest_bias
):
    scored = query(spark, get_sample_data_dir(scale)).toArrow().to_pandas()
    probabilities = scored.iloc[:, -2]
    labels = scored.iloc[:, -1]
    assert probabilities.between(0, 1).all()
    assert compute_roc_auc(probabilities, labels) >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= greatest_bias


@pytest.mark.parametrize(
    ("query", "cases", "prediction"),
    [
        (queries.stockout_risk_model, "stockout_outcomes", "stockout_probability"),
        (queries.customer_churn_model, "churn_outcomes", "churn_probability"),
        (queries.refund_risk_model, "refund_outcomes", "refund_probability"),
        (queries.demand_forecast, "forecast_actuals", "forecast_units"),
    ],
)
def test_every_case_has_prediction_and_correct_label(
    spark, awkward_data, query, cases, prediction
):
    scored = query(spark, awkward_data).toArrow()
    assert scored.num_rows
    assert all(0 <= value < float("inf") for value in scored[prediction].to_pylist())
    assert_same_rows(scored.drop_columns(prediction), run_sql_spec(cases, awkward_data))


@pytest.mark.parametrize(
    ("query", "cutoff", "change"),
    [
        (queries.demand_forecast, "2026-07-04", "'CANCELLED' AS order_status"),
        (queries.customer_churn_model, "2026-05-01", "'someone else' AS customer_id"),
        (
            queries.refund_risk_model,
            "2026-05-01",
            "replace(order_status, 'COMPLETED', 'REFUNDED') AS order_status",
        ),
    ],
)
def test_future_orders_do_not_leak_into_predictions(
    spark, tmp_path, query, cutoff, change
):
    holdout_condition = f"min(order_date) OVER (PARTITION BY order_id) >= '{cutoff}'"
    orders_sql = f"""FROM raw_orders QUALIFY NOT {holdout_condition}
                 UNION ALL SELECT * REPLACE ({change}) FROM raw_orders QUALIFY {holdout_condition}"""
    original_df = query(spark, get_sample_data_dir("sf0.001"))
    modified_df = query(
        spark,
        copy_tables_with_overrides(
            get_sample_data_dir("sf0.001"), tmp_path, raw_orders=orders_sql
        ),
    )
    label_col = original_df.columns[-1]
    assert collect_sorted_tuples(modified_df, label_col) != collect_sorted_tuples(
        original_df, label_col
    )
    assert_same_rows(modified_df.drop(label_col), original_df.drop(label_col))


def test_future_snapshots_do_not_leak_into_stockout_risk(spark, tmp_path):
    zero_stock_expr = "if(snapshot_date > '2026-07-03', 0, quantity_on_hand)::DECIMAL(10, 0) AS quantity_on_hand"
    snapshots_sql = f"SELECT * REPLACE ({zero_stock_expr}) FROM raw_inventory_snapshots"
    data_dir = get_sample_data_dir("sf0.001")
    original_df, modified_df = (
        queries.stockout_risk_model(spark, input_dir).where(
            "snapshot_date <= '2026-07-03'"
        )
        for input_dir in (
            data_dir,
            copy_tables_with_overrides(
                data_dir, tmp_path, raw_inventory_snapshots=snapshots_sql
            ),
        )
    )
    assert collect_sorted_tuples(modified_df, "ran_out") != collect_sorted_tuples(
        original_df, "ran_out"
    )
    assert_same_rows(modified_df.drop("ran_out"), original_df.drop("ran_out"))


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_beats_naive_baselines(spark, scale):
    forecast_start = date(2026, 7, 4)
    units_sold, daily_units = Counter(), Counter()
    for row in run_sql_spec("daily_demand", get_sample_data_dir(scale)).to_pylist():
        units_sold[row["store_id"], row["category"], row["order_day"]] = row["units"]
        daily_units[row["order_day"]] += row["units"]
    forecast = (
        queries.demand_forecast(spark, get_sample_data_dir(scale)).toArrow().to_pandas()
    )

    seasonal_naive = [
        units_sold[
            row.store_id,
            row.category,
            forecast_start
            + timedelta((row.forecast_date - forecast_start).days % 7 - 7),
        ]
        for row in forecast.itertuples()
    ]
    assert ((forecast.forecast_units - forecast.actual_units) ** 2).sum() <= (
        (seasonal_naive - forecast.actual_units) ** 2
    ).sum()
    totals = forecast.groupby("forecast_date")[["forecast_units", "actual_units"]].sum()
    trailing_mean = (
        sum(daily_units[forecast_start - timedelta(lag)] for lag in range(1, 29)) / 28
    )
    assert ((totals.forecast_units - totals.actual_units) ** 2).sum() <= 0.8 * (
        (trailing_mean - totals.actual_units) ** 2
    ).sum()


@pytest.mark.parametrize("scale", SCALES)
def test_segments_are_compact_and_ordered_by_spend(spark, scale):
    customers = (
        queries.customer_segments(spark, get_sample_data_dir(scale))
        .toArrow()
        .to_pandas()
    )
    features = np.log1p(
        customers[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [features[customers.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert ((features - centroids[customers.segment]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations_beat_popularity_baseline(spark, scale):
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for line in (
        run_sql_spec("completed_lines", get_sample_data_dir(scale))
        .to_pandas()
        .itertuples()
    ):
        if line.in_calendar and line.quantity > 0:
            (
                train_purchases
                if line.order_day < date(2026, 6, 1)
                else holdout_purchases
            )[line.customer_id].add(line.product_id)
    active_products = {
        row["product_id"]
        for row in run_sql_spec("dim_product", get_sample_data_dir(scale)).to_pylist()
        if row["is_active"]
    }
    buyer_counts = Counter(
        product
        for products in train_purchases.values()
        for product in products & active_products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(dict)
    for row in queries.product_recommendations(
        spark, get_sample_data_dir(scale)
    ).collect():
        recommendations[row.customer_id][row.product_id] = row.pick_rank
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        baseline = set(
            islice(
                (product for product in popular_products if product not in purchased),
                10,
            )
        )
        assert sorted(recommendations[customer].values()) == list(
            range(1, len(baseline) + 1)
        )
        assert all(
            product in buyer_counts and product not in purchased
            for product in recommendations[customer]
        )
        hits += len(recommendations[customer].keys() & holdout_purchases[customer])
        baseline_hits += len(baseline & holdout_purchases[customer])
    assert hits >= 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    products = {f"P{i:03}": "ABC"[i % 3] for i in range(210)}
    purchases = {
        "everything": set(products),
        "nearly everything": set(products) - {"P070", "P208"},
        "the first pages": set(list(products)[:190]) - {"P003"},
        "one category": {
            product for product, category in products.items() if category == "A"
        },
        "two": {"P001", "P100"},
        "nothing known": {"P999"},
    }
    raw = make_raw_tables(
        spark,
        products=[
            {"product_id": product, "category": category, "is_active": "TRUE"}
            for product, category in products.items()
        ],
        orders=[
            {"order_id": customer, "customer_id": customer} for customer in purchases
        ],
        order_items=[
            {
                "order_item_id": f"{customer} {product}",
                "order_id": customer,
                "product_id": product,
            }
            for customer, basket in purchases.items()
            for product in basket
        ],
    )
    buyer_counts = Counter(
        product
        for basket in purchases.values()
        for product in basket
        if product in products
    )
    category_totals = Counter(products[product] for product in buyer_counts.elements())
    expected = []
    for customer, basket in purchases.items():
        category_counts = Counter(products.get(product) for product in basket)
        affinity = {
            category: 1
            + category_counts[category]
            / (PRIOR_PURCHASES * category_totals[category] / buyer_counts.total())
            for category in category_totals
        }
        ranked = sorted(
            (-buyer_counts[product] * affinity[products[product]], product)
            for product in products.keys() - basket
        )
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(ranked[:10], start=1)
        ]
    models = Models(spark, raw)
    assert collect_sorted_tuples(
        recommend(models.sales, models.dim_product, date(2026, 8, 1))
    ) == sorted(expected)
