"""Test that query plans for large inputs shuffle less data and return the same rows. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, expr, lit, nullif, sha2, when

from martwright.ingest.inbox import FILES_SCHEMA, Inbox
from martwright.models import staging
from martwright.models.catalog import Models, open_models
from martwright.models.facts import SALES_KEY
from martwright.operators import checks, joins
from martwright.operators.graph import basket_pagerank
from martwright.operators.history import apply_extracts, list_extracts, update_history
from martwright.operators.merge import Partitioning, merge_into
from martwright.plans import maintenance
from martwright.plans.build import build_enriched_lines, build_star_schema
from martwright.plans.fact_loads import load_fact, load_sales, repair_sales_keys
from martwright.quality.suite import STAGING_CHECKS
from martwright.reports.sales import product_rollup
from martwright.runtime import sizes
from martwright.runtime.frames import create_local_df
from martwright.sources import feeds
from martwright.sources.csv_reader import read_csv
from martwright.sources.table import Table
from martwright.sources.warehouse import Warehouse
from martwright.streaming.sales import OrderLineJob, SalesLines, StoreDailyRevenue
from tests.builders import make_raw_tables
from tests.support import (
    assert_same_rows,
    rows_moved,
    settings,
    run_sql_spec,
    collect_sorted_tuples,
)
from tests.test_mining import compute_exact_pagerank, make_basket_items_df
from tests.test_nightly_cost import ROWS_PER_DAY, generate_raw_tables
from tests.test_scale import get_query_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def as_if_large(monkeypatch):
    monkeypatch.setattr(sizes, "SMALL_INPUT", 0)


def test_merge_copies_unchanged_rows_without_shuffling(spark, warehouse):
    table = warehouse.table("analytics", "numbers")
    partitioning = Partitioning("part")
    df = spark.range(5000).select(
        "id", (col("id") % 2).alias("part"), lit("old").alias("state")
    )
    table.replace(df, partitioning.expression, partitioning.notes)
    changes_df = create_local_df(
        spark, [(1, 0, "new"), (None, 1, "new")], "id int, part long, state string"
    )
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        merge_into(table, changes_df, ["id"], partitioning, withdrawn=spark.range(3))
    assert collect_sorted_tuples(table.read()) == [
        (None, 1, "new"),
        (1, 0, "new"),
        *collect_sorted_tuples(df)[3:],
    ]
    assert metrics.shuffled < 100


def test_batch_removal_does_not_shuffle_raw_rows_or_leave_empty_partitions(
    spark, warehouse
):
    table = warehouse.raw_table(feeds.ORDERS)
    df = spark.range(5000).withColumn(
        "_batch_id", when(col("id") < 10, "bad").otherwise("good")
    )
    table.append(df, partition="mixed")
    table.append(df.filter("id < 10"), partition="bad")
    with rows_moved(spark) as metrics:
        maintenance.withdraw_batches(warehouse, feeds.ORDERS, ["bad"])
    assert (table.partitions(), collect_sorted_tuples(table.read())) == (
        ["mixed"],
        collect_sorted_tuples(df)[10:],
    )
    assert metrics.shuffled < 100


def test_diff_rows_does_not_shuffle_unchanged_rows(spark):
    payload = concat(*(sha2(concat("id", lit(salt)), 512) for salt in "abcd"))
    common_df = spark.range(10, 2010).select(
        "id", payload.alias("one"), lit("x").alias("other")
    )
    schema = "id long, one string, other string"
    before_df = common_df.union(
        create_local_df(
            spark, [(1, "a", None), (2, None, None), (4, None, None)], schema
        )
    )
    after_df = common_df.union(
        create_local_df(spark, [(1, None, "a"), (3, "c", "c"), (4, None, None)], schema)
    )
    with rows_moved(spark) as metrics:
        changes = collect_sorted_tuples(
            maintenance.diff_rows(before_df, after_df, "id", {"one": col("one")})
        )
    assert changes == [
        (1, "RESTATED", "a", None),
        (2, "DELETED", None, None),
        (3, "ADDED", None, "c"),
    ]
    assert metrics.shuffled_bytes < 2000 * 128


def test_pagerank_does_not_shuffle_baskets_on_every_iteration(spark):
    baskets = (
        [[0, 1, 2]] * 2000
        + [[item, item + 1] for item in range(2, 6)]
        + [list(range(6, 30))]
    )
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        scores = dict(basket_pagerank(make_basket_items_df(spark, baskets)).collect())
    assert scores == pytest.approx(compute_exact_pagerank(baskets)[0], rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)
    assert metrics.shuffled < 8 * sum(map(len, baskets))


def test_deduplication_does_not_shuffle_lines_with_unique_keys(spark):
    line_id = when(col("id") % 2000 > 0, (col("id") % 2000).cast("string"))
    payload = concat(*(sha2(concat("id", lit(salt)), 512) for salt in "abcd"))
    columns = {
        "order_item_id": line_id,
        "text": payload,
        **dict.fromkeys(staging.RECENCY_COLUMNS, col("id")),
    }
    with rows_moved(spark) as metrics:
        latest_rows = staging.get_latest_records(
            spark.range(2010).withColumns(columns), feeds.ORDER_ITEMS
        ).collect()
    assert sorted(row.id for row in latest_rows) == list(range(10, 2010))
    assert metrics.shuffled_bytes < 2000 * 128


def test_late_rows_and_key_repairs_rewrite_fact_table_once(spark, warehouse):
    def make_models(items: list[dict], products: list[dict]) -> Models:
        return Models(
            spark,
            make_raw_tables(spark, orders=[{}], order_items=items, products=products),
        )

    fact_table = warehouse.fct_sales
    load_fact(
        fact_table,
        SALES_KEY,
        make_models([{}, {"order_item_id": "L2"}], []).sales_after,
    )
    late_models = make_models(
        [{"order_item_id": "L2", "quantity": 2}], [{"unit_cost": "4.00"}]
    )
    assert collect_sorted_tuples(
        repair_sales_keys(
            fact_table, late_models, along_with=late_models.sales_after(None)
        ),
        "order_item_id",
    ) == [("L1",)]
    assert collect_sorted_tuples(
        fact_table.read(), "order_item_id", "gross_margin_amount"
    ) == [("L1", 6), ("L2", 2)]
    assert fact_table.version_number() == 2


@pytest.mark.parametrize("period", ["month", "day"])
def test_full_build_computes_surrogate_keys_after_last_shuffle(
    spark, awkward_data, monkeypatch, period
):
    plans, original_replace = {}, Table.replace

    def capture_plan_and_replace(table: Table, df, *args, **kwargs) -> None:
        plans[table.name] = get_query_plan(df)
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", capture_plan_and_replace)
    models = build_star_schema(
        Warehouse.scratch(spark, awkward_data), intermediates=False, partition_by=period
    )
    for name in ("fct_sales", "fct_inventory_daily"):
        assert_same_rows(models[name], run_sql_spec(name, awkward_data))
        shuffles = "".join(
            node for node in plans[name].split("\n\n") if ") Exchange\n" in node
        )
        assert shuffles and not any(
            f"{key}_key" in shuffles
            for key in ("sales", "inventory", "product", "store")
        )


def land_backlog(job: OrderLineJob) -> None:
    """Land and process two orders, then a larger batch that refunds one, changes the other's date and adds a third."""
    late_timestamps = {"updated_at": "2026-07-08", "_ingested_at": "2026-07-09"}
    second_order = {"order_id": "O2", "order_item_id": "L2", "order_date": "2026-06-02"}
    third_order = {
        "order_id": "O3",
        "order_item_id": "L3",
        "order_date": "2026-07-03",
        **late_timestamps,
    }
    order_changes = [
        {"order_status": "refunded", **late_timestamps},
        {**third_order, "order_id": "O2"},
        third_order,
    ]
    for batch_index, (orders, items) in enumerate(
        [
            ([{}, second_order], [{}, second_order]),
            (order_changes, [third_order, {**second_order, **late_timestamps}]),
        ]
    ):
        raw = make_raw_tables(job.spark, orders=orders, order_items=items)
        for feed in job.feeds:
            raw[feed].coalesce(1).write.parquet(
                f"{job.landing}/{feed.name}/{batch_index}"
            )
        job.start().awaitTermination()


def test_sales_backlog_merge_skips_affected_row_lookup(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr("martwright.streaming.sales.affected_by")
    land_backlog(job := SalesLines(warehouse, str(tmp_path / "landing")))
    expected = [
        ("L1", 20260701, "REFUNDED"),
        ("L2", 20260703, "COMPLETED"),
        ("L3", 20260703, "COMPLETED"),
    ]
    assert (
        collect_sorted_tuples(
            job.output.read(), "order_item_id", "date_key", "order_status"
        )
        == expected
    )


def test_id_count_parallelism_scales_with_input_size(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("martwright.operators.checks.task_count", lambda df: 13)
    results_df = checks.count_failures(STAGING_CHECKS, open_models(spark, awkward_data))
    assert ", 13), REPARTITION_BY_NUM" in get_query_plan(results_df)
    assert_same_rows(results_df, run_sql_spec("staging_quality_report", awkward_data))
    assert sizes.task_count(spark.range(1 << 34)) == 4 * sizes.task_count(
        spark.range(1 << 32)
    )


def test_product_rollup_does_not_compute_per_order_sums(spark, awkward_data):
    models = open_models(spark, awkward_data)
    rollup_df = product_rollup(models.sales, models.dim_product)
    order_aggregates = [
        node
        for node in get_query_plan(rollup_df).split("\n\n")
        if ") HashAggregate" in node and "order_id" in node
    ]
    assert order_aggregates and not any("sum(" in node for node in order_aggregates)
    assert_same_rows(rollup_df, run_sql_spec("sales_product_rollup", awkward_data))


def test_revenue_backlog_is_aggregated_in_one_pass_and_clears_stale_days(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.delattr("martwright.streaming.sales.narrow_to_orders")
    land_backlog(job := StoreDailyRevenue(warehouse, str(tmp_path / "landing")))
    totals_df = job.output.read().withColumn(
        "order_day", col("order_day").cast("string")
    )
    assert collect_sorted_tuples(totals_df) == [("S1", "2026-07-03", 2, 2, 20)]


def test_relationships_check_aggregates_child_rows_before_shuffle(spark):
    child_df = spark.range(9000, numPartitions=2).select(
        nullif(col("id") % 3, lit(2)).alias("id")
    )
    check = checks.Relationships("child", "id", parent="parent")
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        assert collect_sorted_tuples(
            check.violations({"child": child_df, "parent": spark.range(-1, 1)})
        ) == [(1, 3000)]
    assert metrics.shuffled < 100
    mixed_type_violations_df = check.violations(
        {"child": child_df, "parent": spark.range(1).select(col("id").cast("double"))}
    )
    assert (
        mixed_type_violations_df.dtypes[0],
        collect_sorted_tuples(mixed_type_violations_df),
    ) == (("missing_id", "bigint"), [(1, 3000)])


def test_incremental_load_does_not_rejoin_existing_enriched_lines(spark, warehouse):
    build_enriched_lines(warehouse.over(generate_raw_tables(spark, -100, -1)))
    with rows_moved(spark) as metrics:
        build_enriched_lines(warehouse.over(generate_raw_tables(spark, -100, 0)))
    assert warehouse.int_order_items_enriched.read().count() == 101 * ROWS_PER_DAY
    assert metrics.shuffled < 25 * ROWS_PER_DAY


def test_enriched_lines_reflect_late_updates_and_deletes(spark, warehouse):
    late_timestamps = {"_ingested_at": "2026-07-20", "updated_at": "2026-07-19"}
    raw = make_raw_tables(
        spark,
        products=[
            {"unit_cost": "4.00"},
            {"unit_cost": None, **late_timestamps},
            {"product_id": "P2", "unit_cost": "1", **late_timestamps},
        ],
        orders=[
            {},
            {"order_id": "O2"},
            {"order_id": "O2", "order_status": "x", **late_timestamps},
            {"order_id": "O3", **late_timestamps},
        ],
        order_items=[
            *({"order_item_id": f"L{i}", "product_id": f"P{i % 3}"} for i in range(30)),
            {"order_item_id": "changed with its order", "order_id": "O2"},
            {"order_item_id": "ahead of its order", "order_id": "O3"},
            {"order_item_id": "L1", "order_id": "unknown", **late_timestamps},
            {"order_item_id": "L2", "quantity": 7, **late_timestamps},
            {
                "order_item_id": "L3",
                "quantity": 9,
                **late_timestamps,
                "updated_at": "2020-01-01",
            },
        ],
    )
    raw_after_delete = raw.replacing(
        feeds.ORDER_ITEMS, raw.order_items.filter("order_item_id != 'L4'")
    )
    for snapshot in (raw.loaded_before(date(2026, 7, 10)), raw, raw_after_delete):
        build_enriched_lines(warehouse.over(snapshot))
        assert_same_rows(
            warehouse.int_order_items_enriched.read(),
            Models(spark, snapshot).int_order_items_enriched,
        )


def test_skewed_lookup_does_not_shuffle_rows_with_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "POPULAR_ROWS", 6)
    skewed_df = spark.range(9000, numPartitions=2).withColumn(
        "key", expr("nullif(if(id < 50, id, id % 3), 7)")
    )
    dimension_df = spark.range(80).select(
        (col("id") % 40).alias("key"), col("id").alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        actual = collect_sorted_tuples(
            joins.lookup_skewed(skewed_df, dimension_df, "key", skewed_df)
        )
    assert actual == collect_sorted_tuples(joins.lookup(skewed_df, dimension_df, "key"))
    assert metrics.shuffled < 500


def test_history_update_does_not_shuffle_values_of_unchanged_rows(spark, warehouse):
    extracts_df = (
        spark.range(4000)
        .selectExpr(
            "id % 500 AS key",
            "concat(sha2(concat(id, 'a'), 512), sha2(concat(id, 'b'), 512)) AS text",
            "timestamp_ntz'2026-01-01' + make_dt_interval(id div 3000) AS updated_at",
            "timestamp_ntz'2026-02-01' + make_dt_interval(id div 500) AS _ingested_at",
            "string(id div 500) AS _batch_id",
        )
        .filter("id % 97 > 0")
    )
    with rows_moved(spark) as metrics:
        update_history(warehouse.customers_snapshot, extracts_df, "key")
    assert_same_rows(
        warehouse.customers_snapshot.read(),
        apply_extracts(extracts_df, "key", list_extracts(extracts_df)),
    )
    assert metrics.shuffled_bytes < 4000 * 160


def test_inbox_unpack_shuffles_and_writes_each_line_once(spark):
    files_df = create_local_df(
        spark,
        [(1, "batch", "numbers.csv", datetime(2026, 8, 1), "number")],
        FILES_SCHEMA,
    )
    lines_df = spark.range(3000, 0, -1).selectExpr(
        "id * id AS line_id", "1L AS file_id", "string(id) AS line_text"
    )
    with rows_moved(spark) as metrics:
        (batch,) = Inbox(files_df, lines_df).unpack(lines_per_part=250)
    records_df = read_csv(spark, f"{batch.folder}/numbers.csv")
    assert collect_sorted_tuples(records_df, "record_no", "number") == [
        (i, str(i)) for i in range(1, 3001)
    ]
    assert metrics.written == 3000 + 12 and metrics.shuffled < 3200


def test_build_reuses_order_join_for_enriched_lines_and_fact_table(
    spark, awkward_data, monkeypatch
):
    monkeypatch.delattr("martwright.models.facts.join_orders")
    monkeypatch.setattr(joins, "POPULAR_ROWS", 2)
    monkeypatch.setattr("martwright.sources.table.scan_count", lambda df: 2)
    models = build_star_schema(
        Warehouse.scratch(spark, awkward_data), partition_by="month"
    )
    for name in ("int_order_items_enriched", "fct_sales", "fct_inventory_daily"):
        assert_same_rows(models[name], run_sql_spec(name, awkward_data))


def test_daily_partitioned_build_sorts_narrow_rows_and_does_not_shuffle_partition_column(
    spark, warehouse, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table, "replace", lambda table, df, *args: plans.append(get_query_plan(df))
    )
    load_sales(
        warehouse.fct_sales,
        Models(spark, generate_raw_tables(spark, -3, 0)),
        partition_by="day",
    )
    plan_nodes = plans[0].split("\n\n")
    (partition_sort,) = (
        node for node in plan_nodes if ") Sort\n" in node and "_partition#" in node
    )
    assert "sales_key" not in partition_sort
    assert not any(
        "_partition#" in node for node in plan_nodes if ") Exchange\n" in node
    )


def test_unique_check_shuffles_long_ids_only_for_candidate_duplicates(spark):
    keys_df = spark.range(5010).selectExpr(
        "sha2(string(nullif(id % 5000, 0)), 512) AS key"
    )
    with rows_moved(spark) as metrics:
        assert collect_sorted_tuples(
            checks.count_failures([checks.Unique("fact", "key")], {"fact": keys_df}),
            "failures",
        ) == [(9,)]
    assert metrics.shuffled_bytes < 5000 * 32
    key_checks = [
        checks.Unique("fact", "key"),
        checks.Relationships("fact", "key", parent="empty"),
    ]
    assert collect_sorted_tuples(
        checks.count_failures(key_checks, {"fact": keys_df, "empty": keys_df.limit(0)}),
        "failures",
    ) == [(9,), (5008,)]


def test_key_repair_does_not_shuffle_unmatched_rows(spark, warehouse, monkeypatch):
    raw = generate_raw_tables(spark, -30, -1)
    fact_table = warehouse.fct_sales
    raw = raw.replacing(
        feeds.ORDER_ITEMS,
        raw.order_items.withColumn("product_id", expr("right(product_id, 2)")),
    )
    load_sales(fact_table, Models(spark, raw))
    late_models = Models(
        spark,
        raw.replacing(
            feeds.PRODUCTS,
            make_raw_tables(spark, products=[{"product_id": "42"}]).products,
        ),
    )
    rows_before = collect_sorted_tuples(fact_table.read(), "order_item_id", "date_key")
    monkeypatch.setattr(
        "martwright.sources.table.scan_count", lambda df: 3, raising=False
    )
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        assert repair_sales_keys(fact_table, late_models).count() == 60
    assert (
        collect_sorted_tuples(fact_table.read(), "order_item_id", "date_key")
        == rows_before
    )
    assert fact_table.read().filter("product_key IS NOT NULL").count() == 60
    assert metrics.shuffled < len(rows_before) / 2


def test_initial_load_does_not_shuffle_lines_and_orders_for_key_lookups(
    spark, warehouse
):
    dimensions = make_raw_tables(
        spark,
        customers=[{"customer_id": "1"}],
        products=[{"product_id": "-1"}],
        stores=[{}],
    )
    raw = generate_raw_tables(spark, -30, -1)
    for feed in (feeds.CUSTOMERS, feeds.PRODUCTS, feeds.STORES):
        raw = raw.replacing(feed, dimensions[feed])
    with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
        load_sales(warehouse.fct_sales, Models(spark, raw), partition_by="month")
    assert_same_rows(warehouse.fct_sales.read(), Models(spark, raw).sales_after(None))
    # Five expected shuffles: line IDs, order IDs, both sides of their join, and orders again for the store lookup.
    assert metrics.shuffled < 5.1 * 30 * ROWS_PER_DAY


def test_merge_into_few_large_partitions_shuffles_only_keys_of_changed_rows(
    spark, warehouse
):
    table = warehouse.table("analytics", "texts")
    partitioning = Partitioning("part")
    payload = concat(*(sha2(concat("id", lit(salt)), 512) for salt in "abcd"))
    df = spark.range(3000).select(
        "id", (col("id") % 2).alias("part"), payload.alias("text")
    )
    table.replace(df.filter("id < 1000"), partitioning.expression, partitioning.notes)
    with rows_moved(spark) as metrics:
        merge_into(table, df.filter("id >= 990"), ["id"], partitioning)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert metrics.shuffled_bytes < 2000 * 128
