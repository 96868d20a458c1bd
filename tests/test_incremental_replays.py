"""Tests that compare the incremental jobs with a row-by-row reference implementation in plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

from martwright.plans import queries
from martwright.sources.feeds import FEEDS
from martwright.sql_specs import build_spec_sql
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    copy_tables_with_overrides,
    run_sql_spec,
)

FIRST_RUN = "2026-07-02"
SECOND_RUN = "2026-07-17"
NOW = "9999-01-01"
INVENTORY_KEY = ("date_key", "store_key", "product_key")


def build_model_as_of(name: str, data_dir: str, cutoff: str = NOW) -> list[dict]:
    """Return a full build of the model from the raw rows ingested before `cutoff`."""
    return run_sql_spec(
        name,
        data_dir,
        **{feed.raw_table: f"_ingested_at < '{cutoff}'" for feed in FEEDS},
    ).to_pylist()


def index_by_line_id(rows: list[dict]) -> dict[str, dict]:
    return {row["order_item_id"]: row for row in rows}


def get_watermark(rows) -> int:
    return max(
        (row["date_key"] for row in rows if 20240101 <= row["date_key"] <= 20271230),
        default=20260101,
    )


def filter_lines_after_watermark(
    target: dict[str, dict], lines: list[dict]
) -> list[dict]:
    watermark_ts = datetime.strptime(str(get_watermark(target.values())), "%Y%m%d")
    return [line for line in lines if line["order_date"] > watermark_ts]


def simulate_sales_run(
    target: dict[str, dict], data_dir: str, cutoff: str = NOW
) -> dict[str, dict]:
    source = index_by_line_id(build_model_as_of("fct_sales", data_dir, cutoff))
    incremental_lines = index_by_line_id(
        filter_lines_after_watermark(
            target, build_model_as_of("order_lines", data_dir, cutoff)
        )
    )
    return target | {line_id: source[line_id] for line_id in incremental_lines}


def simulate_three_sales_runs(data_dir: str) -> dict[str, dict]:
    target = index_by_line_id(build_model_as_of("fct_sales", data_dir, FIRST_RUN))
    return simulate_sales_run(
        simulate_sales_run(target, data_dir, SECOND_RUN), data_dir
    )


def upsert_inventory(target: list[dict], changes: list[dict]) -> list[dict]:
    def get_merge_key(row: dict) -> tuple:
        return tuple(row[name] for name in INVENTORY_KEY)

    matched_keys = {get_merge_key(row) for row in target} & {
        get_merge_key(row) for row in changes if None not in get_merge_key(row)
    }
    unchanged_rows = [
        row | {"merge_action": "KEPT"}
        for row in target
        if get_merge_key(row) not in matched_keys
    ]
    return unchanged_rows + [
        row
        | {
            "merge_action": (
                "UPDATED" if get_merge_key(row) in matched_keys else "INSERTED"
            )
        }
        for row in changes
    ]


def simulate_inventory_run(
    target: list[dict], data_dir: str, cutoff: str = NOW
) -> list[dict]:
    watermark = get_watermark(target)
    return upsert_inventory(
        target,
        [
            row
            for row in build_model_as_of("fct_inventory_daily", data_dir, cutoff)
            if row["date_key"] > watermark
        ],
    )


def test_incremental_sales_load_matches_reference(spark, data_dir):
    assert_same_rows(
        queries.fct_sales_incremental(spark, data_dir),
        list(simulate_three_sales_runs(data_dir).values()),
    )


def test_incremental_inventory_load_matches_reference(spark, data_dir):
    target = build_model_as_of("fct_inventory_daily", data_dir, FIRST_RUN)
    expected = simulate_inventory_run(
        simulate_inventory_run(target, data_dir, SECOND_RUN), data_dir
    )
    assert_same_rows(queries.fct_inventory_incremental(spark, data_dir), expected)


def test_schema_evolution_adds_columns_to_existing_fact(spark, data_dir):
    target = index_by_line_id(
        [
            line | {"currency": None}
            for line in build_model_as_of("order_lines", data_dir, FIRST_RUN)
        ]
    )
    for line in filter_lines_after_watermark(
        target, build_model_as_of("order_lines", data_dir)
    ):
        existing = target.get(line["order_item_id"], {})
        target[line["order_item_id"]] = line | {
            "payment_method": existing.get("payment_method")
        }
    assert_same_rows(
        queries.fct_sales_schema_change(spark, data_dir), list(target.values())
    )


def test_reports_sales_missed_by_watermark_per_day(spark, data_dir):
    target = simulate_three_sales_runs(data_dir)
    daily_totals = defaultdict(
        lambda: {
            "full_lines": 0,
            "missing_lines": 0,
            "stale_lines": 0,
            "revenue_gap": Decimal("0.00"),
        }
    )
    for line in build_model_as_of("order_lines", data_dir):
        existing, totals = (
            target.get(line["order_item_id"]),
            daily_totals[line["date_key"]],
        )
        totals["full_lines"] += 1
        totals["missing_lines"] += existing is None
        compare_cols = ("date_key", "order_status", "quantity", "line_total")
        totals["stale_lines"] += existing is not None and any(
            existing[name] != line[name] for name in compare_cols
        )
        totals["revenue_gap"] += (line["line_total"] or 0) - (
            (existing or {}).get("line_total") or 0
        )
    expected = [
        totals | {"date_key": key}
        for key, totals in daily_totals.items()
        if totals["missing_lines"] or totals["stale_lines"]
    ]
    assert expected
    assert_same_rows(queries.watermark_missed_sales(spark, data_dir), expected)


def get_ids_ingested_since(data_dir: str, cutoff: str) -> list[set[str]]:
    """Return the sets of order item IDs and order IDs ingested at or after `cutoff`."""
    sql_fragments = ("order_item_id FROM raw_order_items", "order_id FROM raw_orders")
    results = (
        connect_duckdb(data_dir).sql(
            f"SELECT {fragment} WHERE _ingested_at >= '{cutoff}'"
        )
        for fragment in sql_fragments
    )
    return [{value for (value,) in result.fetchall()} for result in results]


def test_merges_sales_changes_regardless_of_order_date(spark, data_dir):
    recent_line_ids, recent_order_ids = get_ids_ingested_since(data_dir, FIRST_RUN)
    target = index_by_line_id(
        [
            line | {"merge_action": "KEPT"}
            for line in build_model_as_of("order_lines", data_dir, FIRST_RUN)
        ]
    )
    for line_id, line in index_by_line_id(
        build_model_as_of("order_lines", data_dir)
    ).items():
        if line_id in recent_line_ids or line["order_id"] in recent_order_ids:
            target[line_id] = line | {
                "merge_action": "UPDATED" if line_id in target else "INSERTED"
            }
    assert_same_rows(
        queries.merge_sales_changes(spark, data_dir), list(target.values())
    )


def test_merges_inventory_recounts_without_matching_null_keys(spark, data_dir):
    target, changes = (
        run_sql_spec(
            "fct_inventory_daily", data_dir, raw_inventory_snapshots=predicate
        ).to_pylist()
        for predicate in (
            f"_ingested_at < '{FIRST_RUN}'",
            f"_ingested_at >= '{FIRST_RUN}'",
        )
    )
    assert_same_rows(
        queries.merge_inventory_recounts(spark, data_dir),
        upsert_inventory(target, changes),
    )


def simulate_repair_after_second_run(data_dir: str) -> list[dict]:
    dimensions = {
        entity: {
            row[f"{entity}_id"]: row
            for row in build_model_as_of(f"dim_{entity}", data_dir)
            if row.get("is_current", True)
        }
        for entity in ("customer", "product", "store")
    }
    lines = index_by_line_id(build_model_as_of("order_lines", data_dir, SECOND_RUN))
    expected = []
    for row in build_model_as_of("fct_sales", data_dir, SECOND_RUN):
        matches = {
            entity: dim_row
            for entity, dim_lookup in dimensions.items()
            if row[f"{entity}_key"] is None
            and (dim_row := dim_lookup.get(lines[row["order_item_id"]][f"{entity}_id"]))
        }
        row |= {
            f"{entity}_key": dim_row[f"{entity}_key"]
            for entity, dim_row in matches.items()
        }
        if "product" in matches:
            row["unit_cost"] = matches["product"]["unit_cost"]
            if None not in (row["unit_cost"], row["line_total"]):
                row["gross_margin_amount"] = margin = (
                    row["line_total"] - row["unit_cost"] * row["quantity"]
                )
                row["gross_margin_pct"] = (
                    float(margin / row["line_total"]) if row["line_total"] else None
                )
        if matches:
            expected.append(row | {"keys_filled": len(matches)})
    return expected


def test_backfills_null_keys_from_late_arriving_dimensions(spark, data_dir):
    expected = simulate_repair_after_second_run(data_dir)
    assert expected
    assert_same_rows(queries.repair_late_dimension_keys(spark, data_dir), expected)


def test_daily_job_loads_pending_files_into_both_facts(spark, data_dir, tmp_path):
    overrides = {
        feed.raw_table: f"FROM {feed.raw_table} UNION ALL FROM ({build_spec_sql(f'ingest_{feed.name}')})"
        for feed in FEEDS
    }
    ingested_dir = copy_tables_with_overrides(data_dir, tmp_path, **overrides)
    sales = simulate_sales_run(
        index_by_line_id(build_model_as_of("fct_sales", data_dir)), ingested_dir
    ).values()
    inventory = simulate_inventory_run(
        build_model_as_of("fct_inventory_daily", data_dir), ingested_dir
    )
    assert_same_rows(
        queries.feeds_to_star_schema(spark, data_dir),
        aggregate_by_day(sales, inventory),
    )


def test_catch_up_loads_all_late_sales_and_inventory_rows(spark, data_dir):
    target = index_by_line_id(build_model_as_of("fct_sales", data_dir, SECOND_RUN))
    source = index_by_line_id(build_model_as_of("fct_sales", data_dir))
    recent_line_ids, recent_order_ids = get_ids_ingested_since(data_dir, SECOND_RUN)
    changes = {
        key: row
        for key, row in source.items()
        if key in recent_line_ids or row["order_id"] in recent_order_ids
    }
    # Unchanged lines keep the unit cost and customer key from their original load.
    sales = (
        simulate_sales_run(
            target | index_by_line_id(simulate_repair_after_second_run(data_dir)),
            data_dir,
        )
        | changes
    )
    expected = aggregate_by_day(
        sales.values(), build_model_as_of("fct_inventory_daily", data_dir)
    )
    assert_same_rows(queries.catch_up_late_rows(spark, data_dir), expected)


def aggregate_by_day(sales, inventory) -> list[dict]:
    zero_counts = dict.fromkeys(
        ["sales_rows", "unkeyed_sales_rows", "inventory_rows", "below_reorder_rows"], 0
    )
    daily_totals = defaultdict(
        lambda: zero_counts
        | {"revenue": Decimal("0.00"), "gross_margin": Decimal("0.00")}
    )
    for row in sales:
        totals = daily_totals[row["date_key"]]
        totals["sales_rows"] += 1
        totals["revenue"] += row["line_total"] or 0
        totals["gross_margin"] += row["gross_margin_amount"] or 0
        totals["unkeyed_sales_rows"] += None in (
            row["customer_key"],
            row["product_key"],
            row["store_key"],
        )
    for row in inventory:
        daily_totals[row["date_key"]]["inventory_rows"] += 1
        daily_totals[row["date_key"]]["below_reorder_rows"] += bool(
            row["is_below_reorder_point"]
        )
    return [totals | {"date_key": key} for key, totals in daily_totals.items()]
