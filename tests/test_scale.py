"""Tests for the query plan properties that jobs need to scale to large, skewed data on a cluster."""

from __future__ import annotations

import io
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, expr, when

from martwright.errors import MartwrightError
from martwright.models.catalog import open_models
from martwright.operators.checks import count_failures
from martwright.operators.dedupe import greatest_per_key
from martwright.operators.joins import lookup, lookup_as_of
from martwright.operators.ranking import with_running_totals
from martwright.quality.suite import STAGING_CHECKS
from martwright.reports import queries
from martwright.runtime.frames import create_local_df
from martwright.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from tests.support import get_sample_data_dir, settings, collect_sorted_tuples

# Make Spark plan kilobytes of test data as it would plan terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_uses_skew_join_between_dedup_and_aggregation_on_join_key(
    spark, skewed, how
):
    dim_df = greatest_per_key(
        skewed.withColumnRenamed("id", "version"), ["key"], ["version"]
    ).filter("key != 1")
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = lookup(skewed, dim_df, "key", how).groupBy("key").agg(F.sum("id"))
        totals_df.collect()
        assert "skew=true" in get_query_plan(totals_df)


@pytest.mark.parametrize("few_versions", [0, 16, 1000])
def test_as_of_lookup_is_correct_for_any_weekly_bucketing_threshold(
    spark, few_versions
):
    def offset_to_timestamp(offset: int | None) -> datetime | None:
        return None if offset is None else datetime(1969, 12, 1) + timedelta(offset)

    intervals_by_key = {
        "repriced often": [
            *((start, start + 2) for start in range(0, 60, 2)),
            (60, 100),
            (100, None),
        ],
        "deleted": [(10, 40)],
        "odd": [(None, 50), (20, 20), (30, 25), (5, 70), (5, None)],
    }
    versions = [
        (key, offset_to_timestamp(start), offset_to_timestamp(end))
        for key, intervals in intervals_by_key.items()
        for start, end in intervals
    ]
    events = [
        (key, offset_to_timestamp(offset))
        for key in (*intervals_by_key, "unknown", None)
        for offset in (-900, *range(-9, 120), 9000)
    ]
    events_df = create_local_df(spark, events, "key string, moment timestamp_ntz")
    history_df = create_local_df(
        spark, versions, "key string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )

    expected = []
    for key, event_time in events:
        intervals = [
            (start, end)
            for version_key, start, end in versions
            if version_key == key and start
        ]
        matches = [
            (start, end)
            for start, end in intervals
            if start <= event_time < (end or datetime.max)
        ]
        expected += [
            (key, event_time, *interval) for interval in matches or [(None, None)]
        ]
    assert Counter(
        collect_sorted_tuples(
            lookup_as_of(events_df, history_df, "key", "moment", few_versions)
        )
    ) == Counter(expected)


def test_deduplication_reduces_hot_key_before_shuffle(skewed):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_query_plan(greatest_per_key(skewed, ["key"], ["id"])),
    )


def test_running_totals_span_partitions_and_reset_per_group(spark):
    df = spark.range(1000).withColumn("group", when(col("id") >= 100, "large"))
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = with_running_totals(
            df, [asc("id")], {"total": col("id")}, within=["group"]
        )
        expected = [*accumulate(range(100)), *accumulate(range(100, 1000))]
        assert collect_sorted_tuples(totals_df, "id", "total") == list(
            enumerate(expected)
        )
        assert "SinglePartition" not in get_query_plan(totals_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.revenue_margin_by_period,
        queries.store_daily_sales_trend,
        queries.product_abc_classes,
        queries.margin_at_historical_cost,
        queries.sales_by_tier_at_order_time,
        queries.inventory_days_of_supply,
    ],
)
def test_reports_do_not_force_broadcast_or_single_partition(spark, query):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_query_plan(query(spark, get_sample_data_dir("sf0.001")))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_scans_push_down_watermark_filter_and_prune_columns(spark):
    models = open_models(spark, get_sample_data_dir("sf0.001"))
    assert "GreaterThan(snapshot_date,2026-07-01)" in get_query_plan(
        models.inventory_after(date(2026, 7, 1))
    )
    report_df = queries.revenue_margin_by_period(spark, get_sample_data_dir("sf0.001"))
    read_schemas = " ".join(re.findall("ReadSchema: .*", get_query_plan(report_df)))
    assert "line_total" in read_schemas
    assert not re.search(
        "discount_amount|payment_method|product_name|_source_file", read_schemas
    )


def test_scratch_data_is_written_to_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert (
            scratch_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_materialize_deletes_files_of_replaced_dataframe(spark):
    previous_df = materialize(spark.range(3))
    scratch_file = Path(urlparse(previous_df.inputFiles()[0]).path)
    assert materialize(previous_df.filter("id > 0"), replacing=previous_df).count() == 2
    assert not scratch_file.exists()


def test_column_checks_share_one_scan_per_model_and_one_shuffle(spark):
    plan = get_query_plan(
        count_failures(
            STAGING_CHECKS, open_models(spark, get_sample_data_dir("sf0.001"))
        )
    )
    assert (plan.count("ReadSchema"), plan.count("hashpartitioning")) == (6, 1)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MartwrightError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
