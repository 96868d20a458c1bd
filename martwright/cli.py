"""Command-line interface. Run with `python -m martwright <command>` or through `spark-submit`.

Exits with status 1 if a file fails to load or a check fails, so a scheduler can detect the failure.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from martwright.audit import queries as audit_queries
from martwright.ingest import queries as ingest_queries
from martwright.ingest.deliveries import Batch, fresh_batch_id
from martwright.ingest.loader import load_folder
from martwright.mining import queries as mining_queries
from martwright.ml import queries as ml_queries
from martwright.models.calendar import Calendar
from martwright.models.catalog import PublishedModels, open_models
from martwright.plans import queries as plan_queries
from martwright.plans.build import build_star_schema, merge_late_arrivals, publish_names
from martwright.plans.daily import run_daily
from martwright.plans.fact_loads import PARTITIONINGS
from martwright.plans.maintenance import (
    clean_up,
    erase_deleted_customer_pii,
    roll_back_batches,
    withdraw_batches,
)
from martwright.quality import queries as quality_queries
from martwright.quality.gate import run_checks
from martwright.quality.suite import SELECTORS, select_checks
from martwright.reports import queries as report_queries
from martwright.runtime.session import build_session
from martwright.sources.feeds import FEED_BY_FILE_NAME
from martwright.sources.warehouse import Warehouse, is_warehouse
from martwright.streaming import queries as streaming_queries
from martwright.streaming.alerts import OrphanLineAlerts, ReorderAlerts
from martwright.streaming.customers import CustomerHistory
from martwright.streaming.files import FeedLoader
from martwright.streaming.sales import HourlyOrderCounts, SalesLines, StoreDailyRevenue

log = logging.getLogger(__name__)

QUERY_MODULES = (
    ingest_queries,
    plan_queries,
    quality_queries,
    audit_queries,
    report_queries,
    mining_queries,
    streaming_queries,
    ml_queries,
)

STREAMING_JOBS = {
    job.name: job
    for job in (
        FeedLoader,
        CustomerHistory,
        SalesLines,
        StoreDailyRevenue,
        HourlyOrderCounts,
        ReorderAlerts,
        OrphanLineAlerts,
    )
}

Failures = Sequence[str]


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public (spark, data_dir) functions defined in the `queries` modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    failures = (
        arguments.run(SparkSession.getActiveSession() or build_session(), arguments)
        or ()
    )
    for failure in failures:
        log.error("%s", failure)
    return 1 if failures else 0


def _load(spark: SparkSession, arguments: argparse.Namespace) -> Failures:
    """Load a folder of CSV feeds into the raw tables."""
    warehouse = Warehouse(spark, arguments.warehouse)
    return load_folder(
        warehouse, arguments.folder, arguments.only, arguments.batch_id
    ).failures


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a streaming job on a landing folder. The default job loads incoming CSV feeds."""
    warehouse = Warehouse(spark, arguments.warehouse)
    job = STREAMING_JOBS[arguments.job](
        warehouse, arguments.landing, arguments.max_bytes, arguments.grace_days
    )
    job.start(arguments.every).awaitTermination()


def _adopt(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Initialise the raw tables from existing raw_<feed>.parquet data."""
    Warehouse(spark, arguments.warehouse).adopt_raw_tables(arguments.folder)


def _build(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Update the history, dimension and fact tables."""
    build_star_schema(
        Warehouse(spark, arguments.warehouse),
        full_refresh=arguments.full_refresh,
        intermediates=arguments.intermediates,
        partition_by=arguments.partition_by,
        calendar=Calendar(*arguments.calendar) if arguments.calendar else None,
    )


def _check(spark: SparkSession, arguments: argparse.Namespace) -> Failures:
    """Run the data-quality checks and store their results."""
    warehouse = Warehouse(spark, arguments.warehouse)
    return run_checks(
        select_checks(arguments.checks),
        PublishedModels(warehouse),
        warehouse.check_results,
    ).failures


def _daily(spark: SparkSession, arguments: argparse.Namespace) -> Failures:
    """Load the feeds, build the star schema and run the data-quality checks."""
    result = run_daily(
        Warehouse(spark, arguments.warehouse),
        [Batch(arguments.folder, arguments.batch_id)],
        intermediates=arguments.intermediates,
        checks=select_checks(arguments.checks),
    )
    return [*result.load.failures, *result.quality.failures]


def _catch_up(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge the late rows and corrections that the high-water mark skipped."""
    merge_late_arrivals(Warehouse(spark, arguments.warehouse), arguments.since)


def _roll_back(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Roll back batches of orders, order lines and inventory snapshots, and restate the fact tables."""
    roll_back_batches(Warehouse(spark, arguments.warehouse), arguments.batch_ids)


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Remove batches from a single raw table, such as a customer extract rejected by the history load."""
    withdraw_batches(
        Warehouse(spark, arguments.warehouse),
        FEED_BY_FILE_NAME[arguments.file],
        arguments.batch_ids,
    )


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Erase deleted customers' PII and print the locations that still hold older copies."""
    for location in erase_deleted_customer_pii(Warehouse(spark, arguments.warehouse)):
        print(location)


def _expired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Print the folders that can be deleted because no model has used them within the grace period."""
    for cleanup in clean_up(
        Warehouse(spark, arguments.warehouse), arguments.grace_days
    ).values():
        for folder in cleanup.left:
            print(folder)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run a report, audit or model by name."""
    _write_or_show(
        discover_queries()[arguments.name](spark, arguments.data_dir), arguments.output
    )


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL over the raw tables, models and audit tables."""
    open_models(spark, arguments.data_dir).create_views()
    warehouse = Warehouse(spark, arguments.data_dir)
    if is_warehouse(spark, arguments.data_dir) and warehouse.fct_sales.exists():
        publish_names(warehouse)
    for table in (warehouse.run_log, warehouse.quarantine, warehouse.check_results):
        if table.exists():
            table.read().createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright",
        description="Turn retail CSV feeds into a tested star schema.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    load = add_command("load", _load, "warehouse", "folder")
    load.add_argument(
        "--only",
        nargs="+",
        metavar="FILE",
        help="file names to load (default: all six)",
    )
    build = add_command("build", _build, "warehouse")
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts instead of merging",
    )
    build.add_argument(
        "--partition-by",
        choices=PARTITIONINGS,
        help="how a full build divides the facts",
    )
    build.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="new bounds of the calendar",
    )
    check = add_command("check", _check, "warehouse")
    daily = add_command("daily", _daily, "warehouse", "folder")
    for subparser in (check, daily):
        subparser.add_argument(
            "--checks",
            nargs="+",
            choices=SELECTORS,
            metavar="NAME",
            help="groups, models or kinds",
        )
    for subparser in (load, daily):
        subparser.add_argument(
            "--batch-id",
            default=fresh_batch_id(),
            help="give the same id again to resume",
        )
    for subparser in (build, daily):
        subparser.add_argument(
            "--intermediates", action=argparse.BooleanOptionalAction, default=True
        )

    catch_up = add_command("catch-up", _catch_up, "warehouse")
    catch_up.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="earliest load time to look at",
    )
    watch = add_command("watch", _watch, "warehouse", "landing")
    watch.add_argument("--job", choices=STREAMING_JOBS, default=FeedLoader.name)
    watch.add_argument(
        "--every", help="such as '1 minute' (default: load what is there, then stop)"
    )
    watch.add_argument(
        "--max-bytes",
        type=int,
        help="the size of a micro-batch (default: all that has landed)",
    )
    for subparser in (watch, add_command("expired", _expired, "warehouse")):
        subparser.add_argument(
            "--grace-days",
            type=lambda days: timedelta(float(days)),
            default=timedelta(7),
        )
    add_command("roll-back", _roll_back, "warehouse").add_argument(
        "batch_ids", nargs="+"
    )
    withdraw = add_command("withdraw", _withdraw, "warehouse")
    withdraw.add_argument("file", choices=FEED_BY_FILE_NAME)
    withdraw.add_argument("batch_ids", nargs="+")
    add_command("erase-departed", _erase, "warehouse")
    add_command("adopt", _adopt, "warehouse", "folder")
    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries())
    query.add_argument("data_dir", help="a warehouse, or a folder of Parquet tables")
    for subparser in (query, add_command("sql", _sql, "data_dir", "statement")):
        subparser.add_argument(
            "--output",
            help="a new folder for the result as Parquet (default: show the first rows)",
        )
    return parser
