"""Load folders of CSV files into the raw tables, the quarantine and the run log.

For a file with n records, r of them rejected, the first matching rule determines the outcome:

    missing or unreadable                        FAILED   read 0, loaded 0,   rejected 0
    a required column is not in the header       FAILED   read n, loaded 0,   rejected n
    a valid record violates the raw schema       FAILED   read n, loaded 0,   rejected r
    its valid records could not be written       FAILED   read n, loaded 0,   rejected r
    some or all records are rejected             PARTIAL  read n, loaded n-r, rejected r
    otherwise                                    SUCCESS  read n, loaded n,   rejected 0

No transaction spans the three tables, so the run log is written last and acts as the commit marker.
Files with a log row are skipped. Files without one are reloaded, overwriting any partial output.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from martwright.errors import LoadFailedError, MartwrightError
from martwright.functions.dates import utc_now
from martwright.ingest.audit_trail import (
    FAILED,
    PARTIAL,
    SUCCESS,
    FileOutcome,
    log_outcomes,
    read_logged_outcomes,
    quarantine,
)
from martwright.ingest.deliveries import (
    Batch,
    Delivery,
    ReceivedFile,
    ReceivedFiles,
    fresh_batch_id,
    to_raw_rows,
)
from martwright.operators.validation import ValidationResult, is_rejected
from martwright.runtime.scratch import scratch_scope
from martwright.runtime.session import run_concurrently
from martwright.sources.feeds import FEED_BY_FILE_NAME, FEEDS, Feed
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of each requested file, plus any requested file names that match no feed."""

    outcomes: Sequence[FileOutcome]
    unknown_files: Sequence[str] = ()

    @property
    def failures(self) -> list[str]:
        failed = [outcome for outcome in self.outcomes if outcome.status == FAILED]
        return [
            *(
                f"{outcome.batch_id}/{outcome.source_file}: {outcome.error_message}"
                for outcome in failed
            ),
            *(f"{name}: not a feed" for name in self.unknown_files),
        ]

    @property
    def succeeded(self) -> bool:
        """Whether the load had no failures. Rejected records alone do not fail a load."""
        return not self.failures

    def raise_if_failed(self) -> None:
        if self.failures:
            raise LoadFailedError("; ".join(self.failures))


class ValidatedFeed(NamedTuple):
    """A feed's validation results. `outcomes` is keyed by file number and assumes the write succeeds."""

    feed: Feed
    outcomes: dict[int, FileOutcome]
    records: ValidationResult
    started_at: datetime


def load_folder(
    warehouse: Warehouse,
    folder: str,
    only: Sequence[str] | None = None,
    batch_id: str | None = None,
) -> LoadResult:
    """Load the six feed files in a folder, or just those named in `only`, as one batch.

    Pass the same `batch_id` again to resume an interrupted load.
    """
    return load_batches(warehouse, [Batch(folder, batch_id or fresh_batch_id())], only)


def load_batches(
    warehouse: Warehouse, batches: Sequence[Batch], only: Sequence[str] | None = None
) -> LoadResult:
    """Load multiple batches together, using the same number of Spark jobs as a single batch."""
    file_names = list(dict.fromkeys(only or FEED_BY_FILE_NAME))
    feeds = [
        FEED_BY_FILE_NAME[name] for name in file_names if name in FEED_BY_FILE_NAME
    ]
    outcomes = load_deliveries(
        warehouse, [Delivery(batch, feed) for batch in batches for feed in feeds]
    )
    return LoadResult(
        outcomes, [name for name in file_names if name not in FEED_BY_FILE_NAME]
    )


def load_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> list[FileOutcome]:
    """Load the deliveries not yet in the run log and return all outcomes, including previously logged ones."""
    outcomes = read_logged_outcomes(
        warehouse, {delivery.batch.batch_id for delivery in deliveries}
    )
    pending = {
        delivery.identity: delivery
        for delivery in deliveries
        if delivery.identity not in outcomes
    }
    if pending:
        log.info("loading %s", ", ".join(sorted({batch_id for batch_id, _ in pending})))
        with scratch_scope(warehouse.spark):
            new_outcomes = store_deliveries(warehouse, list(pending.values()))
        log_outcomes(warehouse, new_outcomes)
        for outcome in new_outcomes:
            log.info("%s", outcome)
            outcomes[outcome.batch_id, outcome.source_file] = outcome
    return [outcomes[delivery.identity] for delivery in deliveries]


def store_deliveries(
    warehouse: Warehouse, deliveries: Sequence[Delivery]
) -> list[FileOutcome]:
    """Write the deliveries to the raw and quarantine tables without updating the run log."""
    received = ReceivedFiles(warehouse.spark, deliveries)
    # Feeds load concurrently, and the quarantine write starts as soon as all of them are validated.
    rejected_futures: dict[Feed, Future[DataFrame]] = {
        feed: Future() for feed in FEEDS if received.of(feed)
    }

    def load_feed(feed: Feed) -> list[FileOutcome]:
        try:
            validated_feed = judge_feed(received, feed)
            rejected_futures[feed].set_result(validated_feed.records.rejected)
        finally:
            rejected_futures[feed].cancel()
        return _write_feed(warehouse, validated_feed)

    def write_rejected() -> None:
        quarantine(
            warehouse,
            received.files,
            [future.result() for future in rejected_futures.values()],
        )

    *results, _ = run_concurrently(
        warehouse.spark,
        [*(partial(load_feed, feed) for feed in rejected_futures), write_rejected],
    )
    return [outcome for outcomes in results for outcome in outcomes]


def judge_feed(received: ReceivedFiles, feed: Feed) -> ValidatedFeed:
    """Validate all of a feed's files and determine their outcomes in one pass."""
    started_at = utc_now()
    validated = received.validated(feed)
    valid_record_no = when(~is_rejected(), col("record_no"))
    first_type_errors = [
        F.min(when(col_type.refuses(col(name)), valid_record_no)).alias(name)
        for name, col_type in feed.columns.items()
    ]
    counts = {
        row.file_no: row
        for row in validated.counts(by=["file_no"], also=first_type_errors).collect()
    }
    outcomes = {
        file.file_no: _determine_outcome(file, counts.get(file.file_no))
        for file in received.of(feed)
    }
    return ValidatedFeed(feed, outcomes, validated, started_at)


def _write_feed(
    warehouse: Warehouse, validated_feed: ValidatedFeed
) -> list[FileOutcome]:
    """Write a feed's loadable files to its raw table. A write error marks only those files as failed."""
    feed, outcomes, validated, started_at = validated_feed
    loadable_file_nos = [
        file_no for file_no, outcome in outcomes.items() if outcome.rows_loaded
    ]
    try:
        warehouse.raw_table(feed).replace_partitions(
            to_raw_rows(
                validated.valid.filter(col("file_no").isin(loadable_file_nos)), feed
            ),
            partition_by=col("_batch_id"),
            cleared=[outcome.batch_id for outcome in outcomes.values()],
        )
    except (Py4JJavaError, PySparkException, OSError, MartwrightError) as error:
        log.exception("could not write %s", feed.target_table)
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else repr(error)
        )
        message = f"could not write {feed.target_table}: {cause.splitlines()[0]}"
        for file_no in loadable_file_nos:
            outcomes[file_no] = outcomes[file_no]._replace(
                status=FAILED, rows_loaded=0, error_message=message
            )
    timestamps = {"started_at": started_at, "finished_at": utc_now()}
    return [outcome._replace(**timestamps) for outcome in outcomes.values()]


def _determine_outcome(file: ReceivedFile, counts: Row | None) -> FileOutcome:
    """Determine a file's outcome from its scan result and validation counts.

    `counts` also holds the record number of each column's first type error. It is None if the file
    had no records to validate.
    """
    make_outcome = partial(
        FileOutcome, *file.delivery.identity, file.delivery.feed.target_table
    )
    rows_read = file.content.record_count
    if file.content.problem:
        return make_outcome(FAILED, 0, 0, 0, file.content.problem)
    if file.missing_required:
        return make_outcome(
            FAILED,
            rows_read,
            0,
            rows_read,
            f"required columns are absent: {', '.join(file.missing_required)}",
        )
    if counts is None:
        return make_outcome(SUCCESS, 0, 0, 0, None)
    if counts.rows_valid and file.unknown_columns:
        return make_outcome(
            FAILED,
            rows_read,
            0,
            counts.rows_rejected,
            f"unknown columns: {', '.join(file.unknown_columns)}",
        )
    for name, col_type in file.delivery.feed.columns.items():
        if counts[name] is not None:
            message = f"{col_type.problem} in column {name} of record {counts[name]}"
            return make_outcome(FAILED, rows_read, 0, counts.rows_rejected, message)
    return make_outcome(
        PARTIAL if counts.rows_rejected else SUCCESS,
        rows_read,
        counts.rows_valid,
        counts.rows_rejected,
        None,
    )
