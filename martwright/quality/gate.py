"""Data quality gate: run checks, persist every result and report whether all passed."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from martwright.errors import ChecksFailedError
from martwright.functions.dates import utc_now, timestamp_ntz_literal
from martwright.operators.checks import Check, TableProvider, count_failures
from martwright.sources.table import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityReport:
    """Outcome of a check run. `results` has one stored row per check; `failures` describes the failed checks."""

    results: DataFrame
    failures: Sequence[str]

    @property
    def passed(self) -> bool:
        return not self.failures

    def raise_if_failed(self) -> None:
        if self.failures:
            raise ChecksFailedError("; ".join(self.failures))


def run_checks(
    checks: Sequence[Check],
    tables: TableProvider,
    history: Table,
    run_id: str | None = None,
) -> QualityReport:
    """Evaluate all checks and append the results to `history`, replacing any with the same `run_id`."""
    run_id = run_id or uuid.uuid4().hex
    results = count_failures(checks, tables)
    run_results = results.withColumns(
        {"run_id": lit(run_id), "checked_at": timestamp_ntz_literal(utc_now())}
    )
    history.append(run_results, partition=run_id)

    stored = history.read([run_id]).select(*results.columns)
    description = concat_ws(" ", "check_name", concat_ws(".", "model", "column_name"))
    failed = stored.filter(~col("passed")).select(description, "failures").collect()
    if failed:
        log.warning("%d of %d checks failed", len(failed), len(checks))
    return QualityReport(
        stored, sorted(f"{check}: {failure_count}" for check, failure_count in failed)
    )
