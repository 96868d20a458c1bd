"""Test every possible outcome of a file load. All test data is synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from martwright.errors import LoadFailedError
from martwright.ingest import queries
from martwright.ingest.audit_trail import stored_rows_by_file
from martwright.ingest.deliveries import Batch
from martwright.ingest.inbox import FILES_SCHEMA, LINES_SCHEMA, Inbox
from martwright.ingest.loader import load_batches, load_folder
from martwright.runtime.files import HadoopFileSystem
from martwright.runtime.frames import create_local_df
from martwright.sources.csv_reader import read_csv
from martwright.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql_spec,
    stopping_before_publishing,
    collect_sorted_tuples,
)

ORDER_ITEMS_FILE = "order_items.csv"
HEADER = "order_item_id,order_id,product_id,quantity"

CASES = {
    "missing": (None, ("FAILED", 0, 0, 0), 0),
    "empty": ("", ("FAILED", 0, 0, 0), 0),
    "overflowing": (
        f"{HEADER}\nL1,O1,P1,1,surplus\n,O1,P1,1\n",
        ("FAILED", 0, 0, 0),
        0,
    ),
    "required in other case": (
        f"{HEADER.upper()}\nL1,O1,P1,1\n,O1,P1,1\n",
        ("FAILED", 2, 0, 2),
        0,
    ),
    "unfit value": (
        f"{HEADER}\nL1,O1,P1,1\nL2,O1,P1,two\n,O1,P1,1\n",
        ("FAILED", 3, 0, 1),
        1,
    ),
    "unknown column": (f"{HEADER},colour\nL1,O1,P1,1,red\n", ("FAILED", 1, 0, 0), 0),
    "unknown column, nothing valid": (
        f"{HEADER},colour\n,O1,P1,1,red\n",
        ("PARTIAL", 1, 0, 1),
        1,
    ),
    "unfit value in a reject": (
        f"{HEADER}\nL1,O1,P1,1\nL1,O1,NULL,two\n",
        ("PARTIAL", 2, 1, 1),
        1,
    ),
    "carriage returns": (
        f"{HEADER}\rL1,O1,P1,1\rL2,O1,P1,1\r",
        ("SUCCESS", 2, 2, 0),
        0,
    ),
    "header only": (f"{HEADER}\n", ("SUCCESS", 0, 0, 0), 0),
    "clean": (f"Line_Total,{HEADER}\n-1.005, L1 ,O1,P1,2.5\n", ("SUCCESS", 1, 1, 0), 0),
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    """Return a warehouse with each test case loaded as a separate batch."""
    batches = []
    for name, (content, *_) in CASES.items():
        batch_dir = tmp_path_factory.mktemp("batch")
        if content is not None:
            (batch_dir / ORDER_ITEMS_FILE).write_text(content)
        batches.append(Batch(str(batch_dir), name, datetime(2026, 8, 1)))
    warehouse = Warehouse.scratch(spark)
    load_batches(warehouse, batches, only=[ORDER_ITEMS_FILE])
    return warehouse


def test_run_log_records_outcome_of_each_case(loaded):
    run_log = collect_sorted_tuples(
        loaded.run_log.read(),
        "batch_id",
        "status",
        "rows_read",
        "rows_loaded",
        "rows_rejected",
    )
    assert run_log == sorted(
        (name, *outcome) for name, (_, outcome, _) in CASES.items()
    )


def test_stored_row_counts_match_run_log(loaded):
    row_counts = collect_sorted_tuples(
        stored_rows_by_file(loaded), "batch_id", "raw_rows", "quarantine_rows"
    )
    assert row_counts == sorted(
        (name, outcome[2], quarantine_count)
        for name, (_, outcome, quarantine_count) in CASES.items()
    )


def test_run_log_records_ids_timestamps_and_error_messages(loaded):
    log_by_batch = {row.batch_id: row for row in loaded.run_log.read().collect()}
    assert sorted(row.run_log_id for row in log_by_batch.values()) == list(
        range(1, len(CASES) + 1)
    )
    assert all(row.started_at <= row.finished_at for row in log_by_batch.values())
    assert all(
        (row.error_message is not None) == (row.status == "FAILED")
        for row in log_by_batch.values()
    )
    assert log_by_batch["missing"].error_message == "source file not found"
    assert (
        log_by_batch["unfit value"].error_message
        == "BAD_NUMBER in column quantity of record 2"
    )


def test_load_casts_types_and_adds_lineage_columns(loaded):
    (row,) = collect_sorted_tuples(
        loaded.raw().order_items.filter("_batch_id = 'clean'")
    )
    assert row == (
        " L1 ",
        "O1",
        "P1",
        3,
        None,
        None,
        Decimal("-1.01"),
        None,
        datetime(2026, 8, 1),
        ORDER_ITEMS_FILE,
        "clean",
    )


def test_quarantine_stores_full_record_with_unique_id(loaded):
    rejected_by_batch = {
        row.batch_id: row for row in loaded.quarantine.read().collect()
    }
    assert len({row.rejected_id for row in rejected_by_batch.values()}) == len(
        rejected_by_batch
    )
    rejected_row = rejected_by_batch["unfit value in a reject"]
    record = json.loads(rejected_row.raw_record)
    assert record == {
        "order_item_id": "L1",
        "order_id": "O1",
        "product_id": None,
        "quantity": "two",
    }
    assert (
        rejected_row.validation_error
        == "product_id is null/blank; duplicate order_item_id within file; "
    )


def test_unknown_feed_fails_run_without_log_entry(warehouse, tmp_path):
    (tmp_path / ORDER_ITEMS_FILE).write_text(f"{HEADER}\nL1,O1,P1,1\n")
    result = load_folder(warehouse, str(tmp_path), only=["gifts.csv", ORDER_ITEMS_FILE])
    ((batch_id, source_file),) = collect_sorted_tuples(
        warehouse.run_log.read(), "batch_id", "source_file"
    )
    assert source_file == ORDER_ITEMS_FILE and re.fullmatch(
        "batch_[0-9a-f]{12}", batch_id
    )
    assert not result.succeeded
    with pytest.raises(LoadFailedError, match="gifts.csv"):
        result.raise_if_failed()


def test_load_is_idempotent_when_interrupted_before_any_write(warehouse, tmp_path):
    (tmp_path / ORDER_ITEMS_FILE).write_text(f"{HEADER}\nL1,O1,P1,1\nL1,O1,P1,1\n")
    for table in ("order_items", "rejected_records", "ingestion_run_log"):
        with stopping_before_publishing(table), pytest.raises(Stopped):
            load_folder(warehouse, str(tmp_path), [ORDER_ITEMS_FILE], "night 1")
    assert load_folder(
        warehouse, str(tmp_path), [ORDER_ITEMS_FILE], "night 1"
    ).succeeded

    (tmp_path / ORDER_ITEMS_FILE).write_text(
        f"{HEADER}\nL1,O1,P1,1\nL1,O1,P1,1\nL2,O1,P1,1\n"
    )
    for batch_id in ("night 1", "night 2"):
        assert load_folder(
            warehouse, str(tmp_path), [ORDER_ITEMS_FILE], batch_id
        ).succeeded
    row_counts = collect_sorted_tuples(
        stored_rows_by_file(warehouse),
        "batch_id",
        "log_rows",
        "raw_rows",
        "quarantine_rows",
    )
    assert row_counts == [("night 1", 1, 1, 1), ("night 2", 1, 2, 1)]
    assert warehouse.quarantine.read().select("rejected_id").distinct().count() == 2


def test_all_inbox_files_are_logged(spark, data_dir):
    assert_same_rows(
        queries.ingest_batch(spark, data_dir).drop("error_message"),
        run_sql_spec("load_outcomes", data_dir),
    )


def test_dry_run_reports_validation_results_for_all_pending_files(spark, data_dir):
    counts_df = queries.validation_counts(spark, data_dir)
    assert_same_rows(
        counts_df.drop("message"), run_sql_spec("dry_run_counts", data_dir)
    )
    assert all(
        (row.message is None) == (row.status == "SUCCESS")
        for row in counts_df.collect()
    )


def test_write_failure_is_logged_and_does_not_affect_other_feeds(warehouse, tmp_path):
    (tmp_path / ORDER_ITEMS_FILE).write_text(f"{HEADER}\nL1,O1,P1,1\nL1,O1,P1,1\n")
    (tmp_path / "stores.csv").write_text("store_id,store_name\nS1,Quay\n")
    (tmp_path / "warehouse/raw/order_items").mkdir(parents=True)
    (tmp_path / "warehouse/raw/order_items/data").write_text(
        "a file where the table needs a folder"
    )

    result = load_folder(warehouse, str(tmp_path), [ORDER_ITEMS_FILE, "stores.csv"])
    assert "could not write RAW.ORDER_ITEMS" in result.failures[0]
    outcomes = collect_sorted_tuples(
        stored_rows_by_file(warehouse),
        "source_file",
        "status",
        "rows_read",
        "raw_rows",
        "quarantine_rows",
    )
    assert outcomes == [
        (ORDER_ITEMS_FILE, "FAILED", 2, 0, 1),
        ("stores.csv", "SUCCESS", 1, 1, 0),
    ]
    assert len(set(collect_sorted_tuples(warehouse.run_log.read(), "finished_at"))) == 2


def test_sparse_line_ids_do_not_create_extra_part_files(spark):
    files_df = create_local_df(
        spark, [(1, "b", "stores.csv", datetime(2026, 8, 1), "store_id")], FILES_SCHEMA
    )
    lines_df = create_local_df(
        spark, [(i << 40, 1, f"S{i}") for i in range(-50, 50)], LINES_SCHEMA
    )
    (batch,) = Inbox(files_df, lines_df).unpack(lines_per_part=25)
    assert len(HadoopFileSystem(spark).data_files(batch.folder)) == 4
    records = collect_sorted_tuples(
        read_csv(spark, f"{batch.folder}/stores.csv"), "record_no", "store_id"
    )
    assert records == [(i + 51, f"S{i}") for i in range(-50, 50)]
