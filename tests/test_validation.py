"""Tests for required-field and duplicate-key validation."""

from __future__ import annotations

import pytest

from martwright.errors import MissingColumnsError
from martwright.operators.validation import ERROR, ValidationResult, validate
from martwright.runtime.frames import create_local_df
from tests.support import collect_sorted_tuples


@pytest.fixture
def validated(spark):
    def validate_records(*records: tuple, key: str | None = "code") -> ValidationResult:
        indexed_records = [
            (position, *record) for position, record in enumerate(records)
        ]
        df = create_local_df(
            spark, reversed(indexed_records), "position int, code string, label string"
        )
        return validate(df, ["code", "label"], key, "position")

    return validate_records


def test_valid_rows_pass_without_error_column(validated):
    result = validated(("1", "tea"), ("2", "jam"))
    assert collect_sorted_tuples(result.valid) == [(0, "1", "tea"), (1, "2", "jam")]
    assert result.rejected.isEmpty()


def test_error_lists_all_missing_columns(spark):
    df = create_local_df(spark, [], "position int, Code string")
    with pytest.raises(MissingColumnsError, match="code, label"):
        validate(df, ["code", "label"], "code", "position")


def test_null_and_blank_values_are_rejected_and_counts_reconcile(validated):
    result = validated(("1", "tea"), ("2", None), ("3", "  \t"))
    assert collect_sorted_tuples(result.rejected, "code", ERROR) == [
        ("2", "label is null/blank; "),
        ("3", "label is null/blank; "),
    ]
    assert collect_sorted_tuples(result.counts()) == [(3, 1, 2)]


def test_keeps_first_row_per_key_without_trimming_keys(validated):
    result = validated(("1", "tea"), ("1", "jam"), ("1 ", "rye"))
    assert collect_sorted_tuples(result.valid, "label") == [("rye",), ("tea",)]


def test_duplicate_is_rejected_even_when_first_row_is_invalid(validated):
    errors = collect_sorted_tuples(
        validated(("1", None), ("1", "jam")).rejected, "position", ERROR
    )
    assert errors == [(0, "label is null/blank; "), (1, "duplicate code within file; ")]


def test_null_keys_count_as_duplicates_and_errors_are_ordered(validated):
    _, (_, error) = collect_sorted_tuples(
        validated((None, "tea"), (None, "")).rejected, "position", ERROR
    )
    assert (
        error == "code is null/blank; label is null/blank; duplicate code within file; "
    )


def test_duplicates_pass_when_no_key_is_given(validated):
    assert validated(("1", "tea"), ("1", "tea"), key=None).valid.count() == 2
