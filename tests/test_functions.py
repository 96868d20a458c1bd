"""Edge case tests for column expressions."""

from __future__ import annotations

import hashlib
import json
import sys
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit

from martwright.functions import casts, dates, money, text
from martwright.functions.keys import NULL_PLACEHOLDER, surrogate_key
from martwright.models.calendar import CALENDAR, Calendar, build_date_dimension
from martwright.models.staging import EMAIL, FLAG
from martwright.runtime.frames import create_local_df
from tests.support import assert_same_rows, get_sample_data_dir, run_sql_spec

# Falls in a daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(expr_fn, data_type: str, values: list) -> list:
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(expr_fn(col("value"))).collect()]

    return evaluate_expr


def make_staging_expr(sql_template: str):
    return lambda _: expr(sql_template.format("value"))


def test_is_blank_matches_python_whitespace(evaluate):
    whitespace = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    ]
    assert all(
        evaluate(text.is_blank, "string", [None, "", *whitespace, "".join(whitespace)])
    )
    assert not any(
        evaluate(text.is_blank, "string", [" x ", "x\n", "\u200b", "\ufeff", "\0"])
    )


def test_flag_matches_only_case_insensitive_true(evaluate):
    flags = evaluate(
        make_staging_expr(FLAG), "string", ["TRUE", "tRue", " TRUE", "1", "yes", None]
    )
    assert flags == [True, True, False, False, False, None]


def test_email_normalization_trims_spaces_but_not_tabs(evaluate):
    assert evaluate(make_staging_expr(EMAIL), "string", [" A@B ", "\tÅ@B"]) == [
        "a@b",
        "\tå@b",
    ]


def test_fold_letters_normalizes_case_accents_and_punctuation(evaluate):
    assert evaluate(text.fold_letters, "string", [" D'Åñé-1 ", "Дина", " - "]) == [
        "dane1",
        "дина",
        None,
    ]


def test_record_to_json_preserves_nulls(evaluate):
    field_names = lit(["a", 'b"'])
    (record,) = evaluate(
        lambda values: text.record_to_json(field_names, values),
        "array<string>",
        [["\n", None]],
    )
    assert json.loads(record) == {"a": "\n", 'b"': None}


def test_json_field_returns_null_for_missing_field_or_malformed_json(evaluate):
    documents = [
        '{"id": " 7"}',
        '{"id": null}',
        "{}",
        '{"id": "7", "cut',
        "{'id': '7'}",
        "[]",
        "",
    ]
    assert (
        evaluate(
            lambda document: text.json_field(document, lit("id")), "string", documents
        )
        == [" 7"] + [None] * 6
    )


@pytest.mark.parametrize(
    ("kind", "fit", "unfit"),
    [
        (casts.TextType(2), ["", "ab", "😀😀"], ["abc", "a  "]),
        (
            casts.DATE,
            ["2024-02-29", "0001-01-01"],
            ["2026-02-29", "2026", "2026-7-1", "2026-07-01\n", "0000-01-01"],
        ),
        (
            casts.TIMESTAMP,
            ["2026-03-08 02:30:00"],
            ["2026-07-01", "2026-07-01 24:00:00", "2026-07-01 23:59:60"],
        ),
        (casts.MONEY, ["-0", "+.5", "7."], ["1e3", " 1", ".", "１"]),
        (casts.MONEY, ["9999999999.994", "0." + "1" * 60], ["9999999999.995"]),
        (casts.QUANTITY, ["2.5", "0" * 50 + "1"], ["9999999999.5", "9" * 50, "two"]),
    ],
)
def test_casts_reject_malformed_or_out_of_range_values(evaluate, kind, fit, unfit):
    assert evaluate(kind.refuses, "string", [None, *fit, *unfit]) == [False] * (
        len(fit) + 1
    ) + [True] * len(unfit)


def test_surrogate_key_hashes_concatenated_strings(evaluate):
    keys = evaluate(
        lambda day: surrogate_key(day, lit("S1")), "date", [date(2026, 8, 13), None]
    )
    assert keys == [
        hashlib.md5(value.encode()).hexdigest()
        for value in ("2026-08-13-S1", f"{NULL_PLACEHOLDER}-S1")
    ]


def test_timestamp_functions_ignore_session_time_zone(evaluate):
    timestamps = [DST_GAP_TIMESTAMP, datetime(2026, 3, 8, 4, 0, 0, 250000)]
    midnight = dates.timestamp_ntz_literal(date(2026, 3, 8))
    formatted = evaluate(dates.timestamp_text, "timestamp_ntz", timestamps)
    assert formatted == ["2026-03-08 02:30:00.000000", "2026-03-08 04:00:00.250000"]
    assert evaluate(dates.hour_start, "timestamp_ntz", timestamps) == [
        datetime(2026, 3, 8, 2),
        datetime(2026, 3, 8, 4),
    ]
    hours = evaluate(
        lambda ts: dates.hours_between(midnight, ts), "timestamp_ntz", timestamps
    )
    assert hours == pytest.approx([2.5, 4 + 0.25 / 3600])


def test_date_keys_round_trip(evaluate):
    assert evaluate(
        dates.date_key, "timestamp_ntz", [datetime(2026, 12, 31, 23, 59), None]
    ) == [20261231, None]
    assert dates.from_date_key(dates.to_date_key(date(2024, 2, 29))) == date(
        2024, 2, 29
    )


def test_safe_divide_returns_null_for_zero_or_null_divisor(evaluate):
    assert evaluate(
        lambda divisor: money.safe_divide(lit(1), divisor), "int", [4, 0, None]
    ) == [0.25, None, None]


def test_discount_rounds_half_cents_away_from_zero(evaluate):
    amounts = [Decimal("0.10"), Decimal("-0.10"), Decimal("0.09")]
    discounts = evaluate(
        lambda gross: money.discount_at(gross, 5), "decimal(12,2)", amounts
    )
    assert discounts == [Decimal("0.01"), Decimal("-0.01"), Decimal("0.00")]


def test_date_dimension_matches_sql_spec(spark):
    assert_same_rows(
        build_date_dimension(CALENDAR.spine(spark)),
        run_sql_spec("dim_date", get_sample_data_dir("sf0.001")),
    )


def test_calendar_includes_start_and_end_dates(spark):
    days = build_date_dimension(
        Calendar(date(2024, 1, 5), date(2024, 1, 8)).spine(spark)
    ).collect()
    expected = [("Fri", False), ("Sat", True), ("Sun", True), ("Mon", False)]
    assert [(day.day_of_week, day.is_weekend) for day in days] == expected
