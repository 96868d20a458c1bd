"""Generate small random input tables in which nearly every row is an edge case.

Values are drawn from short lists, so ties, duplicates, nulls and boundary values occur in every combination.
All data is synthetic, including the personal details and the deliberately corrupted text.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from martwright.functions import casts
from martwright.sources import feeds
from tests.builders import make_raw_row

LOAD_TIMES = [
    "2026-06-20",
    "2026-07-01 23:00",
    "2026-07-02",
    "2026-07-04",
    "2026-07-16 23:00",
    "2026-07-20",
]
TIMESTAMPS = [
    None,
    "2026-03-08 02:30",
    "2026-06-30 12:00:00.25",
    "2026-07-01",
    "2026-07-01",
    "2026-07-09 08:00",
]
ORDER_DATES = [
    "2000-01-01",
    "2025-07-02",
    "2026-03-08",
    "2026-04-20",
    "2026-05-10",
    "2027-12-31",
    "2061-05-05",
]
AMOUNTS = [
    None,
    "0.00",
    "0.10",
    "0.30",
    "1.00",
    "2.50",
    "10.00",
    "-4.00",
    "100000.00",
    "9999999999.99",
]
NAMES = [
    None,
    "",
    " Åsa ",
    "\tBo",
    "NA",
    'Cy, "the" \\ one',
    "Дина",
    "two\nlines",
    "cr\r\nlf",
]

VALUES_BY_COLUMN = {
    "customer_id": [*(f"C{n}" for n in range(14)), "c1", "C1 ", ""],
    "product_id": [*(f"P{n}" for n in range(6)), " P1"],
    "store_id": ["S1", "S2", "S3", "s1", None],
    "order_id": [f"O{n}" for n in range(90)],
    "order_item_id": [f"L{n}" for n in range(2000)],
    "email": [
        *(f"user{n}@shop.example" for n in range(14)),
        " USER1@shop.example\t",
        " ",
        "\t",
    ],
    "phone": [
        None,
        "555-010-0001",
        "(555) 010 0001",
        "5550100002",
        "000-000-0000",
        "12345",
        "n/a",
    ],
    "loyalty_tier": [None, "bronze", "SILVER", "Gold", "PLATINUM", "GOLD ", "tin"],
    "category": [None, "Toys", "Pets", ""],
    "subcategory": [None, "Small", "Large"],
    "region": [None, "North", "South"],
    "is_active": [None, *["TRUE", "true", "True"] * 2, " TRUE", "1", "FALSE"],
    "store_type": [None, "online", "PHYSICAL", "kiosk"],
    "order_status": [
        None,
        "COMPLETED",
        "COMPLETED",
        "completed",
        "Completed",
        "COMPLETED ",
        "refunded",
        "PENDING",
    ],
    "payment_method": [None, "cash", "CARD"],
    "currency": [None, "usd", "USD"],
    "quantity": ["0", "-1", "1", "1", "2", "3", "100", "101", "9999999999"],
    "signup_date": ["2025-01-01", "2025-01-01", "1500-02-28"],
    "open_date": [None, "2020-02-29"],
}
FAULTS = [
    "not sent",
    "no feed",
    "no header",
    "no records",
    "lacks required",
    "unknown",
    "overflow",
    *["unfit"] * 4,
]
INVALID_VALUES = {
    "TOO_LONG": ["x" * 300],
    "BAD_DATE": ["2026-02-30", "2026", "2026-7-1", " 2026-07-01", "0000-01-01"],
    "BAD_TIMESTAMP": [
        "2026-07-01",
        "2026-07-01 24:00:00",
        "2026-07-01T10:00:00",
        "2026-07-01 10:00:00.5",
    ],
    "BAD_NUMBER": ["two", "1e3", "1,000", " 1", "9999999999.995", "-", "１"],
}


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    raw_tables = {feed.raw_table: _generate_raw_rows(rng, feed) for feed in feeds.FEEDS}
    return {
        **raw_tables,
        "rejected_records": _generate_rejected_records(rng),
        **_generate_landing_tables(rng),
    }


def _generate_column_values(rng: Random, feed: feeds.Feed, today: date) -> dict:
    recent_day = str(today - timedelta(rng.choice([0, 1, 1, 2, 3, 15, 16])))

    def choose_value(name: str, field_type: casts.FieldType) -> str | None:
        if name == "order_date":
            day = rng.choice(ORDER_DATES) if rng.random() < 0.4 else recent_day
            return f"{day} {rng.choice(['00:00:00', '02:30:00', '23:59:59'])}"
        if name == "snapshot_date":
            return (
                rng.choice(["2023-12-31", "2027-12-31"])
                if rng.random() < 0.04
                else recent_day
            )
        values_by_type = {
            casts.TIMESTAMP: TIMESTAMPS,
            casts.MONEY: AMOUNTS,
            casts.QUANTITY: [None, "-1", "0", "0", "2", "5", "9"],
        }
        options = VALUES_BY_COLUMN.get(name) or values_by_type.get(field_type, NAMES)
        return rng.choice(
            [
                option
                for option in options
                if option is not None or name not in feed.required
            ]
        )

    return {
        name: choose_value(name, field_type)
        for name, field_type in feed.columns.items()
    }


def _generate_raw_rows(rng: Random, feed: feeds.Feed) -> list[dict]:
    """Generate raw rows in batches that share load times, span midnight and have non-chronological IDs."""
    batch_size = {
        "customers": 22,
        "products": 2,
        "stores": 1,
        "orders": 22,
        "order_items": 200,
    }.get(feed.name, 60)
    rows = []
    for batch_index, load_time in enumerate([*LOAD_TIMES, LOAD_TIMES[3]]):
        start = datetime.fromisoformat(load_time)
        batch = [
            _generate_column_values(rng, feed, start.date()) for _ in range(batch_size)
        ]
        batch += [
            {name: row[name] for name in feed.columns}
            for row in rng.sample(rows, min(len(rows), batch_size // 5))
        ]
        records = (
            {row[feed.key]: row for row in batch}.values()
            if feed.key
            else batch + batch[:5]
        )
        for values in records:
            if feed is not feeds.STORES or values["store_id"] != "s1":
                loaded_at = start + timedelta(hours=rng.choice([0, 0, 2]))
                rows.append(
                    make_raw_row(
                        feed,
                        {
                            **values,
                            "_ingested_at": loaded_at,
                            "_batch_id": f"b{batch_index * 3 % 7}",
                        },
                    )
                )
    return rows


def _generate_rejected_records(rng: Random) -> list[dict]:
    errors = [
        "a is null/blank; ",
        "a is null/blank; duplicate a within file; ",
        "b; b;;",
        "",
        " ; ",
    ]
    rows = []
    for rejected_id in range(90):
        feed = rng.choice([*feeds.FEEDS, feeds.ORDERS])
        record = json.dumps(_generate_column_values(rng, feed, date(2026, 7, 1)))
        malformed_records = [
            record[:-9],
            record.replace('"', "'"),
            "[]",
            "",
            "{}",
            json.dumps({feed.key or "id": "\u2003"}),
        ]
        rows.append(
            {
                "rejected_id": rejected_id,
                "batch_id": f"b{rng.randrange(9)}",
                "source_file": feed.file_name if rng.random() < 0.9 else "other.csv",
                "target_table": feed.target_table,
                "raw_record": (
                    record if rng.random() < 0.7 else rng.choice(malformed_records)
                ),
                "validation_error": rng.choice(errors),
                "rejected_at": datetime.fromisoformat(rng.choice(LOAD_TIMES)),
            }
        )
    return rows


def _generate_landing_tables(rng: Random) -> dict[str, list[dict]]:
    files, lines, line_id = [], [], -(2**21)
    # The first batch has no faults; they are randomly distributed across the 18 files of the other three batches.
    faults = rng.sample([*FAULTS, *[None] * (18 - len(FAULTS))], 18)
    for batch_index, batch_id in enumerate(["w 1", "w/2%20", "w:[3]*", "wå4"]):
        for feed in feeds.FEEDS:
            fault = faults.pop() if batch_index else None
            if fault == "not sent":
                continue
            received_at = datetime(2026, 8, 1 + batch_index, rng.randrange(3))
            header, records = _generate_csv_file(rng, feed, received_at.date(), fault)
            file_name = feed.file_name.upper() if fault == "no feed" else feed.file_name
            file_metadata = {
                "batch_id": batch_id,
                "source_file": file_name,
                "received_at": received_at,
                "header_line": header,
            }
            files.append({"file_id": len(files) - 3, **file_metadata})
            for record in records:
                line_id += rng.choice([1] * 9 + [2**19])
                lines.append(
                    {
                        "line_id": line_id,
                        "file_id": files[-1]["file_id"],
                        "line_text": record,
                    }
                )
    rng.shuffle(lines)
    return {
        "feed_files": files,
        "feed_lines": [
            *lines,
            {"line_id": 2**62, "file_id": 999, "line_text": "stray"},
        ],
    }


def _generate_csv_file(
    rng: Random, feed: feeds.Feed, today: date, fault: str | None
) -> tuple[str | None, list[str]]:
    column_names = [
        name for name in feed.columns if name in feed.required or rng.random() < 0.9
    ]
    rng.shuffle(column_names)
    header = [
        name if name in feed.required or rng.random() < 0.8 else name.upper()
        for name in column_names
    ]
    if fault == "lacks required":
        header[column_names.index(feed.required[-1])] = feed.required[-1].title()
    if fault == "unknown":
        header.append('odd, "name"')

    def format_field(name: str, value: str | None) -> str:
        field_type = feed.columns[name]
        if fault == "unfit" and rng.random() < 0.3:
            return rng.choice(INVALID_VALUES[field_type.problem])
        if value is None or rng.random() < 0.03:
            return rng.choice(
                [
                    "",
                    "NULL",
                    "n/a",
                    *(["\u00a0\x1c", "\t"] if name in feed.required else []),
                ]
            )
        if field_type is casts.TIMESTAMP:
            return datetime.fromisoformat(value).strftime("%Y-%m-%d %H:%M:%S")
        if field_type in (casts.MONEY, casts.QUANTITY) and rng.random() < 0.2:
            return rng.choice(["2.5", "-2.505", "+.5", "7.", "0007"])
        return value

    def format_csv_line(fields: list[str]) -> str:
        def quote_field(text: str) -> str:
            needs_quotes = (
                any(character in text for character in ',"\r\n') or rng.random() < 0.1
            )
            return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text

        return ",".join(map(quote_field, fields))

    records = []
    for _ in range(0 if fault == "no records" else 20):
        values = _generate_column_values(rng, feed, today)
        fields = [format_field(name, values[name]) for name in column_names]
        records.append(
            rng.choice(
                [format_csv_line(fields)] * 12
                + [
                    format_csv_line(fields[:-2]),
                    format_csv_line([*fields, "", ""]),
                    "",
                    " \t",
                ]
            )
        )
    if fault == "overflow":
        records.append("," * (len(header) + 2) + "NA")
    if fault == "no header":
        return rng.choice([None, " "]), records
    return rng.choice(["", "\ufeff"]) + format_csv_line(header), records
