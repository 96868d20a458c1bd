"""Tests for detecting commonly worded license notices. The copyright holders are fictitious."""

from __future__ import annotations

import re

from martwright.llm.licenses import scan_licenses
from martwright.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_to_texts,
    make_documents_df,
    get_physical_plan,
    generate_text,
    load_sample_rows,
)
from tests.support import get_sample_data_dir

BSD_GRANT = """ * Copyright (c) 2020 Quay Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NON_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n * derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies.
THE SOFTWARE IS PROVIDED "AS IS"."""
GPL = """# You can redistribute it and/or modify it under the terms of the GNU General
# Public License as published by the Free Software Foundation; either version 2 of the License."""

NOTICE_CASES = [
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_NON_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["all-rights-reserved", "unknown"],
        "proprietary",
    ),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0"], "copyleft"),
    (f"{MIT}\n\n{GPL}\n\n{MIT}", ["GPL-2.0", "MIT"], "copyleft"),
    (
        "// SPDX-License-Identifier: Apache-2.0\nint main() {}",
        ["Apache-2.0"],
        "permissive",
    ),
    ("Name: quay\nLicense: MIT\nVersion: 1.0", ["MIT"], "permissive"),
    (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("RELEASED!! UNDER!! THE!! MIT!! LICENCE.!!", ["MIT"], "permissive"),
    ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"], "restricted"),
    (
        "It is licensed under a Creative Commons Attribution 4.0 International License.",
        ["CC-BY"],
        "permissive",
    ),
    (
        "This text is dedicated to the public domain.",
        ["public-domain"],
        "public-domain",
    ),
    ("Licensed under the Quay Works Community Terms.", ["unknown"], "unknown"),
    (
        f"{generate_text(50_000, 1)} All rights reserved",
        ["all-rights-reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "They lost a driving licence under the MIT bridge. Copyright 2020 was a good play.",
        [],
        "none",
    ),
]


def test_detects_licenses_and_categories(spark):
    scans = apply_to_texts(
        spark, [text for text, _, _ in NOTICE_CASES], scan_licenses("text")
    )
    assert [(scan.licenses, scan.category) for scan in scans] == [
        notice[1:] for notice in NOTICE_CASES
    ]
    assert scans[1].sentence_ids == [
        "Copyright",
        "AllRights",
        "BsdGrant",
        "BsdSource",
        "BsdBinary",
    ]


def test_edge_case_rows_have_no_licenses(spark):
    scan_col = scan_licenses("text")
    rows = (
        make_documents_df(spark, [*EDGE_CASE_ROWS, (99, "right" + "\n#" * 100_000)])
        .select(scan_col)
        .collect()
    )
    assert [tuple(row[0]) for row in rows] == [([], "none", [])] * (
        len(EDGE_CASE_ROWS) + 1
    )
    assert make_documents_df(spark, []).select(scan_col).collect() == []


def test_query_detects_all_notices_without_python_udfs_or_shuffles(spark):
    license_by_marker = {
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC",
        "General Public License": "GPL-3.0",
        "MIT License": "MIT",
        "All rights reserved": "all-rights-reserved",
    }
    scanned_df = license_scan(spark, get_sample_data_dir("sf0.01"))
    expected = {
        doc_id: [
            license_id
            for marker, license_id in license_by_marker.items()
            if marker in text
        ]
        for doc_id, text in load_sample_rows("sf0.01")
    }
    assert {row.doc_id: row.licenses for row in scanned_df.collect()} == expected
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
