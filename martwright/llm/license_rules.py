"""Sentence patterns and matching rules for identifying licence notices.

Patterns match normalised text: lowercase, with the spelling "license", and with all punctuation except the
dot in a version number replaced by single spaces. The wording is taken from the published notices.
"""

from __future__ import annotations

from dataclasses import dataclass

PROPRIETARY = "proprietary"
RESTRICTED = "restricted"
COPYLEFT = "copyleft"
UNKNOWN = "unknown"
PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public-domain"
NO_NOTICE = "none"
CATEGORIES_BY_STRICTNESS = (
    PROPRIETARY,
    RESTRICTED,
    COPYLEFT,
    UNKNOWN,
    PERMISSIVE,
    PUBLIC_DOMAIN,
)


@dataclass(frozen=True)
class Rule:
    """Maps a sequence of consecutive sentence IDs to a licence. A trailing `?` marks an ID as optional."""

    license: str
    category: str
    sequence: str


@dataclass(frozen=True)
class Catalogue:
    """Sentence patterns keyed by ID, rules in order of precedence, and keywords for prefiltering sentences.

    Keywords match as substrings. Sentences that contain no keyword are skipped.
    """

    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    keywords: tuple[str, ...]


LICENSED_UNDER = r"(?<!\bnot )(?:licensed|released|distributed|published|available|provided) under (?:the terms of )?"
GRANT = rf"(?:{LICENSED_UNDER}|\bit under the terms of |^license |spdx license identifier )(?:the |an? )?"
VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
GPL = r"(?:gnu )?(?:general public license|gpl)"
CC_BY = r"(?:cc by|creative commons attribution)"

# Licences identified by a single sentence: (sentence ID, licence, category, name pattern following `GRANT`).
NAMED_LICENSES = (
    (
        "ApacheTwo",
        "Apache-2.0",
        PERMISSIVE,
        rf"apache(?: software)?(?: license)?{VERSION}2\b",
    ),
    ("MitName", "MIT", PERMISSIVE, r"(?:mit|expat)\b"),
    ("IscName", "ISC", PERMISSIVE, r"isc\b"),
    (
        "BsdThree",
        "BSD-3-Clause",
        PERMISSIVE,
        r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)\b",
    ),
    (
        "BsdTwo",
        "BSD-2-Clause",
        PERMISSIVE,
        r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b",
    ),
    ("BsdAny", "BSD", PERMISSIVE, r"bsd(?: style)? license\b"),
    ("BoostName", "BSL-1.0", PERMISSIVE, r"(?:boost software license|bsl 1\.0)\b"),
    (
        "AgplName",
        "AGPL-3.0",
        COPYLEFT,
        r"(?:gnu )?(?:affero general public license|agpl)",
    ),
    (
        "LgplName",
        "LGPL",
        COPYLEFT,
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    ),
    ("GplThree", "GPL-3.0", COPYLEFT, rf"{GPL}{VERSION}3\b"),
    ("GplTwo", "GPL-2.0", COPYLEFT, rf"{GPL}{VERSION}2\b"),
    ("GplAny", "GPL", COPYLEFT, rf"{GPL}\b(?!{VERSION}[23]\b)"),
    ("MplTwo", "MPL-2.0", COPYLEFT, rf"(?:mozilla public license|mpl){VERSION}2\b"),
    ("EplName", "EPL", COPYLEFT, r"(?:eclipse public license|epl)\b"),
    (
        "CcByNcSa",
        "CC-BY-NC-SA",
        RESTRICTED,
        rf"{CC_BY} (?:nc|non ?commercial) (?:sa|share ?alike)\b",
    ),
    (
        "CcByNcNd",
        "CC-BY-NC-ND",
        RESTRICTED,
        rf"{CC_BY} (?:nc|non ?commercial) (?:nd\b|no ?deriv)",
    ),
    (
        "CcByNc",
        "CC-BY-NC",
        RESTRICTED,
        rf"{CC_BY} (?:nc|non ?commercial)\b(?! (?:sa\b|nd\b|share|no ?deriv))",
    ),
    ("CcByNd", "CC-BY-ND", RESTRICTED, rf"{CC_BY} (?:nd\b|no ?deriv)"),
    ("CcBySa", "CC-BY-SA", COPYLEFT, rf"{CC_BY} (?:sa|share ?alike)\b"),
    (
        "CcBy",
        "CC-BY",
        PERMISSIVE,
        rf"{CC_BY}\b(?! (?:n[cd]\b|sa\b|non ?commercial|share|no ?deriv))",
    ),
    ("CcZero", "CC0-1.0", PUBLIC_DOMAIN, r"(?:cc0|creative commons (?:zero|cc0))\b"),
    ("UnlicenseName", "Unlicense", PUBLIC_DOMAIN, r"unlicense\b"),
)

# Patterns for multi-sentence notices and for sentences that do not name a licence.
NOTICE_SENTENCES = {
    "Copyright": r"\bcopyright (?:c )?\d{4}\b",
    "AllRights": r"\ball rights reserved\b",
    "NoCopying": r"\bunauthorized (?:copying|use|reproduction) .{0,80}prohibited\b",
    "MitGrant": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "MitCondition": r"\bthe above copyright notice and this permission notice shall be included\b",
    "IscGrant": r"\bpermission to use copy modify and(?: or)? distribute this software for any purpose with or\b",
    "BsdGrant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "BsdSource": r"\bredistributions of source code must retain the above copyright notice\b",
    "BsdBinary": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "BsdAdvertising": r"\ball advertising materials mentioning features or use of this software\b",
    "BsdEndorsement": r"\bbe used to endorse or promote products derived from this software\b",
    "AsIs": r"\bsoftware is provided (?:by .{0,80})?as is\b",
    "MplSubject": r"\bsubject to the terms of the mozilla public license v 2\.0\b",
    "UnlicenseGrant": r"\bfree and unencumbered software released into the public domain\b",
    "Dedication": r"\b(?:work|file|code|text|document) is (?:in|dedicated to|released into) the public domain\b",
    "OtherGrant": rf"(?<!\bnot )\blicensed under\b|{LICENSED_UNDER}.{{0,60}}\blicense\b|\bspdx license identifier\b",
}

# Grant rules consume this optional header, so "all rights reserved" before a grant is not reported as proprietary.
OPENING = "Copyright? AllRights? Copyright?"

RULES = (
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{OPENING} BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    Rule(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{OPENING} BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?",
    ),
    Rule("BSD-2-Clause", PERMISSIVE, f"{OPENING} BsdGrant BsdSource BsdBinary AsIs?"),
    Rule("MIT", PERMISSIVE, f"{OPENING} MitGrant MitCondition AsIs?"),
    Rule("MIT-0", PERMISSIVE, f"{OPENING} MitGrant AsIs"),
    Rule("ISC", PERMISSIVE, f"{OPENING} IscGrant AsIs?"),
    Rule("MPL-2.0", COPYLEFT, f"{OPENING} MplSubject"),
    Rule("Unlicense", PUBLIC_DOMAIN, "UnlicenseGrant"),
    *(
        Rule(name, category, f"{OPENING} {sentence_id} OtherGrant?")
        for sentence_id, name, category, _ in NAMED_LICENSES
    ),
    Rule("public-domain", PUBLIC_DOMAIN, "Dedication"),
    *(
        Rule(UNKNOWN, UNKNOWN, grant_id)
        for grant_id in ("OtherGrant", "MitGrant", "BsdGrant")
    ),
    Rule("all-rights-reserved", PROPRIETARY, "Copyright? AllRights NoCopying?"),
    Rule("all-rights-reserved", PROPRIETARY, "Copyright? NoCopying"),
)

COMMON_LICENSES = Catalogue(
    sentences={
        sentence_id: GRANT + pattern for sentence_id, _, _, pattern in NAMED_LICENSES
    }
    | NOTICE_SENTENCES,
    rules=RULES,
    keywords=(
        "licen",
        "under",
        "right",
        "unauthorized",
        "permission",
        "redistribution",
        "software",
        "domain",
    ),
)
