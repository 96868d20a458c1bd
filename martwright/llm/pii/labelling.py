"""Generate labelled training data from an unlabelled corpus by injecting synthetic PII into its passages.

The regex patterns label PII already present in the passages. Synthetic values cover the formats those
patterns miss, and look-alikes such as dates, prices and versions serve as hard negatives.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from martwright.llm.pii.network import LabelledText
from martwright.llm.pii.patterns import (
    Span,
    extract_digits,
    luhn_remainder,
    find_pattern_spans,
)
from martwright.llm.workers import text_or_empty

PASSAGE_CHARACTERS = 400

# Placeholders: `#` is a digit, `{w}` a word, `{b}` a number up to 255, `{t}` a top-level domain and `{y}` a year.
# `{h8}`, `{u8}` and `{a8}` are hexadecimal, upper-case and mixed-case alphanumeric strings of the given length.
VALUE_TEMPLATES = {
    "email": (
        "{w}@{w}.{t}",
        "{w}.{w}@{w}.{t}",
        "{w}.##@{w}#.{w}.{t}",
        "{w} [at] {w} [dot] {t}",
        "{w}(at){w}(dot){t}",
        "{w}.{w}[at]{w}.{t}",
        "{w} @ {w}.{t}",
    ),
    "ip": (
        "{b}.{b}.{b}.{b}",
        "{b}[.]{b}[.]{b}[.]{b}",
        "2001:{h3}::{h4}:{h4}",
        "2{h3}" + ":{h4}" * 7,
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "1-###-###-####",
    ),
    "secret": ("{h32}", "{h40}", "AKIA{u16}", "ghp_{a36}", "sk-{a32}", "{a28}"),
    "ssn": ("###-##-####",),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "#",
        "##",
        "###",
        "#####",
        "########",
        "{y}",
        "({y})",
        "{y}-{y}",
        "##-##",
        "[##]",
        "##%",
        "#.#",
        "#.######",
    ),
    *(
        "{y}-0#-1#",
        "1#/0#/{y}",
        "2#.0#.{y}",
        "1#:##",
        "{y}-0#-2# 1#:##:##",
        "$##.##",
        "###,###,###",
        "#.##.#",
    ),
    *(
        "v#.#.#",
        "Version #.#.",
        "ISBN 978-#-###-#####-#",
        "@{w}",
        "{w}.{t}",
        "https://www.{w}.{t}/{w}",
        "{w}_{w}",
    ),
    *(
        "{w}##",
        "{w}-{w}",
        "({w})",
        "[{w}]",
        "{w}:",
        '{w} = "{w}"',
        "{w}.{w}({w})",
        "at {w}",
        "{u4}-####",
        "{w}{w}{w}",
    ),
)
CONTEXT_TEMPLATES = (
    "%s",
    "%s",
    "%s",
    "%s.",
    "%s,",
    "(%s)",
    "<%s>",
    "{w}: %s",
    "%s!!",
    "%s***",
)
SECRET_CONTEXT_TEMPLATES = (
    'token = "%s"',
    'TOKEN = "%s"',
    '{w} = "%s"',
    "api_key=%s",
    "password: %s",
    "Bearer %s",
    "'%s',",
)
ALPHABETS = {
    "h": string.digits + "abcdef",
    "u": string.digits + string.ascii_uppercase,
    "a": string.digits + string.ascii_letters,
}


def label_corpus(
    docs: DataFrame, text: str = "text", max_passages: int = 3000, seed: int = 0
) -> list[LabelledText]:
    """Generate `max_passages` labelled examples from at most that many passages.

    Passages are sampled by hash and are at most `PASSAGE_CHARACTERS` long.
    """
    content = text_or_empty(text)
    hash_bucket = pmod(xxhash64(content), max(docs.count(), 1))
    start = (
        pmod(
            F.hash(content), greatest(length(content) - PASSAGE_CHARACTERS + 1, lit(1))
        )
        + 1
    )
    sampled = docs.filter(hash_bucket < max_passages).select(
        substring(content, start, lit(PASSAGE_CHARACTERS)).alias("text")
    )
    passages = sampled.distinct().orderBy(xxhash64("text"), "text").limit(max_passages)
    return generate_synthetic_examples(
        [row.text for row in passages.collect()], max_passages, seed
    )


def generate_synthetic_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[LabelledText]:
    """Generate `count` examples by cycling through the passages and injecting synthetic values between words."""
    rng = Random(seed)
    # Mix in random-letter text so the tagger does not learn to flag every unfamiliar word as PII.
    noise_texts = [
        _fill_template("{w} " * 60, rng) for _ in range(50 + len(passages) // 8)
    ]
    base_texts = [
        *passages,
        *(rng.choice((text, text.title())) for text in noise_texts),
    ]
    rng.shuffle(base_texts)
    return [
        _inject_values(base_texts[index % len(base_texts)], rng)
        for index in range(count)
    ]


def _inject_values(passage: str, rng: Random) -> LabelledText:
    text, spans, injection_rate = "", [], rng.choice((0.02, 0.15, 0.25))
    for word in re.split(r"(?<=[^\d)] )", passage):
        draw = rng.random()
        if draw < injection_rate:
            kind = rng.choices(
                list(VALUE_TEMPLATES),
                [2 + len(templates) for templates in VALUE_TEMPLATES.values()],
            )[0]
            value = _fill_template(rng.choice(VALUE_TEMPLATES[kind]), rng)
            if kind == "card":
                value = value[:-1] + str(
                    -luhn_remainder(extract_digits(value[:-1]) + "0") % 10
                )
            if rng.random() < 0.1:
                value = value.upper()
            prefix, suffix = _fill_template(
                rng.choice(
                    SECRET_CONTEXT_TEMPLATES if kind == "secret" else CONTEXT_TEMPLATES
                ),
                rng,
            ).split("%s")
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix + rng.choice("    \n")
        elif draw < injection_rate + 0.08:
            text += _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng) + " "
        text += word
    pattern_spans = [
        span
        for span in find_pattern_spans(text)
        if all(
            span.end <= injected.start or injected.end <= span.start
            for injected in spans
        )
    ]
    return LabelledText(text, spans + pattern_spans)


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[2]:
            return "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2])))
        if match[1] == "w":
            return "".join(
                rng.choices(
                    string.ascii_lowercase + "aeeionrst" * 3, k=rng.randint(2, 9)
                )
            )
        if match[1] == "t":
            return rng.choice(("com", "org", "net", "edu", "io", "de", "fr"))
        return str(
            rng.randrange(*{"b": (256,), "y": (1900, 2040), None: (10,)}[match[1]])
        )

    return re.sub(r"#|\{([a-z])(\d*)\}", fill_placeholder, template)
