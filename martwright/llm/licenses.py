"""Detect licence notices by sentence matching, using only Spark SQL expressions.

Candidate sentences are normalised and mapped to IDs. Rules then consume ID sequences in order of precedence,
so a BSD-3-Clause notice is never also reported as BSD-2-Clause (based on German, Manabe and Inoue,
"A sentence-matching method for automatic license identification", 2010). No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_sort,
    coalesce,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from martwright.llm.expressions import let
from martwright.llm.license_rules import (
    CATEGORIES_BY_STRICTNESS,
    COMMON_LICENSES,
    NO_NOTICE,
    Catalogue,
    Rule,
)

# Split on a full stop or blank line. Notices are often wrapped, so a single newline splits only before "License:".
SENTENCE_END = r"[.\n](?:(?<!\n)(?<!\b[vV]\.)\s|(?<=\n)(?:[\s#*/]{0,80}\n|(?=[\s#*/]{0,80}(?i:licen[cs]e):)))"
PUNCTUATION = r"[^a-z0-9.]+|(?<!\d)\.|\.(?!\d)"


def scan_licenses(text: Column | str, catalogue: Catalogue = COMMON_LICENSES) -> Column:
    """Return a struct of the detected `licenses`, their strictest `category`, and the matched `sentence_ids`.

    Licences are deduplicated and sorted, and sentence IDs are in text order. An unrecognised grant is
    reported as `unknown`. Sentences missing from the catalogue do not interrupt a rule's sequence. Null
    texts, empty texts and texts without a notice yield empty arrays and the category `none`. Runtime is
    linear in the length of the text.
    """

    def build_result(sentence_ids: Column) -> Column:
        return let(
            when(
                size(sentence_ids) > 0, _matching_rules(sentence_ids, catalogue.rules)
            ).otherwise(array()),
            lambda rules: struct(
                array_sort(array_distinct(rules["license"])).alias("licenses"),
                coalesce(array_min(rules)["category"], lit(NO_NOTICE)).alias(
                    "category"
                ),
                sentence_ids.alias("sentence_ids"),
            ),
        )

    return let(sentence_identifiers(text, catalogue), build_result)


def sentence_identifiers(
    text: Column | str, catalogue: Catalogue = COMMON_LICENSES
) -> Column:
    """Return the IDs of the catalogue sentences found in a text, in order of appearance."""
    has_keyword = _keyword_matcher(catalogue.keywords)
    candidates = F.filter(split(text, SENTENCE_END), has_keyword)
    matches = transform(
        transform(candidates, _normalise_sentence),
        lambda sentence: _identify_sentence(sentence, catalogue),
    )
    return when(has_keyword(text), flatten(matches)).otherwise(array())


def _keyword_matcher(keywords: tuple[str, ...]) -> Callable[[Column | str], Column]:
    return lambda text: let(
        lower(text), lambda lowered: reduce(or_, map(lowered.contains, keywords))
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = trim(
        regexp_replace(regexp_replace(lower(sentence), PUNCTUATION, " "), " {2,}", " ")
    )
    return replace(cleaned, lit("licenc"), lit("licens"))


def _identify_sentence(sentence: Column, catalogue: Catalogue) -> Column:
    """Return the matching IDs, ordered by position and then catalogue order.

    A sentence with several clauses can match more than one pattern.
    """
    matches = [
        struct(
            regexp_instr(sentence, lit(pattern)).alias("at"),
            lit(rank),
            lit(sentence_id).alias("name"),
        )
        for rank, (sentence_id, pattern) in enumerate(catalogue.sentences.items())
    ]
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["name"]


def _matching_rules(sentence_ids: Column, rules: tuple[Rule, ...]) -> Column:
    """Return the matching rules. Each rule in turn consumes the IDs it matches, replacing them with its index."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for index, rule in enumerate(rules):
        patterns = (
            f"(?:<{token[:-1]}>)?" if token.endswith("?") else f"<{token}>"
            for token in rule.sequence.split()
        )
        sequence = regexp_replace(sequence, "".join(patterns), f"#{index}")
    rule_structs = array(*(_rule_to_struct(rule) for rule in rules))
    return transform(
        regexp_extract_all(sequence, lit(r"#(\d+)")),
        lambda index: rule_structs[index.cast("int")],
    )


def _rule_to_struct(rule: Rule) -> Column:
    return struct(
        lit(CATEGORIES_BY_STRICTNESS.index(rule.category)).alias("leniency"),
        lit(rule.category).alias("category"),
        lit(rule.license).alias("license"),
    )
