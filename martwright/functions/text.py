"""Column functions for text normalization, fuzzy matching and JSON handling."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    flatten,
    floor,
    from_json,
    greatest,
    least,
    levenshtein,
    lit,
    lower,
    map_from_arrays,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    to_json,
    transform,
    translate,
    try_element_at,
    xxhash64,
)

from martwright.functions import ColumnOrName, as_column

# Matches strings containing only Unicode whitespace and the four ASCII separator control characters.
BLANK = r"(?U)\A[\s\x1c-\x1f]*+\z"


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only strings. The result is never null."""
    return coalesce(as_column(text).rlike(BLANK), lit(True))


def strip_padding(text: ColumnOrName) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def fold_letters(text: ColumnOrName) -> Column:
    """Lowercase, strip Latin accents and keep only letters and digits. Return null if nothing remains."""
    accented = "".join(map(chr, range(0xE0, 0x250)))
    unaccented = "".join(unicodedata.normalize("NFD", char)[0] for char in accented)
    normalized = regexp_replace(
        translate(lower(text), accented, unaccented), r"[^\p{L}\p{N}]", ""
    )
    return nullif(normalized, lit(""))


def one_deletion_variants(text: Column) -> Column:
    """Return an array of the string and its distinct single-character deletions."""
    positions = sequence(lit(1), F.length(text) + 1)
    return array_distinct(
        transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))
    )


def segment_keys(text: Column, min_similarity: float) -> Column:
    """Return hashed blocking keys for a similarity join (Li et al., "Pass-Join", 2011).

    Any two strings with an `edit_similarity` of at least `min_similarity` share a key. If the longer string
    is split into one more segment than the edits allowed, at least one segment is unchanged, and shifted by
    no more than the number of segments on either side of it. Keys are generated for every candidate length.
    """
    text_len = F.length(text)

    def build_length_keys(length: Column) -> Column:
        max_edits = floor(length * (1 - min_similarity) + 1e-9).cast("int")

        def hash_segment(segment: Column) -> Column:
            start, end = (
                floor(length * i / (max_edits + 1)).cast("int")
                for i in (segment, segment + 1)
            )
            slack = max_edits - segment
            shifts = sequence(
                greatest(-segment, text_len - length - slack),
                least(segment, text_len - length + slack),
            )
            return transform(
                shifts,
                lambda shift: xxhash64(
                    length, segment, text.substr(start + shift + 1, end - start)
                ),
            )

        return flatten(transform(sequence(lit(0), max_edits), hash_segment))

    max_len = floor(text_len / min_similarity + 1e-9).cast("int")
    return array_distinct(
        flatten(transform(sequence(text_len, max_len), build_length_keys))
    )


def edit_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return 1 - (Levenshtein distance / longer length): 1 for equal strings, null if either is null."""
    return 1 - levenshtein(left, right) / greatest(
        F.length(left), F.length(right), lit(1)
    )


def record_to_json(names: ColumnOrName, values: ColumnOrName) -> Column:
    """Serialize parallel arrays of names and values as a JSON object, including null values."""
    return to_json(map_from_arrays(names, values))


def json_fields(json_col: ColumnOrName) -> Column:
    """Parse the top-level fields of a JSON object into a string map, or null if the JSON is malformed."""
    return from_json(json_col, "map<string,string>", {"allowSingleQuotes": "false"})


def json_field(json_col: ColumnOrName, name: Column) -> Column:
    """Extract a top-level JSON field as a string, or null if it is missing or the JSON is malformed."""
    return try_element_at(json_fields(json_col), name)
