"""Column expressions for parsing CSV text.

Fields are comma-delimited. A field that starts with a double quote may contain commas, line breaks and
doubled quotes. Quotes elsewhere are literal, and backslashes are never escape characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    concat,
    element_at,
    get,
    instr,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    try_element_at,
    when,
)

# Values that represent null in the feeds when they match an entire field.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long input.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'


def strip_byte_order_mark(line: Column) -> Column:
    return regexp_replace(line, "\\A\ufeff", "")


def is_empty_line(line: Column) -> Column:
    """Return true for lines containing only spaces and tabs, which do not count as records."""
    return line.rlike(r"\A[ \t]*+\r?\z")


def split_terminated_lines(text: Column, line_sep: str) -> Column:
    """Split text read with `line_sep` (CR or LF) on any remaining line breaks, keeping the terminators."""
    terminated = concat(text, lit(line_sep))
    has_other_sep = (
        text.contains("\n")
        if line_sep == "\r"
        else text.contains("\r") & (instr(text, "\r") < length(text))
    )
    return when(has_other_sep, split(terminated, r"(?<=[\r\n])(?!\z)")).otherwise(
        array(terminated)
    )


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Return whether the line ends inside a quoted field."""
    text = concat(lit('"'), line) if starts_inside else line
    has_unclosed_quote = text.rlike(rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z')
    return when(line.contains('"'), has_unclosed_quote).otherwise(starts_inside)


def split_fields(record: Column) -> Column:
    """Split a record into any number of unquoted, untrimmed fields. A trailing carriage return is ignored."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"', "$1")
        return when(
            field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
        ).otherwise(field)

    terminated = concat(regexp_replace(record, r"\r\z", ""), lit(","))
    fields = transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), unquote)
    is_plain = ~record.contains('"') & ~record.endswith("\r")
    return when(is_plain, split(record, ",")).otherwise(fields)


def populated_width(fields: Column) -> Column:
    """Return the field count, excluding trailing empty fields."""
    last_non_empty = try_element_at(array_remove(fields, ""), lit(-1))
    field_count = size(fields) + 1 - array_position(reverse(fields), last_non_empty)
    return when(element_at(fields, -1) != "", size(fields)).otherwise(
        coalesce(field_count, lit(0))
    )


def replace_null_markers(fields: Column) -> Column:
    return transform(fields, lambda field: when(~field.isin(*NULL_MARKERS), field))


def align_to_header(fields: Column, header: Column) -> Column:
    """Return one value per header column, padding short records with nulls."""
    return transform(header, lambda _, index: get(fields, index))
