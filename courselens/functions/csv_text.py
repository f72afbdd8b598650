"""Column expressions for splitting CSV text into records and fields.

Spark's CSV source requires the same dialect and header for all files, and ``from_csv`` parses only a single record.
These helpers allow the separator and header to vary by row. A double quote escapes separators and line breaks only
at the start of a field; within a quoted field, two quotes represent a literal quote. Records end at an unquoted LF,
CRLF or CR, and empty records are skipped. The patterns use possessive quantifiers, so matching runs in linear time
and cannot overflow the stack.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    call_function,
    coalesce,
    concat,
    from_csv,
    lit,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    split,
    when,
)

# Cell values that are treated as null.
MISSING_VALUE_TOKENS = (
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

# Pattern placeholders: <sep> is the separator and <most> is the maximum number of separators per record.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+[^<sep>\r\n]*+'
_CLOSED_FIELD = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^<sep>\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD}(?:<sep>{_FIELD})*+"
_RECORD_BY_WIDTH_PATTERN = rf"(?=[^\r\n])({_FIELD}(?:<sep>{_FIELD}){{0,<most>}}+)(?![^\r\n])|({RECORD_PATTERN})"
_WELL_FORMED_RECORD = rf"{_CLOSED_FIELD}(?:<sep>{_CLOSED_FIELD}){{0,<most>}}+"
_ALL_RECORDS_WELL_FORMED = (
    rf"\A{_WELL_FORMED_RECORD}(?:[\r\n]{_WELL_FORMED_RECORD})*+\z"
)
_ALL_QUOTES_CLOSED = rf'\A(?:[^"]++|(?<=[^<sep>\r\n])"|"{QUOTED_CONTENT_PATTERN}")*+\z'
_HEADER_HAS_SEPARATOR = rf"\A[\r\n]*+{_FIELD}<sep>"
# A quoted field is a sequence of adjacent quoted segments; each segment after the first keeps its opening quote.
_QUOTED_SEGMENT = r'(?:\A"|\G("))([^"]*+)"'
# Characters that ``from_csv`` treats as special markers and may drop.
_END_OF_LINE, _END_OF_INPUT, _BYTE_ORDER_MARK = map(chr, (0xFFFF, 0, 0xFEFF))


class Dialect(NamedTuple):
    """The separator and field count, which Spark's built-in CSV parser requires up front."""

    separator: str
    width: int


def detect_separator(text: Column) -> Column:
    """Detect the separator from the header, trying comma and then tab. Return null if neither is found."""
    return coalesce(
        *[
            when(text.rlike(_HEADER_HAS_SEPARATOR.replace("<sep>", sep)), sep)
            for sep in ",\t"
        ]
    )


def first_record(text: Column, separator: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return call_function(
        "regexp_extract", text, _build_pattern(RECORD_PATTERN, separator), lit(0)
    )


def records_within_width(text: Column, separator: Column, width: Column) -> Column:
    """Return the records with at most ``width`` fields."""
    return array_remove(
        regexp_extract_all(
            text, _build_pattern(_RECORD_BY_WIDTH_PATTERN, separator, width), 1
        ),
        "",
    )


def records_exceeding_width(text: Column, separator: Column, width: Column) -> Column:
    """Return the records with more than ``width`` fields."""
    return array_remove(
        regexp_extract_all(
            text, _build_pattern(_RECORD_BY_WIDTH_PATTERN, separator, width), 2
        ),
        "",
    )


def is_well_formed(text: Column, separator: Column, width: Column) -> Column:
    """Check that all quotes are closed and no record has more than ``width`` fields."""
    # Unlike rlike, regexp_instr caches the compiled regex while consecutive rows use the same pattern.
    return (
        regexp_instr(text, _build_pattern(_ALL_RECORDS_WELL_FORMED, separator, width))
        > 0
    )


def ends_inside_quotes(text: Column, separator: Column) -> Column:
    """Check whether the text ends with an unterminated quoted field."""
    return text.contains('"') & (
        regexp_instr(text, _build_pattern(_ALL_QUOTES_CLOSED, separator)) == 0
    )


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(separator, record), _build_pattern(f"<sep>({_FIELD})", separator), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(
        split(record, separator)
    )


def parse_well_formed_record(record: Column, dialect: Dialect) -> Column:
    """Parse a record into a struct of unquoted fields. Quotes may only enclose whole fields.

    Uses Spark's built-in CSV parser, which is faster than regex matching. Empty unquoted fields become null.
    The whole struct is null for records that the parser cannot handle.
    """
    options = {
        "sep": dialect.separator,
        "escape": '"',
        "nullValue": _END_OF_LINE,
        "maxColumns": str(dialect.width + 1),
    }
    schema = ", ".join(f"field_{index} string" for index in range(dialect.width))
    is_unsafe = (
        record.contains(_END_OF_LINE)
        | record.contains(_END_OF_INPUT)
        | record.startswith(_BYTE_ORDER_MARK)
    )
    return when(~is_unsafe, from_csv(record, schema, options))


def unquote(field: Column) -> Column:
    """Remove CSV quoting from a field, leaving any text after the closing quote unchanged."""
    return when(
        field.startswith('"'), regexp_replace(field, _QUOTED_SEGMENT, "$1$2")
    ).otherwise(field)


def null_if_empty(field: Column) -> Column:
    """Convert empty fields to null."""
    return when(field != "", field)


def null_if_missing(cell: Column) -> Column:
    """Convert empty cells and common missing-value tokens to null."""
    return when(~cell.isin(*MISSING_VALUE_TOKENS), cell)


def _build_pattern(
    template: str, separator: Column, width: Column | None = None
) -> Column:
    pattern = replace(lit(template), lit("<sep>"), separator)
    return (
        pattern
        if width is None
        else replace(pattern, lit("<most>"), (width - 1).cast("string"))
    )
