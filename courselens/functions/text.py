"""Whitespace handling and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, replace

# Characters with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Escape the ampersand first to avoid double-escaping the other entities.
_MARKUP_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def replace_all(text: Column | str, replacements: dict[str, str]) -> Column:
    """Apply literal string replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def remove_spaces(text: Column | str) -> Column:
    """Remove all ASCII spaces."""
    return replace(text, lit(" "))


def escape_markup(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    return replace_all(text, _MARKUP_ESCAPES)
