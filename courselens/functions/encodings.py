"""Character encoding detection and decoding for exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import decode, is_valid_utf8, lit, substr, when

# Matches a little-endian or big-endian byte-order mark (BOM) followed by valid UTF-16: non-surrogate code units or
# high/low surrogate pairs. Applied to bytes decoded as Latin-1.
_UTF16_BYTES = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)
_BYTE_ORDER_MARK = chr(0xFEFF)


def detect_encoding(payload: Column) -> Column:
    """Return 'utf-8' for valid UTF-8, 'utf-16' for valid UTF-16 with a BOM, and 'latin1' otherwise."""
    return (
        when(is_valid_utf8(payload.cast("string")), "utf-8")
        .when(decode(payload, "ISO-8859-1").rlike(_UTF16_BYTES), "utf-16")
        .otherwise("latin1")
    )


def has_byte_order_mark(payload: Column, encoding: Column) -> Column:
    """Check whether the payload starts with the BOM for its encoding."""
    return (encoding == "utf-16") | (
        (encoding == "utf-8") & payload.cast("string").startswith(_BYTE_ORDER_MARK)
    )


def decode_text(payload: Column, encoding: Column) -> Column:
    """Decode the payload using the encoding from :func:`detect_encoding`, removing any leading BOM."""
    return (
        when(encoding == "utf-8", strip_byte_order_mark(payload.cast("string")))
        .when(encoding == "utf-16", decode(payload, "UTF-16"))
        .otherwise(decode(payload, "ISO-8859-1"))
    )


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading BOM, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
