"""URL building and parsing for the site and the grade data source."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    url_decode,
    url_encode,
    when,
)

from courselens.functions.text import replace_all, remove_spaces


def form_encode(text: Column | str) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``_.-~``; spaces become '+'."""
    return replace_all(url_encode(text), {"%7E": "~", "*": "%2A"})


def percent_encode(text: Column | str) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``_.-~/``; spaces become '%20'."""
    return replace_all(form_encode(text), {"+": "%20", "%2F": "/"})


def form_decode(text: Column | str) -> Column:
    """Decode form-encoded text as browsers do: malformed escapes are preserved and invalid bytes become U+FFFD."""
    sanitized = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # Java emits one U+FFFD per encoded surrogate, but browsers emit one per byte. Invalidate the lead byte to match.
    return url_decode(regexp_replace(sanitized, r"(?i)%ED(?=%[AB])", "%FF"))


def query_string(url: Column | str) -> Column:
    """Extract the query string between the first '?' and the fragment, or an empty string if there is none."""
    return regexp_extract(url, r"\A[^#?]*+\?([^#]*+)", 1)


def query_parameter(query: Column | str, name: str) -> Column:
    """Return a query parameter's first value without decoding it: empty if it has no value, null if it is absent.

    ``parse_url`` is unsuitable because it rejects malformed URLs that browsers accept.
    """
    name_pattern = "".join(
        rf"(?:\x{ord(char):02x}|%(?i:{ord(char):02x}))" for char in name
    )
    key_value_pair = regexp_substr(
        query, lit(rf"(?<![^&]){name_pattern}(?:=[^&]*+|(?![^&]))")
    )
    return regexp_replace(key_value_pair, r"\A[^=]*+=?", "")


def page_url(page_type: Column, page_id: Column, base_url: str) -> Column:
    """Build the URL of a 'home', 'dept', 'course' or 'prof' page."""
    param_value = (
        when(page_type == "dept", page_id)
        .when(page_type == "course", remove_spaces(page_id))
        .when(page_type == "prof", form_encode(page_id))
    )
    return concat_ws("?", lit(base_url), concat(page_type, lit("="), param_value))
