"""Parsing and normalization of course codes and instructor names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    instr,
    isnotnull,
    lit,
    pandas_udf,
    regexp_replace,
    regexp_substr,
    rlike,
    substring_index,
    trim,
    when,
)

from courselens.functions.text import strip

# The department code is the three or four uppercase letters at the start of a course code.
DEPARTMENT_PATTERN = r"^([A-Z]{3,4})"
_GENERATION_SUFFIX = r" (?:jr|ii|iii)\z"


def extract_department(course: Column | str) -> Column:
    """Extract the department from a course code, or return null if it has none."""
    return regexp_substr(course, lit(DEPARTMENT_PATTERN))


def has_department(course: Column | str) -> Column:
    """Check whether a course code has a department; cheaper than extraction for filters pushed down to raw rows."""
    return isnotnull(course) & rlike(course, lit(DEPARTMENT_PATTERN))


def to_first_last_name(name: Column | str) -> Column:
    """Convert 'Last, First' to 'First Last', dropping anything after a second comma. Other names are only trimmed."""
    last_name = substring_index(name, ",", 1)
    first_name = substring_index(substring_index(name, ",", 2), ",", -1)
    return when(
        instr(name, ",") > 0, concat_ws(" ", strip(first_name), strip(last_name))
    ).otherwise(strip(name))


def normalize_name(name: Column | str, keep_accents: bool = False) -> Column:
    """Lowercase a name and remove extra whitespace, a trailing 'Jr', 'II' or 'III', and (by default) accents."""

    def normalize_unicode(text: str) -> str:
        if keep_accents:
            return unicodedata.normalize("NFC", text)
        return "".join(
            char
            for char in unicodedata.normalize("NFD", text)
            if unicodedata.category(char) != "Mn"
        )

    # Spark has no built-in Unicode normalization.
    @pandas_udf("string")
    def normalize_udf(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: (text if text.isascii() else normalize_unicode(text)).lower(),
            na_action="ignore",
        )

    normalized_name = trim(
        regexp_replace(normalize_udf(name), r"\p{IsWhite_Space}+", " ")
    )
    return regexp_replace(normalized_name, _GENERATION_SUFFIX, "")
