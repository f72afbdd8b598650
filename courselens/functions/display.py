"""Display formatting for the site's metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    nullif,
    replace,
    when,
)

NOT_AVAILABLE = "N/A"

# Maps each badge to its accepted tier values.
_BADGES = {"A": ("A", "Excellent"), "B": ("B", "Good"), "C": ("C", "Needs Improvement")}
_NO_BADGE = "NA"

# Decimal places and unit suffix for each published metric.
_METRIC_FORMATS = {
    "gpa": (2, ""),
    "score": (1, "%"),
    "total_graded": (0, ""),
    "a_pct": (1, "%"),
    "b_pct": (1, "%"),
}


def format_metric(value: Column | str, decimals: int, unit: str = "") -> Column:
    """Format a metric, rounding its exact binary value half to even: 3.125 becomes 3.12 and 2.675 becomes 2.67.

    ``format_number`` is the only Spark function that rounds this way.
    """
    formatted = replace(format_number(value, decimals), lit(","))
    return coalesce(concat(formatted, lit(unit)), lit(NOT_AVAILABLE))


def format_metrics(df: DataFrame) -> DataFrame:
    """Format the metric columns of a catalog table as strings, skipping those that are already strings."""
    numeric_cols = [
        name
        for name, dtype in df.dtypes
        if name in _METRIC_FORMATS and dtype != "string"
    ]
    return df.withColumns(
        {name: format_metric(name, *_METRIC_FORMATS[name]) for name in numeric_cols}
    )


def parse_formatted_metric(metric: Column | str) -> Column:
    """Parse a formatted metric as a double, returning null for 'N/A'."""
    return nullif(replace(metric, lit("%")), lit(NOT_AVAILABLE)).try_cast("double")


def tier_badge(tier: Column) -> Column:
    """Map a tier to its badge style: 'A', 'B', 'C' or 'NA'."""
    badge_cases = [
        when(tier.isin(*tier_values), badge) for badge, tier_values in _BADGES.items()
    ]
    return coalesce(*badge_cases, lit(_NO_BADGE))


def tier_label(tier: Column) -> Column:
    """Return the label for a tier's badge."""
    return when(tier_badge(tier) == _NO_BADGE, "Rank N/A").otherwise(
        concat(lit("Rank: "), tier)
    )


def course_heading(course: Column | str, title: Column | str) -> Column:
    """Return 'CODE - Title', or just the code if the course has no title."""
    return concat_ws(" - ", course, nullif(title, lit("")))
