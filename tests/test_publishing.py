"""Tests for publishing the catalog, sitemap and pages, and for refreshing the site."""

from __future__ import annotations

import json
import re
from collections import Counter
from pathlib import Path

import pytest
from courselens.operators.catalog import build_catalog, flatten_catalog
from courselens.queries.catalog import (
    CATALOG_ENTRIES_SQL,
    CATALOG_SPINE_SQL,
    PAIR_TIERS_SQL,
)
from courselens.queries.reports import COURSE_REPORT_SQL, prerender_report_pages
from courselens.settings import RatingRules
from courselens.sources import master
from courselens.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import assert_same_rows, run_sql, write_tables


def _source_paths(data_dir):
    return table_path(data_dir, "grade_rows"), table_path(data_dir, "survey_rows")


@pytest.mark.parametrize(
    "mistake", [{"tier_percentiles": (0.3, 0.6)}, {"grade_points": (4, 3, 2, 1)}]
)
def test_rejects_invalid_rating_rules(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        RatingRules(**mistake)


def test_prerenders_page_per_url_with_expected_row_count(spark, sample_dir):
    site = brute_force.SitePages(run_sql(sample_dir, CATALOG_SPINE_SQL))
    row_counts = {**site.pairs, **Counter(("dept", dept) for dept, _ in site.courses)}
    expected = [
        (*page, brute_force.address(*page), count) for page, count in row_counts.items()
    ]
    assert_same_rows(
        prerender_report_pages(spark, sample_dir).select(
            "kind", "id", "loc", "row_count"
        ),
        expected,
    )
