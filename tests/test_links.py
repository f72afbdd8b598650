"""Tests for parsing, resolving and auditing URLs."""

from __future__ import annotations

import random
from courselens.queries import links, reports
from courselens.queries.catalog import (
    CATALOG_SPINE_SQL,
    COURSE_OUTLINE_SQL,
    INSTRUCTOR_TIERS_SQL,
)
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, run_sql, read_table_rows


def _expected_site_pages(data_dir):
    return brute_force.SitePages(run_sql(data_dir, CATALOG_SPINE_SQL))


def _distinct_requests(data_dir):
    return set(read_table_rows(data_dir, "link_requests"))


def test_parse_links(spark, data_dir):
    expected = [
        (request[0], *brute_force.parse_link(request[3]))
        for request in _distinct_requests(data_dir)
    ]
    assert_same_rows(links.parse_links(spark, data_dir), expected)


def test_resolve_links(spark, data_dir):
    site = _expected_site_pages(data_dir)
    expected = [
        (request[0], *site.resolve(request[3]))
        for request in _distinct_requests(data_dir)
    ]
    assert_same_rows(links.resolve_links(spark, data_dir), expected)


def test_dead_links(spark, data_dir):
    site = _expected_site_pages(data_dir)
    unresolved = [
        request
        for request in _distinct_requests(data_dir)
        if not site.resolve(request[3])[2]
    ]
    pages_by_normalized_key = brute_force.group_by_key(
        site.pairs, lambda page: (page[0], page[1].upper().replace(" ", ""))
    )
    expected = []
    for (kind, key), group in brute_force.group_by_key(
        unresolved, lambda request: site.resolve(request[3])[:2]
    ).items():
        timestamps = [request[2] for request in group]
        targets = sorted(
            pages_by_normalized_key[kind, key.upper().replace(" ", "")],
            key=lambda page: (-site.pairs[page], page),
        )
        expected.append(
            (
                kind,
                key,
                len(group),
                min(timestamps),
                max(timestamps),
                targets[0][1] if targets else None,
            )
        )
    assert_same_rows(links.dead_links(spark, data_dir), expected)


def test_sitemap_audit(spark, data_dir):
    site = _expected_site_pages(data_dir)
    surveyed_pages = {
        ("prof", row[0]) for row in run_sql(data_dir, INSTRUCTOR_TIERS_SQL)
    }
    expected = []
    for page in surveyed_pages | set(site.pairs):
        loc = brute_force.address(*page)
        kind, _, is_resolved, resolved_id, _ = site.resolve(loc)
        if page[0] == "prof" and page not in surveyed_pages:
            expected.append((*page, loc, "unlisted", None))
        elif (kind, resolved_id) != page:
            expected.append(
                (*page, loc, "wrong_page" if is_resolved else "dead", resolved_id)
            )
    assert_same_rows(links.sitemap_link_audit(spark, data_dir), expected)


def test_page_metadata(spark, data_dir):
    headings = {
        row[0]: f"{row[0]} - {row[2]}" if row[2] else row[0]
        for row in run_sql(data_dir, COURSE_OUTLINE_SQL)
    }
    expected = []
    for kind, page_id in [("home", ""), *_expected_site_pages(data_dir).pairs]:
        title = {
            "home": "Homepage",
            "dept": f"Example U {page_id} Classes",
            "course": f"Example U {headings.get(page_id)}",
            "prof": f"{page_id} - Example U Ratings",
        }[kind]
        expected.append(
            (
                kind,
                page_id,
                brute_force.address(kind, page_id),
                f"{title} | Course Ratings",
            )
        )
    pages = collect_rows(reports.page_metadata(spark, data_dir))
    assert_same_rows([page[:4] for page in pages], expected)
    assert all(
        "Example U" in description and page_id in description
        for _, page_id, _, _, description in pages
    )
