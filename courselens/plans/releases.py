"""Atomically publish a catalog and its sitemap as one release behind a stable URL.

A site folder contains ``release-1``, ``release-2`` and so on, plus a ``current.json`` pointer. Readers can resolve
every file in the current release from that pointer without listing directories. Releases are immutable and the
pointer is updated only once a release is complete, so readers never see a mix of two releases.
"""

from __future__ import annotations

import logging
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from courselens.operators import links
from courselens.operators.catalog import Catalog
from courselens.plans import publish
from courselens.settings import DEFAULT_SITE, Site
from courselens.sources import catalog_json, pointers, sitemap_xml, storage
from courselens.sources.files import write_small_file
from courselens.sources.scratch import new_scratch_path, temporary_scratch

log = logging.getLogger(__name__)

_RELEASE_PATTERN = re.compile(r"release-(\d+)")
_ENTRY_POINTS = {
    "catalog": f"catalog/{catalog_json.MANIFEST_NAME}",
    "keys": f"catalog/{catalog_json.KEYS_NAME}",
    "sitemap": f"sitemap/{sitemap_xml.INDEX_NAME}",
    "seal": "complete",
}


class PreparedCatalog(NamedTuple):
    """A catalog's materialized ``tables``, with ``small`` set if together they fit in a single task."""

    tables: Catalog
    small: bool


@contextmanager
def prepared(catalog: Catalog) -> Iterator[PreparedCatalog]:
    """Materialize the catalog's tables once for reuse across publish attempts, and delete them on exit."""
    spark = catalog.pairs.sparkSession
    with storage.temporary_folder(spark, new_scratch_path(spark, "tables")) as folder:
        yield PreparedCatalog(*publish.store_tables(catalog, folder))


def publish_release(
    catalog: Catalog | PreparedCatalog,
    site_folder: str,
    site: Site = DEFAULT_SITE,
    retention_count: int = 2,
    urls_per_file: int = sitemap_xml.URLS_PER_FILE,
) -> str:
    """Publish the catalog and its sitemap as the current release and return its path. Safe to rerun after a failure.

    The pointer's ``kept`` field lists the latest ``retention_count`` releases. Older releases and output from failed
    attempts are deleted if this run created them. Those from earlier runs are listed as ``expired`` for the site
    owner to clean up.
    """
    if retention_count < 1:
        raise ValueError("at least the current release has to be kept")
    is_prepared = isinstance(catalog, PreparedCatalog)
    spark = (catalog.tables if is_prepared else catalog).pairs.sparkSession
    existing_releases = _list_release_numbers(spark, site_folder)
    release_name = f"release-{max(existing_releases.values(), default=0) + 1}"
    release = storage.create_owned_folder(spark, f"{site_folder}/{release_name}")
    with temporary_scratch(spark), (
        nullcontext(catalog) if is_prepared else prepared(catalog)
    ) as (tables, is_small):
        catalog_json.write_catalog_json(
            tables, _entry_point_folder(release, "catalog"), known_small=is_small
        )
        urls_df = links.sitemap_urls(
            tables.departments, tables.courses, tables.instructors, site
        )
        sitemap_xml.write_sitemap(
            urls_df,
            _entry_point_folder(release, "sitemap"),
            site.base_url,
            urls_per_file,
        )
    write_small_file(spark, release, _ENTRY_POINTS["seal"], "")

    retained = [
        release_name,
        *pointers.read_pointer(spark, site_folder).get("kept", []),
    ][:retention_count]
    stale = [
        name
        for name in sorted(existing_releases, key=existing_releases.get)
        if name not in retained
    ]
    pointers.point_to(spark, release, _ENTRY_POINTS, kept=retained, expired=stale)
    expired = [
        name
        for name in stale
        if not storage.delete_if_owned(spark, f"{site_folder}/{name}")
    ]
    pointers.point_to(spark, release, _ENTRY_POINTS, kept=retained, expired=expired)
    log.info(
        "%s is now current; %d releases of earlier runs have expired",
        release,
        len(expired),
    )
    return release


def roll_back(spark: SparkSession, site_folder: str) -> str:
    """Roll back to the previous release and return its path. The replaced release is marked as expired."""
    pointer = _read_pointer(spark, site_folder)
    current, *retained = pointer["kept"]
    if not retained or retained[0] not in list_complete_releases(spark, site_folder):
        raise FileNotFoundError(f"{site_folder} keeps no release from before {current}")
    release = f"{site_folder}/{retained[0]}"
    pointers.point_to(
        spark,
        release,
        _ENTRY_POINTS,
        kept=retained,
        expired=[*pointer["expired"], current],
    )
    return release


def list_complete_releases(spark: SparkSession, site_folder: str) -> list[str]:
    """Return the names of all complete releases in the folder, including expired ones, oldest first."""
    release_numbers = _list_release_numbers(spark, site_folder)
    completed = [
        name
        for name in release_numbers
        if storage.exists(spark, f"{site_folder}/{name}/{_ENTRY_POINTS['seal']}")
    ]
    return sorted(completed, key=release_numbers.get)


def describe_site(spark: SparkSession, site_folder: str) -> DataFrame:
    """Return the current release's department totals, with the sitemap URL count and the number of complete releases."""
    release = f"{site_folder}/{_read_pointer(spark, site_folder)['release']}"
    departments_df = catalog_json.describe_departments(
        spark, _entry_point_folder(release, "catalog")
    )
    sitemap_parts_df = sitemap_xml.describe_parts(
        spark, _entry_point_folder(release, "sitemap"), DEFAULT_SITE.base_url
    )
    site_totals = {
        "site_urls": lit(sitemap_parts_df.agg(F.sum("url_count")).first()[0]).cast(
            "long"
        ),
        "releases_kept": lit(len(list_complete_releases(spark, site_folder))),
    }
    return departments_df.withColumns(site_totals)


def _read_pointer(spark: SparkSession, site_folder: str) -> dict:
    if not (pointer := pointers.read_pointer(spark, site_folder)):
        raise FileNotFoundError(f"nothing has been published in {site_folder}")
    return pointer


def _list_release_numbers(spark: SparkSession, site_folder: str) -> dict[str, int]:
    matches = map(_RELEASE_PATTERN.fullmatch, storage.list_names(spark, site_folder))
    return {match[0]: int(match[1]) for match in matches if match}


def _entry_point_folder(release: str, entry_point: str) -> str:
    return f"{release}/{posixpath.dirname(_ENTRY_POINTS[entry_point])}"
