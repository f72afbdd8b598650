"""Precomputed lookup tables that serve a search or a report page without a full catalog scan."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from courselens.operators import reports
from courselens.operators.catalog import Catalog
from courselens.operators.joins import lookup_join
from courselens.operators.postings import StoredIndex, build_postings, search_postings
from courselens.operators.search import search_index, search_top_k
from courselens.plans import publish
from courselens.sources import catalog_json, commits
from courselens.sources.clustered import filter_by_keys, write_clustered
from courselens.sources.files import repartition_for_parsing
from courselens.sources.scratch import materialize, temporary_scratch


class LookupPaths(NamedTuple):
    """Paths to a release's search index and reports."""

    search: str
    reports: str


def index_catalog(spark: SparkSession, catalog_folder: str) -> None:
    """Write the search index and all reports inside the current release, so they never outlive its tables."""
    release = commits.get_current_release(spark, catalog_folder)
    catalog = publish.read_tables(spark, release)
    with temporary_scratch(spark), commits.commit(
        spark, f"{release}/lookups", replace=True
    ) as folder:
        store_search_index(
            search_index(catalog.courses, catalog.pairs),
            _build_lookup_paths(folder).search,
        )
        for kind in reports.REPORT_KEYS:
            store_reports(catalog, kind, _build_lookup_paths(folder).reports)


def find_lookup_paths(spark: SparkSession, catalog_folder: str) -> LookupPaths | None:
    """Return the current release's lookup paths, or None if :func:`index_catalog` has not been run on it."""
    releases = commits.list_live_commits(spark, catalog_folder)
    lookup_commits = (
        commits.list_live_commits(spark, f"{releases[-1]}/lookups") if releases else []
    )
    return _build_lookup_paths(lookup_commits[-1]) if lookup_commits else None


def search_published_catalog(catalog_path: str, terms_df: DataFrame) -> DataFrame:
    """Return the top matches for each term in a published catalog, using its stored index if available."""
    spark = terms_df.sparkSession
    if lookup_paths := find_lookup_paths(spark, catalog_path):
        return search_postings(read_search_index(spark, lookup_paths.search), terms_df)
    catalog = publish.read_catalog(spark, catalog_path)
    return search_top_k(search_index(catalog.courses, catalog.pairs), terms_df)


def read_published_report(
    spark: SparkSession, catalog_path: str, kind: str, page_key: str | None = None
) -> DataFrame:
    """Read a report from the precomputed tables, falling back to the page's JSON shards, then to the full catalog."""
    if lookup_paths := find_lookup_paths(spark, catalog_path):
        return read_report(spark, lookup_paths.reports, kind, page_key)
    if (
        page_key is not None
        and kind != "instructor"
        and (json_folder := publish.find_json_folder(spark, catalog_path))
    ):
        catalog = catalog_json.read_catalog_around(
            spark, json_folder, reports.REPORT_KEYS[kind], page_key
        )
    else:
        catalog = publish.read_catalog(spark, catalog_path)
    return reports.report(catalog, kind, page_key)


def store_search_index(entries_df: DataFrame, folder: str) -> None:
    """Write the numbered search entries, their postings and the n-gram frequencies."""
    stored_df = write_clustered(entries_df, f"{folder}/entries", "entry_no")
    postings_df = write_clustered(
        build_postings(repartition_for_parsing(stored_df)),
        f"{folder}/postings",
        "gram",
        "entry_no",
    )
    write_clustered(
        postings_df.groupBy("gram").agg(count("*").alias("frequency")),
        f"{folder}/grams",
        "gram",
    )


def read_search_index(spark: SparkSession, folder: str) -> StoredIndex:
    """Read the index written by :func:`store_search_index`."""
    return StoredIndex(
        *[spark.read.parquet(f"{folder}/{name}") for name in StoredIndex._fields]
    )


def store_reports(catalog: Catalog, kind: str, folder: str) -> None:
    """Write the report rows for all 'department', 'course' or 'instructor' pages, clustered by page key."""
    write_clustered(
        reports.report(catalog, kind),
        f"{folder}/{kind}",
        reports.REPORT_KEYS[kind],
        "place",
    )


def read_report(
    spark: SparkSession, folder: str, kind: str, page_key: str | None = None
) -> DataFrame:
    """Read the precomputed rows for one page, or for all pages, with a single scan and no joins."""
    report_df = spark.read.parquet(f"{folder}/{kind}")
    return (
        report_df
        if page_key is None
        else report_df.filter(col(reports.REPORT_KEYS[kind]) == page_key)
    )


def read_requested_reports(parsed_links_df: DataFrame, folder: str) -> DataFrame:
    """Read the precomputed rows for the linked instructor pages, with each page's link count as ``requests``."""
    links_by_instructor = parsed_links_df.filter("kind = 'prof'").groupBy(
        col("link_key").alias("instructor")
    )
    requests_df = materialize(links_by_instructor.agg(count("*").alias("requests")))
    report_df = filter_by_keys(
        read_report(requests_df.sparkSession, folder, "instructor"),
        requests_df,
        "instructor",
    )
    return lookup_join(report_df, requests_df, ["instructor"])


def _build_lookup_paths(folder: str) -> LookupPaths:
    return LookupPaths(*[f"{folder}/{name}" for name in LookupPaths._fields])
