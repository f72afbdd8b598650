"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courselens import queries, session
from courselens.operators import reports, rosters
from courselens.plans import (
    downloads,
    exports,
    gather,
    lookups,
    publish,
    refresh,
    releases,
    revisions,
    static_site,
)
from courselens.settings import DEFAULT_SITE, Site
from courselens.sources import master
from courselens.sources.csv_documents import GRADE_LAYOUT, SURVEY_LAYOUT
from courselens.sources.tables import read_table
from courselens.streaming import landing

_MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "--grades": {
        "required": True,
        "help": "a Parquet table, a master table, or CSV exports",
    },
    "--surveys": {"required": True, "help": "a Parquet table or CSV exports"},
    "--csv": {"required": True, "help": "a CSV file of grades, or a folder of them"},
    "--catalog": {
        "required": True,
        "help": "the folder of the published catalog, or its JSON",
    },
    "--pages": {
        "required": True,
        "help": "saved HTML files, or a Parquet table of them",
    },
    "--roster": {
        "required": True,
        "help": "a text file of names, or the output of the roster command",
    },
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--master": {"required": True, "help": "the folder of the master table"},
    "--landing": {"required": True, "help": "the download folder"},
    "--quiet-seconds": {
        "type": int,
        "default": 0,
        "help": "wait until a download has not changed for so long",
    },
    "--job": {
        "required": True,
        "help": "the folder for the stream's checkpoint and its account of the files",
    },
    "--verify-in": {
        "help": "count each file's rows in this master table before calling it safe to delete"
    },
    "--output": {"required": True, "help": "the folder to publish in"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
    "--only": {"help": "one department, course or instructor instead of all"},
    "--start": {"type": int, "help": "the first roster item"},
    "--stop": {"type": int, "help": "the last roster item"},
    "--every": {"help": "keep running at this interval, such as '30 seconds'"},
    "--keep": {"type": int, "default": 2, "help": "how many releases to keep"},
    "--year": {"help": "show only what held in this academic year"},
    "--names": {
        "required": True,
        "help": "a Parquet table of each instructor and its canonical name",
    },
    "--export-url": {"default": rosters.DEFAULT_EXPORT_URL},
    "--base-url": {"default": DEFAULT_SITE.base_url},
    "--school": {"default": DEFAULT_SITE.school},
    "--site-name": {"default": DEFAULT_SITE.name},
    "kind": {"choices": list(reports.REPORT_KEYS)},
    "terms": {"nargs": "+"},
    "name": {"help": "a function of courselens.queries"},
}
_SITE_OPTIONS = ("--base-url", "--school", "--site-name")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("courselens").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or (
        session.create_local_session(options.local)
        if options.local
        else session.create_cluster_session()
    )
    result = options.run(spark, options)
    if result is not None and options.save:
        result.write.parquet(options.save)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courselens", description="Course ratings on Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, tuned for this many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, handler, *option_names in (
        ("catalog", _catalog, "--grades", "--surveys", "--output"),
        ("index", _index, "--catalog"),
        (
            "merge",
            _merge,
            "--grades",
            "--surveys",
            "--names",
            "--output",
            *_SITE_OPTIONS,
        ),
        ("history", _history, "--grades", "--output", "--year", "--save"),
        ("release", _release, "--catalog", "--output", "--keep", *_SITE_OPTIONS),
        ("rollback", _rollback, "--output"),
        ("sitemap", _sitemap, "--catalog", "--output", *_SITE_OPTIONS),
        ("pages", _pages, "--catalog", "--output", *_SITE_OPTIONS),
        ("republish", _republish, "--catalog", "--output", *_SITE_OPTIONS, "--save"),
        ("report", _report, "kind", "--catalog", "--only", "--save"),
        ("search", _search, "terms", "--catalog", "--save"),
        ("roster", _roster, "--pages", "--output"),
        ("harvest", _harvest, "--pages", "--save"),
        ("inventory", _inventory, "--pages", "--output"),
        (
            "manifest",
            _manifest,
            "--roster",
            "--start",
            "--stop",
            "--export-url",
            "--save",
        ),
        ("ingest", _ingest, "--data", "--master", "--start", "--stop"),
        (
            "watch",
            _watch,
            "--landing",
            "--master",
            "--job",
            "--every",
            "--quiet-seconds",
        ),
        ("reconcile", _reconcile, "--landing", "--job", "--verify-in", "--save"),
        ("import", _import, "--csv", "--master"),
        ("export", _export, "--master", "--output"),
        (
            "refresh",
            _refresh,
            "--data",
            "--landing",
            "--output",
            *_SITE_OPTIONS,
            "--save",
        ),
        ("query", _query, "name", "--data", "--save"),
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and publish the catalog."""
    publish.publish_catalog(spark, options.grades, options.surveys, options.output)


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add lookup tables to a published catalog for use by searches and single-entity reports."""
    lookups.index_catalog(spark, options.catalog)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the catalog with instructor name variants merged, plus redirects for the replaced names."""
    grade_rows = publish.source_or_empty(
        spark, options.grades, "grade_rows", GRADE_LAYOUT
    )
    survey_rows = publish.source_or_empty(
        spark, options.surveys, "survey_rows", SURVEY_LAYOUT
    )
    name_mapping = spark.read.parquet(options.names)
    revisions.publish_merged_catalog(
        grade_rows,
        survey_rows,
        name_mapping,
        options.output,
        site=_site_from_options(options),
    )


def _history(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill and list the catalog's GPAs and tiers as of each academic year."""
    revisions.backfill_history(
        publish.read_source(spark, options.grades, "grade_rows", GRADE_LAYOUT),
        options.output,
    )
    return revisions.read_history(spark, options.output, options.year)


def _release(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a catalog and its sitemap as one release at the site's stable URL."""
    releases.publish_release(
        publish.read_catalog(spark, options.catalog),
        options.output,
        _site_from_options(options),
        options.keep,
    )


def _rollback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Roll the site's stable URL back to the previous release."""
    releases.roll_back(spark, options.output)


def _sitemap(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the sitemap of a catalog."""
    publish.publish_sitemap(
        publish.read_catalog(spark, options.catalog),
        options.output,
        _site_from_options(options),
    )


def _pages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the reports of a catalog as static HTML."""
    static_site.publish_pages(
        publish.read_catalog(spark, options.catalog),
        options.output,
        _site_from_options(options),
    )


def _republish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the static pages from a new catalog and list the changed reports."""
    catalog = publish.read_catalog(spark, options.catalog)
    return static_site.update_pages(
        catalog, options.output, _site_from_options(options)
    ).changed


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report on departments, courses or instructors."""
    report_df = lookups.read_published_report(
        spark, options.catalog, options.kind, options.only
    )
    return report_df.orderBy(reports.REPORT_KEYS[options.kind], "place")


def _search(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Search a catalog using the same logic as the site's search box."""
    terms_df = spark.createDataFrame([(term,) for term in options.terms], "term string")
    return lookups.search_published_catalog(options.catalog, terms_df).orderBy(
        "query", "place"
    )


def _roster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract the roster file from saved filter lists."""
    gather.extract_roster(spark, options.pages, options.output)


def _harvest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract names from the expanded lists on dashboard pages."""
    return gather.harvest_roster(spark, options.pages)


def _inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the notable elements of dashboard pages."""
    gather.list_elements(spark, options.pages, options.output)


def _manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the export requests for a range of roster entries."""
    roster = gather.read_roster(spark, options.roster)
    return rosters.request_manifest(
        roster, options.start, options.stop, options.export_url
    ).filter("in_batch")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the grades from fetched responses to the master table."""
    responses_df = read_table(spark, options.data, "fetch_responses")
    gather.ingest_responses(responses_df, options.master, options.start, options.stop)


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream completed downloads from the landing folder into the master table."""
    landing_stream = landing.stream_landing_folder(
        spark, options.landing, options.quiet_seconds
    )
    landing.start_landing_ingest(
        landing_stream, options.master, options.job, options.every
    ).awaitTermination()


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile the landing folder with its ingestion log and write the list of files that are safe to delete."""
    return downloads.summarise_cleanup(
        downloads.plan_cleanup(spark, options.landing, options.job, options.verify_in)
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize the master table from CSV grade files."""
    exports.import_master(spark, options.csv, options.master)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the master table as CSV."""
    master.write_grade_csv(master.read_master(spark, options.master), options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest, rebuild and republish the site, and list the catalog entries that are new or changed."""
    tables = (
        read_table(spark, options.data, name)
        for name in ("grade_rows", "survey_rows", "fetch_responses")
    )
    return refresh.refresh_site(
        *tables, options.landing, options.output, site=_site_from_options(options)
    ).filter("change != 'same'")


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a predefined query over the input tables."""
    available_queries = _discover_queries()
    if options.name not in available_queries:
        raise SystemExit(
            f"there is no query {options.name}; choose from {', '.join(sorted(available_queries))}"
        )
    return available_queries[options.name](spark, options.data)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    modules = [
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, "courselens.queries.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def _site_from_options(options: argparse.Namespace) -> Site:
    return Site(options.base_url, options.school, options.site_name)
