"""Queries for link resolution and sitemap generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import links, surveys
from courselens.plans import publish
from courselens.queries import inputs
from courselens.queries.catalog import COURSE_OUTLINE_SQL, INSTRUCTOR_TIERS_SQL
from courselens.settings import DEFAULT_SITE
from courselens.sources import commits, sitemap_xml
from courselens.sources.scratch import materialize, new_scratch_path
from courselens.sources.tables import read_table, table_path


def parse_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request URL into a page type and lookup key."""
    return links.parse_links(_load_distinct_requests(spark, data_dir)).drop("url")


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its matching page, if any."""
    pages = links.site_pages(inputs.load_spine(spark, data_dir))
    return links.resolve_links(_load_distinct_requests(spark, data_dir), pages).drop(
        "url"
    )


def dead_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested links that do not resolve, along with their suggested redirect targets."""
    pages = materialize(links.site_pages(inputs.load_spine(spark, data_dir)))
    return links.dead_links(read_table(spark, data_dir, "link_requests"), pages)


def sitemap_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sitemap entries that are broken or resolve to the wrong page, and pages missing from the sitemap."""
    pages = materialize(links.site_pages(inputs.load_spine(spark, data_dir)))
    raw_names = inputs.survey_rows(spark, data_dir).select("instructor_raw").distinct()
    return links.audit_sitemap(pages, surveys.with_instructor_name(raw_names))


def build_sitemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog, generate sitemap XML from its JSON and return the sitemap URLs."""
    return sitemap_xml.read_sitemap(
        spark, _publish_sitemap_release(spark, data_dir, sitemap_xml.URLS_PER_FILE)
    )


SITEMAP_URLS_SQL = f"""
WITH courses AS ({COURSE_OUTLINE_SQL}), urls (step, pair_no, name, query) AS (
    SELECT 0, 0, '', ''
    UNION ALL SELECT 1, min(first_pair_no), '', '?dept=' || dept FROM courses GROUP BY dept
    UNION ALL SELECT 2, first_pair_no, '', '?course=' || replace(course, ' ', '') FROM courses
    UNION ALL SELECT 3, NULL, instructor, '?prof=' || replace(url_encode(instructor), '%20', '+')
              FROM ({INSTRUCTOR_TIERS_SQL})
)
SELECT row_number() OVER (ORDER BY pair_no NULLS LAST, step, name) AS url_no,
       'https://ratings.example/' || query AS loc, 'weekly' AS changefreq
FROM urls
"""


def publish_sitemap_index(
    spark: SparkSession, data_dir: str, urls_per_part: int = sitemap_xml.URLS_PER_FILE
) -> DataFrame:
    """Publish the sitemap and return a summary of each part file reachable from ``sitemap.xml``."""
    return sitemap_xml.describe_parts(
        spark,
        _publish_sitemap_release(spark, data_dir, urls_per_part),
        DEFAULT_SITE.base_url,
    )


_KIND_COUNTS_SQL = [
    f"count(*) FILTER (loc LIKE 'https://ratings.example/?{kind}=%') AS {kind}_urls"
    for kind in sitemap_xml.PAGE_KINDS
]
SITEMAP_PARTS_SQL = f"""
SELECT part_no, 'https://ratings.example/sitemap-' || part_no || '.xml' AS part_loc, count(*) AS url_count,
       {", ".join(_KIND_COUNTS_SQL)}, arg_min(loc, url_no) AS first_loc, arg_max(loc, url_no) AS last_loc
FROM (SELECT *, (url_no - 1) // 50000 + 1 AS part_no FROM ({SITEMAP_URLS_SQL})) GROUP BY part_no
"""


def _publish_sitemap_release(
    spark: SparkSession, data_dir: str, urls_per_part: int
) -> str:
    source_paths = table_path(data_dir, "grade_rows"), table_path(
        data_dir, "survey_rows"
    )
    output_dir = new_scratch_path(spark, "site")
    published_catalog = publish.publish_catalog(
        spark, *source_paths, f"{output_dir}/catalog"
    )
    publish.publish_sitemap(
        published_catalog, f"{output_dir}/sitemap", urls_per_file=urls_per_part
    )
    return commits.get_current_release(spark, f"{output_dir}/sitemap")


def _load_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "link_requests")
        .select("request_id", "url")
        .distinct()
    )
