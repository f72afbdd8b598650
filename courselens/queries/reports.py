"""Queries that build the site's report pages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from courselens.functions.names import DEPARTMENT_PATTERN, extract_department
from courselens.operators import catalog, hierarchy, links, pages, reports
from courselens.operators.windows import materialize_and_check_size
from courselens.plans import lookups, static_site
from courselens.queries import inputs
from courselens.queries.catalog import (
    CATALOG_ENTRIES_SQL,
    CATALOG_SPINE_SQL,
    COURSE_OUTLINE_SQL,
)
from courselens.sources.scratch import new_scratch_path
from courselens.sources.tables import read_table


def department_report(
    spark: SparkSession, data_dir: str, dept: str | None = None
) -> DataFrame:
    """Return the report for one or all departments: department GPA plus per-course metrics and badges."""
    facts, is_small = _load_department_facts(spark, data_dir, dept)
    courses = catalog.build_course_table(facts, known_small=is_small)
    return reports.department_report(
        catalog.build_department_table(facts), courses, dept
    )


DEPARTMENT_REPORT_SQL = f"""
WITH entries AS ({CATALOG_ENTRIES_SQL})
SELECT dept, course, row_number() OVER (PARTITION BY dept ORDER BY first_pair_no) AS place, department_gpa,
       if(course_name = '', course, course || ' - ' || course_name) AS heading,
       gpa, replace(gpa_tier, '/', '') AS gpa_badge, if(gpa_tier = 'N/A', 'Rank ', 'Rank: ') || gpa_tier AS gpa_label,
       score, replace(score_tier, '/', '') AS score_badge,
       if(score_tier = 'N/A', 'Rank ', 'Rank: ') || score_tier AS score_label
FROM (FROM entries WHERE level = 'course')
JOIN (SELECT dept, gpa AS department_gpa FROM entries WHERE level = 'department') USING (dept)
JOIN (SELECT course, first_pair_no FROM ({COURSE_OUTLINE_SQL})) USING (course)
"""


def course_report(
    spark: SparkSession, data_dir: str, course: str | None = None
) -> DataFrame:
    """Return the report for one or all courses: course summary plus instructor leaderboard."""
    facts, is_small = _load_department_facts(spark, data_dir, course)
    courses = catalog.build_course_table(facts, known_small=is_small)
    return reports.course_report(
        courses, catalog.build_pair_table(facts, known_small=is_small), course
    )


COURSE_REPORT_SQL = f"""
WITH entries AS ({CATALOG_ENTRIES_SQL})
SELECT p.course, p.instructor, p.dept, c.course_name, c.gpa AS course_gpa, c.gpa_tier AS course_gpa_tier,
       c.score AS course_score, c.score_tier AS course_score_tier, row_number() OVER board AS place,
       p.gpa, p.gpa_tier, p.score, p.score_tier, p.total_graded, p.a_pct, p.b_pct,
       p.gpa = 'N/A' AND lag(p.gpa, 1, 'N/A') OVER board != 'N/A' AS divider
FROM entries p JOIN entries c ON p.level = 'pair' AND c.level = 'course' AND p.course = c.course
WINDOW board AS (PARTITION BY p.course ORDER BY try_cast(p.gpa AS DOUBLE) DESC NULLS LAST,
                 try_cast(rtrim(p.score, '%') AS DOUBLE) DESC NULLS LAST, p.instructor)
"""


def instructor_report(
    spark: SparkSession, data_dir: str, instructor: str | None = None
) -> DataFrame:
    """Return the report for one or all instructors: overall survey score plus metrics for each course taught."""
    tables = catalog.build_catalog(
        inputs.grade_rows(spark, data_dir), inputs.survey_rows(spark, data_dir)
    )
    return reports.instructor_report(
        tables.courses, tables.pairs, tables.instructors, instructor
    )


INSTRUCTOR_REPORT_SQL = f"""
WITH entries AS ({CATALOG_ENTRIES_SQL})
SELECT p.instructor, p.course, coalesce(i.score, 'N/A') AS global_score, coalesce(i.score_tier, 'N/A') AS global_tier,
       row_number() OVER (PARTITION BY p.instructor ORDER BY pair_no) AS place, p.dept, c.course_name,
       p.gpa, p.gpa_tier, p.score, p.score_tier, p.total_graded, p.a_pct, p.b_pct
FROM (FROM entries WHERE level = 'pair') p
JOIN ({CATALOG_SPINE_SQL}) s ON s.course = p.course AND s.instructor = p.instructor
JOIN (FROM entries WHERE level = 'course') c ON c.course = p.course
LEFT JOIN (FROM entries WHERE level = 'instructor') i ON i.instructor = p.instructor
"""


def requested_instructor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all instructor reports to a lookup table keyed by name, then read back those that visitors requested."""
    folder = new_scratch_path(spark, "reports")
    lookups.store_reports(
        catalog.build_catalog_from_facts(inputs.load_titled_facts(spark, data_dir)),
        "instructor",
        folder,
    )
    requests = (
        read_table(spark, data_dir, "link_requests")
        .select("request_id", "url")
        .distinct()
    )
    return lookups.read_requested_reports(links.parse_links(requests), folder)


def instructor_course_lists(
    spark: SparkSession, data_dir: str, page_size: int | None = None
) -> DataFrame:
    """Return one nested record per instructor listing all courses taught, paginated if ``page_size`` is set."""
    tables = catalog.build_catalog_from_facts(inputs.load_titled_facts(spark, data_dir))
    return reports.instructor_course_lists(tables.courses, tables.pairs, page_size)


_COURSE_LIST_SQL = """count(*) AS course_count,
       list(struct_pack(dept, course, course_name, gpa, gpa_tier, score, score_tier, total_graded, a_pct, b_pct)
            ORDER BY place) AS courses"""
INSTRUCTOR_COURSE_LISTS_SQL = f"""
SELECT instructor, {_COURSE_LIST_SQL} FROM ({INSTRUCTOR_REPORT_SQL}) GROUP BY instructor
"""


def instructor_course_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructor course lists in pages of at most 25 courses, for stores with a record size limit."""
    return instructor_course_lists(spark, data_dir, page_size=25)


INSTRUCTOR_COURSE_PAGES_SQL = f"""
SELECT instructor, (place - 1) // 25 + 1 AS page_no, {_COURSE_LIST_SQL} FROM ({INSTRUCTOR_REPORT_SQL}) GROUP BY 1, 2
"""


def page_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, title and description of every page."""
    return pages.page_metadata(*inputs.load_outline(spark, data_dir))


def prerender_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all reports as static HTML files for crawlers and return the manifest of URLs and files."""
    tables = catalog.build_catalog(
        inputs.grade_rows(spark, data_dir), inputs.survey_rows(spark, data_dir)
    )
    return static_site.publish_pages(tables, new_scratch_path(spark, "pages"))


def _load_department_facts(
    spark: SparkSession, data_dir: str, code: str | None
) -> tuple[DataFrame, bool]:
    """Return the materialized facts and whether they are small, filtered to the department of ``code`` if given."""
    sources = [inputs.grade_rows(spark, data_dir), inputs.survey_rows(spark, data_dir)]
    if code is not None:
        dept = match[0] if (match := re.match(DEPARTMENT_PATTERN, code)) else code
        sources = [
            df.filter(
                col("course").startswith(dept) & (extract_department("course") == dept)
            )
            for df in sources
        ]
    return materialize_and_check_size(hierarchy.build_titled_facts(*sources))
