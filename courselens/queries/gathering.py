"""Ingestion queries for rosters, fetched responses and raw exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import responses, rosters
from courselens.plans import exports, gather, incremental
from courselens.queries import inputs
from courselens.queries.inputs import strip_sql
from courselens.sources import master
from courselens.sources.csv_documents import GRADE_LAYOUT
from courselens.sources.exports import decode_exports, detect_dialects
from courselens.sources.files import repartition_for_parsing
from courselens.sources.scratch import new_scratch_path
from courselens.sources.tables import read_table, table_path


def extract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the roster file from the saved filter lists and return the numbered instructor names."""
    return gather.extract_roster(
        spark, table_path(data_dir, "filter_pages"), new_scratch_path(spark, "roster")
    )


ROSTER_SQL = f"""
WITH found AS (
    SELECT page_id, regexp_extract_all(html, '<a class="FIText" title="(.*?)">', 1) AS titles FROM filter_pages
), names AS (
    SELECT page_id, generate_subscripts(titles, 1) AS position,
           {strip_sql("replace(unnest(titles), '&amp;', '&')")} AS instructor
    FROM found
)
SELECT row_number() OVER (ORDER BY min([page_id, position])) AS item_no, instructor
FROM names WHERE instructor NOT IN ('(All)', 'Null') GROUP BY instructor
"""


def harvest_checkbox_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and number the 'Last, First' names in the dashboard pages' expanded lists; raise if none are found."""
    return gather.harvest_roster(spark, table_path(data_dir, "dashboard_pages"))


def page_element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inventory of the relevant HTML elements on each dashboard page."""
    return gather.list_elements(
        spark,
        table_path(data_dir, "dashboard_pages"),
        new_scratch_path(spark, "inventory"),
    )


def request_manifest(
    spark: SparkSession, data_dir: str, start: int | None = 487, stop: int | None = 2027
) -> DataFrame:
    """Build an export request for each roster name, flagging items ``start`` through ``stop`` as ``in_batch``."""
    return rosters.request_manifest(
        gather.read_roster(spark, table_path(data_dir, "roster_lines")), start, stop
    )


REQUEST_MANIFEST_SQL = f"""
SELECT *, 'https://grades.example/export.csv?Instructor%20Name=' || replace(url_encode(instructor), '%2F', '/') AS url,
       item_no BETWEEN 487 AND 2027 AS in_batch
FROM (SELECT row_number() OVER (ORDER BY line_no) AS item_no, {strip_sql("line_text")} AS instructor
      FROM roster_lines WHERE instructor != '')
"""


def roster_file_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new roster file from the saved filter lists, then read it back and build the export request URLs."""
    roster_path = new_scratch_path(spark, "roster")
    gather.extract_roster(spark, table_path(data_dir, "filter_pages"), roster_path)
    return rosters.request_manifest(gather.read_roster(spark, roster_path)).drop(
        "in_batch"
    )


ROSTER_FILE_REQUESTS_SQL = f"""
WITH names AS (SELECT item_no, string_split(instructor, chr(13)) AS lines FROM ({ROSTER_SQL})),
roster_lines AS (SELECT [item_no, generate_subscripts(lines, 1)] AS line_no, unnest(lines) AS line_text FROM names)
SELECT item_no, instructor, url FROM ({REQUEST_MANIFEST_SQL})
"""


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response by outcome and flag those invalidated by an expired session."""
    return _load_classified_responses(spark, data_dir).select(
        "response_id", "run_id", "item_no", "outcome", "discarded"
    )


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response counts and the item to resume from for each fetch run."""
    return responses.run_summary(_load_classified_responses(spark, data_dir))


def pending_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster names that still need to be fetched after a restart."""
    roster = gather.read_roster(spark, table_path(data_dir, "roster_lines"))
    return responses.pending_fetches(
        roster, _load_classified_responses(spark, data_dir)
    )


def response_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct header layouts of the fetched CSVs to detect schema drift."""
    return responses.header_drift(_load_classified_responses(spark, data_dir))


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    start: int | None = None,
    stop: int | None = None,
) -> DataFrame:
    """Append the fetched grades to a new master table and return that table."""
    master_path = new_scratch_path(spark, "master")
    gather.ingest_responses(
        read_table(spark, data_dir, "fetch_responses"), master_path, start, stop
    )
    return master.read_master(spark, master_path).select(
        "response_id", "record_no", *GRADE_LAYOUT
    )


def merge_new_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated master table, merge the fetched grades into it and return the result."""
    grades_path = new_scratch_path(spark, "clean-grades")
    incremental.store_clean_grades(inputs.grade_rows(spark, data_dir), grades_path)
    incremental.merge_grades(
        responses.fetched_grades(_load_classified_responses(spark, data_dir)),
        grades_path,
    )
    return incremental.read_clean_grades(spark, grades_path)


def upsert_pair_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair tier table, upsert it from the fetched grades and return the changes."""
    grade_rows = inputs.grade_rows(spark, data_dir)
    grades_path = new_scratch_path(spark, "clean-grades")
    pairs_path = new_scratch_path(spark, "pairs")
    incremental.store_clean_grades(grade_rows, grades_path)
    incremental.store_pair_table(
        grade_rows, inputs.survey_rows(spark, data_dir), pairs_path
    )
    fetched_grades = responses.fetched_grades(
        _load_classified_responses(spark, data_dir)
    )
    return incremental.upsert_pair_table(fetched_grades, grades_path, pairs_path).drop(
        "a_pct", "b_pct"
    )


def export_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each export file's encoding and delimiter, and report whether it is readable."""
    return detect_dialects(
        decode_exports(
            repartition_for_parsing(read_table(spark, data_dir, "export_files"))
        )
    )


def export_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted, padded and rejected records per export file, and quarantine the rejected ones."""
    return exports.audit_exports(
        read_table(spark, data_dir, "export_files"),
        new_scratch_path(spark, "quarantine"),
    )


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the master table through CSV and return the reimported table."""
    output_dir = new_scratch_path(spark, "master-csv")
    master.write_grade_csv(inputs.grade_rows(spark, data_dir), f"{output_dir}/csv")
    exports.import_master(spark, f"{output_dir}/csv", f"{output_dir}/master")
    return master.read_master(spark, f"{output_dir}/master").selectExpr(
        "CAST(src_seq AS bigint)", *GRADE_LAYOUT
    )


RELOADED_MASTER_SQL = (
    "SELECT * REPLACE (row_number() OVER (ORDER BY src_seq) AS src_seq) FROM grade_rows"
)


def _load_classified_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.classify_responses(
        repartition_for_parsing(read_table(spark, data_dir, "fetch_responses"))
    )
