"""Tests for the ratings history and for merging instructor aliases in the catalog."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from courselens.cli import main
from courselens.operators import aliases
from courselens.plans import revisions
from courselens.queries import quality
from courselens.queries.catalog import CATALOG_ENTRIES_SQL
from courselens.queries.revisions import MERGED_PAIRS_SQL, merge_instructor_aliases
from courselens.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    create_df,
    run_sql,
    read_table_rows,
    write_tables,
)


def test_backfill_history_matches_expected_rows(spark, tmp_path):
    rows = [
        (1, "2020", "MAT 1", "B Grades", "10", "Ada"),
        (2, "2021", "ART 1", "Other", "1", "Cy"),
        (3, "2023", "MAT 1", "A Grades", "10", "Ada"),
        (4, "2022", "MAT 1", "A Grades", "10", "Bo"),
        (5, "2020", "MAT 1", "B Grades", "99", "Ada"),
        (6, None, "MAT 1", "F Grades", "99", "Bo"),
    ]
    revisions.backfill_history(create_df(spark, "grade_rows", rows[:1]), str(tmp_path))
    revisions.backfill_history(create_df(spark, "grade_rows", rows), str(tmp_path))
    expected = [
        ("MAT 1", "Ada", "2020", "2022", "MAT", "3.00", "N/A", "10", "first"),
        ("MAT 1", "Ada", "2022", "2023", "MAT", "3.00", "C", "10", "peers"),
        ("MAT 1", "Ada", "2023", None, "MAT", "3.50", "C", "20", "grades"),
        ("MAT 1", "Bo", "2022", None, "MAT", "4.00", "A", "10", "first"),
        ("ART 1", "Cy", "2021", None, "ART", "N/A", "N/A", "N/A", "first"),
    ]
    assert_same_rows(revisions.read_history(spark, str(tmp_path)), expected)


def test_history_as_of_each_year_matches_cumulative_catalog(
    spark, awkward_dir, tmp_path, tiny_tasks
):
    main(
        [
            "history",
            f"--grades={table_path(awkward_dir, 'grade_rows')}",
            f"--output={tmp_path}",
        ]
    )
    dated_rows = [
        row for row in read_table_rows(awkward_dir, "grade_rows") if row[1] is not None
    ]
    columns = ["course", "instructor", "dept", "gpa", "gpa_tier", "total_graded"]
    query = (
        f"SELECT {', '.join(columns)} FROM ({CATALOG_ENTRIES_SQL}) WHERE level = 'pair'"
    )
    for year in {row[1] for row in dated_rows}:
        expected = run_sql(
            awkward_dir,
            query,
            grade_rows=[row for row in dated_rows if row[1] <= year],
            survey_rows=[],
        )
        assert_same_rows(
            revisions.read_history(spark, str(tmp_path), year).select(*columns),
            expected,
        )


def test_alias_map_rejects_conflicting_canonical_names(spark):
    aliases_df = create_df(
        spark, "instructor string, canonical string", [("A", "B"), ("A", "C")]
    )
    with pytest.raises(Exception, match="several canonical names for A"):
        aliases.build_alias_map(aliases_df).collect()


def test_merge_instructor_aliases_matches_sql(spark, data_dir, tmp_path):
    clusters_df = quality.instructor_identity_clusters(spark, data_dir).select(
        "instructor", "canonical"
    )
    pq.write_table(clusters_df.toArrow(), tmp_path / "aliases.parquet")
    expected = run_sql(
        data_dir,
        f"WITH aliases AS (FROM '{tmp_path}/aliases.parquet') FROM ({MERGED_PAIRS_SQL})",
    )
    assert any(len(row[-2]) > 1 for row in expected)
    assert_same_rows(merge_instructor_aliases(spark, data_dir), expected)
