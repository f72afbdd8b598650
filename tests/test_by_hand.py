"""Test reports and insights against hand-computed values on small synthetic tables with ties and null keys."""

from __future__ import annotations

import math

import pytest

from courselens.plans.validate import validate_grades
from courselens.queries import catalog, gathering, insights, quality, reports
from courselens.sources import commits
from courselens.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, write_tables

# Year, course, instructor, and the counts of A, B, C, D and F. The course-instructor GPAs are 3, 3, 1 and 4, 2.
OFFERINGS = [
    ("2021", "MAT 1", "Ada", 10, 0, 0, 0, 0),
    ("2024", "MAT 1", "Ada", 0, 0, 10, 0, 0),
    ("2024", "MAT 1", "Bo", 0, 10, 0, 0, 0),
    (None, "MAT 1", "Cy", 0, 0, 5, 0, 5),
    ("2022", "MAT 1", "Cy", 0, 0, 0, 0, 0),
    ("2024", "MAT 2", "Ada", 10, 0, 0, 0, 0),
    ("2024", "MAT 2", "Bo", 15, 0, 0, 0, 15),
    ("2024", "MAT 2", None, 99, 0, 0, 0, 0),
    ("2024", "art 1", "Di", 99, 0, 0, 0, 0),
]
# Course, title, instructor and the 'Excellent' percentage, which equals the score since all other answers are 'Poor'.
RATINGS = [
    ("MAT 1", "Algebra", "Ada", 80),
    ("MAT 1", "Algebra", "Bo", 80),
    ("MAT 1", "Algebra", "Cy", 60),
    ("MAT 2", None, "Ada", 70),
    ("MAT 2", "Logic", "Bo", 90),
    (None, None, None, 10),
]
INVALID_GRADES = [
    (1, "y", "MAT 1", "A Grades", None, "Ada"),
    (2, "y", "MAT 1", "A Grades", "12", "Ada"),
    (3, "y", "MAT 1", "A Grades", "12.0", "Ada"),
    (4, None, "MAT 1", "B Grades", "N/A", "Ada"),
    (5, None, "MAT 1", "B Grades", "7", "Ada"),
    (6, None, "MAT 1", "B Grades", "", "Ada"),
    (7, "y", None, "A Grades", "1", None),
    (8, "y", "MAT 1", "A Grades", "1", None),
    (9, "y", "MAT 1", "Withdrawals", "nan", "Bo"),
]
INVALID_SURVEYS = [
    (1, "MAT 1", None, None, "97", "0", "0", "0", None),
    (2, "MAT 1", None, None, "97", "0", "0", "0", None),
    (3, "MAT 1", "Zeta", "Ada", "50%", "46.9%", "0", "0", "0"),
    (4, "MAT 1", "Alpha", "Ada", "62,5%", "100", "0", "0", "3"),
    (5, None, "Alpha", "One, Eve", "104", "0", "0", "0", "0"),
    (6, "x", "Same", "One, Eve", "100", "0", "0", "0", "0"),
]
EXPECTED_QUALITY_REPORTS = {
    quality.grade_conflicts: [
        (None, "MAT 1", "B Grades", "Ada", 3, 2, 4, "N/A", 6, "")
    ],
    quality.grade_quality_report: [
        ("MAT", "no_value", 1, 1),
        ("MAT", "counted", 1, 2),
        ("MAT", "superseded", 3, 3),
        ("MAT", "not_a_number", 1, 4),
        (None, "no_department", 1, 7),
        ("MAT", "no_instructor", 1, 8),
        ("MAT", "other_measure", 1, 9),
    ],
    quality.survey_quality_report: [("MAT", 4, 1, 2, 1, 1), (None, 2, 0, 0, 0, 1)],
    quality.course_title_variants: [("MAT 1", "", "Zeta", 1, 2, 4)],
    quality.roster_reconciliation: [
        ("Ada", 2, 6, 2, True),
        ("Bo", 0, 1, 0, True),
        ("nan", 0, 0, 2, True),
        ("Eve One", 0, 0, 2, False),
        ("Flo", 1, 0, 0, False),
    ],
    gathering.export_master_csv: INVALID_GRADES,
}


@pytest.fixture(scope="module")
def school_dir(tmp_path_factory):
    grades = [
        (year, course, f"{letter} Grades", str(count), instructor)
        for year, course, instructor, *counts in OFFERINGS
        for letter, count in zip("ABCDF", counts)
    ]
    surveys = [
        (*key, f"{share}%", "0%", "0%", "0%", f"{100 - share}%")
        for *key, share in RATINGS
    ]
    terms = ["mat"] * 999 + [
        " Mat",
        "da",
        "DA",
        "alg",
        "Alg",
        "ALG",
        "logic",
        "m",
        None,
    ]
    searches = [(i, None, None, term) for i, term in enumerate(terms)]
    return write_tables(
        tmp_path_factory.mktemp("school"),
        grade_rows=[(i, *row) for i, row in enumerate(grades)],
        survey_rows=[(i, *row) for i, row in enumerate(surveys)],
        search_log=searches + searches[-8:],
    )


@pytest.fixture(scope="module")
def flawed_dir(tmp_path_factory):
    roster = list(enumerate(["Ada", "\tAda ", " ", "Flo"]))
    output_dir = tmp_path_factory.mktemp("flawed")
    return write_tables(
        output_dir,
        grade_rows=INVALID_GRADES,
        survey_rows=INVALID_SURVEYS,
        roster_lines=roster,
    )


@pytest.mark.parametrize(
    "query", EXPECTED_QUALITY_REPORTS, ids=lambda query: query.__name__
)
def test_quality_reports_on_invalid_rows(spark, flawed_dir, query):
    assert_same_rows(query(spark, flawed_dir), EXPECTED_QUALITY_REPORTS[query])


def test_course_lists_with_and_without_pagination(spark, school_dir):
    algebra = (
        "MAT",
        "MAT 1",
        "Algebra",
        "3.00",
        "A",
        "80.0%",
        "A",
        "10",
        "0.0%",
        "100.0%",
    )
    untitled = ("MAT", "MAT 2", "", "2.00", "C", "90.0%", "A", "30", "50.0%", "0.0%")

    def collect_course_lists(page_size):
        rows = collect_rows(
            reports.instructor_course_lists(spark, school_dir, page_size).filter(
                "instructor = 'Bo'"
            )
        )
        return sorted(
            (*row[1:-1], [tuple(course.values()) for course in row[-1]]) for row in rows
        )

    assert collect_course_lists(None) == [(2, [algebra, untitled])]
    assert collect_course_lists(1) == [(1, 1, [algebra]), (2, 1, [untitled])]


def test_quarantines_invalid_rows_with_rejection_reasons(spark, flawed_dir, tmp_path):
    grades_df = read_table(spark, flawed_dir, "grade_rows")
    validate_grades(grades_df, str(tmp_path))
    reasons = {1: "no_value", 4: "not_a_number", 7: "no_department", 8: "no_instructor"}
    quarantined_df = spark.read.parquet(
        commits.get_current_release(spark, str(tmp_path))
    )
    assert_same_rows(
        quarantined_df,
        [(*row, reasons[row[0]]) for row in INVALID_GRADES if row[0] in reasons],
    )
