"""Find the reports that differ between two versions of the master table by comparing their SQL results."""

from __future__ import annotations

from courselens.queries.reports import (
    COURSE_REPORT_SQL,
    DEPARTMENT_REPORT_SQL,
    INSTRUCTOR_REPORT_SQL,
)
from tests.brute_force import group_by_key
from tests.support import run_sql


def changed_reports(data_dir: str, new_master: list[tuple]) -> list[tuple]:
    changes = []
    for report_type, sql in (
        ("dept", DEPARTMENT_REPORT_SQL),
        ("course", COURSE_REPORT_SQL),
        ("prof", INSTRUCTOR_REPORT_SQL),
    ):
        old_by_key = {row[:2]: row for row in run_sql(data_dir, sql)}
        existing_reports = {report for report, _ in old_by_key}
        for report, rows in group_by_key(
            run_sql(data_dir, sql, grade_rows=new_master), lambda row: row[0]
        ).items():
            num_added = sum(row[:2] not in old_by_key for row in rows)
            num_changed = sum(old_by_key.get(row[:2], row) != row for row in rows)
            if num_added or num_changed:
                action = "rewritten" if report in existing_reports else "created"
                changes.append(
                    (report_type, report, action, len(rows), num_added, num_changed)
                )
    return changes
