"""Test that deduplication, conflict detection and merges on large master tables limit task size and shuffle volume."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from courselens.operators import grades, quality
from courselens.plans import incremental
from courselens.settings import MAX_TASK_ROWS
from tests.support import assert_same_rows, counting_rows, create_df, collect_rows

ROWS = [
    (n, f"year {n % 4}", f"MAT {n // 40}", "A Grades", "5", f"name {n // 4 % 10}")
    for n in range(20_000)
]
CLEAN_ROWS = [
    (year, course, measure, name, n, 5.0) for n, year, course, measure, _, name in ROWS
]
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


def test_deduplication_scales_partitions_with_input_size(spark, configure):
    configure({MAX_TASK_ROWS.setting: 1000})
    deduped_rows = collect_rows(
        grades.dedupe_grades(create_df(spark, "grade_rows", ROWS)).select(
            "*", spark_partition_id()
        )
    )
    assert_same_rows([row[:-1] for row in deduped_rows], CLEAN_ROWS)
    assert max(Counter(row[-1] for row in deduped_rows).values()) < 1500


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, configure):
    configure({MAX_TASK_ROWS.setting: 1000})
    duplicates = [(-n, None, None, "A Grades", str(n), None) for n in range(1, 10_001)]
    with counting_rows(spark) as metrics:
        deduped_df = grades.dedupe_grades(
            create_df(spark, "grade_rows", ROWS[:500] + duplicates)
        )
        assert_same_rows(
            deduped_df,
            [*CLEAN_ROWS[:500], (None, None, "A Grades", None, -10_000, 10_000.0)],
        )
    assert 0 < metrics["shuffled"] < 1000


def test_conflict_detection_reshuffles_only_conflicting_keys(spark, configure):
    configure(NO_BROADCAST_CONF)
    late_rows = [
        (30_000, "year 0", "MAT 0", "A Grades", "6", "name 0"),
        (30_001, *ROWS[1][1:4], "5.0", "name 0"),
    ]
    with counting_rows(spark) as metrics:
        conflicts_df = quality.find_grade_conflicts(
            create_df(spark, "grade_rows", ROWS + late_rows)
        )
        assert_same_rows(
            conflicts_df,
            [("year 0", "MAT 0", "A Grades", "name 0", 2, 2, 0, "5", 30_000, "6")],
        )
    assert 0 < metrics["shuffled"] < 1.1 * len(ROWS)


def test_store_clean_grades_shuffles_once_and_writes_one_file_per_task(spark, tmp_path):
    with counting_rows(spark) as metrics:
        incremental.store_clean_grades(
            create_df(spark, "grade_rows", ROWS), str(tmp_path)
        )
    stored_df = incremental.read_clean_grades(spark, str(tmp_path))
    assert_same_rows(stored_df, [(*row[:4], 5.0, None) for row in CLEAN_ROWS])
    assert (
        0 < metrics["shuffled"] < 1.1 * len(ROWS) and len(stored_df.inputFiles()) == 4
    )


def test_merge_does_not_shuffle_stored_keys(spark, tmp_path, configure):
    configure(NO_BROADCAST_CONF)
    null_key_row = (-1, None, "MAT 0", "A Grades", "7", None)
    incremental.store_clean_grades(
        create_df(spark, "grade_rows", [*ROWS, null_key_row]), str(tmp_path)
    )
    new_rows = [
        (n, "MAT 0", None, "A Grades", value, None)
        for n, value in enumerate([None, "8", "9"])
    ]
    fetched_df = create_df(
        spark, "grade_rows", [*ROWS[::200], null_key_row, *new_rows]
    ).withColumnRenamed("src_seq", "response_id")
    with counting_rows(spark) as metrics:
        incremental.merge_grades(
            fetched_df.withColumn("record_no", lit(1)), str(tmp_path)
        )
    extra_rows = [
        (None, "MAT 0", "A Grades", None, 7.0, None),
        ("MAT 0", None, "A Grades", None, 8.0, 1),
    ]
    merged_df = incremental.read_clean_grades(spark, str(tmp_path))
    assert_same_rows(
        merged_df, [(*row[:4], 5.0, None) for row in CLEAN_ROWS] + extra_rows
    )
    assert 0 < metrics["shuffled"] < len(ROWS) / 10
