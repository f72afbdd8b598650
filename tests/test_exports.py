"""Tests for loading raw CSV exports."""

from __future__ import annotations

import gzip
import random

import pytest

from courselens.operators.catalog import flatten_catalog
from courselens.plans import exports
from courselens.queries import gathering
from courselens.queries.catalog import CATALOG_ENTRIES_SQL
from courselens.settings import MAX_FILE_BYTES
from courselens.sources import commits
from courselens.sources.csv_documents import GRADE_LAYOUT
from tests import brute_force
from tests.support import assert_same_rows, create_df, create_files, read_table_rows


def _read_export_files(data_dir, dataset):
    return [
        (row[0], row[3])
        for row in read_table_rows(data_dir, "export_files")
        if row[1] == dataset
    ]


def _create_export_folder(path, files) -> str:
    path.mkdir()
    for file_id, payload in files:
        (path / f"{file_id}_export.csv").write_bytes(payload)
    return str(path)


def test_detects_csv_dialects(spark, data_dir):
    expected = []
    for file_id, _, _, payload in read_table_rows(data_dir, "export_files"):
        export = brute_force.read_export(payload)
        expected.append(
            (
                file_id,
                *export[:3],
                len(export.records[0]) if export.separator else None,
                export.readable,
            )
        )
    assert_same_rows(gathering.export_dialects(spark, data_dir), expected)


def test_load_audit_reports_outcomes_and_record_counts(spark, data_dir):
    expected = []
    for dataset, layout in exports.DATASET_LAYOUTS.items():
        for file_id, payload in _read_export_files(data_dir, dataset):
            export = brute_force.read_export(payload)
            missing_cols = export.missing(layout)
            outcome = (
                "unreadable"
                if missing_cols is None
                else "missing_columns" if missing_cols else "loaded"
            )
            extra_fields = [
                len(record) - len(export.records[0])
                for record in export.records[1:]
                if outcome == "loaded"
            ]
            counts = (
                sum(n <= 0 for n in extra_fields),
                sum(n < 0 for n in extra_fields),
                sum(n > 0 for n in extra_fields),
            )
            expected.append((file_id, dataset, outcome, missing_cols, *counts))
    assert_same_rows(gathering.export_load_audit(spark, data_dir), expected)


def test_quarantines_rejected_files_and_skipped_records(spark, tmp_path):
    header = ",".join(GRADE_LAYOUT.values())
    files = [
        (1, "grades", "long.csv", f'{header}\na,b,c,d,e\na,"b,",c,d,e,f\n'.encode()),
        (2, "grades", "semicolons.csv", b"a;b\n1;2\n"),
        (3, "surveys", "wrong.csv", header.encode()),
    ]
    exports.audit_exports(create_df(spark, "export_files", files), str(tmp_path))
    quarantined_df = commits.read_rows(
        spark,
        str(tmp_path),
        "file_id bigint, reason string, record string, payload binary",
    )
    expected = [
        (1, "too_many_fields", 'a,"b,",c,d,e,f', None),
        (2, "unreadable", None, files[1][3]),
        (3, "missing_columns", None, files[2][3]),
    ]
    assert_same_rows(quarantined_df, expected)


@pytest.mark.parametrize("dataset", exports.DATASET_LAYOUTS)
def test_load_exports_logs_warning_per_rejected_file(
    spark, data_dir, dataset, tmp_path, caplog
):
    files = _read_export_files(data_dir, dataset)
    layout = exports.DATASET_LAYOUTS[dataset]
    loaded_df = exports.load_exports(
        spark,
        _create_export_folder(tmp_path / "in", files),
        str(tmp_path / "out"),
        layout,
    )
    assert_same_rows(loaded_df, brute_force.parse_export_rows(files, layout))
    rejected = [
        f"{id}_export.csv"
        for id, payload in files
        if brute_force.read_export(payload).missing(layout) != []
    ]
    assert sorted(
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ) == sorted(rejected)


@pytest.mark.parametrize("block_bytes", [255, 1500])
def test_splitting_files_into_chunks_preserves_rows(
    spark, awkward_dir, tmp_path, configure, block_bytes
):
    configure({MAX_FILE_BYTES.setting: block_bytes})
    rng = random.Random(block_bytes)
    # Random tokens follow a valid header, so many chunk boundaries fall inside quotes and multi-byte characters.
    tokens = [
        '"',
        ',"',
        '"\n',
        '""',
        ",",
        "\n",
        "\r\n",
        "é",
        chr(0x10A),
        chr(0xFEFF),
        chr(0x1D10A),
        "x" * 400,
    ]
    texts = [
        ",".join(GRADE_LAYOUT.values())
        + "\n"
        + "".join(rng.choices(tokens, [*[9] * 11, 1], k=900))
        for _ in range(9)
    ]
    payloads = [
        text.encode(encoding, "replace")
        for text in texts
        for encoding in ("utf-8", "utf-16", "latin1")
    ]
    payloads += [
        b"\xfe\xff" + texts[0].encode("utf-16-be"),
        texts[1].encode() + b"\xe9",
        payloads[1] + b"\n",
    ]
    files = _read_export_files(awkward_dir, "grades") + list(
        enumerate(payloads, 10_000)
    )
    loaded_df = exports.load_exports(
        spark,
        _create_export_folder(tmp_path / "in", files),
        str(tmp_path / "out"),
        GRADE_LAYOUT,
    )
    expected = brute_force.parse_export_rows(files, GRADE_LAYOUT)
    assert len({row[0] for row in expected if row[0] >= 10_000}) > 10
    assert_same_rows(loaded_df, expected)


def test_all_dialects_parse_identically_with_custom_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for encoding in ("utf-8", "utf-8-sig", "utf-16", "latin1"):
        for name, separator in (("comma", ","), ("tab", "\t")):
            text = ' Wer |Kurs\r\n"Zoë, A"|MAT 1\r\nshort\r\n1|2|3\r\n'.replace(
                "|", separator
            )
            (tmp_path / "in" / f"{encoding} 100% {name}.csv").write_bytes(
                text.encode(encoding)
            )
    loaded_df = exports.load_exports(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "out"),
        {"course": "Kurs", "name": "Wer"},
    )
    rows = [(1, "MAT 1", "Zoë, A"), (2, None, "short")]
    assert_same_rows(
        loaded_df, [(file_id, *row) for file_id in range(1, 9) for row in rows]
    )


def test_duplicate_file_names_are_ordered_by_path(spark, tmp_path, caplog):
    for folder, text in (("b+é", "x,y\n3,4"), ("a 50%", "x,y\n1,2"), ("a empty", "")):
        (tmp_path / "in" / folder).mkdir(parents=True)
        (tmp_path / "in" / folder / "7_export.csv").write_text(text)
    loaded_df = exports.load_exports(
        spark, f"{tmp_path}/in/*/*.csv", f"{tmp_path}/out", {"first": "x"}
    )
    assert_same_rows(loaded_df, [(7, 1, "1"), (9, 1, "3")])
    assert caplog.text.count("rejected export") == 1


def test_file_without_id_prefix_does_not_shift_other_file_ids(spark, tmp_path):
    input_dir = _create_export_folder(
        tmp_path / "in", [(2, b"x,y\nsecond,"), (10, b"x,y\ntenth,")]
    )
    (tmp_path / "in" / "0 notes.txt").write_text("x,y\nstray,")
    loaded_df = exports.load_exports(
        spark, input_dir, f"{tmp_path}/out", {"first": "x"}
    )
    assert_same_rows(loaded_df, [(2, 1, "second"), (10, 1, "tenth"), (11, 1, "stray")])


def test_detects_multiline_header_or_header_in_later_chunk(spark, tmp_path, configure):
    configure({MAX_FILE_BYTES.setting: 1000})
    layout = {"first": "x", "second": "y"}
    records = "".join(f"\n,{i},é" for i in range(200))
    texts = [
        "\r\n" * 900 + "w,x,y" + records,
        '"w' + "\n," * 30 + '",x,y' + records,
        "\n" * 2000,
    ]
    texts.append(texts[1].replace(",", "\t"))
    payloads = [
        text.encode(encoding)
        for text in texts
        for encoding in ("utf-8", "utf-8-sig", "utf-16", "latin1")
    ]
    files = list(enumerate(payloads))
    loaded_df = exports.load_exports(
        spark, _create_export_folder(tmp_path / "in", files), f"{tmp_path}/out", layout
    )
    expected = brute_force.parse_export_rows(files, layout)
    assert len(expected) == 12 * 200
    assert_same_rows(loaded_df, expected)


@pytest.mark.parametrize("max_bytes", [1000, 10**6])
def test_parsing_is_independent_of_file_name_and_size(
    spark, tmp_path, configure, caplog, max_bytes
):
    configure({MAX_FILE_BYTES.setting: max_bytes})
    csv_bytes = (
        "".join(f"{i * i},y\n" for i in range(900)).replace("0,", "x,", 1).encode()
    )
    # Synthetic inputs: a valid gzip file, a deliberately truncated one, and plain text with misleading file names.
    files = {
        "1_a.csv.gz": gzip.compress(csv_bytes),
        "2_old.csv.gz": gzip.compress(csv_bytes)[:-200],
        "3_b.gz": csv_bytes,
    }
    create_files(tmp_path / "in", {**files, "_c.csv": csv_bytes})
    loaded_df = exports.load_exports(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", {"first": "x"}
    )
    assert_same_rows(
        loaded_df,
        [(file_id, n, str(n * n)) for file_id in (3, 4) for n in range(1, 900)],
    )
    assert min(map(len, files.values())) > 1000
    assert [
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ] == list(files)[:2]
