"""Tests for license notices, SPDX tags and license expressions. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from courselens.llm import queries
from courselens.llm.license_terms import (
    LICENSE_CATEGORIES,
    evaluate_license_expression,
    label_of,
)
from courselens.llm.licenses import NOTICES, filter_by_license, scan_licenses
from tests.llm.corpus import documents, documents_from_bytes, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

LICENSE_RANKS = {
    "CC0-1.0": 0,
    "MIT": 1,
    "GPL-2.0 WITH Classpath-exception-2.0": 2,
    "GPL-3.0+": 3,
    "CC-BY-NC-4.0": 4,
    "Odd": 6,
}
OPERATORS = st.sampled_from(["AND", "OR"])
LICENSE_EXPRESSIONS = st.recursive(
    st.sampled_from(list(LICENSE_RANKS)),
    lambda inner: st.builds("({})".format, inner)
    | st.builds("{} {} {}".format, inner, OPERATORS, inner),
)


class _LicenseRank(int):
    def __and__(self, other):
        return _LicenseRank(max(self, other))

    def __or__(self, other):
        return _LicenseRank(min(self, other))


@settings(deadline=None)
@given(LICENSE_EXPRESSIONS)
def test_expressions_follow_python_operator_precedence(expression):
    rank_expression = re.sub(
        "|".join(map(re.escape, LICENSE_RANKS)),
        lambda match: f"rank({LICENSE_RANKS[match[0]]})",
        expression,
    )
    assert (
        evaluate_license_expression(expression).terms
        == LICENSE_CATEGORIES[
            eval(
                rank_expression.replace("AND", "&").replace("OR", "|"),
                {"rank": _LicenseRank},
            )
        ]
    )


@pytest.mark.parametrize(
    ("expression", "labels", "terms"),
    [
        ("mit or apache-2.0 */", ["apache", "mit"], "permissive"),
        ("AGPL-3.0-only WITH Autoconf-exception-3.0", ["agpl"], "copyleft"),
        (
            "((GPL-2.0 WITH Linux-syscall-note) AND BSD-3-Clause)-->",
            ["bsd", "gpl"],
            "weak-copyleft",
        ),
        ("MIT. See also GPL-3.0", ["mit"], "permissive"),
        ("(" * 50_000 + "ISC" + ")" * 50_000, ["isc"], "permissive"),
    ],
    ids=range(5),
)
def test_expressions_return_expected_labels_and_terms(expression, labels, terms):
    assert evaluate_license_expression(expression) == (labels, terms)


@pytest.mark.parametrize(
    "broken",
    ["", "MIT OR", "(MIT", "(MIT ISC)", "AND MIT", "()", ")", "(MIT OR ISC) WITH x"],
)
def test_rejects_malformed_expressions(broken):
    with pytest.raises(ValueError):
        evaluate_license_expression(broken)


def test_distinguishes_identifiers_with_shared_prefix():
    identifiers = [
        "CC-BY-4.0",
        "CC-BY-SA-3.0",
        "CC-BY-NC-SA-4.0",
        "MIT-0",
        "Mitten",
        "LGPL-2.1-or-later",
        "0BSD",
    ]
    assert list(map(label_of, identifiers)) == [
        "cc-by",
        "cc-by-sa",
        "cc-by-nc",
        "mit",
        "other",
        "lgpl",
        "bsd",
    ]


def test_notices_in_edge_cases_match_naive_search(spark):
    rng = random.Random(2)
    words = [
        *NOTICES,
        "CC",
        "BY",
        "by",
        "MIT",
        "License",
        "licenses",
        "émit",
        "\N{KELVIN SIGN}",
        "ÿ",
        "7",
    ]
    separators = [" ", " ", "-", ",\n * ", "_", "", "\xa0", "\0"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(9))
        )
        for _ in range(300)
    ]
    texts += [
        "ends in mit",
        "license starts",
        None,
        "",
        " ... ",
        "cc by cc by",
        "filler " * 400_000 + "MIT license",
    ]
    rows = [*enumerate(texts), (None, "cc by"), (None, "cc by")]

    def naive_search(text):
        matches = list(
            re.finditer(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )
        tokens = [match[0].decode() for match in matches]
        phrases = [phrase.split() for phrase in NOTICES]
        hits = sorted(
            (
                i,
                matches[i].start(),
                matches[i + len(phrase) - 1].end(),
                NOTICES[" ".join(phrase)],
            )
            for i in range(len(tokens))
            if tokens[i] != "filler"
            for phrase in phrases
            if tokens[i : i + len(phrase)] == phrase
        )
        return (
            len(matches),
            *([hit[field] for hit in hits] for field in range(3)),
            sorted({hit[3] for hit in hits}),
        )

    scanned_df = scan_licenses(
        documents(spark, rows).withColumns({"labels": lit(0), "scan": lit(0)})
    )
    result_df = scanned_df.select(
        "doc_id",
        "scan",
        "n_words",
        "findings.word",
        "findings.start",
        "findings.end",
        "labels",
    )
    assert_same_rows(
        result_df, [(doc_id, 0, *naive_search(text)) for doc_id, text in rows]
    )


def test_labels_terms_scores_and_filtering(spark):
    cases = {
        "// SPDX-License-Identifier: GPL-3.0 OR MIT\nAND Odd": (
            ["gpl", "mit"],
            "permissive",
            0.99,
        ),
        "SPDX-License-Identifier: ISC spdx-license-identifier:MPL-2.0": (
            ["isc", "mpl"],
            "weak-copyleft",
            0.9999,
        ),
        "SPDX-License-Identifier: (MIT OR": ([], "unknown", 0.5),
        "Add an SPDX-License-Identifier": ([], None, 0.0),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], "restricted", 0.96),
        "MIT License, MIT License": (["mit"], "permissive", 0.8),
        None: ([], None, 0.0),
    }
    rows = list(enumerate(cases))
    docs_df = documents(spark, rows)
    scanned_df = scan_licenses(docs_df).select("text", "labels", "terms", "score")
    assert_same_rows(
        scanned_df, [(text, *expected) for text, expected in cases.items()]
    )
    assert_same_rows(
        filter_by_license(docs_df),
        with_conflicting_columns(rows[i] for i in (0, 3, 5, 6)),
    )
    assert_same_rows(
        filter_by_license(docs_df, ["restricted"], keep_unmarked=False),
        with_conflicting_columns([rows[4]]),
    )


def test_notices_superseded_by_another_finding_do_not_restrict_terms(spark):
    spdx_tag = "SPDX-License-Identifier:"
    copyright_notice = "Copyright Ada. All rights reserved."
    cases = {
        f"{spdx_tag} CC-BY-NC-4.0 OR MIT": "permissive",
        f"{spdx_tag} CC-BY-SA-4.0 OR CC0-1.0": "public-domain",
        f"{spdx_tag} GPL-2.0 WITH Classpath-exception-2.0\nSee the GNU General Public License.": "weak-copyleft",
        f"{spdx_tag} MIT\nParts are under the GNU General Public License.": "copyleft",
        f"{spdx_tag} BSD-3-Clause\n{copyright_notice}": "permissive",
        f"{copyright_notice}\n * Redistribution and use in source and binary forms are permitted": "permissive",
        f"{copyright_notice}\n# Licensed under the Apache License, Version 2.0": "permissive",
        f"{copyright_notice} Shared under the terms of the GNU General Public License.": "copyleft",
        f"{copyright_notice} We never use the MIT License.": "proprietary",
        f"{copyright_notice} The photograph is used under CC BY 4.0.": "proprietary",
        f"{copyright_notice} {'word ' * 50} One script is under the MIT License.": "proprietary",
        f"{spdx_tag} LicenseRef-Proprietary\nOne script is under the MIT License.": "proprietary",
        f"{spdx_tag} (MIT OR\n{copyright_notice}": "unknown",
        "It ends under the": None,
        f"MIT License? {copyright_notice}": "proprietary",
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases))).coalesce(1))
    assert_same_rows(scanned_df.select("text", "terms"), cases.items())


def test_invalid_utf8_bytes_count_as_word_characters(spark):
    # Synthetic texts, deliberately corrupted.
    docs_df = documents_from_bytes(
        spark,
        [(1, b"\xff MIT License"), (2, b"MIT \xff License"), (3, b"MIT License\x80")],
    )
    scanned_df = scan_licenses(docs_df).select(
        "doc_id", "n_words", "labels", "findings.start"
    )
    assert_same_rows(scanned_df, [(1, 3, ["mit"], [4]), (2, 3, [], []), (3, 2, [], [])])


def test_custom_notices_and_empty_input(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "Licence ouverte, État")]), {"Ouverte / État": "etalab"}
    )
    assert collect_rows(scanned_df.select("labels", "terms")) == [
        (["etalab"], "unknown")
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_sql_without_shuffle(spark, sample_dir):
    result_df = queries.license_scan(spark, sample_dir)
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    rows = collect_rows(result_df)
    assert_same_rows(
        [row[:6] for row in rows],
        table.query("documents", queries.COMMON_NOTICES_SQL).fetchall(),
    )
    assert all(
        {*row[5].split(",")} <= {"", *row[6].split(",")}
        and (row[7] > 0) == bool(row[6])
        for row in rows
    )
    assert any(row[2] for row in rows) and "Exchange" not in physical_plan(result_df)
