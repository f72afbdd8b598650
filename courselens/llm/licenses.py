"""License detection for filtering documents that may not be used for training out of a corpus.

Texts are normalized to lowercase words, so matching ignores case, punctuation, comment markers and line breaks. A
single Aho-Corasick automaton then finds all notice phrases and ``SPDX-License-Identifier`` tags in one pass, and the
expression after each tag is evaluated from the original text. No shuffle is required. The results help triage a
corpus for review and are not legal advice.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import namedtuple
from collections.abc import Collection, Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    create_map,
    flatten,
    lit,
    make_valid_utf8,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from courselens.llm import license_terms
from courselens.llm.corpus import wrap_rows, unwrap_rows
from courselens.llm.ragged import RaggedArray, sizes_to_offsets

# Notice phrases mapped to license labels: the most common license names, then rarer names and standard boilerplate.
COMMON_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    **COMMON_NOTICES,
    "gnu general public licence": "gpl",
    "gnu gpl": "gpl",
    "gplv2": "gpl",
    "gplv3": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "boost",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "open database license": "odbl",
    "business source license": "source-available",
    "server side public license": "source-available",
    "creative commons attribution": "cc-by",
    "creativecommons org licenses by": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "creativecommons org licenses by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "creativecommons org licenses by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "creativecommons org licenses by nd": "cc-by-nd",
    "cc0 1 0": "cc0",
    "creativecommons org publicdomain zero": "cc0",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

# A notice is a license grant, rather than a mention, if it follows a grant prefix or starts with a grant phrase.
_GRANT_PREFIXES = (" under ", " under the ", " under a ", " terms of the ")
_GRANT_PHRASES = ("permission is hereby granted", "redistribution and use")
# Maximum distance in words between the copyright line of a license header and its grant.
_HEADER_WORDS = 40

# Confidence that a document declares its license, given a single finding of each kind.
_CONFIDENCE_BY_KIND = {"tag": 0.99, "notice": 0.8, "broken_tag": 0.5}
_SPDX_TAG = "spdx license identifier"
_SPDX_TAG_VALUE = re.compile(rb"[ \t]*:([^\r\n]*)")
# Lowercases ASCII letters and replaces non-alphanumeric ASCII with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
# Delimits concatenated texts. 0xFF never occurs in UTF-8, so no phrase can match across texts.
_TEXT_SEPARATOR = b" \xff "
_CHUNK_BYTES = 2 << 20
_FINDING_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "phrase": pa.string(),
        "kind": pa.string(),
        "labels": pa.list_(pa.string()),
        "terms": pa.string(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE), "terms": pa.string()}
)
_Finding = namedtuple("_Finding", [field.name for field in _FINDING_TYPE])


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Detect licenses, adding or replacing ``n_words``, ``findings``, ``labels``, ``terms`` and ``score``.

    A word is a run of ASCII letters, digits and non-ASCII characters. Each finding has the index of its first
    ``word``, the ``start`` and ``end`` byte offsets of its ``phrase``, its ``kind`` ('notice', 'tag', or 'broken_tag'
    if the expression fails to parse), its ``labels`` and its ``terms`` (license category). Overlapping findings are
    all reported. The document's ``labels`` are deduplicated and sorted, and its ``score`` is the confidence, from 0
    to 1, that it declares a license.

    The document's ``terms`` is the most restrictive category among its findings, excluding superseded notices: a
    phrase that is a prefix of a longer match, a license already covered by an SPDX tag, and "all rights reserved" on
    the copyright line of a software license header.

    Each row is scanned independently and in full, including duplicates and rows with null IDs. A text with no
    findings, including a null or empty one, has no labels, null terms and a score of 0. Invalid UTF-8 bytes become
    replacement characters, which count as word characters, and offsets refer to the sanitized text.

    Args:
        notices: mapping from each phrase to search for to its license label.
    """
    findings = col("scan.findings")
    uncertainty_by_kind = create_map(
        *[
            lit(item)
            for kind, confidence in _CONFIDENCE_BY_KIND.items()
            for item in (kind, 1 - confidence)
        ]
    )
    # Deduplicate findings so that repeated statements do not inflate the score.
    distinct_findings = array_distinct(
        transform(findings, lambda finding: finding.dropFields("word", "start", "end"))
    )
    output_cols = {
        "n_words": col("scan.n_words"),
        "findings": findings,
        "labels": distinct_labels(findings),
        "terms": col("scan.terms"),
        "score": 1
        - aggregate(
            distinct_findings,
            lit(1.0),
            lambda acc, finding: acc * uncertainty_by_kind[finding["kind"]],
        ),
    }
    return unwrap_rows(
        wrap_rows(docs, scan=_scan(make_valid_utf8("text"), notices)).withColumns(
            output_cols
        ),
        *output_cols,
    )


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels of an array of findings."""
    return sort_array(array_distinct(flatten(findings["labels"])))


def filter_by_license(
    docs: DataFrame,
    allowed: Collection[str] = ("public-domain", "permissive"),
    keep_unmarked: bool = True,
) -> DataFrame:
    """Return the unmodified rows with an allowed license category, plus those with no findings if ``keep_unmarked``."""
    if unknown := set(allowed) - set(license_terms.LICENSE_CATEGORIES):
        raise ValueError(
            f"there are no terms {sorted(unknown)}; choose from {', '.join(license_terms.LICENSE_CATEGORIES)}"
        )
    scanned_df = scan_licenses(wrap_rows(docs, text=col("text")))
    return unwrap_rows(
        scanned_df.where(coalesce(col("terms").isin(list(allowed)), lit(keep_unmarked)))
    )


def _scan(text: Column, notices: Mapping[str, str]) -> Column:
    normalized_notices = {
        b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()): label
        for phrase, label in notices.items()
    }
    automaton = ahocorasick.Automaton()
    for pattern, label in {**normalized_notices, _SPDX_TAG.encode(): None}.items():
        automaton.add_word(
            f" {pattern.decode('latin1')} ",
            (pattern.decode(), pattern.count(b" ") + 1, label),
        )
    automaton.make_automaton()

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan_licenses_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in RaggedArray.of_bytes(texts).chunks(_CHUNK_BYTES):
                yield _scan_texts(chunk, automaton)

    return scan_licenses_udf(text)


def _scan_texts(texts: RaggedArray, automaton: ahocorasick.Automaton) -> pa.Array:
    data = _TEXT_SEPARATOR.join([b"", *texts.to_binary().to_pylist(), b""])
    text_starts = texts.offsets + len(_TEXT_SEPARATOR) * np.arange(1, len(texts) + 2)
    normalized = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = normalized != ord(" ")
    word_starts, word_ends = (
        np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
    )
    keep_mask[word_ends] = True
    # Collapse whitespace so that every word in the search text is followed by exactly one space.
    search_text = normalized[keep_mask].tobytes().decode("latin1")
    search_offsets = sizes_to_offsets(word_ends - word_starts + 1)
    doc_word_offsets = np.searchsorted(word_starts, text_starts)

    findings = [[] for _ in range(len(texts))]
    grants = [[] for _ in range(len(texts))]
    next_tag_start = len(data)
    for match_end, (phrase, word_count, label) in reversed(
        list(automaton.iter(search_text))
    ):
        word_idx = search_offsets.searchsorted(match_end + 1) - word_count
        doc_idx = doc_word_offsets.searchsorted(word_idx, "right") - 1
        start = word_starts[word_idx]
        end = word_ends[word_idx + word_count - 1]
        doc_start = text_starts[doc_idx]
        if label is None:
            classification = _parse_spdx_tag(
                data,
                end,
                min(next_tag_start, text_starts[doc_idx + 1] - len(_TEXT_SEPARATOR)),
            )
            next_tag_start = start
        else:
            classification = (
                "notice",
                [label],
                license_terms.get_license_category(label),
            )
        if classification:
            finding = _Finding(
                word_idx - doc_word_offsets[doc_idx],
                start - doc_start,
                end - doc_start,
                phrase,
                *classification,
            )
            findings[doc_idx].append(finding)
            if _is_grant(
                finding,
                search_text.endswith(_GRANT_PREFIXES, 0, search_offsets[word_idx]),
            ):
                grants[doc_idx].append(finding.word)
    findings = list(map(sorted, findings))
    categories = pa.array(
        map(_resolve_license_category, findings, map(sorted, grants)), pa.string()
    )
    findings_array = pa.array(findings, _SCAN_RESULT_TYPE["findings"].type)
    return pa.StructArray.from_arrays(
        [np.diff(doc_word_offsets) - 1, findings_array, categories],
        fields=_SCAN_RESULT_TYPE,
    )


def _is_grant(finding: _Finding, has_grant_prefix: bool) -> bool:
    """Return whether a finding grants a license.

    Creative Commons notices are excluded because, next to "all rights reserved", they credit third-party content.
    """
    if finding.terms in ("proprietary", "unknown"):
        return False
    has_grant_wording = has_grant_prefix or finding.phrase.startswith(_GRANT_PHRASES)
    return finding.kind == "tag" or (
        has_grant_wording and not finding.labels[0].startswith("cc")
    )


def _resolve_license_category(
    findings: list[_Finding], grants: list[int]
) -> str | None:
    """Return the most restrictive category among the findings that are not superseded.

    Both ``findings`` and ``grants`` (word indices) must be sorted.
    """
    tag_labels = {
        label
        for finding in findings
        if finding.kind == "tag"
        for label in finding.labels
    }

    def is_superseded(notice: _Finding) -> bool:
        in_header = bisect_left(grants, notice.word - _HEADER_WORDS) < bisect_right(
            grants, notice.word + _HEADER_WORDS
        )
        return notice.labels[0] in tag_labels or (
            notice.terms == "proprietary" and in_header
        )

    longest_matches = {finding.word: finding for finding in findings}.values()
    categories = [
        finding.terms
        for finding in longest_matches
        if finding.kind != "notice" or not is_superseded(finding)
    ]
    return max(categories, key=license_terms.LICENSE_CATEGORIES.index, default=None)


def _parse_spdx_tag(
    data: bytes, start: int, end: int
) -> tuple[str, list[str], str] | None:
    """Parse a tag's value into (kind, labels, category). Return None if no colon follows, as that is only a mention."""
    match = _SPDX_TAG_VALUE.match(data, start, end)
    try:
        return match and (
            "tag",
            *license_terms.evaluate_license_expression(match[1].decode("latin1")),
        )
    except ValueError:
        return "broken_tag", [], "unknown"
