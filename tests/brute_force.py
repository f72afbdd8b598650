"""Naive single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import codecs
import re
import unicodedata
from collections import Counter, defaultdict
from typing import NamedTuple
from urllib.parse import parse_qsl, quote_plus

from courselens.functions.csv_text import MISSING_VALUE_TOKENS
from courselens.sources.csv_documents import DOWNLOAD_LAYOUT, Layout

BOM = chr(0xFEFF)


def read_csv(text: str, separator: str) -> tuple[list[list[str]], bool]:
    """Parse CSV character by character; return the non-empty records and whether the text ends inside quotes."""
    records, fields, state = [], [""], "record start"
    for char in text:
        if state == "quoted":
            state = "quote seen" if char == '"' else state
            fields[-1] += char.replace('"', "")
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "quote seen" else ""
            state = "quoted"
        elif char == separator:
            fields, state = [*fields, ""], "field start"
        elif char in "\r\n":
            records += [fields] if state != "record start" else []
            fields, state = [""], "record start"
        else:
            fields[-1] += char
            state = "plain"
    return records + ([fields] if state != "record start" else []), state == "quoted"


def cells(records: list[list[str]], layout: Layout) -> list[tuple]:
    """Return numbered rows with the layout's columns, skipping records that have more fields than the header."""
    header = [name.strip() for name in records[0]]
    valid_rows = [
        dict(reversed(list(zip(header, record))))
        for record in records[1:]
        if len(record) <= len(header)
    ]
    return [
        (
            row_number,
            *[
                None if row.get(name, "") in MISSING_VALUE_TOKENS else row[name]
                for name in layout.values()
            ],
        )
        for row_number, row in enumerate(valid_rows, 1)
    ]


class ParsedExport(NamedTuple):
    encoding: str
    has_bom: bool
    separator: str | None
    records: list[list[str]]
    readable: bool

    def missing(self, layout: Layout) -> list[str] | None:
        return (
            sorted(set(layout.values()) - {name.strip() for name in self.records[0]})
            if self.readable
            else None
        )


def read_export(payload: bytes) -> ParsedExport:
    has_utf16_bom = payload.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
    candidates = ["utf-8", "utf-16", "latin1"] if has_utf16_bom else ["utf-8", "latin1"]
    encoding = next(
        candidate for candidate in candidates if _is_decodable(payload, candidate)
    )
    has_bom = encoding == "utf-16" or (
        encoding == "utf-8" and payload.startswith(codecs.BOM_UTF8)
    )
    text = payload.decode("utf-8-sig" if encoding == "utf-8" else encoding)
    for name, separator in (("comma", ","), ("tab", "\t")):
        records, is_truncated = read_csv(text, separator)
        if records and len(records[0]) > 1:
            return ParsedExport(encoding, has_bom, name, records, not is_truncated)
    return ParsedExport(encoding, has_bom, None, [], False)


def parse_export_rows(files: list[tuple[int, bytes]], layout: Layout) -> list[tuple]:
    exports = [(file_id, read_export(payload)) for file_id, payload in sorted(files)]
    return [
        (file_id, *row)
        for file_id, export in exports
        if export.missing(layout) == []
        for row in cells(export.records, layout)
    ]


def parse_valid_records(text: str) -> list[list[str]] | None:
    records, is_truncated = read_csv(text.removeprefix(BOM), ",")
    return (
        None
        if is_truncated or any(len(record) > len(records[0]) for record in records)
        else records
    )


class ClassifiedResponse(NamedTuple):
    response_id: int
    run_id: int
    item_no: int
    instructor: str
    fetched_at: object
    outcome: str
    discarded: bool
    records: list[list[str]] | None


def classify_responses(fetch_responses: list[tuple]) -> list[ClassifiedResponse]:
    expired_runs, classified = set(), []
    for *fields, status, body in sorted(
        fetch_responses, key=lambda row: (row[2], row[0])
    ):
        body = body or ""
        if status != 200:
            outcome = "failed"
        elif "<html" in body[:20].lower():
            outcome = "login"
            expired_runs.add(fields[1])
        elif not body.removeprefix(BOM).strip():
            outcome = "skipped"
        else:
            outcome = "success" if parse_valid_records(body) else "failed"
        is_usable = outcome == "success" and fields[1] not in expired_runs
        classified.append(
            ClassifiedResponse(
                *fields,
                outcome,
                fields[1] in expired_runs,
                parse_valid_records(body) if is_usable else None,
            )
        )
    return sorted(classified)


def parse_response_rows(fetch_responses: list[tuple]) -> list[tuple]:
    return [
        (response.response_id, *row, response.instructor)
        for response in classify_responses(fetch_responses)
        if response.records
        for row in cells(response.records, DOWNLOAD_LAYOUT)
    ]


def parse_download_rows(landing_files: list[tuple]) -> list[tuple]:
    rows = []
    for file_id, instructor, file_name, _, payload in sorted(landing_files):
        if (
            file_name.endswith(".csv")
            and _is_decodable(payload, "utf-8")
            and payload.decode("utf-8-sig").strip()
        ):
            records = parse_valid_records(payload.decode())
            rows += (
                [(file_id, *row, instructor) for row in cells(records, DOWNLOAD_LAYOUT)]
                if records
                else []
            )
    return rows


def appended(grade_rows: list[tuple], *feeds: list[tuple]) -> list[tuple]:
    """Append feed rows to the master table, replacing their leading source ID and record number with a sequence ID."""
    next_seq = max((row[0] for row in grade_rows), default=0) + 1
    return grade_rows + [
        (seq, *row[2:])
        for seq, row in enumerate((row for feed in feeds for row in feed), next_seq)
    ]


def parse_link(url: str) -> tuple:
    parameters = dict(
        reversed(
            parse_qsl(url.partition("#")[0].partition("?")[2], keep_blank_values=True)
        )
    )
    kind = next(
        (name for name in ("prof", "course", "dept") if name in parameters), "home"
    )
    key = parameters.get(kind) if kind != "home" else None
    if kind != "course":
        return kind, key, key if kind == "dept" else None, None
    return (
        kind,
        key,
        "".join(re.findall("[A-Z]", key)),
        re.sub("[A-Z]+", r"\g<0> ", key, count=1).strip(),
    )


class SitePages:
    """Site pages derived from (course, instructor, dept, ...) rows, with each page's course-instructor pair count."""

    def __init__(self, spine: list[tuple]):
        self.courses = {(dept, course) for course, _, dept, *_ in spine}
        self.pairs = Counter(
            page for row in spine for page in zip(("course", "prof", "dept"), row)
        )

    def resolve(self, url: str) -> tuple:
        kind, key, dept, course = parse_link(url)
        found = (
            (dept, course) in self.courses
            if kind == "course"
            else (kind, key) in self.pairs
        )
        resolved_page = (
            (course if kind == "course" else key, dept) if found else (None, None)
        )
        return kind, key, found or kind == "home", *resolved_page


def address(kind: str, page_id: str) -> str:
    key = {
        "dept": page_id,
        "course": page_id.replace(" ", ""),
        "prof": quote_plus(page_id),
    }.get(kind)
    return "https://ratings.example/" + ("" if key is None else f"?{kind}={key}")


def normalize_name(name: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if unicodedata.category(char) != "Mn"
    )
    words = unaccented.lower().split()
    return " ".join(
        words[:-1] if len(words) > 1 and words[-1] in ("jr", "ii", "iii") else words
    )


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance, or some value above the limit if the distance exceeds it."""
    if limit < 0 or abs(len(left) - len(right)) > limit:
        return limit + 1
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right:
        return len(left) + len(right)
    suffix_pairs = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return 1 + min(edit_distance(*pair, limit - 1) for pair in suffix_pairs)


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _is_decodable(payload: bytes, encoding: str) -> bool:
    try:
        payload.decode(encoding)
    except UnicodeDecodeError:
        return False
    return True
