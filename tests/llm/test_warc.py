"""Tests for derived WARC records and archive I/O. All responses are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import random
import time
import zlib
from collections import Counter
from email.parser import BytesHeaderParser
from html.parser import HTMLParser

import pytest

from courselens.llm.warc import format_record, read_archives, write_archives
from courselens.llm.warc_derivatives import build_derivatives
from courselens.llm.web_pages import parse_html
from tests.llm.corpus import documents, random_text
from tests.support import create_files, read_table_rows

PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute;
 menu</title><meta name=robots content='all'><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Soup &amp; <b>bre</b>ad</h1><A title="a > b" HREF="/x?a=1&amp;b=2">1 < 2</a><br>Zoë"""
PAGE_TEXT = "Soup & bread\n1 < 2\nZoë"


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _make_response_record(
    name: str | None,
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    **extra_headers: str,
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Target-URI": "https://u.example/",
    }
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    return format_record(
        headers | {"WARC-Date": "2026-08-03T10:00:00Z"} | extra_headers, block
    )


def _parse_record(record: bytes):
    head, _, rest = bytes(record).partition(b"\r\n\r\n")
    headers = BytesHeaderParser().parsebytes(head.partition(b"\r\n")[2])
    assert rest[int(headers["Content-Length"]) :] == b"\r\n\r\n" and headers[
        "WARC-Block-Digest"
    ] == _sha1(rest[:-4])
    return headers, rest[:-4].decode()


def _collect_derivatives(spark, records):
    return build_derivatives(
        documents(spark, [(record,) for record in records], "record binary")
    ).collect()


def test_derivatives_are_linked_and_preserve_headers_and_digests(spark):
    http_headers = "Content-Type: text/html\r\nVary: a\r\nVary: b,\r\n c"
    digest = _sha1(PAGE_HTML.encode())
    source = _make_response_record(
        "<urn:x:1>", PAGE_HTML.encode(), http_headers, **{"WARC-Payload-Digest": digest}
    )
    metadata, conversion = _collect_derivatives(spark, [source])
    (metadata_headers, metadata_json), (conversion_headers, text) = _parse_record(
        metadata.record
    ), _parse_record(conversion.record)

    assert text == PAGE_TEXT and (
        metadata_headers["WARC-Type"],
        conversion_headers["WARC-Type"],
    ) == ("metadata", "conversion")
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        == conversion.record_id
        != metadata.record_id
    )
    for headers, row in (
        (metadata_headers, metadata),
        (conversion_headers, conversion),
    ):
        assert (headers["WARC-Refers-To"], headers["WARC-Date"]) == (
            "<urn:x:1>",
            "2026-08-03T10:00:00Z",
        )
        assert row[2:7] == (
            "<urn:x:1>",
            "https://u.example/",
            digest,
            headers["WARC-Block-Digest"],
            None,
        )
    envelope = json.loads(metadata_json)["Envelope"]
    response = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert ["WARC-Payload-Digest", digest] in envelope["WARC-Header-Metadata"]
    assert response["Headers"] == [
        ["Content-Type", "text/html"],
        ["Vary", "a"],
        ["Vary", "b, c"],
    ]
    assert response["HTML-Metadata"] == {
        "Head": {"Title": "Café menu", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [{"path": "A@/href", "url": "/x?a=1&b=2"}],
    }


def test_encodings_and_edge_case_records(spark):
    gzipped = gzip.compress(PAGE_HTML.encode())
    chunked = b"a\r\n%b\r\n%x;note\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    sources = [
        _make_response_record(
            "chunked", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ),
        _make_response_record(
            "latin",
            PAGE_HTML.encode("latin1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        _make_response_record(
            "unknown charset",
            PAGE_HTML.encode(),
            "Content-Type: text/html; charset=hex",
        ),
        _make_response_record("long", b"<p>word" * 200_000),
        *[_make_response_record("empty", b"")] * 2,
        _make_response_record("image", b"\x89PNG", "Content-Type: image/png"),
        _make_response_record("forged", b"x", **{"WARC-Payload-Digest": _sha1(b"y")}),
        _make_response_record("cut", b"abcdef")[:-7],
        _make_response_record("garbled", b"\x01\x02", "Content-Encoding: br"),
        format_record({"WARC-Type": "request"}, b"GET / HTTP/1.1"),
        None,
        b"no record",
    ]
    rows = _collect_derivatives(spark, sources)
    texts = {
        row.refers_to: _parse_record(row.record)[1]
        for row in rows
        if row.warc_type == "conversion"
    }
    expected_decoded = dict.fromkeys(["chunked", "latin", "unknown charset"], PAGE_TEXT)
    assert texts == expected_decoded | {
        "long": "\n".join(["word"] * 200_000),
        "empty": "",
        "forged": "x",
        "cut": "abc",
    }
    assert {row.refers_to: row.problem for row in rows if row.problem} == {
        "forged": "wrong payload digest",
        "cut": "the record is cut short",
        "garbled": "cannot undo the content encoding br",
        None: "not a WARC record",
    }
    assert (
        len(rows) == 20
        and len({row.record_id for row in rows if row.refers_to == "empty"}) == 2
    )
    assert (
        _collect_derivatives(spark, [_make_response_record(None, b"x")])[
            0
        ].refers_to.startswith("<urn:uuid:")
        and _collect_derivatives(spark, []) == []
    )


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a ", '<a b="', "<", "<title", "<a b=  "]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    start_time = time.process_time()
    parse_html(opening * 100_000)
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, tmp_path, compression):
    records = [
        _make_response_record("binary", bytes(range(256))),
        _make_response_record("nested", _make_response_record("inner", b"\r\n\r\n")),
    ] * 3
    records_df = documents(
        spark, [(record,) for record in [*records, None]], "record binary"
    )
    write_archives(records_df, f"{tmp_path}/crawl", compression)
    (tmp_path / "crawl" / "damaged.warc").write_bytes(records[0] + records[1][:-20])
    actual = [row.record for row in read_archives(spark, f"{tmp_path}/crawl").collect()]
    assert (
        sorted(map(bytes, filter(None, actual))) == sorted([*records, records[0]])
        and actual.count(None) == 1
    )


def test_realistic_crawl_payloads_yield_full_text_or_report_a_problem(spark):
    text = random_text(random.Random(1), 3000)
    plain_header = "Content-Type: text/plain\r\n"
    data = text.encode()
    xhtml = b'<head><script src="a.js"/></head><p>one<svg><title/></svg><p>two<style></style x>!'
    gzipped = gzip.compress(data)
    raw_deflate = zlib.compress(data, wbits=-zlib.MAX_WBITS)
    complete_cases = {
        "xhtml": (xhtml, "Content-Type: application/xhtml+xml", "one\ntwo!"),
        "members": (gzipped * 2, f"{plain_header}Content-Encoding: gzip", text * 2),
        "unchunked": (
            b"A note\n" + data,
            f"{plain_header}Transfer-Encoding: chunked",
            f"A note\n{text}",
        ),
        "utf-16": (
            PAGE_HTML.encode("utf-16"),
            "Content-Type: text/html; charset=utf-8",
            PAGE_TEXT,
        ),
        "wrapped": (
            zlib.compress(data),
            f"{plain_header}Content-Encoding: deflate",
            text,
        ),
        "raw": (raw_deflate, f"{plain_header}Content-Encoding: deflate", text),
        "unzipped": (data, f"{plain_header}Content-Encoding: gzip", text),
    }
    problem_cases = {
        "half": (
            gzipped[: len(gzipped) // 2],
            f"{plain_header}Content-Encoding: gzip",
            text[:5000],
        ),
        "raw half": (
            raw_deflate[: len(raw_deflate) // 2],
            f"{plain_header}Content-Encoding: deflate",
            text[:5000],
        ),
        "broken off": (
            b"3\r\none\r\nff\r\n two",
            f"{plain_header}Transfer-Encoding: chunked",
            "one two",
        ),
        "word or size": (
            b"Face\nit",
            f"{plain_header}Transfer-Encoding: chunked",
            "Face\nit",
        ),
        "unclosed": (b"seen<title>unseen", "Content-Type: text/html", "seen"),
    }
    rows = _collect_derivatives(
        spark,
        [
            _make_response_record(name, *case[:2])
            for name, case in (complete_cases | problem_cases).items()
        ],
    )
    actual = {
        row.refers_to: (_parse_record(row.record)[1], row.problem)
        for row in rows
        if row.warc_type == "conversion"
    }
    assert {name: actual[name] for name in complete_cases} == {
        name: (case[2], None) for name, case in complete_cases.items()
    }
    assert all(
        actual[name][0].startswith(case[2]) and actual[name][1]
        for name, case in problem_cases.items()
    )

    gzip_bomb_df = documents(
        spark,
        [(_make_response_record("bomb", gzipped, "Content-Encoding: gzip"),)],
        "record binary",
    )
    assert [row.problem for row in build_derivatives(gzip_bomb_df, 99).collect()] == [
        "the body inflates to more than 99 bytes"
    ]


def test_reader_resumes_after_corrupt_records(spark, tmp_path):
    rng = random.Random(2)
    records = [
        _make_response_record(f"<urn:x:{i}>", random_text(rng, 400).encode())
        for i in range(100)
    ]
    members = list(map(gzip.compress, records))
    oversized_record = _make_response_record("huge", b"x" * 9_000_000)
    bad_length_record = format_record({"WARC-Type": "response"}, b"").replace(
        b"Length: 0", b"Length: 12345678901"
    )
    archives = {
        "junk.warc": b"junk line\r\n" + b"".join(records),
        "cut.warc": b"".join([records[0][:-900], *records]),
        "length.warc": b"".join([*records[:50], bad_length_record, *records[50:]]),
        "member.warc.gz": b"".join(
            [
                *members[:50],
                members[0][:200] + bytes(300) + members[0][500:],
                *members[50:],
            ]
        ),
        "huge.warc": b"".join([oversized_record, *records]),
    }
    create_files(tmp_path, archives)
    rows = read_archives(spark, str(tmp_path), max_record_bytes=10**6).collect()
    for name in archives:
        actual = Counter(
            row.record and bytes(row.record) for row in rows if row.path.endswith(name)
        )
        assert actual == Counter(
            [*records, oversized_record[: 10**6] if name == "huge.warc" else None]
        ), name


class _VisibleTextParser(HTMLParser):
    def __init__(self, source: str) -> None:
        super().__init__()
        self.pieces, self._hidden_by = [], None
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        self._hidden_by = self._hidden_by or (
            tag if tag in ("script", "style", "template", "title") else None
        )

    def handle_endtag(self, tag):
        self._hidden_by = None if tag == self._hidden_by else self._hidden_by

    def handle_data(self, data):
        self.pieces += [] if self._hidden_by else data.split()


def test_extracted_text_matches_stdlib_parser_on_sample_data(sample_dir):
    for _, _, source in read_table_rows(sample_dir, "pages"):
        assert "".join(parse_html(source).text.split()) == "".join(
            _VisibleTextParser(source).pieces
        )
