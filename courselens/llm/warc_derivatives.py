"""Derive metadata (WAT) and plain-text (WET) records from crawled responses for corpus processing.

Both reference their response in ``WARC-Refers-To``, and the metadata record references the text record in
``WARC-Concurrent-To``. Their ids are derived from the response id, so a retried task writes identical bytes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courselens.llm.warc import (
    Message,
    is_digest_mismatch,
    compute_digest,
    format_record,
    to_record_batches,
)
from courselens.llm.web_pages import MAX_BODY_BYTES, Page, read_page

_FIELDS = (
    "warc_type",
    "record_id",
    "refers_to",
    "target_uri",
    "source_digest",
    "block_digest",
    "problem",
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(
    records: DataFrame, max_body_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Build a ``metadata`` row for each response in ``record``, plus a ``conversion`` row for HTML or plain text.

    The metadata is JSON containing all WARC and HTTP headers in order, the digests, and the page's title, meta tags
    and links. The conversion is the full visible text, which may be empty. Other record types are skipped,
    duplicate records produce identical rows, and other columns are ignored. No shuffle is required.

    Malformed records never fail the job. A response that is truncated, fails digest validation or cannot be decoded
    is processed on a best-effort basis and flagged in ``problem``. A missing record id is derived from the content.
    Null or non-WARC input produces a row with only ``problem`` set.

    Args:
        max_body_bytes: maximum decompressed body size. A compressed body that exceeds it is treated as a
            decompression bomb: it is reported in ``problem`` and not parsed.

    Returns:
        ``warc_type``, ``record_id``, ``refers_to``, ``target_uri``, the response's payload digest as
        ``source_digest``, the new record's ``block_digest``, ``problem``, and the serialised ``record``.
    """
    schema = pa.schema(
        [*((name, pa.string()) for name in _FIELDS), ("record", pa.binary())]
    )

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = (
            record.as_py() or b"" for batch in batches for record in batch["record"]
        )
        yield from to_record_batches(
            (
                row
                for data in raw_records
                for row in _derive_records(data, max_body_bytes)
            ),
            schema,
        )

    columns_ddl = ", ".join(f"{name} string" for name in _FIELDS)
    return records.select(col("record").cast("binary")).mapInArrow(
        derive_partition, f"{columns_ddl}, record binary"
    )


def _derive_records(data: bytes, max_body_bytes: int) -> Iterator[tuple]:
    source = Message.parse(data)
    length = source.declared_length()
    if length is None or not source.first_line.startswith("WARC/"):
        yield None, None, None, None, None, None, "not a WARC record", None
        return
    if source.header("warc-type") != "response":
        return

    block = source.body[:length]
    response = (
        Message.parse(block) if block.startswith(b"HTTP/") else Message("", [], block)
    )
    page, problems = _inspect_response(source, block, response, max_body_bytes)
    source_id = source.header("warc-record-id") or _derive_record_id(
        compute_digest(data), "response"
    )
    payload_digest = source.header("warc-payload-digest") or compute_digest(
        response.body
    )
    target_uri = source.header("warc-target-uri")
    date = source.header("warc-date")

    def build_row(
        warc_type: str, record_id: str, content: str, concurrent_id: str | None = None
    ) -> tuple:
        encoded = content.encode(errors="replace")
        digest = compute_digest(encoded)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Target-URI": target_uri,
            "WARC-Date": date,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Block-Digest": digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        problem = "; ".join(problems) or None
        return (
            warc_type,
            record_id,
            source_id,
            target_uri,
            payload_digest,
            digest,
            problem,
            format_record(headers, encoded),
        )

    text_id = _derive_record_id(source_id, "conversion") if page else None
    envelope = _build_wat_envelope(source, block, response, payload_digest, page)
    yield build_row(
        "metadata",
        _derive_record_id(source_id, "metadata"),
        json.dumps(envelope, ensure_ascii=False),
        text_id,
    )
    if page:
        yield build_row("conversion", text_id, page.text)


def _inspect_response(
    source: Message, block: bytes, response: Message, max_bytes: int
) -> tuple[Page | None, list[str]]:
    checks = {
        "the record is cut short": len(block) < source.declared_length(),
        "wrong block digest": is_digest_mismatch(
            source.header("warc-block-digest"), block
        ),
        "wrong payload digest": is_digest_mismatch(
            source.header("warc-payload-digest"), response.body
        ),
    }
    problems = [problem for problem, failed in checks.items() if failed]
    try:
        page = read_page(response, max_bytes) if response.first_line else None
    except ValueError as error:
        return None, [*problems, str(error)]
    return page, problems + (page.problems if page else [])


def _build_wat_envelope(
    source: Message,
    block: bytes,
    response: Message,
    payload_digest: str,
    page: Page | None,
) -> dict:
    """Build a WAT-style envelope, but with headers as lists of name-value pairs to preserve duplicates."""
    http_metadata = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(" ", 2))
        ),
        "Headers": response.headers,
        "Entity-Length": len(response.body),
        "Entity-Digest": payload_digest,
    }
    if page:
        http_metadata["HTML-Metadata"] = {
            "Head": {"Title": page.title, "Metas": page.metas},
            "Links": page.links,
        }
    payload = {
        "Block-Digest": source.header("warc-block-digest") or compute_digest(block),
        "HTTP-Response-Metadata": http_metadata,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.headers,
        "Payload-Metadata": payload,
    }
    return {"Envelope": envelope}


def _derive_record_id(source_key: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_key}#{warc_type}').urn}>"
