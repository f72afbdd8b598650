"""Read and write web archives (WARC, ISO 28500) as DataFrames with one serialised binary ``record`` per row."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from courselens.sources.listing import repartition_by_size, list_files
from courselens.sources.scratch import materialize, write_with_metrics
from courselens.sources.task_files import TaskFileSystem, flat_map_files

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_RECORD_END = b"\r\n\r\n"
_RECORD_START = b"WARC/"
_RECORD_HEAD = re.compile(rb"WARC/[\d.]+\r?\n(?:(?!WARC/)[^\r\n][^\n]*+\n)*+\r?\n")
_AFTER_BLOCK = re.compile(rb"\r?\n\r?\n|\s*(?:WARC/|\Z)")
GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES, _BATCH_BYTES = 64 << 10, 4 << 20


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, preserving header order, case and duplicates. Without a blank line, the body is empty."""
        head, body = (*_BLANK_LINE.split(data, maxsplit=1), b"")[:2]
        first_line, *lines = _FOLDED_LINE.sub(" ", head.decode(errors="replace")).split(
            "\n"
        )
        fields = [line.partition(":") for line in lines]
        return cls(
            first_line.strip(),
            [(name.strip(), value.strip()) for name, colon, value in fields if colon],
            body,
        )

    def header(self, name: str) -> str | None:
        """Return the first value of a header, or None if it is missing. ``name`` must be lowercase."""
        return next((value for key, value in self.headers if key.lower() == name), None)

    def declared_length(self) -> int | None:
        """The ``Content-Length``, if it is a number."""
        length = self.header("content-length") or ""
        return int(length) if re.fullmatch("0*[0-9]{1,18}", length) else None


def format_record(headers: dict[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting empty headers and setting ``Content-Length``."""
    fields = headers | {"Content-Length": str(len(block))}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value),
    ]
    return b"".join(["\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END])


def compute_digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def is_digest_mismatch(declared_digest: str | None, data: bytes) -> bool:
    """Return True if a base32 or hex digest does not match the data. Missing or unsupported digests return False."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual_digest = hashlib.new(algorithm, data).digest()
    return value.rstrip("=") not in (
        actual_digest.hex(),
        base64.b32encode(actual_digest).decode().lower().rstrip("="),
    )


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read a directory of plain or gzipped archives of any size into ``path`` and ``record`` columns.

    Each task streams its files, buffering one record at a time. Each corrupt region yields a null record, and
    reading resumes at the next valid record. Records larger than ``max_record_bytes`` are truncated, which can be
    detected from their ``Content-Length``.
    """

    def read_records(fs: TaskFileSystem, archive: dict) -> Iterator[dict]:
        with fs.open(archive["path"]) as file:
            chunks = chain(
                [first_chunk := file.read(_READ_BYTES)],
                iter(lambda: file.read(_READ_BYTES), b""),
            )
            for record in _split_records(
                gunzip(chunks) if first_chunk.startswith(GZIP_MAGIC) else chunks,
                max_record_bytes,
            ):
                yield {"record": record}

    visible_files = list_files(spark, path).filter(
        ~col("relative_path").rlike(r"(?:\A|/)[._]")
    )
    archives, metrics = write_with_metrics(
        visible_files, materialize, bytes=F.sum("length")
    )
    return flat_map_files(
        repartition_by_size(archives.select("path"), metrics["bytes"] or 0),
        read_records,
        "record binary",
    )


def gunzip(chunks: Iterable[bytes]) -> Iterator[bytes | None]:
    """Decompress multi-member gzip data in bounded chunks. On corrupt data, yield None and skip to the next member."""
    pending, decompressor = b"", None
    for chunk in chunks:
        pending += chunk
        while pending and (decompressor or len(pending) >= len(GZIP_MAGIC)):
            if not decompressor and (start := pending.find(GZIP_MAGIC)):
                pending = pending[start if start > 0 else 1 - len(GZIP_MAGIC) :]
                yield None
                continue
            decompressor = decompressor or zlib.decompressobj(zlib.MAX_WBITS | 16)
            try:
                yield decompressor.decompress(pending, _BATCH_BYTES)
                pending, decompressor = (
                    (decompressor.unused_data, None)
                    if decompressor.eof
                    else (decompressor.unconsumed_tail, decompressor)
                )
            except zlib.error:
                pending, decompressor = pending[1:], None
                yield None
    if decompressor:
        yield decompressor.flush()
        if not decompressor.eof:
            yield None


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null records to a new directory, one archive per partition."""
    # Spark's text writer passes bytes through unchanged and appends a line separator, so strip each record's last CRLF.
    trimmed_record = expr("CAST(substring(record, 1, length(record) - 2) AS string)")
    records.filter("record IS NOT NULL").select(trimmed_record).write.text(
        path, compression, lineSep="\r\n"
    )


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of a few megabytes. The last field of each row must be the serialised record."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema=schema)


def _split_records(
    chunks: Iterator[bytes | None], max_bytes: int
) -> Iterator[bytes | None]:
    """Split a byte stream into records, yielding None for each corrupt region.

    Uses ``Content-Length`` wherever it is valid, since a block may itself contain data that looks like a record.
    """
    buffer, is_corrupt = bytearray(), False

    def fill_buffer(size: int) -> bool:
        for chunk in chunks if len(buffer) < size else ():
            buffer.extend(b"\0" if chunk is None else chunk)
            if len(buffer) >= size:
                break
        return len(buffer) >= size

    while fill_buffer(_BATCH_BYTES) or buffer.strip():
        del buffer[: re.match(rb"\s*", buffer).end()]
        header_match = _RECORD_HEAD.match(buffer)
        length = (
            header_match and Message.parse(bytes(header_match[0])).declared_length()
        )
        end = 0 if length is None else header_match.end() + length
        fill_buffer(min(end, max_bytes) + len(_RECORD_END + _RECORD_START))
        is_oversized = min(end, len(buffer)) > max_bytes
        if is_oversized or (0 < end <= len(buffer) and _AFTER_BLOCK.match(buffer, end)):
            yield bytes(
                buffer[:max_bytes] if is_oversized else buffer[:end] + _RECORD_END
            )
            while end > len(buffer) and fill_buffer(1):
                end -= (skipped_bytes := min(end, len(buffer)))
                del buffer[:skipped_bytes]
            is_corrupt = False
        else:
            if not is_corrupt:
                yield None
            next_start = buffer.find(_RECORD_START, 1)
            end = (
                next_start
                if next_start > 0
                else max(1, len(buffer) - len(_RECORD_START))
            )
            is_corrupt = True
        del buffer[:end]
