"""Extract the visible text, title and links from an HTTP response body in a single pass, tolerating invalid HTML."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from collections.abc import Iterable
from dataclasses import dataclass, field

from courselens.llm.warc import GZIP_MAGIC, Message, gunzip

MAX_BODY_BYTES = 256 << 20

_TAG_BODY = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Unclosed constructs match to the end of the page, so no part of the page is scanned twice.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|template|title)(?=[\s/>]){_TAG_BODY}(?<!/)>?(.*?)(?:</\1(?=[\s/>])[^>]*+>?|(\Z))"
    rf"|(/?[a-z][^\s/>]*+)({_TAG_BODY})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
_BINARY = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")
# Block-level elements are separated by newlines, and table cells by spaces.
_BLOCK_TAGS = (
    "address article aside blockquote br dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol option p pre section table tr ul"
)
_TAG_SEPARATORS = dict.fromkeys(_BLOCK_TAGS.split(), "\n") | {"td": " ", "th": " "}
# Maps each linking element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


@dataclass
class Page:
    """A parsed page: its text (one line per block element), title, ``meta`` tags and links.

    ``problems`` lists any reasons the text may be incomplete.
    """

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def read_page(response: Message, max_bytes: int = MAX_BODY_BYTES) -> Page | None:
    """Parse an HTML or plain-text response, or return None for other media types.

    Raises ``ValueError`` if the body cannot be decoded.
    """
    content_type = (response.header("content-type") or "text/html").lower()
    media_type = content_type.partition(";")[0].strip()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    problems: list[str] = []
    content_encoding = (response.header("content-encoding") or "identity").lower()
    is_chunked = "chunked" in (response.header("transfer-encoding") or "").lower()
    body = (
        _decode_chunked_body(response.body, problems) if is_chunked else response.body
    )
    source = _decode_body(
        (
            body
            if content_encoding == "identity"
            else _decompress_body(body, content_encoding, max_bytes, problems)
        ),
        content_type,
    )
    page = Page(source) if media_type == "text/plain" else parse_html(source)
    page.problems += problems
    return page


def parse_html(source: str) -> Page:
    """Parse possibly malformed HTML, dropping comments, scripts and styles and collapsing whitespace."""
    page = Page()
    tokens = _MARKUP.split(source.replace("\n", " "))
    text_parts = [tokens[0]]
    for hidden_tag, content, unclosed, tag, attributes, text in zip(
        *[tokens[start::6] for start in range(1, 7)]
    ):
        if tag:
            tag = tag.lower()
            text_parts.append(_TAG_SEPARATORS.get(tag.lstrip("/"), ""))
            if tag == "meta":
                page.metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES and (
                url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
        elif unclosed is not None:
            page.problems.append(
                f"the rest of the page is inside an unclosed {hidden_tag.lower()}"
            )
        elif hidden_tag and hidden_tag.lower() == "title" and page.title is None:
            page.title = _normalize_text(content)
        text_parts.append(text)
    page.text = "\n".join(
        filter(
            None, map(_normalize_text, filter(None, "".join(text_parts).split("\n")))
        )
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): html.unescape("".join(values))
        for name, *values in _ATTRIBUTE.findall(source)
    }


def _decode_chunked_body(body: bytes, problems: list[str]) -> bytes:
    """Decode chunked transfer encoding, passing through any data that is not a valid chunk.

    Some crawlers de-chunk the body but keep the header, so chunking is detected from the content.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end() and (chunks or not body[end:].strip()):
            return b"".join(chunks)
        # A first line such as 'Face' is also valid hex. Treat it as a chunk size only if another size follows at
        # the expected offset, or if the body is binary (compressed) data.
        if not chunks and not _CHUNK_SIZE.match(body, end) and not _BINARY.search(body):
            break
        chunks.append(body[size_match.end() : end])
        position = end
    if chunks or size_match:
        problems.append("the chunks break off")
    return b"".join([*chunks, body[position:]])


def _decompress_body(
    body: bytes, content_encoding: str, max_bytes: int, problems: list[str]
) -> bytes:
    """Decompress the body, detecting the format from the content since some crawlers leave a stale header."""
    decompressed, is_corrupt = bytearray(), False
    for chunk in (
        gunzip([body])
        if body.startswith(GZIP_MAGIC)
        else _decompress_chunks(body, content_encoding, max_bytes)
    ):
        decompressed += chunk or b""
        is_corrupt |= chunk is None
        if len(decompressed) > max_bytes:
            raise ValueError(f"the body inflates to more than {max_bytes} bytes")
    if is_corrupt:
        problems.append("the packed body is damaged or cut short")
    return bytes(decompressed)


def _decompress_chunks(
    body: bytes, content_encoding: str, max_bytes: int
) -> Iterable[bytes | None]:
    """Decompress zlib-wrapped or raw deflate data, since 'deflate' is used for both. Plain text is passed through."""
    is_text = not _BINARY.search(body) or body.lstrip().startswith(
        (b"<", *_BYTE_ORDER_MARKS)
    )
    for wbits in (zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(wbits)
        try:
            data = decompressor.decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data.strip():
            return [data]
        if data and not is_text and "deflate" in content_encoding:
            return [data, None]
    if not is_text:
        raise ValueError(f"cannot undo the content encoding {content_encoding}")
    return [body]


def _decode_body(body: bytes, content_type: str) -> str:
    """Decode using, in order of precedence, the BOM, the header charset, a charset in the first 1 KiB, or UTF-8."""
    bom_charset = next(
        (charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)),
        None,
    )
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(
            bom_charset or (charset_match[1] if charset_match else "utf-8"), "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode("utf-8", "replace")
    return text.removeprefix("\ufeff")
