"""Extraction of HTML elements from saved dashboard pages, used to find selectors for the dashboard's controls."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import format_string, left, lit, replace

from courselens.functions.markup import Page
from courselens.functions.text import WHITE_SPACE
from courselens.sources.files import repartition_for_parsing

# Format of an inventory line, and the length to which element text is truncated.
ENTRY_FORMAT = "[%s] TAG: <%s> | ARIA: '%s' | TITLE: '%s' | TEXT: '%s'"
MAX_TEXT_LENGTH = 60

# The role and CSS class of items in an expanded list, and the label of the list's first option.
_LIST_ITEM_ROLE = "checkbox"
_LIST_ITEM_CLASS = "tab-tv-node"
_SELECT_ALL_LABEL = "(All)"

_ROWS_PER_BATCH = 10_000


def build_element_inventory(pages: DataFrame) -> DataFrame:
    """List each page's labelled, titled, clickable or text-bearing elements, with a printable ``entry``.

    ``idx`` is assigned before elements with no label, title or text are filtered out, so it may have gaps.
    """
    non_whitespace = re.compile(f"[^{WHITE_SPACE}]")

    def iter_inventory_rows(page: Page) -> Iterator[tuple]:
        selected = (
            element
            for element in page.elements
            if element.attributes.keys() & {"aria-label", "title"}
            or element.attributes.get("role") == "button"
            or (element.own_texts and element.own_texts[0].strip(" \t\r\n"))
        )
        for idx, element in enumerate(selected):
            first_match = non_whitespace.search(page.text, element.start, element.end)
            start = first_match.start() if first_match else element.end
            text = page.text[start : min(start + MAX_TEXT_LENGTH, element.end)]
            if not non_whitespace.search(page.text, start + len(text), element.end):
                text = text.rstrip(WHITE_SPACE)
            yield idx, element.tag, element.attributes.get(
                "aria-label", ""
            ), element.attributes.get("title", ""), text

    column_types = {
        "idx": "int",
        "tag": "string",
        "aria": "string",
        "title": "string",
        "text": "string",
    }
    return (
        _explode_pages(
            pages, ("head", "script", "style"), iter_inventory_rows, column_types
        )
        .withColumn(
            "text", left(replace("text", lit("\n"), lit(" | ")), lit(MAX_TEXT_LENGTH))
        )
        .where("aria != '' OR title != '' OR text != ''")
        .withColumn("entry", format_string(ENTRY_FORMAT, *column_types))
    )


def extract_list_items(pages: DataFrame, substring: str = "") -> DataFrame:
    """Return the ``text`` and ``position`` of each candidate item of an expanded list that contains ``substring``."""

    def iter_list_items(page: Page) -> Iterator[tuple]:
        start_positions = (
            element.followers_from
            for element in page.elements
            if _SELECT_ALL_LABEL in element.own_texts
        )
        list_start = min(start_positions, default=len(page.elements))
        for position, element in enumerate(page.elements):
            is_item = (
                element.attributes.get("role") == _LIST_ITEM_ROLE
                or (
                    element.tag == "div"
                    and _LIST_ITEM_CLASS in element.attributes.get("class", "")
                )
                or (element.tag == "span" and position >= list_start)
            )
            if is_item and page.text.find(substring, element.start, element.end) >= 0:
                yield position, page.text[element.start : element.end]

    return _explode_pages(
        pages,
        ("script", "style"),
        iter_list_items,
        {"position": "int", "text": "string"},
    )


def _explode_pages(
    pages: DataFrame,
    hidden_tags: tuple[str, ...],
    extract_rows: Callable[[Page], Iterable[tuple]],
    column_types: dict[str, str],
) -> DataFrame:
    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            (page_id, *row)
            for batch in batches
            for page_id, html in zip(batch["page_id"], batch["html"])
            for row in extract_rows(Page(html, hidden_tags))
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pd.DataFrame(chunk, columns=["page_id", *column_types])

    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {"page_id": "bigint", **column_types}.items()
    )
    return repartition_for_parsing(pages.select("page_id", "html")).mapInPandas(
        parse_batches, schema
    )
