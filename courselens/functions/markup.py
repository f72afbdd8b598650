"""HTML parsing for saved pages.

Saved pages are not valid XML, so Spark's ``xpath`` cannot parse them. This helper runs on executors, one page at a
time, using the standard library's lenient HTML parser.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from html.parser import HTMLParser

from pyspark import cloudpickle

# HTML void elements, which have no content and no end tag.
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}


class Element:
    """An HTML element with its tag, attributes, direct text nodes and position in the page.

    ``start`` and ``end`` are the offsets of its content in the page text. ``followers_from`` is the index of the
    first element that starts after this one is closed.
    """

    def __init__(self, tag: str, attributes: dict[str, str], start: int):
        self.tag = tag
        self.attributes = attributes
        self.own_texts: list[str] = []
        self.start = self.end = start
        self.followers_from = 0


class Page(HTMLParser):
    """A parsed HTML page, with ``elements`` in document order and ``text`` excluding the content of hidden tags.

    An end tag also closes any unclosed descendants, and unmatched end tags are ignored. Elements still open at the
    end of the input are closed implicitly.
    """

    def __init__(self, html: str, hidden_tags: tuple[str, ...]):
        super().__init__()
        self.elements: list[Element] = []
        self._hidden_tags = hidden_tags
        self._open: list[Element] = []
        self._open_tags: Counter[str] = Counter()
        self._node: list[str] = []
        self._texts: list[str] = []
        self._length = 0
        # The parser raises on numeric entities with thousands of digits. Truncate to eight, already beyond Unicode.
        self.feed(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", html))
        # Drop a truncated trailing tag or comment, as browsers do, instead of parsing it as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_through(None)
        self.text = "".join(self._texts)

    def handle_starttag(self, tag, attrs):
        self._end_text_node()
        element = Element(
            tag, {name: value or "" for name, value in reversed(attrs)}, self._length
        )
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in _VOID_TAGS:
            self._close_through(tag)

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            self._close_through(tag)

    def handle_data(self, data):
        self._node.append(data)

    def handle_comment(self, data):
        self._end_text_node()

    def parse_marked_section(self, i, report=1):
        """Parse '<![...>' as a comment, as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _end_text_node(self) -> None:
        node_text, self._node = "".join(self._node), []
        if node_text and self._open:
            self._open[-1].own_texts.append(node_text)
            if not any(self._open_tags[tag] for tag in self._hidden_tags):
                self._texts.append(node_text)
                self._length += len(node_text)

    def _close_through(self, tag: str | None) -> None:
        self._end_text_node()
        while self._open:
            element = self._open.pop()
            element.end, element.followers_from = self._length, len(self.elements)
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
