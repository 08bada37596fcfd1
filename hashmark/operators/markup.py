"""Column functions that extract the text of selected elements from stored HTML pages.

Spark's XPath functions require well-formed XML, so pages are parsed in Arrow batches instead. The parser builds no
DOM tree and accepts any input: scripts, styles and comments are skipped, unmatched end tags are ignored, and an
unclosed element ends with its parent or the page.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

# HTML's void elements, which have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches all non-text markup. Only tags are captured, and there is no backtracking, so matching takes linear time.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)                                           # a comment
           | script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*>?|\Z)        # a script with its content
           | style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*>?|\Z)          # a style sheet with its content
           | (/?[a-z](?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)>     # a tag, whose quoted values may hold ">"
           | /?[a-z].*                                                  # a tag that the end of the page cut off
           | [!?/][^>]*>?                                               # a doctype or the like
         )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)

# Matches an attribute with a double-quoted, single-quoted, unquoted or absent value, or a self-closing tag's slash.
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z""", re.ASCII
)

# Extracted data uses far more memory as Python objects than in Arrow, so pages are processed in small batches.
_PAGE_BATCH_SIZE = 100

# An element's start and end indices in its page's token list.
Span = list[int]


class Selector(NamedTuple):
    """Matches the elements with this tag, all of these space-separated classes, and these attribute values."""

    tag: str
    classes: str = ""
    attributes: tuple[tuple[str, str], ...] = ()

    def matches(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an element with the given lowercase tag and attributes matches this selector."""
        has_classes = set(self.classes.split()) <= set(
            attributes.get("class", "").split()
        )
        return (
            tag == self.tag
            and has_classes
            and set(self.attributes) <= attributes.items()
        )


class _ParsedPage(NamedTuple):
    """A page split into alternating text and tag tokens, with each selector's matches in document order."""

    pieces: list[str | None]
    found: dict[Selector, list[Span]]

    def inside(self, parent: Span, selector: Selector) -> list[Span]:
        spans = self.found[selector]
        return spans[
            bisect_left(spans, [parent[0] + 1]) : bisect_left(spans, [parent[1]])
        ]

    def text(self, element: Span) -> str:
        return "".join(map(unescape, self.pieces[element[0] + 1 : element[1] : 2]))

    def first_text(self, parent: Span, selector: Selector) -> str | None:
        return next(map(self.text, self.inside(parent, selector)), None)


class _Tag(NamedTuple):
    """A parsed tag. Start tags open an element, end tags close one, and void or self-closing tags do both."""

    name: str
    opens: bool
    closes: bool
    matched_by: list[Selector]


def _parse_tag(selectors: set[Selector], source: str) -> _Tag:
    name_match = _TAG_NAME.match(source)
    name = name_match[1].lower()
    if source.startswith("/"):
        return _Tag(name, opens=False, closes=True, matched_by=[])
    attribute_matches = _ATTRIBUTE.findall(source, name_match.end())
    attributes = {
        key.lower(): unescape("".join(value))
        for key, *value, _ in reversed(attribute_matches)
    }
    is_self_closing = name in _VOID_TAGS or any(
        slash for *_, slash in attribute_matches
    )
    matched_by = [
        selector for selector in selectors if selector.matches(name, attributes)
    ]
    return _Tag(name, opens=True, closes=is_self_closing, matched_by=matched_by)


def _parse_page(html: str, parse_tag: Callable[[str], _Tag]) -> _ParsedPage:
    page = _ParsedPage(_MARKUP.split(html), defaultdict(list))
    open_elements: list[tuple[str, Span]] = []
    open_counts: dict[str, int] = defaultdict(int)
    page_end = len(page.pieces)
    for position in range(1, page_end, 2):
        source = page.pieces[position]
        if source is None:
            continue
        name, opens, closes, matched_by = parse_tag(source)
        if opens:
            span = [position, page_end]
            open_elements.append((name, span))
            open_counts[name] += 1
            for selector in matched_by:
                page.found[selector].append(span)
        closed_tag = None
        while closes and closed_tag != name and open_counts[name]:
            closed_tag, span = open_elements.pop()
            open_counts[closed_tag] -= 1
            span[1] = position
    return page


def _read_pages(
    pages: pa.Array,
    selectors: Sequence[Selector],
    extract: Callable,
    result_type: pa.DataType,
) -> pa.Array:
    # Pages repeat the same few tags, so cache parsed tags for each Arrow batch.
    parse_tag = lru_cache(maxsize=4096)(partial(_parse_tag, set(selectors)))
    batches = (
        pages.slice(start, _PAGE_BATCH_SIZE)
        for start in range(0, len(pages) or 1, _PAGE_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [
            pa.array(
                [extract(_parse_page(page.as_py() or "", parse_tag)) for page in batch],
                result_type,
            )
            for batch in batches
        ]
    )


def _map_pages(
    html: Column,
    selectors: Sequence[Selector],
    extract: Callable,
    result_type: pa.DataType,
) -> Column:
    @F.arrow_udf(from_arrow_type(result_type))
    def scan_pages(pages: pa.Array) -> pa.Array:
        return _read_pages(pages, selectors, extract, result_type)

    return scan_pages(html)


def extract_nested_texts(html: Column, container: Selector, item: Selector) -> Column:
    """Extract the text of every ``item`` nested in any ``container``, in document order."""

    def extract(page: _ParsedPage) -> list[str]:
        texts, previous_end = [], 0
        for span in page.found[container]:
            if span[0] >= previous_end:
                texts += map(page.text, page.inside(span, item))
                previous_end = span[1]
        return texts

    return _map_pages(html, [container, item], extract, pa.list_(pa.string()))


def extract_card_contents(
    html: Column,
    card: Selector,
    title: Selector,
    cell: Selector,
    fields: dict[str, Selector],
) -> Column:
    """Extract the ``titles`` and ``cells`` of the first ``card``, or null if no card matches.

    Each title is a string. Each cell is a struct holding the text of each field's first match within that cell.
    """

    def extract(page: _ParsedPage) -> dict | None:
        if not page.found[card]:
            return None
        first_card = page.found[card][0]
        return {
            "titles": [page.text(span) for span in page.inside(first_card, title)],
            "cells": [
                {name: page.first_text(span, field) for name, field in fields.items()}
                for span in page.inside(first_card, cell)
            ],
        }

    cell_type = pa.struct({name: pa.string() for name in fields})
    result_type = pa.struct(
        {"titles": pa.list_(pa.string()), "cells": pa.list_(cell_type)}
    )
    return _map_pages(html, [card, title, cell, *fields.values()], extract, result_type)
