import random
import time

import pytest
from pyspark.sql import functions as F

from hashmark.operators.columns import create_local_dataframe
from hashmark.operators.markup import (
    Selector,
    extract_card_contents,
    extract_nested_texts,
)
from tests import html_tree

BOX = Selector("div", "box open")
ITEM = Selector("span", "item")
TITLE = Selector("a")
CELL = Selector("li")
CARD_SELECTOR = Selector("div", "box", (("id", "a b"),))

# Synthetic HTML fragments, both well-formed and malformed, used to generate random pages.
HTML_FRAGMENTS = [
    *[
        '<div class="box open">',
        "<DIV id='a b' CLASS='open wide box'>",
        '<div class=box id="a&#32;b">',
        "<div>",
    ],
    *[
        '<span class="item">',
        "<span title='1 > 0' class=item>",
        '<span class="item"/>',
        '<span class="items">',
    ],
    *[
        "<a href=/x/>",
        "<a>",
        "<li>",
        "<LI\nhidden>",
        "<ul>",
        "<b>",
        "<br>",
        "<img src='x'/>",
    ],
    *[
        "</div>",
        "</span>",
        "</span >",
        "</a>",
        "</LI>",
        "</ul>",
        "</b>",
        "</br>",
        "</p>",
    ],
    *[
        '<!-- <span class="item">no</span> -->',
        "<script>'<div class=\"box open\"></span>'</script>",
        "<!DOCTYPE html>",
    ],
    *[
        "<style>a > b {}</style>",
        "text",
        " ",
        "\n",
        "1 < 2",
        "&amp;lt;",
        "&minus;5",
        "&#x27;",
        "&nbsp;",
        "R&D ",
        "ø",
    ],
]


def evaluate_on_pages(spark, pages, column):
    df = create_local_dataframe(spark, enumerate(pages), "id int, html string")
    return [
        row.found
        for row in df.select("id", column.alias("found")).orderBy("id").collect()
    ]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(5)
    return [
        None,
        "",
        *(
            "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(1, 60)))
            for _ in range(3000)
        ),
    ]


def test_nested_texts_match_reference_parser(spark, pages):
    expected = [
        [
            item.text()
            for item in html_tree.parse(page).select(ITEM)
            if item.is_inside(BOX)
        ]
        for page in pages
    ]
    assert sum(map(len, expected)) > 500
    assert (
        evaluate_on_pages(spark, pages, extract_nested_texts(F.col("html"), BOX, ITEM))
        == expected
    )


def test_card_contents_match_reference_parser(spark, pages):
    def parse_card(card):
        return [title.text() for title in card.select(TITLE)], [
            (cell.first_text(ITEM),) for cell in card.select(CELL)
        ]

    expected = [
        next(map(parse_card, html_tree.parse(page).select(CARD_SELECTOR)), None)
        for page in pages
    ]
    assert (
        evaluate_on_pages(
            spark,
            pages,
            extract_card_contents(
                F.col("html"), CARD_SELECTOR, TITLE, CELL, {"item": ITEM}
            ),
        )
        == expected
    )


@pytest.mark.parametrize(
    "end", ["", "<b", '<span class="it', "</spa", "<!-- note", "<script>let a", "<!DOC"]
)
def test_handles_truncated_html(spark, end):
    page = f'<div class="box open"><span class="item">kept{end}'
    assert evaluate_on_pages(
        spark, [page], extract_nested_texts(F.col("html"), BOX, ITEM)
    ) == [["kept"]]


def test_parses_pathological_html_in_linear_time(spark):
    n = 100_000
    pages = [
        "<b>" * n + "</i>" * n,
        "<a " * n,
        "<a x='" * n,
        "<!--" * n,
        "<script " * n,
        "<script>" + "</script " * n,
    ]
    start_time = time.monotonic()
    assert evaluate_on_pages(
        spark, pages, extract_nested_texts(F.col("html"), BOX, ITEM)
    ) == [[]] * len(pages)
    assert time.monotonic() - start_time < 20
