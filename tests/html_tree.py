"""A minimal element tree built on ``html.parser``, used as a reference implementation for the page scanner."""

from collections.abc import Iterator
from html.parser import HTMLParser

from hashmark.operators.markup import Selector

_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Element | str] = []

    def matches(self, selector: Selector) -> bool:
        classes = self.attributes.get("class", "").split()
        return (
            self.tag == selector.tag
            and all(name in classes for name in selector.classes.split())
            and all(
                self.attributes.get(name) == value
                for name, value in selector.attributes
            )
        )

    def select(self, selector: Selector) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                if child.matches(selector):
                    yield child
                yield from child.select(selector)

    def is_inside(self, selector: Selector) -> bool:
        return self.parent is not None and (
            self.parent.matches(selector) or self.parent.is_inside(selector)
        )

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def first_text(self, selector: Selector) -> str | None:
        return next((element.text() for element in self.select(selector)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("", {}, None)

    def handle_starttag(self, tag, attributes):
        element = Element(
            tag,
            {name: value or "" for name, value in reversed(attributes)},
            self.current,
        )
        self.current.children.append(element)
        if tag not in _VOID_TAGS:
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.tag != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root
