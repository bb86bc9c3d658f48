"""Slow reference HTML extraction, using a DOM tree built with the standard library's parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_TAGS = {"br", "hr", "img", "input", "link", "meta"}


@dataclass
class Element:
    tag: str
    attributes: dict
    ancestors: list
    children: list = field(default_factory=list)

    def has(self, *classes):
        return set(classes) <= set((self.attributes.get("class") or "").split())

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self):
        if self.tag in ("script", "style"):
            return ""
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", {}, [])]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs), list(self.open))
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].children.append(data)


def elements(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return list(builder.open[0].descendants())


def extract_notice_links(html):
    blocks = [element for element in elements(html) if element.has("abstract")]
    descendants = blocks[0].descendants() if blocks else []
    hrefs = [
        element.attributes.get("href") or ""
        for element in descendants
        if element.tag == "a"
    ]
    return [href for href in hrefs if href.endswith(".pdf")]


def extract_offer_texts(html):
    nodes = elements(html)
    prices = [
        e for e in nodes if e.tag == "div" and e.has("badge__label", "label--price")
    ]
    spans = [e for e in nodes if prices and e.tag == "span" and e.has("mileage")]
    mileages = [
        e
        for e in spans
        if any(ancestor.has("info", "mileageDate") for ancestor in e.ancestors)
    ]
    return tuple(
        [" ".join(e.text().split()) for e in matches] for matches in (prices, mileages)
    )
