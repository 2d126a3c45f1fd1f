"""Parse HTML into flat lists of text runs and elements, with a subtree hash for each element."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
UNRENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)

# Start tag -> (open tags it implicitly closes, scope tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "a": (("a",), ()),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
_PARAGRAPH_SCOPE_TAGS = ("button", *UNRENDERED_TAGS)

# Truncating these to 20 digits avoids Python's int conversion limit and keeps overflows out of range.
_OVERLONG_CHAR_REF = re.compile("&#([0-9]{21,})")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``subtree`` hashes its tags and text, ignoring attributes and whitespace."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    subtree: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    has_title: bool = False
    content: list[str] = field(default_factory=list)


class TextRun(NamedTuple):
    """A text node directly under ``element``. Runs with the same ``block`` form one line."""

    element: Element
    block: int
    text: str


def parse_page(html: str) -> tuple[list[Element], list[TextRun]]:
    """Return the elements in pre-order from a synthetic root, and the rendered text runs in order."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHAR_REF.sub(lambda match: "&#0" + match[1].lstrip("0")[:20], html)
    )
    builder.close()
    builder.end_from(0)
    return builder.elements, builder.runs


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [Element("", {}, None)]
        self.runs: list[TextRun] = []
        self._open = self.elements.copy()
        self._depths: dict[str, list[int]] = defaultdict(list, {"": [0]})
        self._unrendered = 0
        self._block = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._block += 1
            self._end_nearest(("p",), _PARAGRAPH_SCOPE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self.elements.append(Element(tag, dict(attrs), self._open[-1]))
            self._depths[tag].append(len(self._open))
            self._open.append(self.elements[-1])
            self._unrendered += tag in UNRENDERED_TAGS

    def handle_endtag(self, tag):
        scope_tags = BLOCK_TAGS if tag in FORMATTING_TAGS else ()
        self._end_nearest(HEADING_TAGS if tag in HEADING_TAGS else (tag,), scope_tags)

    def handle_data(self, data):
        if not self._unrendered:
            element = self._open[-1]
            self.runs.append(TextRun(element, self._block, data))
            element.content.append(normalized := "".join(data.split()))
            element.chars += len(normalized)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def end_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            self._unrendered -= element.tag in UNRENDERED_TAGS
            self._block += element.tag in BLOCK_TAGS
            serialized = f"<{element.tag}>{''.join(element.content)}".encode(
                errors="replace"
            )
            element.subtree = xxhash.xxh3_64_intdigest(serialized) >> 1
            element.content.clear()
            element.has_title |= element.tag == "h1"
            if element.tag == "a" and "href" in element.attributes:
                element.links, element.link_chars = 1, element.chars
            if (parent := element.parent) and element.chars:
                parent.content.append(f"<{element.subtree}>")
                parent.chars += element.chars
                parent.link_chars += element.link_chars
                parent.links += element.links
                parent.has_title |= element.has_title

    def _end_nearest(self, tags, scope_tags) -> None:
        depth = self._innermost(tags)
        if depth and (
            depth == len(self._open) - 1 or depth > self._innermost(scope_tags)
        ):
            self.end_from(depth)

    def _innermost(self, tags) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0, without a tree walk."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth
