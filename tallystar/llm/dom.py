"""Parse HTML into a tree of block elements with text blocks as leaves.

The parser accepts any string and runs in linear time: missing end tags are implied, and unmatched
end tags are ignored. Scripts, styles and comments are excluded from the text.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

# HTML elements that start a new text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Inline elements whose text is kept separate from the surrounding block.
WIDGET_TAGS = frozenset("audio button canvas label object select svg video".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_BY = {
    tag: {"p", *HEADING_TAGS, *_IMPLIED_END_TAGS.get(tag, "").split()}
    for tag in _BLOCK_TAGS
}

_MARKUP_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text block if its tag is :data:`TEXT_TAG`. Parents precede their children."""

    parent: int
    depth: int
    tag: str
    attributes: dict[str, str] | None = None
    text: str = ""
    link_chars: int = 0


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether the ``hidden`` attribute or an inline style hides the element."""
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes, with the root first and text blocks in document order.

    Within a block, character references are decoded and whitespace is collapsed. A single ``<br>``
    becomes a space, and two in a row end the block.
    """
    builder = _TreeBuilder()
    parts = _MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for is_end_tag, tag, raw_attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    return {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element and the buffered text of its current block."""

    number: int
    tag: str
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0


class _TreeBuilder:
    def __init__(self):
        self._nodes = [Node(-1, 0, "body")]
        self._open = [_OpenElement(0, "body")]
        self._open_tags: Counter[str] = Counter()
        self._in_link = self._after_break = False

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if "&" in text:
            text = unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        element.pieces.append(text)
        if not text.isspace():
            self._after_break = False
            element.link_chars += self._in_link and len(text.strip())

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            while self._open[-1].tag in _TAGS_CLOSED_BY[tag]:
                self._close()
            self._end_block()
            self._enter(tag, raw_attributes)
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self.add_text(" ")
            self._after_break = True
        elif tag not in _VOID_TAGS:
            self._in_link |= tag == "a" and "href" in raw_attributes.lower()
            maybe_hidden = "hidden" in raw_attributes or "none" in raw_attributes
            needs_node = tag in WIDGET_TAGS or (
                maybe_hidden and is_hidden(_parse_attributes(raw_attributes))
            )
            if (needs_node or self._open_tags.get(tag)) and not raw_attributes.endswith(
                "/"
            ):
                self._enter(tag, raw_attributes)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> list[Node]:
        while self._open:
            self._close()
        return self._nodes

    def _enter(self, tag: str, raw_attributes: str) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else None
        self._nodes.append(
            Node(self._open[-1].number, len(self._open), tag, attributes)
        )
        self._open.append(_OpenElement(len(self._nodes) - 1, tag))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        self._end_block()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        self._in_link &= tag not in _BLOCK_TAGS
        return tag

    def _end_block(self) -> None:
        element = self._open[-1]
        if element.pieces:
            if text := " ".join("".join(element.pieces).split()):
                link_chars = min(element.link_chars, len(text))
                self._nodes.append(
                    Node(
                        element.number,
                        len(self._open),
                        TEXT_TAG,
                        None,
                        text,
                        link_chars,
                    )
                )
            element.pieces, element.link_chars = [], 0
