"""Parse HTML, including malformed HTML, into well-nested block elements and text nodes.

Inline tags only split character data, so they produce no token. Scripts, styles and comments are
skipped, and omitted end tags are inferred as in a browser.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

from roadledger.llm.furniture import BLOCK_TAGS, BOILERPLATE_TAGS, MARKS, describe

TEXT, LINK_TEXT = "#text", "#link"

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_DOCUMENT_TAGS = frozenset(("body", "head", "html"))
_CODE_TAGS = frozenset(("code", "pre"))

# Each rule is (tags to close, scope boundaries). A start tag closes the innermost open element in
# the first set, unless a boundary element is open inside it.
_CELL_END_RULE = ({"td", "th"}, {"tr", "table"})
_DEFINITION_END_RULE = ({"dd", "dt"}, {"dl"})
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    "td": _CELL_END_RULE,
    "th": _CELL_END_RULE,
    "dd": _DEFINITION_END_RULE,
    "dt": _DEFINITION_END_RULE,
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: =\s*"[^"]*+" | =\s*'[^']*+' | [^>] )*+) >?
           | !--.*?(?:-->|\Z)
           | [!?][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_BOILERPLATE_ATTRIBUTE_PATTERN = re.compile(
    r"class|id|role|hidden|style", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """An element with its children, or a text node with its index (`place`) in document order.

    Attributes:
        label: The tag, prefixed with any boilerplate marker, or `TEXT` or `LINK_TEXT`.
        name: The element's first class or id, without digits.
        shape: A hash of the labels from here to the first text node, used to distinguish siblings.
    """

    label: str
    name: str = ""
    shape: int = 0
    children: list[Node] = field(default_factory=list)
    text: str = ""
    place: int = -1


def parse(html: str) -> Node:
    """Parse a page into a tree of arbitrary depth, omitting elements that contain no text.

    Text nodes have entities decoded and whitespace trimmed and collapsed, and are never empty.
    """
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        closing_slash, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in _RAW_TEXT_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE).search(
                html, position
            )
            position = end_match.start() if end_match else len(html)
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._root = Node("#page")
        self._open: list[tuple[str, Node]] = [("", self._root)]
        self._open_at: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._link_depth = 0
        self._texts = 0
        self._in_code = False

    def add_text(self, raw: str) -> None:
        self._pieces.append(_decode_entities(raw))
        if self._in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        if tag == "a":
            self._in_link, self._link_depth = "href" in attributes.lower(), len(
                self._open
            )
        is_block, label, name = tag in BLOCK_TAGS, tag, ""
        self._in_code = tag in _CODE_TAGS or self._in_code and not is_block
        if tag in BOILERPLATE_TAGS or _BOILERPLATE_ATTRIBUTE_PATTERN.search(attributes):
            label, name = describe(
                tag, attributes, self._in_code or bool(self._open_at.get("pre"))
            )
        if not is_block and (tag in _DOCUMENT_TAGS or attributes.endswith("/")):
            return
        if is_block or label[0] in MARKS:
            self._end_text()
            if is_block:
                self._end_implied(tag)
            self._push(tag, Node(label, name))
        elif self._open_at.get(tag):
            # Prevent this inline element's end tag from closing the enclosing boilerplate element.
            self._push(tag, None)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        self._in_code &= tag not in _CODE_TAGS
        depth = self._innermost({tag})
        if (
            tag in BLOCK_TAGS
            or depth
            and self._open[depth][1] is not self._open[depth - 1][1]
        ):
            self._end_text()
        if depth:
            self._close_from(depth)

    def finish(self) -> Node:
        self._end_text()
        return self._root

    def _push(self, tag: str, node: Node | None) -> None:
        self._open_at.setdefault(tag, []).append(len(self._open))
        self._open.append((tag, node or self._open[-1][1]))

    def _end_implied(self, tag: str) -> None:
        if paragraph_depths := self._open_at.get("p"):
            self._close_from(paragraph_depths[-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, boundary_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > boundary_depth:
                self._close_from(close_depth)

    def _innermost(self, tags: set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._open_at.get(tag))),
            default=0,
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_at[self._open.pop()[0]].pop()
        self._in_link &= depth >= self._link_depth

    def _end_text(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            label = LINK_TEXT if 3 * self._link_chars > 2 * len(text) else TEXT
            self._attach(Node(label, text=text, place=self._texts))
            self._texts += 1
        self._pieces, self._link_chars = [], 0

    def _attach(self, node: Node) -> None:
        """Attach a text node to the tree, along with any open ancestors not yet attached."""
        node.shape = xxhash.xxh32_intdigest(node.label.encode())
        for _, parent in reversed(self._open):
            if parent is node:
                continue
            parent.children.append(node)
            if len(parent.children) > 1:
                return
            parent.shape = xxhash.xxh32_intdigest(
                parent.label.encode(errors="replace"), node.shape
            )
            node = parent


def _decode_entities(raw: str) -> str:
    """Decode character references, replacing decimal ones of 100 or more digits with U+FFFD."""
    return unescape(re.sub(r"&#\d{100,};?", "�", raw)) if "&" in raw else raw
