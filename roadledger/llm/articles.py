"""Main content extraction from an HTML page using its site's wrapper.

Matching a page against the wrapper separates constant template text from slots that vary by page,
and shows how much text each slot contains across the site. The article is the element whose slots
contain the most prose, plus its headline. Constant text inside it is classified by position:
headings, cells and labels among the slots are kept, while standalone blocks are dropped as site
notices. Menus and boilerplate are also removed. If an element's name only hints at boilerplate, it
is classified by the content of its slots.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from roadledger.llm.furniture import DECLARED, HEADING_TAGS, HINTED, MARKS, NAMED
from roadledger.llm.markup import LINK_TEXT, TEXT, Node, parse
from roadledger.llm.wrappers import Pattern, match

# Per-character weights of constant text and boilerplate, relative to prose. They are nonzero
# because a site may consist of near-duplicates of a single page.
_CONSTANT_WEIGHT = 0.05
_BOILERPLATE_WEIGHT = 0.001

# Score multipliers for prose under an overridden boilerplate marker, inside an article or main
# element, and next to a headline, respectively.
_SUSPECTED_BOILERPLATE_WEIGHT = 0.5
_SEMANTIC_TAG_WEIGHT = 20
_HEADLINE_WEIGHT = 10

# Headings of sections that follow an article but are not part of it.
_TRAILING_SECTION_PATTERN = re.compile(
    r"(\d+ |reader |user )?(comments?|responses|replies)( \(\d+\))?:?|leave a (comment|reply)"
    r"|related( articles| posts| stories)?:?|advertisement|sponsored|share( this)?:?",
    re.IGNORECASE,
)

# A label for adjacent content: up to three words that aren't a sentence, or text ending in a colon.
_LABEL_PATTERN = re.compile(r"([^ ]+ ){0,2}[^ ]*[^ .!?]|.*:")

_LIST_TAGS = frozenset(("ol", "ul"))
_MAIN_CONTENT_TAGS = frozenset(("article", "main"))

# Elements whose links count as quoted text, and structured elements whose text is kept as a unit.
_QUOTE_TAGS = frozenset("blockquote figcaption pre".split())
_STRUCTURED_TAGS = frozenset("blockquote details dl figure pre table".split())

# Elements that make up prose. All other elements are treated as containers.
_PROSE_TAGS = frozenset(
    "#text #link address blockquote dd dl dt figcaption figure hgroup li p pre".split()
).union(HEADING_TAGS, _LIST_TAGS)


@dataclass(slots=True, eq=False)
class _NodeStats:
    """Character counts by text type for a node's subtree, excluding boilerplate children.

    Attributes:
        within: Tags of the node's ancestors.
        usual: Average number of prose characters in its slots across the site's pages.
        varies: Whether the subtree contains any non-template text, including link text.
        holds: Tags of the node and its descendants. A boilerplate child adds only its own tag.
    """

    node: Node
    pattern: Pattern | None
    parent: _NodeStats | None
    tag: str
    within: frozenset[str]
    children: list[_NodeStats] = field(default_factory=list)
    holds: set[str] = field(default_factory=set)
    is_furniture: bool = False
    prose: int = 0
    usual: float = 0
    constant: int = 0
    linked: int = 0
    varies: bool = False
    headline: _NodeStats | None = None

    @property
    def weight(self) -> float:
        return (self.prose + self.usual) / 2 + _CONSTANT_WEIGHT * self.constant

    @property
    def wraps_page(self) -> bool:
        """Whether this node may contain the article even if it is marked as boilerplate."""
        if self.tag == "form" and not self.holds.isdisjoint(("article", "nav")):
            return True
        return self.tag != "header" and (bool(self.headline) or "main" in self.holds)

    def ancestry(self) -> Iterator[_NodeStats]:
        stats = self
        while stats:
            yield stats
            stats = stats.parent


def extract_main_text(html: str, wrapper: Pattern | None) -> str:
    """Return the article's text blocks in document order, joined by spaces.

    Content not covered by the wrapper, or the whole page if there is no wrapper, is treated as
    slots. Ties between candidate elements are broken by document order.
    """
    page = parse(html)
    all_stats = _compute_node_stats(page, match(wrapper, page) if wrapper else {})
    score, body = max(_score_candidates(all_stats), key=lambda candidate: candidate[0])
    region = _find_article_region(body)
    if not score or any(
        stats.is_furniture and not stats.wraps_page for stats in body.ancestry()
    ):
        return ""
    is_template = not (
        body.prose or region.prose or region.headline or region.tag == "article"
    )
    if is_template and wrapper.has_slots:
        return ""
    keep_constants = body.constant > 4 * body.prose
    text_nodes = _collect_text_nodes(region, keep_constants)
    if text_nodes and not region.headline:
        text_nodes += _find_headline_and_lead(
            region, text_nodes[0].place, keep_constants
        )
    return " ".join(
        node.text for node in sorted(text_nodes, key=lambda node: node.place)
    )


def _compute_node_stats(page: Node, patterns: dict[Node, Pattern]) -> list[_NodeStats]:
    """Return statistics for every node, in document order."""
    all_stats = []
    stack = [_NodeStats(page, patterns.get(page), None, page.label, frozenset())]
    while stack:
        all_stats.append(stats := stack.pop())
        if stats.node.children:
            ancestor_tags = stats.within | {stats.tag}
            stats.children = [
                _NodeStats(
                    node,
                    patterns.get(node),
                    stats,
                    node.label.lstrip(MARKS),
                    ancestor_tags,
                )
                for node in stats.node.children
            ]
            stack += reversed(stats.children)
    for stats in reversed(all_stats):
        if stats.node.text:
            _compute_text_stats(stats)
        else:
            _aggregate_child_stats(stats)
            stats.is_furniture = _is_boilerplate(stats)
    return all_stats


def _compute_text_stats(stats: _NodeStats) -> None:
    pattern = stats.pattern
    n_chars = len(stats.node.text)
    stats.varies = not (pattern and pattern.is_template)
    if stats.tag == LINK_TEXT and _QUOTE_TAGS.isdisjoint(stats.within):
        stats.linked = n_chars
    elif stats.varies:
        stats.prose, stats.usual = n_chars, (
            pattern.chars / pattern.seen if pattern else n_chars
        )
    else:
        stats.constant = n_chars


def _aggregate_child_stats(stats: _NodeStats) -> None:
    stats.holds.add(stats.tag)
    for child in stats.children:
        if child.is_furniture:
            stats.holds.add(child.tag)
            continue
        stats.holds |= child.holds
        stats.prose += child.prose
        stats.usual += child.usual
        stats.constant += child.constant
        stats.linked += child.linked
        stats.varies |= child.varies
        if child.headline and not (stats.headline and stats.headline.varies):
            stats.headline = child.headline
    if stats.tag == "h1":
        stats.headline = stats


def _is_boilerplate(stats: _NodeStats) -> bool:
    marker = stats.node.label[0]
    if marker in (DECLARED, NAMED):
        return True
    if marker == HINTED and (
        stats.prose <= stats.linked
        or not stats.holds & (_PROSE_TAGS | _STRUCTURED_TAGS)
    ):
        return True
    if stats.tag == "header":
        return _MAIN_CONTENT_TAGS.isdisjoint(stats.within)
    if stats.tag == "article":
        # Per the HTML standard, a nested article is a comment on the outer article.
        return "article" in stats.within
    if stats.tag in _PROSE_TAGS or not stats.parent:
        return False
    first_child = stats.children[0]
    return (
        first_child.tag != "h1"
        and first_child.tag in HEADING_TAGS
        and _is_trailing_section_heading(first_child)
    )


def _is_trailing_section_heading(stats: _NodeStats) -> bool:
    return bool(_TRAILING_SECTION_PATTERN.fullmatch(_get_single_text(stats)))


def _get_single_text(stats: _NodeStats) -> str:
    """Return the text of the subtree's only text node, or an empty string if it has several."""
    while len(stats.children) == 1:
        stats = stats.children[0]
    return stats.node.text


def _score_candidates(parts: list[_NodeStats]) -> Iterator[tuple[float, _NodeStats]]:
    """Yield (score, container) pairs, scoring each container by its direct prose children."""
    factors = {None: 1}
    for stats in parts:
        if stats.node.text:
            continue
        factor = factors[stats.parent]
        if stats.is_furniture and not stats.wraps_page:
            factor *= _BOILERPLATE_WEIGHT
        elif stats.is_furniture or stats.node.label[0] == HINTED:
            factor *= _SUSPECTED_BOILERPLATE_WEIGHT
        if stats.tag in _MAIN_CONTENT_TAGS and stats.tag not in stats.within:
            factor *= _SEMANTIC_TAG_WEIGHT
        factors[stats] = factor
        if stats.tag not in _PROSE_TAGS:
            prose_children = _get_prose_children(stats)
            if len(prose_children) > 1 and any(
                child.tag == "h1" and child.prose for child in prose_children
            ):
                factor *= _HEADLINE_WEIGHT
            yield factor * sum(child.weight for child in prose_children), stats


def _get_prose_children(stats: _NodeStats) -> list[_NodeStats]:
    """Return the children that are prose elements or repeated divs used as paragraphs."""
    children = [child for child in stats.children if not child.is_furniture]
    prose_children = [child for child in children if child.tag in _PROSE_TAGS]
    text_divs = [
        c
        for c in children
        if c.tag == "div" and 0 < c.prose == len(c.children[0].node.text)
    ]
    if text_divs:
        name_counts = Counter(child.node.name for child in text_divs)
        prose_children += (
            c
            for c in text_divs
            if name_counts[c.node.name] > 1 or c.pattern and c.pattern.group
        )
    return prose_children


def _find_headline_and_lead(
    region: _NodeStats, region_start: int, keep_constants: bool
) -> list[Node]:
    """Return the nearest ancestor's headline, plus the lead if that ancestor is the direct parent."""
    ancestor = next((stats for stats in region.ancestry() if stats.headline), None)
    if not ancestor or not (ancestor.headline.varies or keep_constants):
        return []
    headline_nodes = _collect_text_nodes(ancestor.headline, True, True)
    if not headline_nodes or ancestor is not region.parent:
        return headline_nodes
    siblings = _collect_text_nodes(ancestor, keep_constants)
    return headline_nodes + [
        node
        for node in siblings
        if headline_nodes[-1].place < node.place < region_start
    ]


def _find_article_region(body: _NodeStats) -> _NodeStats:
    """Return the enclosing article element, or else `body` expanded to cover similar siblings."""
    for stats in body.ancestry():
        if stats.tag == "article":
            return stats
        if stats.is_furniture:
            break
    region = body
    if not body.headline and body.parent and _has_similar_siblings(body):
        region = body.parent
    while (
        region.tag == "section"
        and not region.headline
        and _has_similar_siblings(region)
    ):
        region = region.parent
    return region


def _has_similar_siblings(stats: _NodeStats) -> bool:
    """Check whether the node's parent contains more of the same article."""
    parent = stats.parent
    siblings = [child for child in stats.parent.children if child is not stats]
    if parent.tag == "main" and parent.headline in siblings:
        return True
    if stats.tag == "section":
        return parent.headline in siblings or any(
            other.tag == "section" for other in (parent, *siblings)
        )
    return bool(stats.node.name) and any(
        sibling.node.name == stats.node.name
        or stats.pattern
        and sibling.pattern is stats.pattern
        for sibling in siblings
    )


def _collect_text_nodes(
    region: _NodeStats, keep_constants: bool, keep_links: bool = False
) -> list[Node]:
    """Return the region's content text nodes in document order."""
    text_nodes = []
    stack = [(region, keep_constants, keep_links)]
    while stack:
        stats, keep_constants, keep_links = stack.pop()
        if stats.node.text:
            text_nodes.append(stats.node)
        precedes_text = stats is not region and stats.varies
        for child in reversed(stats.children):
            if child.is_furniture:
                continue
            is_structured = child.tag in _STRUCTURED_TAGS
            is_list = child.tag in _LIST_TAGS
            keep_child_links = (
                keep_links
                or is_structured
                or child.tag in HEADING_TAGS
                or child.tag == "p"
            )
            is_menu = (
                child.linked > child.prose + child.constant and not keep_child_links
            )
            is_content = (
                child.varies
                or keep_constants
                or _is_article_content(child, precedes_text)
            )
            precedes_text = bool(child.headline) or is_content and not is_menu
            if precedes_text:
                keep_child_constants = (
                    keep_constants or is_structured or is_list or not child.varies
                )
                stack.append((child, keep_child_constants, keep_child_links or is_list))
    return text_nodes


def _is_article_content(stats: _NodeStats, precedes_text: bool) -> bool:
    """Check whether a node that is constant across pages is article content, not a site notice."""
    if not stats.constant or _is_trailing_section_heading(stats):
        return False
    if stats.tag in (TEXT, "section", *_LIST_TAGS) or stats.holds & _STRUCTURED_TAGS:
        return True
    text = _get_single_text(stats)
    if text and stats.holds & HEADING_TAGS or _LABEL_PATTERN.fullmatch(text):
        return precedes_text
    return stats.tag == "p" and not stats.node.name
