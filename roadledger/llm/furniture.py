"""Detect boilerplate HTML elements from their markup.

Tags, roles and hidden state are conclusive. Class names and IDs can give false positives, such as
an article on `binary-search` or `side-effects`, so they have two confidence levels. The remaining
cases are decided by the element's content (see `articles`).
"""

from __future__ import annotations

import re
from functools import lru_cache

# Boilerplate markers that can prefix an element's label, in descending order of confidence.
DECLARED, NAMED, HINTED = MARKS = "!?~"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS.union(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form label menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search toolbar".split()
)
_CONTAINER_TAGS = frozenset("center div header ol section table td ul".split())

# Words that indicate boilerplate, and ambiguous words that may also name a topic or position.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment comments
    disqus footer masthead nav navbar newsletter pager pagination popup promo replies signup sponsor
    sponsored subscribe topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner consent cookie cookies copyright dialog foot gdpr menu modal
    navigation notice recommended related reply search share sharing side sidebar social toolbar
    widget""".split()
)

# Neutral layout words that do not change the meaning of a class name or ID.
_LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box button buttons col column container content
    form global icons inline inner item items left link links list main outer page panel post posts
    primary right secondary section site slot stories text title top unit wrap wrapper""".split()
)

# Names containing these words describe a state or topic rather than the element's purpose.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Words that identify an element as part of the article.
_CONTENT_WORDS = frozenset("article content entry post story".split())

_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@lru_cache(maxsize=4096)
def describe(tag: str, attributes: str, in_code: bool) -> tuple[str, str]:
    """Return the element's label (optional marker + tag) and first class or ID, without digits."""
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    classes, ids = (
        list(map(_split_name, attrs.get(key, "").split())) for key in ("class", "id")
    )
    names, role = classes + ids, attrs.get("role")
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if tag in BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        marker = DECLARED
    else:
        marker = "" if in_code else _classify_by_names(tag, classes, ids)

    if role in ("main", "article"):
        tag = role
    elif tag == "div" and any(
        "header" in words and _CONTENT_WORDS.isdisjoint(words) for words in names
    ):
        tag = "header"
    return marker + tag, "-".join(names[0]) if names else ""


def _split_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _classify_by_names(tag: str, classes: list[list[str]], ids: list[list[str]]) -> str:
    is_content = any(_CONTENT_WORDS.issuperset(words) for words in classes if words)
    marker = ""
    # Heading and section IDs are usually generated from their titles.
    is_anchor = tag == "section" or bool(classes)
    for words in classes if tag in HEADING_TAGS else classes + ids:
        has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(words)
        is_class = words in classes
        if (
            not _QUALIFIERS.isdisjoint(words)
            or not has_boilerplate_word
            and _AMBIGUOUS_WORDS.isdisjoint(words)
        ):
            continue
        is_full_match = (
            not {*words} - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _LAYOUT_WORDS
        )
        is_likely_boilerplate = (
            has_boilerplate_word or is_full_match
            if is_class
            else is_full_match and not is_anchor
        )
        if (
            has_boilerplate_word
            and is_full_match
            or is_likely_boilerplate
            and tag in BLOCK_TAGS
            and not is_content
        ):
            return NAMED
        if tag in _CONTAINER_TAGS and not is_content:
            marker = HINTED
    return marker
