"""Wrapper induction: infer a site's template as a union-free regular expression over page tokens.

A wrapper is initialized from one page, then aligned with each further page and generalized at every
mismatch: differing texts become a slot, tags missing on one side become optional, and repeated or
out-of-order tags become a repeated group (Crescenzi, Mecca and Merialdo, "RoadRunner", VLDB 2001).
Two wrappers can be aligned the same way, so wrappers from different partitions can be merged.

Within an element, each kind of child appears once in the expression, and a name that keeps varying
becomes a wildcard. A wrapper therefore stops growing once it covers the site's layouts, regardless
of the page count. All traversals are iterative, so nesting depth is unlimited.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields
from itertools import pairwise
from operator import attrgetter

import xxhash

from roadledger.llm.markup import TEXT, Node

WILDCARD_NAME = "*"

# A text counts as template once it appears on this many distinct pages without ever varying.
MIN_OCCURRENCES = 3

# Above this many optional siblings that differ only in name, rare names become wildcards.
_NAMED_VARIANTS = 8

_KEY = attrgetter("shape", "name")
_KIND = attrgetter("label", "name")


@dataclass(slots=True, eq=False)
class Pattern:
    """An element or text node of a wrapper. `label`, `name` and `shape` are as in `Node`.

    Attributes:
        group: The id shared by adjacent siblings that repeat together, or 0 outside any group.
        seen: The number of times the pattern was matched.
        chars: The total length of all matched texts.
        constant: For a text node, the hash of its value if it never varied. None for a slot.
        witnesses: For a constant, hashes of the first few distinct pages that contained it.
    """

    label: str
    name: str
    shape: int
    optional: bool = False
    group: int = 0
    seen: int = 0
    chars: int = 0
    constant: int | None = None
    witnesses: Sequence[int] = ()
    children: list[Pattern] = field(default_factory=list)

    @property
    def is_template(self) -> bool:
        return len(self.witnesses) >= MIN_OCCURRENCES

    @property
    def has_slots(self) -> bool:
        """Whether any non-link text has varied."""
        return any(
            pattern.label == TEXT and pattern.constant is None
            for pattern in self.walk()
        )

    def walk(self) -> Iterator[Pattern]:
        stack = [self]
        while stack:
            yield (pattern := stack.pop())
            stack += reversed(pattern.children)

    def __str__(self) -> str:
        """Render the pattern in regex-like notation, with `#slot` and `#constant` for texts."""
        rendered = {}
        for pattern in reversed(list(self.walk())):
            parts = [rendered.pop(child) for child in pattern.children]
            for first, last in _get_group_bounds(pattern.children):
                parts[first] = "(" + parts[first]
                parts[last] += ")+"
            if parts:
                expression = f"<{f'{pattern.label}.{pattern.name}'.rstrip('.')}>{' '.join(parts)}</>"
            else:
                expression = "#slot" if pattern.constant is None else "#constant"
            rendered[pattern] = f"({expression})?" if pattern.optional else expression
        return rendered[self]


_get_serialized_fields = attrgetter(
    *(pattern_field.name for pattern_field in fields(Pattern)[:-1])
)


def build_pattern(page: Node) -> Pattern:
    """Build a wrapper from a single page, collapsing repeated elements into groups."""
    return absorb(Pattern(page.label, page.name, page.shape), page)


def absorb(wrapper: Pattern, page: Node) -> Pattern:
    """Generalize `wrapper` in place so that it also matches `page`."""
    page_pattern = Pattern(page.label, page.name, page.shape)
    stack = [(page_pattern, page)]
    page_hasher = xxhash.xxh32()
    page_hashes = []
    while stack:
        pattern, node = stack.pop()
        pattern.seen = 1
        if node.text:
            page_hasher.update(encoded := node.text.encode(errors="replace"))
            pattern.constant = xxhash.xxh32_intdigest(encoded)
            pattern.chars, pattern.witnesses = len(node.text), page_hashes
        else:
            pattern.children = [
                Pattern(child.label, child.name, child.shape) for child in node.children
            ]
            stack += zip(pattern.children, node.children)
    page_hashes.append(page_hasher.intdigest())
    return generalize(wrapper, page_pattern)


def generalize(wrapper: Pattern, other: Pattern) -> Pattern:
    """Merge `other` into `wrapper` in place so that it matches everything either one matched."""
    stack = [(wrapper, other)]
    while stack:
        target, source = stack.pop()
        if target.children or source.children:
            wildcard_pairs = _generalize_to_wildcards(target)
            stack += _align_children(target, source.children, is_first=not target.seen)
            stack += wildcard_pairs
        elif target.seen and target.constant != source.constant:
            target.constant, target.witnesses = None, ()
        elif not target.is_template:
            target.constant = source.constant
            target.witnesses = sorted({*target.witnesses, *source.witnesses})[
                :MIN_OCCURRENCES
            ]
        target.seen += source.seen
        target.chars += source.chars
        target.optional |= source.optional
    return wrapper


def match(wrapper: Pattern, page: Node) -> dict[Node, Pattern]:
    """Map each page node covered by the wrapper to its matching pattern."""
    matches, stack = {}, [(page, wrapper)]
    while stack:
        node, pattern = stack.pop()
        if pattern:
            matches[node] = pattern
            if node.children:
                stack += zip(
                    node.children, _match_members(pattern.children, node.children)
                )
    return matches


def dumps(wrapper: Pattern) -> str:
    rows = [
        (*_get_serialized_fields(pattern), len(pattern.children))
        for pattern in wrapper.walk()
    ]
    return json.dumps(rows, separators=(",", ":"))


def loads(text: str) -> Pattern:
    stack = []
    for *values, n_children in reversed(json.loads(text)):
        stack.append(Pattern(*values, [stack.pop() for _ in range(n_children)]))
    return stack.pop()


def _match_members(
    members: list[Pattern], items: Sequence[Pattern | Node]
) -> list[Pattern | None]:
    """Match each item to the member with the same shape and name, or to its shape's wildcard.

    Falls back to matching on tag and name when that combination is unique on both sides.
    """
    members_by_key = {_KEY(member): member for member in members}
    matches = [members_by_key.get(_KEY(item)) for item in items]
    if None in matches:
        member_counts = Counter(map(_KIND, members))
        item_counts = Counter(map(_KIND, items))
        unique_by_kind = {
            kind: m
            for m in members
            if member_counts[kind := _KIND(m)] == item_counts[kind] == 1
        }
        matches = [
            member
            or members_by_key.get((item.shape, item.name and WILDCARD_NAME))
            or unique_by_kind.get(_KIND(item))
            for member, item in zip(matches, items)
        ]
    return matches


def _align_children(
    parent: Pattern, items: list[Pattern], is_first: bool
) -> list[tuple[Pattern, Pattern]]:
    """Extend the parent's children to match `items`. Return (child, item) pairs in reverse order."""
    matches = _match_members(parent.children, items)
    if None in matches:
        new_members = {}
        insert_after = defaultdict(list)
        anchor = None
        for index, item in enumerate(items):
            if matches[index]:
                anchor = matches[index]
                continue
            if (key := _KEY(item)) not in new_members:
                new_members[key] = Pattern(
                    item.label, item.name, item.shape, optional=not is_first
                )
                insert_after[anchor].append(new_members[key])
            matches[index] = new_members[key]
        merged = (
            member
            for child in parent.children
            for member in (child, *insert_after[child])
        )
        parent.children = [*insert_after[None], *merged]
        _mark_optional_and_repeated(parent.children, matches, items)
    elif matches != parent.children or any(item.group for item in items):
        _mark_optional_and_repeated(parent.children, matches, items)
    return list(zip(matches, items))[::-1]


def _mark_optional_and_repeated(
    members: list[Pattern], matches: list[Pattern], items: list[Pattern]
) -> None:
    """Visit members in item order, marking skipped ones as optional and loops as repeated groups."""
    member_indices = {member: index for index, member in enumerate(members)}
    path = [member_indices[member] for member in matches]
    transitions = set(pairwise([-1, *path, len(members)]))
    transitions.update(
        (path[last], path[first]) for first, last in _get_group_bounds(items)
    )
    max_end = 0
    for start, end in sorted(transitions):
        for skipped in members[max(start + 1, max_end) : end]:
            skipped.optional = True
        max_end = max(max_end, end)

    # Merge overlapping loops into one group. Only members in their intersection stay required.
    groups = []
    for first, last in sorted(
        {*_get_group_bounds(members), *((b, a) for a, b in transitions if b <= a)}
    ):
        if groups and first <= groups[-1][1]:
            start, end, _, required_end = groups.pop()
            groups.append((start, max(end, last), first, min(required_end, last)))
        else:
            groups.append((first, last, first, last))
    for start, end, required_start, required_end in groups:
        for index in range(start, end + 1):
            members[index].group = start + 1
            members[index].optional |= not required_start <= index <= required_end


def _get_group_bounds(members: list[Pattern]) -> list[tuple[int, int]]:
    """Return the indices of each group's first and last member."""
    bounds = {}
    for index, member in enumerate(members):
        if member.group:
            bounds[member.group] = bounds.get(member.group, (index,))[0], index
    return list(bounds.values())


def _generalize_to_wildcards(parent: Pattern) -> list[tuple[Pattern, Pattern]]:
    """Collapse children with varying names into wildcards. Return (new child, old child) pairs."""
    if len(parent.children) <= _NAMED_VARIANTS:
        return []
    variants_by_shape = defaultdict(list)
    rare_variants = []
    for child in parent.children:
        if child.optional and child.name:
            variants_by_shape[child.shape].append(child)
    for variants in variants_by_shape.values():
        if len(variants) > _NAMED_VARIANTS:
            total = sum(child.seen for child in variants)
            rare_variants += (
                child for child in variants if child.seen * _NAMED_VARIANTS <= total
            )
    if not rare_variants:
        return []
    for child in rare_variants:
        child.name = WILDCARD_NAME
    children, parent.children = parent.children, []
    return _align_children(parent, children, is_first=True)
