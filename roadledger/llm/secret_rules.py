"""Regex rules for detecting credentials in batches of text."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.chunks import as_bytes


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Matches are non-overlapping, found left to right.

    Attributes:
        pattern: Regular expression that must behave identically in RE2, which prefilters the
            texts, and in Python's `re` in ASCII mode, which locates the matches.
        group: Capture group that contains the secret.
        min_length: Minimum secret length. Shorter matches are discarded and not rescanned.
        whole_match: Whether to report the span of the full match instead of the capture group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so any change to the rule produces a new version."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) offsets of each finding, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Assignments to credential-like names, access key IDs and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/= \r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
    Rule("web_token", r"\beyJ[\w-]{8,512}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[\w.%+-]+:([\w.%+~!$&*=-]+)@[A-Za-z0-9]", group=1),
    Rule(
        "authorization",
        r"(?i)authorization: *(bearer|basic) +([\w.~+/=-]{12,})",
        group=2,
    ),
    Rule(
        "service_token",
        r"\b(gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_)[\w-]{20,}",
    ),
    Rule("cloud_key", r"\b(AIza[\w-]{35}|ASIA[A-Z0-9]{16}\b)"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    texts: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[int, str, int, int]]:
    """Yield (text index, rule version, start, end) for every secret in the texts.

    Most texts contain no secrets, so a single pass with a combined regex filters those out first.
    """
    candidates = _find_matching_indices(
        texts, "|".join(f"(?:{rule.pattern})" for rule in rules)
    )
    texts = texts.take(candidates)
    for rule in rules:
        indices = _find_matching_indices(texts, rule.pattern)
        version = rule.version
        for text_index, text in zip(
            candidates[indices].tolist(), as_bytes(texts.take(indices))
        ):
            for start, end in rule.spans(text.decode(errors="replace")):
                yield text_index, version, start, end


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    )
