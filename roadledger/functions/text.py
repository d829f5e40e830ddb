"""String matching and normalization."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, lower, regexp_replace, substr, translate

# Lowercase Latin-1 and Latin Extended-A letters that decompose into an ASCII letter and an accent.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x180))
    if unicodedata.normalize("NFD", letter)[0] in string.ascii_lowercase
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(text: Column) -> Column:
    """Lowercase, strip accents and keep only letters and digits. Accepts NFC or NFD input."""
    unaccented = translate(lower(text), _ACCENTED, _UNACCENTED)
    return regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at the 1-based `position`. Position 0 leaves the string unchanged."""
    return concat(left(text, position - 1), substr(text, position + 1))
