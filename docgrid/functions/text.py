"""Trimming, tokenisation and case conversion, with support for Unicode whitespace."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    regexp_like,
    translate,
)

# All characters that Python's str.split() treats as whitespace; the highest is U+3000.
WHITE_SPACE = "".join(chr(code) for code in range(0x3001) if chr(code).isspace())

# The same characters as a SQL literal.
WHITE_SPACE_SQL = "'" + "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE) + "'"

# The same characters as the body of a regex character class. Java matches this form much faster than ranges.
WHITE_SPACE_CLASS = r"\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85\p{Z}"
TOKEN = f"[^{WHITE_SPACE_CLASS}]++"


def trimmed(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def trimmed_or_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return coalesce(regexp_like(text, lit(f"[^{WHITE_SPACE_CLASS}]")), lit(False))


def tokens(text: Column | str) -> Column:
    """Split the text into whitespace-delimited tokens, preserving their order."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
