"""Database-safe column names."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    str_to_map,
    transform,
    translate,
    try_element_at,
    when,
)

# No character beyond the first two Unicode planes decomposes into ASCII.
_CODE_POINTS = range(0x20000)


@cache
def _build_char_replacements() -> dict[str, str]:
    """Map each character to its normalised ASCII replacement, omitting empty replacements."""
    candidates = (
        chr(code)
        for code in _CODE_POINTS
        if code < 128 or unicodedata.decomposition(chr(code))
    )
    replacements = {
        char: re.sub(
            "[^A-Za-z0-9_]", "", unicodedata.normalize("NFKD", char).replace(" ", "_")
        ).lower()
        for char in candidates
    }
    return {
        char: replacement for char, replacement in replacements.items() if replacement
    }


def clean_name(name: Column | str) -> Column:
    """Normalise a name: apply NFKD, replace spaces with '_', keep ASCII letters, digits and '_', and lowercase.

    Spark has no Unicode normalisation, but these steps apply per character, so a lookup table
    can run them in the JVM. Nearly all names are Latin-1 and need a single `translate`; the rest
    fall back to a per-character map lookup.
    """
    replacements = _build_char_replacements()
    latin1 = {
        key: value
        for key, value in replacements.items()
        if key <= "\xff" and len(value) == 1
    }
    translated = regexp_replace(
        translate(name, "".join(latin1), "".join(latin1.values())), "[^a-z0-9_]+", ""
    )
    lookup = str_to_map(
        lit(",".join(f"{key}:{value}" for key, value in replacements.items()))
    )
    chars = regexp_extract_all(name, lit("(?s)."), 0)
    fallback = array_join(
        transform(chars, lambda char: try_element_at(lookup, char)), ""
    )
    return when(regexp_like(name, lit(r"[^\x00-\xff]|[¼½¾]")), fallback).otherwise(
        translated
    )
