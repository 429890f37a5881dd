"""Text normalization for matching titles and names."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

# Accented Latin letters and full-width ASCII variants.
_FOLDED_RANGES = (range(0xC0, 0x250), range(0x1E00, 0x1F00), range(0xFF01, 0xFF5F))


def _build_fold_map() -> dict[str, str]:
    fold_map = {}
    for char in (
        chr(code_point) for code_range in _FOLDED_RANGES for code_point in code_range
    ):
        decomposed = unicodedata.normalize("NFKD", char)
        base_char = "".join(
            part for part in decomposed if not unicodedata.combining(part)
        )
        if len(base_char) == 1 and base_char != char:
            fold_map[char] = base_char
    return fold_map


def normalize_title(title: Column | str) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim the title."""
    lowered = translate(title, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowered, " {2,}", " "))


def _fold_text(text: Column | str) -> Column:
    fold_map = _build_fold_map()
    lowered = lower(text)
    folded = regexp_replace(
        translate(lowered, "".join(fold_map), "".join(fold_map.values())), r"\p{M}", ""
    )
    return when(octet_length(text) == length(text), lowered).otherwise(folded)


def tokenize_title(title: Column | str) -> Column:
    """Split a title into distinct tokens, ignoring case, accents, character width and symbols."""
    return array_distinct(
        regexp_extract_all(_fold_text(title), lit(r"[\p{L}\p{N}]+"), 0)
    )


def spelling_key(name: Column | str) -> Column:
    """Build a match key that ignores case, accents, width, spacing, punctuation and '&' vs 'and'."""
    return regexp_replace(
        replace(_fold_text(name), lit("&"), lit("and")), r"[\s\pZ\pP]", ""
    )
