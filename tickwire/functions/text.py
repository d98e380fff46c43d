"""Column expressions for strings and string arrays."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_filled(text: Column) -> Column:
    """Return whether the string is neither null nor empty."""
    return text.isNotNull() & (text != "")


def upper_case(text: Column) -> Column:
    """Convert to upper case, bypassing ``upper`` for ASCII as its setup takes seconds per JVM."""
    is_ascii = F.octet_length(text) == F.length(text)
    ascii_upper = F.translate(text, ascii_lowercase, ascii_uppercase)
    return F.when(is_ascii, ascii_upper).otherwise(F.upper(text))


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the string contains any keyword as a case-insensitive substring."""
    if not keywords:
        return F.lit(False)
    flags = "(?i)" if all(keyword.isascii() for keyword in keywords) else "(?iu)"
    return text.rlike(
        flags + "|".join(rf"\Q{keyword.lower()}\E" for keyword in keywords)
    )


def preview(text: Column, length: int = 80) -> Column:
    """Truncate to ``length`` characters for display, always appending an ellipsis."""
    return F.concat(F.substring(F.coalesce(text, F.lit("")), 1, length), F.lit("..."))


def non_empty_terms(terms: Column) -> Column:
    """Drop null and empty terms, preserving order and duplicates; a null array becomes empty."""
    return F.coalesce(F.filter(terms, is_filled), F.array())


def distinct_terms(terms: Column, normalize_case: Callable[[Column], Column]) -> Column:
    """Trim, case-normalize and deduplicate terms, dropping null and empty ones."""
    return F.array_distinct(
        non_empty_terms(F.transform(terms, lambda term: normalize_case(F.trim(term))))
    )
