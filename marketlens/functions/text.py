"""Unicode-aware text expressions.

Spark has no Unicode normalisation function, so these expressions call its bundled ICU library,
which keeps all text processing inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    java_method,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    upper,
    when,
)

ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def _normalized(text: Column, method: str) -> Column:
    return when(
        text.isNotNull(),
        java_method(lit(ICU_NORMALIZER), lit(method), text, lit(False)),
    )


def lower_composed(text: Column) -> Column:
    """Normalise text to Unicode NFC and lowercase it, preserving accents."""
    return lower(_normalized(text, "compose"))


def normalise_text(text: Column) -> Column:
    """Lowercase, strip accents and trim spaces so that user-entered text can be compared."""
    return trim(lower(regexp_replace(_normalized(text, "decompose"), r"\p{M}", "")))


def words(text: Column, min_length: int = 1) -> Column:
    """Tokenise text into maximal runs of Unicode letters with at least `min_length` code points."""
    return regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)


def normalise_clauses(text: Column) -> Column:
    """Normalise text to case-folded, unaccented words separated by single spaces, with ' .' after each clause."""
    delimited = regexp_replace(
        concat(normalise_text(upper(text)), lit(".")), r"[.,;:!?…\n]", " . "
    )
    return trim(regexp_replace(delimited, r"[^\p{L}.]+", " "))


def phrases(clauses: Column, ngram_sizes: Iterable[int]) -> Column:
    """Extract distinct word n-grams from `normalise_clauses` output without crossing clause boundaries."""
    patterns = (
        rf"(?<![^ ])(?=((?:[^ .]++ ){{{size - 1}}}[^ .]++))[^ .]++"
        for size in ngram_sizes
    )
    return array_distinct(
        concat(*(regexp_extract_all(clauses, lit(pattern), 1) for pattern in patterns))
    )
