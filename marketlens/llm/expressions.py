"""Helpers for text and array columns, composed of built-in Spark expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
)

# In Java regexes, \s matches only the space and the control characters 0x09 to 0x0D.
WORD_PATTERN = r"\S+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    An expression referenced directly inside an array lambda is re-evaluated for every element,
    which makes processing a text quadratic in its length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of `pattern` in order, or an empty array for null text."""
    return regexp_extract_all(or_empty(text), lit(pattern), 0)


def positions(count: Column, step: int = 1) -> Column:
    """Return `range(0, count, step)` as an array, which is empty unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
