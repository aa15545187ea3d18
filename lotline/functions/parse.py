"""Lenient parsing of text fields into typed values.

Text that does not parse becomes null, as a spreadsheet-style export expects.
Spark's own casts are too lenient for this (`'12d'` casts to 12.0, `'NaN'` to
NaN, `'2024'` to a date), so every parse is guarded by an explicit pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import col_, is_blank, strip

# Plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No thousands separators, no NaN/Infinity.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A calendar date `YYYY-MM-DD`, optionally followed by a time part.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"


def _parse(c: str | Column, pattern: str, convert: Callable[[Column], Column]) -> Column:
    """`convert` of text that fits `pattern`; only text that does not fit as it is gets trimmed, which takes longer."""
    text, trimmed = col_(c), strip(c)
    return F.when(text.rlike(pattern), convert(text)).when(trimmed.rlike(pattern), convert(trimmed))


def parse_double(c: str | Column) -> Column:
    """Double from trimmed plain decimal text; null otherwise."""
    return _parse(c, NUMBER_PATTERN, lambda s: s.try_cast("double"))


def parse_date(c: str | Column) -> Column:
    """Date from trimmed text starting with a valid `YYYY-MM-DD`; null otherwise.

    Impossible dates such as 2025-02-30 give null; a trailing time is dropped.
    """
    return _parse(c, DATE_PATTERN, lambda s: F.substring(s, 1, 10).try_cast("date"))


def parse_typed(c: str | Column, target: str) -> Column:
    """Dispatch on a target type name: `date` or `double`."""
    if target == "date":
        return parse_date(c)
    if target == "double":
        return parse_double(c)
    raise ValueError(f"unknown target type {target!r}")


def failed_parse(raw: str | Column, target: str, parsed: str | Column | None = None) -> Column:
    """True when a raw value is present and non-blank but does not parse; `parsed` is its typed value, if there already."""
    typed = parse_typed(raw, target) if parsed is None else col_(parsed)
    return typed.isNull() & ~is_blank(raw)
