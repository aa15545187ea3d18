"""Numeric expressions: safe ratios, half-even rounding, percents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import col_


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator only when both are > 0, else null."""
    a, b = col_(numerator), col_(denominator)
    return F.when((a > 0) & (b > 0), a / b)


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals, ties to even, as NumPy does.

    Spark's `round` rounds ties away from zero and `bround` works on the
    decimal expansion; scaling and `rint` reproduces NumPy bit for bit.
    """
    scale = F.lit(float(10 ** digits))
    return F.rint(col_(c) * scale) / scale


def percent(part: str | Column, whole: str | Column, digits: int | None = 2,
            empty: float | None = 0.0) -> Column:
    """100 * part / whole, rounded half-even; `empty` when whole is 0."""
    raw = F.try_divide(F.lit(100.0) * col_(part).cast("double"), col_(whole).cast("double"))
    value = raw if digits is None else round_half_even(raw, digits)
    if empty is None:
        return value
    return F.coalesce(value, F.lit(float(empty)))


def relative_change(after: str | Column, before: str | Column) -> Column:
    """100 * (after - before) / before; null when before is 0 or null."""
    b = col_(before)
    return F.when(b != 0, F.lit(100.0) * (col_(after) - b) / b)


def is_finite(c: str | Column) -> Column:
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def lerp(lo: str | Column, hi: str | Column, t: str | Column) -> Column:
    """Linear interpolation written as NumPy writes it, so results agree to the bit."""
    a, b, w = col_(lo), col_(hi), col_(t)
    diff = b - a
    return F.when(w >= 0.5, b - diff * (F.lit(1.0) - w)).otherwise(a + diff * w)
