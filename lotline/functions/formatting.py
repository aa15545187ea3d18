"""Dashboard text for headline numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.numbers import round_half_even
from lotline.functions.text import col_

NO_DATA = "No data"


def money_thousands(c: str | Column) -> Column:
    """`$851K`: thousands rounded half-even to a whole number."""
    k = round_half_even(col_(c) / F.lit(1000.0), 0)
    return F.when(col_(c).isNull(), F.lit(NO_DATA)).otherwise(
        F.concat(F.lit("$"), F.format_number(k, 0), F.lit("K"))
    )


def count_text(c: str | Column) -> Column:
    """Whole number with thousands separators."""
    return F.when(col_(c).isNull(), F.lit(NO_DATA)).otherwise(F.format_number(col_(c).cast("double"), 0))


def one_decimal(c: str | Column) -> Column:
    v = round_half_even(col_(c), 1)
    return F.when(col_(c).isNull(), F.lit(NO_DATA)).otherwise(F.format_string("%.1f", v))


def percent_one_decimal(c: str | Column) -> Column:
    """A 0-1 ratio shown as a percent with one decimal: 0.9731 -> `97.3%`."""
    v = round_half_even(col_(c) * F.lit(100.0), 1)
    return F.when(col_(c).isNull(), F.lit(NO_DATA)).otherwise(
        F.concat(F.format_string("%.1f", v), F.lit("%"))
    )
