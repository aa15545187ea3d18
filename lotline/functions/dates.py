"""Month arithmetic and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotline.functions.text import col_


def year_month(d: str | Column) -> Column:
    """`YYYY-MM` of a date; null for null."""
    return F.date_format(col_(d), "yyyy-MM")


def yyyymm(d: str | Column) -> Column:
    """`YYYYMM` of a date; null for null."""
    return F.date_format(col_(d), "yyyyMM")


def month_start(d: str | Column) -> Column:
    return F.trunc(col_(d), "month")


def day_gap(later: str | Column, earlier: str | Column) -> Column:
    """Whole days from `earlier` to `later`, negative allowed, null on a null date."""
    return F.datediff(col_(later), col_(earlier)).cast("long")
