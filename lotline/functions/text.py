"""Text expressions shared by every stage.

All helpers build Catalyst expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (no-break space, em
# space, ideographic space ...), not only ASCII blanks as `trim` removes.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A suffixed copy of a column: `X_1`, `X_12`.
SUFFIX_PATTERN = r"^(.+)_([0-9]+)$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_text(c: str | Column) -> Column:
    """Trimmed text, with blank turned into null."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True for null or text that is empty after trimming; never null."""
    return ~F.coalesce(col_(c).rlike(r"(?U)\S"), F.lit(False))


def normalized_state(c: str | Column) -> Column:
    """Trimmed, upper-cased state label; null becomes the empty string."""
    return F.coalesce(F.upper(strip(c)), F.lit(""))


def true_flag(c: str | Column) -> Column:
    """Text `true` in any case and padding is true; anything else false."""
    return F.coalesce(F.lower(strip(c)) == F.lit("true"), F.lit(False))


def null_safe_key(prefix: str, key: str | Column) -> Column:
    """`prefix|key`, null when the key is null (plain `concat` propagates null)."""
    return F.concat(F.lit(prefix + "|"), col_(key))


def base_column_name(name: str) -> str | None:
    """`X` for a suffixed copy `X_n`, else None (pure Python, used on schemas)."""
    import re

    m = re.match(SUFFIX_PATTERN, name)
    return m.group(1) if m else None
