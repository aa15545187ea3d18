"""Table contracts checked before any job runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class MissingColumns(ValueError):
    def __init__(self, absent: Sequence[str]):
        self.absent = list(absent)
        super().__init__("missing required columns: " + ", ".join(self.absent))


def absent_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names not in the schema (exact comparison), sorted."""
    present = set(df.columns)
    return sorted({c for c in required if c not in present})


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise naming the absent columns in sorted order.

    Reads only the schema, so no Spark job runs.
    """
    absent = absent_columns(df, required)
    if absent:
        raise MissingColumns(absent)
    return df


def absent_columns_frame(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """The absent required names as a one-column table (`column`), sorted."""
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in absent_columns(df, required)], "column string")
