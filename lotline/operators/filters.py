"""Served rows that a dashboard filter hides because the filtered field is missing, and values to fill in for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import clean_text, is_blank

FILTER_FIELDS = ("PropertySubType", "City", "CountyOrParish", "PostalCode")


def filter_field_gaps(served: DataFrame, kind: str, fields: Sequence[str] = FILTER_FIELDS) -> DataFrame:
    """Per filter field: served rows and those without a value, which vanish once any value is picked."""
    counts = served.agg(F.count("*").alias("served_rows"), *[F.count_if(is_blank(c)).alias(c) for c in fields])
    return counts.select(F.lit(kind).alias("kind"), "served_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("missing_rows")) for c in fields]))).select(
        "kind", "field", "served_rows", "missing_rows", F.try_divide("missing_rows", "served_rows").alias("missing_share"))


def field_votes(versions: DataFrame, fields: Sequence[str] = FILTER_FIELDS) -> DataFrame:
    """`key, field, value, donors`: the value that most versions of a listing have, the first by code point if tied.

    A line delivered twice counts once. Missing values and `unknown` are no votes.
    """
    lines = versions.select("kind", "source_file", "line_no", clean_text("ListingKey").alias("key"), *fields).where(
        "key is not null").dropDuplicates(["kind", "source_file", "line_no"])
    said = lines.select("key", F.inline(F.array(*[F.struct(F.lit(c).alias("field"), clean_text(c).alias("value")) for c in fields])))
    counted = said.where("lower(value) != 'unknown'").groupBy("key", "field", "value").agg(F.count("*").alias("donors"))
    best = counted.groupBy("key", "field").agg(F.min(F.struct((-F.col("donors")).alias("order"), "value")).alias("best"))
    return best.select("key", "field", "best.value", (-F.col("best.order")).alias("donors"))


def field_fills(served: DataFrame, votes: DataFrame, fields: Sequence[str] = FILTER_FIELDS) -> DataFrame:
    """`kind, src_pos, field, value, donors` for every filter field that a served row lacks; null if no version has it."""
    gaps = served.select("kind", "src_pos", clean_text("ListingKey").alias("key"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), is_blank(c).alias("missing")) for c in fields]))).where("missing")
    return gaps.join(votes, ["key", "field"], "left").select(
        "kind", "src_pos", "field", "value", F.coalesce("donors", F.lit(0)).alias("donors"))


def filled_rows(served: DataFrame, fills: DataFrame, fields: Sequence[str] = FILTER_FIELDS) -> DataFrame:
    """The served rows with their gaps filled; values that are there stay."""
    found = fills.where("value is not null").groupBy("src_pos").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("_fills"))  # no more than the fields
    return served.join(found, "src_pos", "left").withColumns({
        c: F.when(is_blank(c), F.col("_fills")[c]).otherwise(F.col(c)) for c in fields}).select(served.columns)
