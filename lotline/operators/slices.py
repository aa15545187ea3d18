"""Dashboard measures for any selection of counties, cities and property subtypes, from one small cube.

The cube holds, per month and place, the exact closing prices with their number, and sums of the other measures. All of it
adds up: cubes of single months or files merge by union, and every selection of members gives the numbers of the full table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.numbers import lerp
from lotline.functions.text import strip
from lotline.operators.dashboard import CLOSED, MEASURES
from lotline.operators.market import UNDEFINED_NAMES
from lotline.operators.quantiles import exact_quantiles
from lotline.rules import DASHBOARD_FILTERS

AVERAGES = {"avg_days_on_market": "SoldDaysOnMarket", "avg_close_to_original_ratio": "CloseToOriginalListRatio",
            "avg_rate": "rate_30yr_fixed"}
#: What is summed over a market's rows, and how many markets are measured together.
MARKET_SUMS = ("new_listings", "closed_sales", *[f"{c}_{part}" for c in MEASURES if c in AVERAGES for part in ("sum", "count")])
BLOCK = 256


def activity_cube(activity: DataFrame, *also: str) -> DataFrame:
    """One row per month, place and closing price of the activity table; `also` names further columns to tell apart.

    Listings and sales without a price have a null price.
    """
    closed = F.col("ActivityType") == CLOSED
    sums = [f(F.when(closed, F.col(source))).alias(f"{name}_{part}")
            for name, source in AVERAGES.items() for part, f in (("sum", F.sum), ("count", F.count))]
    return activity.groupBy("AnalysisMonth", *DASHBOARD_FILTERS, *also, F.when(closed, F.col("ClosePrice")).alias("price")).agg(
        F.count("*").alias("rows"), F.sum("NewListings").alias("new_listings"), F.sum("ClosedSales").alias("closed_sales"), *sums)


def cube_measures(cube: DataFrame, keys: Sequence[str], quantiles: Callable = exact_quantiles) -> DataFrame:
    """The headline measures and the average rate per group of a cube's rows, sliced by any of its columns before."""
    averages = [F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name) for name in AVERAGES]
    totals = cube.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("new_listings", "closed_sales")], *averages)
    medians = quantiles(cube, keys, "price", {"median_close_price": 0.5}, weight="rows")
    return totals.join(medians, list(keys), "left").select(*keys, *MEASURES, "avg_rate")


def defined_office() -> Column:
    name = strip("ListOfficeName")
    return F.when(~F.coalesce(F.lower(name), F.lit("")).isin(*UNDEFINED_NAMES), name)


def office_selections(activity: DataFrame) -> DataFrame:
    """`office` and, per dashboard filter, the sorted members that it has listings or sales in."""
    return activity.where("office is not null").groupBy("office").agg(
        *[F.sort_array(F.collect_set(c)).alias(c) for c in DASHBOARD_FILTERS])  # no more than there are members


def _market_numbers(selections: DataFrame) -> DataFrame:
    """Each different selection of members once, numbered by `block` and `slot`."""
    markets = selections.select("market", *DASHBOARD_FILTERS).dropDuplicates(["market"])
    number = F.row_number().over(Window.orderBy("market")) - 1  # a short row per market
    return markets.join(markets.select("market", F.floor(number / BLOCK).alias("block"), (number % BLOCK).alias("slot")), "market")


def _block_measures(table: pa.Table) -> pa.Table:
    """Sums and middle prices of up to `BLOCK` markets in one month, from the cube rows that any of them holds."""
    table = table.sort_by("price")
    held = np.stack([table[f"markets_{i}"].to_numpy() for i in range(BLOCK // 64)])
    sums = np.stack([table[c].to_numpy() for c in MARKET_SUMS], axis=1)
    price = table["price"].to_numpy()
    weight = np.where(np.isnan(price), 0, table["rows"].to_numpy())
    found = []
    for slot in range(BLOCK):
        mine = np.flatnonzero(held[slot // 64] >> (slot % 64) & 1)
        if len(mine):
            so_far = np.cumsum(weight[mine])
            n = so_far[-1]
            middle = price[mine[np.searchsorted(so_far, [(n - 1) // 2, n // 2], side="right")]] if n else [None, None]
            found.append([table["AnalysisMonth"][0].as_py(), int(table["block"][0].as_py()), slot, *sums[mine].sum(axis=0), *middle])
    names = ["AnalysisMonth", "block", "slot", *MARKET_SUMS, "low", "high"]
    types = [pa.date32(), pa.int64(), pa.int32(), *[pa.float64()] * (len(MARKET_SUMS) + 2)]
    return pa.table([pa.array([row[i] for row in found], t) for i, t in enumerate(types)], names)


def market_measures(cube: DataFrame, selections: DataFrame) -> DataFrame:
    """The headline measures per `market` of `selections` and month.

    Markets overlap widely, so no market gets a copy of its rows. A row goes once to each block of markets, with one bit for
    every market that holds its place.
    """
    markets = _market_numbers(selections)
    places = cube.select(*DASHBOARD_FILTERS).distinct()
    # A market meets its places by city, the filter with most members; the other two are looked up in its lists.
    others = [c for c in DASHBOARD_FILTERS if c != "City"]
    chosen = (markets.select("block", "slot", F.explode("City").alias("City"), *[F.col(c).alias(f"{c}_list") for c in others])
              .join(places, "City").where(" and ".join(f"array_contains({c}_list, {c})" for c in others)))
    bit = F.expr("shiftleft(1L, slot % 64)")
    holders = chosen.groupBy(*DASHBOARD_FILTERS, "block").agg(*[
        F.bit_or(F.when(F.floor(F.col("slot") / 64) == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"markets_{i}")
        for i in range(BLOCK // 64)])
    price = F.nanvl("price", F.lit(None).cast("double")).alias("price")
    rows = cube.groupBy("AnalysisMonth", *DASHBOARD_FILTERS, price).agg(
        F.sum("rows").alias("rows"), *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in MARKET_SUMS])
    measured = rows.join(holders, list(DASHBOARD_FILTERS)).drop(*DASHBOARD_FILTERS).groupBy("AnalysisMonth", "block").applyInArrow(
        _block_measures, "AnalysisMonth date, block long, slot int, "
        + ", ".join(f"{c} double" for c in (*MARKET_SUMS, "low", "high")))
    median = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(lerp(F.col("low"), F.col("high"), F.lit(0.5)))
    return measured.join(markets.select("market", "block", "slot"), ["block", "slot"]).select(
        "market", "AnalysisMonth", *[F.col(c).cast("long").alias(c) for c in ("new_listings", "closed_sales")],
        median.alias("median_close_price"), *[F.try_divide(f"{c}_sum", f"{c}_count").alias(c) for c in MEASURES if c in AVERAGES])


def office_market_benchmark(activity: DataFrame, selections: DataFrame | None = None) -> DataFrame:
    """Each office's monthly measures beside those of its market: all activity in the places that its selection names.

    `activity` has `ListOfficeName` besides its own columns. `selections` (`office` and lists of members per dashboard
    filter) defaults to where each office works. Offices with the same selection share one market, which is measured once.
    """
    activity = activity.withColumn("office", defined_office())
    selections = office_selections(activity) if selections is None else selections
    selections = selections.withColumn("market", F.sha2(F.to_json(F.struct(*DASHBOARD_FILTERS)), 256))
    placed = activity.where(" and ".join(f"{c} is not null" for c in ("AnalysisMonth", *DASHBOARD_FILTERS)))
    cube = activity_cube(placed, "office")
    whole = market_measures(cube, selections)
    lists = selections.select("office", *[F.col(c).alias(f"{c}_list") for c in DASHBOARD_FILTERS])
    in_market = cube.join(lists, "office").where(" and ".join(f"array_contains({c}_list, {c})" for c in DASHBOARD_FILTERS))
    own = cube_measures(in_market.select(cube.columns), ["office", "AnalysisMonth"])
    both = (selections.select("office", "market").join(whole, "market")
            .select("office", "AnalysisMonth", *[F.col(m).alias(f"market_{m}") for m in MEASURES])
            .join(own.select("office", "AnalysisMonth", *[F.col(m).alias(f"office_{m}") for m in MEASURES]), ["office", "AnalysisMonth"], "left"))
    return both.fillna(0, ["office_new_listings", "office_closed_sales"]).withColumnRenamed("AnalysisMonth", "month")
