"""Comparable sales: each listing's nearest recent sales of the same subtype, and the price they suggest.

Points are placed in space (km from the earth's centre), where a cube cell is as wide everywhere and nothing wraps
around. The search starts within a short radius, and only listings that find too few sales there go on to the next, so
dense places never pair everything within reach. The more sales there are, the shorter is the radius to start with.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.functions.text import clean_text
from lotline.rules import EVENT_DATE
from lotline.session import checkpoint_root

EARTH_KM = 6371.0
AXES = ("x", "y", "z")
#: With more sales than this in the cell of a typical sale, the search starts closer.
CROWD = 128
#: Width of a cell in radii. In wide cells, few listings are within reach of a second one and have to be copied.
CELL_RADII = 8


def _place() -> dict[str, Column]:
    lat, lon = F.radians("lat"), F.radians("lon")
    return {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}


def _great_circle_km(a: str, b: str) -> Column:
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half_lat, half_lon = (lat_b - lat_a) / 2, F.radians(F.col(f"{b}.lon") - F.col(f"{a}.lon")) / 2
    root = F.sqrt(F.pow(F.sin(half_lat), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lon), 2))
    return 2 * EARTH_KM * F.asin(F.least(root, F.lit(1.0)))


def _cells(sales: DataFrame, radius: float, days: int) -> DataFrame:
    """Sales with the cell they are in and their span of `days` days."""
    return sales.withColumns({f"cell_{c}": F.floor(F.col(c) / (CELL_RADII * radius)) for c in AXES}
                             | {"span": F.floor(F.unix_date("day") / days)})


def _closer_radii(sales: DataFrame, radius: float, days: int) -> list[float]:
    """Radii to search before `radius`, each half the next. Every halving leaves about a quarter of the sales in a cell."""
    cells = _cells(sales, radius, days).groupBy("subtype", "span", *[f"cell_{c}" for c in AXES]).agg(F.count("*").alias("n"))
    crowd = cells.agg(F.sum(F.col("n").cast("double") * F.col("n")) / F.sum("n")).first()[0] or 0
    return [radius / 2**i for i in range(math.ceil(math.log(max(crowd / CROWD, 1), 4)), 0, -1)]


def _nearest(listings: DataFrame, sales: DataFrame, radius: float, days: int, wanted: int) -> DataFrame:
    """The `wanted` nearest sales within `radius` km of each listing, ranked.

    A sale is in one cell; what is within reach of a listing lies in at most two cells along each axis, mostly in one.
    It lies in at most two spans of `days` days, too.
    """
    size = CELL_RADII * radius
    sold_at, near = _cells(sales, radius, days), listings
    for c in AXES:
        near = near.withColumn(f"cell_{c}", F.explode(F.array_distinct(F.array(
            *[F.floor((F.col(c) + side) / size) for side in (-radius, radius)]))))
    near = near.withColumn("span", F.explode(F.array_distinct(F.array(
        *[F.floor((F.unix_date("day") - ago) / days) for ago in (days, 1)]))))
    same_place = [F.col(f"l.{c}") == F.col(f"s.{c}") for c in ("subtype", "span", *[f"cell_{c}" for c in AXES])]
    gap = F.datediff("l.day", "s.day")
    pairs = (near.alias("l").join(sold_at.alias("s"), same_place)
             .where(gap.between(1, days) & ~F.coalesce(F.col("l.key") == F.col("s.key"), F.lit(False)))
             .select("l.src_pos", F.col("s.src_pos").alias("sale"), F.col("s.day").alias("closed_on"), "s.price_per_sqft",
                     _great_circle_km("l", "s").alias("km")).where(F.col("km") <= radius))
    order = Window.partitionBy("src_pos").orderBy("km", F.col("closed_on").desc(), F.col("sale").desc())
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted)


def comparable_sales(listings: DataFrame, sales: DataFrame, wanted: int = 5, days: int = 180,
                     radii_km: Sequence[float] = (0.2, 1.0, 5.0)) -> DataFrame:
    """Every listing with its comparables, their median price per square foot and the price that suggests.

    Both inputs hold latest versions, so a key has one sale. Comparables closed 1 to `days` days before the listing's
    contract date, within the last of `radii_km`; nearest first, then the later close, then the greater position. A row
    that lacks a date, point or subtype has none, or is none.
    """
    checkpoint_root(listings.sparkSession)

    def points(rows: DataFrame, kind: str, *more: Column) -> DataFrame:
        return rows.select(
            "src_pos", clean_text("ListingKey").alias("key"), clean_text("PropertySubType").alias("subtype"),
            F.col(EVENT_DATE[kind]).alias("day"), F.col("Latitude").alias("lat"), F.col("Longitude").alias("lon"), *more).where(
            "subtype is not null and day is not null and lat is not null and lon is not null").withColumns(_place())

    sold = points(sales, "sold", F.col("PricePerSqFt").alias("price_per_sqft")).where("price_per_sqft is not null")
    # At one point and day only the greatest positions can be chosen: one more than wanted, as one may be the listing's own.
    at_once = Window.partitionBy("subtype", "lat", "lon", "day").orderBy(F.col("src_pos").desc())
    sold = sold.withColumn("n", F.row_number().over(at_once)).where(F.col("n") <= wanted + 1).drop("n").checkpoint()
    open_, found = points(listings, "listing").checkpoint(), None
    for radius in (*_closer_radii(sold, radii_km[0], days), *radii_km):
        near = _nearest(open_, sold, radius, days, wanted).checkpoint()
        if radius != radii_km[-1]:
            full = near.where(F.col("rank") == wanted).select("src_pos")
            near, open_ = near.join(full, "src_pos", "left_semi"), open_.join(full, "src_pos", "left_anti")
        found = near if found is None else found.union(near)
    chosen = found.groupBy("src_pos").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "sale"))), lambda s: s["sale"]).alias("comparables"),
        F.median("price_per_sqft").alias("median_price_per_sqft"))
    estimate = F.col("median_price_per_sqft") * F.col("LivingArea")
    return listings.select("src_pos", "LivingArea", "ListPrice").join(chosen, "src_pos", "left").select(
        "src_pos", F.coalesce("comparables", F.array().cast("array<bigint>")).alias("comparables"), "median_price_per_sqft",
        estimate.alias("estimated_price"), F.try_divide("ListPrice", estimate).alias("list_to_estimate_ratio"))
