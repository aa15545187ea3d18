"""Revisions, drifting fences and comparable sales against plain recomputation; made-up rows where not from the tables."""

import datetime as dt
import math
import random
from statistics import median

import numpy as np
import pytest

from lotline.operators import comparables, quantiles
from lotline.operators.comparables import comparable_sales
from lotline.operators.quantiles import exact_quantiles
from lotline.plans import queries


def first_of(day):
    return day and day.replace(day=1)


def test_quantiles_up_to_each_step_with_values_taken_away(spark):
    rows = [("a", 1, 5.0, 1), ("a", 1, 7.0, 2), ("a", 2, 7.0, -1), ("a", 2, 1.0, 1), ("b", 2, 3.0, 1), ("b", 3, 3.0, -1), ("b", 3, None, 1)]
    found = exact_quantiles(spark.createDataFrame(rows, "k string, step int, v double, w int"), ["k"], "v", {"m": 0.5}, "n",
                            upto=("step", [1, 2, 3]), weight="w")
    assert {tuple(r) for r in found.select("k", "step", "m", "n").collect()} == {
        ("a", 1, 7.0, 3), ("a", 2, 5.0, 3), ("a", 3, 5.0, 3), ("b", 2, 3.0, 1)}


def test_a_step_looks_only_at_values_near_its_quantiles(spark, monkeypatch):
    """Else every value would be copied for each later step, and these copies sorted."""
    ranked, running = [], quantiles._running
    monkeypatch.setattr(quantiles, "_running", lambda df, *args: ranked.append(df) or running(df, *args))
    values = spark.range(6000).selectExpr("1 as k", "cast(id % 20 as int) as step", "cast(id * 37 % 6000 + 1000 as double) as v")
    found = exact_quantiles(values, ["k"], "v", {"m": 0.5}, upto=("step", list(range(20))))
    rows = values.toPandas()
    assert {r.step: r.m for r in found.collect()} == {s: rows.v[rows.step <= s].median() for s in range(20)}
    assert ranked[-1].count() < 600


def test_comparables_equal_a_search_of_all_sales(spark):
    rng, start = random.Random(4), dt.date(2024, 1, 1)

    def row(n):
        spread = rng.choice([0.0, 0.002, 0.03, 0.2])  # many at one point, others near or out of reach
        point = [None, None] if n % 41 == 0 else [34 + rng.uniform(-spread, spread), rng.choice([-118, 180]) + rng.uniform(-spread, spread)]
        if point[1] and point[1] > 180:
            point[1] -= 360
        return (n, rng.choice([None, " ", f"{n % 150} ", str(n % 150)]), rng.choice(["Condo", " Condo", "House", " ", None]),
                start + dt.timedelta(rng.randrange(500)) if n % 37 else None, *point, rng.choice([None, 100.0, 250.0, 70.5]), rng.choice([None, 0.0, 50.0]), 9000.0)

    def frame(rows, day):
        return spark.createDataFrame(rows, f"src_pos long, ListingKey string, PropertySubType string, {day} date, Latitude double, "
                                           "Longitude double, PricePerSqFt double, LivingArea double, ListPrice double")

    # One sale per key, as among latest versions.
    listings, sales, keys = [row(n) for n in range(300)], [], set()
    for sale in (row(n) for n in range(1500)):
        key = (sale[1] or "").strip()
        if key not in keys or not key:
            sales.append(sale)
            keys.add(key)

    def km(a, b):
        (la, lo), (lb, mo) = (map(math.radians, x[4:6]) for x in (a, b))
        return 2 * 6371 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2))

    found = {r.src_pos: tuple(r)[1:] for r in comparable_sales(frame(listings, "ListingContractDate"), frame(sales, "CloseDate")).collect()}
    assert len(found) == len(listings)
    for one in listings:
        near = [(round(km(one, s), 9), -s[3].toordinal(), -s[0], s) for s in sales
                if None not in (*one[2:6], *s[2:7]) and one[2].strip() and one[2].strip() == s[2].strip()
                and not ((one[1] or "").strip() and (one[1] or "").strip() == (s[1] or "").strip())
                and 1 <= (one[3] - s[3]).days <= 180 and km(one, s) <= 5]
        best = [s for *_, s in sorted(near)[:5]]
        price = median(s[6] for s in best) if best else None
        estimate = None if price is None or one[7] is None else price * one[7]
        assert found[one[0]] == ([s[0] for s in best], price, estimate, one[8] / estimate if estimate else None)
    assert sum(len(v[0]) == 5 for v in found.values()) > 20 and any(0 < len(v[0]) < 5 for v in found.values())


def test_comparables_are_sought_closer_where_sales_are_dense(spark, monkeypatch):
    # Made-up sales a few centimetres apart, northward from the listing.
    columns = "src_pos long, ListingKey string, PropertySubType string, {} date, Latitude double, Longitude double, " \
              "PricePerSqFt double, LivingArea double, ListPrice double"
    sales = [(n, f"s{n}", "Condo", dt.date(2024, 1, 5), 34 + n * 1e-6, -118.0, 100.0, 50.0, 9000.0) for n in range(2000)]
    listing = [(7, "l7", "Condo", dt.date(2024, 2, 1), 34.0, -118.0, None, 50.0, 9000.0)]
    radii, nearest = [], comparables._nearest
    monkeypatch.setattr(comparables, "_nearest", lambda rows, sold, radius, *more: radii.append(radius) or nearest(rows, sold, radius, *more))
    found = comparable_sales(spark.createDataFrame(listing, columns.format("ListingContractDate")),
                             spark.createDataFrame(sales, columns.format("CloseDate"))).first()
    assert found.comparables == [0, 1, 2, 3, 4]
    assert radii == sorted(radii) and radii[0] < 0.2 and radii[-1] == 5.0
