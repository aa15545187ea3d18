"""Segment medians and capped samples on made-up rows, compared with NumPy and with the whole input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotline.operators import explore, quantiles
from lotline.operators.features import segment_report


@pytest.mark.parametrize("few", [0, 20_000])
def test_segment_medians_equal_numpy(spark, few, monkeypatch):
    """A hot segment, close values around powers of ten, negative and missing ones; by either way of joining."""
    monkeypatch.setattr(quantiles, "FEW_GROUPS", few)
    rng = np.random.default_rng(3)
    rows = [("hot" if n % 3 else f"c{n % 40}", None if n % 7 == 0 else f"t{n % 2}", float(v), float(d))
            for n, (v, d) in enumerate(zip(rng.normal(1.0, 0.02, 3000), rng.integers(-40, 200, 3000), strict=True))]
    rows += [("edge", "t0", v, 0.0) for v in (999.9999999999999, 1000.0, 1000.0000000000001, 5e-324, -1e308, float("inf"))]
    rows += [("none", "t1", None, float("nan")), ("one", "t1", -0.5, None)]
    df = spark.createDataFrame(rows, "county string, type string, price double, days double")
    found = segment_report(df, [("county", F.col("county")), ("type", F.col("type"))], "dimension",
                           [("price_median", "price"), ("days_median", "days")]).collect()
    expected = {}
    for place, name in enumerate(("county", "type")):
        for label in {r[place] for r in rows} - {None}:
            own = [r for r in rows if r[place] == label]
            values = [[r[i] for r in own if r[i] is not None and r[i] == r[i]] for i in (2, 3)]
            expected[name, label] = (len(own), *[float(np.median(v)) if v else None for v in values])
    assert {(r.dimension, r.label): (r.ClosedSales, r.price_median, r.days_median) for r in found} == expected


def test_segment_labels_are_not_copied_per_measure(spark, monkeypatch):
    ranked, running = [], quantiles._running
    monkeypatch.setattr(quantiles, "_running", lambda df, *args: ranked.append(df) or running(df, *args))
    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", None)], "county string, price double")
    found = segment_report(df, [("county", F.col("county"))], "dimension", [("price_median", "price")]).collect()
    assert {tuple(r) for r in found} == {("county", "a", 2, 2.5), ("county", "b", 1, None)}
    assert ranked and all(dtype != "string" for df in ranked for _, dtype in df.dtypes)


def test_capped_sample_is_full_repeatable_and_trimmed(spark):
    df = spark.range(5000).select(F.col("id").alias("src_pos"), F.col("id").cast("string").alias("ListPrice"),
                                  F.when(F.col("id") < 30, F.lit("7")).alias("ClosePrice"))
    fields = ["ListPrice", "ClosePrice"]
    values = explore.field_values(df, fields)
    stats = explore.field_statistics(values).persist()

    def sample(data, seed=42):
        rows = explore.capped_sample(data, values, stats, "sold", fields, cap=100, seed=seed).collect()
        return sorted((r.field, r.value) for r in rows)

    found = sample(df)
    assert [v for f, v in found if f == "ClosePrice"] == [7.0] * 30
    prices = [v for f, v in found if f == "ListPrice"]
    assert len(prices) == len(set(prices)) == 100 and min(prices) >= 49.99 and max(prices) <= 4949.01
    assert found == sample(df.repartition(7)) != sample(df, seed=1)
