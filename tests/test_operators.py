"""Hand-worked edge cases for the operators, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotline.functions.formatting import money_thousands, percent_one_decimal
from lotline.functions.numbers import round_half_even, safe_ratio
from lotline.functions.parse import parse_date, parse_double
from lotline.operators import ingest, outliers, serving
from lotline.operators.cleaning import annotate, cleaned_rows, geo_exclusion_reasons
from lotline.operators.features import district_assign
from lotline.operators.quantiles import bracketed_quantiles, exact_quantiles
from lotline.operators.spatial import mark_inside, polygon_edges


def test_parse_rules(spark):
    rows = [("12",), (" 3.5 ",), ("1,850",), ("NaN",), ("abc",), ("12d",), ("",), (None,), ("-4e2",), (".5",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(parse_double("v")).collect()]
    assert got == [12.0, 3.5, None, None, None, None, None, None, -400.0, 0.5]
    dates = [("2024-02-29",), ("2025-02-30",), ("2024-05-01T10:00:00",), ("2024",), ("abc",), (None,)]
    got = [r[0] for r in spark.createDataFrame(dates, "v string").select(parse_date("v")).collect()]
    assert got == [dt.date(2024, 2, 29), None, dt.date(2024, 5, 1), None, None, None]


def test_safe_ratio_and_rounding(spark):
    df = spark.createDataFrame([(0.0, 5.0), (5.0, 0.0), (-4.0, -2.0), (6.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(safe_ratio("a", "b")).collect()] == [None, None, None, 2.0]
    vals = spark.createDataFrame([(0.125,), (2.675,), (1.005,)], "x double")
    assert [r[0] for r in vals.select(round_half_even("x", 2)).collect()] == [0.12, 2.68, 1.0]


def test_exact_quantiles_on_a_hot_group(spark):
    # One group holds most values, with a large run of one repeated price.
    import numpy as np
    rng = np.random.default_rng(7)
    vals = [float(x) for x in rng.integers(1, 5000, 3000)] + [777.0] * 2000
    rows = [("hot", v) for v in vals] + [("cold", 1.0), ("cold", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    for search in (exact_quantiles, bracketed_quantiles):
        got = {r["g"]: r for r in search(df, ["g"], "v", {"q": 0.37, "m": 0.5}).collect()}
        assert got["hot"]["q"] == np.quantile(vals, 0.37)
        assert got["hot"]["m"] == np.quantile(vals, 0.5)
        assert got["cold"]["m"] == 2.0


@pytest.mark.parametrize("sketch", ["coarse", "fine", "wrong"])
def test_bracketed_quantiles_equal_numpy(spark, sketch, monkeypatch):
    import numpy as np
    rng = np.random.default_rng(3)
    groups = {"wide": rng.normal(size=20_000), "few": rng.normal(size=7), "one": np.array([4.0]), "same": np.full(500, 2.5)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs] + [("wide", None), ("none", float("nan"))],
                               "g string, v double").repartition(4)
    probs = {"min": 0.0, "p01": 0.01, "q1": 0.25, "m": 0.5, "near": 0.501, "p99": 0.99, "max": 1.0}
    if sketch == "wrong":  # a made-up sketch whose brackets miss every rank
        monkeypatch.setattr(F, "percentile_approx", lambda _, marks, accuracy: F.array(*[F.lit(-1e9) for _ in marks]))
    found = {r.g: r for r in bracketed_quantiles(df, ["g"], "v", probs, "n", 0.0001 if sketch == "fine" else 0.01).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g].n == len(values)
        assert [found[g][name] for name in probs] == [np.quantile(values, p) for p in probs.values()]


def test_monthly_file_select_and_missing_months(spark):
    manifest = spark.createDataFrame(
        [("x_export_202401.csv", "x"), ("x_export_202401_filled.csv", "x"), ("x_export_2024.csv", "x"),
         ("x_export_202411.csv", "x"), ("x_export_202501.csv", "x"), ("x_export_202402 (copy).csv", "x")],
        "file_name string, kind string")
    sel = ingest.monthly_file_select(manifest.withColumn("kind", F.lit("x")))
    # Made-up kind `x` for the test; the manifest's prefix must equal its kind.
    got = {r["file_name"]: r["chosen"] for r in sel.collect()}
    assert got == {"x_export_202401.csv": False, "x_export_202401_filled.csv": True,
                   "x_export_202411.csv": True, "x_export_202501.csv": True}
    miss = ingest.missing_months(sel, "202411", "202501", kinds=("x",)).collect()
    assert [(r["kind"], r["month"]) for r in miss] == [("x", "202412")]
    assert ingest.missing_months(sel, "202502", "202501", kinds=("x",)).count() == 0


def test_duplicate_columns(spark):
    ok = spark.createDataFrame([("1", "1", None), (None, None, "z")], "a string, a_1 string, b_1 string")
    df, removed = ingest.verify_and_drop_duplicates(ok)
    assert removed == ["a_1"] and df.columns == ["a", "b_1"]
    bad = spark.createDataFrame([("1", "2")], "a string, a_1 string")
    with pytest.raises(ingest.DuplicateColumnMismatch):
        ingest.verify_and_drop_duplicates(bad)


def test_source_position_is_rank(spark):
    rows = [("202402", 5), ("202401", 9), ("202401", 2), ("202402", 1), ("202401", 2)]
    df = spark.createDataFrame(rows, "month string, line_no long").repartition(3)
    placed = ingest.add_source_position(df).cache()
    out = ingest.finish_source_position(placed, ingest.partition_offsets(placed))
    got = sorted((r["month"], r["line_no"], r["src_pos"]) for r in out.collect())
    assert [g[2] for g in sorted(got, key=lambda t: t[2])] == [1, 2, 3, 4, 5]
    assert {(m, l) for m, l, p in got if p <= 3} == {("202401", 2), ("202401", 9)}


SQUARE = "[[[-120.0,34.0],[-118.0,34.0],[-118.0,36.0],[-120.0,36.0],[-120.0,34.0]]," \
         "[[-119.5,34.5],[-119.0,34.5],[-119.0,35.0],[-119.5,35.0],[-119.5,34.5]]]"


def test_geofence_cases(spark):
    # A made-up square region with a square hole.
    region = spark.createDataFrame([(0, "Polygon", SQUARE)], "feature_no long, geometry_type string, coordinates string")
    edges = polygon_edges(region, ["feature_no"])
    rows = [(1, "-118.5", "35.5", "NV"), (2, "-117.0", "35.0", "CA"), (3, None, "35.0", " ca "),
            (4, None, None, None), (5, "-119.2", "34.7", "CA"), (6, "0", "0", "CA"), (7, "-100", "95", "CA")]
    df = spark.createDataFrame(rows, "src_pos long, Longitude string, Latitude string, StateOrProvince string")
    ann = annotate(df.withColumn("kind", F.lit("sold")), edges, [])
    kept = {r["src_pos"]: r["california_filter_method"] for r in cleaned_rows(ann).collect()}
    assert kept == {1: "coordinates", 3: "state_fallback_missing_coordinates"}
    reasons = {r["reason"]: r["rows"] for r in geo_exclusion_reasons(ann, "sold").collect()}
    assert reasons == {"missing_coordinates": 1, "zero_coordinate": 1, "impossible_coordinate": 1,
                       "positive_longitude": 0, "outside_non_ca_label": 0, "outside_ca_label": 2}


def test_points_in_overlapping_parts_and_inside_cells(spark):
    # A made-up region of two overlapping squares, the first with a hole that the second covers in part.
    second = "[[[-118.5,34.2],[-117.0,34.2],[-117.0,35.5],[-118.5,35.5],[-118.5,34.2]]]"
    third = "[[[-119.2,34.6],[-118.6,34.6],[-118.6,34.9],[-119.2,34.9],[-119.2,34.6]]]"
    region = spark.createDataFrame([(0, "MultiPolygon", f"[{SQUARE},{second},{third}]")],
                                   "feature_no long, geometry_type string, coordinates string")
    points = [(-118.25, 35.05, True), (-117.5, 35.0, True), (-119.35, 34.75, False), (-119.1, 34.75, True), (-119.75, 35.55, True),
              (-119.1, 34.95, False), (-116.9, 35.0, False), (-120.05, 34.05, False), (float("nan"), 35.0, False), (None, 35.0, False)]
    df = spark.createDataFrame(points, "Longitude double, Latitude double, expected boolean")
    assert mark_inside(df, polygon_edges(region, ["feature_no"])).where("inside != expected").count() == 0


def test_district_shared_edge_and_split_name(spark):
    # Made-up districts: two neighbours sharing the edge x = -119, and one name split over two features.
    a = "[[[-120.0,34.0],[-119.0,34.0],[-119.0,35.0],[-120.0,35.0],[-120.0,34.0]]]"
    b = "[[[-119.0,34.0],[-118.0,34.0],[-118.0,35.0],[-119.0,35.0],[-119.0,34.0]]]"
    districts = spark.createDataFrame([
        (1, "Elementary", "Alpha", "1", "Polygon", a), (2, "Elementary", "Beta", "2", "Polygon", b),
        (3, "Unified", "Gamma", "3", "Polygon", a), (4, "Unified", " Gamma ", "3", "Polygon", b),
    ], "feature_no long, layer string, name string, code string, geometry_type string, coordinates string")
    edges = polygon_edges(districts, ["feature_no", "layer", "name", "code"]).withColumn("name", F.trim("name"))
    pts = spark.createDataFrame([(1, -119.0, 34.5), (2, -119.5, 34.5), (3, -119.5, 95.0), (4, None, None)],
                                "src_pos long, Longitude double, Latitude double")
    out = {r["src_pos"]: r for r in district_assign(pts, edges).collect()}
    assert out[1]["CDEElementarySchoolDistrict"] == "Alpha | Beta"
    assert out[1]["CDEElementarySchoolDistrictMatchCount"] == 2
    assert out[1]["CDEUnifiedSchoolDistrict"] == "Gamma" and out[1]["CDEUnifiedSchoolDistrictMatchCount"] == 2
    assert out[2]["CDEElementarySchoolDistrict"] == "Alpha"
    assert out[3]["CDEElementarySchoolDistrict"] is None and out[3]["CDEElementarySchoolDistrictMatchCount"] == 0
    assert out[4]["CDEHighSchoolDistrictMatchCount"] == 0
    assert len(out) == 4


def test_latest_version_rules(spark):
    d = dt.date
    rows = [
        (1, "K1", d(2024, 1, 5), d(2024, 1, 5)), (2, "K1", d(2024, 1, 5), d(2024, 1, 5)),  # equal dates
        (3, "K2", d(2024, 3, 1), d(2024, 3, 1)), (4, "K2 ", None, None),
        (5, "", d(2024, 1, 1), d(2024, 1, 1)), (6, None, d(2024, 1, 1), d(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "src_pos long, ListingKey string, ContractStatusChangeDate date, CloseDate date")
    got = sorted(r["src_pos"] for r in serving.latest_version(df, "sold").collect())
    assert got == [2, 3, 5, 6]


def test_kpi_text(spark):
    df = spark.createDataFrame([(851234.0, 0.97349), (None, None)], "p double, r double")
    got = [(r[0], r[1]) for r in df.select(money_thousands("p"), percent_one_decimal("r")).collect()]
    assert got == [("$851K", "97.3%"), ("No data", "No data")]


def test_reconciliations_notice_what_is_wrong(spark):
    rows = spark.createDataFrame([("sold", 1, "A", False), ("sold", 2, "B", True), ("sold", 3, None, False)],
                                 "kind string, src_pos long, ListingKey string, AnalysisExcludeFlag boolean")
    clean = rows.where("not AnalysisExcludeFlag")

    def check(flagged, written):
        report = outliers.outlier_reconcile(rows, flagged, written, "sold")
        return {name for name, ok in report.first().asDict().items() if ok is False}
    assert check(rows, clean) == set()
    swapped = rows.withColumn("ListingKey", F.when(F.col("src_pos") == 1, "B").otherwise(F.col("ListingKey")))
    assert check(swapped, clean) == {"keys_in_order", "passed"}
    assert check(rows, rows) == {"clean_unmarked", "clean_plus_excluded", "passed"}
    assert check(rows.where("src_pos < 3"), clean) == {"flagged_equals_source", "keys_in_order", "passed"}
    with pytest.raises(outliers.ReconcileFailed):
        outliers.gate_reconcile(outliers.outlier_reconcile(rows, rows, rows, "sold"))
    activity = spark.createDataFrame([("k1", dt.date(2024, 1, 1), 1, 0), ("k2", None, 0, 1)],
                                     "ActivityKey string, AnalysisMonth date, NewListings long, ClosedSales long")
    assert serving.extract_reconcile(activity, activity).first().matches
    for other in (activity.limit(1), activity.withColumn("ClosedSales", F.lit(1)), activity.fillna("k3").withColumn("ActivityKey", F.lit("k"))):
        assert not serving.extract_reconcile(activity, other).first().matches
