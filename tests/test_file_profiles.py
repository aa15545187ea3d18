"""Profiles per file: new files alone are read, and merged profiles equal a scan of all rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotline.operators.cleaning import missing_profile
from lotline.operators.file_profiles import merged_profile, profile_changes, update_profiles
from lotline.operators.ingest import chosen_rows, duplicate_column_report, monthly_file_select
from lotline.sources.landed import read_export_rows, read_landed_files


def test_merged_profiles_equal_a_full_scan(spark, small_dir, tmp_path):
    manifest = read_landed_files(spark, small_dir)
    selection, rows = monthly_file_select(manifest), read_export_rows(spark, small_dir, "listing")
    merged = merged_profile(update_profiles(rows, manifest, selection, "listing", str(tmp_path / "profiles")))
    found = {r.column: (r.rows, r.missing_count, r.missing_percent) for r in merged.collect()}
    chosen = chosen_rows(rows, selection, "listing")
    fields = [c for c in chosen.columns if c not in ("kind", "month", "source_file", "line_no")]
    assert found == {r.column: (r.rows, r.missing_count, r.missing_percent) for r in missing_profile(chosen, fields).collect()}
    copies = {r.column: r.base for r in duplicate_column_report(chosen.select(fields)).collect() if r.equal}
    assert {r.column: r.duplicate_of for r in merged.where("duplicate_of is not null").collect()} == copies


def test_only_new_and_replaced_files_are_read(spark, tmp_path):
    # Made-up files of two months; the second lands anew later.
    def rows(price):
        found = [("sold_export_202401.csv", 1, "5", "5"), ("sold_export_202401.csv", 2, " ", " "), ("sold_export_202402.csv", 1, price, "7")]
        return spark.createDataFrame([("sold", *r) for r in found], "kind string, source_file string, line_no long, ListPrice string, ListPrice_1 string")

    def manifest(day):
        return spark.createDataFrame([("sold_export_202401.csv", "sold", 10, dt.datetime(2024, 2, 1)),
                                      ("sold_export_202402.csv", "sold", 10, dt.datetime(2024, 3, day))],
                                     "file_name string, kind string, bytes long, landed_at timestamp")
    folder = str(tmp_path / "profiles")
    selection = monthly_file_select(manifest(1))
    first = profile_changes(update_profiles(rows("x"), manifest(1), selection, "sold", folder))
    assert {(r.month, r.column): (r.missing, r.unparsed, r.duplicate_of, r.share_change) for r in first.collect()} == {
        ("202401", "ListPrice"): (1, 0, None, None), ("202401", "ListPrice_1"): (1, None, "ListPrice", None),
        ("202402", "ListPrice"): (0, 1, None, -0.5), ("202402", "ListPrice_1"): (0, None, None, -0.5)}
    read = F.when(F.col("source_file") == "sold_export_202401.csv", F.raise_error(F.lit("read again"))).otherwise(F.col("ListPrice"))
    guarded = rows(None).withColumn("ListPrice", read)
    with pytest.raises(Exception, match="read again"):
        guarded.collect()
    again = profile_changes(update_profiles(guarded, manifest(2), selection, "sold", folder)).where("column = 'ListPrice'")
    assert [(r.month, r.missing, r.change) for r in again.orderBy("month").collect()] == [("202401", 1, None), ("202402", 1, "vanished")]
