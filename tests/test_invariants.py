"""Invariants the pipeline promises: incremental equals batch, streams equal batch and
resume without duplicates, results do not depend on partitioning, plans stay in the JVM."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lotline.operators import serving
from lotline.plans import queries
from lotline.sources.landed import table_path
from lotline.sources.pages import extract_landed_pages
from lotline.streaming.counts import latest_snapshot, monthly_counts, run_count_stream
from lotline.streaming.pages import run_page_streams
from lotline.streaming.versions import latest_versions, merge_landed_versions


def bag(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_upsert_by_month_equals_batch(spark, small_dir):
    cols = ["kind", "src_pos", "ListingKey"]
    assert bag(queries.latest_version_upsert(spark, small_dir), cols) == \
        bag(queries.latest_version(spark, small_dir), cols)


def test_latest_versions_after_a_restart_and_repeats(spark, tmp_path):
    # Made-up versions of a few keys, in files that land in any order and twice.
    schema = "kind string, src_pos long, ListingKey string, ContractStatusChangeDate date, CloseDate date"
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    rows = [(f" K{n % 20}", 1 + n % 7) for n in range(60)] + [(None, 1), (" ", 1), ("K3", 9), ("K3 ", 9)]
    rows = spark.createDataFrame([("sold", n, key, None, dt.date(2024, month, 1)) for n, (key, month) in enumerate(rows)], schema)
    for n, some in enumerate(("month(CloseDate) > 4", "month(CloseDate) <= 4", "month(CloseDate) = 9")):
        rows.where(some).write.parquet(f"{landing}/{n}")
        merge_landed_versions(spark, landing, table, "sold", rows.schema)
    assert bag(latest_versions(spark, table), ["src_pos"]) == bag(serving.latest_version(rows, "sold"), ["src_pos"])


def test_page_delivered_again_in_a_new_file_adds_nothing(spark, small_dir, tmp_path):
    pages = spark.read.parquet(table_path(small_dir, "api_pages"))
    folder, out, cols = str(tmp_path / "landed"), str(tmp_path / "out"), ["page_id", "position"]
    pages.where("page_id % 2 = 0").write.parquet(folder)
    run_page_streams(spark, folder, "*.parquet", out, pages.schema)
    pages.write.mode("append").parquet(folder)
    records, _ = run_page_streams(spark, folder, "*.parquet", out, pages.schema)
    assert bag(spark.read.parquet(records), cols) == bag(extract_landed_pages(pages), cols)


def test_page_stream_equals_batch_and_resumes_without_duplicates(spark, small_dir):
    pages = spark.read.parquet(table_path(small_dir, "api_pages"))
    out = tempfile.mkdtemp(prefix="page-stream-")
    cols = ["page_id", "position", "ListingKey"]
    records, quarantine = run_page_streams(spark, small_dir, "api_pages.parquet", out, pages.schema)
    first = bag(spark.read.parquet(records), cols)
    assert first == bag(extract_landed_pages(pages), cols)
    # A second run over the same checkpoint finds nothing new.
    run_page_streams(spark, small_dir, "api_pages.parquet", out, pages.schema)
    assert bag(spark.read.parquet(records), cols) == first
    rejected = pages.where(~F.col("body").contains('"value"')).count()
    assert spark.read.parquet(quarantine).count() == rejected


def test_page_stream_reads_a_table_that_is_a_folder_of_files(spark, small_dir, tmp_path):
    pages = spark.read.parquet(table_path(small_dir, "api_pages"))
    pages.repartition(3).write.parquet(table_path(str(tmp_path), "api_pages"))
    cols = ["page_id", "position", "ListingKey"]
    assert bag(queries.stream_landed_pages(spark, str(tmp_path)), cols) == bag(extract_landed_pages(pages), cols)


def test_count_stream_equals_batch_and_resumes(spark, small_dir):
    sources, batch = {}, None
    for kind, name in (("listing", "listing_rows"), ("sold", "sold_rows")):
        df = spark.read.parquet(table_path(small_dir, name))
        sources[kind] = (small_dir, f"{name}.parquet", df.schema)
        part = df.select(F.lit(kind).alias("kind"), "source_file", "PropertyType")
        batch = part if batch is None else batch.unionByName(part)
    out = tempfile.mkdtemp(prefix="count-stream-")
    cols = ["kind", "month", "rows", "residential_rows"]
    snaps = run_count_stream(spark, sources, out)
    assert bag(latest_snapshot(spark, snaps), cols) == bag(monthly_counts(batch), cols)
    run_count_stream(spark, sources, out)
    assert bag(latest_snapshot(spark, snaps), cols) == bag(monthly_counts(batch), cols)


def test_count_stream_reads_tables_that_are_folders_of_files(spark, small_dir, tmp_path):
    for name in ("listing_rows", "sold_rows"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(str(tmp_path), name))
    cols = ["kind", "month", "rows", "residential_rows"]
    assert bag(queries.stream_monthly_counts(spark, str(tmp_path)), cols) == \
        bag(queries.stream_monthly_counts(spark, small_dir), cols)


def test_latest_version_ignores_partitioning(spark):
    # Made-up versions: one hot key, keyless rows, ties broken by position.
    rows = [("sold", i, "HOT" if i % 3 else None, f"2024-0{1 + i % 9}-01", None) for i in range(1, 300)]
    rows += [("sold", 1000 + i, f" K{i % 7} ", "2024-05-01", "2024-06-01") for i in range(50)]
    df = spark.createDataFrame(rows, "kind string, src_pos long, ListingKey string, CloseDate string, "
                                     "ContractStatusChangeDate string")
    df = df.withColumns({"CloseDate": F.to_date("CloseDate"),
                         "ContractStatusChangeDate": F.to_date("ContractStatusChangeDate")})
    cols = ["src_pos"]
    base = bag(serving.latest_version(df, "sold"), cols)
    assert bag(serving.latest_version(df.repartition(7), "sold"), cols) == base
    assert bag(serving.latest_version(df.coalesce(1), "sold"), cols) == base
    keyless = df.where(F.col("ListingKey").isNull()).count()
    assert len(base) == keyless + 1 + 7


@pytest.mark.parametrize("name", ["detect_outliers", "district_assign", "segment_summary",
                                  "geofence_filter", "latest_version", "iqr_thresholds"])
def test_plans_stay_in_the_jvm(spark, small_dir, name, capsys):
    getattr(queries, name)(spark, small_dir).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"
