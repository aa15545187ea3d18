"""Reports over small rows made up here, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from lotline.functions.text import true_flag
from lotline.operators import cleaning, explore
from lotline.plans.pipeline import pipeline_for
from lotline.sources.csv_exports import write_table


def explored(report, df, **options):
    values = explore.field_values(df, ["ListPrice"])
    return report(values, explore.field_statistics(values), "listing", **options)


@pytest.fixture(scope="module")
def prices(spark):
    """0 to 100, each once, as text; one value does not parse and one is missing."""
    return spark.createDataFrame([(str(n),) for n in range(101)] + [("n/a",), (None,)], "ListPrice string")


def test_histogram_of_values_between_the_outer_percents(prices):
    bins = explored(explore.trimmed_histogram, prices, bins=7).orderBy("bin").collect()
    assert [(r.bin_low, r.bin_high, r["count"]) for r in bins] == [
        (1.0 + 14 * i, 15.0 + 14 * i, 14 if i < 6 else 15) for i in range(7)]  # 1 to 99; the last bin holds its upper end


def test_histogram_of_one_value_has_it_in_the_first_bin(spark):
    bins = explored(explore.trimmed_histogram, spark.createDataFrame([("5",), ("5",)], "ListPrice string"), bins=3)
    assert [r["count"] for r in bins.orderBy("bin").collect()] == [2, 0, 0]


def test_box_statistics(spark):
    values = [*range(10, 30), 45, 90]  # trimming takes 10 and 90, 45 lies beyond the upper whisker
    row = explored(explore.boxplot_stats, spark.createDataFrame([(str(v),) for v in values], "ListPrice string")).first()
    assert (row.q1, row.median, row.q3) == (15.75, 20.5, 25.25)
    assert (row.low_whisker, row.high_whisker, row.fliers) == (11.0, 29.0, 1)
    assert (row.untrimmed_median, row.untrimmed_min, row.untrimmed_max) == (20.5, 10.0, 90.0)


def test_columns_missing_in_more_than_nine_rows_of_ten_are_dropped(spark):
    rows = [(n, None if n < 9 else "x", " " if n else None, "y") for n in range(10)]
    report = cleaning.sparse_columns_report(spark.createDataFrame(rows, "id int, at_limit string, blank string, id_1 string"), "sold")
    assert {(r.column, r.reason, r.missing_count) for r in report.collect()} == {
        ("blank", "missing_over_90", 10), ("id_1", "duplicate_suffix", 0)}


def test_conversion_failures_count_kept_rows_only(spark):
    rows = [("12", "2024-01-02", True), ("12x", "soon", True), ("12x", " ", True), ("?", None, True), ("?", "soon", False)]
    typed = [("ListPrice", "double"), ("CloseDate", "date")]
    df = spark.createDataFrame(rows, f"ListPrice string, CloseDate string, {cleaning.KEEP} boolean").withColumn(
        cleaning.FAILURES, cleaning.parse_failures(typed))
    assert {r.field: r.failures for r in cleaning.conversion_failures(df, "sold", typed).collect()} == {
        "ListPrice": 3, "CloseDate": 1, "TOTAL": 4}
    assert [(r.field, r.value, r["count"]) for r in cleaning.top_invalid_values(df, "sold", 1).orderBy("field").collect()] == [
        ("CloseDate", "soon", 1), ("ListPrice", "12x", 2)]


def test_true_flag(spark):
    rows = spark.createDataFrame([(" TRUE ",), ("yes",), (None,)], "x string")
    assert [r[0] for r in rows.select(true_flag("x")).collect()] == [True, False, False]


def test_a_written_table_is_never_replaced(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(3).withColumn("month", F.lit("2024-01")), path, ["month"])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_sparse_columns_are_searched_once(spark, small_dir):
    # Read from the written report, not from the enriched rows again.
    assert all("drop_sparse_columns" in f for f in pipeline_for(spark, small_dir).sparse_report("sold").inputFiles())
