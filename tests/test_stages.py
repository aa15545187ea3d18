"""What stages do when their input is unfit, a write fails or a run stops, on the given tables."""

import pytest
from pyspark.sql import functions as F

from lotline.operators import ingest
from lotline.operators.checks import MissingColumns
from lotline.operators.rates import UnmatchedRows
from lotline.plans import refresh
from lotline.plans.pipeline import ExportPipeline
from lotline.plans.publish import current_extract, publish_extract


@pytest.fixture(scope="module")
def pipeline(spark, small_dir):
    return ExportPipeline(spark, small_dir)


def test_export_without_property_type_is_an_error(spark):
    with pytest.raises(MissingColumns, match="PropertyType"):
        ingest.residential_filter(spark.range(3))


def test_gate_fails_after_rows_and_audit_are_written(pipeline):
    with pytest.raises(UnmatchedRows):
        pipeline.run_enrich("sold")
    assert pipeline.enriched("sold").count() == pipeline.combined("sold").count()
    assert pipeline._memo[("store", "reports/enrichment_audit/sold")].first()["unmatched"] > 0


def test_wide_stages_are_written_by_their_own_jobs_only(spark, small_dir):
    fresh, wide = ExportPipeline(spark, small_dir), {("store", f"{stage}/sold") for stage in ("combined_full", "enriched", "flagged")}
    versions = fresh.latest("sold").count()
    assert not wide & fresh._memo.keys()
    fresh.run_outliers("sold")
    assert wide <= fresh._memo.keys() and fresh.latest("sold").count() == versions


def test_failed_write_can_be_repeated(spark, pipeline):
    bad = spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("x"))
    with pytest.raises(Exception, match="stopped"):
        pipeline.store("again", bad)
    assert pipeline.store("again", spark.range(3)).count() == 3


def test_matched_district_without_a_code_has_an_empty_one(pipeline):
    rows = pipeline.featured("listing")
    matched = F.col("CDEUnifiedSchoolDistrictMatchCount") > 0
    assert rows.where(matched & F.col("CDEUnifiedSchoolDistrictCode").isNull()).isEmpty()
    assert rows.where(~matched & F.col("CDEUnifiedSchoolDistrictCode").isNotNull()).isEmpty()


def test_stopped_refresh_resumes_with_equal_results(spark, small_dir, tmp_path, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "publish_extract", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.full_refresh(spark, small_dir, str(tmp_path / "a"))
    resumed = refresh.full_refresh(spark, small_dir, str(tmp_path / "a")).collect()
    assert sorted(map(str, resumed)) == sorted(map(str, refresh.full_refresh(spark, small_dir, str(tmp_path / "b")).collect()))


def test_published_extract_is_the_newest_that_matched(spark, pipeline, tmp_path):
    activity = pipeline.activity()
    publish_extract(activity, str(tmp_path))
    publish_extract(activity.limit(5), str(tmp_path))
    assert current_extract(spark, str(tmp_path)).count() == 5
