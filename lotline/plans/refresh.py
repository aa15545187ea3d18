"""Full refresh: every stage from landed files to the published extract.

Restartable: each stage table is written to a fresh attempt folder and then
registered in a small stage log, one Parquet folder per entry. A restarted
run over the same output folder reads the log and reuses every registered
stage instead of recomputing it, so a stop never double-counts: stages are
replaced whole, never appended to.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lotline.operators import dashboard, outliers, rates, serving
from lotline.plans.pipeline import ExportPipeline, each_kind, read_stored
from lotline.plans.publish import publish_extract
from lotline.rules import KINDS, OUTLIER_RULES
from lotline.session import new_work_dir
from lotline.sources import pages
from lotline.sources.landed import read_table


class ResumablePipeline(ExportPipeline):
    """An export pipeline whose stage tables survive a restart of the run."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, **kw):
        super().__init__(spark, data_dir, work_dir=out_dir, **kw)
        self.log_path = f"{out_dir}/_stage_log"
        self._done = self._read_log()

    def _read_log(self) -> dict:
        try:
            rows = self.spark.read.parquet(f"{self.log_path}/*").collect()
        except AnalysisException:
            return {}
        return {r["stage"]: r["path"] for r in rows}

    def store(self, name: str, df: DataFrame, partition_by=None) -> DataFrame:
        if name not in self._done:
            path = self._write(name, df, partition_by)
            # One folder per entry: stages of both datasets are logged at the same time.
            self.spark.createDataFrame([(name, path)], "stage string, path string").write.parquet(
                f"{self.log_path}/{uuid.uuid4().hex}")
            self._done[name] = path
        return read_stored(self.spark, self._done[name], df)

    def as_written(self, name: str, build) -> DataFrame:
        """Every stage table is written, so that a restart finds it."""
        return self._once(("written", name), lambda: self.store(name, build()))


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 allow_unmatched_rates: bool = True) -> DataFrame:
    """Run every stage and return a (stage, kind, rows) summary of what was produced.

    Rows without a monthly rate are reported in the enrichment audit; with
    `allow_unmatched_rates=False` they stop the run after the audit is written.
    """
    out_dir = out_dir or new_work_dir(spark, "refresh")
    p = ResumablePipeline(spark, data_dir, out_dir)
    summary = []

    def note(stage, kind, df):
        summary.append((stage, kind, df.count()))

    note("landed_pages", None, p.store("landed_pages", pages.extract_landed_pages(read_table(
        spark, data_dir, "api_pages")), partition_by=["kind", "request_month"]))
    audit = p.store("enrichment_audit", each_kind(p.enrichment_audit))
    if not allow_unmatched_rates:
        rates.gate_unmatched(audit)
    for k in KINDS:
        note("combined", k, p.combined(k))
        note("cleaned", k, p.cleaned(k))
        note("featured", k, p.featured(k))
        note("flagged", k, p.flagged(k))
        note("analysis_clean", k, p.store(f"analysis_clean/{k}", p.clean(k)))
    report = p.store("outlier_reconcile", each_kind(
        lambda k: outliers.outlier_reconcile(p.featured(k), p.flagged(k), p.clean(k), k)))
    outliers.gate_reconcile(report)
    serving.gate_serving(p.store("serving_audit", each_kind(p.serving_audit)))
    note("activity", None, p.activity())
    if "published_extract" not in p._done:
        path, _ = publish_extract(p.activity(), f"{out_dir}/extract")
        p.store("published_extract", spark.read.parquet(path))
    note("monthly_trends", None, p.store("monthly_trends", dashboard.monthly_trends(p.activity())))
    note("latest_month_kpis", None, p.store("latest_month_kpis", dashboard.latest_month_kpis(p.activity())))
    return spark.createDataFrame(summary, "stage string, kind string, rows bigint")
