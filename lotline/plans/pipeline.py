"""The export pipeline: landed files to the served activity table.

Each stage is a DataFrame built from the previous stage's written table.
Stages that later steps read several times (or whose row positions must stay
fixed) are written as Parquet under the run's work folder, inside the
cluster's checkpoint location, and read back. That keeps lineage short, lets
lost executors recompute from stored tables, and gives adaptive execution
real sizes. Everything else stays lazy. Stages that only add a few columns
are written by their own jobs; until then they are worked out as they are
read, which takes less than copying every row.

    combined   monthly files chosen, duplicates verified        (written by its job, all types)
               residential rows with src_pos                    (written)
    enriched   + monthly rate                                   (written by its job)
    annotated  typed, flagged, geofence decision                (written)
    cleaned    kept rows                                        (a part of annotated)
    featured   metrics + school districts                       (written)
    flagged    IQR fences applied, verdicts, reasons            (written by its job)
    served     eligible, latest version, projected             (written)
    activity   sales and new listings stacked                   (written)
"""

from __future__ import annotations

import threading
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.functions.parse import parse_date
from lotline.operators import cleaning, explore, features, ingest, outliers, rates, serving
from lotline.operators.checks import require_columns
from lotline.rules import EVENT_DATE, KINDS, OUTLIER_RULES, TYPED_FIELDS
from lotline.session import new_work_dir
from lotline.sources import geo, pages
from lotline.sources.landed import read_export_rows, read_landed_files, read_table


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written stage table back with the schema and column order it was written with.

    Declaring the schema skips footer inference and keeps partition columns
    (such as a `YYYYMM` month) as text instead of inferred numbers.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


class ExportPipeline:
    """Stage tables of one run over one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 first_month: str = "202401", last_month: str = "202607"):
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_work_dir(spark, "pipeline")
        self.first_month, self.last_month = first_month, last_month
        self._memo: dict = {}
        self._locks: dict = {}
        self._guard = threading.Lock()
        self.notes: dict = {}

    # ------------------------------------------------------------------ util
    def _once(self, key, build):
        """Build a stage once, also when both datasets ask for it from their own threads.

        Each key has its own lock. A stage only waits on the stages it reads,
        and stages form a DAG, so two threads never wait on each other.
        """
        if key in self._memo:
            return self._memo[key]
        with self._guard:
            lock = self._locks.setdefault(key, threading.RLock())
        with lock:
            if key not in self._memo:
                self._memo[key] = build()
        return self._memo[key]

    def store(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write a stage table under the work folder (once per name) and read it back."""
        return self._once(("store", name), lambda: read_stored(self.spark, self._write(name, df, partition_by), df))

    def as_written(self, name: str, build) -> DataFrame:
        """A stage table as its job has written it or, before that, as `build` works it out whenever it is read."""
        written = self._memo.get(("store", name))
        return self._once(("unwritten", name), build) if written is None else written

    def _write(self, name: str, df: DataFrame, partition_by: list[str] | None) -> str:
        """Each attempt has a folder of its own, so a failed one never blocks the next."""
        path = f"{self.work_dir}/{name}/attempt-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by or ()).parquet(path)
        return path

    # --------------------------------------------------------------- sources
    def raw(self, kind: str) -> DataFrame:
        return read_export_rows(self.spark, self.data_dir, kind)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def selection(self) -> DataFrame:
        return self._once("selection", lambda: ingest.monthly_file_select(read_landed_files(self.spark,
                                                                                            self.data_dir)))

    def region_edges(self) -> DataFrame:
        return self._once("region_edges", lambda: geo.region_edges(self.table("region_boundary")))

    def district_edges(self) -> DataFrame:
        return self._once("district_edges", lambda: geo.district_edges(self.table("school_districts")))

    # ---------------------------------------------------------------- ingest
    def chosen(self, kind: str) -> DataFrame:
        """All rows of the chosen monthly files, any property type."""
        return ingest.chosen_rows(self.raw(kind), self.selection(), kind)

    def residential(self, kind: str) -> DataFrame:
        """Chosen residential rows as delivered, for reports over a few columns: only those are read."""
        return ingest.residential_filter(self.chosen(kind))

    def all_types(self, kind: str) -> DataFrame:
        """Chosen rows of every property type, verified duplicate columns removed."""
        def build():
            df, removed = ingest.verify_and_drop_duplicates(self.chosen(kind), kind)
            self.notes[f"{kind}.duplicates_removed"] = removed
            return df
        return self.as_written(f"combined_full/{kind}", build)

    def combined_all(self, kind: str) -> DataFrame:
        """`all_types`, written. The residential table is a filter of it."""
        return self.store(f"combined_full/{kind}", self.all_types(kind))

    def combined(self, kind: str) -> DataFrame:
        """Residential rows with `src_pos`. They are written once, with each row's place in its partition."""
        def build():
            placed = self.store(f"combined/{kind}", ingest.add_source_position(
                ingest.residential_filter(self.all_types(kind))))
            return ingest.finish_source_position(placed, self.store(f"positions/{kind}", ingest.partition_offsets(placed)))
        return self._once(("combined", kind), build)

    def field_values(self, kind: str) -> DataFrame:
        """The numeric fields' values as delivered, parsed once, each with its number of rows (written)."""
        return self._once(("field_values", kind), lambda: self.store(
            f"field_values/{kind}", explore.field_values(self.residential(kind))))

    def field_statistics(self, kind: str) -> DataFrame:
        """Counts and quantiles of those values, which all exploratory reports share (written)."""
        return self._once(("field_statistics", kind), lambda: self.store(
            f"field_statistics/{kind}", explore.field_statistics(self.field_values(kind))))

    # ----------------------------------------------------------------- rates
    def monthly_rates(self) -> DataFrame:
        def build():
            weekly = rates.rate_series_load(self.table("rate_weeks"))
            monthly = rates.monthly_rates(weekly)
            rates.check_unique_months(monthly)
            return monthly
        return self._once("monthly_rates", build)

    def event_date(self, kind: str):
        return parse_date(F.col(EVENT_DATE[kind]))

    def enriched(self, kind: str) -> DataFrame:
        """Residential rows with their event month's rate."""
        return self.as_written(f"enriched/{kind}", lambda: rates.rate_enrich(
            self.combined(kind), self.monthly_rates(), self.event_date(kind)))

    def enrichment_audit(self, kind: str) -> DataFrame:
        return rates.enrichment_audit(self.enriched(kind), kind, self.event_date(kind))

    # -------------------------------------------------------------- cleaning
    def sparse_report(self, kind: str) -> DataFrame:
        """The columns to drop before cleaning (written, as it takes a look at every value)."""
        return self._once(("sparse", kind), lambda: self.report(
            "drop_sparse_columns", kind, cleaning.sparse_columns_report(self.enriched(kind), kind)))

    def dropped_columns(self, kind: str) -> list[str]:
        return self._once(("dropped", kind), lambda: cleaning.sparse_columns(self.sparse_report(kind)))

    def typed_fields(self, kind: str) -> list[tuple[str, str]]:
        kept = set(self.enriched(kind).columns) - set(self.dropped_columns(kind))
        return [(f, t) for f, t in TYPED_FIELDS if f in kept]

    def annotated(self, kind: str) -> DataFrame:
        """Enriched rows with flags and the geofence decision (written, kept and removed rows apart)."""
        return self._once(("annotated", kind), lambda: self.store(f"annotated/{kind}", cleaning.annotate(
            self.enriched(kind), self.region_edges(), self.dropped_columns(kind)), partition_by=[cleaning.KEEP]))

    def cleaned(self, kind: str) -> DataFrame:
        """Kept rows, relabelled: the kept part of the annotated table, read alone."""
        return cleaning.cleaned_rows(self.annotated(kind))

    def cleaning_counters(self, kind: str) -> DataFrame:
        return cleaning.cleaning_counters(self.annotated(kind), len(self.enriched(kind).columns),
                                          len(self.cleaned(kind).columns))

    # -------------------------------------------------------------- features
    def featured(self, kind: str) -> DataFrame:
        def build():
            # `Month` (close month) is added below; Spark names are case-insensitive,
            # so the file month travels on as `file_month`.
            # Checked where cleaning has not yet put empty columns in place of absent coordinates.
            require_columns(self.enriched(kind).drop(*self.dropped_columns(kind)), features.FEATURE_REQUIRED)
            src = self.cleaned(kind).withColumnRenamed("month", "file_month")
            out = features.district_assign(features.market_metrics(src), self.district_edges())
            return self.store(f"featured/{kind}", out)
        return self._once(("featured", kind), build)

    # -------------------------------------------------------------- outliers
    def thresholds(self, kind: str) -> DataFrame:
        return self._once(("thresholds", kind), lambda: self.store(
            f"thresholds/{kind}", outliers.iqr_thresholds(self.featured(kind), OUTLIER_RULES[kind])))

    def flagged(self, kind: str) -> DataFrame:
        return self.as_written(f"flagged/{kind}", lambda: outliers.apply_flags(
            self.featured(kind), self.thresholds(kind), OUTLIER_RULES[kind]))

    def clean(self, kind: str) -> DataFrame:
        return outliers.analysis_clean(self.flagged(kind))

    def reconciled(self, kind: str) -> DataFrame:
        """The written outlier tables checked against their source; a failed check raises."""
        def build():
            written = self.store(f"analysis_clean/{kind}", self.clean(kind))
            check = self.report("outlier_reconcile", kind, outliers.outlier_reconcile(
                self.featured(kind), self.flagged(kind), written, kind))
            outliers.gate_reconcile(check)
            return check
        return self._once(("reconciled", kind), build)

    # --------------------------------------------------------------- serving
    def eligible(self, kind: str) -> DataFrame:
        return outliers.dashboard_eligible(self.flagged(kind), OUTLIER_RULES[kind])

    def latest(self, kind: str) -> DataFrame:
        return serving.latest_version(self.eligible(kind), kind)

    def served(self, kind: str) -> DataFrame:
        return self._once(("served", kind), lambda: self.store(
            f"served/{kind}", serving.serving_projection(self.latest(kind), kind)))

    def activity(self) -> DataFrame:
        def build():
            sold, listing = for_each_kind(self.served, ("sold", "listing"))
            return self.store("activity", serving.market_activity(sold, listing))
        return self._once("activity", build)

    def serving_audit(self, kind: str) -> DataFrame:
        return serving.serving_audit(self.flagged(kind), self.eligible(kind), self.served(kind), kind)


    # ------------------------------------------------------------ stage jobs
    def run_pages(self) -> DataFrame:
        """Landed pages flattened with the declared record schema, written by kind and request
        month; pages without a `value` array are written to a rejected-pages report."""
        def build():
            parsed = pages.parse_pages(self.table("api_pages"))
            rejected = self.report("rejected_pages", None, pages.rejected_pages(parsed))
            self.notes["rejected_pages"] = rejected
            return self.store("landed_records", pages.page_records(parsed), partition_by=["kind", "request_month"])
        return self._once("run_pages", build)

    # Each job writes its stage table and the stage's reports under the work
    # folder, then applies the stage's gate. Reports are small aggregates.
    def report(self, name: str, kind: str | None, df: DataFrame) -> DataFrame:
        return self.store(f"reports/{name}" + (f"/{kind}" if kind else ""), df)

    def run_combine(self, kind: str) -> DataFrame:
        """Choose files, warn on missing months, verify duplicates, write full and residential tables."""
        def build():
            sel = self.selection()
            gaps = ingest.missing_months(sel, self.first_month, self.last_month, kinds=(kind,))
            # One row per expected month at most, so this collect is bounded.
            missing = sorted(r["month"] for r in gaps.collect())
            self.notes[f"{kind}.missing_months"] = missing
            if missing:
                warnings.warn(f"{kind}: no export file for months {', '.join(missing)}", stacklevel=2)
            self.report("missing_months", kind, gaps)
            self.report("skipped_files", kind, ingest.skipped_files(sel).where(F.col("kind") == kind))
            self.combined_all(kind)
            out = self.combined(kind)
            self.report("ingest_row_counts", kind, ingest.ingest_row_counts(self.raw(kind), sel, kind))
            return out
        return self._once(("run_combine", kind), build)

    def run_enrich(self, kind: str, fail_on_unmatched: bool = True) -> DataFrame:
        """Monthly rates (unique months checked), enriched rows and audit written, then the gate applied."""
        def build():
            self.run_combine(kind)
            out = self.store(f"enriched/{kind}", self.enriched(kind))
            audit = self.report("enrichment_audit", kind, self.enrichment_audit(kind))
            return out, audit
        out, audit = self._once(("run_enrich", kind), build)
        if fail_on_unmatched:
            rates.gate_unmatched(audit)
        return out

    def run_clean(self, kind: str) -> DataFrame:
        """Sparse columns profiled before filtering, cleaned rows and cleaning reports written."""
        def build():
            self.run_enrich(kind, fail_on_unmatched=False)
            self.sparse_report(kind)
            out = self.cleaned(kind)
            self.report("cleaning_summary", kind, cleaning.cleaning_summary(self.cleaning_counters(kind), kind))
            self.report("removed_state_labels", kind, cleaning.removed_state_labels(self.annotated(kind), kind))
            self.report("conversion_failures", kind, cleaning.conversion_failures(
                self.annotated(kind), kind, self.typed_fields(kind)))
            return out
        return self._once(("run_clean", kind), build)

    def run_features(self, kind: str) -> DataFrame:
        """Required columns checked, featured rows, segment summaries (sales) and feature audit written."""
        def build():
            self.run_clean(kind)
            out = self.featured(kind)
            if kind == "sold":
                # One exact-median pass feeds all three reports; it is written once and split.
                both = self.report("segment_reports", None, features.segment_reports_long(out))
                for name, df in features.split_segment_reports(both).items():
                    self.report(name, None, df)
            self.report("feature_audit", kind, features.feature_audit(self.cleaned(kind), out, kind))
            return out
        return self._once(("run_features", kind), build)

    def run_outliers(self, kind: str) -> DataFrame:
        """Fences, flagged and clean tables, flag reports and before/after written; reconciled or failed."""
        def build():
            self.run_features(kind)
            rule = OUTLIER_RULES[kind]
            self.report("iqr_thresholds", kind, self.thresholds(kind))
            flagged = self.store(f"flagged/{kind}", self.flagged(kind))
            self.report("flag_summary", kind, outliers.flag_summary(flagged, rule, kind))
            self.report("reason_combinations", kind, outliers.reason_combinations(flagged, kind))
            self.report("before_after", kind, outliers.before_after(flagged, rule, kind))
            self.reconciled(kind)
            return flagged
        return self._once(("run_outliers", kind), build)

    def run_serving(self) -> DataFrame:
        """Served tables of both kinds, activity table and serving audit written; reconciled or failed."""
        def build():
            for_each_kind(lambda k: (self.run_outliers(k), self.served(k)))
            out = self.activity()
            audit = self.report("serving_audit", None, each_kind(self.serving_audit))
            serving.gate_serving(audit)
            return out
        return self._once("run_serving", build)


_PIPELINES: dict = {}
_PIPELINES_GUARD = threading.Lock()


def _input_state(spark: SparkSession, data_dir: str) -> int | None:
    """A number that changes when a file of the data folder is added, replaced or removed."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(data_dir))
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def pipeline_for(spark: SparkSession, data_dir: str) -> ExportPipeline:
    """The session's pipeline over `data_dir`, reused so reports share stage tables.

    When files have landed since, a new one takes its place.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), _input_state(spark, data_dir))
    with _PIPELINES_GUARD:
        if key not in _PIPELINES:
            _PIPELINES[key] = ExportPipeline(spark, data_dir)
        return _PIPELINES[key]


def for_each_kind(build, kinds=KINDS) -> list:
    """`build(kind)` for every kind, the kinds side by side.

    The datasets are independent until they are stacked, so their stage jobs
    are submitted from one thread per kind and share the cluster instead of
    waiting for each other. Errors are raised in the caller.
    """
    if len(kinds) < 2:
        return [build(k) for k in kinds]
    with ThreadPoolExecutor(max_workers=len(kinds), thread_name_prefix="kind") as pool:
        return list(pool.map(build, kinds))


def each_kind(build, kinds=KINDS) -> DataFrame:
    """Union of a per-kind report over both kinds, built side by side."""
    out = None
    for part in for_each_kind(build, kinds):
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def forget_pipelines() -> None:
    """Forget the session pipelines, so the next query rebuilds its stage tables."""
    _PIPELINES.clear()
