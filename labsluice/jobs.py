"""One entry point per job: ``job(spark, tables_dir, **params) -> DataFrame``.

``tables_dir`` is the ingestion area holding the listing tables (see
``sources.tables``). Jobs are lazy unless they deliver to a sink; sink jobs
write to ``store_dir`` (by default a fresh folder below the shared one, see
``session.shared_dir``) and return what they wrote, read back.

Every job takes ``run_ts`` where the result depends on the run time; the
default ``DEFAULT_RUN_TS`` keeps repeated runs comparable.
"""

from __future__ import annotations

import datetime as dt
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.operators.lineage import ScratchArea
from labsluice.plans import (
    comparisons,
    controls,
    daily_load,
    exports,
    forms,
    listing,
    plate_reports,
    quality,
    refresh,
    runs,
    salvage,
    samples,
    study,
    undeclared,
)
from labsluice.plans.forms import EnrollmentForms
from labsluice.plans.plate import PlateReport
from labsluice.plans.records import RecordBlocks
from labsluice.session import job_dir
from labsluice.sinks import tables
from labsluice.sources import pdf
from labsluice.sources.files import area_from_folders
from labsluice.sources.tables import Area
from labsluice.streaming import completeness
from labsluice.streaming import jobs as stream_jobs
from labsluice.streaming.ingest import StreamStore

# Run clock used when a job is called without one.
DEFAULT_RUN_TS = dt.datetime(2022, 1, 1, 6, 0, 0, 123456)
DEFAULT_RUN_ID = 1


def _area(spark: SparkSession, tables_dir: str) -> Area:
    return Area(spark, tables_dir)


def _plate(spark, tables_dir, run_ts=DEFAULT_RUN_TS) -> PlateReport:
    return PlateReport(_area(spark, tables_dir), run_ts)


def _records(spark, tables_dir, run_ts=DEFAULT_RUN_TS) -> RecordBlocks:
    return RecordBlocks(_area(spark, tables_dir), run_ts)


def _forms(spark, tables_dir, run_ts=DEFAULT_RUN_TS) -> EnrollmentForms:
    return EnrollmentForms(_area(spark, tables_dir), run_ts)


def _history(spark, tables_dir, run_ts=DEFAULT_RUN_TS, with_assay=False) -> DataFrame:
    area = _area(spark, tables_dir)
    return samples.result_history(PlateReport(area, run_ts), RecordBlocks(area, run_ts), with_assay)


# --- the three pipelines --------------------------------------------------

def _load(job: runs.Job, pipeline: str, run_id: int, store_dir: str | None) -> DataFrame:
    spark = job.area.spark
    store = runs.RunStore(spark, store_dir or job_dir(spark, f"{pipeline}_load"))
    return runs.load_results(store, pipeline, job, run_id)


def plate_report_load(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                      run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Replace the plate results table: one row per well with its run's metadata."""
    return _load(_plate(spark, tables_dir, run_ts), "plate", run_id, store_dir)


def plate_report_rejects(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Plate rows and files that fail validation, with the raw line and a reason."""
    return _plate(spark, tables_dir, run_ts).rejects()


def record_blocks_load(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                       run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Replace the record results table: one typed row per six-record sample block."""
    return _load(_records(spark, tables_dir, run_ts), "record", run_id, store_dir)


def record_blocks_rejects(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Record files and blocks that fail alignment or validation."""
    return _records(spark, tables_dir, run_ts).rejects()


def enrollment_forms_load(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                          run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Replace the enrollment table by the typed rows of the forms' enrollment tables."""
    return _load(_forms(spark, tables_dir, run_ts), "enrollment", run_id, store_dir)


def enrollment_forms_from_pdfs(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                               run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Replace the enrollment table by the rows read from the PDF forms themselves."""
    area = _area(spark, tables_dir)
    docs, contents = forms.pdf_forms(area)
    with closing(ScratchArea(spark, "pdf-forms")) as scratch:
        rows = scratch.materialize(pdf.extract_tables(contents).where("error IS NULL"), "rows")
        return _load(EnrollmentForms(area, run_ts, docs=docs, rows=rows), "enrollment", run_id, store_dir)


def plate_report_from_folders(spark: SparkSession, drop_folders: DataFrame, root: str = "",
                              run_id: int = DEFAULT_RUN_ID, run_ts=DEFAULT_RUN_TS,
                              store_dir: str | None = None) -> DataFrame:
    """Replace the plate results table by the rows of the text files lying in the drop folders.

    ``drop_folders`` lists the folders; with ``root`` they lie below that folder.
    """
    return _load(PlateReport(area_from_folders(spark, drop_folders, root=root), run_ts), "plate",
                 run_id, store_dir)


def pdf_table_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ruled table of each page of every PDF form, or why a document can't be read."""
    documents = _area(spark, tables_dir).table("form_pdfs").withColumnRenamed("pdf_id", "doc_id")
    return pdf.extract_tables(documents).where("error IS NOT NULL OR table_no = 0")


def enrollment_forms_rejects(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Form documents and rows that fail width, type or length checks."""
    return _forms(spark, tables_dir, run_ts).rejects()


# --- pipeline stages ------------------------------------------------------

def plate_run_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run metadata of each plate file, keys matched verbatim."""
    return _plate(spark, tables_dir).metadata(normalized=False).drop("file_id")


def plate_body_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate body cells in long form, bound to each file's header names."""
    return _plate(spark, tables_dir).body_cells()


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct plate header layouts and how many files use each."""
    return _plate(spark, tables_dir).header_layouts()


def tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tagged records of the record files, before blocking."""
    return _records(spark, tables_dir).tagged().select(
        "_file", "_pos", "tag", "code", "component", "value", "date")


def record_block_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records numbered into blocks of six per file."""
    return _records(spark, tables_dir).chunks().select(
        "_file", "_pos", "_block", "_slot", "complete")


def record_tag_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record file: records, blocks and distinct tag sequences."""
    return _records(spark, tables_dir).tag_sequences()


def malformed_wells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID records whose test code yields no well or too many components."""
    return _records(spark, tables_dir).malformed_wells()


def record_block_tag_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of record blocks by tag sequence, per instrument and month."""
    return comparisons.tag_profiles(_records(spark, tables_dir))


def blank_form_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per form: filled, blank and age-less numbered lines."""
    return _forms(spark, tables_dir).blank_lines()


def enrollment_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and overlong counts per enrollment column."""
    return _forms(spark, tables_dir).completeness()


def first_n_forms(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Enrollment rows of the first ``n`` documents by folder rank, then path."""
    area = _area(spark, tables_dir)
    forms = EnrollmentForms(area, DEFAULT_RUN_TS)
    first = forms.docs.orderBy("_dir_rank", "path").limit(n).select("doc_id")
    return forms.load(with_doc_id=True).join(first, "doc_id", "left_semi") \
        .drop("doc_id", "_dir_rank")


# --- listings, ledger and archive ------------------------------------------

def scan_folders(spark: SparkSession, tables_dir: str, suffix: str = ".txt") -> DataFrame:
    """Deliveries in the configured folders that carry ``suffix``."""
    return listing.scan_folders(_area(spark, tables_dir), suffix)


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format of each listed text file by path token."""
    return listing.route_files(_area(spark, tables_dir))


def unrouted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that no pipeline will read, with the first problem found."""
    return listing.unrouted_files(_area(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that no earlier run consumed."""
    return listing.pending_files(_area(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once and how many distinct contents they had."""
    return listing.resent_files(_area(spark, tables_dir))


def duplicate_line_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in which lines were delivered more than once."""
    return listing.duplicate_line_deliveries(_area(spark, tables_dir))


def ingest_volume_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes and lines landing per folder and day."""
    return listing.ingest_volume_by_day(_area(spark, tables_dir))


def archive_names(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Stamped archive name of every listed file."""
    return listing.archive_names(_area(spark, tables_dir), run_ts)


def archive_ledger_update(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                          run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Append the files a successful run consumed to the ledger; return that run's entries."""
    store = runs.RunStore(spark, store_dir or job_dir(spark, "archive_ledger_update"))
    store.append_ledger(listing.archive_ledger_update(_area(spark, tables_dir), run_id, run_ts))
    return store.ledger().where(F.col("run_id") == run_id)


def late_file_arrivals(spark: SparkSession, tables_dir: str,
                       max_delay_hours: float = 48.0) -> DataFrame:
    """Plate files that landed long after the run they report."""
    p = _plate(spark, tables_dir)
    return plate_reports.late_file_arrivals(p.metadata(normalized=False), p.files,
                                            max_delay_hours)


def corrected_plate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells that a re-sent plate report changed, added or removed."""
    return comparisons.corrected_results(_area(spark, tables_dir), DEFAULT_RUN_TS)


# --- plate reports -----------------------------------------------------------

def results_per_instrument_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells, plates and samples per instrument and run date."""
    return plate_reports.results_per_instrument_day(_plate(spark, tables_dir).load())


def positivity_by_assay_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive, negative and indeterminate shares per assay and month."""
    return plate_reports.positivity_by_assay_month(_plate(spark, tables_dir).load())


def qc_control_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly control OD statistics per instrument."""
    return plate_reports.qc_control_summary(_plate(spark, tables_dir).load())


def plate_well_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plate as an 8 by 12 grid of results."""
    return plate_reports.plate_well_map(_plate(spark, tables_dir).load())


def operator_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wells and plates per operator and month."""
    return plate_reports.operator_workload(_plate(spark, tables_dir).load())


def approx_distinct_samples_by_instrument(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct samples per instrument and month."""
    return plate_reports.approx_distinct_samples(_plate(spark, tables_dir).load())


def od_quantiles_by_assay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate OD quartiles per assay."""
    return plate_reports.od_quantiles_by_assay(_plate(spark, tables_dir).load())


def discordant_sample_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with both a positive and a negative result for one assay."""
    return plate_reports.discordant_samples(_plate(spark, tables_dir).load())


def qc_drift_detection(spark: SparkSession, tables_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Plate runs whose control OD drifts from the instrument's usual level."""
    return plate_reports.qc_drift(_plate(spark, tables_dir).load(), z_limit)


def cutoff_result_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned cutoff call, scored on held-out wells."""
    return quality.cutoff_classifier(_plate(spark, tables_dir).load())


# --- samples across formats ----------------------------------------------------

def sample_result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result of every sample across both instrument formats."""
    return _history(spark, tables_dir)


def repeat_tested_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples tested more than once."""
    return samples.repeat_tested(_history(spark, tables_dir))


def top_tested_samples(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The samples with the most results."""
    return samples.top_tested(_history(spark, tables_dir), k)


def enrolled_sample_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollment rows linked to instrument results of the same sample."""
    return samples.enrolled_results(_forms(spark, tables_dir), _history(spark, tables_dir))


def results_without_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with results but no enrollment."""
    return samples.results_without_enrollment(_forms(spark, tables_dir),
                                              _history(spark, tables_dir))


def enrollment_without_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled samples without any result."""
    return samples.enrollment_without_results(_forms(spark, tables_dir),
                                              _history(spark, tables_dir))


def collect_to_result_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from collection to first result per enrolled sample."""
    return samples.collect_to_result_days(_forms(spark, tables_dir), _history(spark, tables_dir))


def mistyped_sample_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolled samples without results and the orphaned results one typing error away."""
    return comparisons.mistyped_samples(enrollment_without_results(spark, tables_dir),
                                        results_without_enrollment(spark, tables_dir))


def instrument_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often both instrument types agree on the samples they share, per assay."""
    return comparisons.instrument_agreement(_plate(spark, tables_dir).load(),
                                            _records(spark, tables_dir).load())


def enrollment_by_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrollments per site, month and sample type."""
    return samples.enrollment_by_site_month(_forms(spark, tables_dir))


def sample_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of sample ids and layout codes."""
    out = job_dir(spark, "sample_link_groups")
    return quality.sample_link_groups(_records(spark, tables_dir).load(), out)


# --- sinks and scheduled runs -------------------------------------------------

def placeholder_on_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plate results as text, or one row of single spaces when there are none."""
    return tables.placeholder_if_empty(_plate(spark, tables_dir).load())


def typed_table_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the plate results table under its declared types; return the table."""
    store = runs.RunStore(spark, job_dir(spark, "typed_table_replace"))
    return tables.replace_typed_table(_plate(spark, tables_dir).load(), "plate_results",
                                      runs.PLATE_TABLE, store.path("tables"))


def plate_report_workbooks(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Plate results exported to workbooks in source order."""
    return exports.export_results(_area(spark, tables_dir), "plate", run_ts,
                                  job_dir(spark, "plate_report_workbooks"))


def record_blocks_workbooks(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Record-block results exported to workbooks in source order."""
    return exports.export_results(_area(spark, tables_dir), "record", run_ts,
                                  job_dir(spark, "record_blocks_workbooks"))


def enrollment_workbooks(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Enrollment rows exported to workbooks, each starting with the sentinel row."""
    return exports.export_results(_area(spark, tables_dir), "enrollment", run_ts,
                                  job_dir(spark, "enrollment_workbooks"))


def archive_run_workbooks(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                          run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Export the workbooks of all pipelines, then archive them under stamped names."""
    store = runs.RunStore(spark, store_dir or job_dir(spark, "archive_run_workbooks"))
    return exports.archive_workbooks(_area(spark, tables_dir), store, run_id, run_ts)


def run_audit(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
              run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Load all three results tables, then audit each listed file's outcome and row counts."""
    store = runs.RunStore(spark, store_dir or job_dir(spark, "run_audit"))
    return runs.audited_load(_area(spark, tables_dir), store, run_id, run_ts)


def text_reports_run(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                     run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Scheduled run over the text folders; returns the run's audit rows."""
    store = runs.RunStore(spark, store_dir or job_dir(spark, "text_reports_run"))
    return runs.text_reports_run(_area(spark, tables_dir), store, run_id, run_ts)


def forms_run(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
              run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Scheduled run over the form folders; returns the run's audit rows."""
    store = runs.RunStore(spark, store_dir or job_dir(spark, "forms_run"))
    return runs.forms_run(_area(spark, tables_dir), store, run_id, run_ts)


def drain_backlog_in_runs(spark: SparkSession, tables_dir: str, n: int = 2,
                          run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Load the pending forms in runs of at most ``n`` documents; list which run took which."""
    area = _area(spark, tables_dir)
    store = runs.RunStore(spark, job_dir(spark, "drain_backlog_in_runs"))
    runs.drain_backlog(area, store, n, 1, run_ts)
    return runs.drained_documents(area, store, 1)


def reject_reasons_summary(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Rejected rows, blocks and documents per pipeline and reason."""
    area = _area(spark, tables_dir)
    parts = [PlateReport(area, run_ts).rejects().withColumn("pipeline", F.lit("plate")),
             RecordBlocks(area, run_ts).rejects().withColumn("pipeline", F.lit("record")),
             EnrollmentForms(area, run_ts).rejects().withColumn("pipeline", F.lit("enrollment"))]
    allr = parts[0].select("pipeline", "_file", "reason")
    for p in parts[1:]:
        allr = allr.unionByName(p.select("pipeline", "_file", "reason"))
    return allr.groupBy("pipeline", "reason").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.countDistinct("_file").alias("n_files"))


# --- results kept up to date, recovered or looked up ------------------------------

def _kept(df: DataFrame, name: str) -> DataFrame:
    """Write a job's table to a fresh folder of the shared storage and read it back."""
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def salvaged_record_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks that are still whole in rejected record files, and why the others aren't."""
    with closing(ScratchArea(spark, "salvage")) as scratch:
        return _kept(salvage.salvaged_blocks(_records(spark, tables_dir), scratch), "salvaged_record_blocks")


def results_after_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every patient well with the latest earlier control run of its instrument."""
    with closing(ScratchArea(spark, "controls")) as scratch:
        return _kept(controls.results_after_controls(_plate(spark, tables_dir), scratch), "results_after_controls")


def plate_results_refresh(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN_ID,
                          run_ts=DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Take new plate files into the stored results, rewriting only the run dates they change."""
    area = _area(spark, tables_dir)
    store = refresh.DatedResults(spark, store_dir or job_dir(spark, "plate_results_refresh"))
    if store.read().isEmpty():
        refresh.load_consumed(area, store, run_ts)
    return store.refresh(area, area.ingest_ledger, run_id, run_ts)


def undeclared_report_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of plate reports beyond the declared ones; stores the results with each row's."""
    plate = _plate(spark, tables_dir)
    undeclared.load_with_undeclared(plate).write.parquet(job_dir(spark, "plate_results_with_undeclared"))
    return undeclared.undeclared_fields(plate)


def rolling_instrument_load(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each instrument's results, samples and median density over the last ``days`` days, day by day."""
    summaries = _kept(daily_load.daily_summaries(_plate(spark, tables_dir).load()), "daily_summaries")
    return daily_load.rolling_load(summaries, days)


def study_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study table: every enrolled sample with the results that belong to its collection."""
    with closing(ScratchArea(spark, "study")) as scratch:
        return _kept(study.study_results(_forms(spark, tables_dir), _history(spark, tables_dir, with_assay=True),
                                         scratch), "study_results")


def contradicting_enrollments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples about which their enrollment forms disagree, with every value given."""
    return study.contradicting_enrollments(_forms(spark, tables_dir))


# --- streaming -------------------------------------------------------------------

def _stream_store(spark: SparkSession, name: str, store_dir: str | None):
    return StreamStore(spark, store_dir or job_dir(spark, name))


def plate_report_stream(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                        store_dir: str | None = None, **kw) -> DataFrame:
    """Plate rows ingested incrementally, once per delivery, with file_id."""
    return stream_jobs.plate_report_stream(
        _area(spark, tables_dir), _stream_store(spark, "plate_report_stream", store_dir), run_ts, **kw)


def record_blocks_stream(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                         store_dir: str | None = None, **kw) -> DataFrame:
    """Record-block rows ingested incrementally, once per delivery, with file_id."""
    return stream_jobs.record_blocks_stream(
        _area(spark, tables_dir), _stream_store(spark, "record_blocks_stream", store_dir), run_ts, **kw)


def enrollment_forms_stream(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                            store_dir: str | None = None, **kw) -> DataFrame:
    """Enrollment rows ingested incrementally, once per document, with doc_id."""
    return stream_jobs.enrollment_forms_stream(
        _area(spark, tables_dir), _stream_store(spark, "enrollment_forms_stream", store_dir),
        run_ts, **kw)


def stream_results_per_hour(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                            store_dir: str | None = None, **kw) -> DataFrame:
    """Record results per run hour, merged by key as files arrive."""
    return stream_jobs.stream_results_per_hour(
        _area(spark, tables_dir), _stream_store(spark, "stream_results_per_hour", store_dir),
        run_ts, **kw)


def stream_latest_delivery(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                           **kw) -> DataFrame:
    """Latest delivered version per path, upserted as listings arrive."""
    return stream_jobs.stream_latest_delivery(
        _area(spark, tables_dir), _stream_store(spark, "stream_latest_delivery", store_dir), **kw)


def complete_reports_stream(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                            timeout_seconds: float = 5, **kw) -> DataFrame:
    """Reports released once their closing line has come, and those that stay unfinished."""
    return completeness.complete_reports_stream(
        _area(spark, tables_dir), _stream_store(spark, "complete_reports_stream", store_dir), timeout_seconds, **kw)


def stream_watermarked_daily_counts(spark: SparkSession, tables_dir: str, run_ts=DEFAULT_RUN_TS,
                                    store_dir: str | None = None, **kw) -> DataFrame:
    """Daily plate-well counts with an event-time watermark on the run time."""
    return stream_jobs.stream_watermarked_daily_counts(
        _area(spark, tables_dir), _stream_store(spark, "stream_watermarked_daily_counts", store_dir),
        run_ts, **kw)
