"""Sample-level views across both instrument formats and the enrollment forms.

Results of plate reports and record blocks are stacked into one typed
history keyed by the trimmed sample identifier; the enrollment table links
to it by the same identifier. Joins on the sample key run as shuffle joins
(AQE splits a control sample that dominates the history); aggregates per
sample combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsluice.functions.text import parse_record_stamp
from labsluice.plans.forms import EnrollmentForms
from labsluice.plans.plate import PlateReport
from labsluice.plans.records import RecordBlocks

# Control samples that sit on most plates.
QC_SAMPLES = ("QC-NEG", "QC-POS")


def not_qc(c) -> "F.Column":
    """True for a sample that is not a control (nulls count as not a control)."""
    return F.col(c).isNull() | ~F.col(c).isin(*QC_SAMPLES)


def result_history(plate: PlateReport, records: RecordBlocks, with_assay: bool = False) -> DataFrame:
    """Every result of every sample, from both formats, in one typed table.

    ``with_assay`` adds the plate rows' assay, which records don't have.
    """
    assay = [F.col("assay")] if with_assay else []
    p = plate.load().select(
        F.trim("patient_id").alias("sample"), F.lit("plate").alias("source"), "_file",
        F.col("_pos").cast("long").alias("_pos"), F.col("result"), F.col("od"),
        F.col("date").cast("timestamp_ntz").alias("result_ts"), *assay)
    r = records.load().select(
        F.trim("sample_id").alias("sample"), F.lit("record").alias("source"), "_file",
        F.col("_block").alias("_pos"), F.col("cutoff_result").alias("result"),
        F.col("od_for_cutoff").alias("od"),
        parse_record_stamp("date").alias("result_ts"))
    return p.unionByName(r, allowMissingColumns=True).where(F.col("sample").isNotNull())


def repeat_tested(history: DataFrame) -> DataFrame:
    """Non-control samples with more than one result."""
    g = history.where(not_qc("sample")).groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_tests"), F.countDistinct("_file").alias("n_files"),
        F.min("result_ts").alias("first_ts"), F.max("result_ts").alias("last_ts"))
    return g.where(F.col("n_tests") > 1)


def top_tested(history: DataFrame, k: int = 20) -> DataFrame:
    """The k samples with most results; ties broken by sample (byte order).

    The per-sample counts combine map-side; the top-k is a distributed
    take-ordered, so only k rows reach the final numbering.
    """
    counts = history.groupBy("sample").agg(F.count(F.lit(1)).alias("n_results"))
    top = counts.orderBy(F.col("n_results").desc(), F.col("sample").asc()).limit(k)
    w = Window.orderBy(F.col("n_results").desc(), F.col("sample").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sample", "n_results")


def enrolled_results(forms: EnrollmentForms, history: DataFrame) -> DataFrame:
    """Enrollment rows paired with each result of the same (trimmed) sample."""
    e = forms.load().select(
        F.col("_file").alias("form_file"), F.col("_pos").alias("form_pos"),
        F.trim("sample_ID").alias("sample"), "subj_age", "subj_sex", "collect_date")
    h = history.select("sample", "source", F.col("_file").alias("result_file"),
                       F.col("_pos").alias("result_pos"), "result", "result_ts")
    return e.join(h, "sample").select(
        "form_file", "form_pos", "sample", "subj_age", "subj_sex", "collect_date", "source",
        "result_file", "result_pos", "result", "result_ts")


def results_without_enrollment(forms: EnrollmentForms, history: DataFrame) -> DataFrame:
    """Non-control samples with results but no enrollment row."""
    enrolled = (forms.load().select(F.trim("sample_ID").alias("sample"))
                .where("sample IS NOT NULL").distinct())
    counts = history.where(not_qc("sample")).groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_results"))
    return counts.join(enrolled, "sample", "left_anti")


def enrollment_without_results(forms: EnrollmentForms, history: DataFrame) -> DataFrame:
    """Enrollment rows whose sample no instrument has reported on."""
    e = forms.load().where(F.col("sample_ID").isNotNull()).select(
        "_file", "_pos", F.trim("sample_ID").alias("sample"), "enroll_date")
    # Distinct keys first: a control sample can dominate the history, and an
    # anti join does not split a hot key on its right side.
    return e.join(history.select("sample").distinct(), "sample", "left_anti") \
        .select("_file", "_pos", "sample", "enroll_date")


def collect_to_result_days(forms: EnrollmentForms, history: DataFrame) -> DataFrame:
    """Per enrolled sample: days from (earliest) collection to the first result after it."""
    collected = (forms.load().where("sample_ID IS NOT NULL AND collect_date IS NOT NULL")
                 .groupBy(F.trim("sample_ID").alias("sample"))
                 .agg(F.min("collect_date").alias("collect_date")))
    after = history.select("sample", "result_ts").join(collected, "sample").where(
        F.col("result_ts") >= F.col("collect_date").cast("timestamp_ntz"))
    first = after.groupBy("sample", "collect_date").agg(F.min("result_ts").alias("first_result_ts"))
    return first.withColumn("days", F.datediff(F.to_date("first_result_ts"), F.col("collect_date"))
                            .cast("int"))


def enrollment_by_site_month(forms: EnrollmentForms) -> DataFrame:
    """Enrollments per site, month of enrollment and sample type, with sex breakdown."""
    rows = forms.load(with_doc_id=True)
    sites = forms.docs.select("doc_id", "site")
    sex = F.upper(F.trim("subj_sex"))
    return (rows.join(sites, "doc_id")
            .groupBy("site", F.trunc("enroll_date", "month").alias("month"), "samp_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(sex == "F", 1)).alias("n_f"),
                 F.count(F.when(sex == "M", 1)).alias("n_m")))
