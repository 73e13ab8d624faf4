"""Enrollment forms: the 13-column enrollment table of each form PDF.

The first table on page 1 has two stacked header rows and then numbered
lines; unused lines hold only their number. The pipeline takes the cell
grid of that table (see ``sources.pdf`` for extraction), drops the header
rows, names the cells by position, keeps lines with an age and validates
integers, dates and widths. A table of another width rejects its document.

Documents are small (one table per page), but the plan makes no use of it:
positions come from the skew-safe ``dense_index`` and per-document checks
are aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.functions.stamps import run_date
from labsluice.functions.text import US_DATE, blank_to_null, exceeds, field, parse_us_date
from labsluice.operators.positions import dense_index
from labsluice.sources.folders import form_documents
from labsluice.sources.tables import Area

# Enrollment columns by position, with their declared text widths.
FORM_COLUMNS = ("rowid", "sample_ID", "subj_age", "subj_sex", "sample_antibodies",
                "samp_type", "anticoagulant", "collect_date", "storage_temp", "enroll_date",
                "enrolled_by", "comments", "all_tests_excluded")
DATE_COLUMNS = ("collect_date", "enroll_date")
INT_COLUMNS = ("rowid",)
WIDTHS = {c: (4000 if c == "comments" else 50) for c in FORM_COLUMNS if c not in INT_COLUMNS}
TEXT_COLUMNS = tuple(c for c in FORM_COLUMNS if c not in DATE_COLUMNS + INT_COLUMNS)
LOAD_COLUMNS = ("_file", "_pos") + FORM_COLUMNS + ("dateinsert",)
REJECT_COLUMNS = ("_file", "_pos", "reason", "raw")

# First workbook row after the header: fixed placeholder values that steer
# spreadsheet importers to read every column with the intended type.
SENTINEL = {
    "rowid": -1,
    "sample_ID": "XXXXXXXX",
    "subj_age": "XXX",
    "subj_sex": "XXX",
    "sample_antibodies": "XXXXXXXXXXXXX",
    "samp_type": "XXXXXX",
    "anticoagulant": "XXXXXXXXXXX",
    "collect_date": "1/1/2001",
    "storage_temp": "XXXX",
    "enroll_date": "1/1/2001",
    "enrolled_by": "xxxxx",
    "comments": "x" * 380,
    "all_tests_excluded": "XXX",
}

REASON_NO_TABLE = "no extracted table"
REASON_WIDTH = "table is not 13 cells wide"
REASON_INT = "rowid is not an integer"
REASON_DATE = "date is not M/d/yyyy"
REASON_COMMENTS = "comments over 4000 characters"
REASON_TOO_LONG = "text over 50 characters"


@dataclass(frozen=True)
class FormLayout:
    page_no: int = 1
    table_no: int = 0
    header_rows: int = 2
    width: int = len(FORM_COLUMNS)
    required: str = "subj_age"
    date_format: str = US_DATE


DEFAULT_LAYOUT = FormLayout()


def form_docs(area: Area, latest: bool = True) -> DataFrame:
    return form_documents(area.form_files, area.drop_folders, latest=latest)


def pdf_forms(area: Area) -> tuple[DataFrame, DataFrame]:
    """Enrollment forms that come as PDF documents: the latest per path, and their contents."""
    pdfs = area.table("form_pdfs").withColumnRenamed("pdf_id", "doc_id")
    docs = form_documents(pdfs.drop("content"), area.drop_folders)
    return docs, pdfs.join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", "content")


class EnrollmentForms:
    """The enrollment pipeline over one ingestion area (lazy DataFrames)."""

    def __init__(self, area: Area, run_ts: dt.datetime,
                 layout: FormLayout = DEFAULT_LAYOUT, docs: DataFrame | None = None,
                 rows: DataFrame | None = None):
        self.area = area
        self.run_ts = run_ts
        self.layout = layout
        self.docs = form_docs(area) if docs is None else docs
        self.rows_source = area.form_rows if rows is None else rows

    def table_rows(self) -> DataFrame:
        """Rows of each document's enrollment table, with their rank in the table."""
        lay = self.layout
        d = self.docs.select("doc_id", F.col("path").alias("_file"), "_dir_rank")
        rows = (self.rows_source
                .where((F.col("page_no") == lay.page_no) & (F.col("table_no") == lay.table_no))
                .select("doc_id", "row_no", "cells")
                .distinct()
                .join(d, "doc_id"))
        return dense_index(rows, ["doc_id"], "row_no", "_rank")

    def doc_shapes(self) -> DataFrame:
        """Per document: whether a table was found and whether all its rows have the width."""
        sizes = self.table_rows().groupBy("doc_id").agg(
            F.min(F.size("cells")).alias("_min_w"), F.max(F.size("cells")).alias("_max_w"))
        w = self.layout.width
        return (self.docs.select("doc_id", F.col("path").alias("_file"), "_dir_rank")
                .join(sizes, "doc_id", "left")
                .withColumn("_has_table", F.col("_min_w").isNotNull())
                .withColumn("_accepted", F.coalesce((F.col("_min_w") == w) & (F.col("_max_w") == w),
                                                    F.lit(False))))

    def data_rows(self) -> DataFrame:
        """Data lines of accepted documents, cells named by position ('' as null)."""
        accepted = self.doc_shapes().where("_accepted").select("doc_id")
        rows = (self.table_rows().where(F.col("_rank") >= self.layout.header_rows)
                .join(accepted, "doc_id", "left_semi"))
        named = [blank_to_null(field(F.col("cells"), i)).alias(c) for i, c in enumerate(FORM_COLUMNS)]
        return rows.select("doc_id", "_file", "_dir_rank", F.col("row_no").alias("_pos"),
                           "cells", *named)

    def kept_rows(self) -> DataFrame:
        """Data lines with the required cell filled in, with the checks computed."""
        lay = self.layout
        r = self.data_rows().where(F.col(lay.required).isNotNull())
        typed_int = F.col("rowid").try_cast("int")
        bad_int = F.col("rowid").isNotNull() & typed_int.isNull()
        bad_date = F.lit(False)
        for c in DATE_COLUMNS:
            bad_date = bad_date | (F.col(c).isNotNull() & parse_us_date(c, lay.date_format).isNull())
        too_long = F.lit(False)
        for c in TEXT_COLUMNS:
            if c != "comments":
                too_long = too_long | exceeds(c, WIDTHS[c])
        return (r.withColumn("_bad_int", bad_int).withColumn("_bad_date", bad_date)
                .withColumn("_long_comments", exceeds("comments", WIDTHS["comments"]))
                .withColumn("_too_long", too_long))

    def load(self, with_doc_id: bool = False) -> DataFrame:
        lay = self.layout
        ok = self.kept_rows().where(~F.col("_bad_int") & ~F.col("_bad_date")
                                    & ~F.col("_long_comments") & ~F.col("_too_long"))
        typed = {"rowid": F.col("rowid").try_cast("int")}
        typed.update({c: parse_us_date(c, lay.date_format) for c in DATE_COLUMNS})
        cols = [F.col("_file"), F.col("_pos")] + [
            typed[c].alias(c) if c in typed else F.col(c) for c in FORM_COLUMNS]
        extra = ["doc_id", "_dir_rank"] if with_doc_id else []
        return ok.select(*cols, run_date(self.run_ts).alias("dateinsert"), *extra)

    def rejects(self, with_doc_id: bool = False) -> DataFrame:
        shapes = self.doc_shapes().where(~F.col("_accepted"))
        docs = shapes.select(
            "doc_id", "_file", F.lit(-1).alias("_pos"),
            F.when(~F.col("_has_table"), F.lit(REASON_NO_TABLE)).otherwise(F.lit(REASON_WIDTH))
            .alias("reason"),
            F.lit(None).cast("string").alias("raw"))
        reason = F.concat_ws("; ",
                             F.when(F.col("_bad_int"), F.lit(REASON_INT)),
                             F.when(F.col("_bad_date"), F.lit(REASON_DATE)),
                             F.when(F.col("_long_comments"), F.lit(REASON_COMMENTS)),
                             F.when(F.col("_too_long"), F.lit(REASON_TOO_LONG)))
        rows = (self.kept_rows()
                .where(F.col("_bad_int") | F.col("_bad_date") | F.col("_long_comments")
                       | F.col("_too_long"))
                .select("doc_id", "_file", "_pos", reason.alias("reason"),
                        F.array_join("cells", "|").alias("raw")))
        cols = list(REJECT_COLUMNS) + (["doc_id"] if with_doc_id else [])
        return docs.unionByName(rows).select(*cols)

    def blank_lines(self) -> DataFrame:
        """Per accepted document: data lines, blank lines, lines without age, kept lines."""
        r = self.data_rows()
        rest = F.slice(F.col("cells"), 2, self.layout.width)
        blank = F.forall(rest, lambda x: x == F.lit(""))
        no_age = F.col("subj_age").isNull()
        per_doc = r.groupBy("doc_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(blank, 1)).alias("n_blank"),
            F.count(F.when(~blank & no_age, 1)).alias("n_no_age"),
            F.count(F.when(~no_age, 1)).alias("n_kept"))
        acc = self.doc_shapes().where("_accepted").select("doc_id", "_file")
        return (acc.join(per_doc, "doc_id", "left")
                .select("_file", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("n_lines", "n_blank", "n_no_age", "n_kept")]))

    def completeness(self) -> DataFrame:
        """Null and overlong counts per enrollment column over kept and rejected lines."""
        r = self.kept_rows()
        stacked = r.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).alias("value"),
                     F.lit(WIDTHS.get(c)).cast("int").alias("width"))
            for c in FORM_COLUMNS])).alias("s")).select("s.*")
        return stacked.groupBy("column").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
            F.count(F.when(F.length("value") > F.col("width"), 1)).alias("n_too_long"))
