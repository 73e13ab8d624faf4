"""Plate reports: pipe-delimited exports with a preamble, a table and a trailer.

A plate report holds a title, key/value metadata lines (instrument, time,
date, operator) and other preamble text, then a header line at a fixed
physical position, one row per well, and a trailer line. The pipeline binds
every body field to its own file's header (layouts drift between files),
attaches the run metadata of the file, and validates widths and dates.

Plan shape: one scan of the line table, a rank per line (skew-safe, see
``operators.positions``), a per-file aggregate for header, metadata and last
line, and one join of the body lines to that per-file row. The join is on
``file_id``; AQE turns it into a broadcast when the per-file table is small
and splits a dominating file's partition otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.functions.stamps import run_date
from labsluice.functions.text import (
    US_DATE,
    exceeds,
    field,
    na_tokens_to_null,
    normalize_name_expr,
    parse_us_date,
    split_fields,
)
from labsluice.sources.folders import PLATE_TOKEN, text_files
from labsluice.sources.lines import ranked_lines
from labsluice.sources.tables import Area

# Body columns of the results table (header names after the name rule).
BODY_COLUMNS = ("patient_id", "assay", "well", "flag", "od", "s_co", "result")
# Preamble keys, as written in the files, and the columns they fill.
META_KEYS = {
    "instrument_id": "Instrument ID:",
    "time": "Time:",
    "date": "DATE:",
    "operator": "Operator:",
}
TEXT_COLUMNS = BODY_COLUMNS + ("instrument_id", "time", "operator")
LOAD_COLUMNS = ("_file", "_pos") + BODY_COLUMNS + (
    "instrument_id", "time", "date", "operator", "dateinsert")
REJECT_COLUMNS = ("_file", "_pos", "reason", "raw")

REASON_NO_HEADER = "header line missing"
REASON_BAD_DATE = "DATE: is not a M/d/yyyy date"
REASON_TOO_LONG = "text over 50 characters"


@dataclass(frozen=True)
class PlateLayout:
    """Where things sit in a plate report (physical line ranks from 0)."""

    header_rank: int = 23
    meta_ranks: tuple[int, ...] = (1, 2, 3, 5)
    drop_trailer: bool = True
    text_width: int = 50
    date_format: str = US_DATE


DEFAULT_LAYOUT = PlateLayout()


def plate_files(area: Area, latest: bool = True) -> DataFrame:
    """Plate-report deliveries: .txt files of the drop folders with 'Evolis' in the path."""
    return text_files(area.report_files, area.drop_folders, PLATE_TOKEN, latest=latest)


def file_layout(ranked: DataFrame, layout: PlateLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per file: header text, raw metadata lines, last non-empty rank, line count.

    One aggregate: the few lines at fixed ranks are collected as (rank, text)
    pairs (an object hash aggregate, no sort) next to the numeric facts.
    """
    rank, text = F.col("rank"), F.col("text")
    wanted = (layout.header_rank, *layout.meta_ranks)
    agg = ranked.groupBy("file_id").agg(
        F.max(F.when(text != "", rank)).alias("_last"),
        F.count(F.lit(1)).alias("_n_lines"),
        F.collect_list(F.when(rank.isin(*wanted), F.struct(rank.alias("r"), text.alias("t"))))
        .alias("_picked"))

    def pick(r):
        return F.get(F.filter("_picked", lambda x: x["r"] == F.lit(r)), 0)["t"]

    return agg.select("file_id", "_last", "_n_lines", pick(layout.header_rank).alias("_header"),
                      *[pick(r).alias(f"_m{r}") for r in layout.meta_ranks])


def meta_value(key: str, layout: PlateLayout = DEFAULT_LAYOUT,
               normalized: bool = True) -> Column:
    """Value of a metadata key from the per-file layout row; lower rank wins.

    Each metadata line is split on '|': field 0 is the key, field 1 the value
    (later fields are ignored). With ``normalized`` the key is matched after
    the column-name rule, otherwise verbatim.
    """
    hits = []
    for r in layout.meta_ranks:
        parts = split_fields(F.col(f"_m{r}"))
        k = field(parts, 0)
        k = normalize_name_expr(k) if normalized else k
        hits.append(F.when(k == F.lit(key), F.struct(field(parts, 1).alias("v"))))
    return na_tokens_to_null(F.coalesce(*hits).getField("v"))


def header_index(name: str) -> Column:
    """1-based position of a normalized column name in the file's header, 0 if absent."""
    names = F.transform(split_fields(F.col("_header")), normalize_name_expr)
    return F.array_position(names, F.lit(name))


class PlateReport:
    """The plate pipeline over one ingestion area (lazy DataFrames)."""

    def __init__(self, area: Area, run_ts: dt.datetime,
                 layout: PlateLayout = DEFAULT_LAYOUT, files: DataFrame | None = None):
        self.area = area
        self.run_ts = run_ts
        self.layout = layout
        self.files = plate_files(area) if files is None else files
        self.ranked = ranked_lines(self.files, area.report_lines, n_lines=area.n_lines)
        self.per_file = file_layout(self.ranked, layout)

    def metadata(self, normalized: bool = True) -> DataFrame:
        """One row per file with its metadata values (text, null tokens as null)."""
        cols = [meta_value(k if normalized else v, self.layout, normalized).alias(k)
                for k, v in META_KEYS.items()]
        return (self.files.select("file_id", F.col("path").alias("_file"))
                .join(self.per_file, "file_id", "left")
                .select("file_id", "_file", *cols))

    def body_lines(self) -> DataFrame:
        """Body lines (after the header, non-empty, trailer dropped) with the file's layout."""
        lay = self.layout
        per_file = self.per_file.select(
            "file_id", "_last", "_header",
            *[header_index(c).alias(f"_i_{c}") for c in BODY_COLUMNS],
            *[meta_value(k, lay).alias(f"_meta_{k}") for k in META_KEYS])
        body = self.ranked.where((F.col("rank") > lay.header_rank) & (F.col("text") != ""))
        keep = F.col("rank") < F.col("_last") if lay.drop_trailer else F.col("rank") <= F.col("_last")
        return body.join(per_file, "file_id").where(keep)

    def bound_rows(self, more: Mapping[str, Column] | None = None) -> DataFrame:
        """Body fields bound to header names, metadata attached, checks computed.

        ``more`` names further columns over the body line and its file's layout.
        """
        lay = self.layout
        fields = split_fields(F.col("text"))
        body = [na_tokens_to_null(field(fields, F.col(f"_i_{c}") - 1)).alias(c)
                for c in BODY_COLUMNS]
        meta = [F.col(f"_meta_{k}").alias(k if k != "date" else "_date_text") for k in META_KEYS]
        rows = self.body_lines().select(
            "file_id", "_file", F.col("line_no").alias("_pos"), F.col("text").alias("raw"),
            *body, *meta, *[c.alias(n) for n, c in (more or {}).items()])
        date = parse_us_date(F.col("_date_text"), lay.date_format)
        bad_date = F.col("_date_text").isNotNull() & date.isNull()
        too_long = F.lit(False)
        for c in TEXT_COLUMNS:
            too_long = too_long | exceeds(c, lay.text_width)
        return (rows.withColumn("date", date)
                .withColumn("_bad_date", bad_date)
                .withColumn("_too_long", too_long))

    def load(self, with_file_id: bool = False, more: Mapping[str, Column] | None = None) -> DataFrame:
        """Typed rows that pass validation, in the results-table layout."""
        ok = self.bound_rows(more).where(~F.col("_bad_date") & ~F.col("_too_long"))
        out = ok.withColumn("dateinsert", run_date(self.run_ts))
        return out.select(*LOAD_COLUMNS, *(["file_id"] if with_file_id else []), *(more or {}))

    def rejects(self, with_file_id: bool = False) -> DataFrame:
        """Rows dropped by validation with a reason; files without a header line."""
        rows = self.bound_rows().where(F.col("_bad_date") | F.col("_too_long"))
        reason = F.concat_ws("; ", F.when(F.col("_bad_date"), F.lit(REASON_BAD_DATE)),
                             F.when(F.col("_too_long"), F.lit(REASON_TOO_LONG)))
        bad_rows = rows.select("file_id", "_file", "_pos", reason.alias("reason"), "raw")
        no_header = (self.files.select("file_id", F.col("path").alias("_file"))
                     .join(self.per_file.select("file_id", "_header"), "file_id", "left")
                     .where(F.col("_header").isNull())
                     .select("file_id", "_file", F.lit(-1).cast("long").alias("_pos"),
                             F.lit(REASON_NO_HEADER).alias("reason"),
                             F.lit(None).cast("string").alias("raw")))
        cols = list(REJECT_COLUMNS) + (["file_id"] if with_file_id else [])
        return bad_rows.unionByName(no_header).select(*cols)

    def body_cells(self) -> DataFrame:
        """Body cells in long form, each bound to its header name, before typing."""
        lines = self.body_lines().select(
            "_file", F.col("line_no").alias("_pos"), split_fields(F.col("text")).alias("_f"),
            split_fields(F.col("_header")).alias("_h"))
        cells = lines.select("_file", "_pos", "_f", F.posexplode("_h").alias("_i", "column"))
        return cells.select("_file", "_pos", "column",
                            na_tokens_to_null(field(F.col("_f"), F.col("_i"))).alias("value"))

    def header_layouts(self) -> DataFrame:
        """Distinct header texts with the number of files using each."""
        h = (self.files.select("file_id", "modified_ts")
             .join(self.per_file.where(F.col("_header").isNotNull()).select("file_id", "_header"),
                   "file_id"))
        return h.groupBy(F.col("_header").alias("header")).agg(
            F.count(F.lit(1)).alias("n_files"),
            F.min("modified_ts").alias("first_seen"),
            F.max("modified_ts").alias("last_seen"))
