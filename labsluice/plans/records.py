"""Record files: tagged, pipe-delimited instrument records folded into blocks.

After two leading lines, each sample is written as a run of records: an
order record and five result records whose field 2 names the test (and, in
the second record, carries the well) and whose field 3 holds the value.
Patient, comment and terminator records (tags P, C, L) are dropped; the
remaining records of each file are cut into consecutive blocks of six and
each block becomes one result row, by record position (not by tag).

A file whose record count is not a multiple of six, or whose blocks do not
all share one tag sequence, is rejected whole: a shifted block would assign
results to the wrong sample.

Plan shape: one skew-safe ranking pass that also numbers the kept records,
one aggregate per (file, block) and a per-file verdict joined back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.functions.stamps import run_date
from labsluice.functions.text import (
    exceeds,
    field,
    na_tokens_to_null,
    plain_digits,
    split_fields,
    strip_chars,
)
from labsluice.operators.positions import chunk_rows
from labsluice.sources.folders import RECORD_TOKEN, text_files
from labsluice.sources.lines import ranked_lines
from labsluice.sources.tables import Area

# Output columns (labels Well, Sample ID, Layout, OD for Cutoff, S/CO,
# Cutoff Result, Date after the column-name rule), taken from these slots.
VALUE_SLOTS = {"sample_id": 1, "layout": 2, "od_for_cutoff": 3, "s_co": 4, "cutoff_result": 5}
TEXT_COLUMNS = ("well", "sample_id", "layout", "od_for_cutoff", "s_co", "cutoff_result", "date")
LOAD_COLUMNS = ("_file", "_block") + TEXT_COLUMNS + ("dateinsert",)
REJECT_COLUMNS = ("_file", "_block", "reason", "raw")

REASON_COUNT = "record count not a multiple of six"
REASON_SEQUENCE = "blocks differ in tag sequence"
REASON_EXTRA = "test code has more than two components"
REASON_TOO_LONG = "text over 50 characters"


@dataclass(frozen=True)
class RecordLayout:
    """Parameters of the record format."""

    skip_lines: int = 2
    block_size: int = 6
    dropped_tags: tuple[str, ...] = ("P", "C", "L")
    # Characters stripped from both ends of field 2 (a set, not a prefix).
    code_strip: str = "^BRSAt"
    text_width: int = 50


DEFAULT_LAYOUT = RecordLayout()


def record_files(area: Area, latest: bool = True) -> DataFrame:
    """Record deliveries: .txt files of the drop folders with 'PR4100' in the path."""
    return text_files(area.report_files, area.drop_folders, RECORD_TOKEN, latest=latest)


class RecordBlocks:
    """The record-block pipeline over one ingestion area (lazy DataFrames)."""

    def __init__(self, area: Area, run_ts: dt.datetime,
                 layout: RecordLayout = DEFAULT_LAYOUT, files: DataFrame | None = None):
        self.area = area
        self.run_ts = run_ts
        self.layout = layout
        self.files = record_files(area) if files is None else files
        # Lines that can be records (non-empty, tag not dropped); those after
        # the leading lines are numbered among themselves in the ranking pass.
        tag = na_tokens_to_null(field(split_fields(F.col("text")), 0))
        is_record = (F.col("text") != "") & (tag.isNull() | ~tag.isin(*layout.dropped_tags))
        self.ranked = ranked_lines(self.files, area.report_lines, n_lines=area.n_lines, flag=is_record,
                                   skip=layout.skip_lines, flag_out="_i",
                                   flag_total="_n_records")

    def tagged(self) -> DataFrame:
        """Kept records with tag, test code, component, value and date."""
        lay = self.layout
        f = split_fields(F.col("text"))
        tag = na_tokens_to_null(field(f, 0))
        parts = F.split(strip_chars(na_tokens_to_null(field(f, 2)), lay.code_strip), r"\^", -1)
        return (self.ranked.where(F.col("_i").isNotNull())
                .select("file_id", "_file", F.col("line_no").alias("_pos"), "rank", "text",
                        "_i", "_n_records", tag.alias("tag"), field(f, 2).alias("_f2"),
                        field(parts, 0).alias("code"), field(parts, 1).alias("component"),
                        F.size(parts).alias("_n_parts"),
                        na_tokens_to_null(field(f, 3)).alias("value"),
                        na_tokens_to_null(field(f, 6)).alias("date")))

    def chunks(self) -> DataFrame:
        """Kept records numbered into blocks of six per file, with the file's record count."""
        out = chunk_rows(self.tagged(), "_i", self.layout.block_size)
        return out.withColumn("complete",
                              F.pmod(F.col("_n_records"), F.lit(self.layout.block_size)) == 0)

    def blocks(self, with_raw: bool = False) -> DataFrame:
        """One row per (file, block) with slot values, tag sequence and checks."""
        lay = self.layout
        slot = F.col("_slot")

        def at(k, c):
            return F.max(F.when(slot == k, c))

        tags = [at(k, F.coalesce(F.col("tag"), F.lit(""))) for k in range(lay.block_size)]
        aggs = [F.count(F.lit(1)).alias("_n"),
                F.max("_n_records").alias("_n_records"),
                F.concat_ws(",", *tags).alias("_seq"),
                at(1, F.col("component")).alias("_well"),
                at(1, F.col("_n_parts")).alias("_n_parts"),
                at(0, F.col("date")).alias("_date")]
        aggs += [at(k, F.col("value")).alias(c) for c, k in VALUE_SLOTS.items()]
        if with_raw:
            aggs.append(F.concat_ws("\n", *[at(k, F.col("text")) for k in range(lay.block_size)])
                        .alias("raw"))
        b = self.chunks().groupBy("file_id", "_file", "_block").agg(*aggs)
        b = (b.withColumn("well", na_tokens_to_null(F.col("_well")))
             .withColumn("date", plain_digits(F.col("_date"))))
        too_long = F.lit(False)
        for c in TEXT_COLUMNS:
            too_long = too_long | exceeds(c, lay.text_width)
        return (b.withColumn("_extra", F.coalesce(F.col("_n_parts") >= 3, F.lit(False)))
                .withColumn("_too_long", too_long))

    def file_verdicts(self, blocks: DataFrame) -> DataFrame:
        """Per file: record count, distinct tag sequences of full blocks, aligned flag."""
        size = self.layout.block_size
        v = blocks.groupBy("file_id", "_file").agg(
            F.max("_n_records").alias("n_records"),
            F.count(F.lit(1)).alias("n_blocks"),
            F.countDistinct(F.when(F.col("_n") == size, F.col("_seq"))).alias("n_sequences"))
        aligned = (F.pmod(F.col("n_records"), F.lit(size)) == 0) & (F.col("n_sequences") <= 1)
        return v.withColumn("aligned", aligned)

    def _judged(self, with_raw: bool = False) -> DataFrame:
        b = self.blocks(with_raw)
        v = self.file_verdicts(b).select("file_id", "aligned")
        return b.join(v, "file_id")

    def load(self, with_file_id: bool = False) -> DataFrame:
        ok = self._judged().where(F.col("aligned") & ~F.col("_extra") & ~F.col("_too_long"))
        cols = list(LOAD_COLUMNS) + (["file_id"] if with_file_id else [])
        return ok.withColumn("dateinsert", run_date(self.run_ts)).select(*cols)

    def rejects(self, with_file_id: bool = False) -> DataFrame:
        b = self.blocks(with_raw=True)
        v = self.file_verdicts(b)
        size = self.layout.block_size
        file_reason = F.concat_ws("; ",
                                  F.when(F.pmod(F.col("n_records"), F.lit(size)) != 0,
                                         F.lit(REASON_COUNT)),
                                  F.when(F.col("n_sequences") > 1, F.lit(REASON_SEQUENCE)))
        files = v.where(~F.col("aligned")).select(
            "file_id", "_file", F.lit(-1).cast("long").alias("_block"),
            file_reason.alias("reason"), F.lit(None).cast("string").alias("raw"))
        block_reason = F.concat_ws("; ", F.when(F.col("_extra"), F.lit(REASON_EXTRA)),
                                   F.when(F.col("_too_long"), F.lit(REASON_TOO_LONG)))
        blocks = (b.join(v.select("file_id", "aligned"), "file_id")
                  .where(F.col("aligned") & (F.col("_extra") | F.col("_too_long")))
                  .select("file_id", "_file", "_block", block_reason.alias("reason"), "raw"))
        cols = list(REJECT_COLUMNS) + (["file_id"] if with_file_id else [])
        return files.unionByName(blocks).select(*cols)

    def tag_sequences(self) -> DataFrame:
        """Per file: records, blocks, distinct tag sequences of full blocks, aligned."""
        v = self.file_verdicts(self.blocks())
        return v.select("_file", "n_records", "n_blocks", "n_sequences", "aligned")

    def malformed_wells(self) -> DataFrame:
        """ID records (slot 1) whose test code yields no well or too many components."""
        c = self.chunks().where(F.col("_slot") == 1)
        missing = (F.col("_n_parts").isNull() | (F.col("_n_parts") < 2)
                   | (F.col("component") == ""))
        problem = F.when(F.col("_n_parts") > 2, F.lit("extra")).when(missing, F.lit("missing"))
        return (c.select("_file", "_pos", F.col("_f2").alias("raw"), problem.alias("problem"))
                .where(F.col("problem").isNotNull()))
