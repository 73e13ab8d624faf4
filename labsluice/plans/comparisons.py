"""Comparisons between deliveries, instruments and identifiers.

* ``corrected_results``: what a re-sent plate report changed, well by well;
* ``instrument_agreement``: how often both instrument types agree on a sample;
* ``mistyped_samples``: enrolled and orphaned identifiers one typing error apart;
* ``tag_profiles``: how often each tag sequence occurs among record blocks.

All of them reduce rows per key before they join, so no task ever holds all
pairs of a much-tested sample.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsluice.functions.text import field, na_tokens_to_null, plain_digits, split_fields
from labsluice.plans.plate import PlateReport, plate_files
from labsluice.plans.quality import CALLS
from labsluice.plans.records import RecordBlocks
from labsluice.plans.samples import QC_SAMPLES
from labsluice.sources.tables import Area

RECORD_STAMP = "yyyyMMddHHmmss"
INSTRUMENT_FIELD = 12


def corrected_results(area: Area, run_ts: dt.datetime) -> DataFrame:
    """Wells whose sample or result differs between a plate report and its predecessor.

    Only paths delivered more than once are parsed. Each delivery's wells count
    for the delivery itself and, as the earlier side, for the one after it, so
    one aggregate per (delivery, well) does the comparison.
    """
    in_order = Window.partitionBy("path").orderBy("modified_ts", "file_id")
    files = (plate_files(area, latest=False)
             .withColumn("_before", F.lag("file_id").over(in_order))
             .withColumn("_after", F.lead("file_id").over(in_order))
             .where("_before IS NOT NULL OR _after IS NOT NULL"))
    wells = (PlateReport(area, run_ts, files=files).load(with_file_id=True)
             .where("well IS NOT NULL").groupBy("file_id", "_file", "well")
             .agg(F.min_by(F.struct("patient_id", "result"), "_pos").alias("_v"))
             .join(files.select("file_id", "_before", "_after"), "file_id"))
    sides = F.array(
        F.struct(F.when(F.col("_before").isNotNull(), F.col("file_id")).alias("id"), F.lit(True).alias("new")),
        F.struct(F.col("_after").alias("id"), F.lit(False).alias("new")))
    both = (wells.select("_file", "well", "_v", F.explode(sides).alias("_s")).where("_s.id IS NOT NULL")
            .groupBy(F.col("_s.id").alias("file_id"), "_file", "well")
            .agg(F.max(F.when(F.col("_s.new"), F.col("_v"))).alias("_new"),
                 F.max(F.when(~F.col("_s.new"), F.col("_v"))).alias("_old")))
    change = (F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed"))
              .when(~F.col("_new").eqNullSafe(F.col("_old")), F.lit("changed")))
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "file_id", "_file", "well", "change", F.col("_old.patient_id").alias("old_patient_id"),
        F.col("_new.patient_id").alias("new_patient_id"), F.col("_old.result").alias("old_result"),
        F.col("_new.result").alias("new_result"))


def _calls_per_sample(rows: DataFrame, sample: str, call: str, prefix: str, *by: str) -> DataFrame:
    """Number of results with each call, per sample (and ``by``), controls left out."""
    rows = rows.select(F.trim(sample).alias("sample"), F.col(call).alias("_call"), *by)
    return (rows.where(F.col("sample").isNotNull() & ~F.col("sample").isin(*QC_SAMPLES)
                       & F.col("_call").isin(*CALLS))
            .groupBy("sample", *by)
            .agg(*[F.count(F.when(F.col("_call") == c, 1)).alias(f"{prefix}{c}") for c in CALLS]))


def instrument_agreement(plate_rows: DataFrame, record_rows: DataFrame) -> DataFrame:
    """Agreement and Cohen's kappa of the two instrument types, per plate assay.

    Every plate result of a sample is compared with every record result of it.
    The pairs are counted from the calls per sample and never built.
    """
    def wide(c: Column) -> Column:       # products of two such counts stay exact
        return c.cast("decimal(19,0)")

    p = _calls_per_sample(plate_rows, "patient_id", "result", "p", "assay")
    r = _calls_per_sample(record_rows, "sample_id", "cutoff_result", "r")
    n_plate = sum((F.col(f"p{c}") for c in CALLS), F.lit(0))
    n_record = sum((F.col(f"r{c}") for c in CALLS), F.lit(0))
    sums = p.join(r, "sample").groupBy("assay").agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum(n_plate * n_record).alias("n_pairs"),
        F.sum(sum((F.col(f"p{c}") * F.col(f"r{c}") for c in CALLS), F.lit(0))).alias("n_agree"),
        *[F.sum(F.col(f"p{c}") * n_record).alias(f"_p{c}") for c in CALLS],
        *[F.sum(F.col(f"r{c}") * n_plate).alias(f"_r{c}") for c in CALLS])
    pairs, agree = wide(F.col("n_pairs")), wide(F.col("n_agree"))
    chance = sum((wide(F.col(f"_p{c}")) * wide(F.col(f"_r{c}")) for c in CALLS[1:]),
                 wide(F.col(f"_p{CALLS[0]}")) * wide(F.col(f"_r{CALLS[0]}")))
    above, most = (pairs * agree - chance).cast("double"), (pairs * pairs - chance).cast("double")
    return sums.select("assay", "n_samples", "n_pairs", "n_agree",
                       (F.col("n_agree") / F.col("n_pairs")).alias("agreement"),
                       F.when(most != 0, above / F.nullif(most, F.lit(0.0))).alias("kappa"))


def _each_position(last: Column, change: Callable[[Column], Column]) -> Column:
    """``change(position)`` for the positions from 1 to ``last`` (none if it is below 1)."""
    return F.transform(F.filter(F.sequence(F.lit(0), last), lambda i: i >= 1), change)


def _keys(c: Column, enrolled: bool) -> Column:
    """Keys that two identifiers share exactly if one typing error parts them.

    A replaced character: same rest around the same position. A character too
    many on either side: its removal gives the other identifier. Swapped
    neighbours: swapping them back gives the other identifier.
    """
    def key(kind: str, text: Column, at: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(0) if at is None else at).alias("at"),
                        text.alias("text"))

    def cut(i: Column) -> Column:
        return F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.lit(1)),
                        F.substring(c, i, F.lit(1)), F.substring(c, i + 2, F.length(c)))

    n = F.length(c)
    own, other = ("longer", "shorter") if enrolled else ("shorter", "longer")
    swaps = _each_position(n - 1, lambda i: key("swapped", swapped(i))) if enrolled \
        else F.array(key("swapped", c))
    return F.concat(_each_position(n, lambda i: key("replaced", cut(i), i)),
                    _each_position(n, lambda i: key(own, cut(i))), F.array(key(other, c)), swaps)


def mistyped_samples(unreported: DataFrame, orphaned: DataFrame) -> DataFrame:
    """Pairs of an enrolled sample without results and a result sample without enrollment
    that are one inserted, removed, replaced or swapped character apart.

    Identifiers meet on shared keys, about three per character, and a key has
    at most as many holders as there are characters to choose from.
    """
    e = unreported.groupBy(F.col("sample").alias("enrolled_sample")).agg(
        F.count(F.lit(1)).alias("n_enrollments"))
    r = orphaned.select(F.col("sample").alias("result_sample"), "n_results")
    e = e.withColumn("_k", F.explode(_keys(F.col("enrolled_sample"), True)))
    r = r.withColumn("_k", F.explode(_keys(F.col("result_sample"), False)))
    return (e.join(r, "_k").where("enrolled_sample <> result_sample")
            .select("enrolled_sample", "result_sample", "n_enrollments", "n_results").distinct())


def tag_profiles(records: RecordBlocks) -> DataFrame:
    """Share of blocks by tag sequence, per instrument and month."""
    slots = range(records.layout.block_size)

    def at(k: int, c: str) -> Column:
        return F.max(F.when(F.col("_slot") == k, F.col(c)))

    rows = records.chunks().select(
        "file_id", "_block", "_slot", F.coalesce("tag", F.lit("")).alias("tag"),
        na_tokens_to_null(field(split_fields("text"), INSTRUMENT_FIELD)).alias("instrument"),
        F.trunc(F.try_to_date(plain_digits("date"), RECORD_STAMP), "month").alias("month"))
    blocks = rows.groupBy("file_id", "_block").agg(
        F.coalesce(*[at(k, "instrument") for k in slots]).alias("instrument"),
        F.coalesce(*[at(k, "month") for k in slots]).alias("month"),
        F.concat_ws("|", *[at(k, "tag") for k in slots]).alias("sequence"))
    counts = blocks.groupBy("instrument", "month", "sequence").agg(F.count(F.lit(1)).alias("n_blocks"))
    whole = F.sum("n_blocks").over(Window.partitionBy("instrument", "month"))
    return counts.withColumn("share", F.col("n_blocks") / whole)
