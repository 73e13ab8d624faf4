"""Instrument load over any span of days, from stored daily summaries.

A summary holds an instrument's results of one day as a count and two sketches:
one of its samples, one of its optical densities. Sketches of several days merge
into that of all their results, so a span of days is answered without reading
results again, and a sample tested on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.plans.samples import QC_SAMPLES

SAMPLE_BITS = 14             # distinct samples: standard error under 1 %
MEDIAN_SIZE = 1000           # optical densities: rank error under 0.5 %


def daily_summaries(rows: DataFrame) -> DataFrame:
    """``instrument, day, n_results, samples, densities``, without control samples."""
    sample = F.trim("patient_id")
    density = F.col("od").try_cast("double")
    results = rows.where(F.col("date").isNotNull() & (sample.isNull() | ~sample.isin(*QC_SAMPLES)))
    return results.groupBy(F.col("instrument_id").alias("instrument"), F.col("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_results"), F.hll_sketch_agg(sample, SAMPLE_BITS).alias("samples"),
        F.kll_sketch_agg_double(F.when(~F.isnan(density), density), MEDIAN_SIZE).alias("densities"))


def rolling_load(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per instrument and calendar day: results, distinct samples and median density of the last ``days`` days."""
    spans = (summaries.groupBy(F.col("instrument").alias("_i"))
             .agg(F.min("day").alias("_first"), F.max("day").alias("_last")))
    # Each summary counts on its own day and on those after it, as far as the instrument's last one.
    counted = summaries.join(spans, F.col("instrument").eqNullSafe(F.col("_i"))).select(
        "instrument", F.explode(F.sequence("day", F.least(F.date_add("day", days - 1), "_last"))).alias("day"),
        "n_results", "samples", "densities")
    merged = counted.groupBy("instrument", "day").agg(
        F.sum("n_results").alias("n_results"), F.hll_union_agg("samples").alias("_s"),
        F.kll_merge_agg_double("densities").alias("_d"))
    calendar = spans.select("_i", F.explode(F.sequence("_first", "_last")).alias("_day"))
    same = F.col("_i").eqNullSafe(F.col("instrument")) & (F.col("_day") == F.col("day"))
    measured = F.kll_sketch_get_n_double("_d") > 0
    return calendar.join(merged, same, "left").select(
        F.col("_i").alias("instrument"), F.col("_day").alias("day"),
        F.coalesce("n_results", F.lit(0)).cast("long").alias("n_results"),
        F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).cast("long").alias("approx_samples"),
        F.when(measured, F.kll_sketch_get_quantile_double("_d", F.lit(0.5))).alias("median_od"))
