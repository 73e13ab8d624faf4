"""Mix sources to target weights by repeating or thinning their documents.

Words are summed per source, each source gets a share of the mix by its
weight, and the share over the source's size is its repetition rate. A
document is emitted floor(rate) times, plus one more copy with a probability
equal to the fraction. That draw comes from a hash of the document's id and
the source's seed, so reruns and retried tasks agree.

A source with few or very long documents could land far from its target by
chance. Several seeds are therefore tried for every source, all in one pass,
and the one whose total comes nearest is used.

Everything is DataFrame code. The documents join a table with one row per
source; nothing else about a source comes together in one task, so a source
that holds most of the corpus costs no more than its rows.

Defined results for odd input: a null text has no words; a null source is a
source of its own, last in order; a null id draws like any other value;
repeated rows draw alike. A source without words has nothing to take and is
left out of the mix. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import word_count
from labsluice.operators.lineage import ScratchArea
from labsluice.operators.positions import global_index

WEIGHTS = (5.0, 2.0, 1.0)
SEEDS = 16


def _copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    """How often a document is emitted at ``rate`` under ``seed``."""
    draw = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def share_out(sources: DataFrame, scratch: ScratchArea, weights: Sequence[float],
              volume: float, most: float) -> DataFrame:
    """Give each source its ``target`` words.

    ``sources`` has one row per source (``source``, ``source_size``). The mix
    holds ``volume`` times all words, shared by weight; a share over ``most``
    times the source's size stops there and its excess is shared again.
    Weights repeat over the sources in code point order.
    """
    ranked = global_index(sources.withColumn("_null", F.col("source").isNull()),
                          ["_null", "source"], "_rank", scratch)
    which = F.pmod("_rank", F.lit(len(weights))).cast("int")
    table = scratch.materialize(ranked.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(most))).alias("cap"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), which + 1).alias("w")), "shares")
    total = table.agg(F.sum("source_size")).first()[0] or 0
    unit, stopped = 0.0, -1                       # words per unit of weight
    while True:
        full = F.col("cap") <= F.col("w") * F.lit(unit)
        row = table.agg(F.sum(F.when(full, F.col("cap"))).alias("taken"),
                        F.sum(F.when(~full, F.col("w"))).alias("free"),
                        F.count(F.when(full, 1)).alias("n")).first()
        if row["n"] == stopped or not row["free"]:
            break
        stopped = row["n"]
        unit = (total * volume - (row["taken"] or 0.0)) / row["free"]
    target = F.least("cap", F.col("w") * F.lit(unit))
    return table.select("source", "source_size", target.alias("target"))


def plan_mix(docs: DataFrame, scratch: ScratchArea, weights: Sequence[float] = WEIGHTS,
             volume: float = 1.5, most: float = 2.0, seeds: int = SEEDS) -> tuple[DataFrame, DataFrame]:
    """Return the documents' sizes with the copies each gets, and the table of rates.

    Sizes: ``doc_id, source, size, source_size, target, copies``. Rates:
    ``source, source_size, target, rate, seed``.
    """
    sized = scratch.materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    shares = scratch.materialize(
        share_out(sources, scratch, weights, volume, most)
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                    .otherwise(F.lit(0.0))), "rates")
    tried = (_with_rates(sized, shares).groupBy("source").agg(
        F.max("target").alias("_t"),
        *[F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), F.lit(j))).alias(f"_s{j}")
          for j in range(seeds)]))
    misses = F.array(*[F.struct(F.abs(F.col(f"_s{j}") - F.col("_t")), F.lit(j).alias("seed"))
                       for j in range(seeds)])
    best = tried.select(F.col("source").alias("_src"), F.array_min(misses)["seed"].alias("seed"))
    rates = scratch.materialize(
        shares.join(best, F.col("source").eqNullSafe(F.col("_src"))).drop("_src"), "seeds")
    planned = _with_rates(sized, rates)
    return planned.select("doc_id", "source", "size", "source_size", "target", _copies(
        F.col("rate"), F.col("doc_id"), F.col("seed")).alias("copies")), rates


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Join documents to their source's row, null sources included."""
    right = rates.withColumnRenamed("source", "_of")
    return docs.join(right, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def emit_copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """The mix: the rows of ``docs``, each as often as its source's rate and its draw say."""
    right = rates.select(F.col("source").alias("_of"), F.col("rate").alias("_rate"),
                         F.col("seed").alias("_seed"))
    copies = _copies(F.col("_rate"), F.col("doc_id"), F.col("_seed")).cast("int")
    return (docs.join(right, F.col("source").eqNullSafe(F.col("_of")))
            .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*docs.columns))
