"""Positional operators: line ranks, fixed-size blocks, first/last rows.

Spark rows have no order, so every positional step takes explicit keys and
an order column. Positions are computed without a window over a whole key:
one instrument export can hold a large share of all lines, and a window
partitioned by file alone would pull that file into a single task.

``dense_index`` instead cuts the order values into buckets of ``width``
consecutive values. Order values are unique within a key, so a bucket holds
at most ``width`` rows; a window per (key, bucket) numbers the rows and a
running sum over the (small) per-bucket counts supplies each bucket's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows numbered by one window partition. Small next to the rows
# of a task, so that tasks which get several full buckets stay near the average.
DEFAULT_BUCKET_WIDTH = 1 << 14


def bucket(order: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Number of the bucket of ``width`` consecutive values that ``order`` lies in.

    Never null, so no filter on it can make two scans of a table differ.
    """
    o = F.col(order)
    return F.coalesce(((o - F.pmod(o, F.lit(width))) / F.lit(width)).cast("long"), F.lit(0).cast("long"))


def dense_index(df: DataFrame, keys: Sequence[str], order: str, out: str,
                width: int = DEFAULT_BUCKET_WIDTH, total: str | None = None,
                flag: str | None = None, flag_out: str | None = None,
                flag_total: str | None = None, skip: int = 0) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` by ``order``.

    ``order`` must be an integral column that is unique within ``keys``
    (remove copies first with an aggregate, which combines them map-side).
    Work per task is bounded by ``width`` rows plus the number of buckets of
    the largest key. With ``total``, also add the row count of each key.

    With ``flag`` (a boolean column), also number the flagged rows whose
    position is at least ``skip``: ``flag_out`` is their 0-based index among
    such rows (null for others) and ``flag_total`` their count per key. This
    comes from the same pass, so selecting rows and numbering them again
    needs no second shuffle.

    A frame that is already partitioned by ``keys`` and ``bucket`` may bring the
    latter along as ``_bkt``. Otherwise the data is shuffled once, on both: rows are numbered inside
    their bucket, per-bucket counts are read off that numbering without a
    further shuffle, and only the small table of bucket offsets moves again.
    """
    keys = list(keys)
    part = [*keys, "_bkt"]
    b = df if "_bkt" in df.columns else df.withColumn("_bkt", bucket(order, width))
    within = Window.partitionBy(*part).orderBy(order)
    local = b.withColumn("_r", F.row_number().over(within))
    aggs = [F.max("_r").alias("_n")]
    if flag:
        upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = local.withColumn("_fr", F.sum(F.col(flag).cast("long")).over(upto))
        aggs += [F.max("_fr").alias("_nf")]
        aggs += [F.max(F.when(F.col("_r") == j, F.col("_fr"))).alias(f"_p{j}")
                 for j in range(1, skip + 1)]
    counts = local.groupBy(*part).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy("_bkt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keep = [*part, "_off"]
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(whole))
        keep.append(total)
    if flag:
        # Flagged rows of this bucket that sit at a position below ``skip``.
        # The longest prefix of the bucket that lies below ``skip`` counts.
        low = F.lit(0).cast("long")
        for j in range(1, skip + 1):
            low = F.when((F.col("_off") < skip) & (F.col("_n") >= j)
                         & (F.lit(skip) - F.col("_off") >= j),
                         F.coalesce(F.col(f"_p{j}"), F.lit(0))).otherwise(low)
        offsets = (offsets.withColumn("_low", low)
                   .withColumn("_foff", F.coalesce(F.sum("_nf").over(before), F.lit(0)))
                   .withColumn("_skipped", F.sum("_low").over(whole))
                   .withColumn(flag_total, F.sum("_nf").over(whole) - F.col("_skipped")))
        keep += ["_foff", "_skipped", flag_total]
    out_df = (local.join(offsets.select(*keep), part)
              .withColumn(out, (F.col("_off") + F.col("_r") - 1).cast("long")))
    if flag:
        counted = F.col(flag) & (F.col(out) >= skip)
        out_df = out_df.withColumn(
            flag_out, F.when(counted, F.col("_foff") + F.col("_fr") - 1 - F.col("_skipped"))
            .cast("long")).drop("_fr", "_foff", "_skipped")
    return out_df.drop("_bkt", "_off", "_r")


def chunk_rows(df: DataFrame, index: str, size: int = 6,
               block: str = "_block", slot: str = "_slot") -> DataFrame:
    """Cut consecutive positions into blocks of ``size`` with a slot number."""
    i = F.col(index)
    return (df.withColumn(block, F.floor(i / F.lit(size)).cast("long"))
            .withColumn(slot, F.pmod(i, F.lit(size)).cast("int")))


def global_index(df: DataFrame, order: Sequence[str], out: str, scratch) -> DataFrame:
    """Add ``out``: the 0-based position of each row in the total order ``order``.

    ``order`` must be unique per row. The frame is range-partitioned and
    sorted, written once to ``scratch`` (so every later read sees the same
    partitions), and each row's position is its rank inside its partition plus
    the row count of the partitions before it. Only one count per partition
    reaches the driver.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    stored = scratch.materialize(sorted_df, "sorted")
    first = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_m0"))
    counts = sorted(first.collect(), key=lambda r: r["_part"])
    offsets, acc = [], 0
    for r in counts:
        offsets.append((r["_part"], acc, r["_m0"]))
        acc += r["_n"]
    spark = df.sparkSession
    off = spark.createDataFrame(offsets, "_part int, _off long, _m0 long")
    return (stored.join(F.broadcast(off), "_part")
            .withColumn(out, F.col("_off") + F.col("_mid") - F.col("_m0"))
            .drop("_part", "_mid", "_off", "_m0"))
