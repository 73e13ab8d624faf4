"""Sample blocks that are still whole in record files that were rejected.

One missing, repeated or swapped record shifts every block after it, so such a
file is rejected whole. Most of its samples are intact, though: an order record
opens each of them, and the five result records after it are numbered. Here
records are grouped by the order record they follow, and a group is recovered
if its results are complete, whatever happened to its neighbours.

Only the rejected files' lines are read again. Which order record a result
belongs to is carried down the file bucket by bucket, so a file of any length
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.functions.text import exceeds, field, na_tokens_to_null, plain_digits, split_fields
from labsluice.operators.latest import last_seen
from labsluice.operators.lineage import ScratchArea
from labsluice.plans.records import (
    REASON_EXTRA,
    REASON_TOO_LONG,
    TEXT_COLUMNS,
    VALUE_SLOTS,
    RecordBlocks,
)

RESULT_TAG = "R"
REASON_NO_ORDER = "no order record"
REASON_NUMBER = "result record without a number from 1 to 5"
REASON_MISSING = "result records missing: "
REASON_DIFFER = "result records with one number differ"


def _text_of(k: int) -> Column:
    return split_fields(F.col(f"_t{k}"))


def salvaged_blocks(records: RecordBlocks, scratch: ScratchArea) -> DataFrame:
    """One row per order record of the rejected files, with its values or the reason why not."""
    verdicts = records.file_verdicts(records.blocks()).where(~F.col("aligned")).select("file_id")
    rejected = scratch.materialize(records.files.join(verdicts, "file_id", "left_semi"), "rejected")
    again = RecordBlocks(records.area, records.run_ts, records.layout, files=rejected)
    opens = F.col("tag").isNull() | (F.col("tag") != RESULT_TAG)
    rows = again.tagged().select("file_id", "_file", "_pos", "_i", "text", opens.alias("_opens"),
                                 F.when(opens, F.col("_i")).alias("_start"),
                                 field(split_fields("text"), 1).alias("_number"))
    grouped = last_seen(rows, ["file_id"], "_i", "_start", "_group")

    results = ~F.col("_opens")
    numbers = sorted(VALUE_SLOTS.values())
    aggs = [F.min("_pos").alias("_pos"), F.max(F.when(F.col("_opens"), F.col("text"))).alias("_t0"),
            F.max(results & ~F.coalesce(F.col("_number").isin(*map(str, numbers)), F.lit(False))).alias("_stray")]
    for k in numbers:
        mine = F.when(results & (F.col("_number") == str(k)), F.col("text"))
        aggs += [F.min(mine).alias(f"_t{k}"), F.max(mine).alias(f"_u{k}")]
    groups = grouped.groupBy("file_id", "_file", "_group").agg(*aggs)

    parts = F.split(F.btrim(na_tokens_to_null(field(_text_of(1), 2)), F.lit(again.layout.code_strip)), r"\^", -1)
    values = {"well": na_tokens_to_null(field(parts, 1)),
              **{c: na_tokens_to_null(field(_text_of(k), 3)) for c, k in VALUE_SLOTS.items()},
              "date": plain_digits(na_tokens_to_null(field(_text_of(0), 6)))}
    groups = groups.select("_file", "_pos", "_t0", "_stray", *[f"_{x}{k}" for k in numbers for x in "tu"],
                           F.size(parts).alias("_parts"), *[v.alias(c) for c, v in values.items()])
    too_long = F.lit(False)
    for c in TEXT_COLUMNS:
        too_long = too_long | exceeds(c, again.layout.text_width)
    missing = F.array_compact(F.array(*[F.when(F.col(f"_t{k}").isNull(), F.lit(str(k))) for k in numbers]))
    differ = F.lit(False)
    for k in numbers:
        differ = differ | F.coalesce(F.col(f"_t{k}") != F.col(f"_u{k}"), F.lit(False))
    reason = F.concat_ws(
        "; ", F.when(F.col("_t0").isNull(), REASON_NO_ORDER), F.when(F.col("_stray"), REASON_NUMBER),
        F.when(F.size(missing) > 0, F.concat(F.lit(REASON_MISSING), F.array_join(missing, ", "))),
        F.when(differ, REASON_DIFFER), F.when(F.col("_parts") >= 3, REASON_EXTRA), F.when(too_long, REASON_TOO_LONG))
    judged = groups.withColumn("reason", F.nullif(reason, F.lit("")))
    whole = F.col("reason").isNull()
    return judged.select("_file", "_pos", whole.alias("recovered"), "reason",
                         *[F.when(whole, F.col(c)).alias(c) for c in TEXT_COLUMNS])
