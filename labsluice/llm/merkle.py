"""Fingerprint documents with a Merkle tree over paragraphs and sections.

A paragraph is a line; long lines are cut at sentence ends, or after
``PARAGRAPH_CHARS`` characters where there are none. Every paragraph is
hashed, ``SECTION_PARAGRAPHS`` paragraphs in a row make a section whose hash
is that of its paragraphs' hashes, and the root is the hash of the sections.
Equal roots mean equal texts. Where roots differ, the first section that
differs leads to the first paragraph that differs, so an edit is found without
comparing texts, and the share of common paragraphs says how alike two
versions are.

Everything is DataFrame code. To meet its successor, a document moves once:
ids are cut into ranges of about equal size, each range is ordered by itself,
and the first document of a range is also sent to the range before it.

Defined results for odd input: a null text is empty; a null id comes before
all others; of rows that share an id, the order is that of their text hashes.
A single document is its own successor. Other columns play no part. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARAGRAPH_CHARS = 64
SECTION_PARAGRAPHS = 16
_NO_ID = -(1 << 63)
_PARAGRAPH = (rf"[^.!?\n]{{1,{PARAGRAPH_CHARS}}}+[.!?]*+\n?+"
              r"|[.!?]++\n?+|\n")


def tree(text: Column) -> Column:
    """The text's Merkle tree: ``paragraphs`` and ``sections`` (hashes in order)."""
    leaves = F.transform(F.regexp_extract_all(text, F.lit(_PARAGRAPH), F.lit(0)), F.md5)
    return F.transform(F.array(leaves), lambda p: F.struct(
        p.alias("paragraphs"),
        F.when(F.size(p) > 0, F.transform(
            F.sequence(F.lit(0), F.floor((F.size(p) - 1) / SECTION_PARAGRAPHS).cast("int")),
            lambda i: F.md5(F.array_join(
                F.slice(p, i * SECTION_PARAGRAPHS + 1, SECTION_PARAGRAPHS), ""))))
        .otherwise(F.array().cast("array<string>")).alias("sections")))[0]


def root(t: Column) -> Column:
    """The tree's root, as 64 hexadecimal digits."""
    return F.sha2(F.array_join(t["sections"], ""), 256)


def likeness(a: Column, b: Column) -> Column:
    """Share of paragraphs that two trees have in common, from 0 to 1."""
    pa, pb = F.array_distinct(a["paragraphs"]), F.array_distinct(b["paragraphs"])
    return F.when(a["sections"] == b["sections"], F.lit(1.0)).otherwise(
        F.lit(2.0) * F.size(F.array_intersect(pa, pb)) / (F.size(pa) + F.size(pb)))


def _first_difference(a: Column, b: Column) -> Column:
    """Index of the first element that differs between two arrays; null if they are equal."""
    longest = F.greatest(F.size(a), F.size(b))
    places = F.sequence(F.lit(0), F.greatest(longest, F.lit(1)) - 1)
    return F.get(F.filter(places, lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i))), 0)


def first_edit(a: Column, b: Column) -> Column:
    """Number of the first paragraph (from 0) that differs between two trees; null if none.

    Only the paragraphs of the first differing section are compared.
    """
    at = _first_difference(a["sections"], b["sections"]) * SECTION_PARAGRAPHS
    inside = [F.slice(t["paragraphs"], F.coalesce(at, F.lit(0)) + 1, SECTION_PARAGRAPHS) for t in (a, b)]
    return F.when(at.isNotNull(), at + _first_difference(*inside)).cast("long")


def with_next_text(docs: DataFrame, out: str = "next_text") -> DataFrame:
    """``doc_id, text`` and the text of the next document by id (after the last: the first)."""
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)).alias("at"),
                       F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    rows = rows.withColumn("range", F.size(F.filter(cuts, lambda c: c <= F.col("at"))))
    # One row per range: the id it starts with, which the range before it needs as well.
    heads = sorted(tuple(r) for r in rows.groupBy("range").agg(F.min("at")).collect())
    guards = spark.createDataFrame([(at, heads[i - 1][0]) for i, (_, at) in enumerate(heads)],
                                   "at long, before int")
    sent = (rows.join(F.broadcast(guards), "at", "left")
            .withColumn("to", F.explode(F.array_compact(F.array(
                F.struct(F.lit(False).alias("guard"), F.col("range").alias("range")),
                F.when(F.col("before").isNotNull(),
                       F.struct(F.lit(True).alias("guard"), F.col("before").alias("range")))))))
            .select("doc_id", "at", "text", F.xxhash64("text").alias("tie"), "to.guard", "to.range"))
    order = Window.partitionBy("range").orderBy("guard", "at", "tie")
    return (sent.withColumn(out, F.lead("text").over(order)).where(~F.col("guard"))
            .select("doc_id", "text", out))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the tree itself for every document."""
    trees = docs.select("doc_id", tree(F.coalesce("text", F.lit(""))).alias("tree"))
    return trees.select("doc_id", root(F.col("tree")).alias("fingerprint"), "tree")
