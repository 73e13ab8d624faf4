"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) per job.

Each applies one operator to its whole table and reports what it did per row.
"""

from __future__ import annotations

import os
from contextlib import closing

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.llm import (
    fill_in_middle,
    language,
    line_dedup,
    merkle,
    mixing,
    neighbours,
    packing,
    personal_data,
    quality,
    simhash,
    toxicity,
    warc,
)
from labsluice.llm.common import keep, read_table
from labsluice.operators.lineage import ScratchArea
from labsluice.session import job_dir


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth embedding."""
    with closing(ScratchArea(spark, "nearest-embeddings")) as scratch:
        found = neighbours.nearest(read_table(spark, tables_dir, "embeddings"),
                                   F.col("vec_id") % 20 == 0, scratch)
        return keep(found, "nearest-embeddings")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicates."""
    with closing(ScratchArea(spark, "near-duplicates")) as scratch:
        groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), scratch)
        return keep(groups.select(
            "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"),
            "near-duplicates")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: base counts, a digest of the base spans, and all spans."""
    with closing(ScratchArea(spark, "personal-data")) as scratch:
        found = personal_data.find_spans(read_table(spark, tables_dir, "documents"), scratch)

        def count(i: int) -> Column:
            return F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")

        return keep(found.select(
            "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
            F.sha2(personal_data.describe(F.col("base")), 256).alias("base_sha256"),
            personal_data.describe(F.col("spans")).alias("spans")), "personal-data")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from each document, next to its source's size and target."""
    with closing(ScratchArea(spark, "source-mix")) as scratch:
        planned, _ = mixing.plan_mix(read_table(spark, tables_dir, "documents"), scratch)
        return keep(planned.select("doc_id", "size", "source_size", "target",
                                   (F.col("size") * F.col("copies")).alias("taken")), "source-mix")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it.

    The edit replaces a text's second half by the start of the next document,
    so the report shows how well the fingerprints tell an edit from another text.
    """
    docs = merkle.with_next_text(read_table(spark, tables_dir, "documents"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                      F.substring(F.col("next_text"), F.lit(1), half))
    trees = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "text",
                        "next_text").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        merkle.tree(F.col("text")).alias("own"), merkle.tree(F.col("edited")).alias("changed"),
        merkle.tree(F.col("next_text")).alias("next"))
    own, changed = F.col("own"), F.col("changed")
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", merkle.root(own).alias("fingerprint"),
        merkle.root(changed).alias("edited_fingerprint"),
        merkle.likeness(own, changed).alias("near_edited"),
        merkle.likeness(own, F.col("next")).alias("near_next"),
        merkle.first_edit(own, changed).alias("first_edited_paragraph"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines each document has, loses as repeated elsewhere, and a digest of the text left."""
    with closing(ScratchArea(spark, "repeated-lines")) as scratch:
        docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
        bitmaps = scratch.materialize(line_dedup.keep_bitmaps(docs, scratch), "bitmaps")
        kept = line_dedup.keep_lines(docs, bitmaps, counts=True)
        return keep(kept.select(
            "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
            F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")), "repeated-lines")


def _fold(doc_id: str, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out for testing."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality.train(docs, labels.where(_fold("doc_id", 3) != 1))
    scored = quality.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the known ones is held out for testing."""
    docs = read_table(spark, tables_dir, "documents")
    with closing(ScratchArea(spark, "document-languages")) as scratch:
        profiles = language.learn_profiles(docs.where(_fold("doc_id", 4) != 2), scratch)
    return language.identify(docs, profiles).select(
        "doc_id", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        "lang_pred", "score")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as seekable bundles and list the records read back from them."""
    out = job_dir(spark, "page-archives")
    with closing(ScratchArea(spark, "page-archives")) as scratch:
        warc.write_bundles(read_table(spark, tables_dir, "pages"), out, scratch)
    return warc.read_bundles(spark, out)


def default_vocabulary() -> str:
    """The tokenizer file used where none is named, in the folder ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document goes when all are packed into training sequences."""
    with closing(ScratchArea(spark, "packed-sequences")) as scratch:
        return keep(packing.pack_documents(read_table(spark, tables_dir, "documents"),
                                           vocabulary or default_vocabulary(), scratch), "packed-sequences")


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in its fill-in-the-middle form, with digests of that and of the text restored from it."""
    formed = fill_in_middle.rearrange(read_table(spark, tables_dir, "documents"))
    return formed.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("text"), F.col("form")), 256).alias("restored_sha256"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for testing."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(_fold("doc_id", 3) != 1))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
