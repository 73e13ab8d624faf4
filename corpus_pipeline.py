"""From raw documents to packed training sequences, in five stages.

Every stage works on what the one before it kept:

1. ``quality``: documents that the quality classifier rejects are left out;
2. ``repeated lines``: lines that an earlier document holds are removed;
3. ``near duplicates``: of each group of near-duplicates one document stays;
4. ``source mix``: documents are repeated or thinned to the sources' targets;
5. ``packing``: texts are tokenized and packed into sequences.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written before the next one reads it. All but the last return the columns of
``documents``. The stages' small findings (ids, bitmaps, rates) are written to
the shared folder, so that what a stage returns can be computed again.
"""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.llm import line_dedup, mixing, packing, quality, simhash
from labsluice.llm.common import DOCUMENT_COLUMNS, keep, read_table
from labsluice.llm.jobs import default_vocabulary
from labsluice.operators.lineage import ScratchArea


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labels, scores at one half or more."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_documents(docs, model, "_score").where("_score >= 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    with closing(ScratchArea(spark, "pipeline-lines")) as scratch:
        bitmaps = keep(line_dedup.keep_bitmaps(docs, scratch), "pipeline-lines")
    return line_dedup.keep_lines(docs, bitmaps).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    with closing(ScratchArea(spark, "pipeline-duplicates")) as scratch:
        surplus = keep(simhash.surplus_documents(docs, scratch), "pipeline-duplicates")
    return simhash.drop_surplus(docs, surplus)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    with closing(ScratchArea(spark, "pipeline-mix")) as scratch:
        rates = keep(mixing.plan_mix(docs, scratch)[1], "pipeline-mix")
    return mixing.emit_copies(docs, rates)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    with closing(ScratchArea(spark, "pipeline-packing")) as scratch:
        return keep(packing.pack_documents(docs, default_vocabulary(), scratch), "pipeline-packing")


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a corpus folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}-result")
    return docs
