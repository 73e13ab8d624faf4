"""Drop lines that earlier documents already hold.

A line's key is the line without ASCII white space at its ends and with A-Z
in lower case. Keys of at least ``min_chars`` code points that occur in
several documents stay only in the document with the smallest id.

Only hashes travel: each line becomes a 128-bit hash with its document and
position. These rows are range-partitioned by hash, then document, then
position, and each task streams its sorted range, remembering just the current
hash's first document. A line found everywhere may fill many ranges. A range
then can't know whether its first hash began earlier, so it hands on that
hash's first document and the one its last hash began with; these few rows are
settled in a small join. The outcome is one compressed bitmap per document
with a bit for each line to keep, and texts are rewritten from it.

Defined results for odd input: a null or empty text is one empty line; a null
id counts as smaller than any other; rows that share an id are one document,
so they drop nothing from each other. Other columns play no part. An empty
table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches
from labsluice.operators.lineage import ScratchArea

MIN_CHARS = 10
_SPACE = b" \t\n\x0b\f\r"
_NO_ID = -(1 << 63)                      # stands for a null id while rows are compared

_LINE = "h1 long, h2 long, doc long, body long, pos long"
_FOUND = _LINE + ", kind int"
_DROP, _UNSURE, _TAIL = 0, 1, 2


def line_key(line: bytes) -> bytes:
    return line.strip(_SPACE).lower()


def _hash_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, doc, body, pos = [], [], [], []
            for d, b, text in zip(*(c.to_pylist() for c in batch.columns)):
                for i, line in enumerate(text.encode().split(b"\n")):
                    key = line_key(line)
                    if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                        digests.append(xxhash.xxh3_128_digest(key))
                        doc.append(d)
                        body.append(b)
                        pos.append(i)
            h = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(h[:, 0])), pa.array(np.ascontiguousarray(h[:, 1])),
                 pa.array(doc, pa.int64()), pa.array(body, pa.int64()), pa.array(pos, pa.int64())],
                ["h1", "h2", "doc", "body", "pos"])
    return run


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted range; pass on what is dropped and what the range can't settle."""
    current, first, groups = None, 0, 0

    def out(cols, kind):
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in cols] + [pa.array(np.full(len(cols[0]), kind, "i4"))],
            ["h1", "h2", "doc", "body", "pos", "kind"])

    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc, body, pos = cols = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        new = np.empty(len(h1), bool)
        new[0] = current != (h1[0], h2[0])
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        group = np.cumsum(new)                           # 0: goes on from the batch before
        starts = np.concatenate([[first], doc[new]])
        least = starts[group]
        later = doc > least
        yield out([c[later] for c in cols], _DROP)
        unsure = (groups + group == 1) & ~later
        if unsure.any():
            yield out([c[unsure] for c in cols], _UNSURE)
        current, first, groups = (h1[-1], h2[-1]), least[-1], groups + int(group[-1])
    if current:
        yield out([np.array([x], "i8") for x in (*current, first, 0, 0)], _TAIL)


def dropped_lines(docs: DataFrame, scratch: ScratchArea, min_chars: int = MIN_CHARS) -> DataFrame:
    """Positions of the lines to drop: ``doc, body, pos`` (``body``: hash of the text)."""
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"),
                        F.xxhash64("text").alias("body"), "text").where(F.col("text").isNotNull())
    lines = scratch.materialize(map_batches(texts, _hash_lines(min_chars), _LINE), "lines")
    order = ["h1", "h2", "doc", "pos", "body"]
    ranges = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    found = scratch.materialize(map_batches(ranges, _first_documents, _FOUND), "found")
    tails = (found.where(F.col("kind") == _TAIL).groupBy("h1", "h2")
             .agg(F.min("doc").alias("first")))
    late = found.where(F.col("kind") == _UNSURE).join(tails, ["h1", "h2"]) \
        .where(F.col("doc") > F.col("first"))
    return (found.where(F.col("kind") == _DROP).select("doc", "body", "pos")
            .union(late.select("doc", "body", "pos")))


def _pack_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, body, lines, drop = batch.columns
        dropped, packed = [], []
        for n, positions in zip(lines.to_pylist(), drop.to_pylist()):
            bits = np.ones(n, bool)
            bits[np.unique(np.array(positions or [], "i8"))] = False
            dropped.append(n - int(bits.sum()))
            packed.append(zlib.compress(np.packbits(bits).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [doc, body, lines, pa.array(dropped, pa.int64()), pa.array(packed, pa.binary())],
            ["doc", "body", "n_lines", "n_dropped", "keep"])


def keep_bitmaps(docs: DataFrame, scratch: ScratchArea, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document: ``doc, body, n_lines, n_dropped, keep`` (a compressed bitmap)."""
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    sizes = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"),
                        F.xxhash64("text").alias("body"),
                        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines")).distinct()
    drops = (dropped_lines(docs, scratch, min_chars).groupBy("doc", "body")
             .agg(F.collect_list("pos").alias("drop")))
    rows = sizes.join(drops, ["doc", "body"], "left")
    return map_batches(rows, _pack_bitmaps,
                       "doc long, body long, n_lines long, n_dropped long, keep binary")


def _keep_lines(text: str | None, keep: bytes, n: int) -> str | None:
    if text is None:
        return None
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), "u1"), count=n)
    if bits.all():
        return text
    return "\n".join(line for line, bit in zip(text.split("\n"), bits) if bit)


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        t, k, n = (batch.schema.get_field_index(c) for c in ("text", "_keep", "_n_lines"))
        text = [_keep_lines(*row) if row[1] is not None else row[0]
                for row in zip(*(batch.column(i).to_pylist() for i in (t, k, n)))]
        yield batch.set_column(t, "text", pa.array(text, pa.string()))


def keep_lines(docs: DataFrame, bitmaps: DataFrame, counts: bool = False) -> DataFrame:
    """``docs`` with only the lines in ``text`` that ``bitmaps`` keeps.

    ``counts`` adds the columns ``_n_lines`` and ``_n_dropped``.
    """
    maps = bitmaps.select(
        F.col("doc").alias("_doc"), F.col("body").alias("_body"), F.col("n_lines").alias("_n_lines"),
        F.col("n_dropped").alias("_n_dropped"), F.col("keep").alias("_keep"))
    joined = docs.join(maps, (F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_doc"))
                       & (F.xxhash64("text") == F.col("_body"))).drop("_doc", "_body")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in joined.schema)
    out = map_batches(joined, _rewrite, schema).drop("_keep")
    return out if counts else out.drop("_n_lines", "_n_dropped")
