"""Near-duplicate documents by SimHash, found with covering hash tables.

A fingerprint has 64 bits; each is set if over half of the document's word
shingles have it set in their hash. Documents whose fingerprints differ in at
most ``max_bits`` bits are linked, and linked documents form components.

The tables follow a covering design. Every bit position gets a nonzero vector
over GF(2) of max_bits + 1 components, and for each nonzero vector v there is
a table that reads exactly the positions whose vector is not orthogonal to v.
Up to max_bits differing positions leave some v orthogonal to all of them, so
such a pair is certain to agree on everything that table reads. No link is
missed, whatever the data.

Equal fingerprints are reduced to one row before anything is compared, so
copies never pair up. Buckets with few fingerprints are compared pair by pair.
Crowded ones are not: there each fingerprint is linked to all values within
half the distance, and two fingerprints are near exactly if they share such a
value, which costs a fixed number of rows for each.

Defined results for odd input: a text without words, null included, has
fingerprint zero and is linked like any other; repeated rows yield repeated
result rows; a null id is never a component's name unless the whole component
has null ids. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches
from labsluice.operators.graph import connected_components
from labsluice.operators.lineage import ScratchArea

SHINGLE_WORDS = 3
MAX_BITS = 2
CROWDED = 64            # fingerprints in a bucket from which pairs are avoided
_PIECE = 1 << 20        # bytes of a text that are cut into words at a time


def _word_runs(data: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Words of a text in runs that share ``overlap`` words, so no shingle is lost."""
    words: list[bytes] = []
    at = 0
    while at < len(data):
        end = at + _PIECE
        while end < len(data) and data[end] not in b" \t\n\x0b\f\r":
            end += 1
        words += data[at:end].split()
        at = end
        yield words
        words = words[-overlap:] if overlap else []


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of one text over shingles of ``size`` words."""
    data = (text or "").encode().lower()
    total, ones = 0, np.zeros(64, "i8")
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for words in _word_runs(data, size - 1):
        grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes = np.fromiter(map(digest, grams), "<u8")
        total += len(hashes)
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="i8")
    if not total:
        words = data.split()
        return digest(b" ".join(words)) if words else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], "<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view("<i8"))], ["doc_id", "fp"])
    return run


def covering_masks(max_bits: int) -> list[int]:
    """The bit masks of the tables, as signed 64-bit numbers."""
    span = (1 << (max_bits + 1)) - 1
    masks = []
    for v in range(1, span + 1):
        read = sum(1 << i for i in range(64) if (((i % span) + 1) & v).bit_count() % 2)
        masks.append(read - (1 << 64) if read >> 63 else read)
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _ball(fp: Column, mask: int, radius: int) -> Column:
    """All values within ``radius`` of ``fp`` that agree with it on the mask."""
    free = [i for i in range(64) if not mask >> i & 1]
    flips = [_signed(sum(1 << i for i in c)) for r in range(radius + 1) for c in combinations(free, r)]
    return F.transform(F.array(*[F.lit(x) for x in flips]), lambda x: fp.bitwiseXOR(x))


def near_links(prints: DataFrame, scratch: ScratchArea, max_bits: int = MAX_BITS,
               crowded: int = CROWDED) -> DataFrame:
    """Edges ``src, dst`` that connect distinct fingerprints ``fp`` within ``max_bits``.

    Where a bucket is crowded, ``dst`` may be a value between fingerprints
    rather than a fingerprint itself; what is connected stays the same.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be even")
    masks = covering_masks(max_bits)
    table = F.explode(F.array(*[
        F.struct(F.lit(i).alias("table"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)]))
    rows = prints.select("fp", table.alias("t")).select("fp", "t.table", "t.key")
    shared = scratch.materialize(rows.groupBy("table", "key").agg(F.count("fp").alias("n"))
                                 .where(F.col("n") > 1), "buckets")
    rows = scratch.materialize(rows.join(shared, ["table", "key"]), "shared")
    few = rows.where(F.col("n") <= crowded)
    left, right = (few.select("table", "key", F.col("fp").alias(x)) for x in ("src", "dst"))
    pairs = (left.join(right, ["table", "key"])
             .where((F.col("src") < F.col("dst"))
                    & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
             .select("src", "dst"))
    many = rows.where(F.col("n") > crowded)
    middle = F.lit(None).cast("array<bigint>")
    for i, m in enumerate(masks):
        middle = F.when(F.col("table") == i, _ball(F.col("fp"), m, max_bits // 2)).otherwise(middle)
    between = many.select("fp", F.explode(middle).alias("dst"))
    return pairs.union(between.select(F.col("fp").alias("src"), "dst"))


def near_duplicates(docs: DataFrame, scratch: ScratchArea, size: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``fp`` (signed 64 bits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links, its own included.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    prints = scratch.materialize(
        map_batches(docs.select("doc_id", "text"), _fingerprints(size), f"doc_id {kind}, fp long"),
        "fingerprints")
    distinct = scratch.materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    linked = connected_components(near_links(distinct, scratch, max_bits), scratch)
    grouped = scratch.materialize(
        distinct.join(linked, distinct.fp == linked.node, "left")
        .select("fp", "least", F.coalesce("component", "fp").alias("component")), "grouped")
    names = scratch.materialize(
        grouped.groupBy("component").agg(F.min("least").alias("component_id")), "names")
    named = scratch.materialize(grouped.join(names, "component").select("fp", "component_id"), "named")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def _row_key(docs: DataFrame) -> Column:
    """Orders rows by id, null last, and tells different rows with the same id apart."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                    F.xxhash64(*docs.columns).alias("content"))


def surplus_documents(docs: DataFrame, scratch: ScratchArea, size: int = SHINGLE_WORDS,
                      max_bits: int = MAX_BITS) -> DataFrame:
    """Keys of the rows of which some must go, so that one row of each component stays.

    The first row by id stays. It is listed, with ``stays`` true, only if it is repeated.
    """
    groups = near_duplicates(docs.select(_row_key(docs).alias("doc_id"), "text"), scratch, size, max_bits)
    first = F.col("doc_id") == F.col("component_id")
    return (groups.groupBy("doc_id", "component_id").agg(F.count(F.lit(1)).alias("n"))
            .where(~first | (F.col("n") > 1)).select(F.col("doc_id").alias("_key"), first.alias("stays")))


def drop_surplus(docs: DataFrame, surplus: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``surplus_documents`` found in them."""
    keyed = docs.withColumn("_key", _row_key(docs))
    once = keyed.join(surplus.where("stays"), "_key", "left_semi").dropDuplicates(["_key"])
    return keyed.join(surplus, "_key", "left_anti").union(once).select(*docs.columns)
