"""Connected components of an edge list, as alternating star steps.

A large-star step links every node's larger neighbours to the least node
around it; a small-star step does the same for the smaller ones. Alternating
them turns each component into a star around its least node, in a number of
steps that grows with the logarithm of the component's size rather than with
its diameter, so a long chain settles in few steps. Steps go on until one
changes nothing; there is no limit on their number.

Each step's edges are written to the shared folder and read back (see
``operators.lineage``), so plans stay short and a lost executor repeats one
step only. The minima are written as well: the join then has a plain shuffle
on both sides, which adaptive execution can split where one node has very
many neighbours.

The result must be read before the scratch area is closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.operators.lineage import ScratchArea


def _stamp(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge list."""
    return tuple(edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame, scratch: ScratchArea) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = scratch.materialize(
        both.groupBy("u").agg(F.min("v").alias("m"))
        .select("u", F.least("u", "m").alias("m")), "low")
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame, scratch: ScratchArea) -> DataFrame:
    low = scratch.materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "low")
    moved = (edges.join(low, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.union(low.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame, scratch: ScratchArea, src: str = "src",
                         dst: str = "dst") -> DataFrame:
    """Return ``(node, component)``: component is the least node of each component.

    Nodes are the non-null endpoints; an edge with a null endpoint still
    contributes its other endpoint as a node. Nodes compare in their type's
    own order (strings in byte order).
    """
    given = scratch.materialize(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct(), "edges")
    nodes = (given.select(F.col("a").alias("node")).union(given.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    stars = scratch.materialize(
        given.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs")
    stamp = _stamp(stars)
    while stamp[0]:
        wide = scratch.materialize(_large_star(stars, scratch), "large")
        stars = scratch.materialize(_small_star(wide, scratch), "small")
        before, stamp = stamp, _stamp(stars)
        if stamp == before:
            break
    return (nodes.join(stars, nodes.node == stars.a, "left")
            .select("node", F.coalesce("b", "node").alias("component")))
