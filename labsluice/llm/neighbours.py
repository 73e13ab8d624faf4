"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

Vectors get one extra component that gives them all the same length, so the
largest inner product is the smallest distance. Several tables hash them by
random Gaussian projections, cut into slots of fixed width. A query looks into
its own bucket of each table and then into those next to it, in the order of
how likely they hold a near vector: that likelihood falls with the squared
distances from the query's projections to the slot borders it would cross.
What the tables find is merged and ranked by exact inner products.

How many buckets are worth a visit depends on the data. It is measured: for a
bounded sample of queries the true neighbours are found by exact search, and
the number of visits is set so that ``recall`` of them lie on the way. If no
number of visits does that, larger buckets are used, and in the end exact search.

Buckets are dealt over the tasks, and a query travels only to tasks that hold
buckets it visits. A bucket that outgrows ``SLICE`` rows is cut into slices.
Of equal vectors only as many rows as could ever be returned enter the tables,
those with the smallest ids. A query that finds too little in its buckets is
searched exactly.

Defined results for odd input: vectors that are null, zero, of another length
than most, or hold null or non-finite components take no part, and neither do
rows without an id; rows repeated exactly count once; an id with several
vectors may be found once for each of them; ties go to the smaller id. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches
from labsluice.operators.lineage import ScratchArea

TABLES = 4
WIDTH = 2.0                  # of a slot, in standard deviations of a projection
BUCKET_ROWS = 4096           # the number of projections aims at buckets of this size
MOST_VISITS = 512            # buckets of one table that a query can visit
SLICE = 1 << 10              # rows of a bucket that are searched together
SAMPLE = 200                 # queries whose true neighbours set the number of visits
RECALL = 0.97
_AT_ONCE = 1 << 21           # inner products held in memory at a time
_FLOOR_NUMBERS = 1 << 20     # size of the sample of rows that gives each query a least score


def visits_by_rank(projections: int, most: int) -> list[tuple[int, ...]]:
    """Sets of border crossings, likeliest first for an average query.

    A crossing is named by the rank of its distance among all 2k borders. The
    j-th nearest and the j-th farthest border belong to the same projection and
    are never crossed together.
    """
    k, j = projections, np.arange(1, 2 * projections + 1)
    far = 2 * k + 1 - j
    cost = np.where(j <= k, j * (j + 1) / (4 * (k + 1) * (k + 2)),
                    1 - far / (k + 1) + far * (far + 1) / (4 * (k + 1) * (k + 2)))
    out: list[tuple[int, ...]] = [()]
    heap = [(cost[0], (0,))] if k else []
    while heap and len(out) < most:
        total, crossed = heapq.heappop(heap)
        if all(2 * k - 1 - x not in crossed for x in crossed):
            out.append(crossed)
        last = crossed[-1] + 1
        if last < 2 * k:
            heapq.heappush(heap, (total + cost[last], (*crossed, last)))
            heapq.heappush(heap, (total + cost[last] - cost[last - 1], (*crossed[:-1], last)))
    return out


class Hashes:
    """The random projections of all tables."""

    def __init__(self, dimension: int, projections: int, longest: float, tables: int = TABLES,
                 most: int = MOST_VISITS, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.longest, self.projections, self.tables = longest, projections, tables
        self.lines = rng.normal(size=(tables, dimension + 1, projections))
        self.shift = rng.uniform(0, WIDTH, (tables, 1, projections))
        self.mix = rng.integers(1, 1 << 62, (tables, projections)) | 1
        self.start = rng.integers(1, 1 << 62, tables)
        ranked = visits_by_rank(projections, most)
        self.crossings = np.zeros((len(ranked), 2 * projections))
        for i, crossed in enumerate(ranked):
            self.crossings[i, list(crossed)] = 1

    def _slots(self, v: np.ndarray, table: int, queries: bool) -> tuple[np.ndarray, np.ndarray]:
        size = (v * v).sum(axis=1)
        if queries:
            full = np.hstack([v / np.sqrt(size)[:, None], np.zeros((len(v), 1))])
        else:
            rest = np.sqrt(np.maximum(self.longest ** 2 - size, 0))
            full = np.hstack([v, rest[:, None]]) / self.longest
        at = (full @ self.lines[table] + self.shift[table]) / WIDTH
        slot = np.floor(at)
        return slot.astype("i8"), at - slot

    def buckets(self, v: np.ndarray, table: int, queries: bool = False) -> np.ndarray:
        slot, _ = self._slots(v, table, queries)
        return self.start[table] + (slot * self.mix[table]).sum(axis=1)

    def visits(self, v: np.ndarray, table: int) -> np.ndarray:
        """Buckets for each query, in the order of their estimated success."""
        slot, inside = self._slots(v, table, True)
        own = self.start[table] + (slot * self.mix[table]).sum(axis=1)
        if not self.projections:
            return own[:, None]
        border = np.hstack([inside, 1 - inside]) ** 2            # to the slot below, above
        move = np.concatenate([-self.mix[table], self.mix[table]])
        rank = np.argsort(border, axis=1)
        cost = np.take_along_axis(border, rank, 1) @ self.crossings.T
        order = np.argsort(cost, axis=1, kind="stable")
        out = np.empty(order.shape, "i8")
        crossings = self.crossings.astype("i8")
        for i in range(len(v)):
            out[i] = own[i] + (crossings @ move[rank[i]])[order[i]]
        return out


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return np.asarray(column.flatten(), "f8").reshape(-1, dimension)


def _key_rows(hashes: Hashes, dimension: int):
    """Each row once per table, with its bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), dimension)
            for t in range(hashes.tables if len(v) else 0):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(hashes.buckets(v, t))],
                    ["id", "vector", "bucket"])
    return run


def _floors(queries: np.ndarray, sample: np.ndarray, top: int) -> np.ndarray:
    """A score that more than ``top`` rows of a sample reach, for each query.

    Rows below it can't be among the ``top`` nearest, so no task passes them on.
    """
    place = 2 * (top + 1)
    if len(sample) < place:
        return np.full(len(queries), -np.inf)
    return np.concatenate([np.partition(queries[i:i + 64] @ sample.T, -place, axis=1)[:, -place]
                           for i in range(0, len(queries), 64)])


def _key_queries(hashes: Hashes, dimension: int, visits: int, sample: np.ndarray, top: int):
    """Each query with its least score and all buckets it visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = _matrix(batch.column(1), dimension)
            if len(v):
                found = np.hstack([hashes.visits(v, t)[:, :visits] for t in range(hashes.tables)])
                ends = np.arange(len(v) + 1, dtype="i4") * found.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(_floors(v, sample, top)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))],
                    ["id", "vector", "floor", "buckets"])
    return run


def _search_bucket(rows, queries, top: int):
    """Positions of each query's ``top`` rows in one bucket, ties included."""
    scores = queries @ rows.T
    if scores.shape[1] > top:
        least = np.partition(scores, -top, axis=1)[:, -top]
        return np.nonzero(scores >= (least - 1e-9 * np.abs(least) - 1e-12)[:, None])
    return np.nonzero(np.ones(scores.shape, bool))


def _search_cells(dimension: int, top: int):
    """Stream cells: first a cell's rows, then the queries that visit it."""
    def best(owner, query, floor, ids, rows, found) -> pa.RecordBatch:
        q, r = (np.concatenate(x) for x in zip(*found))
        score = np.concatenate([(query[q[i:i + 4096]] * rows[r[i:i + 4096]]).sum(axis=1)
                                for i in range(0, len(q), 4096)])
        able = (owner[q] != ids[r]) & (score >= floor[q] - 1e-9 * np.abs(floor[q]))
        q, r, score = q[able], r[able], score[able]
        order = np.lexsort((ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        again = np.zeros(len(q), bool)                           # the same row from another table
        again[1:] = (q[1:] == q[:-1]) & (ids[r[1:]] == ids[r[:-1]])
        q, r, score = q[~again], r[~again], score[~again]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place < top
        return pa.RecordBatch.from_arrays(
            [pa.array(owner[q[keep]]), pa.array(ids[r[keep]]), pa.array(score[keep])],
            ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, parts, index = None, [], None
        for batch in batches:
            cells = batch.column(0).to_numpy()
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(cells)]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                if cells[lo] != cell:
                    cell, parts, index = cells[lo], [], None
                ids, v = part.column(2).to_numpy(), _matrix(part.column(3), dimension)
                visited = part.column(4)
                if not asks[lo]:
                    parts.append((ids, v, np.asarray(visited.flatten())))
                    continue
                if not parts:
                    continue
                if index is None:
                    all_ids, rows, bucket = (np.concatenate(x) for x in zip(*parts))
                    order = np.argsort(bucket, kind="stable")
                    index = all_ids[order], rows[order], *np.unique(bucket[order], return_index=True)
                all_ids, rows, names, starts = index
                floor = part.column(5).to_numpy(zero_copy_only=False)
                ends = np.append(starts[1:], len(rows))
                for i in range(0, len(v), 128):
                    some, found = v[i:i + 128], []
                    count = np.diff(visited.offsets.to_numpy()[i:i + len(some) + 1])
                    first = visited.offsets.to_numpy()[i]
                    seen = visited.values.to_numpy()[first:first + count.sum()]
                    asking = np.repeat(np.arange(len(some)), count)
                    place = np.minimum(np.searchsorted(names, seen), len(names) - 1)
                    hit = names[place] == seen
                    place, asking = place[hit], asking[hit]
                    for b in np.unique(place):
                        who = np.unique(asking[place == b])
                        step = max(1, _AT_ONCE // len(who))
                        for at in range(starts[b], ends[b], step):
                            q, r = _search_bucket(rows[at:min(at + step, ends[b])], some[who], top + 1)
                            found.append((who[q], r + at))
                    if found:
                        yield best(ids[i:i + 128], some, floor[i:i + 128], all_ids, rows, found)
    return run


def _search(rows: DataFrame, queries: DataFrame, hashes: Hashes, visits: int, dimension: int,
            kind: str, top: int, n: int, sample: np.ndarray, scratch: ScratchArea) -> DataFrame:
    """``query_id, vec_id, score`` of up to ``top`` rows found for each query."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = max(parts, -(-n * hashes.tables // (64 * SLICE)))

    def cell(bucket: Column, part: Column) -> Column:
        return F.pmod(F.xxhash64(bucket, part), F.lit(cells)).cast("int")

    keyed = map_batches(rows, _key_rows(hashes, dimension), f"id long, vector {kind}, bucket long")
    crowded = scratch.materialize(
        keyed.groupBy("bucket").agg(F.ceil(F.count("id") / SLICE).cast("int").alias("slices"))
        .where(F.col("slices") > 1), "crowded")
    part = F.pmod(F.xxhash64("id", F.lit(5)), F.coalesce("slices", F.lit(1))).cast("int")
    held = keyed.join(crowded, "bucket", "left").select(
        cell(F.col("bucket"), part).alias("cell"), F.lit(False).alias("asks"), "id", "vector",
        F.array("bucket").alias("buckets"), F.lit(None).cast("double").alias("floor"))
    asked = scratch.materialize(map_batches(queries, _key_queries(hashes, dimension, visits, sample, top),
                                            f"id long, vector {kind}, floor double, buckets array<long>"),
                                "asked")
    cut = (asked.select("id", "vector", "floor", F.explode("buckets").alias("bucket")).join(crowded, "bucket")
           .select(F.explode(F.array_distinct(F.transform(
               F.sequence(F.lit(1), F.col("slices") - 1), lambda part: cell(F.col("bucket"), part)))).alias("cell"),
               "id", "vector", F.array("bucket").alias("buckets"), "floor"))
    # A query is sent once to a cell, however many of its buckets lie there.
    targets = F.transform("buckets", lambda b: F.struct(cell(b, F.lit(0)).alias("cell"), b.alias("bucket")))
    sent = (asked.withColumn("_to", targets)
            .withColumn("cell", F.explode(F.array_distinct(F.transform("_to", lambda x: x["cell"]))))
            .select("cell", "id", "vector", F.transform(
                F.filter("_to", lambda x: x["cell"] == F.col("cell")), lambda x: x["bucket"]).alias("buckets"), "floor"))
    questions = sent.union(cut).select("cell", F.lit(True).alias("asks"), "id", "vector", "buckets", "floor")
    dealt = held.union(questions).repartition(cells, "cell").sortWithinPartitions("cell", "asks", "id")
    return map_batches(dealt, _search_cells(dimension, top), "query_id long, vec_id long, score double")


def _merge(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` best of what all cells found for each query."""
    hits = F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("cost"), "vec_id")))
    return (found.groupBy("query_id").agg(F.slice(hits, 1, top).alias("hits"))
            .select("query_id", F.posexplode("hits").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"),
                    F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.cost")).alias("score")))


def _known_pairs(truth: DataFrame, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample's queries and of their true neighbours, pair by pair."""
    pairs = truth.select("query_id", "vec_id")
    vectors = rows.select(F.col("id"), F.col("vector"))
    known = (pairs.join(vectors.toDF("query_id", "query"), "query_id")
             .join(vectors.toDF("vec_id", "row"), "vec_id").select("query", "row").collect())
    query, row = (np.array([r[i] for r in known], "f8") for i in (0, 1))
    return query, row


def _visits_needed(query: np.ndarray, row: np.ndarray, hashes: Hashes, recall: float) -> int | None:
    """Visits after which ``recall`` of the known pairs have met; None if too many never do."""
    never = hashes.crossings.shape[0] + 1
    first = np.full(len(query), never)
    for i, t in product(range(0, len(query), 256), range(hashes.tables)):
        passed = hashes.visits(query[i:i + 256], t) == hashes.buckets(row[i:i + 256], t)[:, None]
        at = np.where(passed.any(axis=1), passed.argmax(axis=1) + 1, never)
        first[i:i + 256] = np.minimum(first[i:i + 256], at)
    visits = int(np.quantile(first, recall, method="higher"))
    return visits if visits < never else None


def _compared(query: np.ndarray, sample: np.ndarray, hashes: Hashes, visits: int) -> float:
    """Rows that a query is compared with in all tables, as a share of all rows."""
    share = 0.0
    for t in range(hashes.tables):
        held = hashes.buckets(sample, t)
        share += np.mean([np.isin(held, seen).mean() for seen in hashes.visits(query, t)[:, :visits]])
    return share


def choose_hashes(query: np.ndarray, row: np.ndarray, sample: np.ndarray, n: int, longest: float,
                  recall: float) -> tuple[Hashes, int]:
    """Hashes for ``n`` rows and the visits with which they pass ``recall`` of the known pairs.

    Where the projections that suit ``n`` miss too many pairs, fewer are used.
    If that compares no fewer rows than exact search, the choice is exact search.
    """
    dimension = sample.shape[1]
    finest = max(1, round(np.log2(max(2, n / BUCKET_ROWS))))
    for projections in range(finest, 0, -1) if len(query) else ():
        hashes = Hashes(dimension, projections, longest)
        visits = _visits_needed(query, row, hashes, recall)
        if visits is not None:
            some = query[::max(1, len(query) // 64)]
            if projections == finest or _compared(some, sample, hashes, visits) < 1:
                return hashes, visits
            break
    return Hashes(dimension, 0, longest, tables=1), 1


def nearest(vectors: DataFrame, is_query: Column, scratch: ScratchArea, top: int = 20,
            recall: float = RECALL) -> DataFrame:
    """The ``top`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = usable.groupBy(F.size("embedding").alias("d")).count().collect()
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension = max(sizes, key=lambda r: (r["count"], r["d"]))["d"]
    usable = usable.where(F.size("embedding") == dimension).select("vec_id", "embedding").distinct()
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = scratch.materialize(
        usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= top + 1)
        .select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), "rows")
    queries = scratch.materialize(usable.where(is_query).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    n, longest = rows.agg(F.count("id"), F.max(F.sqrt(square))).first()
    everything = Hashes(dimension, 0, longest, tables=1)
    some_rows = rows.orderBy(F.xxhash64("id", F.lit(7)), "id").limit(_FLOOR_NUMBERS // dimension)
    known = np.array([r["vector"] for r in some_rows.select("vector").collect()], "f8")

    def exact(some: DataFrame) -> DataFrame:
        return _search(rows, some, everything, 1, dimension, kind, top, n, known, scratch)

    sample = queries.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(SAMPLE)
    truth = scratch.materialize(_merge(exact(sample), top), "truth")
    both = rows.join(truth.select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi").union(
        queries.join(truth.select(F.col("query_id").alias("id")).distinct(), "id", "left_semi")).distinct()
    hashes, visits = choose_hashes(*_known_pairs(truth, both), known, n, longest, recall)
    found = scratch.materialize(
        _merge(_search(rows, queries, hashes, visits, dimension, kind, top, n, known, scratch), top), "found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(top, n - 1))
    short = scratch.materialize(
        queries.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti"), "short")
    if not short.take(1):
        return found
    full = found.join(enough.select("query_id"), "query_id", "left_semi")
    return full.select(found.columns).union(_merge(exact(short), top))
