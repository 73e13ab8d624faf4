"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are only cut if they are longer than a sequence; then the first
piece takes the odd length and all others fill a sequence each. What remains
is a cutting-stock problem on the histogram of piece lengths. Its size depends
on the sequence length alone, so it is solved on the driver however large the
corpus is:

* A linear program asks for the fewest sequences, in fractions, whose
  combinations of lengths cover all pieces. Multiplicative weights solve it:
  each length has a price, a knapsack table finds the combinations worth most,
  and what they cover gets cheaper for the next round.
* The fractional solution is rounded. What rounding leaves over is a smaller
  problem of the same kind and solved again, as long as that helps.
* The few pieces left at the end go where they fit best.

The plan only says how often each combination occurs. Pieces are numbered
within their length in parallel, and a piece's number gives its sequence and
its place there.

Defined results for odd input: a null text is empty, and an empty text is the
closing token alone; repeated rows and null ids are packed like any others;
other columns play no part. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labsluice.llm.common import map_batches
from labsluice.llm.tokens import encode, load_encoding
from labsluice.operators.lineage import ScratchArea

SEQUENCE = 2048
CLOSING = 0                  # id put after each document
_ETA = 0.15                  # how fast a length gets cheaper as it is covered
_NEAR = 0.005                # share of the best worth that a choice may fall short of
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Plan:
    """Combinations of lengths and how many sequences are packed that way."""

    parts: list[tuple[tuple[int, ...], int]] = field(default_factory=list)

    def add(self, lengths: tuple[int, ...], times: int) -> None:
        self.parts.append((lengths, times))

    @property
    def sequences(self) -> int:
        return sum(times for _, times in self.parts)


def _price_rooms(lengths: np.ndarray, prices: np.ndarray, capacity: int,
                 rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack table: for every room, its best worth and a length to put in next.

    Lengths are given by position, from 1; 0 leaves the room free. Many fillings
    are worth about the same, so one of the nearly best is drawn for each room:
    the combinations of a round then share few lengths.
    """
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, "i4")
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    draws = rng.random(capacity + 1).tolist()
    for room in range(int(lengths[0]), capacity + 1):
        total = worth[room - lengths[:fits[room]]] + prices[:fits[room]]
        worth[room] = best = total.max()
        near = (total >= best * (1 - _NEAR)).nonzero()[0]
        choice[room] = near[int(draws[room] * len(near))] + 1
    return worth, choice


def _combinations(lengths: np.ndarray, choice: np.ndarray, capacity: int) -> np.ndarray:
    """For each length a combination that holds it, as a row of positions from 1, filled up with 0."""
    sizes, columns = np.append(0, lengths), [np.arange(len(lengths)) + 1]
    room = capacity - lengths
    while (following := choice[room]).any():
        columns.append(following)
        room = room - sizes[following]
    return np.stack(columns, 1)


def relax(counts: np.ndarray, capacity: int, rounds: int, seed: int = 0) -> dict[tuple[int, ...], float]:
    """Solve the linear program: combinations of lengths, longest first, and how many sequences each fills.

    Each round spreads the pieces of a length over the combinations that hold
    it. The sum of all rounds is scaled to the number of tokens there are.
    """
    rng = np.random.default_rng(seed)
    lengths = np.flatnonzero(counts)
    pieces, sizes = counts[lengths].astype("f8"), np.append(0, lengths)
    covered, found = np.zeros(len(lengths)), {}
    for _ in range(rounds):
        prices = lengths / capacity * np.exp(-_ETA * (covered - covered.min()))
        worth, choice = _price_rooms(lengths, prices, capacity, rng)
        rows = _combinations(lengths, choice, capacity)
        rows = rows[np.append(0, prices)[rows].sum(1) >= worth[capacity] * (1 - 4 * _NEAR)]
        uses = np.bincount(rows.ravel(), minlength=len(sizes))[1:]
        amounts = np.append(np.inf, pieces / np.maximum(uses, 1))[rows].min(1)
        bought = np.bincount(rows.ravel(), np.repeat(amounts, rows.shape[1]), len(sizes))[1:]
        covered += bought / pieces
        for row, amount in zip(np.sort(sizes[rows], 1)[:, ::-1].tolist(), amounts.tolist()):
            key = tuple(filter(None, row))
            found[key] = found.get(key, 0.0) + amount
    scale = (pieces @ lengths) / (covered * pieces @ lengths) if found else 1.0
    return {key: amount * scale for key, amount in found.items()}


def _best_fit(left: np.ndarray, plan: Plan, capacity: int) -> None:
    """Pack what is left, longest first, always where the least room remains."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        opened = []
        while n:
            room = min((r for r, g in groups.items() if r >= length and g), default=None)
            if room is None:
                per = min(capacity // length, n)
                opened.append((capacity - per * length, (length,) * per, n // per))
                n %= per
            else:
                lengths, times = groups[room].pop()
                per = min(room // length, n)
                used = min(times, n // per)
                if used < times:
                    groups[room].append((lengths, times - used))
                opened.append((room - per * length, lengths + (length,) * per, used))
                n -= per * used
            for room, lengths, times in opened:
                groups.setdefault(room, []).append((lengths, times))
            opened = []
    for group in groups.values():
        for lengths, times in group:
            plan.add(lengths, times)


def solve(counts: np.ndarray, capacity: int = SEQUENCE, rounds: int = 60, passes: int = 12) -> Plan:
    """Plan the packing of ``counts[l]`` pieces of each length ``l`` up to ``capacity``.

    ``rounds`` is the number of price updates for one linear program, ``passes``
    how often what rounding left over is solved again at most. Whatever they
    leave is still packed.
    """
    left, plan = np.array(counts, "i8"), Plan()
    if left[capacity]:
        plan.add((capacity,), int(left[capacity]))
        left[capacity] = 0

    def buy(combination: tuple[int, ...], times: int) -> None:
        lengths, each = np.unique(combination, return_counts=True)
        times = min(times, int((left[lengths] // each).min()))
        if times:
            left[lengths] -= each * times
            plan.add(combination, times)

    for turn in range(passes):
        before = int(left.sum())
        if not before:
            break
        solution = relax(left, capacity, rounds, turn)
        for combination, amount in solution.items():
            if amount >= 1:
                buy(combination, int(amount))
        # Fractions are rounded up while pieces last, those with few and long pieces first: short ones fit in later.
        for combination in sorted(solution, key=lambda c: (len(c), -c[0])):
            buy(combination, 1)
        if left.sum() > 0.9 * before:
            break
    _best_fit(left, plan, capacity)
    return plan


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: Plan, capacity: int):
        rows: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
        given, sequence = [0] * (capacity + 1), 0
        for lengths, times in plan.parts:
            offset = 0
            for length in lengths:
                rows[length].append((given[length], sequence, offset))
                given[length] += times
                offset += length
            sequence += times
        self.by_length = [np.array(x, "i8").reshape(-1, 3) for x in rows]

    def find(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")
        for length in np.unique(lengths):
            mine = lengths == length
            table = self.by_length[length]
            row = table[np.searchsorted(table[:, 0], numbers[mine], "right") - 1]
            sequence[mine] = row[:, 1] + numbers[mine] - row[:, 0]
            offset[mine] = row[:, 2]
        return sequence, offset


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE,
               with_ids: bool = False) -> DataFrame:
    """Tokenize all documents and cut the long ones.

    ``vocabulary`` is the path of a byte-level BPE tokenizer file, read on the
    driver. ``with_ids`` adds the pieces' token ids.
    """
    with open(vocabulary, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(sent.value)
        for batch in batches:
            out: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encode(encoding, text)
                ids.append(CLOSING)
                data, n = memoryview(ids.tobytes()), len(ids)
                ends = range(n % capacity or capacity, n + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    part = data[4 * start:4 * end]
                    row = (doc_id, piece, start, end - start, zlib.crc32(part),
                           ids[start:end].tolist() if with_ids else None)
                    for column, value in zip(out, row):
                        column.append(value)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in list(zip(out, kinds))[:6 if with_ids else 5]],
                names[:6 if with_ids else 5])

    schema = _PIECES + (", ids array<long>" if with_ids else "")
    return map_batches(docs.select("doc_id", "text"), run, schema)


def pack_documents(docs: DataFrame, vocabulary: str, scratch: ScratchArea, capacity: int = SEQUENCE,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece, with its ``sequence_id`` and its ``offset`` there."""
    pieces = scratch.materialize(cut_pieces(docs, vocabulary, capacity, with_ids), "pieces")
    # A length may be very common, so its pieces are numbered in groups.
    groups = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    sizes = scratch.materialize(
        pieces.groupBy("length", group.alias("group")).agg(F.count("piece").alias("n")), "sizes")
    counts = np.zeros(capacity + 1, "i8")
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = docs.sparkSession.sparkContext.broadcast(Places(solve(counts, capacity), capacity))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("group", group).withColumn("number", F.row_number().over(order))
                .join(offsets, ["length", "group"])
                .withColumn("number", F.col("first") + F.col("number") - 1)
                .select(*pieces.columns, "number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy(zero_copy_only=False)
                              for c in ("length", "number"))
            found = places.value.find(length, number)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *map(pa.array, found)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = _PIECES + (", ids array<long>" if with_ids else "")
    return map_batches(numbered, run, schema + ", sequence_id long, offset long")
