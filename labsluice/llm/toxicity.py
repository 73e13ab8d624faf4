"""Score text toxicity with a small recurrent network, in numpy.

A text is read as words, runs of letters and digits in lower case. Evidence is
looked up for each word and for the groups of bytes in it: how much more often
toxic documents hold it than others do. Groups of bytes also tell what words
are made of that were never seen. Gated recurrent units read this in windows of
words, forwards and backwards; attention weighs what they say at each word, and
the weighted mean gives the window's score. Windows overlap and cover the whole
text, whose score is that of its most toxic window: a few words are enough.

Evidence and network are learned on the driver from whole texts of a bounded,
hash-chosen sample of labelled documents. While the network learns, a text is
left out of the evidence about itself, so that rare words look as they will in
new texts. Each step scores all windows of its documents and learns from the
highest one of each. Scoring runs in parallel, in memory that doesn't depend on
a text's length.

Defined results for odd input: a text without words, null or empty ones
included, is one window without words; repeated rows score alike; other columns
are passed through and never used. Without labels of both classes every score
is the share of label 1 among them, or 0 if there are none. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import bounded_sample, map_batches

SAMPLE_PER_CLASS = 1500      # labelled documents to learn from, for each label
WINDOW, LAP = 64, 16         # words in a window, and those it shares with the next one
LONGEST = 64                 # bytes; a longer word is read in parts
WIDTH, UNITS = 4, 8          # numbers per word; units in each direction
GROUP = 7                    # bytes, from the one before the word on
SLOTS = 18                   # bits of the hashes that evidence is found by
DOUBT = 2.0                  # documents added to each count, shared out as the labels are
_PIECE = 1 << 20             # bytes of a text read at a time
_AT_ONCE = 512               # windows scored together

_SOLID = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_MIX = np.random.default_rng(11).integers(1, 1 << 32, 256, dtype="u4") | np.uint32(1)
_POWERS = np.random.default_rng(12).integers(1, 1 << 32, LONGEST, dtype="u4") | np.uint32(1)


def read_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the words and of their byte groups, with each word's first group and its place in the text."""
    padded = np.zeros(len(data) + 8, "u1")
    padded[1:len(data) + 1] = data
    solid = _SOLID[data]
    at = np.arange(len(data))
    inside = at - np.maximum.accumulate(np.where(solid & ~np.concatenate([[False], solid[:-1]]), at, 0))
    kept = np.flatnonzero(solid)
    inside = inside[kept] % LONGEST
    first = np.flatnonzero(inside == 0)
    if not len(kept):
        return kept, kept, kept, kept
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))         # the bytes from each place on
    groups = ((eight[kept] << np.uint64(64 - 8 * GROUP)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOTS)
    words = np.add.reduceat(_MIX[data[kept]] * _POWERS[inside], first, dtype="u4") * np.uint32(2654435761)
    return (words >> np.uint32(32 - SLOTS)).astype("i8"), groups.astype("i8"), first, kept[first]


def pieces(text: str | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a whole text, in pieces that share as many words as windows do."""
    data = np.frombuffer((text or "").lower().encode(), "u1")
    start = 0
    while True:
        words, groups, first, places = read_words(data[start:start + _PIECE])
        yield words, groups, first
        if start + _PIECE >= len(data):
            return
        # A word that the piece cuts off is read again with the last few.
        start += int(places[-LAP - 1]) if len(places) > 2 * LAP else _PIECE


def cut_windows(x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows over words' inputs, some at a time, and which places hold a word; the last one ends with the words."""
    n = len(x) - 1                                                     # the last row stands for no word
    starts = np.append(np.arange(0, max(n - WINDOW, 0), WINDOW - LAP), max(n - WINDOW, 0))
    for i in range(0, len(starts), _AT_ONCE):
        places = starts[i:i + _AT_ONCE, None] + np.arange(WINDOW)
        yield x[np.minimum(places, n)], places < n


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Evidence:
    """In how many documents of each label words and groups occur."""

    def __init__(self, docs: list[tuple[np.ndarray, ...]], labels: np.ndarray):
        self.documents = np.array([np.sum(labels == 0), np.sum(labels == 1)])
        self.counts = np.zeros((2, 2, 1 << SLOTS), "f4")               # word or group, label, slot
        for (words, groups, *_), y in zip(docs, labels.astype(int)):
            for kind, slots in enumerate((words, groups)):
                self.counts[kind, y, np.unique(slots)] += 1
        self.tables = [self._weigh(*c) for c in self.counts]

    def _weigh(self, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        doubt = DOUBT * self.documents / self.documents.sum()
        return (np.log((toxic + doubt[1]) / self.documents[1])
                - np.log((clean + doubt[0]) / self.documents[0])).astype("f4")

    def inputs(self, words: np.ndarray, groups: np.ndarray, first: np.ndarray,
               own: int | None = None) -> np.ndarray:
        """Evidence on each word, and a row of zeros for places without a word.

        ``own`` is the label of a text that was counted and is now left out.
        """
        x = np.zeros((len(words) + 1, WIDTH), "f4")
        if len(words):
            if own is None:
                of_word, of_group = (table[slots] for table, slots in zip(self.tables, (words, groups)))
            else:
                others = np.array([own == 0, own == 1])[:, None]
                of_word, of_group = (self._weigh(*(counts[:, slots] - others))
                                     for counts, slots in zip(self.counts, (words, groups)))
            x[:-1, 0], x[:-1, 1] = 1, of_word
            x[:-1, 2] = np.add.reduceat(of_group, first) / np.diff(np.append(first, len(groups)))
            x[:-1, 3] = np.maximum.reduceat(of_group, first)
        return x


class Network:
    """Recurrent units in two directions, attention and output."""

    def __init__(self, evidence: Evidence | None = None, seed: int = 7):
        rng = np.random.default_rng(seed)

        def draw(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype("f4")

        self.evidence = evidence
        self.p = {"into": draw(0.3, 2, 3 * UNITS, WIDTH), "again": draw(0.2, 2, 3 * UNITS, UNITS),
                  "bias": np.zeros((2, 3 * UNITS, 1), "f4"), "look": draw(0.3, 2 * UNITS),
                  "out": draw(0.3, 2 * UNITS), "shift": np.zeros(1, "f4")}

    def run(self, x: np.ndarray, filled: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Scores before the logistic of windows ``x``; ``filled`` marks places that hold a word."""
        n, p = len(x), self.p
        both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 3, 1)         # place, direction, number, window
        drive = p["into"] @ both + p["bias"]
        h, states = np.zeros((2, UNITS, n), "f4"), np.empty((WINDOW + 1, 2, UNITS, n), "f4")
        states[0] = h
        for t in range(WINDOW):
            back = p["again"] @ h
            gates = _sigmoid(drive[t, :, :2 * UNITS] + back[:, :2 * UNITS])
            keep, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(drive[t, :, 2 * UNITS:] + reset * back[:, 2 * UNITS:])
            h = new + keep * (h - new)
            states[t + 1] = h
            if trace is not None:
                trace.append((keep, reset, new, back[:, 2 * UNITS:]))
        said = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)       # place, unit, window
        look = np.where(filled.T, p["look"] @ said, -1e9)
        weight = np.exp(look - look.max(axis=0))
        weight *= filled.any(axis=1) / weight.sum(axis=0)
        pooled = (weight[:, None] * said).sum(axis=0)
        if trace is not None:
            trace.append((both, states, said, weight, pooled))
        return p["out"] @ pooled + p["shift"]

    def gradients(self, x: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the loss over some windows."""
        p, trace = self.p, []
        score = _sigmoid(self.run(x, filled, trace))
        both, states, said, weight, pooled = trace.pop()
        dz = ((score - labels) / len(labels)).astype("f4")
        d_pooled = p["out"][:, None] * dz
        d_look = weight * ((said * d_pooled).sum(axis=1) - (pooled * d_pooled).sum(axis=0))
        d_said = weight[:, None] * d_pooled + d_look[:, None] * p["look"][:, None]
        d_states = np.stack([d_said[:, :UNITS], d_said[::-1, UNITS:]], axis=1)
        g = {"out": pooled @ dz, "shift": dz.sum(keepdims=True), "look": (said * d_look[:, None]).sum(axis=(0, 2)),
             "again": np.zeros_like(p["again"])}
        d_drive, dh = np.empty((WINDOW, 2, 3 * UNITS, len(x)), "f4"), np.zeros_like(states[0])
        for t in reversed(range(WINDOW)):
            keep, reset, new, back = trace[t]
            dh = dh + d_states[t]
            d_new = dh * (1 - keep) * (1 - new * new)
            d_keep = dh * (states[t] - new) * keep * (1 - keep)
            d_reset = d_new * back * reset * (1 - reset)
            d_drive[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_back = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            g["again"] += d_back @ states[t].transpose(0, 2, 1)
            dh = dh * keep + p["again"].transpose(0, 2, 1) @ d_back
        g["into"] = (d_drive @ both.transpose(0, 1, 3, 2)).sum(axis=0)
        g["bias"] = d_drive.sum(axis=(0, 3))[..., None]
        return g

    def windows(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All windows of all texts, some at a time: inputs, filled places and the texts they belong to."""
        held, size = [], 0
        for i, text in enumerate(texts):
            for piece in pieces(text):
                for x, filled in cut_windows(self.evidence.inputs(*piece)):
                    held.append((x, filled, np.full(len(x), i)))
                    size += len(x)
                    if size >= _AT_ONCE:
                        yield tuple(map(np.concatenate, zip(*held)))
                        held, size = [], 0
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of each text's most toxic window."""
        top = np.full(len(texts), -np.inf)
        for x, filled, owner in self.windows(texts):
            np.maximum.at(top, owner, self.run(x, filled))
        return _sigmoid(top)

    def fit(self, inputs: list[np.ndarray], labels: np.ndarray, steps: int = 400, batch: int = 32,
            rate: float = 0.02, seed: int = 7) -> Network:
        """Train by Adam, on batches that hold as many texts of one label as of the other."""
        sides = [np.flatnonzero(labels == y) for y in (0, 1)]
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            some = np.concatenate([rng.choice(side, batch // 2) for side in sides])
            x, filled = self._highest([inputs[i] for i in some])
            pace = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, slope in self.gradients(x, filled, labels[some]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope * slope
                self.p[k] -= (pace * mean[k] / (np.sqrt(square[k]) + 1e-7)).astype("f4")
        return self

    def _highest(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The window that scores highest in each text: inputs and filled places."""
        parts = [(i, *part) for i, x in enumerate(texts) for part in cut_windows(x)]
        owner = np.repeat([i for i, *_ in parts], [len(x) for _, x, _ in parts])
        x, filled = (np.concatenate(c) for c in list(zip(*parts))[1:])
        score = np.concatenate([self.run(x[i:i + _AT_ONCE], filled[i:i + _AT_ONCE])
                                for i in range(0, len(x), _AT_ONCE)])
        order = np.lexsort((-score, owner))
        best = order[np.unique(owner[order], return_index=True)[1]]
        return x[best], filled[best]


def learn(texts: list[str | None], labels: np.ndarray) -> Network:
    """Gather the evidence and train the network on whole texts."""
    docs = [read_words(np.frombuffer((t or "").lower().encode(), "u1"))[:3] for t in texts]
    evidence = Evidence(docs, labels)
    return Network(evidence).fit([evidence.inputs(*d, own=int(y)) for d, y in zip(docs, labels)], labels)


class Constant:
    """Stands in for the network where there is nothing to learn from."""

    def __init__(self, share: float):
        self.share = share

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.full(len(texts), self.share)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | Constant:
    """Learn from the whole texts of about ``per_class`` documents of each label (``doc_id, toxic``)."""
    chosen = bounded_sample(labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1)),
                            "doc_id", "toxic", per_class)
    rows = sorted((r["doc_id"], r["toxic"], r["text"] or "")
                  for r in docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect())
    y = np.array([toxic for _, toxic, _ in rows], "f4")
    if not 0 < y.sum() < len(y):
        return Constant(float(y.mean()) if len(y) else 0.0)
    return learn([text for *_, text in rows], y)


def score_documents(docs: DataFrame, model: Network | Constant, out: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of each whole text as ``out``, in place of any such column."""
    docs = docs.drop(out)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = sent.value.score(batch.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(scores.astype("f8"))], [*batch.schema.names, out])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, run, f"{schema}, `{out}` double")
