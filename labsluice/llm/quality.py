"""Score text quality with a small convolutional network over bytes, in numpy.

A document's UTF-8 bytes are cut into chunks that overlap by what a filter
spans, from the first byte to the last. Each byte has a learned vector;
learned filters slide over every chunk, and each filter's largest response is
kept. The mean and the maximum of these over all chunks are combined into one
probability. The mean also shows what is missing: monotonous text sets off few
filters anywhere.

The network is trained on the driver on a bounded, hash-chosen sample of
labelled documents. Each step sees other chunks of them, drawn from all of a
text. The network then scores all documents in parallel, in memory that
doesn't depend on their length.

Defined results for odd input: a null text is scored like an empty one, which
is a single chunk of zeros; repeated rows score alike; other columns are
passed through and never used. Without labels of both classes every score is
the share of label 1 among them, or one half if there are none. An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.llm.common import bounded_sample, map_batches

SAMPLE_PER_CLASS = 2500      # labelled documents to learn from, for each label
STEP_CHUNKS = 16             # chunks of one document seen in a training step, drawn anew each time
CHUNK = 512                  # bytes
GROUP, REACH = 4, 3          # a filter moves by 4 bytes and spans 3 groups of 4
WIDTH, FILTERS = 6, 24       # numbers per byte; filters
_LAP = GROUP * (REACH - 1)
_STEPS = CHUNK // GROUP
_AT_ONCE = 1024              # chunks held in memory at a time


def chunks(text: str | None) -> np.ndarray:
    """All chunks of a text, one per row, each with the start of the next one at its end."""
    data = np.frombuffer((text or "").encode(), "u1")
    n = max(1, -(-len(data) // CHUNK))
    padded = np.zeros(n * CHUNK + _LAP, "u1")
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + _LAP)[::CHUNK]


class Network:
    """Byte vectors, filters and output weights; trained by Adam."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.p = {
            "bytes": rng.normal(0, 0.5, (256, WIDTH)).astype("f4"),
            "filters": rng.normal(0, 0.12, (REACH, GROUP * WIDTH, FILTERS)).astype("f4"),
            "bias": np.zeros(FILTERS, "f4"),
            "out": rng.normal(0, 0.1, 2 * FILTERS).astype("f4"),
            "shift": np.zeros(1, "f4"),
        }

    def pooled(self, rows: np.ndarray, where: bool = False):
        """Largest response of each filter in each chunk; with ``where`` also its place."""
        p = self.p
        x = p["bytes"][rows].reshape(len(rows), _STEPS + REACH - 1, GROUP * WIDTH)
        y = x[:, :_STEPS] @ p["filters"][0]
        for j in range(1, REACH):
            y += x[:, j:_STEPS + j] @ p["filters"][j]
        if where:
            at = y.argmax(axis=1)
            return np.take_along_axis(y, at[:, None], 1)[:, 0], at, x
        return y.max(axis=1)

    def combine(self, active: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document features and scores from the chunks' responses."""
        size = np.diff(np.append(starts, len(active)))[:, None]
        features = np.hstack([np.add.reduceat(active, starts) / size,
                              np.maximum.reduceat(active, starts)])
        z = features @ self.p["out"] + self.p["shift"]
        return features, 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Scores of whole texts; long ones pass through in pieces."""
        sums, tops, sizes = [], [], []
        for text in texts:
            rows = chunks(text)
            total, top = np.zeros(FILTERS), np.full(FILTERS, -np.inf)
            for i in range(0, len(rows), _AT_ONCE):
                a = np.maximum(self.pooled(rows[i:i + _AT_ONCE]) + self.p["bias"], 0)
                total, top = total + a.sum(axis=0), np.maximum(top, a.max(axis=0))
            sums.append(total)
            tops.append(top)
            sizes.append(len(rows))
        features = np.hstack([np.array(sums) / np.array(sizes)[:, None], np.array(tops)])
        z = features @ self.p["out"] + self.p["shift"]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray,
                  weights: np.ndarray) -> dict:
        p = self.p
        top, at, x = self.pooled(rows, where=True)
        active = np.maximum(top + p["bias"], 0)
        features, score = self.combine(active, starts)
        dz = ((score - labels) * weights / len(labels)).astype("f4")
        size = np.diff(np.append(starts, len(rows)))
        doc = np.repeat(np.arange(len(starts)), size)
        d = dz[doc, None] * (p["out"][:FILTERS] / size[doc, None]
                             + p["out"][FILTERS:] * (active == features[doc, FILTERS:]))
        d = np.where(active > 0, d, 0).astype("f4")
        g = {"out": features.T @ dz, "shift": dz.sum(keepdims=True), "bias": d.sum(axis=0),
             "filters": np.empty_like(p["filters"]), "bytes": np.zeros_like(p["bytes"])}
        chunk = np.arange(len(rows))[:, None]
        for j in range(REACH):
            g["filters"][j] = np.einsum("cf,cfk->kf", d, x[chunk, at + j])
            back = (d[:, :, None] * p["filters"][j].T[None]).reshape(-1, WIDTH)
            byte = rows[chunk[:, :, None], (at + j)[:, :, None] * GROUP + np.arange(GROUP)].ravel()
            for k in range(WIDTH):
                g["bytes"][:, k] += np.bincount(byte, back[:, k], 256)
        return g

    def fit(self, docs: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 48,
            rate: float = 0.01, seed: int = 7) -> Network:
        """Train in about ``steps`` steps; both labels weigh the same, however rare one is."""
        share = labels.mean()
        weights = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        epochs = -(-steps * batch // len(docs))
        rng = np.random.default_rng(seed)
        m = {k: np.zeros_like(v) for k, v in self.p.items()}
        v = {k: np.zeros_like(x) for k, x in self.p.items()}
        t = 0
        for epoch in range(epochs):
            order = rng.permutation(len(docs))
            for i in range(0, len(order), batch):
                some = order[i:i + batch]
                seen = [docs[j] if len(docs[j]) <= STEP_CHUNKS
                        else docs[j][rng.choice(len(docs[j]), STEP_CHUNKS, replace=False)] for j in some]
                starts = np.cumsum([0] + [len(x) for x in seen[:-1]])
                g = self.gradients(np.concatenate(seen), starts, labels[some], weights[some])
                t += 1
                pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999 ** t) / (1 - 0.9 ** t)
                for k, x in g.items():
                    m[k] = 0.9 * m[k] + 0.1 * x
                    v[k] = 0.999 * v[k] + 0.001 * x * x
                    self.p[k] -= (pace * m[k] / (np.sqrt(v[k]) + 1e-7)).astype("f4")
        return self


class Constant:
    """Stands in for the network where there is nothing to learn from."""

    def __init__(self, share: float):
        self.share = share

    def score(self, texts: list[str | None]) -> np.ndarray:
        return np.full(len(texts), self.share)


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Network | Constant:
    """Fit a network to ``labels`` (``doc_id, quality``) of documents in ``docs``.

    Reads the whole texts of about ``per_class`` documents of each label; their
    ids, and nothing larger, are sent to all tasks.
    """
    chosen = bounded_sample(labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1)),
                            "doc_id", "quality", per_class)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    found = sorted((r["doc_id"], r["quality"], r["text"] or "") for r in rows)
    y = np.array([quality for _, quality, _ in found], "f4")
    if not 0 < y.sum() < len(y):
        return Constant(float(y.mean()) if len(y) else 0.5)
    return Network().fit([chunks(text) for *_, text in found], y)


def score_documents(docs: DataFrame, model: Network | Constant, out: str = "score") -> DataFrame:
    """``docs`` with the quality score of each whole text as ``out``, in place of any such column."""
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
