"""Toxicity scores by held-out labels, gradients by differences, and whole texts read in pieces."""

import os

import numpy as np
import pytest
from conftest import ROWS, SCHEMA

from labsluice.llm import jobs, toxicity


def test_scores_on_held_out_labels(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "toxic")
    held = jobs.toxic_documents(spark, sf).where("held_out").join(labels, "doc_id").collect()
    found = {y: np.mean([r["predicted"] for r in held if r["toxic"] == y]) for y in (0, 1)}
    assert found[1] > 0.85 and found[0] < 0.03


def test_gradients_match_differences():
    network, rng = toxicity.Network(), np.random.default_rng(0)
    network.p = {k: v.astype("f8") for k, v in network.p.items()}
    x, y = rng.normal(size=(3, toxicity.WINDOW, toxicity.WIDTH)), np.array([1.0, 0.0, 1.0])
    filled = np.arange(toxicity.WINDOW) < np.array([64, 10, 0])[:, None]

    def loss():
        s = 1 / (1 + np.exp(-network.run(x, filled).astype("f8")))
        return -np.mean(y * np.log(s) + (1 - y) * np.log(1 - s))

    for k, slope in network.gradients(x, filled, y).items():
        at = tuple(rng.integers(0, n) for n in slope.shape)
        old, sides = network.p[k][at], []
        for step in (0.01, -0.01):
            network.p[k][at] = old + step
            sides.append(loss())
        network.p[k][at] = old
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 0.02, rel=0.02, abs=1e-5)


@pytest.fixture(scope="module")
def network():
    # Made-up texts: one nonsense word marks the toxic ones.
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 300, 90)) for _ in range(120)]
    return toxicity.learn([t + " grumbelfitz" * (i % 2) for i, t in enumerate(texts)],
                          np.arange(120, dtype="f4") % 2)


def test_a_few_words_anywhere_in_a_very_long_text_are_found(network, monkeypatch):
    long = " ".join(f"w{i % 300}" for i in range(600000))              # over 2 MiB, read in pieces
    places = (0, len(long) // 2, toxicity._PIECE - 4, len(long))
    marked = [f"{long[:i]} grumbelfitz {long[i:]}" for i in places]
    scores = network.score([long, *marked, "x" * 3000000 + " grumbelfitz", "short grumbelfitz", "short", "", None])
    assert list(scores > 0.5) == [False, *[True] * 6, False, False, False]
    whole = network.score([marked[1][:400000]])
    monkeypatch.setattr(toxicity, "_PIECE", 5000)
    assert network.score([marked[1][:400000]]) == pytest.approx(whole, abs=0.2)


def test_odd_rows(spark, docs, network):
    scored = toxicity.score_documents(docs, network).collect()
    assert len(scored) == len(ROWS) and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if r["doc_id"] in (3, 4, 13)}) == 1
    labels = spark.createDataFrame([(1, 1), (2, 1), (99, 0), (None, 1), (4, None)], "doc_id long, toxic int")
    assert toxicity.train(docs, labels).share == 1
    none = spark.createDataFrame([], SCHEMA)
    assert toxicity.train(none, labels).share == 0
    assert toxicity.score_documents(none, network).count() == 0
