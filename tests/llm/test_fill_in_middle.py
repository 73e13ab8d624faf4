"""Fill-in-the-middle forms against plain Python: cuts, markers and the way back."""

import hashlib
import re

import numpy as np
from conftest import ROWS, SCHEMA
from pyspark.sql import functions as F

from labsluice.llm import fill_in_middle as fim


def _expected(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(d % (len(tokens) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    form, out = (("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if draws[3] % 100 < 20
                 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}"))
    return len(tokens), form, len(prefix), len(middle), out


def test_forms_and_texts(spark, docs):
    # Made-up texts with markers, parts of markers, and letters outside ASCII at the edges.
    more = [(100 + i, t) for i, t in enumerate(
        ["a <P> b", "<S><<M", "<P", "é", "aé1bc", "A", "<S>", "x" * 300, "\U0001f600a" * 40, "S>M>P> <" * 9] * 6)]
    rows = [r[:2] for r in ROWS] + more + more[:2] + [(None, "an id is missing here")]
    frame = docs.select("doc_id", "text", "size", "length").unionByName(
        spark.createDataFrame(rows[len(ROWS):], "doc_id long, text string"), allowMissingColumns=True)
    formed = fim.rearrange(frame)
    got = formed.withColumn("back", fim.restore(F.col("text"), F.col("form"))).collect()
    assert sorted(map(repr, ((r[0], tuple(r)[1:6]) for r in got))) == sorted(
        map(repr, ((i, _expected(i, t)) for i, t in rows)))
    assert sorted((r["back"] for r in got)) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fim.rearrange(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ranks_count_symbols():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype("u1")
    matrix = fim.WaveletMatrix(symbols)
    ends = np.arange(1001)
    for s in range(4):
        assert (matrix.rank(s, ends) == np.concatenate([[0], np.cumsum(symbols == s)])).all()


def test_texts_of_any_size_share_matrices(monkeypatch):
    monkeypatch.setattr(fim, "_CHARS_AT_ONCE", 50)
    monkeypatch.setattr(fim, "_SLICE", 7)
    texts = ["one two", "", "three, four" * 9, "x", "", "y" * 60, "five six"]
    draws = np.arange(14).reshape(7, 2) * 5
    tokens, cuts = fim.find_cuts(texts, draws)
    for text, n, found, drawn in zip(texts, tokens, cuts, draws):
        parts = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert n == len(parts)
        assert list(found) == [len("".join(parts[:k])) for k in sorted(drawn % (n + 1))]
