"""Trained models by held-out accuracy; packing, archives and neighbours by exact checks."""

import base64
import glob
import hashlib
import os
import zlib

import numpy as np
import pytest
from conftest import ROWS, SCHEMA
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labsluice.llm import jobs, language, neighbours, packing, quality, tokens, warc


def test_quality_on_held_out_labels(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{sf}/labels.parquet").select("doc_id", "quality")
    held = jobs.text_quality(spark, sf).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == r["quality"] for r in held]) > 0.95


def test_languages_on_held_out_documents(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "lang").where("lang IS NOT NULL")
    held = jobs.document_languages(spark, sf).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in held]) > 0.97


def test_models_on_odd_rows(spark, docs, scratch):
    labels = spark.createDataFrame([(1, 1), (2, 1), (99, 0)], "doc_id long, quality int")
    scored = quality.score_documents(docs, quality.train(docs, labels))
    assert {r["score"] for r in scored.collect()} == {1.0} and scored.count() == len(ROWS)
    found = language.identify(docs, language.learn_profiles(docs, scratch)).collect()
    unknown = {r["doc_id"] for r in found if r["lang_pred"] == language.UNKNOWN}
    assert unknown == {3, 4, 13}
    none = spark.createDataFrame([], SCHEMA)
    assert language.identify(none, language.learn_profiles(none, scratch)).count() == 0
    assert quality.score_documents(none, quality.train(none, labels)).count() == 0


def test_packing_is_gapless_and_tokens_are_right(spark, docs, scratch):
    vocabulary = jobs.default_vocabulary()
    rows = packing.pack_documents(docs, vocabulary, scratch, capacity=512).collect()
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {r[0]: np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0], "<u4")
           for r in ROWS}
    pieces, sequences = {}, {}
    for r in rows:
        part = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, parts in pieces.items():
        parts.sort()
        assert [p for p, _, _ in parts] == list(range(len(parts)))
        assert sum(n for *_, n in parts) == len(ids[i]) and all(n == 512 for *_, n in parts[1:])
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert packing.pack_documents(docs.limit(0), vocabulary, scratch).count() == 0


def test_added_tokens_in_a_text_are_single_tokens():
    vocabulary = jobs.default_vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        encoding = tokens.load_encoding(f.read())
    for text in ("one  <|endoftext|>\n two", "<|endoftext|><|endoftext|>", "<|endoftext| >", "a <b>"):
        assert list(tokens.encode(encoding, text)) == tokenizer.encode(text, add_special_tokens=False).ids


def _histogram(**counts: int) -> np.ndarray:
    made = np.zeros(2049, "i8")
    for length, n in counts.items():
        made[int(length[1:])] = n
    return made


_DRAWN = np.random.default_rng(2)


@pytest.mark.parametrize("counts, fewest", [
    # Mixed lengths: no plan beats the number of tokens.
    (np.bincount(_DRAWN.integers(1, 2048, 20000), minlength=2049), None),
    (np.bincount(np.minimum(_DRAWN.lognormal(5.5, 1.2, 20000).astype(int) + 1, 2048), minlength=2049), None),
    (np.bincount(_DRAWN.integers(600, 1400, 20000), minlength=2049) * 1000, None),
    # Prices that no sequence exceeds bound these: 1 for 1100, 1/2 for 700, and so on.
    (_histogram(_1100=4000, _900=3000, _700=5000), 6000),
    (_histogram(_1025=700, _1024=301), 851),
    (_histogram(_683=1001), 501),
    (_histogram(_2048=3, _1=1), 4),
])
def test_plans_come_close_to_the_linear_bound(counts, fewest):
    plan, packed = packing.solve(counts), np.zeros(2049, "i8")
    for lengths, times in plan.parts:
        assert sum(lengths) <= 2048
        np.add.at(packed, list(lengths), times)
    assert (packed == counts).all()
    bound = fewest or (counts @ np.arange(2049)) / 2048
    assert bound <= plan.sequences <= 1.01 * bound + 1


def test_archives_read_back(spark, scratch, tmp_dir):
    pages = [(5, "http://a/ b\r\nX: y", "same"), (2, "http://b", "same"), (7, None, None), (8, "u", ""),
             (9, "http://c", "<p>ä</p>\r\n\r\n" * 40000), (2, "http://b", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_bundles(frame, tmp_dir + "/warc", scratch)
    got = {(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
           for r in warc.read_bundles(spark, tmp_dir + "/warc").collect()}
    want = set()
    for i, _, html in pages:
        data = (html or "").encode()
        first = min(j for j, _, h in pages if (h or "") == (html or ""))
        want.add((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                  "response" if first == i else "revisit", None if first == i else first))
    assert got == want
    for path in glob.glob(tmp_dir + "/warc/part-*"):
        with open(path, "rb") as f:
            reader = warc.BundleReader(f.read())
        if any(r == warc.record_id(9) for r, *_ in reader.index):
            assert reader.find(9)[1].decode() == pages[4][2]


def test_neighbours_against_brute_force(spark, scratch):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(600, 16)).astype("f4")
    v[100:160] = v[100]                                        # copies: ties go to the smaller id
    rows = [(i, [float(x) for x in a]) for i, a in enumerate(v)]
    odd = [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16), (780, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, scratch, top=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    assert set(got) == set(range(0, 600, 20))
    hits = 0
    for q, found in got.items():
        score = v.astype("f8") @ v[q].astype("f8")
        order = [i for i in np.lexsort((np.arange(600), -score.round(9))) if i != q][:5]
        hits += len(set(order) & set(found.values()))
    assert hits >= 0.9 * 5 * len(got)
    assert got[100] == dict(zip(range(1, 6), range(101, 106)))
    few = neighbours.nearest(frame.where("vec_id < 4"), F.col("vec_id") == 0, scratch, top=5).collect()
    assert {r["vec_id"] for r in few} == {1, 2, 3}
    assert neighbours.nearest(frame.limit(0), F.col("vec_id") == 0, scratch).count() == 0


def test_neighbours_are_found_among_many_small_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 1)          # projections as for 4096 times the rows
    v = np.random.default_rng(5).normal(size=(3000, 16))
    frame = spark.createDataFrame([(i, a.tolist()) for i, a in enumerate(v)],
                                  "vec_id long, embedding array<double>")
    rows = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, scratch, top=20).collect()
    got = {(r["query_id"], r["vec_id"]) for r in rows}
    score = v[::20] @ v.T
    score[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    want = {(20 * q, int(i)) for q, s in enumerate(score) for i in np.argsort(-s)[:20]}
    recall = len(got & want) / len(want)
    assert recall >= 0.95, recall
