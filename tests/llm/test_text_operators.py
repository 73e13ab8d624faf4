"""Operators with an exact answer, against plain Python on small odd rows."""

import random
from collections import Counter

import brute
import pytest
from conftest import ROWS, SCHEMA
from pyspark.sql import functions as F

import corpus_pipeline
from labsluice.llm import line_dedup, merkle, mixing, personal_data, simhash

TEXT = {r[0]: r[1] for r in ROWS}


def test_fingerprints_and_components(docs, scratch):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs, scratch).collect()}
    prints = [(i, brute.simhash(t)) for i, t in TEXT.items()]
    names = brute.groups(prints)
    assert {i: (r["fp"] % (1 << 64), r["component_id"]) for i, r in got.items()} == {
        i: (fp, names[i]) for i, fp in prints}


@pytest.mark.parametrize("crowded", [0, 64])
def test_no_near_pair_is_missed(spark, scratch, crowded):
    from labsluice.operators.graph import connected_components

    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for v in list(values)[:40]:
        values.add(v ^ 1 << rnd.randrange(64) ^ 1 << rnd.randrange(64))
    want = brute.groups([(v, v) for v in values])
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.near_links(spark.createDataFrame(signed, "fp long"), scratch, crowded=crowded)
    found = connected_components(links, scratch).collect()
    comp = {r["node"] % (1 << 64): r["component"] for r in found}
    for a in values:
        for b in values:
            if a < b:
                together = a in comp and b in comp and comp[a] == comp[b]
                assert together == (want[a] == want[b])


def test_one_row_of_each_group_stays(spark):
    same, other, third = ("one two three four five " * 9, "six seven eight nine ten " * 9, "a b c d e f g " * 9)
    rows = [(1, same), (2, same), (2, other), (3, third), (3, third), (None, third),
            (None, "only here, without an id"), (None, "only here, without an id")]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([(1, same), (2, other), (3, third), rows[-1]])


def test_repeated_lines(docs, scratch):
    bitmaps = scratch.materialize(line_dedup.keep_bitmaps(docs, scratch), "bitmaps")
    kept = line_dedup.keep_lines(docs, bitmaps, counts=True)
    assert {r["doc_id"]: (r["_n_lines"], r["_n_dropped"], r["text"] or "") for r in kept.collect()} \
        == brute.dedup_lines(list(TEXT.items()))
    assert kept.columns[:len(docs.columns)] == docs.columns


def test_a_line_that_fills_many_ranges(spark, scratch):
    rows = [(i, "the very same line everywhere\n" * (1 + i % 3) + f"own line of {i}") for i in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        frame = spark.createDataFrame(rows, "doc_id long, text string")
        got = line_dedup.keep_bitmaps(frame, scratch).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r["doc"]: r["n_dropped"] for r in got} == {i: 0 if i == 0 else 1 + i % 3 for i, _ in rows}


def test_base_spans_match_the_plain_patterns(docs, scratch):
    names = personal_data.KINDS
    for r in personal_data.find_spans(docs, scratch).collect():
        base = [(names[s["kind"]], s["start"], s["end"]) for s in r["base"]]
        text = TEXT[r["doc_id"]]
        if r["doc_id"] != 12:                   # the plain e-mail pattern is quadratic there
            assert base == brute.base_spans(text)
        assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]}


def test_texts_with_very_many_spans(spark, scratch):
    # Made-up addresses and numbers.
    parts = [f"u{i}@h{i % 7}.org {'x' * (i % 50)} 555-010-{i % 10000:04d}" for i in range(16000)]
    text = " ".join(parts)
    rows = personal_data.find_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), scratch).collect()
    base = [("email", s["start"], s["end"]) for s in rows[0]["base"]]
    assert base == brute.base_spans(text) and len(base) == 16000
    assert len(rows[0]["spans"]) in (16000, 32000)


def test_sums_and_overlaps(spark):
    rnd = random.Random(4)
    numbers = [rnd.randrange(9) for _ in range(9000)]
    frame = spark.createDataFrame([(numbers,), ([],), ([5],)], "n array<int>")
    got = [r[0] for r in frame.select(personal_data.sums_before(F.col("n"))).collect()]
    assert got == [[sum(numbers[:i]) for i in range(len(numbers))], [], [0]]

    def spans(n, kinds):
        starts = sorted(rnd.sample(range(0, 4000, 10), n))
        return [(s, rnd.choice(kinds), s + rnd.randrange(1, 10)) for s in starts]

    base = spans(90, range(4))
    extra = [(s + rnd.randrange(-15, 15), 0, s + rnd.randrange(16, 40)) for s, *_ in spans(60, [0])]
    array = "array<struct<start:int,kind:int,end:int>>"
    left = spark.createDataFrame([(extra, base)], f"e {array}, b {array}").select(
        personal_data._apart(F.col("e"), F.col("b"))).first()[0]
    assert [tuple(s) for s in left] == [e for e in extra if not any(b[0] < e[2] and e[0] < b[2] for b in base)]


def test_loose_spans_are_proposed_however_they_are_written(spark):
    # Made-up addresses and numbers.
    texts = ["JOHN [AT] EXAMPLE [DOT] COM", "john (at) example (dot) com", "555.010.9999", "(555) 010 9999"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = frame.select("text", personal_data._search(F.col("text"))[1].alias("extra")).collect()
    assert {r["text"]: [s["text"] for s in r["extra"]] for r in found} == {t: [t] for t in texts}


def test_mix_meets_targets_and_repeats(docs, scratch):
    planned, rates = mixing.plan_mix(docs, scratch)
    rows = {r["doc_id"]: r for r in planned.collect()}
    assert {i: r["size"] for i, r in rows.items()} == {i: len(brute.words(t)) for i, t in TEXT.items()}
    assert all(r["copies"] <= 2 and r["target"] <= 2 * r["source_size"] for r in rows.values())
    targets = {r["source"]: r["target"] for r in rates.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows.values()))
    emitted = mixing.emit_copies(docs, rates)
    counts = {r["doc_id"]: r["count"] for r in emitted.groupBy("doc_id").count().collect()}
    assert counts == {i: r["copies"] for i, r in rows.items() if r["copies"]}
    assert emitted.columns == docs.columns


def test_trees_tell_equality_and_edits(spark):
    a = "First one. Second one.\nThird line here.\n" * 20
    rows = [(1, a), (2, a), (3, a[:400] + "Changed! " + a[400:]), (4, None), (5, "")]
    frame = merkle.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"))
    marks = {r["doc_id"]: r["fingerprint"] for r in frame.collect()}
    assert marks[1] == marks[2] != marks[3] and marks[4] == marks[5]
    both = frame.where("doc_id = 1").select(F.col("tree").alias("x")).join(
        frame.where("doc_id = 3").select(F.col("tree").alias("y")))
    near, first = both.select(merkle.likeness(F.col("x"), F.col("y")),
                              merkle.first_edit(F.col("x"), F.col("y"))).first()
    assert 0.5 < near < 1 and first == sum(a[:400].count(c) for c in ".")


def test_next_document_wraps_around(docs):
    got = {r["doc_id"]: r["next_text"] for r in merkle.with_next_text(docs).collect()}
    ids = sorted(TEXT)
    assert got == {i: TEXT[j] or "" for i, j in zip(ids, ids[1:] + ids[:1])}


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none, scratch).count() == 0
    assert line_dedup.keep_bitmaps(none, scratch).count() == 0
    assert personal_data.find_spans(none, scratch).count() == 0
    assert mixing.plan_mix(none, scratch)[0].count() == 0
    assert merkle.with_next_text(none).count() == 0
