"""Operators and functions checked against brute force on rows built here."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labsluice.functions.stamps import archive_name, log_stamp
from labsluice.functions.text import (
    na_tokens_to_null,
    normalize_name,
    normalize_name_expr,
    plain_digits,
    strip_chars,
    strip_trailing_cr,
)
from labsluice.operators.lineage import ScratchArea
from labsluice.operators.positions import dense_index, global_index


def _brute_rank(rows):
    out = {}
    by_key = {}
    for k, o in rows:
        by_key.setdefault(k, []).append(o)
    for k, os_ in by_key.items():
        for i, o in enumerate(sorted(os_)):
            out[(k, o)] = i
    return out


@pytest.mark.parametrize("width", [1, 3, 1 << 18])
def test_dense_index_matches_brute_force_with_a_hot_key(spark, width):
    rnd = random.Random(7)
    rows = set()
    for _ in range(3000):
        rows.add((0, rnd.randrange(10**9)))          # one key holds most rows, sparse values
    for k in range(1, 30):
        for o in rnd.sample(range(100), rnd.randrange(1, 10)):
            rows.add((k, o))
    rows = list(rows)
    df = spark.createDataFrame(rows, "k long, o long")
    got = {(r["k"], r["o"]): r["i"] for r in dense_index(df, ["k"], "o", "i", width=width,
                                                           total="n").collect()}
    assert got == _brute_rank(rows)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=40,
                unique=True), st.integers(1, 5))
def test_dense_index_independent_of_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, o long").repartition(parts)
    got = {(r["k"], r["o"]): r["i"] for r in dense_index(df, ["k"], "o", "i", width=4).collect()}
    assert got == _brute_rank(rows)


def test_global_index_is_a_total_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(5), f"p{rnd.randrange(10**6):07d}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "a int, b string, c long").repartition(7)
    scratch = ScratchArea(spark, "test-global-index")
    try:
        got = [(r["a"], r["b"], r["c"]) for r in
               global_index(df, ["a", "b", "c"], "i", scratch).orderBy("i").collect()]
        idx = [r["i"] for r in global_index(df, ["a", "b", "c"], "i", scratch).collect()]
    finally:
        scratch.close()
    assert got == sorted(rows)
    assert sorted(idx) == list(range(len(rows)))


def test_text_functions(spark):
    # Odd cells on purpose: null-like tokens, padding, CR endings, exponent stamps.
    vals = ["NA", " NA", "n/a", "None", "", "x\r", "x\r\r", "2.0200629101500E+13", "2.5", "3.5",
            "abc", "007", "^^^BRSARSt^A1", "^^^BRSARStID^B2"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = df.select("v", na_tokens_to_null("v").alias("na"), strip_trailing_cr("v").alias("cr"),
                    plain_digits("v").alias("pd"), strip_chars("v", "^BRSAt").alias("st")).collect()
    got = {r["v"]: r for r in out}
    assert got["NA"]["na"] is None and got[""]["na"] is None and got["n/a"]["na"] is None
    assert got[" NA"]["na"] == " NA" and got["None"]["na"] == "None"
    assert got["x\r"]["cr"] == "x" and got["x\r\r"]["cr"] == "x\r"
    assert got["2.0200629101500E+13"]["pd"] == "20200629101500"
    assert got["2.5"]["pd"] == "2" and got["3.5"]["pd"] == "4"
    assert got["abc"]["pd"] == "abc" and got["007"]["pd"] == "007"
    assert got["^^^BRSARSt^A1"]["st"] == "1" and got["^^^BRSARStID^B2"]["st"] == "ID^B2"


def test_name_rule_matches_python(spark):
    names = ["Patient ID", "S/CO", "Instrument ID:", "  OD  ", "Cutoff Result", "a--b__c"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["x"] for r in df.select("n", normalize_name_expr("n").alias("x")).collect()}
    assert got == {n: normalize_name(n) for n in names}
    assert got["S/CO"] == "s_co" and got["Instrument ID:"] == "instrument_id"


def test_archive_names(spark):
    run = dt.datetime(2020, 6, 29, 10, 15, 0, 123456)
    df = spark.createDataFrame([("run1.txt",), ("arctic.txt",), ("a.b.pdf",), ("noext",)], "n string")
    got = {r["n"]: (r["a"], r["l"]) for r in
           df.select("n", archive_name("n", run).alias("a"), log_stamp(run).alias("l")).collect()}
    assert got["run1.txt"][0] == "arc_run1_20200629_101500123456.txt"
    assert got["arctic.txt"][0] == "arctic.txt"
    assert got["a.b.pdf"][0] == "arc_a.b_20200629_101500123456.pdf"
    assert got["run1.txt"][1] == "20200629_10:15:00"


def test_connected_components_match_union_find(spark):
    from labsluice.operators.graph import connected_components

    rnd = random.Random(11)
    edges = [(f"n{rnd.randrange(60):02d}", f"n{rnd.randrange(60):02d}") for _ in range(45)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]        # a long chain
    edges += [(f"d{i:03d}", f"d{(i + 1) % 200:03d}") for i in range(1, 200)]  # least at the far end
    edges += [("hub", f"h{i:03d}") for i in range(200)]                  # one dominating node
    edges += [("solo", None)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        find(a)
        if b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    scratch = ScratchArea(spark, "test-components")
    try:
        got = {r["node"]: r["component"] for r in connected_components(
            spark.createDataFrame(edges, "src string, dst string"), scratch).collect()}
    finally:
        scratch.close()
    assert got == want


@pytest.mark.parametrize("width", [1, 2, 3, 1 << 18])
def test_flagged_index_skips_first_rows(spark, width):
    rnd = random.Random(5)
    rows = []
    for k in range(12):
        values = rnd.sample(range(200), rnd.randrange(0, 25))
        rows += [(k, o, rnd.random() < 0.6) for o in values]
    rows += [(99, o, o % 3 != 0) for o in range(0, 10**6, 997)]   # one dominating key
    df = spark.createDataFrame(rows, "k long, o long, f boolean")
    got = {(r["k"], r["o"]): (r["i"], r["fi"], r["nf"]) for r in dense_index(
        df, ["k"], "o", "i", width=width, flag="f", flag_out="fi", flag_total="nf",
        skip=2).collect()}
    want = {}
    by_key = {}
    for k, o, f in rows:
        by_key.setdefault(k, []).append((o, f))
    for k, items in by_key.items():
        items.sort()
        kept = [o for i, (o, f) in enumerate(items) if f and i >= 2]
        for i, (o, f) in enumerate(items):
            fi = kept.index(o) if (f and i >= 2) else None
            want[(k, o)] = (i, fi, len(kept))
    assert got == want


def test_run_clock_ignores_the_session_time_zone(spark):
    from labsluice.functions.stamps import run_clock, run_date

    run = dt.datetime(2020, 6, 29, 23, 45, 0, 123456)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        r = spark.range(1).select(run_clock(run).alias("t"), run_date(run).alias("d"),
                                  archive_name(F.lit("a.txt"), run).alias("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["t"] == run and r["d"] == dt.date(2020, 6, 29)
    assert r["a"] == "arc_a_20200629_234500123456.txt"
