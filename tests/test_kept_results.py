"""Salvaged blocks, refreshed dates and rolling summaries on small made-up files."""

import datetime as dt
import glob
import os

import pytest
from areas import HEADER, AreaBuilder, preamble

import oracle
from labsluice import jobs
from labsluice.operators.lineage import ScratchArea
from labsluice.plans import refresh, salvage
from labsluice.plans.plate_sql import PLATE_CTES
from labsluice.plans.records import RecordBlocks
from labsluice.sources.tables import Area

RUN = dt.datetime(2022, 1, 1, 6, 0, 0)
EV, PR = "/drop/s01/Evolis/", "/drop/s01/PR4100/"
CODES = (("ID^A1", "S"), ("Layout", "L"), ("OD", "0.5"), ("CO", "1.1"), ("Result", "POS"))


def _block(i):
    return [f"O|1|S{i}||||20200629101500", *[f"R|{k}|^^^BRSARSt{c}|{v}{i if k == 1 else ''}"
                                             for k, (c, v) in enumerate(CODES, 1)]]


def test_whole_blocks_are_recovered_from_damaged_files(spark, tmp_dir):
    missing, doubled, swapped, untagged, changed = (_block(i) for i in range(5, 10))
    del missing[3]
    doubled.insert(4, doubled[4])
    swapped[2], swapped[5] = swapped[5], swapped[2]
    untagged[0] = untagged[0].replace("O|", "|", 1)
    changed.insert(2, changed[2] + "x")
    stray = "R|1|^^^BRSARStOD|1"
    files = {"sound": [*_block(1), *_block(2)], "bad": [stray, *_block(3), *missing, *doubled, *swapped, *untagged,
                                                        "C|1|note", *changed, *_block(4)]}
    b = AreaBuilder()
    for name, lines in files.items():
        b.text_file(PR, f"{name}.txt", ["H|", "P|1", *lines, "L|1|N"])
    records = RecordBlocks(Area(spark, b.write(tmp_dir + "/area")), RUN)
    scratch = ScratchArea(spark, "test-salvage")
    rows = sorted(salvage.salvaged_blocks(records, scratch).collect(), key=lambda r: r["_pos"])
    assert {r["_file"] for r in rows} == {PR + "bad.txt"}
    assert [r["sample_id"] for r in rows] == [None, "S3", None, "S6", "S7", "S8", None, "S4"]
    assert [r["reason"] for r in rows if not r["recovered"]] == [
        f"{salvage.REASON_NO_ORDER}; {salvage.REASON_MISSING}2, 3, 4, 5", salvage.REASON_MISSING + "3",
        salvage.REASON_DIFFER]
    assert {(r["well"], r["cutoff_result"], r["date"]) for r in rows if r["recovered"]} == {
        ("A1", "POS", "20200629101500")}
    scratch.close()


def _report(b, name, day, *samples, **kw):
    return b.text_file(EV, name, preamble(date=day) + [HEADER, *[f"{s}|IgG|A1||0.1|0.2|NEG" for s in samples], "End"],
                       **kw)


def _stored_files(root):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(root + "/results/date=*/part-*")}


def test_only_changed_dates_are_rewritten(spark, tmp_dir, monkeypatch):
    b = AreaBuilder()
    for name, day in (("a", "06/01/2020"), ("b", "06/02/2020"), ("c", "06/03/2020"), ("d", None), ("e", "06/05/2020")):
        _report(b, name + ".txt", day or "", "S1", "S2")
    b.tables["ingest_ledger"] = [(1, f[2], f[4], "arc", f[4]) for f in b.tables["report_files"]] * 2
    later = dt.datetime(2021, 1, 1)
    _report(b, "a.txt", "06/01/2020", "S1", "S2", modified=later)          # the same again
    _report(b, "b.txt", "06/04/2020", "S1", "S2", "S3", modified=later)    # moves to another date
    _report(b, "new.txt", "06/03/2020", "S9", modified=later)
    _report(b, "e.txt", "06/05/2020", "S1", "S8", modified=later)          # as many rows, one of them new
    area = Area(spark, b.write(tmp_dir + "/area"))
    store = refresh.DatedResults(spark, tmp_dir + "/store")
    refresh.load_consumed(area, store, dt.datetime(2021, 1, 1))
    before = _stored_files(store.root)
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped for the test"):
        def stop(*_):
            raise RuntimeError("stopped for the test")
        m.setattr(refresh, "overwrite_partition", stop)                    # some dates are replaced by now
        store.refresh(area, area.ingest_ledger, 5, RUN)
    report = {r["run_date"] and r["run_date"].day: tuple(r)[1:] for r in
              store.refresh(area, area.ingest_ledger, 5, RUN).collect()}
    assert report == {1: (2, 2, False), 2: (2, 0, True), 3: (2, 3, True), None: (2, 2, False), 4: (0, 3, True),
                      5: (2, 2, True)}
    after = _stored_files(store.root)
    same = {p for p in before if "06-01" in p or "HIVE" in p}
    assert len(same) == 2 and {p: after.get(p) for p in same} == {p: before[p] for p in same}
    want = jobs.PlateReport(area, RUN).load().drop("dateinsert").collect()
    assert sorted(map(str, store.read().drop("dateinsert").collect())) == sorted(map(str, want))
    again = store.refresh(area, area.ingest_ledger, 6, RUN)
    assert not again.where("rewritten").count() and _stored_files(store.root) == after


def test_rolling_load_is_close_to_the_exact_one(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = oracle.duck(root).execute(f"""WITH {PLATE_CTES},
      r AS (SELECT *, trim(patient_id) AS s, TRY_CAST(od AS DOUBLE) AS x FROM plate_load
            WHERE date IS NOT NULL AND coalesce(trim(patient_id) NOT IN ('QC-NEG', 'QC-POS'), true)),
      days AS (SELECT instrument_id AS i, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
               FROM r GROUP BY 1)
      SELECT i, day, count(r._file), count(DISTINCT s), list(x) FILTER (WHERE x IS NOT NULL)
      FROM days LEFT JOIN r ON r.instrument_id IS NOT DISTINCT FROM i AND date BETWEEN day - 29 AND day
      GROUP BY ALL""").fetchall()
    got = {(r["instrument"], r["day"]): r for r in jobs.rolling_instrument_load(spark, root).collect()}
    assert set(got) == {(i, day) for i, day, *_ in exact}
    for i, day, n, samples, values in exact:
        r = got[i, day]
        assert r["n_results"] == n and abs(r["approx_samples"] - samples) <= 0.05 * samples
        assert (r["median_od"] is None) == (not values)
        if values:
            assert sum(v < r["median_od"] for v in values) <= 0.52 * len(values)
            assert sum(v <= r["median_od"] for v in values) >= 0.48 * len(values)
