"""Approximate and learned jobs against exact answers on the sf0.01 tables."""

import os

import oracle
from labsluice import jobs
from labsluice.plans import reports_sql


def test_approx_distinct_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = {(r["instrument"], r["month"]): r["approx_samples"]
           for r in jobs.approx_distinct_samples_by_instrument(spark, root).collect()}
    exact = {(i, m): n for i, m, n in
             oracle.duck(root).execute(reports_sql.APPROX_DISTINCT_SAMPLES_EXACT_SQL).fetchall()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact) and min(got.values()) >= 1


def test_od_quartiles_within_rank_error(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    load = jobs.plate_report_load(spark, root)
    ods = {}
    for r in load.collect():
        if r["patient_id"] in ("QC-NEG", "QC-POS"):
            continue
        try:
            ods.setdefault(r["assay"], []).append(float(r["od"]))
        except (TypeError, ValueError):
            continue
    for r in jobs.od_quantiles_by_assay(spark, root).collect():
        vals = sorted(ods[r["assay"]])
        n = len(vals)
        assert r["n"] == n
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = sum(v < q for v in vals)
            hi = sum(v <= q for v in vals)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n + 1


def test_cutoff_classifier_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    scored = jobs.cutoff_result_classifier(spark, root).collect()
    assert scored and all(r["_pos"] % 2 == 1 for r in scored)
    acc = sum(r["predicted"] == r["result"] for r in scored) / len(scored)
    assert acc >= 0.95


def test_qc_drift_flags_are_consistent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = jobs.qc_drift_detection(spark, root, z_limit=2.0).collect()
    assert rows
    for r in rows:
        if r["z"] is not None:
            assert r["drifted"] == (abs(r["z"]) > 2.0)
