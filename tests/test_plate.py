"""Plate reports: worked examples and edge cases built in the test."""

import datetime as dt

from areas import HEADER, AreaBuilder, preamble

from labsluice.plans.plate import PlateReport
from labsluice.sources.tables import Area

RUN = dt.datetime(2020, 7, 1, 9, 0, 0)
EV = "/drop/s01/Evolis/"


def _plate(spark, builder, tmp_dir):
    return PlateReport(Area(spark, builder.write(tmp_dir)), RUN)


def test_golden_report(spark, tmp_dir):
    b = AreaBuilder()
    b.text_file(EV, "run1.txt", preamble() + [
        HEADER, "007|IgG|A1||0.120|0.31|NEG", "", "S002|IgG|B1|NA|1.950|5.10|POS",
        "End of report"])
    rows = sorted((r.asDict() for r in _plate(spark, b, tmp_dir).load().collect()),
                  key=lambda r: r["_pos"])
    assert [(r["patient_id"], r["well"], r["flag"], r["od"], r["s_co"], r["result"]) for r in rows] == [
        ("007", "A1", None, "0.120", "0.31", "NEG"), ("S002", "B1", None, "1.950", "5.10", "POS")]
    assert {r["instrument_id"] for r in rows} == {"EV-01"}
    assert {r["time"] for r in rows} == {"10:15:00"}
    assert {r["date"] for r in rows} == {dt.date(2020, 6, 29)}
    assert {r["operator"] for r in rows} == {"op1"}
    assert {r["dateinsert"] for r in rows} == {dt.date(2020, 7, 1)}
    assert [r["_pos"] for r in rows] == [24, 26]


def test_crlf_space_in_name_and_reordered_header(spark, tmp_dir):
    b = AreaBuilder()
    body = ["007|IgG|A1||0.120|0.31|NEG", "S002|IgG|B1|NA|1.950|5.10|POS", "End of report"]
    b.text_file(EV, "run 1.txt", [x + "\r" for x in preamble() + [HEADER] + body])
    b.text_file(EV, "run2.txt", preamble() + ["Well|Patient ID|Assay|OD|Result",
                                              "C1|S3|IgM|0.5|POS", "End"])
    rows = {(r["_file"], r["patient_id"]): r for r in _plate(spark, b, tmp_dir).load().collect()}
    assert rows[(EV + "run 1.txt", "S002")]["result"] == "POS"
    r = rows[(EV + "run2.txt", "S3")]
    assert (r["well"], r["assay"], r["od"], r["s_co"], r["flag"], r["result"]) == (
        "C1", "IgM", "0.5", None, None, "POS")


def test_trailing_pipe_missing_trailer_and_validation(spark, tmp_dir):
    b = AreaBuilder()
    # Made-up rows: a metadata line with a trailing pipe, no trailer line (the
    # last row is then dropped), an overlong id and an impossible date.
    b.text_file(EV, "a.txt", preamble(meta_extra="|") + [HEADER, "S1|IgG|A1||0.1|0.2|NEG",
                                                          "S2|IgG|B1||0.1|0.2|NEG"])
    b.text_file(EV, "b.txt", preamble() + [HEADER, "X" * 51 + "|IgG|A1||0.1|0.2|NEG",
                                           "S4|IgG|B1||0.1|0.2|NEG", "End"])
    b.text_file(EV, "c.txt", preamble(date="13/45/2020") + [HEADER, "S5|IgG|A1||0.1|0.2|NEG", "End"])
    b.text_file(EV, "d.txt", ["short file"])
    p = _plate(spark, b, tmp_dir)
    load = {(r["_file"].rsplit("/", 1)[1], r["patient_id"]): r for r in p.load().collect()}
    assert set(load) == {("a.txt", "S1"), ("b.txt", "S4")}
    assert load[("a.txt", "S1")]["instrument_id"] == "EV-01"
    rej = {(r["_file"].rsplit("/", 1)[1], r["_pos"]): r for r in p.rejects().collect()}
    assert set(rej) == {("b.txt", 24), ("c.txt", 24), ("d.txt", -1)}
    assert "50" in rej[("b.txt", 24)]["reason"]
    assert "DATE" in rej[("c.txt", 24)]["reason"]
    assert rej[("d.txt", -1)]["raw"] is None


def test_repeated_lines_and_latest_delivery(spark, tmp_dir):
    b = AreaBuilder()
    lines = preamble() + [HEADER, "S1|IgG|A1||0.1|0.2|NEG", "End"]
    fid = b.text_file(EV, "r.txt", lines, modified=dt.datetime(2020, 1, 1))
    b.tables["report_lines"].append((fid, 24, "S1|IgG|A1||0.1|0.2|NEG"))
    b.text_file(EV, "r.txt", preamble() + [HEADER, "S9|IgG|A1||0.1|0.2|POS", "End"],
                modified=dt.datetime(2020, 2, 1))
    rows = _plate(spark, b, tmp_dir).load().collect()
    assert [(r["patient_id"], r["result"]) for r in rows] == [("S9", "POS")]


def test_path_tokens_route_to_both_formats(spark, tmp_dir):
    from labsluice.plans.listing import route_files, unrouted_files

    b = AreaBuilder()
    b.text_file("/drop/inbox/", "Evolis_PR4100.txt", ["x"])
    b.text_file("/drop/inbox/", "note.txt", ["x"])
    b.text_file("/drop/inbox/", "NOTE.TXT", ["x"])
    b.text_file("/drop/inbox/", "Evolis_empty.txt", [])
    area = Area(spark, b.write(tmp_dir))
    routes = sorted((r["_file"].rsplit("/", 1)[1], r["format"]) for r in route_files(area).collect())
    assert routes == [("Evolis_PR4100.txt", "plate"), ("Evolis_PR4100.txt", "record"),
                      ("Evolis_empty.txt", "plate"), ("note.txt", "unrouted")]
    problems = sorted((r["path"].rsplit("/", 1)[1], r["problem"]) for r in unrouted_files(area).collect())
    assert problems == [("Evolis_empty.txt", "no_lines"), ("NOTE.TXT", "suffix"),
                        ("note.txt", "no_token")]
