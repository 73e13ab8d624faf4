"""Record blocks: worked example and alignment cases built in the test."""

import datetime as dt

from areas import AreaBuilder

from labsluice.plans.records import RecordBlocks
from labsluice.sources.tables import Area

RUN = dt.datetime(2020, 7, 1, 9, 0, 0)
PR = "/drop/s01/PR4100/"


def block(sample, well, stamp, od="0.120", ratio="0.31", call="NEG", comment=False, id_code=None):
    recs = [f"O|1|{sample}||||{stamp}",
            f"R|1|{id_code or '^^^BRSARStID^' + well}|{sample}|||",
            f"R|2|^^^BRSARStLayout|SMP{sample[-1]}|||",
            f"R|3|^^^BRSARStOD|{od}|||"]
    if comment:
        recs.append("C|1|I|checked|||")
    recs += [f"R|4|^^^BRSARStCO|{ratio}|||", f"R|5|^^^BRSARStResult|{call}|||"]
    return recs


def golden_lines():
    return (["H|\\^&|||reader", "P|1"] + block("S001", "A1", "20200629101500", comment=True)
            + ["P|2"] + block("S002", "B1", "20200629101600", "1.950", "5.10", "POS") + ["L|1|N"])


def test_golden_blocks(spark, tmp_dir):
    b = AreaBuilder()
    b.text_file(PR, "plate1.txt", golden_lines())
    rows = sorted(RecordBlocks(Area(spark, b.write(tmp_dir)), RUN).load().collect(),
                  key=lambda r: r["_block"])
    got = [(r["well"], r["sample_id"], r["layout"], r["od_for_cutoff"], r["s_co"],
            r["cutoff_result"], r["date"]) for r in rows]
    assert got == [("A1", "S001", "SMP1", "0.120", "0.31", "NEG", "20200629101500"),
                   ("B1", "S002", "SMP2", "1.950", "5.10", "POS", "20200629101600")]


def test_short_file_rejected_and_neighbour_intact(spark, tmp_dir):
    b = AreaBuilder()
    short = golden_lines()
    short.remove("R|3|^^^BRSARStOD|0.120|||")
    b.text_file(PR, "short.txt", short)
    b.text_file(PR, "good.txt", golden_lines())
    job = RecordBlocks(Area(spark, b.write(tmp_dir)), RUN)
    assert {r["_file"] for r in job.load().collect()} == {PR + "good.txt"}
    rej = job.rejects().collect()
    assert [(r["_file"], r["_block"], r["raw"]) for r in rej] == [(PR + "short.txt", -1, None)]
    assert "six" in rej[0]["reason"]


def test_exponent_date_missing_date_empty_tag_and_codes(spark, tmp_dir):
    b = AreaBuilder()
    lines = ["H|x", "P|1"] + block("S001", "A1", "2.0200629101500E+13") + block("S002", "B1", "")
    b.text_file(PR, "dates.txt", lines)
    b.text_file(PR, "codes.txt", ["H|x", "P|1"] + block("S003", "", "20200101000000",
                                                          id_code="^^^BRSARSt^A1")
                + block("S004", "", "20200101000000", id_code="^^^BRSARStID^A1^x"))
    job = RecordBlocks(Area(spark, b.write(tmp_dir)), RUN)
    rows = {r["sample_id"]: r for r in job.load().collect()}
    assert rows["S001"]["date"] == "20200629101500"
    assert rows["S002"]["date"] is None
    assert rows["S003"]["well"] is None
    assert "S004" not in rows
    rej = job.rejects().collect()
    assert [(r["_block"], "components" in r["reason"]) for r in rej] == [(1, True)]
    assert rej[0]["raw"].split("\n")[1] == "R|1|^^^BRSARStID^A1^x|S004|||"
    # An empty tag is kept as a record, so its block no longer lines up.
    b2 = AreaBuilder()
    tagged = ["H|x", "P|1"] + block("S001", "A1", "20200101000000")
    tagged[4] = "|" + tagged[4].split("|", 1)[1]
    b2.text_file(PR, "tag.txt", tagged)
    recs = RecordBlocks(Area(spark, b2.write(tmp_dir + "/b2")), RUN).tagged().collect()
    assert sorted(r["tag"] or "" for r in recs) == ["", "O", "R", "R", "R", "R"]
