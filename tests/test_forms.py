"""Enrollment forms: worked example and width and type checks built in the test."""

import datetime as dt

from areas import AreaBuilder

from labsluice.plans.forms import EnrollmentForms
from labsluice.sources.tables import Area

RUN = dt.datetime(2020, 7, 1, 9, 0, 0)
F = "/drop/forms/bcw/"
HEAD = [["#", "Sample", "Age", "Sex", "Antibodies", "Type", "Anticoag", "Collected", "Storage",
         "Enrolled", "By", "Comments", "Excluded"], [""] * 13]
ROW = ["1", "AB-001", "42", "F", "anti-K", "plasma", "EDTA", "6/1/2020", "-20C", "6/2/2020",
       "op1", "", "No"]


def test_golden_grid(spark, tmp_dir):
    b = AreaBuilder()
    no_age = list(ROW)
    no_age[0], no_age[2] = "2", ""
    b.form(F, "a b.pdf", HEAD + [ROW, no_age, ["3"] + [""] * 12])
    forms = EnrollmentForms(Area(spark, b.write(tmp_dir)), RUN)
    rows = forms.load().collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["rowid"], r["sample_ID"], r["collect_date"], r["enroll_date"], r["comments"]) == (
        1, "AB-001", dt.date(2020, 6, 1), dt.date(2020, 6, 2), None)
    assert r["_file"] == F + "a b.pdf" and r["_pos"] == 2
    blank = forms.blank_lines().collect()[0]
    assert (blank["n_lines"], blank["n_blank"], blank["n_no_age"], blank["n_kept"]) == (3, 1, 1, 1)


def test_width_types_and_space_age(spark, tmp_dir):
    b = AreaBuilder()
    b.form(F, "narrow.pdf", [h[:12] for h in HEAD] + [ROW[:12]])
    b.form(F, "none.pdf", [])
    bad_date, long_text, space_age, bad_id = list(ROW), list(ROW), list(ROW), list(ROW)
    bad_date[7] = "13/45/2020"
    long_text[4] = "K" * 51
    space_age[2] = " "
    bad_id[0] = "x1"
    b.form(F, "rows.pdf", HEAD + [bad_date, long_text, space_age, bad_id])
    forms = EnrollmentForms(Area(spark, b.write(tmp_dir)), RUN)
    rej = {(r["_file"].rsplit("/", 1)[1], r["_pos"]): r["reason"] for r in forms.rejects().collect()}
    assert set(rej) == {("narrow.pdf", -1), ("none.pdf", -1), ("rows.pdf", 2), ("rows.pdf", 3),
                        ("rows.pdf", 5)}
    assert "13" in rej[("narrow.pdf", -1)]
    kept = [(r["_pos"], r["subj_age"]) for r in forms.load().collect()]
    assert kept == [(4, " ")]
