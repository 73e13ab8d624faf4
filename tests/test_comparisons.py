"""Comparisons of deliveries, instruments and identifiers: worked examples made up for the tests."""

import datetime as dt

import pytest
from areas import HEADER, AreaBuilder, preamble
from test_records import block
from labsluice.plans import comparisons
from labsluice.plans.listing import resent_files
from labsluice.plans.records import RecordBlocks
from labsluice.sources.tables import Area

RUN = dt.datetime(2020, 7, 1, 9, 0, 0)
EV, PR = "/drop/s01/Evolis/", "/drop/s01/PR4100/"


def _report(*rows):
    return preamble() + [HEADER, *rows, "End of report"]


def test_corrections_compare_each_delivery_with_the_one_before(spark, tmp_dir):
    b = AreaBuilder()
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    b.text_file(EV, "r.txt", _report("S1|IgG|A1||1|1|NEG", "S2|IgG|B1||1|1|POS", "S3|IgG|||1|1|POS"), day[0])
    second = b.text_file(EV, "r.txt", _report("S1|IgG|A1||1|1|POS", "S4|IgG|C1||1|1|NA",
                                              "S5|IgG|C1||1|1|POS"), day[1])
    b.text_file(EV, "r.txt", _report("S1|IgG|A1||9|9|POS", "S4|IgG|C1||1|1|"), day[2])
    empty = b.text_file(EV, "r.txt", [], day[3])
    b.text_file(EV, "once.txt", _report("S1|IgG|A1||1|1|NEG"), day[0])
    got = comparisons.corrected_results(Area(spark, b.write(tmp_dir)), RUN).drop("_file").collect()
    assert sorted(map(tuple, got)) == sorted([
        (second, "A1", "changed", "S1", "S1", "NEG", "POS"),
        (second, "B1", "removed", "S2", None, "POS", None),
        (second, "C1", "added", None, "S4", None, None),
        (empty, "A1", "removed", "S1", None, "POS", None),
        (empty, "C1", "removed", "S4", None, None, None)])


def test_agreement_counts_every_pair_of_a_sample(spark):
    plate = spark.createDataFrame(
        [("S1 ", "IgG", "POS"), ("S1", "IgG", "NEG"), ("S2", "IgG", "NEG"), ("S2", None, "POS"),
         ("QC-POS", "IgG", "POS"), (None, "IgG", "POS"), ("S2", "IgG", "pos"), ("S9", "IgM", "POS")],
        "patient_id string, assay string, result string")
    record = spark.createDataFrame(
        [("S1", "POS"), ("S1", "POS"), (" S2", "NEG"), ("QC-POS", "POS"), ("S2", None)],
        "sample_id string, cutoff_result string")
    got = {r["assay"]: tuple(r)[1:] for r in comparisons.instrument_agreement(plate, record).collect()}
    # IgG pairs: 2 x POS/POS, 2 x NEG/POS, 1 x NEG/NEG; chance = 2 * 4 + 3 * 1.
    assert got == {"IgG": (2, 5, 3, 0.6, pytest.approx((15 - 11) / (25 - 11))), None: (1, 1, 0, 0.0, 0.0)}


def test_identifiers_one_typing_error_apart(spark):
    enrolled = ["S123", "S123", "S12", "AB", "é1", "", "XYZ", "aab"]
    orphaned = ["S124", "S1234", "S132", "S12X4", "BA", "B", "e1", "s123", "XY Z", "ab", "Z"]

    def apart(a, b):
        edits = {a[:i] + a[i + 1:] for i in range(len(a))} | {
            a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
        return a != b and (b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))} or (
            len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1))

    got = comparisons.mistyped_samples(
        spark.createDataFrame([(x,) for x in enrolled], "sample string"),
        spark.createDataFrame([(x, 2) for x in orphaned], "sample string, n_results long")).collect()
    assert sorted(map(tuple, got)) == sorted(
        (a, b, enrolled.count(a), 2) for a in set(enrolled) for b in orphaned if apart(a, b))


def test_tag_profiles_use_the_first_known_instrument_and_month(spark, tmp_dir):
    b = AreaBuilder()
    named = block("S001", "A1", "")                 # no date in the order record
    named[0] += "||||||NA"
    named[1] = "R|1|^^^BRSARStID^A1|S001|||20200229101500||||||PR-7"
    b.text_file(PR, "a.txt", ["H", "P"] + named + block("S002", "B1", "20200301000000")
                + ["O|1|S003||||20200302000000", "|1|x"])
    got = comparisons.tag_profiles(RecordBlocks(Area(spark, b.write(tmp_dir)), RUN)).collect()
    assert {tuple(r) for r in got} == {
        ("PR-7", dt.date(2020, 2, 1), "O|R|R|R|R|R", 1, 1.0),
        (None, dt.date(2020, 3, 1), "O|R|R|R|R|R", 1, 0.5), (None, dt.date(2020, 3, 1), "O|", 1, 0.5)}


def test_versions_of_resent_files(spark, tmp_dir):
    b = AreaBuilder()
    for name, contents in {"same": ["ab", "ab"], "mixed": ["ab", "ba", "ab", "a", "", ""], "once": ["a"]}.items():
        for text in contents:
            b.text_file("/drop/inbox/", name, list(text))
    got = {r["path"].rsplit("/", 1)[1]: (r["n_deliveries"], r["n_versions"])
           for r in resent_files(Area(spark, b.write(tmp_dir))).collect()}
    assert got == {"same": (2, 1), "mixed": (6, 4)}


def test_days_from_collection_to_the_first_later_result(spark):
    class Forms:
        def load(self):
            return spark.createDataFrame(
                [(" S1", dt.date(2020, 1, 5)), ("S1", dt.date(2020, 1, 3)), ("S2", dt.date(2020, 1, 9)),
                 ("S3", None)], "sample_ID string, collect_date date")

    from labsluice.plans.samples import collect_to_result_days
    history = spark.createDataFrame(
        [("S1", dt.datetime(2020, 1, 2)), ("S1", dt.datetime(2020, 1, 4, 23)), ("S1", None),
         ("S2", dt.datetime(2020, 1, 8)), ("S3", dt.datetime(2020, 1, 8))], "sample string, result_ts timestamp_ntz")
    assert [tuple(r) for r in collect_to_result_days(Forms(), history).collect()] == [
        ("S1", dt.date(2020, 1, 3), dt.datetime(2020, 1, 4, 23), 1)]
