"""PDF table extraction on small files written by the test."""

import datetime as dt
import zlib

import pandas as pd
import pytest
from areas import AreaBuilder

from labsluice import jobs


def _pdf(content: bytes, compress=False) -> bytes:
    """A one-page PDF around a content stream (made up for the test)."""
    if compress:
        content = zlib.compress(content)
        stream = b"<< /Length %d /Filter /FlateDecode >>\nstream\n" % len(content)
    else:
        stream = b"<< /Length %d >>\nstream\n" % len(content)
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>",
            b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>",
            b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 300 200] /Contents 4 0 R >>",
            stream + content + b"\nendstream"]
    out = b"%PDF-1.4\n"
    for i, o in enumerate(objs, start=1):
        out += b"%d 0 obj\n" % i + o + b"\nendobj\n"
    return out + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def _grid(rows, x0=10, y_top=190, w=40, h=12, texts=None):
    ops = []
    for r in range(rows[0]):
        for c in range(rows[1]):
            x, y = x0 + c * w, y_top - (r + 1) * h
            ops.append(b"%d %d %d %d re S" % (x, y, w, h))
            t = (texts or {}).get((r, c))
            if t is not None:
                ops.append(b"BT /F1 6 Tf %d %d Td " % (x + 2, y + 3) + t + b" Tj ET")
    return ops


def test_enrollment_rows_come_from_the_documents(spark, tmp_dir):
    b = AreaBuilder()
    root = b.write(tmp_dir)
    row = ["1", "S-1", "44", "F", "anti-E", "serum", "none", "1/2/2020", "RT", "1/3/2020", "op1", "two\nlines", "No"]
    texts = {(2, i): b"(%s)" % t.split("\n")[0].encode() for i, t in enumerate(row)}
    ops = _grid((3, 13), texts=texts) + [b"BT 452 155 Td (lines) Tj ET"]
    form, folder = _pdf(b"\n".join(ops), compress=True), "/drop/forms/bcw/"
    day = dt.datetime(2020, 2, 1)
    files = [(1, "a.pdf", day, b"old"), (2, "a.pdf", day + dt.timedelta(1), form), (3, "b.pdf", day, b"junk"),
             (4, "c.PDF", day, form)]
    spark.createDataFrame([(i, folder, folder + n, n, t, c) for i, n, t, c in files],
                          "pdf_id long, folder string, path string, file_name string, modified_ts timestamp_ntz, "
                          "content binary").write.parquet(f"{root}/form_pdfs.parquet")
    got = jobs.enrollment_forms_from_pdfs(spark, root, store_dir=tmp_dir + "/store").collect()
    assert [(r["_file"], r["_pos"], r["rowid"], r["sample_ID"], r["collect_date"], r["comments"]) for r in got] == [
        (folder + "a.pdf", 2, 1, "S-1", dt.date(2020, 1, 2), "two\nlines")]
    audit = spark.read.parquet(tmp_dir + "/store/audit").collect()
    assert {(r["_file"], r["status"]) for r in audit} == {(folder + "a.pdf", "loaded"), (folder + "b.pdf", "rejected")}
