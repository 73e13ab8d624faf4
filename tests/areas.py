"""Build small ingestion areas (listing tables as Parquet) from Python rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

FOLDERS = [
    (1, "/drop/s01/Evolis/", "plate", "s01"),
    (2, "/drop/s01/PR4100/", "record", "s01"),
    (3, "/drop/inbox/", "mixed", "s01"),
    (4, "/drop/forms/bcw/", "form", "bcw"),
]

SCHEMAS = {
    "drop_folders": pa.schema([("folder_rank", pa.int32()), ("folder", pa.string()),
                               ("kind", pa.string()), ("site", pa.string())]),
    "report_files": pa.schema([("file_id", pa.int64()), ("folder", pa.string()),
                               ("path", pa.string()), ("file_name", pa.string()),
                               ("modified_ts", pa.timestamp("us")), ("size_bytes", pa.int64())]),
    "report_lines": pa.schema([("file_id", pa.int64()), ("line_no", pa.int64()),
                               ("text", pa.string())]),
    "form_files": pa.schema([("doc_id", pa.int64()), ("folder", pa.string()), ("path", pa.string()),
                             ("file_name", pa.string()), ("modified_ts", pa.timestamp("us")),
                             ("size_bytes", pa.int64()), ("page_count", pa.int32())]),
    "form_rows": pa.schema([("doc_id", pa.int64()), ("page_no", pa.int32()), ("table_no", pa.int32()),
                            ("row_no", pa.int32()), ("cells", pa.list_(pa.string()))]),
    "ingest_ledger": pa.schema([("run_id", pa.int64()), ("path", pa.string()),
                                ("modified_ts", pa.timestamp("us")), ("archive_name", pa.string()),
                                ("consumed_ts", pa.timestamp("us"))]),
}


class AreaBuilder:
    """Collects files and lines, then writes the six listing tables to a folder."""

    def __init__(self):
        self.tables = {k: [] for k in SCHEMAS}
        self.tables["drop_folders"] = list(FOLDERS)
        self._next = 1
        self.ts = dt.datetime(2020, 7, 1, 8, 0, 0)

    def text_file(self, folder: str, name: str, lines: list[str], modified=None,
                  file_id=None) -> int:
        fid = file_id or self._next
        self._next = max(self._next, fid) + 1
        modified = modified or (self.ts + dt.timedelta(hours=fid))
        self.tables["report_files"].append(
            (fid, folder, folder + name, name, modified, sum(len(x) + 1 for x in lines)))
        for i, t in enumerate(lines):
            self.tables["report_lines"].append((fid, i, t))
        return fid

    def form(self, folder: str, name: str, grid: list[list[str]], doc_id=None, page=1, table=0,
             modified=None) -> int:
        did = doc_id or self._next
        self._next = max(self._next, did) + 1
        modified = modified or (self.ts + dt.timedelta(hours=did))
        if not any(r[0] == did for r in self.tables["form_files"]):
            self.tables["form_files"].append((did, folder, folder + name, name, modified, 1000, 1))
        for i, cells in enumerate(grid):
            self.tables["form_rows"].append((did, page, table, i, cells))
        return did

    def write(self, root: str) -> str:
        os.makedirs(root, exist_ok=True)
        for name, schema in SCHEMAS.items():
            cols = list(zip(*self.tables[name])) if self.tables[name] else [[] for _ in schema]
            arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, schema)]
            pq.write_table(pa.Table.from_arrays(arrays, schema=schema), f"{root}/{name}.parquet")
        return root


def preamble(instrument="EV-01", time="10:15:00", date="06/29/2020", operator="op1",
             meta_extra=""):
    """Lines 0-22 of a plate report: title, metadata lines 1, 2, 3, 5, filler."""
    lines = ["Result Export", f"Instrument ID:|{instrument}{meta_extra}", f"Time:|{time}",
             f"DATE:|{date}", "Plate:|P1", f"Operator:|{operator}"]
    lines += [""] * (23 - len(lines))
    return lines


HEADER = "Patient ID|Assay|Well|Flag|OD|S/CO|Result"
