"""Folder scans, routing and delivery selection over the file listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Path tokens that route a text file to a format (case-sensitive substrings
# of the whole path, folder included).
PLATE_TOKEN = "Evolis"
RECORD_TOKEN = "PR4100"
TEXT_SUFFIX = ".txt"
FORM_SUFFIX = ".pdf"


def in_drop_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Files whose folder is exactly a configured folder (no recursion).

    Adds ``_dir_rank`` (scan order), ``kind`` and ``site`` of the folder. The
    folder table is a fixed configuration listing; Catalyst broadcasts it from
    its file size.
    """
    f = folders.select(F.col("folder"), F.col("folder_rank").alias("_dir_rank"),
                       "kind", "site")
    return files.join(f, "folder")


def with_suffix(files: DataFrame, suffix: str, name_col: str = "file_name") -> DataFrame:
    """Case-sensitive suffix match on the file name."""
    return files.where(F.col(name_col).endswith(suffix))


def latest_delivery(files: DataFrame, id_col: str) -> DataFrame:
    """Per path, the delivery with the greatest modified_ts, then greatest id.

    An aggregate (not a window) so that a path delivered very often is
    combined map-side before the shuffle.
    """
    cols = files.columns
    best = F.max_by(F.struct(*cols), F.struct("modified_ts", id_col))
    return files.groupBy("path").agg(best.alias("_d")).select("_d.*")


def route_flags(path: Column | str = "path") -> tuple[Column, Column]:
    p = F.col(path) if isinstance(path, str) else path
    return p.contains(PLATE_TOKEN), p.contains(RECORD_TOKEN)


def route(files: DataFrame) -> DataFrame:
    """One row per (file, format): 'plate', 'record', both, or 'unrouted'."""
    is_plate, is_record = route_flags("path")
    fmts = F.filter(F.array(F.when(is_plate, F.lit("plate")),
                            F.when(is_record, F.lit("record"))),
                    lambda x: x.isNotNull())
    fmts = F.when(F.size(fmts) == 0, F.array(F.lit("unrouted"))).otherwise(fmts)
    return files.withColumn("format", F.explode(fmts))


def text_files(report_files: DataFrame, folders: DataFrame, token: str | None,
               latest: bool = True) -> DataFrame:
    """Text deliveries of the configured folders, optionally for one path token."""
    f = with_suffix(in_drop_folders(report_files, folders), TEXT_SUFFIX)
    if token is not None:
        f = f.where(F.col("path").contains(token))
    if latest:
        f = latest_delivery(f, "file_id")
    return f


def form_documents(form_files: DataFrame, folders: DataFrame, latest: bool = True) -> DataFrame:
    """Form PDFs of the configured folders, latest delivery per path."""
    f = with_suffix(in_drop_folders(form_files, folders), FORM_SUFFIX)
    if latest:
        f = latest_delivery(f, "doc_id")
    return f


def not_in_ledger(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deliveries whose (path, modified_ts) no earlier run consumed.

    Unknown times are alike, so a file without one is consumed once. The ledger
    is reduced to distinct keys first (replayed runs repeat rows), so a
    much-repeated entry cannot pile up in one task of the anti join.
    """
    seen = ledger.select(F.col("path").alias("_path"), F.col("modified_ts").alias("_modified")).distinct()
    return files.join(seen, (F.col("path") == F.col("_path"))
                      & F.col("modified_ts").eqNullSafe(F.col("_modified")), "left_anti")
