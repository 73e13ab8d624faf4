"""Jobs over the file listings: scans, routing, backlog, deliveries, archive names.

These read only the listing tables (and line counts), never the parsed
contents, so they are cheap to run before a load to size and steer it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.functions.stamps import archive_name, log_stamp, run_clock
from labsluice.sources.folders import (
    FORM_SUFFIX,
    PLATE_TOKEN,
    RECORD_TOKEN,
    TEXT_SUFFIX,
    in_drop_folders,
    latest_delivery,
    not_in_ledger,
    route,
    with_suffix,
)
from labsluice.sources.tables import Area


def scan_folders(area: Area, suffix: str = TEXT_SUFFIX) -> DataFrame:
    """Every delivery in a configured folder whose name ends with ``suffix``."""
    if suffix == FORM_SUFFIX:
        files = area.form_files.withColumnRenamed("doc_id", "file_id")
    else:
        files = area.report_files
    f = with_suffix(in_drop_folders(files, area.drop_folders), suffix)
    return f.select("file_id", F.col("path").alias("_file"), "_dir_rank", "modified_ts")


def route_files(area: Area) -> DataFrame:
    """Format of each listed .txt file by path token; unmatched paths are 'unrouted'."""
    f = with_suffix(in_drop_folders(area.report_files, area.drop_folders), TEXT_SUFFIX)
    return route(f).select("file_id", F.col("path").alias("_file"), "format")


def unrouted_files(area: Area) -> DataFrame:
    """Files no pipeline will read: wrong suffix, no format token, or no lines."""
    f = in_drop_folders(area.report_files, area.drop_folders)
    has_lines = area.report_lines.select("file_id").distinct().withColumn("_has", F.lit(True))
    f = f.join(has_lines, "file_id", "left")
    p = F.col("path")
    problem = (F.when(~F.col("file_name").endswith(TEXT_SUFFIX), F.lit("suffix"))
               .when(~p.contains(PLATE_TOKEN) & ~p.contains(RECORD_TOKEN), F.lit("no_token"))
               .when(F.col("_has").isNull(), F.lit("no_lines")))
    return (f.select("file_id", "path", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def all_deliveries(area: Area) -> DataFrame:
    """Text and form deliveries of the configured folders in one listing."""
    text = in_drop_folders(area.report_files, area.drop_folders).select(
        "file_id", "path", "file_name", "modified_ts", "kind", "_dir_rank")
    forms = in_drop_folders(area.form_files, area.drop_folders).select(
        F.col("doc_id").alias("file_id"), "path", "file_name", "modified_ts", "kind", "_dir_rank")
    return text.unionByName(forms)


def pending_files(area: Area) -> DataFrame:
    """Deliveries in the drop folders that no earlier run consumed."""
    return not_in_ledger(all_deliveries(area), area.ingest_ledger) \
        .select("file_id", "path", "modified_ts", "kind")


def consumable_files(area: Area) -> DataFrame:
    """Latest deliveries a run would consume: routed .txt files and .pdf forms."""
    d = all_deliveries(area)
    name, p = F.col("file_name"), F.col("path")
    routed_txt = name.endswith(TEXT_SUFFIX) & (p.contains(PLATE_TOKEN) | p.contains(RECORD_TOKEN))
    pdf = name.endswith(FORM_SUFFIX)
    return latest_delivery(d.where(routed_txt | pdf), "file_id")


def archive_ledger_update(area: Area, run_id: int, run_ts: dt.datetime) -> DataFrame:
    """Ledger rows for the files a run consumes, with stamped archive names."""
    f = not_in_ledger(consumable_files(area), area.ingest_ledger)
    return f.select(F.lit(run_id).cast("long").alias("run_id"), "path", "modified_ts",
                    archive_name("file_name", run_ts).alias("archive_name"),
                    run_clock(run_ts).alias("consumed_ts"))


def archive_names(area: Area, run_ts: dt.datetime) -> DataFrame:
    """Stamped archive name and log stamp for every listed file."""
    files = area.report_files.select("file_id", "file_name").unionByName(
        area.form_files.select(F.col("doc_id").alias("file_id"), "file_name"))
    return files.select("file_id", "file_name",
                        archive_name("file_name", run_ts).alias("archive_name"),
                        log_stamp(run_ts).alias("log_stamp"))


def resent_files(area: Area) -> DataFrame:
    """Paths delivered more than once, with how many distinct contents they had.

    Only the lines of such paths are read. Each distinct line is reduced to the
    deliveries that hold it; two deliveries have the same content exactly if
    they share all those sets.
    """
    files = area.report_files.select("file_id", "path", "modified_ts")
    resent = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.min("modified_ts").alias("first_ts"),
        F.max("modified_ts").alias("last_ts")).where(F.col("n_deliveries") > 1)
    files = files.join(resent.select("path"), "path", "left_semi").select("file_id", "path")
    holders = (area.report_lines.join(files, "file_id").groupBy("path", "line_no", "text")
               .agg(F.array_sort(F.collect_set("file_id")).alias("_in")).select("path", "_in").distinct())
    content = (holders.select("_in", F.explode("_in").alias("file_id"))
               .groupBy("file_id").agg(F.array_sort(F.collect_set("_in")).alias("_content")))
    versions = (files.join(content, "file_id", "left").groupBy("path")
                .agg((F.countDistinct("_content")
                      + F.max(F.col("_content").isNull().cast("int"))).alias("n_versions")))
    return resent.join(versions, "path")


def duplicate_line_deliveries(area: Area) -> DataFrame:
    """Files in which some line number was delivered more than once."""
    per_line = area.report_lines.groupBy("file_id", "line_no").agg(F.count(F.lit(1)).alias("_c"))
    g = per_line.groupBy("file_id").agg(F.sum("_c").alias("n_lines"),
                                        F.count(F.lit(1)).alias("n_distinct"))
    return (g.withColumn("n_extra", F.col("n_lines") - F.col("n_distinct"))
            .where(F.col("n_extra") > 0)
            .select("file_id", F.col("n_lines").cast("long"), "n_distinct", "n_extra"))


def ingest_volume_by_day(area: Area) -> DataFrame:
    """Files, bytes and distinct lines landing per folder and day."""
    per_file = (area.report_lines.select("file_id", "line_no").distinct()
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines")))
    f = area.report_files.join(per_file, "file_id", "left")
    return f.groupBy("folder", F.to_date("modified_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"))
