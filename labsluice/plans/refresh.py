"""Keep stored plate results up to date without writing them all again.

The results lie in one partition per run date. Only files that arrived since
the last run are parsed. A re-sent file replaces its path's earlier rows,
whatever date they lie under, and dates whose rows come out the same are left
alone, files and all.

The new content of the changed dates is written to a folder of the run before
anything stored is touched. If a run stops while dates are being replaced,
running it again under its id finds that folder complete and replaces them
again, so no row is lost. A run that was finished only reports again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.plans.plate import LOAD_COLUMNS, PlateReport, plate_files
from labsluice.sinks.tables import overwrite_partition, path_exists, read_parquet_or_empty
from labsluice.sources.folders import PLATE_TOKEN, latest_delivery, not_in_ledger, text_files
from labsluice.sources.tables import Area

RESULTS_SCHEMA = ", ".join(f"{c} {'long' if c == '_pos' else 'date' if c in ('date', 'dateinsert') else 'string'}"
                           for c in LOAD_COLUMNS)
REPORT_SCHEMA = "run_date date, n_before long, n_after long, rewritten boolean"
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"      # how Spark names the partition of null
_SAME = [c for c in LOAD_COLUMNS if c != "dateinsert"]


class DatedResults:
    """Plate results stored by run date, and the runs that refresh them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.results, RESULTS_SCHEMA).select(*LOAD_COLUMNS)

    def replace_dates(self, rows: DataFrame) -> None:
        """Replace the dates that ``rows`` hold; all others stay as they are."""
        (rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.results))

    def refresh(self, area: Area, consumed: DataFrame, run_id: int, run_ts: dt.datetime) -> DataFrame:
        """Take in the deliveries not ``consumed`` yet; report each date's rows before and after."""
        run = f"{self.root}/runs/run_id={run_id}"
        if not path_exists(self.spark, f"{run}/report/_SUCCESS"):
            self._prepare(area, consumed, run, run_ts)
        report = self.spark.read.schema(REPORT_SCHEMA).parquet(f"{run}/report")
        changed = report.where("rewritten")
        if not path_exists(self.spark, f"{run}/finished") and not changed.isEmpty():
            self.replace_dates(self.spark.read.schema(RESULTS_SCHEMA).parquet(f"{run}/rows"))
            for row in changed.where("n_after = 0").collect():          # dates, so few
                empty = self.spark.createDataFrame([], RESULTS_SCHEMA).drop("date")
                overwrite_partition(empty, self.results, "date", row["run_date"] or _NO_DATE)
        report.limit(0).write.mode("overwrite").parquet(f"{run}/finished")
        return report

    def _prepare(self, area: Area, consumed: DataFrame, run: str, run_ts: dt.datetime) -> None:
        """Write what the changed dates will hold, then the report, which completes the run's folder."""
        arrived = not_in_ledger(plate_files(area), consumed)
        fresh_path, rows_path = f"{run}/fresh", f"{run}/rows"
        PlateReport(area, run_ts, files=arrived).load().write.mode("overwrite").parquet(fresh_path)
        fresh = self.spark.read.schema(RESULTS_SCHEMA).parquet(fresh_path)
        stored = self.read()
        paths = arrived.select(F.col("path").alias("_file"))
        replaced = stored.join(paths, "_file", "left_semi")
        # A row that is gone counts -1 and a new one 1, so what stays the same adds up to 0.
        moves = (replaced.select(*_SAME, F.lit(-1).alias("_n")).unionByName(fresh.select(*_SAME, F.lit(1).alias("_n")))
                 .groupBy(*_SAME).agg(F.sum("_n").alias("_n")).where("_n != 0"))
        changes = moves.groupBy("date").agg(F.sum("_n").alias("_more")).collect()       # one row per date at most
        dates = [r["date"] for r in changes]
        more = self.spark.createDataFrame([tuple(r) for r in changes], "date date, _more long")
        in_changed = F.col("date").isin([d for d in dates if d]) if any(dates) else F.lit(False)
        if None in dates:
            in_changed = in_changed | F.col("date").isNull()
        after = (stored.where(in_changed).join(paths, "_file", "left_anti")
                 .unionByName(fresh.where(in_changed)))
        after.write.mode("overwrite").parquet(rows_path)

        before = stored.groupBy(F.col("date").alias("_date")).agg(F.count(F.lit(1)).alias("_before"))
        report = more.join(before, F.col("date").eqNullSafe(F.col("_date")), "full").select(
            F.coalesce("date", "_date").alias("run_date"), F.coalesce("_before", F.lit(0)).alias("n_before"),
            (F.coalesce("_before", F.lit(0)) + F.coalesce("_more", F.lit(0))).alias("n_after"),
            F.col("_more").isNotNull().alias("rewritten"))
        report.coalesce(1).write.mode("overwrite").parquet(f"{run}/report")


def load_consumed(area: Area, store: DatedResults, run_ts: dt.datetime) -> None:
    """Store the results of the deliveries that the ledger lists, as earlier runs would have."""
    ledger = area.ingest_ledger.select("path", "modified_ts").distinct()
    known = text_files(area.report_files, area.drop_folders, PLATE_TOKEN, latest=False)
    files = latest_delivery(known.join(ledger, ["path", "modified_ts"], "left_semi"), "file_id")
    store.replace_dates(PlateReport(area, run_ts, files=files).load())
