"""Incremental ingestion straight from drop folders.

One ``binaryFile`` file stream per configured folder (metadata only: the
content column is never selected) reports newly arrived text files. Each
micro-batch, bounded by ``max_files_per_trigger``, becomes a small listing;
only those files' lines are read (``sources.files.read_lines``) and the
batch pipeline runs on them, with the commit protocol of
``streaming.ingest``: rows and rejects per batch, ledger rows, then a
commit marker, so a stopped stream resumes and a replay adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labsluice.sources.files import listing_rows, read_lines
from labsluice.sources.tables import Area
from labsluice.streaming.ingest import (
    StreamStore,
    _append_ledger,
    _consume,
    _write_batch,
    write_outputs,
)

BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
LEDGER_EMPTY = ("run_id long, path string, modified_ts timestamp_ntz, archive_name string, "
                "consumed_ts timestamp_ntz")


def folder_stream(spark: SparkSession, folders: list[str], glob: str = "*.txt",
                  max_files_per_trigger: int = 1000) -> DataFrame:
    """Newly arrived files of the folders, as binaryFile metadata rows."""
    streams = None
    for folder in folders:
        s = (spark.readStream.format("binaryFile").schema(BINARY_SCHEMA)
             .option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files_per_trigger)
             .load(folder).select("path", "modificationTime", "length"))
        streams = s if streams is None else streams.unionByName(s)
    return streams


def ingest_folders(spark: SparkSession, drop_folders: DataFrame, store: StreamStore,
                   select, pipeline, run_ts: dt.datetime, ledger: DataFrame | None = None,
                   max_files_per_trigger: int = 1000, glob: str = "*.txt"):
    """Run ``pipeline`` on every text file arriving in the configured folders.

    ``select(batch, area)`` and ``pipeline(area, run_ts, files)`` are those of
    ``streaming.ingest`` (for example ``text_deliveries`` with a path token
    and ``plate_pipeline``). Returns the committed rows' schema.
    """
    folders = [r["folder"] for r in drop_folders.select("folder").distinct().collect()]
    ledger = ledger if ledger is not None else spark.createDataFrame([], LEDGER_EMPTY)
    empty = Area(spark, "", _cache={
        "drop_folders": drop_folders,
        "report_files": listing_rows(spark.createDataFrame([], BINARY_SCHEMA)),
        "report_lines": spark.createDataFrame([], "file_id long, line_no long, text string"),
        "ingest_ledger": ledger})
    rows0, *_ = pipeline(empty, run_ts, select(empty.report_files, empty))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.committed(batch_id):
            return
        listing = listing_rows(batch)
        _write_batch(listing, store.path("listing", f"_batch={batch_id}"))
        listing = spark.read.parquet(store.path("listing", f"_batch={batch_id}"))
        paths = [r["path"] for r in listing.select("path").collect()]
        lines = (read_lines(spark, paths, listing, glob=None) if paths else
                 spark.createDataFrame([], "file_id long, line_no long, text string"))
        area = Area(spark, "", _cache={"drop_folders": drop_folders, "report_files": listing,
                                       "report_lines": lines, "ingest_ledger": ledger})
        files = _consume(store, area, select(listing, area), batch_id, run_ts)
        _write_batch(files, store.path("deliveries", f"_batch={batch_id}"))
        files = spark.read.parquet(store.path("deliveries", f"_batch={batch_id}"))
        write_outputs(store, batch_id, *pipeline(area, run_ts, files))
        _append_ledger(store, files, batch_id, run_ts)
        store.commit(batch_id)

    q = (folder_stream(spark, folders, glob, max_files_per_trigger).writeStream
         .foreachBatch(handle).option("checkpointLocation", store.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return rows0.schema
