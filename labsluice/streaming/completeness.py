"""Reports that arrive in parts: released once complete, reported if they stay unfinished.

Lines come as a stream, in any order and possibly more than once. Spark keeps
state for each slice of a file's line numbers: one bit per line seen, whether
the file's closing line was among them, and a timer that starts anew with each
arrival. A long file has many slices, so no task holds all of it, and a line
costs one bit however often it comes.

Each batch writes the slices it changed. A file's newest slices tell whether it
is complete, unfinished (no closing line, and all timers have run out) or still
awaited; only the first two are reported. A replayed batch replaces its own
changes. Progress and state live in the checkpoint, so a stopped stream goes on
where it left off, timers included.
"""

from __future__ import annotations

import sys
import time
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from labsluice.functions.text import field, split_fields, strip_trailing_cr
from labsluice.plans.listing import route_files
from labsluice.session import setting
from labsluice.sources.tables import Area, table_path
from labsluice.streaming.ingest import StreamStore, listing_stream, path_exists

SLICE = 1 << 16              # line numbers that share one state
PLATE_END = "End of report"
RECORD_END = "L"
CHANGES = "file_id long, slice long, n_lines long, closed boolean, quiet boolean"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class SliceTracker(StatefulProcessor):
    """Which lines of a slice have come, and whether it has gone quiet."""

    def __init__(self, timeout_ms: int):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("lines", "seen binary, closed boolean, due long")

    def _row(self, key: tuple, seen: np.ndarray, closed: bool, quiet: bool) -> pd.DataFrame:
        return pd.DataFrame({"file_id": [key[0]], "slice": [key[1]], "n_lines": [int(np.bitwise_count(seen).sum())],
                             "closed": [closed], "quiet": [quiet]})

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen, closed, due = self.state.get() if self.state.exists() else (bytes(SLICE // 8), False, None)
        bits = np.unpackbits(np.frombuffer(seen, "u1"))
        for part in rows:
            bits[part["line_no"].to_numpy() % SLICE] = 1
            closed = closed or bool(part["closing"].any())
        if due is not None:
            self.handle.deleteTimer(due)
        due = None if closed else timerValues.getCurrentProcessingTimeInMs() + self.timeout_ms
        if due is not None:
            self.handle.registerTimer(due)
        packed = np.packbits(bits)
        self.state.update((packed.tobytes(), closed, due))
        yield self._row(key, packed, closed, False)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        seen, closed, _ = self.state.get()
        self.state.update((seen, closed, None))
        yield self._row(key, np.frombuffer(seen, "u1"), closed, True)

    def close(self) -> None:
        pass


def _expected_files(area: Area) -> DataFrame:
    """Deliveries of either format; one whose path names both may end like either."""
    formats = route_files(area).where("format != 'unrouted'")
    return formats.groupBy("file_id", "_file").agg(
        F.max(F.col("format") == "plate").alias("_plate"), F.max(F.col("format") == "record").alias("_record"))


def _slices(area: Area, store: StreamStore) -> DataFrame:
    """The newest state of every slice."""
    path = store.path("changes")
    if not path_exists(area.spark, path):
        return area.spark.createDataFrame([], CHANGES)
    changes = area.spark.read.schema(CHANGES + ", _batch long").parquet(path)
    newest = F.max_by(F.struct("n_lines", "closed", "quiet"), "_batch")
    return changes.groupBy("file_id", "slice").agg(newest.alias("_s")).select("file_id", "_s.*")


def report_files(area: Area, store: StreamStore) -> DataFrame:
    """One row per file that is complete or has stayed unfinished; awaited files are held back."""
    files = _slices(area, store).groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"), F.max("closed").alias("_closed"), F.min("quiet").alias("_quiet"))
    status = F.when(F.col("_closed"), "complete").when(F.col("_quiet"), "unfinished")
    return (files.join(_expected_files(area), "file_id").withColumn("status", status).where("status IS NOT NULL")
            .select("file_id", "_file", "status", "n_lines"))


def complete_reports_stream(area: Area, store: StreamStore, timeout_seconds: float = 3600,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the line table until nothing new comes and no file is awaited; return the report.

    ``timeout_seconds`` is how long a file may go without new lines before it is
    reported as unfinished. If its closing line comes later, it is complete after all.
    """
    spark = area.spark
    # Spark also loads the tracker in a process that sees no shipped packages, so its code travels with it.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    text = strip_trailing_cr("text")
    closing = ((F.col("_plate") & (text == PLATE_END))
               | (F.col("_record") & (field(split_fields(text), 0) == RECORD_END)))
    lines = (listing_stream(spark, table_path(area.root, "report_lines"), area.report_lines.schema,
                            max_files_per_trigger)
             .join(_expected_files(area), "file_id")
             .select("file_id", F.floor(F.col("line_no") / SLICE).alias("slice"), "line_no", closing.alias("closing")))
    last_change = time.monotonic()

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal last_change
        batch.persist()                              # looked at twice, but the state moves on once
        if not batch.isEmpty():                      # most batches only look at the timers
            batch.write.mode("overwrite").parquet(store.path("changes", f"_batch={batch_id}"))
            last_change = time.monotonic()
        batch.unpersist()

    with setting(spark, "spark.sql.streaming.stateStore.providerClass", STATE_STORE):
        query = (lines.groupBy("file_id", "slice")
                 .transformWithStateInPandas(SliceTracker(int(1000 * timeout_seconds)), CHANGES, "Update", "ProcessingTime")
                 .writeStream.outputMode("update").foreachBatch(handle)
                 .option("checkpointLocation", store.checkpoint).trigger(processingTime="1 second").start())
        try:
            # Batches go on for the timers' sake; one without input has seen all lines there are.
            while not (query.lastProgress and query.lastProgress["numInputRows"] == 0 and _settled(area, store)):
                if query.awaitTermination(max(1, int(last_change + timeout_seconds - time.monotonic()))):
                    break
            if query.exception():
                raise query.exception()
        finally:
            query.stop()
    return report_files(area, store)


def _settled(area: Area, store: StreamStore) -> bool:
    """Whether every file is complete or every timer of it has run out."""
    files = _slices(area, store).groupBy("file_id").agg(F.max("closed").alias("_c"), F.min("quiet").alias("_q"))
    return files.where("NOT _c AND NOT _q").isEmpty()
