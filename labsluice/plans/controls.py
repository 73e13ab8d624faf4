"""Each patient well beside the latest earlier control run of its instrument.

A control run is a plate report with control wells. It is in order if its
negative controls read negative and its positive ones positive. Results that
follow a failed control need a second look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.functions.text import wall_clock
from labsluice.operators.latest import latest_before
from labsluice.operators.lineage import ScratchArea
from labsluice.plans.plate import PlateReport

#: Control samples and the result each must have.
EXPECTED = {"QC-NEG": "NEG", "QC-POS": "POS"}
# Microseconds of one instrument's runs that a task puts in order: a week.
SPAN = 7 * 24 * 3600 * 1_000_000


def control_runs(rows: DataFrame) -> DataFrame:
    """Per file with controls: instrument, time, and whether all its controls read as they must."""
    expected = F.create_map(*[F.lit(x) for pair in EXPECTED.items() for x in pair])
    right = F.coalesce(F.col("result") == expected[F.trim("patient_id")], F.lit(False))
    return (rows.where("_control").groupBy("instrument_id", "run_ts", "_at", "_file")
            .agg(F.min(right).alias("control_ok")))


def results_after_controls(plate: PlateReport, scratch: ScratchArea) -> DataFrame:
    """Every row that is no control, with the control run before it.

    Runs are looked up once per instrument and time, not once per well; a run at
    the same time isn't earlier, so a plate's own controls never count.
    """
    loaded = plate.load().select("_file", "_pos", "patient_id", "instrument_id", "result",
                                 wall_clock(F.col("date"), "time").alias("run_ts"))
    control = F.coalesce(F.trim("patient_id").isin(*EXPECTED), F.lit(False))
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("run_ts"))
    rows = scratch.materialize(loaded.withColumn("_control", control).withColumn("_at", at), "rows")
    runs = control_runs(rows).withColumn("_run", F.struct(
        F.col("_file").alias("control_file"), F.col("run_ts").alias("control_ts"), "control_ok"))
    wells = rows.where(~F.col("_control"))
    found = latest_before(wells, runs, ["instrument_id"], "_at", "_run", SPAN)
    return wells.join(found, ["instrument_id", "_at"], "left").select(
        "_file", "_pos", "patient_id", "instrument_id", "run_ts", "result",
        "_run.control_file", "_run.control_ts", "_run.control_ok")
