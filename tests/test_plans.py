"""Plan checks: the loads stay JVM-side and never gather data into one partition."""

import datetime as dt
import os

import pytest
from areas import AreaBuilder
from pyspark.sql import functions as F

from labsluice import jobs
from labsluice.plans.forms import EnrollmentForms
from labsluice.plans.plate import PlateReport
from labsluice.plans.records import RecordBlocks
from labsluice.session import setting
from labsluice.sources import lines
from labsluice.sources.tables import Area

RUN = dt.datetime(2020, 7, 1, 9, 0, 0)
PIPELINES = (PlateReport, RecordBlocks, EnrollmentForms)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("result", ("load", "rejects"))
@pytest.mark.parametrize("pipeline", PIPELINES)
def test_no_python_and_no_single_partition(spark, data_root, pipeline, result):
    plan = _plan(getattr(pipeline(Area(spark, os.path.join(data_root, "sf0.001")), RUN), result)())
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "SinglePartition"):
        assert marker not in plan, marker
    assert "Exchange" in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.route_files(spark, os.path.join(data_root, "sf0.001")))
    files_scan = [line for line in plan.splitlines() if "report_files" in line and "ReadSchema" in line]
    assert files_scan and all("size_bytes" not in line for line in files_scan)


def test_filters_reach_the_form_scan(spark, data_root):
    plan = _plan(EnrollmentForms(Area(spark, os.path.join(data_root, "sf0.001")), RUN).load())
    scans = [line for line in plan.splitlines() if "form_rows" in line and "PushedFilters" in line]
    assert scans and all("EqualTo(page_no,1)" in line for line in scans)


def test_lines_are_dealt_out_by_bucket_between_join_and_window(spark, data_root):
    from labsluice.sources.lines import ranked_lines

    sf = os.path.join(data_root, "sf0.001")
    files, text = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("report_files", "report_lines"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = ranked_lines(files, text)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    window, dealt, join = (plan.index(x) for x in ("Window [", "REPARTITION_BY_COL", "report_lines"))
    assert window < dealt < join


@pytest.mark.parametrize("pipeline", (PlateReport, RecordBlocks))
def test_no_task_gets_all_lines_of_a_file(spark, data_root, pipeline):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = _plan(pipeline(Area(spark, os.path.join(data_root, "sf0.001")), RUN).load()).splitlines()
    scans = [i for i, line in enumerate(plan) if "FileScan" in line and ",text#" in line]
    assert scans
    for i in scans:
        first_shuffle = next(line for line in reversed(plan[:i]) if "Exchange" in line)
        assert "_bkt" in first_shuffle


def test_long_line_tables_are_dealt_to_more_tasks(spark, tmp_dir, monkeypatch):
    b = AreaBuilder()
    for i in range(40):
        for folder in ("/drop/s01/Evolis/", "/drop/s01/PR4100/"):
            b.text_file(folder, f"r{i}.txt", ["line"] * 20)
    area = Area(spark, b.write(tmp_dir))
    monkeypatch.setattr(lines, "LINES_PER_TASK", 20)
    for pipeline in (PlateReport, RecordBlocks):
        assert pipeline(area, RUN).ranked.select(F.spark_partition_id()).distinct().count() > 10
