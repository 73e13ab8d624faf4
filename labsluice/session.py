"""Session settings and the shared folder used for sinks and lineage cuts."""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins from measured sizes
# (small per-file tables become broadcasts at run time) and splits skewed
# partitions, which the per-file joins rely on when one export dominates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
    # Python steps get whole PDF files as rows; keep Arrow batches small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
}


def build_session(master: str | None = None, app_name: str = "labsluice",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run a block under a session setting, and restore the old one."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Where that isn't set, a folder in the warehouse, which is shared as well.

    Sinks, staging tables and checkpoints live below it so that every
    executor sees them and a lost executor does not lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shared-files"
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_tag: str | None = None) -> str:
    """A fresh folder below the shared folder for one job run."""
    tag = run_tag or uuid.uuid4().hex[:12]
    return f"{shared_dir(spark)}/labsluice/{job}/{tag}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    The package is zipped into the shared folder and added with
    ``addPyFile``, so executors that did not install it can still run the
    Pandas functions of the workbook, PDF and streaming jobs.
    """
    if spark.conf.get("spark.labsluice.shipped", "false") == "true":
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    from labsluice.sinks.storage import write_file

    target = f"{shared_dir(spark)}/labsluice/pkg/labsluice-{digest}-{uuid.uuid4().hex[:8]}.zip"
    spark.sparkContext.addPyFile(write_file(spark, target, data))
    spark.conf.set("spark.labsluice.shipped", "true")
