"""Cutting lineage by writing intermediate results to the shared folder.

Iterative jobs re-plan on top of their previous round. A reliable
``checkpoint()`` keeps the old plan's size estimates, which multiply through
every join of the next round; writing the round as Parquet and reading it
back gives fresh statistics from the real file sizes, a short lineage, and a
result that survives the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labsluice.session import shared_dir


class ScratchArea:
    """A folder of one job run below the shared folder; removed by ``close``."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_dir(spark)}/labsluice/scratch/{job}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def materialize(self, df: DataFrame, name: str = "part") -> DataFrame:
        """Write ``df`` as Parquet below this area and return it read back."""
        self._n += 1
        path = f"{self.root}/{self._n:04d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Remove the folder this area created (and only that folder)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            fs.delete(path, True)
