"""Access to the listing tables of an ingestion area.

An ingestion area is a folder holding one Parquet table per listing:

* ``drop_folders``  configured folders with scan rank, kind and site
* ``report_files``  text files found in the folders (one row per delivery)
* ``report_lines``  the physical lines of those files
* ``form_files``    form PDFs found in the folders
* ``form_rows``     table rows extracted from the PDFs (cells as text)
* ``form_pdfs``     enrollment forms with their content, read only by the PDF jobs
* ``ingest_ledger`` files consumed by earlier runs
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

LISTING_TABLES = ("drop_folders", "report_files", "report_lines", "form_files",
                  "form_rows", "ingest_ledger")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one listing table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


@dataclass
class Area:
    """Lazily opened listing tables of one ingestion area."""

    spark: SparkSession
    root: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Area:
        """The same area with other rows for some of its tables."""
        return Area(self.spark, self.root, {**self._cache, **tables})

    @property
    def drop_folders(self) -> DataFrame:
        return self.table("drop_folders")

    @property
    def report_files(self) -> DataFrame:
        return self.table("report_files")

    @property
    def report_lines(self) -> DataFrame:
        return self.table("report_lines")

    @cached_property
    def n_lines(self) -> int:
        """Number of rows in ``report_lines``; Parquet keeps it in the file footers."""
        return self.report_lines.count()

    @property
    def form_files(self) -> DataFrame:
        return self.table("form_files")

    @property
    def form_rows(self) -> DataFrame:
        return self.table("form_rows")

    @property
    def ingest_ledger(self) -> DataFrame:
        return self.table("ingest_ledger")
