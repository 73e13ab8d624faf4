"""Shared pieces of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labsluice.session import job_dir, ship_package

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

#: ASCII white space, as a character class of Java and Python patterns.
SPACE = r"\x20\x09-\x0D"


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on every worker."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one batch in memory at a time."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def record_batches(rows: Iterable[tuple], names: str, *types: pa.DataType,
                   size: int = 1024) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most ``size`` rows; ``names`` are separated by spaces."""
    for part in batched(rows, size):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names.split())


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write a job's result to a fresh folder of the shared storage and read it back."""
    spark = df.sparkSession
    path = job_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for null.

    Each word is reduced to its first character and the result measured, which
    needs no array of words in memory however long the text is.
    """
    first = F.regexp_replace(text, rf"([^{SPACE}])[^{SPACE}]*+|[{SPACE}]++", "$1")
    return F.coalesce(F.length(first), F.lit(0)).cast("long")


def bounded_sample(df: DataFrame, key: str, by: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each value of ``by`` (all, if there are fewer).

    A row is in if the hash of its ``key`` lies below its class's share, so the
    choice depends on the rows alone and no class comes together in one task.
    """
    share = (df.groupBy(F.col(by).alias("_class"))
             .agg((F.lit(float(per_class)) / F.count(F.lit(1))).alias("_share")))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (df.join(share, F.col(by) == F.col("_class"))
            .where(draw < F.col("_share")).select(*df.columns))
