"""Files that are no tables (workbooks, archives, packages), on Spark's own storage.

Everything goes through Hadoop's file systems, so a path means the same here
as in ``spark.read``: no worker writes to its own disk, and any store that
Spark can open will do.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_file(spark: SparkSession, uri: str, data: bytes) -> str:
    """Write one small file from the driver; return its full address."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    out.write(data)
    out.close()
    return fs.makeQualified(path).toString()


def write_binary_rows(df: DataFrame, content: Column, last_byte: int, out_dir: str,
                      folders: str | None = None) -> None:
    """Write each row's binary ``content`` as a file of its own below ``out_dir``.

    The tasks write in parallel under Spark's commit protocol, so a lost
    executor leaves no half-written file. Spark has no binary writer; its text
    writer puts a string's bytes out as they are and ends each with a line
    separator. So the format's fixed ``last_byte`` is left off ``content`` and
    serves as that separator. With ``folders``, each value of that column gets
    a folder ``<folders>=<value>``.
    """
    columns = [content.cast("string").alias("value"), *([F.col(folders)] if folders else [])]
    writer = (df.select(*columns).write.mode("errorifexists").option("maxRecordsPerFile", 1)
              .option("encoding", "ISO-8859-1").option("lineSep", chr(last_byte)))
    (writer.partitionBy(folders) if folders else writer).text(out_dir)


def write_named_files(df: DataFrame, last_byte: int, out_dir: str) -> None:
    """Write each row's binary ``content`` to ``out_dir`` as a file called ``name``.

    All contents end with ``last_byte``. Tasks write the files to a folder of
    their own first; once all are there, each is moved to its place, where it
    replaces a file of that name.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    body = F.expr("substring(content, 1, octet_length(content) - 1)")
    write_binary_rows(df, body, last_byte, staging, folders="name")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = fs.listStatusIterator(path(staging))
    while folders.hasNext():
        folder = folders.next()
        if folder.isDirectory():
            name = unquote(folder.getPath().getName().removeprefix("name="))
            written = fs.listStatus(folder.getPath())[0].getPath()
            move_file(spark, written.toString(), f"{out_dir.rstrip('/')}/{name}")
    fs.delete(path(staging), True)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one storage system; an existing target is replaced."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    place = hadoop.Path(target)
    fs = place.getFileSystem(conf)
    fs.mkdirs(place.getParent())
    rename = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(
        fs.makeQualified(hadoop.Path(source)), fs.makeQualified(place), how)
