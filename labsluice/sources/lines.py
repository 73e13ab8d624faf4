"""The line table: one row per physical line of a text file, with its rank.

Lines arrive as ``(file_id, line_no, text)``. A line delivered twice appears
as identical rows; ``line_no`` gives the order but may jump (continuous
exports), so the physical index is the line's rank, not its number.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labsluice.functions.text import strip_trailing_cr
from labsluice.operators.positions import bucket, dense_index


# Lines dealt to one task on average. Ranking and folding them takes up to 1 KB of memory each.
LINES_PER_TASK = 100_000


def clean_lines(report_lines: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a line and remove a trailing carriage return.

    Repeated deliveries are identical in every column, so a plain ``distinct``
    (a hash aggregate on the keys, no sort) removes them.
    """
    return report_lines.distinct().withColumn("text", strip_trailing_cr("text"))


def ranked_lines(files: DataFrame, report_lines: DataFrame, flag=None, skip: int = 0,
                 flag_out: str = "_i", flag_total: str = "_n_flagged",
                 n_lines: int | None = None) -> DataFrame:
    """Lines of the given files with ``rank`` (0 = first line) and ``_file``.

    ``files`` needs ``file_id`` and ``path``; the join keeps only their lines.
    Lines are dealt out by file and bucket of line numbers before anything else,
    and each file's path goes to all its buckets. So a file that holds much of
    the table is joined and ranked by many tasks, and neither the join nor
    removing repeated deliveries nor ranking needs a further shuffle.
    The number of tasks follows from ``n_lines``, the length of the line table:
    left to Spark, it follows from the compressed size, and lines compress so
    well that a task would have to sort millions of them.

    With ``flag`` (a column over ``text``), the flagged lines at rank
    ``skip`` or later are also numbered among themselves (``flag_out``, with
    their count per file in ``flag_total``) in the same pass.
    """
    f = files.select("file_id", F.col("path").alias("_file"))
    tasks = [math.ceil(n_lines / LINES_PER_TASK)] if n_lines and n_lines > LINES_PER_TASK else []
    dealt = [*tasks, "file_id", "_bkt"]
    lines = report_lines.withColumn("_bkt", bucket("line_no"))
    paths = lines.select("file_id", "_bkt").distinct().join(f, "file_id")
    lines = clean_lines(lines.repartition(*dealt).join(paths.repartition(*dealt), ["file_id", "_bkt"]))
    if flag is None:
        return dense_index(lines, ["file_id"], "line_no", "rank")
    return dense_index(lines.withColumn("_flag", flag), ["file_id"], "line_no", "rank",
                       flag="_flag", flag_out=flag_out, flag_total=flag_total,
                       skip=skip).drop("_flag")
