"""Run stamps and archive names.

A run carries one ``run_ts`` so that every sink of the run agrees on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Archived names are 'arc_<stem>_<yyyyMMdd_HHmmss><micros>.<suffix>'; names
# already starting with this prefix are kept as they are.
ARCHIVE_PREFIX = "arc"
ARCHIVE_STAMP = "yyyyMMdd_HHmmssSSSSSS"
LOG_STAMP = "yyyyMMdd_HH:mm:ss"


def run_clock(run_ts: dt.datetime | Column) -> Column:
    """The run time as a wall-clock ``timestamp_ntz`` literal.

    Built from its ISO text, so neither the Python process's nor the Spark
    session's time zone can shift it.
    """
    if isinstance(run_ts, Column):
        return run_ts
    return F.lit(run_ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def run_date(run_ts: dt.datetime | Column) -> Column:
    """The load date stamped on every loaded row."""
    return F.to_date(run_clock(run_ts))


def log_stamp(run_ts: dt.datetime | Column) -> Column:
    """Run time as written in audit messages."""
    return F.date_format(run_clock(run_ts), LOG_STAMP)


def archive_name(file_name: Column | str, run_ts: dt.datetime | Column) -> Column:
    """Stamped archive name of a consumed file.

    The stem is the name before its last '.', the suffix what follows it;
    a name without a '.' is stamped without a suffix.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    has_dot = name.contains(".")
    stem = F.when(has_dot, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    suffix = F.when(has_dot, F.concat(F.lit("."), F.regexp_extract(name, r"\.([^.]*)$", 1))) \
        .otherwise(F.lit(""))
    stamped = F.concat(F.lit(ARCHIVE_PREFIX + "_"), stem, F.lit("_"),
                       F.date_format(run_clock(run_ts), ARCHIVE_STAMP), suffix)
    return F.when(name.startswith(ARCHIVE_PREFIX), name).otherwise(stamped)
