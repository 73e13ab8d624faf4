"""Text cleaning expressions. All of them stay JVM-side (no Python UDFs)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell spellings that mean "missing" in delimited instrument exports: the
# default missing-value markers of common CSV readers, matched exactly.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)

# Default date layout of the forms and of the plate metadata.
US_DATE = "M/d/yyyy"
TIME_OF_DAY = "^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_tokens_to_null(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null out cells that hold a missing-value token; other text is kept exactly."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def blank_to_null(c: Column | str) -> Column:
    """Null out cells that are exactly ''; whitespace survives."""
    return F.nullif(_col(c), F.lit(""))


def strip_trailing_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    c = _col(c)
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(c: Column | str, sep: str = "|") -> Column:
    """Split a delimited line into an array, keeping empty trailing fields."""
    return F.split(_col(c), re.escape(sep), -1)


def field(arr: Column | str, i: int | Column) -> Column:
    """0-based array element, null when the array is shorter."""
    return F.get(_col(arr), i)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Strip any of the given characters from both ends (a set, not a prefix)."""
    return F.btrim(_col(c), F.lit(chars))


def normalize_name(name: str) -> str:
    """Column-name rule: lower case, each non-alphanumeric run as '_', ends trimmed."""
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def normalize_name_expr(c: Column | str) -> Column:
    """`normalize_name` as a column expression."""
    return F.btrim(F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "_"), F.lit("_"))


def parse_us_date(c: Column | str, fmt: str = US_DATE) -> Column:
    """Parse a date, null when it does not parse (never raises under ANSI)."""
    return F.try_to_date(_col(c), fmt)


def wall_clock(date: Column, time: Column | str) -> Column:
    """A date and a time of day (H:mm:ss) as ``timestamp_ntz``; null where either doesn't parse.

    Built from its parts, since parsing a timestamp would read it in the session's
    time zone, where some times of day don't exist.
    """
    parts = [F.regexp_extract(_col(time), TIME_OF_DAY, i).try_cast("int") for i in (1, 2, 3)]
    return F.try_make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), *parts)


def parse_record_stamp(c: Column | str) -> Column:
    """A stamp of 14 digits (yyyyMMddHHmmss) as ``timestamp_ntz``, null when it is none."""
    c = F.when(_col(c).rlike("^[0-9]{14}$"), _col(c))
    time = F.concat_ws(":", c.substr(9, 2), c.substr(11, 2), c.substr(13, 2))
    return wall_clock(F.try_to_date(c.substr(1, 8), "yyyyMMdd"), time)


def plain_digits(c: Column | str) -> Column:
    """Write a numeric stamp out as plain digits.

    Digit strings are kept as they are; numbers in exponent or decimal form
    are written out whole with round-half-to-even; other text is kept.
    """
    c = _col(c)
    as_dec = c.try_cast("decimal(38,6)")
    whole = F.bround(as_dec, 0).cast("decimal(38,0)").cast("string")
    return (F.when(c.rlike("^[0-9]+$"), c)
            .when(as_dec.isNotNull(), whole)
            .otherwise(c))


def exceeds(c: Column | str, width: int) -> Column:
    """True when a text value is longer than its declared width (nulls pass)."""
    return F.coalesce(F.length(_col(c)) > F.lit(width), F.lit(False))
