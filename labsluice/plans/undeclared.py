"""What plate reports carry beyond the declared columns.

Instruments add preamble lines and result columns without notice, such as kit
lots. They are kept with the results, names and values as written, and listed
with the type their values have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labsluice.functions.text import field, na_tokens_to_null, parse_us_date, split_fields
from labsluice.plans.plate import LOAD_COLUMNS, PlateReport

DECLARED_COLUMNS = ("Patient ID", "Assay", "Well", "Flag", "OD", "S/CO", "Result")
PLATE_LINE = 4               # the preamble line between the metadata lines
_FIELDS = "array<struct<place:string,name:string,value:string>>"


def _entry(place: str, name: Column, value: Column) -> Column:
    return F.struct(F.lit(place).alias("place"), na_tokens_to_null(name).alias("name"),
                    na_tokens_to_null(value).alias("value"))


def _named(entries: Column) -> Column:
    return F.filter(entries, lambda x: x["name"].isNotNull())


def preamble_fields(plate: PlateReport) -> DataFrame:
    """``file_id, preamble``: the undeclared preamble lines of each file that has a header line."""
    lay = plate.layout
    extra = (F.col("rank") < lay.header_rank) & (F.col("rank") >= PLATE_LINE) & ~F.col("rank").isin(*lay.meta_ranks)
    parts = split_fields("text")
    lines = (plate.ranked.where(extra & F.col("text").contains("|"))
             .groupBy("file_id").agg(F.collect_list(_entry("preamble", field(parts, 0), field(parts, 1))).alias("_p")))
    whole = plate.per_file.where(F.col("_header").isNotNull()).select("file_id")
    return whole.join(lines, "file_id", "left").select(
        "file_id", _named(F.coalesce("_p", F.array().cast(_FIELDS))).alias("preamble"))


def column_fields(header: Column, text: Column | None = None) -> Column:
    """The undeclared columns of a header, with the values of a body line."""
    values = F.array() if text is None else split_fields(text)
    entries = F.transform(split_fields(header), lambda name, i: _entry(
        "column", name, field(values.cast("array<string>"), i)))
    return F.filter(_named(entries), lambda x: ~x["name"].isin(*DECLARED_COLUMNS))


def load_with_undeclared(plate: PlateReport) -> DataFrame:
    """The plate results, each row with its undeclared fields: where they stood, name and value."""
    rows = plate.load(with_file_id=True, more={"undeclared": column_fields(F.col("_header"), F.col("text"))})
    return rows.join(preamble_fields(plate), "file_id", "left").select(
        *LOAD_COLUMNS, F.concat("undeclared", F.coalesce("preamble", F.array().cast(_FIELDS))).alias("undeclared"))


def undeclared_fields(plate: PlateReport) -> DataFrame:
    """Per place and name: files that have it, distinct values, and the type that fits all of them."""
    headers = plate.per_file.where(F.col("_header").isNotNull()).select(
        "file_id", column_fields(F.col("_header")).alias("_f"))
    body = plate.body_lines().select("file_id", column_fields(F.col("_header"), F.col("text")).alias("_f"))
    preamble = preamble_fields(plate).select("file_id", F.col("preamble").alias("_f"))
    # Repeated values are dropped before any are counted, so a name in every row is no hot key.
    found = (headers.unionByName(body).unionByName(preamble).select("file_id", F.explode("_f").alias("_e"))
             .select("file_id", "_e.place", "_e.name", "_e.value").distinct())
    files = found.select("place", "name", "file_id").distinct().groupBy("place", "name").agg(
        F.count(F.lit(1)).alias("n_files"))
    value = F.col("value")
    kinds = found.select("place", "name", "value").distinct().groupBy("place", "name").agg(
        F.count("value").alias("n_values"), F.min(value.rlike("^-?[0-9]+$")).alias("_integer"),
        F.min(value.rlike(r"^-?[0-9]+(\.[0-9]+)?$")).alias("_decimal"),
        F.min(F.when(value.isNotNull(), parse_us_date(value).isNotNull())).alias("_date"))
    kind = (F.when(F.col("n_values") == 0, F.lit(None)).when(F.col("_integer"), "integer")
            .when(F.col("_decimal"), "decimal").when(F.col("_date"), "date").otherwise("string"))
    return files.join(kinds, ["place", "name"]).select("place", "name", "n_files", "n_values", kind.alias("type"))
