"""Positional reading of back-test export lines.

Each export file is a header line followed by ';'-separated data lines ending
in a carriage return. Header names are not trusted: data lines carry 69 fields
in a fixed positional layout. A field is read with a strict text pattern per
type (decimal point only, 'true'/'false' flags, 'yyyy-MM-dd HH:mm:ss' UTC
times), so a value that does not match is reported instead of guessed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradescope.operators.once import derive_once
from tradescope.session import materialize

FIELD_COUNT = 69

# Strict text forms of the positional values.
INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
FLAG_TEXT = r"^(true|false)$"
TIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` of every file in ``folder``, also of empty ones, which a scan leaves out."""
    paths = spark.read.text(folder).inputFiles()
    return spark.createDataFrame([(unquote(path.rsplit("/", 1)[1]),) for path in paths], "file_name string")


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all export files in ``folder``: ``file_name``, ``line_no`` (from 1) and ``line``.

    Only a line feed ends a line. A large file is read in several splits, so each
    split numbers its own lines, and the splits before it add theirs. What was read
    is stored first, as another reading might divide the files in another way.
    """
    read = materialize(spark.read.text(folder, lineSep="\n").selectExpr(
        # Spark gives the name as in a URI, but with a plus sign as it is.
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name", "_metadata.file_block_start AS split", "monotonically_increasing_id() AS place", "value AS line"))
    splits = read.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    splits = splits.selectExpr("file_name", "split", """first - coalesce(sum(size) OVER (
        PARTITION BY file_name ORDER BY split ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before""")
    return read.join(splits, ["file_name", "split"]).selectExpr(
        "file_name", "CAST(place - before + 1 AS INT) AS line_no", "line")


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (header skipped) with their fields split once per row."""
    data = lines.filter(F.col("line_no") != 1)
    text = F.regexp_replace(F.col("line"), "\r$", "")
    return derive_once(data, {"_fields": F.split(text, ";", -1)})


def field(pos: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(pos + 1))


def read_value(pos: int, kind: str) -> tuple[Column, Column]:
    """(typed value, readable flag) of a positional field."""
    raw = field(pos)
    if kind == "string":
        return raw, raw.isNotNull()
    if kind in ("long", "int"):
        ok = raw.rlike(INTEGER_TEXT)
        value = F.when(ok, raw).try_cast(kind)
        return value, ok & value.isNotNull()
    if kind == "double":
        ok = raw.rlike(DECIMAL_TEXT)
        value = F.when(ok, raw).try_cast("double")
        return value, ok & value.isNotNull()
    if kind.startswith("decimal"):
        ok = raw.rlike(DECIMAL_TEXT)
        value = F.when(ok, raw).try_cast("decimal(38,10)")
        return value, ok & value.isNotNull()
    if kind == "boolean":
        ok = raw.rlike(FLAG_TEXT)
        return (raw == "true"), ok
    if kind == "timestamp":
        ok = raw.rlike(TIME_TEXT)
        value = F.when(ok, F.try_to_timestamp(raw, F.lit(TIME_FORMAT)))
        return value, value.isNotNull()
    raise ValueError(kind)


def read_layout(parts: DataFrame, layout: list[tuple[str, int, str]]) -> DataFrame:
    """Typed columns for ``layout`` = [(name, position, kind)] plus ``errors``:
    'field_count' when the line does not have 69 fields, else the names of
    unreadable fields."""
    values, checks = {}, []
    for name, pos, kind in layout:
        value, ok = read_value(pos, kind)
        values[name] = value
        checks.append(F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)))
    count_ok = F.size("_fields") == FIELD_COUNT
    errors = F.when(~count_ok, F.array(F.lit("field_count"))).otherwise(F.array_compact(F.array(*checks)))
    return parts.select("file_name", "line_no", "line", errors.alias("errors"),
                        *[v.alias(n) for n, v in values.items()])
