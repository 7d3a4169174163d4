"""Jobs over the raw CSV lines of the source files.

Lines are split by Spark's CSV parser inside the executors; typed columns
come from ``try_cast`` of the trimmed text, so bad text is null and never
fails a job. Header lines are recognised per file by comparing with the
file's line 0, broadcast as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import count_where
from patrolstat.functions.dates import trimmed_int
from patrolstat.plans.division_distance import stations_from_lines
from patrolstat.functions.text import plain_double
from patrolstat.sources import lines, tables

BACKSLASH_DIALECT = {k: v for k, v in lines.CSV_DIALECT.items() if k != "escape"} | {"escape": "\\"}


def parse_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 text fields of every incident data line, text kept exactly."""
    return lines.incident_fields(tables.raw_lines(spark, data_dir))


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line that is not a copy of its file's header, stored text kept."""
    return lines.drop_headers(tables.raw_lines(spark, data_dir))


def typed_incident_lines(fields: DataFrame, with_status: bool = True) -> DataFrame:
    """Typed columns from the text fields of incident lines."""
    def num(name: str, kind: str) -> F.Column:
        text = F.col(name)
        return (plain_double(text) if kind == "double" else F.trim(text).try_cast(kind)).alias(name)

    cols = [
        "file_name", "line_no", num("dr_no", "bigint"), "date_occ", trimmed_int(F.col("time_occ")).alias("time_occ"),
        trimmed_int(F.col("area")).alias("area"), "premis_desc",
        trimmed_int(F.col("weapon_used_cd")).alias("weapon_used_cd"),
    ]
    if with_status:
        cols.append("status")
    cols += [num("lat", "double"), num("lon", "double")]
    return fields.select(*cols)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident data lines parsed into typed columns; bad text gives null."""
    return typed_incident_lines(lines.incident_fields(tables.raw_lines(spark, data_dir)))


def csv_scan_backslash_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident data lines split with a backslash escape instead of doubled quotes.

    With this dialect a field such as ``"say ""hi"", ok"`` is cut at its inner
    comma and the later fields shift; the report shows what a reader that
    leaves out the escape option produces.
    """
    data = lines.data_lines(tables.raw_lines(spark, data_dir), prefix=lines.INCIDENT_PREFIX)
    schema = ", ".join(f"`{n}` STRING" for n in lines.INCIDENT_FIELDS)
    parsed = data.select("file_name", "line_no", F.from_csv("text", schema, BACKSLASH_DIALECT).alias("f"))
    return parsed.select("file_name", "line_no", *[F.col(f"f.`{n}`").alias(n) for n in lines.INCIDENT_FIELDS])


def project_positional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields 4, 14, 26 and 27 of each incident line, counted from 0."""
    names = [f"f{i}" for i in range(28)]
    f = lines.parsed_lines(tables.raw_lines(spark, data_dir), names, prefix=lines.INCIDENT_PREFIX)
    return f.select(
        "file_name", "line_no", F.col("f4").alias("area"), F.col("f14").alias("field_14"),
        plain_double(F.col("f26")).alias("lat"), plain_double(F.col("f27")).alias("lon"),
    )


def parse_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station rows from the raw police-station file."""
    return stations_from_lines(tables.raw_lines(spark, data_dir)).select(
        "line_no", "x", "y", "fid", "division", "location", "prec"
    )


def raw_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, headers, empty, carriage-return, short and data lines."""
    flagged = lines.with_header_flags(tables.raw_lines(spark, data_dir))
    text = F.col("text")
    is_empty = ~F.col("is_header") & (text == "")
    is_data = ~F.col("is_header") & (text != "")
    short = is_data & (lines.field_count(text) < F.col("header_fields"))

    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        count_where(F.col("is_header")).alias("header_lines"),
        count_where(is_empty).alias("empty_lines"),
        count_where(F.col("line").endswith("\r")).alias("cr_lines"),
        count_where(short).alias("short_lines"),
        count_where(is_data).alias("data_lines"),
    )
