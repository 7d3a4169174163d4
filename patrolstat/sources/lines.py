"""Tables of raw CSV lines: header handling and field splitting.

A raw-lines table has one row per physical line of a source file:
``file_name``, ``line_no`` (from 0) and ``line``. Line 0 of each file is its
header. The dialect is comma-separated, a field may be wrapped in double
quotes, and a doubled quote inside stands for one quote. Fields are split by
Spark's CSV parser (``from_csv``) in the executors; no line goes through
Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patrolstat.operators.lookup import broadcast_if_small

# Options of Spark's CSV parser for the source dialect: comma, double quote
# as quote and as escape, whitespace kept as written, empty fields null.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# A comma and the CSV field after it: quoted (doubled quotes inside, possibly never closed) or bare.
# Lines get a comma in front, so that no match is empty and none is skipped.
FIELD_PATTERN = r',("(?:[^"]|"")*+(?:"|$)|[^,]*+)'

# Column names of the 28 fields of an incident file, in file order.
INCIDENT_FIELDS = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name",
    "rpt_dist_no", "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age",
    "vict_sex", "vict_descent", "premis_cd", "premis_desc", "weapon_used_cd",
    "weapon_desc", "status", "status_desc", "crm_cd_1", "crm_cd_2", "crm_cd_3",
    "crm_cd_4", "location", "cross_street", "lat", "lon",
)

# Column names of the six fields of the police-station file, in file order.
STATION_FIELDS = ("x", "y", "fid", "division", "location", "prec")

INCIDENT_PREFIX = "incidents_"
STATION_FILE = "police_stations.csv"

# Files whose headers are broadcast at most: header lines run to a few hundred
# bytes, so the broadcast table stays within tens of megabytes.
HEADER_ROWS_BOUND = 100_000


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def file_headers(raw: DataFrame) -> DataFrame:
    """``file_name, header, header_fields``: each file's line 0 without its carriage return, and its field count."""
    heads = raw.where(F.col("line_no") == 0).select("file_name", strip_cr(F.col("line")).alias("header"))
    return heads.dropDuplicates(["file_name"]).withColumn("header_fields", field_count(F.col("header")))


def with_header_flags(raw: DataFrame) -> DataFrame:
    """Add ``text`` (line without CR), ``header`` and ``is_header``.

    The per-file headers are a small table (one row per file); they are
    broadcast when bounded, so the lines are never shuffled by file, however
    much of the data one file holds.
    """
    headers = broadcast_if_small(file_headers(raw), HEADER_ROWS_BOUND)
    text = strip_cr(F.col("line"))
    return (
        raw.join(headers, "file_name", "left")
        .withColumn("text", text)
        .withColumn("is_header", F.coalesce(F.col("text") == F.col("header"), F.lit(False)))
    )


def drop_headers(raw: DataFrame) -> DataFrame:
    """Every line that is not a copy of its file's header, stored text kept."""
    return with_header_flags(raw).where(~F.col("is_header")).select("file_name", "line_no", "line")


def data_lines(raw: DataFrame, prefix: str | None = None, file_name: str | None = None) -> DataFrame:
    """Data lines: ``file_name, line_no, text`` with header copies and empty lines removed.

    ``prefix`` or ``file_name`` restrict the files; the test reaches the
    Parquet scan as a pushed filter.
    """
    if prefix is not None:
        raw = raw.where(F.col("file_name").startswith(prefix))
    if file_name is not None:
        raw = raw.where(F.col("file_name") == file_name)
    flagged = with_header_flags(raw)
    return flagged.where(~F.col("is_header") & (F.col("text") != "")).select(
        "file_name", "line_no", "text"
    )


def split_fields(text: Column, names: Sequence[str]) -> Column:
    """Split a CSV line into a struct of string fields named ``names``.

    Missing fields of a short line are null, fields beyond ``names`` are
    ignored, an empty field is null, and a quote that never closes runs to
    the end of the line.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(text, schema, CSV_DIALECT)


def split_all(text: Column) -> Column:
    """Every CSV field of a line as an array of text (quotes removed, empty as '')."""
    def unquote(field: Column) -> Column:
        inner = F.regexp_extract(field, r'^"((?:[^"]|"")*)"?$', 1)
        return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)

    return F.transform(_fields(text), unquote)


def field_count(text: Column) -> Column:
    """Number of CSV fields in a line (an empty line has none)."""
    return F.when(text == "", 0).otherwise(F.size(_fields(text)))


def _fields(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)


def parsed_lines(raw: DataFrame, names: Sequence[str], prefix: str | None = None,
                 file_name: str | None = None) -> DataFrame:
    """Data lines split into named text fields, with ``file_name`` and ``line_no``.

    Each line is parsed exactly once. The parsed record comes out of a
    one-element ``explode`` (a generator): later filters on its fields stay
    above it, where Catalyst would otherwise copy the whole parse into every
    pushed-down predicate and split each line several times.
    """
    lines = data_lines(raw, prefix=prefix, file_name=file_name)
    parsed = F.explode(F.array(split_fields(F.col("text"), names)))
    return lines.select("file_name", "line_no", parsed.alias("__f")).select(
        "file_name", "line_no", *[F.col(f"__f.`{n}`").alias(n) for n in names]
    )


def incident_fields(raw: DataFrame) -> DataFrame:
    """The 28 text fields of every data line of the incident files."""
    return parsed_lines(raw, INCIDENT_FIELDS, prefix=INCIDENT_PREFIX)


def station_fields(raw: DataFrame) -> DataFrame:
    """The six text fields of every data line of the police-station file."""
    return parsed_lines(raw, STATION_FIELDS, file_name=STATION_FILE)
