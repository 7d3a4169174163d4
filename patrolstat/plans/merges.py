"""One current record per report number, kept while incident files are published again.

A store is a folder with two tables:

* ``lines``: every data line of the files applied so far. Its partition
  ``outcome=accepted`` holds the 28 text fields of good lines, the partition
  ``outcome=rejected`` is the quarantine for damaged ones, with their text.
* ``current/<run>``: for each report number the fields of its last version.

Applying a file only appends its lines. A line is known by its file and number, so
a file applied twice, or files applied in another order, give the same records. A
file name stands for one content; a corrected file comes under a new name.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.dates import trimmed_int
from patrolstat.session import run_folder
from patrolstat.sources import lines, tables

ACCEPTED, REJECTED = "accepted", "rejected"
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
FIELDS = [name for name in lines.INCIDENT_FIELDS if name != "dr_no"]
LINES_SCHEMA = "dr_no bigint, file_name string, line_no bigint, text string, " + ", ".join(
    f"{name} string" for name in FIELDS) + ", outcome string"


def judged_lines(raw: DataFrame) -> DataFrame:
    """Every incident data line with its fields and ``outcome``.

    A line is rejected when it has fewer fields than its file's header or its
    report number is no whole number. Only rejected lines keep their ``text``.
    """
    flagged = lines.with_header_flags(raw.where(F.col("file_name").startswith(lines.INCIDENT_PREFIX)))
    text = F.col("text")
    split = F.struct(lines.split_fields(text, lines.INCIDENT_FIELDS).alias("f"), lines.field_count(text).alias("n"))
    parsed = flagged.where(~F.col("is_header") & (text != "")).select(
        "file_name", "line_no", "text", "header_fields", F.explode(F.array(split)).alias("p"))
    number = F.when(F.col("p.f.dr_no").rlike(WHOLE_NUMBER), F.trim("p.f.dr_no").try_cast("bigint"))
    good = number.isNotNull() & (F.col("p.n") >= F.coalesce("header_fields", F.lit(len(lines.INCIDENT_FIELDS))))
    return parsed.select(
        F.when(good, number).alias("dr_no"), "file_name", "line_no", F.when(~good, text).alias("text"),
        *[F.nullif(F.col(f"p.f.{name}"), F.lit("")).alias(name) for name in FIELDS],
        F.when(good, ACCEPTED).otherwise(REJECTED).alias("outcome"))


def apply_files(raw: DataFrame, store: str) -> None:
    """Add the incident files in ``raw`` (file_name, line_no, line) to the store, each line parsed once."""
    judged_lines(raw).write.mode("append").partitionBy("outcome").parquet(f"{store}/lines")


def _stored_lines(spark: SparkSession, store: str, outcome: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(f"{store}/lines").where(F.col("outcome") == outcome).drop("outcome")


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine: each rejected line once."""
    return _stored_lines(spark, store, REJECTED).select("file_name", "line_no", "text").distinct()


def current_records(spark: SparkSession, store: str) -> DataFrame:
    """Per report number: all fields of its last version, where it stands, and its ``versions``.

    The last version has the last file name, then the highest line number. Both
    aggregations reduce a report to one row in each task before any shuffle;
    lines are told apart before they are counted, spread over all tasks.
    """
    records = _stored_lines(spark, store, ACCEPTED).drop("text")
    last = records.groupBy("dr_no").agg(F.max_by(
        F.struct("file_name", "line_no", *FIELDS), F.struct("file_name", "line_no")).alias("last"))
    versions = records.select("dr_no", "file_name", "line_no").distinct().groupBy("dr_no").agg(
        F.count(F.lit(1)).alias("versions"))
    return last.join(versions, "dr_no").select("dr_no", "last.*", "versions")


def write_current(spark: SparkSession, store: str) -> DataFrame:
    """Write the current records as a new table of the store and return it."""
    records = current_records(spark, store)
    path = f"{store}/current/{uuid.uuid4().hex}"
    records.write.parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def merge_incident_files(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per report number: where its current version stands, its area and status, and all its versions."""
    store = out or run_folder(spark, "merge_incident_files")
    apply_files(tables.raw_lines(spark, data_dir), store)
    return write_current(spark, store).select(
        "dr_no", "file_name", "line_no", trimmed_int(F.col("area")).alias("area"), "status", "versions")
