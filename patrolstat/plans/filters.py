"""Row filters over the incident table and a repeatable preview.

Each filter is a predicate that Catalyst pushes into the Parquet scan where
the format allows (equality and null tests); the rest run in the same
code-generated stage as the scan. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.codes import code_starts_with, located, not_null_island
from patrolstat.sources import tables

KEYS = ["dr_no", "source_file", "status"]
PREVIEW_ROWS = 20


def street_premises_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose premises text is exactly STREET."""
    df = tables.incidents(spark, data_dir)
    return df.where(F.col("premis_desc") == "STREET").select(*KEYS, "time_occ", "premis_desc")


def weapon_prefix_rows(spark: SparkSession, data_dir: str, prefix: str = "1") -> DataFrame:
    """Rows whose weapon code, written in decimal, starts with ``prefix``."""
    df = tables.incidents(spark, data_dir)
    return df.where(code_starts_with("weapon_used_cd", prefix)).select(*KEYS, "weapon_used_cd")


def null_island_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows not placed at (0, 0); rows whose test is unknown are dropped too."""
    df = tables.incidents(spark, data_dir)
    return df.where(not_null_island("lat", "lon")).select(*KEYS, "lat", "lon")


def zero_coordinate_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose latitude and longitude are both known and non-zero."""
    df = tables.incidents(spark, data_dir)
    return df.where(located("lat", "lon")).select(*KEYS, "lat", "lon")


def preview_first_rows(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows by report number, source file and status (null first).

    A sort with a limit runs as a per-task top-n and one small merge.
    """
    df = tables.incidents(spark, data_dir).select(
        *KEYS, "date_occ", "area", "premis_desc", "weapon_used_cd", "lat", "lon"
    )
    return df.orderBy(F.col("dr_no").asc(), F.col("source_file").asc(), F.col("status").asc_nulls_first()).limit(n)
