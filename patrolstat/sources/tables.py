"""Load the project tables from a folder of Parquet datasets.

Each table is ``<data_dir>/<name>.parquet``. Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan of every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INCIDENT_FILES = ("incidents_2010_2019", "incidents_2020_present")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incidents")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def income(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "income")


def revgeo(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "revgeo")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")
