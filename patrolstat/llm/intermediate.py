"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patrolstat.session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: computed once, and safe from lost executors."""
    folder = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
