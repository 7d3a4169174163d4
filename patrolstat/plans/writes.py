"""Writing the incident table partitioned by year of occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.dates import parse_date
from patrolstat.session import run_folder
from patrolstat.sources import tables


def write_by_year(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``year`` of its occurrence date.

    Dynamic partition overwrite replaces only the years present in ``df``,
    so a rerun replaces its partitions instead of adding to them and leaves
    other years alone. A null year goes to Spark's default partition.
    """
    with_year = df.withColumn("year", F.year(parse_date("date_occ")))
    (
        with_year.hint("rebalance", "year").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(path)
    )


def rows_per_partition(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows in each year partition of a table written by ``write_by_year``."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).groupBy(F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def partitioned_incident_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the incidents partitioned by occurrence year; return rows per partition."""
    path = out or run_folder(spark, "partitioned_incident_write")
    incidents = tables.incidents(spark, data_dir)
    write_by_year(incidents, path)
    written = T.StructType([*incidents.schema.fields, T.StructField("year", T.IntegerType())])
    return rows_per_partition(spark, path, written)
