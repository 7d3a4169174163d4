"""Incidents per part of the day.

The street report keeps premises exactly equal to 'STREET' and labels each
time. ``encoding='minutes'`` is the report's long-standing definition, which
compares the stored HHMM value with minute bounds; ``encoding='hhmm'``
converts the time to minutes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.codes import code_starts_with
from patrolstat.functions.dates import trimmed_int, with_parsed_dates
from patrolstat.functions.daypart import part_of_day
from patrolstat.sources import lines, tables

STREET = "STREET"


def street_daypart(df: DataFrame, *, encoding: str, time_col: str = "time_occ",
                   premises_col: str = "premis_desc", sort: bool = True) -> DataFrame:
    """``PartOfDay, count`` over rows whose premises equal 'STREET' exactly."""
    counted = (
        df.where(F.col(premises_col) == STREET)
        .select(part_of_day(time_col, encoding=encoding).alias("PartOfDay"))
        .groupBy("PartOfDay")
        .count()
    )
    return counted.orderBy(F.col("count").desc(), "PartOfDay") if sort else counted


def street_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day, the stored time compared with minute bounds; largest first."""
    return street_daypart(tables.incidents(spark, data_dir), encoding="minutes")


def street_daypart_counts_hhmm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day with the time read as HHMM; largest first."""
    return street_daypart(tables.incidents(spark, data_dir), encoding="hhmm")


def street_lines(raw: DataFrame) -> DataFrame:
    """TIME OCC and Premis Desc of incident data lines, taken by position."""
    fields = lines.parsed_lines(raw, lines.INCIDENT_FIELDS[:16], prefix=lines.INCIDENT_PREFIX)
    return fields.select(trimmed_int(F.col("time_occ")).alias("time_occ"), "premis_desc")


def street_daypart_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street incidents per part of the day straight from the raw incident lines, fields by position."""
    return street_daypart(street_lines(tables.raw_lines(spark, data_dir)), encoding="minutes",
                          sort=False)


def daypart_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of all premises per area and part of the day (HHMM times)."""
    df = tables.incidents(spark, data_dir)
    return (
        df.select("area", part_of_day("time_occ", encoding="hhmm").alias("part_of_day"))
        .groupBy("area", "part_of_day")
        .agg(F.count(F.lit(1)).alias("incidents"))
    )


def weapon_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part of the day: incidents, with a weapon, and with a code starting with 1."""
    df = tables.incidents(spark, data_dir)
    return (
        df.select(
            part_of_day("time_occ", encoding="hhmm").alias("part_of_day"),
            F.col("weapon_used_cd").isNotNull().cast("int").alias("w"),
            code_starts_with("weapon_used_cd", "1").cast("int").alias("c1"),
        )
        .groupBy("part_of_day")
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("w").cast("bigint").alias("with_weapon"),
            F.sum("c1").cast("bigint").alias("code_1"),
        )
    )


def area_daypart_shift(spark: SparkSession, data_dir: str, years: int = 5) -> DataFrame:
    """Per area and part of the day (HHMM times), its share of the first and last ``years`` years and the change.

    One pass counts incidents per area, part and year; the rest works on
    those few rows. Rows without a readable date are left out.
    """
    dated = with_parsed_dates(tables.incidents(spark, data_dir).select("area", "time_occ", "date_occ"),
                              {"day": "date_occ"})
    counts = dated.groupBy("area", part_of_day("time_occ", encoding="hhmm").alias("part_of_day"),
                           F.year("day").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    everything, area = Window.partitionBy(), Window.partitionBy("area")
    in_first = F.col("year") < F.min("year").over(everything) + years
    in_last = F.col("year") > F.max("year").over(everything) - years
    marked = counts.select("area", "part_of_day", F.when(in_first, F.col("n")).otherwise(0).alias("first"),
                           F.when(in_last, F.col("n")).otherwise(0).alias("last"))
    sums = marked.groupBy("area", "part_of_day").agg(F.sum("first").alias("first_incidents"),
                                                     F.sum("last").alias("last_incidents"))
    shares = {f"{p}_share": F.try_divide(F.col(f"{p}_incidents"), F.sum(f"{p}_incidents").over(area))
              for p in ("first", "last")}
    return sums.withColumns(shares).where("first_incidents + last_incidents > 0").withColumn(
        "change", F.col("last_share") - F.col("first_share"))
