"""Counts over time: months, years, reporting delay, trends.

Dates are read by ``parse_date`` (three accepted forms, bad text null).
Windowed comparisons (previous year, three-month moving average) run on the
aggregated counts with range frames over a month or year index, so missing
months count as zero without generating a calendar, and the window shuffle
carries one row per area and month rather than raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import count_where, rows
from patrolstat.functions.dates import with_parsed_dates
from patrolstat.operators.ranking import top_k_per_group
from patrolstat.sources import tables


def with_occurrence_date(df: DataFrame) -> DataFrame:
    """Rows whose occurrence date reads, with it as ``occ_date``."""
    return with_parsed_dates(df, {"occ_date": "date_occ"})


def monthly_counts_of(df: DataFrame) -> DataFrame:
    d = with_occurrence_date(df)
    return d.groupBy(F.year("occ_date").alias("year"), F.month("occ_date").alias("month")).agg(
        rows().alias("incidents")
    )


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per year and month of occurrence; unreadable dates left out."""
    return monthly_counts_of(tables.incidents(spark, data_dir))


def yearly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and year of occurrence."""
    d = with_occurrence_date(tables.incidents(spark, data_dir))
    return d.groupBy("area", F.year("occ_date").alias("year")).agg(rows().alias("incidents"))


def area_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = with_occurrence_date(tables.incidents(spark, data_dir))
    return d.groupBy("area", F.year("occ_date").alias("year"), F.month("occ_date").alias("month")).agg(
        rows().alias("incidents")
    )


def top_months_by_area(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Three busiest months of each area and year, ties to the earlier month."""
    counts = area_month_counts(spark, data_dir)
    ranked = top_k_per_group(counts, ["area", "year"], [F.col("incidents").desc(), F.col("month").asc()], k)
    return ranked.select("area", "year", "month", "incidents", "ranking")


def with_delay(df: DataFrame) -> DataFrame:
    """Rows whose two dates read, with ``delay_days`` from occurrence to report."""
    d = with_parsed_dates(df, {"occ_date": "date_occ", "rptd_date": "date_rptd"})
    return d.withColumn("delay_days", F.datediff("rptd_date", "occ_date"))


def reporting_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per occurrence year: rows, mean and largest days from occurrence to report."""
    d = with_delay(tables.incidents(spark, data_dir))
    return d.groupBy(F.year("occ_date").alias("year")).agg(
        rows().alias("incidents"),
        F.avg("delay_days").alias("mean_delay_days"),
        F.max("delay_days").alias("max_delay_days"),
    )


def late_reports(spark: SparkSession, data_dir: str, min_days: int = 365) -> DataFrame:
    """Incident rows reported more than ``min_days`` after they occurred."""
    d = with_delay(tables.incidents(spark, data_dir))
    return d.where(F.col("delay_days") > min_days).select(
        "dr_no", "source_file", "status", "occ_date", "rptd_date", "delay_days"
    )


def year_over_year_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per area and year against the same area's previous year and the relative change."""
    counts = yearly_counts_by_area(spark, data_dir)
    prev_year = Window.partitionBy("area").orderBy("year").rangeBetween(-1, -1)
    prev = F.sum("incidents").over(prev_year)
    return counts.withColumn("prev_incidents", prev.cast("bigint")).withColumn(
        "change",
        F.when(F.col("prev_incidents").isNotNull(),
               (F.col("incidents") - F.col("prev_incidents")) / F.col("prev_incidents")),
    )


def rolling_three_month_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's count and the mean over it and the two calendar months before."""
    counts = area_month_counts(spark, data_dir).withColumn(
        "__m", F.col("year") * 12 + F.col("month") - 1
    )
    frame = Window.partitionBy("area").orderBy("__m").rangeBetween(-2, 0)
    return counts.withColumn("rolling_mean", F.sum("incidents").over(frame) / 3.0).drop("__m")


def late_report_share_by_area(spark: SparkSession, data_dir: str, min_days: int = 30) -> DataFrame:
    """Per area and occurrence year: rows with both dates readable, and the share reported late.

    A report is late when it comes more than ``min_days`` after the incident.
    """
    d = with_delay(tables.incidents(spark, data_dir).select("area", "date_occ", "date_rptd"))
    return (
        d.groupBy("area", F.year("occ_date").alias("year"))
        .agg(rows().alias("incidents"), count_where(F.col("delay_days") > min_days).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("incidents"))
    )
