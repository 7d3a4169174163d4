"""Incidents by zip code and household income.

Incident coordinates are matched exactly to reverse-geocoding points. A
point resolves to a zip code only when its rows agree on one five-digit
prefix. The point and income tables are small fixed dimensions; they are
broadcast after a bounded size check, so the incident side is scanned once
and never shuffled for the lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import count_where
from patrolstat.functions.codes import located
from patrolstat.functions.dates import parse_date
from patrolstat.functions.text import money_whole, open_ended, zip5
from patrolstat.operators.lookup import broadcast_if_small
from patrolstat.session import stored
from patrolstat.sources import tables

EXTREME_ZIPS = 3


def resolve_points(revgeo: DataFrame) -> DataFrame:
    """``lat, lon, zip5, n_zip5`` per distinct point; zip5 only when unambiguous."""
    z = revgeo.select("lat", "lon", zip5(F.col("zip_code")).alias("z"))
    per_point = z.groupBy("lat", "lon").agg(
        F.count_distinct("z").cast("int").alias("n_zip5"), F.max("z").alias("__z")
    )
    return per_point.select(
        "lat", "lon", F.when(F.col("n_zip5") == 1, F.col("__z")).alias("zip5"), "n_zip5"
    )


def revgeo_zip5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct geocoded point with its single five-digit zip code, or null when none or conflicting."""
    return resolve_points(tables.revgeo(spark, data_dir)).select("lat", "lon", "zip5", "n_zip5")


def incident_zips(incidents: DataFrame, revgeo: DataFrame, cols: list[str]) -> DataFrame:
    """Incident rows whose point resolves, with its ``zip5``."""
    points = broadcast_if_small(resolve_points(revgeo).where(F.col("zip5").isNotNull()).select("lat", "lon", "zip5"))
    return incidents.select("lat", "lon", *cols).join(points, ["lat", "lon"], "inner")


def incidents_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per resolved five-digit zip code, matched by exact coordinates."""
    z = incident_zips(tables.incidents(spark, data_dir), tables.revgeo(spark, data_dir), [])
    return z.groupBy("zip5").agg(F.count(F.lit(1)).alias("incidents"))


def income_amounts_of(income: DataFrame) -> DataFrame:
    m = F.col("estimated_median_income")
    return income.select(
        "zip_code", "community", money_whole(m).alias("median_income"), open_ended(m).alias("open_ended")
    )


def income_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income rows with the money text read as whole dollars and an open-ended flag."""
    return income_amounts_of(tables.income(spark, data_dir))


def zip_income(income: DataFrame) -> DataFrame:
    """``zip_code, median_income``: the largest readable income of each zip."""
    return income_amounts_of(income).groupBy("zip_code").agg(F.max("median_income").alias("median_income"))


def zip_income_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every income zip code with its largest readable income and its incident count."""
    counts = incidents_by_zip(spark, data_dir).select(
        F.col("zip5").cast("int").alias("zip_code"), "incidents"
    )
    inc = zip_income(tables.income(spark, data_dir))
    return inc.join(counts, "zip_code", "left").select(
        "zip_code", "median_income", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def descent_by_income_extremes(spark: SparkSession, data_dir: str, year: int = 2015,
                               k: int = EXTREME_ZIPS) -> DataFrame:
    """Victim descent counts in the k richest and k poorest zips for one year."""
    inc = tables.incidents(spark, data_dir)
    inc = inc.where(
        (F.year(parse_date("date_occ")) == year) & F.col("vict_descent").isNotNull()
    )
    rows = stored(
        incident_zips(inc, tables.revgeo(spark, data_dir), ["vict_descent"])
        .groupBy(F.col("zip5").cast("int").alias("zip_code"), "vict_descent")
        .agg(F.count(F.lit(1)).alias("n")), "descent_by_zip")
    incomes = broadcast_if_small(zip_income(tables.income(spark, data_dir)).where(F.col("median_income").isNotNull()))
    zips = rows.select("zip_code").distinct().join(incomes, "zip_code", "inner")
    high_rank = F.row_number().over(Window.orderBy(F.col("median_income").desc(), F.col("zip_code").asc()))
    low_rank = F.row_number().over(Window.orderBy(F.col("median_income").asc(), F.col("zip_code").asc()))
    ranked = zips.withColumns({"__h": high_rank, "__l": low_rank})
    groups = ranked.where((F.col("__h") <= k) | (F.col("__l") <= k)).select(
        "zip_code", F.when(F.col("__h") <= k, "high").otherwise("low").alias("income_group")
    )
    return (
        rows.join(broadcast_if_small(groups), "zip_code", "inner")
        .groupBy("income_group", "vict_descent")
        .agg(F.sum("n").alias("victims"))
    )


def unmatched_coordinates_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, located rows whose coordinates equal no reverse-geocoding point."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select("area", "lat", "lon")
    points = broadcast_if_small(
        tables.revgeo(spark, data_dir).select("lat", "lon").distinct().withColumn("__hit", F.lit(1))
    )
    j = inc.join(points, ["lat", "lon"], "left")
    return (
        j.groupBy("area")
        .agg(F.count(F.lit(1)).alias("located"),
             count_where(F.col("__hit").isNull()).alias("unmatched"))
        .withColumn("unmatched_share", F.col("unmatched") / F.col("located"))
    )


def income_by_area(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per area, the household income of the zip codes its incidents fall in.

    Each incident whose point resolves to a zip with a readable income
    contributes that zip's income: ``matched`` rows, ``zips`` distinct zip
    codes, their ``mean_income`` over rows and an approximate row-weighted
    ``median_income``.
    """
    rows = incident_zips(tables.incidents(spark, data_dir), tables.revgeo(spark, data_dir), ["area"])
    incomes = broadcast_if_small(
        zip_income(tables.income(spark, data_dir)).where(F.col("median_income").isNotNull())
    )
    j = rows.withColumn("zip_code", F.col("zip5").cast("int")).join(incomes, "zip_code", "inner")
    return j.groupBy("area").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_distinct("zip_code").alias("zips"),
        F.avg("median_income").alias("mean_income"),
        F.percentile_approx("median_income", 0.5, accuracy).alias("median_income"),
    )
