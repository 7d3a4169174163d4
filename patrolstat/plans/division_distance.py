"""Distance of weapon incidents from the station of their police division.

Incidents whose weapon code starts with '1' are joined to the station that
serves their area and measured by the WGS-84 geodesic distance. The station
table is a small dimension: it is broadcast after a bounded size check, so
the incident side is never shuffled for the join, and the per-division mean
and count come out of one two-phase aggregation.

Two forms exist. The km report joins every station of a precinct (two
stations, two rows), drops only (0, 0) and leaves out unmatched rows. The
miles report works from the raw CSV lines, keeps one station per precinct
(the last line wins), drops a row when either coordinate is zero, and keeps
unmatched incidents in one null-division group whose distance is infinite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.codes import code_starts_with, located, not_null_island
from patrolstat.functions.dates import trimmed_int, year_from_chars
from patrolstat.functions.daypart import part_of_day
from patrolstat.functions.geodesic import with_geodesic_km, with_geodesic_miles
from patrolstat.operators.lookup import broadcast_if_small, last_per_key
from patrolstat.functions.text import plain_double
from patrolstat.session import stored
from patrolstat.sources import lines, tables

WEAPON_PREFIX = "1"


def weapon_incidents(incidents: DataFrame, prefix: str = WEAPON_PREFIX, zero: str = "both") -> DataFrame:
    """Incidents with a weapon code starting with ``prefix`` and a usable place.

    ``zero='both'`` drops (0, 0) only; ``zero='either'`` drops a row when
    either coordinate is zero or null.
    """
    keep = not_null_island("lat", "lon") if zero == "both" else located("lat", "lon")
    return incidents.where(keep & code_starts_with("weapon_used_cd", prefix))


def joined_distances_km(incidents: DataFrame, stations: DataFrame, extra: list[str] | None = None,
                        prefix: str = WEAPON_PREFIX) -> DataFrame:
    """Weapon incidents joined to every station of their area, with ``distance``."""
    keep = ["area", "lat", "lon"] + list(extra or [])
    inc = weapon_incidents(incidents, prefix).select(*keep)
    st = broadcast_if_small(stations.select("prec", "division", "x", "y"))
    joined = inc.join(st, inc["area"] == st["prec"], "inner")
    return with_geodesic_km(joined, "lat", "lon", "y", "x", out="distance")


def distance_by_division_km(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """``DIVISION, average_distance, incidents_total`` for non-null divisions."""
    d = joined_distances_km(incidents, stations)
    return (
        d.where(F.col("division").isNotNull())
        .groupBy(F.col("division").alias("DIVISION"))
        .agg(F.avg("distance").alias("average_distance"), F.count(F.lit(1)).alias("incidents_total"))
    )


def division_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division: weapon-1 incidents joined to every station of their area and their mean distance in km."""
    return distance_by_division_km(tables.incidents(spark, data_dir), tables.stations(spark, data_dir))


def weapon_distance_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The km report split by part of the day (HHMM times) instead of by division."""
    inc = tables.incidents(spark, data_dir).withColumn("part_of_day", part_of_day("time_occ", encoding="hhmm"))
    d = joined_distances_km(inc, tables.stations(spark, data_dir), extra=["part_of_day"])
    return (
        d.where(F.col("division").isNotNull())
        .groupBy("part_of_day")
        .agg(F.avg("distance").alias("average_distance"), F.count(F.lit(1)).alias("incidents_total"))
    )


def division_distance_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The km report split by the year written in characters 7-10 of date_occ."""
    inc = tables.incidents(spark, data_dir).withColumn("year", year_from_chars("date_occ"))
    d = joined_distances_km(inc, tables.stations(spark, data_dir), extra=["year"])
    return (
        d.where(F.col("division").isNotNull())
        .groupBy("division", "year")
        .agg(F.avg("distance").alias("average_distance"), F.count(F.lit(1)).alias("incidents_total"))
    )


def approx_median_distance_by_division(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate lower median of the km distances per division.

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges them, so a division holding a third of all rows costs no more
    memory than a small one. The summary returns a data value whose rank is
    within 1/accuracy of the middle.
    """
    d = joined_distances_km(tables.incidents(spark, data_dir), tables.stations(spark, data_dir))
    return (
        d.where(F.col("division").isNotNull())
        .groupBy(F.col("division").alias("DIVISION"))
        .agg(
            F.percentile_approx("distance", 0.5, accuracy).alias("median_km"),
            F.count("distance").alias("n"),
        )
        .where(F.col("n") > 0)
    )


def incident_points_from_lines(raw: DataFrame) -> DataFrame:
    """AREA, Weapon Used Cd, LAT and LON of incident data lines, by position."""
    f = lines.incident_fields(raw)
    return f.select(
        trimmed_int(F.col("area")).alias("area"),
        F.col("weapon_used_cd").alias("weapon_text"),
        plain_double(F.col("lat")).alias("lat"),
        plain_double(F.col("lon")).alias("lon"),
    )


def stations_from_lines(raw: DataFrame) -> DataFrame:
    """Typed station rows of the police-station file, with their ``line_no``."""
    f = lines.station_fields(raw)
    return f.select(
        "line_no",
        plain_double(F.col("x")).alias("x"),
        plain_double(F.col("y")).alias("y"),
        trimmed_int(F.col("fid")).alias("fid"),
        "division",
        "location",
        trimmed_int(F.col("prec")).alias("prec"),
    )


def distance_by_division_miles(incident_points: DataFrame, station_rows: DataFrame,
                               prefix: str = WEAPON_PREFIX) -> DataFrame:
    """``division, mean_distance, total_incidents`` with one station per precinct.

    Unmatched incidents, and those whose station has no division, form the
    null group; an unmatched incident counts distance +infinity.
    """
    inc = incident_points.where(
        located("lat", "lon") & F.coalesce(F.col("weapon_text").startswith(prefix), F.lit(False))
    )
    one_per_prec = last_per_key(station_rows.select("prec", "line_no", "division", "x", "y"),
                                "prec", "line_no")
    st = broadcast_if_small(one_per_prec.select("prec", "division", "x", "y"))
    joined = inc.join(st, inc["area"] == st["prec"], "left")
    d = with_geodesic_miles(joined, "lat", "lon", "y", "x", out="distance")
    d = d.withColumn(
        "distance",
        F.when(F.col("prec").isNull(), F.lit(float("inf"))).otherwise(F.col("distance")),
    )
    return d.groupBy("division").agg(
        F.avg("distance").alias("mean_distance"), F.count(F.lit(1)).alias("total_incidents")
    )


def division_distance_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division from the raw lines: one station per precinct, mean distance in miles, misses in a null group."""
    raw = tables.raw_lines(spark, data_dir)
    stations = stored(stations_from_lines(raw.where(F.col("file_name") == lines.STATION_FILE)), "station_lines")
    return distance_by_division_miles(incident_points_from_lines(raw), stations)
