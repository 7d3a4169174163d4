"""Incidents and the police stations that serve them.

Stations are a small dimension: joins broadcast them after a bounded size
check. Reports that need the nearest station work per distinct incident
point and join the answer back, so distance work grows with the number of
places, not with the number of rows. The per-place answers are broadcast
back when their count is bounded; beyond the bound the join is a shuffle
join whose hot places adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import count_where
from patrolstat.functions.codes import code_starts_with, located
from patrolstat.functions.dates import with_parsed_dates
from patrolstat.functions.geodesic import chord_km, distance_km, distance_miles
from patrolstat.operators.lookup import broadcast_if_small, last_per_key
from patrolstat.operators.nearest import nearest_station, two_nearest_stations
from patrolstat.operators.proximity import candidates_within_limits
from patrolstat.session import run_folder, stored
from patrolstat.sources import tables

INCIDENT_KEYS = ("dr_no", "source_file", "status")
HISTOGRAM_CAP_KM = 20
ROUNDING_KM = 1e-9


def incidents_with_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (incident row, station) pair with area = prec; both keys kept."""
    inc = tables.incidents(spark, data_dir).select(*INCIDENT_KEYS, "area", "lat", "lon")
    st = broadcast_if_small(tables.stations(spark, data_dir).select("prec", "fid", "division", "y", "x"))
    return inc.join(st, inc["area"] == st["prec"], "inner")


def stations_last_wins(stations: DataFrame) -> DataFrame:
    """One station per precinct: the highest fid (the later file row) wins."""
    return last_per_key(stations.select("prec", "fid", "division", "x", "y"), "prec", "fid")


def station_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station per precinct, the highest fid winning."""
    return stations_last_wins(tables.stations(spark, data_dir)).select("prec", "fid", "division", "x", "y")


def incidents_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident with its precinct's station; a miss is null division, infinite miles."""
    inc = tables.incidents(spark, data_dir).select(*INCIDENT_KEYS, "area", "lat", "lon")
    st = broadcast_if_small(stations_last_wins(tables.stations(spark, data_dir)))
    j = inc.join(st, inc["area"] == st["prec"], "left")
    miles = F.when(F.col("prec").isNull(), F.lit(float("inf"))).otherwise(
        distance_miles("lat", "lon", "y", "x")
    )
    return j.select(*INCIDENT_KEYS, "area", "division", miles.alias("distance_miles"))


def nearest_station_within_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest station among those serving the incident's own area.

    The choice depends only on (area, lat, lon): it is made once per distinct
    place and joined back, so repeated places cost one distance each.
    """
    inc = tables.incidents(spark, data_dir).select(*INCIDENT_KEYS, "area", "lat", "lon")
    st = broadcast_if_small(tables.stations(spark, data_dir).select("prec", "fid", "division", "y", "x"))
    places = inc.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("area", "lat", "lon").distinct()
    cand = places.join(st, places["area"] == st["prec"], "inner").withColumn(
        "distance_km", distance_km("lat", "lon", "y", "x")
    )
    order = F.when(F.col("distance_km").isNotNull(), F.struct("distance_km", "fid"))
    best = cand.groupBy("area", "lat", "lon").agg(
        F.min_by(F.struct("fid", "division", "distance_km"), order).alias("b")
    ).where(F.col("b").isNotNull())
    best = stored(best.select("area", "lat", "lon", "b.fid", "b.division", "b.distance_km"), "nearest_within_area")
    best = broadcast_if_small(best)
    return inc.join(best, ["area", "lat", "lon"], "inner").select(
        *INCIDENT_KEYS, "area", "fid", "division", "distance_km"
    )


def _station_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stations(spark, data_dir).select(
        "fid", "prec", F.col("y").alias("s_lat"), F.col("x").alias("s_lon")
    )


def nearest_station_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each located incident row, the nearest station of all, ties to the smaller fid."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select(
        *INCIDENT_KEYS, "area", "lat", "lon"
    )
    best = nearest_station(inc, _station_points(spark, data_dir), keep=["prec"],
                           work_dir=run_folder(spark, "nearest_station_any"))
    return inc.join(broadcast_if_small(best), ["lat", "lon"], "inner").select(
        *INCIDENT_KEYS, "area", "fid", "prec", "distance_km"
    )


def area_station_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area, located rows whose nearest station serves another area."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select("area", "lat", "lon")
    best = nearest_station(inc, _station_points(spark, data_dir), keep=["prec"],
                           work_dir=run_folder(spark, "area_station_mismatch"))
    j = inc.join(broadcast_if_small(best.select("lat", "lon", "prec")), ["lat", "lon"], "inner")
    other = F.coalesce(F.col("prec") != F.col("area"), F.lit(True))
    return (
        j.groupBy("area")
        .agg(F.count(F.lit(1)).alias("located"),
             count_where(other).alias("nearest_other"))
        .withColumn("share", F.col("nearest_other") / F.col("located"))
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with incidents but no station, and precincts with no incidents."""
    area_counts = tables.incidents(spark, data_dir).groupBy("area").agg(F.count(F.lit(1)).alias("incidents"))
    precs = tables.stations(spark, data_dir).where(F.col("prec").isNotNull()).select("prec").distinct()
    no_station = area_counts.join(precs, area_counts["area"] == precs["prec"], "left_anti").select(
        F.lit("area_without_station").alias("kind"), F.col("area").alias("id"), "incidents"
    )
    no_incidents = precs.join(area_counts, precs["prec"] == area_counts["area"], "left_anti").select(
        F.lit("station_without_incidents").alias("kind"), F.col("prec").alias("id"),
        F.lit(0).cast("bigint").alias("incidents"),
    )
    return no_station.unionByName(no_incidents)


def distance_histogram_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per division, located incidents per whole km from its station (20 = 20 km or more)."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select("area", "lat", "lon")
    st = broadcast_if_small(
        tables.stations(spark, data_dir).where(F.col("division").isNotNull()).select("prec", "division", "y", "x")
    )
    j = inc.join(st, inc["area"] == st["prec"], "inner")
    bucket = F.least(F.floor(distance_km("lat", "lon", "y", "x")), F.lit(HISTOGRAM_CAP_KM)).cast("int")
    return j.groupBy("division", bucket.alias("km_bucket")).agg(F.count(F.lit(1)).alias("incidents"))


def station_workload_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year of occurrence: incidents of its area and the share with a weapon-1 code.

    Stations join their area's incidents (a precinct with two stations counts
    its incidents for each); years come from the trimmed occurrence date.
    """
    inc = with_parsed_dates(
        tables.incidents(spark, data_dir).select("area", "date_occ", "weapon_used_cd"), {"occ": "date_occ"}
    )
    counts = inc.groupBy("area", F.year("occ").alias("year")).agg(
        F.count(F.lit(1)).alias("incidents"),
        count_where(code_starts_with("weapon_used_cd", "1")).alias("code_1"),
    )
    st = broadcast_if_small(tables.stations(spark, data_dir).select("fid", "prec", "division"))
    j = counts.join(st, counts["area"] == st["prec"], "inner")
    return j.select("fid", "prec", "division", "year", "incidents", "code_1",
                    (F.col("code_1") / F.col("incidents")).alias("code_1_share"))


def station_closure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the incidents nearest to it, and how much farther the next station would be for them.

    Incidents are counted per place first; distances are computed once for each place.
    """
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon"))
    places = stored(inc.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")), "incident_places")
    near = two_nearest_stations(places, _station_points(spark, data_dir), run_folder(spark, "station_closure_impact"))
    n = F.col("n")
    per_station = places.join(near, ["lat", "lon"]).groupBy("fid").agg(
        F.sum("n").alias("incidents"), (F.sum(n * F.col("distance_km")) / F.sum("n")).alias("mean_km"),
        (F.sum(n * F.col("next_km")) / F.sum("n")).alias("next_mean_km"),
        F.sum(n * (F.col("next_km") - F.col("distance_km"))).alias("extra_km"))
    return tables.stations(spark, data_dir).select("fid", "division").join(per_station, "fid", "left").select(
        "fid", "division", F.coalesce("incidents", F.lit(0)).alias("incidents"), "mean_km", "next_mean_km",
        F.coalesce("extra_km", F.lit(0.0)).alias("extra_km"))


def savings_by_site(places: DataFrame, stations: DataFrame, sites: DataFrame) -> DataFrame:
    """For each site (lat, lon), how many incidents it is nearer to than every station, and the km it saves them.

    ``places`` (lat, lon, n) counts the incidents of each place; ``stations`` has
    fid, s_lat and s_lon. A place meets only the sites in the cells around it that
    its distance to the nearest station calls for, and geodesics are computed only
    where the straight line is no longer than that. Distances that differ by less
    than a micrometre are equal. Without stations nothing is saved.
    """
    spark = places.sparkSession
    near = nearest_station(places, stations, keep=[], work_dir=run_folder(spark, "savings_by_site"))
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    limits = places.join(near, ["lat", "lon"]).select("lat", "lon", "n", F.col("distance_km").alias("limit_km")).repartition(
        spread, "lat", "lon")
    sites = sites.select("lat", "lon").distinct()
    pairs = candidates_within_limits(limits, sites.select(F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon")))
    pairs = pairs.where(chord_km("lat", "lon", "near_lat", "near_lon") <= F.col("limit_km"))
    gains = pairs.select("near_lat", "near_lon", "n", (
        F.col("limit_km") - distance_km("lat", "lon", "near_lat", "near_lon")).alias("gain"))
    gains = gains.groupBy(F.col("near_lat").alias("lat"), F.col("near_lon").alias("lon")).agg(
        F.sum(F.when(F.col("gain") > ROUNDING_KM, F.col("n"))).alias("incidents"),
        F.sum(F.when(F.col("gain") > ROUNDING_KM, F.col("n") * F.col("gain"))).alias("saved_km"))
    return sites.join(gains, ["lat", "lon"], "left").select(
        "lat", "lon", F.coalesce("incidents", F.lit(0)).alias("incidents"), F.coalesce("saved_km", F.lit(0.0)).alias("saved_km"))


def new_station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per geocoded place, the incidents that a new station there would be nearest to, and the km it would save them."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon"))
    places = stored(inc.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")), "incident_places")
    return savings_by_site(places, _station_points(spark, data_dir), tables.read_table(spark, data_dir, "revgeo"))
