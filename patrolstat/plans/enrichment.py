"""Completed and normalised forms of the incident table: lookups joined, places recovered, codes split off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.codes import located
from patrolstat.functions.dates import parse_date
from patrolstat.functions.geodesic import distance_km
from patrolstat.functions.text import collapse_spaces
from patrolstat.operators.lookup import broadcast_if_small
from patrolstat.plans.stations import INCIDENT_KEYS, stations_last_wins
from patrolstat.plans.writes import write_by_year
from patrolstat.plans.zipcodes import resolve_points, zip_income
from patrolstat.session import run_folder, stored
from patrolstat.sources import tables

# Kinds of code, each with its column and the column that describes it.
CODE_COLUMNS = {
    "area": ("area", "area_name"),
    "crime": ("crm_cd", "crm_cd_desc"),
    "premises": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
    "status": ("status", "status_desc"),
}


def with_lookups(incidents: DataFrame, stations: DataFrame, revgeo: DataFrame, income: DataFrame) -> DataFrame:
    """``incidents``, all columns and rows, with date, station, distance, zip code and household income.

    Every lookup has one row for each key before it is joined, so none adds or
    drops incidents, and misses are null.
    """
    station = broadcast_if_small(stations_last_wins(stations).select(
        F.col("prec").alias("area"), "division", F.col("y").alias("__lat"), F.col("x").alias("__lon")))
    points = broadcast_if_small(resolve_points(revgeo.withColumn("zip_code", F.trim("zip_code"))).where(
        "lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon", "zip5"))
    incomes = broadcast_if_small(zip_income(income).select(F.col("zip_code").alias("__zip"), "median_income"))
    km = distance_km("lat", "lon", "__lat", "__lon")
    joined = incidents.join(station, "area", "left").join(points, ["lat", "lon"], "left").withColumn(
        "__zip", F.col("zip5").cast("int")).join(incomes, "__zip", "left")
    return joined.withColumns({"occ_date": parse_date("date_occ"), "distance_km": F.when(located("lat", "lon"), km)}).select(
        *incidents.columns, "occ_date", "division", "distance_km", "zip5", "median_income")


def enrich_incidents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every incident with all its lookups, partitioned by year of occurrence, and return the new columns."""
    path = out or run_folder(spark, "enrich_incidents")
    read = [tables.read_table(spark, data_dir, name) for name in ("incidents", "stations", "revgeo", "income")]
    rows = with_lookups(*read)
    write_by_year(rows, path)
    written = spark.read.schema(T.StructType([*rows.schema.fields, T.StructField("year", T.IntegerType())])).parquet(path)
    return written.select(*INCIDENT_KEYS, "occ_date", "division", "distance_km", "zip5", "median_income")


def recover_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A location for every incident without usable coordinates: its address's most common one, else its district's mean.

    Places are counted per address before the most common one is chosen, so no
    address gathers its rows anywhere.
    """
    address = F.upper(collapse_spaces(F.col("location")))
    inc = tables.incidents(spark, data_dir).select(*INCIDENT_KEYS, "rpt_dist_no", "lat", "lon", address.alias("address"))
    known = inc.where(located("lat", "lon"))
    lost = inc.where(~located("lat", "lon")).drop("lat", "lon")
    counted = known.where("address <> ''").groupBy("address", "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    usual = counted.groupBy("address").agg(
        F.min_by(F.struct("lat", "lon"), F.struct(-F.col("n"), "lat", "lon")).alias("usual"))
    centre = known.groupBy("rpt_dist_no").agg(F.struct(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).alias("centre"))
    joined = lost.join(usual, "address", "left").join(broadcast_if_small(stored(centre, "district_centres")), "rpt_dist_no", "left")
    method = F.when(F.col("usual").isNotNull(), "address").when(F.col("centre").isNotNull(), "district").otherwise("none")
    place = F.coalesce("usual", "centre")
    return joined.select(*INCIDENT_KEYS, method.alias("method"), place["lat"].alias("new_lat"), place["lon"].alias("new_lon"))


def code_lookups(incidents: DataFrame) -> DataFrame:
    """(kind, code, description, descriptions, incidents): each code with its most common description."""
    entries = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(code).cast("string").alias("code"),
                                 F.col(text).alias("description")) for kind, (code, text) in CODE_COLUMNS.items()])
    counted = incidents.select(F.inline(entries)).where("code IS NOT NULL").groupBy("kind", "code", "description").agg(
        F.count(F.lit(1)).alias("n"))
    order = F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), "description"))
    return counted.groupBy("kind", "code").agg(
        F.min_by("description", order).alias("description"), F.count("description").alias("descriptions"),
        F.sum("n").alias("incidents"))


def split_incident_codes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write a lookup table for each kind of code and the incidents without descriptions; return all lookups.

    ``lookups/kind=<kind>`` holds the codes of a kind, ``incidents`` the narrow rows.
    """
    path = out or run_folder(spark, "split_incident_codes")
    inc = tables.incidents(spark, data_dir)
    lookups = code_lookups(inc)
    lookups.repartition("kind").write.partitionBy("kind").parquet(f"{path}/lookups")
    inc.drop(*[text for _, text in CODE_COLUMNS.values()]).write.parquet(f"{path}/incidents")
    return read_lookups(spark, path)


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """All lookup tables under ``path`` as one."""
    schema = "code string, description string, descriptions long, incidents long, kind string"
    return spark.read.schema(schema).parquet(f"{path}/lookups").select("kind", "code", "description", "descriptions", "incidents")


def described_incidents(spark: SparkSession, path: str) -> DataFrame:
    """The narrow incidents under ``path`` with each code's most common description joined back."""
    rows, lookups = spark.read.parquet(f"{path}/incidents"), read_lookups(spark, path)
    for kind, (code, text) in CODE_COLUMNS.items():
        own = lookups.where(F.col("kind") == kind).select(F.col("code").alias("__code"), F.col("description").alias(text))
        rows = rows.join(broadcast_if_small(own), rows[code].cast("string") == F.col("__code"), "left").drop("__code")
    return rows
