"""Series of crimes: incidents of one kind that follow each other closely in place and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.codes import located
from patrolstat.functions.dates import with_parsed_dates
from patrolstat.functions.geodesic import distance_km
from patrolstat.operators.components import components_of_chains
from patrolstat.operators.proximity import candidates_around, with_close_cell
from patrolstat.session import run_folder, stored
from patrolstat.sources import tables

SERIES_KM = 0.2
SERIES_DAYS = 7
# Runs meet in spans of this many days and cells of this many times the distance; they affect only speed.
SPAN_DAYS = 28
CELLS = 4


def with_runs(events: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """``events`` with the run of each: ``run`` is its first date, and ``begins`` is true for one event of each run.

    A run is a stretch of events that agree in ``keys``, with at most ``days``
    between neighbours.
    """
    group = Window.partitionBy(*keys).orderBy("date")
    pause = F.datediff("date", F.lag("date").over(group))
    begins = events.withColumn("begins", pause.isNull() | (pause > days))
    return begins.withColumn("run", F.max(F.when(F.col("begins"), F.col("date"))).over(group))


def neighbouring_runs(runs: DataFrame, km: float, days: int) -> DataFrame:
    """(crm_cd, low, near_low) for runs (crm_cd, lat, lon, first, last, low) with events within ``km`` and ``days``.

    Two runs have such events exactly when one begins between the other's first
    day and ``days`` after its last: inside a run no pause is longer than ``days``.
    So a run meets at most one run of each place around it.
    """
    def span(day: Column) -> Column:
        return F.floor(F.unix_date(day) / SPAN_DAYS)

    end = F.date_add("last", days)
    begun = runs.select("crm_cd", "lat", "lon", "first", "low", span(F.col("first")).alias("span"))
    going = runs.select("crm_cd", F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), F.col("first").alias("near_first"),
                        end.alias("near_end"), F.col("low").alias("near_low"),
                        F.explode(F.sequence(span(F.col("first")), span(end))).alias("span"))
    met = candidates_around(begun, going, km, ["crm_cd", "span"], CELLS).where(
        "first BETWEEN near_first AND near_end AND low <> near_low")
    return met.withColumn("km", distance_km("lat", "lon", "near_lat", "near_lon")).where(F.col("km") <= km).select(
        "crm_cd", "low", "near_low")


def linked_reports(incidents: DataFrame, km: float = SERIES_KM, days: int = SERIES_DAYS) -> DataFrame:
    """One row for each report of ``incidents`` (crm_cd, dr_no, lat, lon, date) that has links.

    Reports with the same crime code are linked when a row of one lies within
    ``km`` and ``days`` of a row of the other. ``first_dr_no`` is the smallest
    number that links lead to; ``first_date`` and ``last_date`` are the report's own.

    All places of a small cell lie within ``km``, so each run of a cell is linked
    as a whole and stands behind its smallest number. Only links between such
    runs are searched for, and a report with rows in several runs links them too.
    """
    cell = ["crm_cd", "band", "column"]
    place = [*cell, "lat", "lon"]
    whole, stay = Window.partitionBy(*cell, "run"), Window.partitionBy(*place, "run")
    grouped = with_runs(with_close_cell(incidents, km), cell, days).withColumns(
        {"low": F.min("dr_no").over(whole), "high": F.max("dr_no").over(whole)})
    placed = stored(with_runs(grouped, place, days).withColumn("last", F.max("date").over(stay)).select(
        "crm_cd", "dr_no", "lat", "lon", "date", "low", (F.col("low") < F.col("high")).alias("shared"),
        F.when(F.col("begins"), F.col("last")).alias("last")), "series_events")
    runs = placed.where("last IS NOT NULL").select("crm_cd", "lat", "lon", F.col("date").alias("first"), "last", "low")

    own = Window.partitionBy("crm_cd", "dr_no")
    reports = stored(placed.select(
        "crm_cd", "dr_no", "low", F.min("low").over(own).alias("id"), F.max("shared").over(own).alias("shared"),
        F.min("date").over(own).alias("first_date"), F.max("date").over(own).alias("last_date")).distinct(), "series_reports")
    links = neighbouring_runs(runs, km, days).select("crm_cd", F.col("low").alias("a"), F.col("near_low").alias("b")).unionByName(
        reports.where("low <> id").select("crm_cd", F.col("low").alias("a"), F.col("id").alias("b")))
    found = reports.where("low = id").join(components_of_chains(links, ["crm_cd"]), ["crm_cd", "id"], "left")
    return found.where("shared OR component IS NOT NULL").select(
        "crm_cd", "dr_no", F.coalesce("component", "id").alias("first_dr_no"), "first_date", "last_date")


def crime_series(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write each linked report with its series, and return one row per series with its size and dates."""
    path = out or run_folder(spark, "crime_series")
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select("crm_cd", "dr_no", "lat", "lon", "date_occ")
    linked = linked_reports(with_parsed_dates(inc, {"date": "date_occ"}).drop("date_occ"))
    linked.write.parquet(path)
    return spark.read.schema(linked.schema).parquet(path).groupBy("crm_cd", "first_dr_no").agg(
        F.count(F.lit(1)).alias("reports"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
