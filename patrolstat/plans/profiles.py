"""Profiles of the incident table: counts per code, premises, victim and place.

Every report is one scan feeding a two-phase aggregation (partial counts in
each task, a shuffle of one row per group and task, final counts), so a
group holding a large share of the rows costs no more than a small one.
Top-k reports rank the aggregated rows, never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import count_where, rows
from patrolstat.functions.codes import code_starts_with, located
from patrolstat.functions.dates import parse_date, with_parsed_dates, year_from_chars
from patrolstat.functions.daypart import part_of_day
from patrolstat.functions.text import collapse_spaces, fold_premises
from patrolstat.operators.ranking import top_k, top_k_per_group
from patrolstat.sources import tables

ARREST_STATUSES = ("AA", "JA")


def top_crime_types_by_area(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k most frequent crime codes of each area, ties to the smaller code."""
    counts = tables.incidents(spark, data_dir).groupBy("area", "crm_cd").agg(rows().alias("incidents"))
    ranked = top_k_per_group(counts, ["area"], [F.col("incidents").desc(), F.col("crm_cd").asc()], k)
    return ranked.select("area", "ranking", "crm_cd", "incidents")


def premises_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k premises texts (compared exactly) with the most incidents."""
    counts = (
        tables.incidents(spark, data_dir).where(F.col("premis_desc").isNotNull())
        .groupBy("premis_desc").agg(rows().alias("incidents"))
    )
    ranked = top_k(counts, [F.col("incidents").desc(), F.col("premis_desc").asc()], k)
    return ranked.select("ranking", "premis_desc", "incidents")


def premises_normalized_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premises after folding case and outer white space."""
    df = tables.incidents(spark, data_dir).where(F.col("premis_desc").isNotNull())
    per_text = df.groupBy("premis_desc").agg(rows().alias("n"))
    return (
        per_text.groupBy(fold_premises(F.col("premis_desc")).alias("premises"))
        .agg(F.sum("n").cast("bigint").alias("incidents"), F.count(F.lit(1)).cast("int").alias("variants"))
    )


def weapon_use_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: rows, rows recording a weapon, rows with a code starting with 1, and the weapon share."""
    df = tables.incidents(spark, data_dir)
    return (
        df.groupBy("area")
        .agg(
            rows().alias("incidents"),
            F.count("weapon_used_cd").alias("with_weapon"),
            count_where(code_starts_with("weapon_used_cd", "1")).alias("code_1"),
        )
        .withColumn("weapon_share", F.col("with_weapon") / F.col("incidents"))
    )


def victim_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year victim age bands; ages of 0 and below, or null, are unknown."""
    age = F.col("vict_age")
    band = F.when(age >= 1, (age - age % 10).cast("int"))
    return tables.incidents(spark, data_dir).groupBy(band.alias("age_band")).agg(rows().alias("incidents"))


def victim_profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per occurrence year, victim sex and victim descent (null kept as a value)."""
    df = with_parsed_dates(tables.incidents(spark, data_dir), {"occ": "date_occ"})
    return df.groupBy(F.year("occ").alias("year"), "vict_sex", "vict_descent").agg(rows().alias("incidents"))


def arrest_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: rows, adult or juvenile arrests (status AA or JA) and their share."""
    df = tables.incidents(spark, data_dir)
    return (
        df.groupBy("area")
        .agg(rows().alias("incidents"),
             count_where(F.col("status").isin(*ARREST_STATUSES)).alias("arrests"))
        .withColumn("arrest_share", F.col("arrests") / F.col("incidents"))
    )


def mocode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method code: rows listing it at least once, and all its mentions.

    Each row's list is reduced to its distinct codes with their repeat
    counts before the explode, so one row never emits a code twice.
    """
    codes = F.filter(F.split(F.col("mocodes"), r"\s+"), lambda x: x != "")
    df = tables.incidents(spark, data_dir).select(codes.alias("codes"))
    per_row = df.select(
        F.explode(
            F.transform(
                F.array_distinct("codes"),
                lambda c: F.struct(
                    c.alias("mocode"),
                    F.size(F.filter(F.col("codes"), lambda x: x == c)).alias("times"),
                ),
            )
        ).alias("m")
    )
    return per_row.groupBy(F.col("m.mocode").alias("mocode")).agg(
        rows().alias("incidents"), F.sum("m.times").cast("bigint").alias("mentions")
    )


def secondary_crime_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each crime code fills each of the four ranked slots."""
    df = tables.incidents(spark, data_dir).select("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")
    long = df.unpivot([], ["crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4"], "slot_name", "crm_cd")
    return (
        long.where(F.col("crm_cd").isNotNull())
        .select("crm_cd", F.substring("slot_name", 8, 1).cast("int").alias("slot"))
        .groupBy("crm_cd", "slot").agg(rows().alias("incidents"))
    )


def top_locations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k addresses with the most incidents after collapsing padding."""
    counts = (
        tables.incidents(spark, data_dir)
        .groupBy(collapse_spaces(F.col("location")).alias("address"))
        .agg(rows().alias("incidents"))
    )
    ranked = top_k(counts, [F.col("incidents").desc(), F.col("address").asc()], k)
    return ranked.select("ranking", "address", "incidents")


def hour_of_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per hour of occurrence (HHMM div 100); a null time is its own row."""
    t = F.col("time_occ")
    hour = ((t - t % 100) / 100).cast("int")
    return tables.incidents(spark, data_dir).groupBy(hour.alias("hour")).agg(rows().alias("incidents"))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO day of the week (1 = Monday) of the occurrence date."""
    df = with_parsed_dates(tables.incidents(spark, data_dir).select("date_occ"), {"occ": "date_occ"})
    return df.groupBy((F.weekday("occ") + 1).alias("weekday")).agg(rows().alias("incidents"))


def crime_code_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per (year, crime code) and the code's share of its year."""
    df = with_parsed_dates(tables.incidents(spark, data_dir).select("date_occ", "crm_cd"), {"occ": "date_occ"})
    counts = df.groupBy(F.year("occ").alias("year"), "crm_cd").agg(rows().alias("incidents"))
    year_total = F.sum("incidents").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("incidents") / year_total)


def grid_cell(c: str) -> Column:
    """The 0.01-degree cell of a coordinate; rounding is half away from zero."""
    return F.floor(F.round(F.col(c) * 10000) / 100).cast("int")


def location_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per 0.01-degree cell."""
    df = tables.incidents(spark, data_dir).where(located("lat", "lon"))
    return df.groupBy(grid_cell("lat").alias("lat_cell"), grid_cell("lon").alias("lon_cell")).agg(
        rows().alias("incidents")
    )


def area_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas spelled in more than one way, with the rows of each spelling."""
    counts = tables.incidents(spark, data_dir).groupBy("area", "area_name").agg(rows().alias("incidents"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("area"))
    return counts.withColumn("__n", spellings).where(F.col("__n") >= 2).drop("__n")


def default_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year (characters 7-10), rows at the placeholder-looking times 1200 and 1."""
    df = tables.incidents(spark, data_dir)
    t = F.col("time_occ")
    return (
        df.groupBy(year_from_chars("date_occ").alias("year"))
        .agg(
            rows().alias("incidents"),
            count_where(t == 1200).alias("at_noon"),
            count_where(t == 1).alias("at_0001"),
            count_where(t.isNull()).alias("null_time"),
        )
        .withColumn("default_share", (F.col("at_noon") + F.col("at_0001")) / F.col("incidents"))
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per source file and occurrence year; older years in the newer file are late."""
    df = tables.incidents(spark, data_dir)
    counts = df.groupBy("source_file", F.year(parse_date("date_occ")).alias("year")).agg(
        rows().alias("incidents")
    )
    late = F.coalesce(
        (F.col("source_file") == tables.INCIDENT_FILES[1]) & (F.col("year") < 2020), F.lit(False)
    )
    return counts.withColumn("late", late)


def premises_by_part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per premises text (exact) and part of the day (HHMM times).

    Shows whether the street report's daily pattern holds for other places.
    """
    df = tables.incidents(spark, data_dir).where(F.col("premis_desc").isNotNull())
    return df.groupBy("premis_desc", part_of_day("time_occ", encoding="hhmm").alias("part_of_day")).agg(
        rows().alias("incidents")
    )


def repeat_locations_by_year(spark: SparkSession, data_dir: str, min_years: int = 3) -> DataFrame:
    """Addresses (padding collapsed) with incidents in at least ``min_years`` occurrence years.

    Rows are first counted per (address, year), so an address holding many
    rows costs one partial row per task and year.
    """
    dated = with_parsed_dates(tables.incidents(spark, data_dir).select("location", "date_occ"),
                              {"occ": "date_occ"})
    d = dated.select(collapse_spaces(F.col("location")).alias("address"), F.year("occ").alias("year")).where(
        F.col("address").isNotNull()
    )
    per_year = d.groupBy("address", "year").agg(rows().alias("n"))
    return (
        per_year.groupBy("address")
        .agg(F.count(F.lit(1)).cast("int").alias("years"), F.sum("n").cast("bigint").alias("incidents"),
             F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .where(F.col("years") >= min_years)
    )


def premises_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per premises text and occurrence year: its share of the year's incidents and the change since the year before.

    Shares count rows with a premises text. Windows run over the aggregated
    (premises, year) counts, so no raw rows are gathered per premises.
    """
    dated = with_parsed_dates(tables.incidents(spark, data_dir).select("premis_desc", "date_occ"), {"occ": "date_occ"})
    counts = (
        dated.where(F.col("premis_desc").isNotNull())
        .groupBy("premis_desc", F.year("occ").alias("year"))
        .agg(rows().alias("incidents"))
    )
    share = F.col("incidents") / F.sum("incidents").over(Window.partitionBy("year"))
    with_share = counts.withColumn("share", share)
    prev = F.sum("share").over(Window.partitionBy("premis_desc").orderBy("year").rangeBetween(-1, -1))
    return with_share.withColumn("prev_share", prev).withColumn("share_change", F.col("share") - F.col("prev_share"))
