"""Busiest months of each year.

Two readings of one question. ``top_months_row_number`` types year and month
as integers and keeps exactly three months a year, breaking ties by the
earlier month. ``top_months_rank`` keeps year and month as the text written
in the date and uses RANK, so ties can keep more than three rows; it is
expressed in SQL over a named view. Both also run straight from the raw
CSV lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.dates import month_chars, month_from_chars, year_chars, year_from_chars
from patrolstat.operators.ranking import top_k_per_group
from patrolstat.sources import lines, tables

TOP_MONTHS = 3

# Months by incidents within their year, equal counts sharing a rank; year and month stay text.
# ``{view}`` names a temporary view with a ``date_occ`` text column; ``:k`` is the last rank kept.
TOP_MONTHS_RANK_SQL = """
WITH written AS (
    SELECT substring(date_occ, 7, 4) AS year_text, substring(date_occ, 1, 2) AS month_text FROM {view}
),
monthly AS (
    SELECT year_text, month_text, count(*) AS incidents FROM written GROUP BY ALL
),
placed AS (
    SELECT *, rank() OVER busiest AS place FROM monthly
    WINDOW busiest AS (PARTITION BY year_text ORDER BY incidents DESC)
)
SELECT year_text AS Year, month_text AS Month, incidents AS crime_total, place AS ranking
FROM placed WHERE place <= :k ORDER BY Year, ranking
"""


def top_months(df: DataFrame, k: int = TOP_MONTHS, ties: str = "row_number") -> DataFrame:
    """Top-k months per year from a ``date_occ`` text column.

    ``ties='row_number'``: integer Year and Month, exactly k rows a year,
    ties to the earlier month (null first). ``ties='rank'``: text Year and
    Month, RANK semantics.
    """
    if ties == "row_number":
        keyed = df.select(
            year_from_chars("date_occ").alias("Year"), month_from_chars("date_occ").alias("Month")
        )
        order = [F.col("crime_total").desc(), F.col("Month").asc_nulls_first()]
    else:
        keyed = df.select(year_chars("date_occ").alias("Year"), month_chars("date_occ").alias("Month"))
        order = [F.col("crime_total").desc()]
    counts = keyed.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("crime_total"))
    ranked = top_k_per_group(counts, ["Year"], order, k, ties=ties)
    return ranked.select("Year", "Month", "crime_total", "ranking").orderBy("Year", "ranking")


def top_months_sql(spark: SparkSession, df: DataFrame, k: int = TOP_MONTHS) -> DataFrame:
    """The RANK form of the report written in SQL over a temporary view."""
    view = f"incident_dates_{uuid.uuid4().hex[:12]}"
    df.select("date_occ").createOrReplaceTempView(view)
    return spark.sql(TOP_MONTHS_RANK_SQL.format(view=view), args={"k": k})


def incident_dates_from_lines(raw: DataFrame) -> DataFrame:
    """DATE OCC text of every incident data line, read as CSV with its header."""
    return lines.parsed_lines(raw, lines.INCIDENT_FIELDS[:3], prefix=lines.INCIDENT_PREFIX).select(
        "date_occ"
    )


def top_months_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest three months of each year: integer year and month, one row per rank, ties to the earlier month."""
    return top_months(tables.incidents(spark, data_dir), ties="row_number")


def top_months_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ranking third or better in their year, ties sharing a rank, year and month as written (SQL over a view)."""
    return top_months_sql(spark, tables.incidents(spark, data_dir))


def top_months_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row-per-rank busiest months computed from the raw incident CSV lines."""
    return top_months(incident_dates_from_lines(tables.raw_lines(spark, data_dir)), ties="row_number")


def top_months_rank_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL RANK form of the busiest months computed from the raw incident CSV lines."""
    return top_months_sql(spark, incident_dates_from_lines(tables.raw_lines(spark, data_dir)))
