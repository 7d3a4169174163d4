"""How incidents change from year to year: lasting places, shifted levels, late reports still to come.

All three reports count incidents per month or cell first. What follows works on
those counts, whose number depends on the calendar and the map, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolstat.functions.aggregates import rows
from patrolstat.functions.codes import located
from patrolstat.functions.dates import with_parsed_dates
from patrolstat.operators.ranking import top_k_per_group
from patrolstat.plans.profiles import grid_cell
from patrolstat.session import stored
from patrolstat.sources import tables

BUSY_CELLS = 100
MIN_MONTHS = 12


def month_number(date: str) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def first_day(month: str) -> Column:
    """The first day of a month given by its number."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def hotspot_persistence(spark: SparkSession, data_dir: str, cells: int = BUSY_CELLS) -> DataFrame:
    """Per year: incidents in the busiest cells of the year before, against those in the year's own busiest cells."""
    inc = tables.incidents(spark, data_dir).where(located("lat", "lon")).select("lat", "lon", "date_occ")
    cell = ["lat_cell", "lon_cell"]
    counts = stored(with_parsed_dates(inc, {"date": "date_occ"}).groupBy(
        F.year("date").alias("year"), grid_cell("lat").alias("lat_cell"), grid_cell("lon").alias("lon_cell")).agg(
        rows().alias("n")), "yearly_cells")
    busy = top_k_per_group(counts, ["year"], [F.col("n").desc(), *[F.col(c).asc() for c in cell]], cells)
    own = busy.groupBy("year").agg(F.sum("n").alias("best"))
    before = busy.select((F.col("year") + 1).alias("year"), *cell, F.lit(True).alias("was_busy"))
    caught = F.sum(F.when(F.col("was_busy"), F.col("n")).otherwise(0))
    years = counts.join(before, ["year", *cell], "left").groupBy("year").agg(F.sum("n").alias("incidents"), caught.alias("caught"))
    followed = own.select((F.col("year") + 1).alias("year"))
    return years.join(own, "year").join(followed, "year", "left_semi").select(
        "year", "incidents", "caught", "best", (F.col("caught") / F.col("best")).alias("ratio"))


def level_shifts(spark: SparkSession, data_dir: str, months: int = MIN_MONTHS) -> DataFrame:
    """Per area and crime code: the month that best splits its history into two levels, and their means.

    Each part has at least ``months`` months; months without incidents count as 0.
    With k of n months and s of t incidents before a split, the squared differences
    shrink by (n*s - k*t)^2 / (n*k*(n-k)). The part that differs between splits is
    computed in decimals, so that equal splits tie exactly and the earlier one wins.
    """
    inc = with_parsed_dates(tables.incidents(spark, data_dir).select("area", "crm_cd", "date_occ"), {"date": "date_occ"})
    counts = stored(inc.groupBy("area", "crm_cd", month_number("date").alias("month")).agg(rows().alias("n")), "code_months")
    extent = counts.agg(F.min("month").alias("first"), (F.max("month") - F.min("month") + 1).alias("n_months"))
    every = F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n_months") - 1))
    calendar = counts.select("area", "crm_cd").distinct().crossJoin(F.broadcast(extent)).select("*", every.alias("month"))
    history = Window.partitionBy("area", "crm_cd")
    filled = calendar.join(counts, ["area", "crm_cd", "month"], "left").withColumns({
        "total": F.coalesce(F.sum("n").over(history), F.lit(0)),
        "before": F.coalesce(F.sum("n").over(history.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "k": F.col("month") - F.col("first")})
    k, rest = F.col("k"), F.col("n_months") - F.col("k")
    gap = (F.col("n_months") * F.col("before") - k * F.col("total")).cast("decimal(13,0)")
    splits = filled.where((k >= months) & (rest >= months)).withColumn("gain", gap * gap / (k * rest).cast("decimal(11,0)"))
    means = F.struct("month", (F.col("before") / k).alias("mean_before"),
                     ((F.col("total") - F.col("before")) / rest).alias("mean_after"))
    best = splits.groupBy("area", "crm_cd").agg(F.max_by(means, F.struct("gain", -F.col("month"))).alias("best"))
    return best.select("area", "crm_cd", "best.*").select(
        "area", "crm_cd", first_day("month").alias("shift_month"), "mean_before", "mean_after")


def expected_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: incidents reported by the last month, the final number to expect, and what came in all the same.

    Factor d tells how much months grow when reports d months late are added,
    learned from all months that are old enough. A month is expected to grow by
    the factors it has not had time for.
    """
    inc = tables.incidents(spark, data_dir).select("date_occ", "date_rptd")
    dated = with_parsed_dates(inc, {"occurred": "date_occ", "reported": "date_rptd"})
    late = F.greatest(month_number("reported") - month_number("occurred"), F.lit(0))
    counts = stored(dated.groupBy(month_number("occurred").alias("month"), late.alias("delay")).agg(rows().alias("n")), "month_delays")
    aged = counts.crossJoin(F.broadcast(counts.agg(F.max("month").alias("last")))).withColumn("age", F.col("last") - F.col("month"))

    # Reports with delay e of a month of age g are in the divisors of factors e + 1 to g.
    n = F.col("n")
    steps = F.array(*[F.struct(d.alias("d"), known.alias("known"), new.alias("new")) for d, known, new in (
        (F.col("delay"), F.lit(0), n), (F.col("delay") + 1, n, F.lit(0)), (F.col("age") + 1, -n, F.lit(0)))])
    changes = aged.where("delay <= age").select(F.inline(steps)).groupBy("d").agg(F.sum("known").alias("known"), F.sum("new").alias("new"))
    known = changes.select("d", "new", F.sum("known").over(Window.orderBy("d")).alias("known"))
    factor = F.when(F.col("known") > 0, (F.col("known") + F.col("new")) / F.col("known")).otherwise(1.0)
    growth = known.select("d", F.product(factor).over(Window.orderBy(F.desc("d"))).alias("growth"))

    on_time = F.sum(F.when(F.col("delay") <= F.col("age"), n).otherwise(0))
    months = aged.groupBy("month", (F.col("age") + 1).alias("d")).agg(on_time.alias("reported"), F.sum("n").alias("actual"))
    return months.join(growth, "d", "left").select(
        first_day("month").alias("month"), "reported", (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected"), "actual")
