"""A version of the incident table that can be published without singling out a victim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.dates import parse_date
from patrolstat.operators.lookup import broadcast_if_small
from patrolstat.session import run_folder, stored
from patrolstat.sources import tables

MIN_REPORTS = 5
HIDDEN = "*"


def safe_forms(reports: DataFrame, least: int = MIN_REPORTS) -> DataFrame:
    """(person, public): the form in which each kind of person in ``reports`` (person, dr_no) can be published.

    ``person`` is a struct (year, area, age_band, sex, descent). A form is safe
    when at least ``least`` report numbers have it among those not released
    before: first as given, then without descent, then also without sex and age.
    Kinds that stay unsafe are left out.
    """
    person = F.col("person")
    no_descent = person.withField("descent", F.lit(HIDDEN))
    forms = (person, no_descent, no_descent.withField("sex", F.lit(HIDDEN)).withField("age_band", F.lit(None).cast("int")))
    left, released = stored(reports.distinct(), "release_reports"), None
    for form in forms:
        shown = left.withColumn("public", form)
        safe = stored(shown.groupBy("public").agg(F.count_distinct("dr_no").alias("n")).where(F.col("n") >= least).select("public"),
                      "release_forms")
        safe = broadcast_if_small(safe)
        kinds = shown.select("person", "public").distinct().join(safe, "public", "left_semi").select("person", "public")
        released = kinds if released is None else released.unionByName(kinds)
        left = stored(shown.join(safe, "public", "left_anti").select("person", "dr_no"), "release_reports")
    return released


def release_anonymous_incidents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write and return the incidents that can be published: year, area, age band, sex and descent, with the crime code.

    Every combination of the first five belongs to at least five report numbers.
    """
    path = out or run_folder(spark, "release_anonymous_incidents")
    band = F.when(F.col("vict_age") > 0, F.floor(F.col("vict_age") / 10).cast("int") * 10)
    person = F.struct(F.year(parse_date("date_occ")).alias("year"), "area", band.alias("age_band"),
                      F.col("vict_sex").alias("sex"), F.col("vict_descent").alias("descent"))
    inc = tables.incidents(spark, data_dir).select(person.alias("person"), "dr_no", "crm_cd")
    forms = broadcast_if_small(stored(safe_forms(inc.select("person", "dr_no")), "release_kinds"))
    rows = inc.join(forms, "person").select("public.*", "crm_cd")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
