"""Data-quality audits of the incident table.

Audits that look at whole rows (duplicates, versions of a report number)
group by the row's values; grouping treats nulls as equal, and partial
aggregation collapses repeats inside each task before the shuffle. Audits
that profile columns compute every measure in one pass and unpivot the
single result row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions.aggregates import count_where
from patrolstat.functions.codes import not_null_island
from patrolstat.functions.dates import parse_date, year_from_chars
from patrolstat.session import run_folder
from patrolstat.sources import tables

BLANK = r"^\s*$"

# Forms a date may be written in, tested in this order; the first match wins.
DATE_FORMS = (
    ("standard", r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)$"),
    ("padded", r"^\s|\s$"),
    ("short", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("iso", r"^\d{4}-\d{2}-\d{2}(T.*)?$"),
)

REASONS = ("bad_date", "bad_time", "no_location", "reported_before_occurred")


def record_columns(df: DataFrame) -> list[str]:
    """The columns that identify a record: all but ``source_file``."""
    return [c for c in df.columns if c != "source_file"]


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct record with its copies and sorted source files.

    Rows are first counted per (record, source file) by an ordinary hash
    aggregation, which spills to disk under memory pressure; only then are
    the files of each record listed, so a list never holds more entries than
    there are source files.
    """
    cols = record_columns(df)
    # Copies of a record share its report number: one shuffle by it serves both aggregations.
    per_file = df.repartition("dr_no").groupBy(*cols, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(*cols).agg(
        F.sum("n").cast("bigint").alias("copies"),
        F.sort_array(F.collect_list("source_file")).alias("source_files"),
    )


def dedupe_incidents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the distinct records as a Parquet table and return it."""
    path = out or run_folder(spark, "dedupe_incidents")
    records = dedupe(tables.incidents(spark, data_dir))
    records.write.mode("errorifexists").parquet(path)
    return spark.read.schema(records.schema).parquet(path)


def duplicate_report_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on two or more rows, their distinct versions and files.

    Rows first collapse to (dr_no, record) with partial aggregation, then to
    dr_no, so no report number ever gathers its rows into one list.
    """
    df = tables.incidents(spark, data_dir)
    cols = record_columns(df)
    versions = df.repartition("dr_no").groupBy(*cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("source_file").alias("f_lo"),
        F.max("source_file").alias("f_hi"),
    )
    per_report = versions.groupBy("dr_no").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        (F.min("f_lo") != F.max("f_hi")).alias("in_both_files"),
    )
    return per_report.where(F.col("n_rows") >= 2).select(
        "dr_no", "n_rows", "n_versions", F.coalesce("in_both_files", F.lit(False)).alias("in_both_files")
    )


def cross_file_overlap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report year, report numbers in both files and on several rows."""
    df = tables.incidents(spark, data_dir)
    per_report = df.groupBy("dr_no").agg(
        F.min(year_from_chars("date_rptd")).alias("year"),
        (F.min("source_file") != F.max("source_file")).alias("both"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per_report.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        count_where(F.col("both")).alias("in_both"),
        count_where(F.col("rows") >= 2).alias("repeated"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """``column, nulls, blanks, zeros`` for every column, in one pass."""
    aggs, rows = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        is_number = isinstance(field.dataType, T.NumericType)
        aggs.append(count_where(c.isNull()).alias(f"n{i}"))
        blank = c.isNotNull() & c.rlike(BLANK) if is_text else F.lit(False)
        aggs.append(count_where(blank).alias(f"b{i}"))
        zero = F.coalesce(c == 0, F.lit(False)) if is_number else F.lit(False)
        aggs.append(count_where(zero).alias(f"z{i}"))
        rows.append(F.struct(F.lit(field.name).alias("column"), F.col(f"n{i}").alias("nulls"),
                             F.col(f"b{i}").alias("blanks"), F.col(f"z{i}").alias("zeros")))
    one = df.agg(*aggs)
    return one.select(F.inline(F.array(*rows)))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident column: null values, blank texts and numeric zeros."""
    return column_profile(tables.incidents(spark, data_dir))


def date_form(c: F.Column) -> F.Column:
    label = F.when(c.isNull(), "null")
    for name, pattern in DATE_FORMS:
        label = label.when(c.rlike(pattern), name)
    return label.otherwise("other")


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident rows per written form of the occurrence date."""
    df = tables.incidents(spark, data_dir)
    return df.groupBy(date_form(F.col("date_occ")).alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def incident_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fields of each source file and of their union without (0, 0) rows."""
    df = tables.incidents(spark, data_dir)
    fields = len(df.columns) - 1
    first, second = tables.INCIDENT_FILES

    one = df.agg(
        count_where(F.col("source_file") == first).alias("a"),
        count_where(F.col("source_file") == second).alias("b"),
        count_where(not_null_island("lat", "lon")).alias("f"),
    )
    rows = [
        F.struct(F.lit(first).alias("dataset"), F.col("a").alias("rows")),
        F.struct(F.lit(second).alias("dataset"), F.col("b").alias("rows")),
        F.struct(F.lit("filtered").alias("dataset"), F.col("f").alias("rows")),
    ]
    return one.select(F.inline(F.array(*rows))).withColumn("columns", F.lit(fields).cast("int"))


def with_reasons(df: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted validity rules a row breaks (empty when clean)."""
    occ, rptd = parse_date("date_occ"), parse_date("date_rptd")
    t = F.col("time_occ")
    lat, lon = F.col("lat"), F.col("lon")
    checks = [
        ("bad_date", occ.isNull()),
        ("bad_time", t.isNull() | (t < 0) | (t > 2359) | (t % 100 > 59)),
        ("no_location", lat.isNull() | lon.isNull() | (lat == 0) | (lon == 0)),
        ("reported_before_occurred", F.coalesce(rptd < occ, F.lit(False))),
    ]
    flags = [F.when(cond, F.lit(name)) for name, cond in sorted(checks)]
    return df.withColumn("reasons", F.array_compact(F.array(*flags)))


def validate_incidents(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Split rows into a clean table and a quarantine table with reasons.

    ``clean`` holds the rows without reasons, with the incidents' own columns;
    ``quarantine`` the others with their reasons. Returns the quarantined rows.
    """
    path = out or run_folder(spark, "validate_incidents")
    checked = with_reasons(tables.incidents(spark, data_dir))
    sound = F.size("reasons") == 0
    checked.where(sound).drop("reasons").write.mode("errorifexists").parquet(f"{path}/clean")
    checked.where(~sound).write.mode("errorifexists").parquet(f"{path}/quarantine")
    written = spark.read.schema(checked.schema).parquet(f"{path}/quarantine")
    return written.select("dr_no", "source_file", "status", "reasons")


def approx_distinct_reports_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct report numbers per report year."""
    df = tables.incidents(spark, data_dir)
    return df.groupBy(year_from_chars("date_rptd").alias("year")).agg(
        F.approx_count_distinct("dr_no", rsd).cast("double").alias("approx_reports")
    )


def approx_frequent_crime_codes(spark: SparkSession, data_dir: str, share: float = 0.01,
                                tracked: int = 10_000) -> DataFrame:
    """Crime codes on at least ``share`` of the rows, from a frequent-items sketch.

    The sketch is built per task and merged, so memory stays bounded by
    ``tracked`` items however many rows there are. At most 1/share codes
    can reach the share; the cut sits a tenth of the share below it to
    absorb the sketch's error.
    """
    k = int(1 / share) + 1
    df = tables.incidents(spark, data_dir)
    one = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(crm_cd, {k}, {tracked})").alias("top"),
    )
    items = one.select("n", F.explode("top").alias("t")).select(
        "n", F.col("t.item").alias("crm_cd"), F.col("t.count").cast("double").alias("approx_incidents")
    )
    return items.where(
        F.col("crm_cd").isNotNull() & (F.col("approx_incidents") >= 0.9 * share * F.col("n"))
    ).select("crm_cd", "approx_incidents")
