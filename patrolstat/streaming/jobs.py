"""Streaming forms of the reports.

Each job reads a table folder as a file stream, keeps its progress and its
aggregation state in a checkpoint under the shared work folder, and writes
its result so that a stop and restart neither loses nor double-counts rows:

* aggregates run in complete mode and each micro-batch overwrites the
  result table with the full, checkpointed state (an idempotent write);
* the line ingest gives every micro-batch a folder of its table; a batch that
  runs again replaces its folder, so every line lands exactly once.

No watermark is set: a report late by years must still count, and the
state is one row per group (months, parts of the day, divisions), bounded
by the calendar and the code lists rather than by the data volume. The
static side of a stream-static join (file headers, stations) is read when
a query starts, so files added later are seen after the next start.

``start_*`` functions return the running query: with ``every=None`` it
processes what has arrived and stops (an available-now trigger), with
``every='1 minute'`` it keeps running on that schedule. ``run_*`` functions
start, wait and return the current result table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patrolstat.functions.daypart import part_of_day
from patrolstat.functions.dates import parse_date, trimmed_int
from patrolstat.operators.lookup import broadcast_if_small
from patrolstat.plans.division_distance import distance_by_division_km
from patrolstat.plans.raw_files import typed_incident_lines
from patrolstat.session import path_exists, run_folder
from patrolstat.sources import lines


def _layout(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Where table ``name`` lives under ``folder``, as a path and reader options.

    ``<folder>/<name>.parquet`` may be a folder of part files (read as it
    is), or the table may be single files named ``<name>.parquet`` anywhere
    under ``folder`` (the top one, and further batches in sub-folders).
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        files = []
    if files and not all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return path, {}
    return folder, {"pathGlobFilter": f"{name}.parquet", "recursiveFileLookup": "true"}


def table_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``folder`` in either layout."""
    path, options = _layout(spark, folder, name)
    return spark.read.options(**options).parquet(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over table ``name`` under ``folder``.

    New files are picked up by later micro-batches: part files added to the
    table's folder, or further ``<name>.parquet`` files in sub-folders.
    """
    path, options = _layout(spark, folder, name)
    schema = spark.read.options(**options).parquet(path).schema
    reader = spark.readStream.schema(schema).options(**options)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _overwrite_sink(path: str):
    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _trigger(writer, every: str | None):
    """Process what has arrived and stop (``every=None``), or run every ``every``."""
    return writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)


def start_complete_aggregate(agg: DataFrame, result_path: str, checkpoint: str,
                             every: str | None = None) -> StreamingQuery:
    """Keep the full aggregate at ``result_path``, rewritten after each micro-batch."""
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_sink(result_path))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, every).start()


def monthly_counts_stream(incidents: DataFrame) -> DataFrame:
    d = incidents.select(parse_date("date_occ").alias("d")).where(F.col("d").isNotNull())
    return d.groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("incidents")
    )


def street_daypart_stream(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Street lines per part of the day from a stream of raw lines.

    ``headers`` is the static table of each file's line 0; the stream-static
    join recognises header copies wherever and whenever they arrive.
    """
    inc = raw.where(F.col("file_name").startswith(lines.INCIDENT_PREFIX))
    text = lines.strip_cr(F.col("line"))
    j = inc.join(broadcast_if_small(headers, lines.HEADER_ROWS_BOUND), "file_name", "left").withColumn("text", text)
    data = j.where((F.col("text") != "") & F.coalesce(F.col("text") != F.col("header"), F.lit(True)))
    f = data.select(F.explode(F.array(lines.split_fields(F.col("text"), lines.INCIDENT_FIELDS[:16]))).alias("f"))
    kept = f.where(F.col("f.premis_desc") == "STREET").select(
        part_of_day(trimmed_int(F.col("f.time_occ")), encoding="minutes").alias("PartOfDay")
    )
    return kept.groupBy("PartOfDay").count()


def typed_lines_stream(raw: DataFrame, headers: DataFrame) -> DataFrame:
    """Typed incident rows from a stream of raw lines, one per data line."""
    inc = raw.where(F.col("file_name").startswith(lines.INCIDENT_PREFIX))
    j = inc.join(broadcast_if_small(headers, lines.HEADER_ROWS_BOUND), "file_name", "left").withColumn("text", lines.strip_cr(F.col("line")))
    data = j.where((F.col("text") != "") & F.coalesce(F.col("text") != F.col("header"), F.lit(True)))
    names = lines.INCIDENT_FIELDS
    parsed = F.explode(F.array(lines.split_fields(F.col("text"), names)))
    fields = data.select("file_name", "line_no", parsed.alias("f")).select(
        "file_name", "line_no", *[F.col(f"f.`{n}`").alias(n) for n in names]
    )
    return typed_incident_lines(fields, with_status=False)


def start_monthly_counts(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Counts per occurrence month kept at ``<work>/result``; progress in ``<work>/checkpoint``."""
    agg = monthly_counts_stream(stream_table(spark, source, "incidents", max_files))
    return start_complete_aggregate(agg, f"{work}/result", f"{work}/checkpoint", every)


def start_street_daypart(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                         every: str | None = None) -> StreamingQuery:
    """Street lines per part of the day kept at ``<work>/result``."""
    raw = stream_table(spark, source, "raw_lines", max_files)
    headers = lines.file_headers(table_files(spark, source, "raw_lines"))
    return start_complete_aggregate(street_daypart_stream(raw, headers), f"{work}/result",
                                    f"{work}/checkpoint", every)


def ingest_batch(batch: DataFrame, epoch: int, work: str) -> None:
    """Add one micro-batch of raw lines to the table under ``work``.

    Lines whose file has not sent its line 0 yet wait in ``pending`` and are
    tried again with the next batch. Each batch takes over the headers known to
    the one before it, so only the last folder of them is read. Every folder is named by the batch, so a
    batch that runs again replaces what it wrote.
    """
    spark = batch.sparkSession
    raw = batch.select("file_name", "line_no", "line")
    heads = lines.file_headers(raw)
    schema = heads.schema
    if epoch:
        raw = raw.unionByName(spark.read.schema(raw.schema).parquet(f"{work}/pending/batch={epoch - 1}"))
        before = spark.read.schema(schema).parquet(f"{work}/headers/batch={epoch - 1}")
        heads = heads.join(before, "file_name", "left_anti").unionByName(before)
    heads.write.mode("overwrite").parquet(f"{work}/headers/batch={epoch}")
    known = spark.read.schema(schema).parquet(f"{work}/headers/batch={epoch}")
    typed = typed_lines_stream(raw.join(known.select("file_name"), "file_name", "left_semi"), known)
    typed.write.mode("overwrite").parquet(f"{work}/table/batch={epoch}")
    waiting = raw.join(known.select("file_name"), "file_name", "left_anti").select("file_name", "line_no", "line")
    waiting.write.mode("overwrite").parquet(f"{work}/pending/batch={epoch}")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def start_ingest_lines(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                       every: str | None = None) -> StreamingQuery:
    """Typed rows of arriving lines added to ``<work>/table``, each data line exactly once, in any order of arrival."""
    writer = stream_table(spark, source, "raw_lines", max_files).writeStream.foreachBatch(
        lambda batch, epoch: ingest_batch(batch, epoch, work)
    ).option("checkpointLocation", f"{work}/checkpoint")
    return _trigger(writer, every).start()


def start_division_distance(spark: SparkSession, source: str, work: str, max_files: int | None = None,
                            every: str | None = None) -> StreamingQuery:
    """The km division report kept at ``<work>/result`` against the static stations."""
    inc = stream_table(spark, source, "incidents", max_files)
    agg = distance_by_division_km(inc, table_files(spark, source, "stations"))
    return start_complete_aggregate(agg, f"{work}/result", f"{work}/checkpoint", every)


def run_monthly_counts(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Process the incident rows that have arrived; return the current counts."""
    start_monthly_counts(spark, source, work, max_files).awaitTermination()
    return spark.read.parquet(f"{work}/result")


def run_street_daypart(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    start_street_daypart(spark, source, work, max_files).awaitTermination()
    return spark.read.parquet(f"{work}/result")


def run_ingest_lines(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Append typed rows of newly arrived lines to a Parquet table, exactly once."""
    start_ingest_lines(spark, source, work, max_files).awaitTermination()
    empty = spark.createDataFrame([], "file_name string, line_no long, line string")
    schema = _ddl(typed_lines_stream(empty, lines.file_headers(empty)))
    if not path_exists(spark, f"{work}/table"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch long").parquet(f"{work}/table").drop("batch")


def run_division_distance(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    start_division_distance(spark, source, work, max_files).awaitTermination()
    return spark.read.parquet(f"{work}/result")


def streaming_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts kept by a stream over the incident table, returned once caught up."""
    return run_monthly_counts(spark, data_dir, run_folder(spark, "streaming_monthly_counts"))


def streaming_street_daypart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street lines per part of the day kept by a stream over the raw lines."""
    return run_street_daypart(spark, data_dir, run_folder(spark, "streaming_street_daypart_counts"))


def streaming_ingest_incident_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed incident rows appended exactly once by a stream over the raw lines."""
    return run_ingest_lines(spark, data_dir, run_folder(spark, "streaming_ingest_incident_lines"))


def streaming_division_distance_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """The km division report kept by a stream over the incident table."""
    return run_division_distance(spark, data_dir, run_folder(spark, "streaming_division_distance_km"))
