"""Convert source CSV files to Parquet, one dataset per file.

Files come as a raw-lines table (one row per physical line). Each file
becomes a dataset named by its file name up to the first dot, with the
header's names as columns and each column typed by inference over that file
alone: integer, long, double, else text.

The plan reads the lines once: data lines are split into text fields and
staged as Parquet partitioned by file, while one aggregation infers every
file's column types together. Each file's typed dataset is then written
from its own staged partition, so the cost stays near two passes over the
data however many files there are.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.functions.text import plain_double
from patrolstat.session import path_exists, run_folder
from patrolstat.sources import lines, tables

INT_TEXT = r"^[+-]?[0-9]+$"
REPORT_SCHEMA = "dataset string, file_name string, rows bigint, columns int"
KINDS = ("int", "bigint", "double", "string")
WRITE_THREADS = 8
MODES = ("errorifexists", "overwrite")


class DatasetNameCollision(ValueError):
    """Two input files would be written to the same dataset."""


def dataset_name(file_name: str) -> str:
    """The file name up to its first dot (``a.v1.csv`` and a partition folder ``file=a.v1.csv`` give ``a``)."""
    return file_name.split("/")[-1].split("=")[-1].split(".")[0]


def refuse_existing(spark: SparkSession, targets: list[str]) -> None:
    """Fail before anything is written when a target is there already."""
    there = [t for t in targets if path_exists(spark, t)]
    if there:
        raise FileExistsError(f"targets exist already: {there}")


def _unique(names: list[str]) -> list[str]:
    """Column names made unique by appending the position to repeats."""
    seen: dict[str, int] = {}
    for n in names:
        seen[n] = seen.get(n, 0) + 1
    return [f"{n}{i}" if seen[n] > 1 else n for i, n in enumerate(names)]


def _headers(raw: DataFrame) -> dict[str, list[str]]:
    """Header fields of every file: one short line per file, read on the driver."""
    heads = lines.file_headers(raw).select("file_name", lines.split_all(F.col("header")).alias("f"))
    out = {}
    for row in heads.collect():
        values = [v if v else f"_c{i}" for i, v in enumerate(row.f)]
        out[row.file_name] = _unique(values)
    return out


def type_rank(v: Column) -> Column:
    """Place in KINDS of the narrowest type that holds a text; null for null.

    Casts that fail are slow, so texts with a letter at either end are told by
    it, and whole numbers are read as long first.
    """
    number = v.try_cast("bigint")
    whole = F.when(number.between(-(2**31), 2**31 - 1), 0).when(number.isNotNull(), 1).otherwise(2)
    return (
        F.when(v.isNull(), F.lit(None).cast("int")).when((v >= ":") | (F.substring(v, -1, 1) >= ":"), 3)
        .when(v.rlike(INT_TEXT), whole).when(plain_double(v).isNotNull(), 2).otherwise(3)
    )


def _infer_types(staged: DataFrame, width: int) -> dict[tuple[str, int], str]:
    """Per (file, field): 'int', 'bigint', 'double' or 'string', the widest type of each column in one aggregation."""
    widest = staged.groupBy("file_name").agg(*[F.max(type_rank(F.col(f"v{i}"))).alias(f"v{i}") for i in range(width)])
    return {(r.file_name, i): KINDS[r[f"v{i}"]] for r in widest.collect() for i in range(width) if r[f"v{i}"] is not None}


def convert_lines_to_parquet(spark: SparkSession, raw: DataFrame, out_dir: str,
                             mode: str = "errorifexists") -> DataFrame:
    """Write one Parquet dataset per file under ``out_dir``; return what was written.

    Refuses before writing anything when two files share a dataset name.
    ``mode='errorifexists'`` fails when a target dataset exists;
    ``mode='overwrite'`` replaces it.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    headers = _headers(raw)
    by_dataset: dict[str, list[str]] = {}
    for f in headers:
        by_dataset.setdefault(dataset_name(f), []).append(f)
    clashes = {d: fs for d, fs in by_dataset.items() if len(fs) > 1}
    if clashes:
        raise DatasetNameCollision(f"files share a dataset name: {clashes}")
    if not headers:
        return spark.createDataFrame([], REPORT_SCHEMA)

    if mode == "errorifexists":
        refuse_existing(spark, [f"{out_dir.rstrip('/')}/{d}.parquet" for d in by_dataset])
    width = max((len(h) for h in headers.values()), default=0)
    stage_dir = run_folder(spark, "ingest_stage")
    data = lines.data_lines(raw)
    fields = lines.split_fields(F.col("text"), [f"v{i}" for i in range(width)])
    data.select("file_name", fields.alias("f")).select(
        "file_name", *[F.col(f"f.v{i}").alias(f"v{i}") for i in range(width)]
    ).hint("rebalance", "file_name").write.partitionBy("file_name").parquet(stage_dir)
    stage_schema = ", ".join([f"v{i} STRING" for i in range(width)] + ["file_name STRING"])
    staged = spark.read.schema(stage_schema).parquet(stage_dir)
    kinds = _infer_types(staged, width)

    def write_one(file_name: str) -> tuple[str, str, int, int]:
        names = headers[file_name]
        dataset = dataset_name(file_name)
        part = staged.where(F.col("file_name") == file_name)
        cols = []
        for i, name in enumerate(names):
            kind = kinds.get((file_name, i), "string")
            value = F.col(f"v{i}")
            cols.append((value if kind == "string" else value.try_cast(kind)).alias(name))
        target = f"{out_dir.rstrip('/')}/{dataset}.parquet"
        part.select(*cols).write.mode(mode).parquet(target)
        return dataset, file_name, spark.read.parquet(target).count(), len(names)

    # Each file's write is its own Spark job; submitting them from a few
    # threads lets small files share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=max(1, min(WRITE_THREADS, len(headers)))) as pool:
        written = list(pool.map(write_one, sorted(headers)))

    return spark.createDataFrame(written, REPORT_SCHEMA)


def ingest_csv_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Convert every file of the data folder's raw-lines table."""
    target = out_dir or run_folder(spark, "ingest_csv_to_parquet")
    return convert_lines_to_parquet(spark, tables.raw_lines(spark, data_dir), target)
