"""CSV files on any Hadoop-compatible file system.

Readers use Spark's CSV source with a header line and no multi-line records,
so every file stays splittable across tasks. The default dialect treats a
doubled quote as one quote; ``escape='\\\\'`` gives Spark's default
backslash escape, under which a field such as ``"say ""hi"", ok"`` is cut at
its inner comma and later fields shift.

Incident files are renamed to canonical column names at the source and then
unioned by position, as their headers differ (``AREA `` with a trailing
space in one, ``AREA`` in the other).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.sources.ingest import KINDS, DatasetNameCollision, dataset_name, refuse_existing, type_rank
from patrolstat.sources.lines import INCIDENT_FIELDS

DOUBLED_QUOTE = '"'
BACKSLASH = "\\"
READ_THREADS = 8


def read_csv(spark: SparkSession, paths: str | Sequence[str], *, infer: bool = False,
             schema: str | None = None, escape: str = DOUBLED_QUOTE) -> DataFrame:
    """Read CSV files with a header, without the copies of it further down.

    All columns are text unless ``infer`` or ``schema`` is given. ``infer``
    gives each column the narrowest of int, long, double and text that holds
    all its values. ``schema`` names and types the columns by position; values
    that don't fit are null.
    """
    reader = (
        spark.read.option("header", "true").option("quote", '"').option("escape", escape)
        .option("multiLine", "false").option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    )
    paths = list(paths) if not isinstance(paths, str) else paths
    text = reader.csv(paths)
    heads = {tuple(head) for p in ([paths] if isinstance(paths, str) else paths)
             if (head := reader.option("header", "false").csv(p).first())}
    for head in heads:
        text = text.where(~_equals_header(text, head))
    if schema is not None:
        fields = T.StructType.fromDDL(schema).fields
        columns = [F.col(f"`{c}`") for c in text.columns] + [F.lit(None)] * (len(fields) - len(text.columns))
        return text.select(*[c.try_cast(f.dataType).alias(f.name) for c, f in zip(columns, fields)])
    if not infer or not text.columns:
        return text
    ranks = text.agg(*[F.max(type_rank(F.col(f"`{c}`"))) for c in text.columns]).first()
    kinds = ["string" if rank is None else KINDS[rank] for rank in ranks]
    return text.select(*[F.col(f"`{c}`").try_cast(kind).alias(c) for c, kind in zip(text.columns, kinds)])


def _equals_header(rows: DataFrame, head: Sequence[str | None]) -> Column:
    """Whether a row holds the fields of a header line, a carriage return at the end of either aside."""
    def plain(c: Column) -> Column:
        return F.regexp_replace(c, r"\r$", "")

    *first, last = [F.col(f"`{c}`") for c in rows.columns]
    same = plain(last).eqNullSafe(plain(F.lit(head[len(first)] if len(first) < len(head) else None).cast("string")))
    return reduce(lambda a, b: a & b, [c.eqNullSafe(F.lit(value).cast("string")) for c, value in zip(first, head)], same)


def union_by_position(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column position, keeping duplicates; names come from the first."""
    return reduce(lambda a, b: a.union(b), frames)


def read_incident_files(spark: SparkSession, paths: Sequence[str], *, infer: bool = False,
                        escape: str = DOUBLED_QUOTE) -> DataFrame:
    """Incident CSV files with canonical column names, one file after another.

    With ``infer`` each file is typed on its own; a column typed differently
    in two files is read as text in both, so the union never widens text to
    a number. A few files are looked at together, so small ones share the cluster.
    """
    if not paths:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in INCIDENT_FIELDS))
    with ThreadPoolExecutor(max_workers=min(READ_THREADS, len(paths))) as pool:
        files = list(pool.map(lambda p: read_csv(spark, p, infer=infer, escape=escape), paths))
    frames = []
    for df in files:
        names = list(INCIDENT_FIELDS) + [f"_extra{i}" for i in range(len(df.columns) - len(INCIDENT_FIELDS))]
        frames.append(df.toDF(*names[: len(df.columns)]).select(*INCIDENT_FIELDS))
    if infer:
        kinds = [dict(f.dtypes) for f in frames]
        mixed = {c for c in INCIDENT_FIELDS if len({k[c] for k in kinds}) > 1}
        frames = [f.select(*[F.col(c).cast("string").alias(c) if c in mixed else F.col(c)
                             for c in INCIDENT_FIELDS]) for f in frames]
    return union_by_position(frames)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` per physical line of one text file, without any copy of its header.

    The header is the file's first line (read as a one-row job); every line
    equal to it, wherever it occurs, is dropped.
    """
    text = spark.read.text(path)
    header = text.first()
    lines = text.select(F.col("value").alias("line"))
    return lines if header is None else lines.where(F.col("line") != header.value)


def convert_csv_files_to_parquet(spark: SparkSession, paths: Sequence[str], out_dir: str,
                                 mode: str = "errorifexists") -> DataFrame:
    """Write each CSV file as ``<out_dir>/<name>.parquet`` with types inferred per file.

    ``<name>`` is the file name up to its first dot. Collisions are refused
    before anything is written; an existing target fails unless
    ``mode='overwrite'``. Returns ``dataset, file_name, rows, columns``.
    """
    names = {}
    for p in paths:
        names.setdefault(dataset_name(p.rstrip("/")), []).append(p)
    clashes = {d: ps for d, ps in names.items() if len(ps) > 1}
    if clashes:
        raise DatasetNameCollision(f"files share a dataset name: {clashes}")
    if mode == "errorifexists":
        refuse_existing(spark, [f"{out_dir.rstrip('/')}/{d}.parquet" for d in names])
    report = [spark.createDataFrame([], "dataset string, file_name string, rows bigint, columns int")]
    for dataset, (path,) in sorted(names.items()):
        target = f"{out_dir.rstrip('/')}/{dataset}.parquet"
        read_csv(spark, path, infer=True).write.mode(mode).parquet(target)
        written = spark.read.parquet(target)
        report.append(written.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(dataset).alias("dataset"), F.lit(path.rstrip("/").split("/")[-1]).alias("file_name"),
            "rows", F.lit(len(written.columns)).cast("int").alias("columns"),
        ))
    return union_by_position(report)
