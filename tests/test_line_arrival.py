"""Header lines never become data, whatever order a stream's lines arrive in; fields and numbers are read strictly."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from patrolstat.functions.text import plain_double
from patrolstat.sources import ingest, lines
from patrolstat.streaming import jobs

HEADER = ",".join(n.upper() for n in lines.INCIDENT_FIELDS)


def record(dr_no: int) -> str:
    """A made-up incident line."""
    return ",".join([str(dr_no)] + ["x"] * 27)


def arrive(source: str, name: str, rows: list[tuple[str, int, str]]) -> None:
    folder = Path(source) / name
    folder.mkdir(parents=True)
    files, numbers, texts = zip(*rows)
    pq.write_table(pa.table({"file_name": files, "line_no": pa.array(numbers, pa.int64()), "line": texts}),
                   folder / "raw_lines.parquet")


def test_header_copy_before_line_zero_and_new_file_across_restart(spark, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    arrive(source, "b0", [("incidents_a.csv", 2, HEADER), ("incidents_a.csv", 1, record(1))])
    assert jobs.run_ingest_lines(spark, source, work).count() == 0
    arrive(source, "b1", [("incidents_a.csv", 0, HEADER), ("incidents_a.csv", 3, record(2))])
    assert sorted(r.dr_no for r in jobs.run_ingest_lines(spark, source, work).collect()) == [1, 2]
    arrive(source, "b2", [("incidents_b.csv", 0, HEADER), ("incidents_b.csv", 1, record(3)),
                          ("incidents_a.csv", 4, HEADER)])
    assert sorted(r.dr_no for r in jobs.run_ingest_lines(spark, source, work).collect()) == [1, 2, 3]


def test_empty_first_field_and_header_name_are_kept(spark, scratch):
    raw = spark.createDataFrame([("t.csv", 0, ",v,w"), ("t.csv", 1, "0,p,q"), ("t.csv", 2, ",r,12D")],
                                "file_name string, line_no long, line string")
    report = ingest.convert_lines_to_parquet(spark, raw, f"{scratch}/out").first()
    assert (report.rows, report.columns) == (2, 3)
    rows = spark.read.parquet(f"{scratch}/out/t.parquet").orderBy("v").collect()
    assert [tuple(r) for r in rows] == [(0, "p", "q"), (None, "r", "12D")]
    counts = raw.select(lines.field_count(F.col("line")).alias("n")).collect()
    assert [r.n for r in counts] == [3, 3, 3]


def test_existing_target_stops_ingest_before_any_write(spark, scratch):
    raw = spark.createDataFrame([("a.csv", 0, "k"), ("a.csv", 1, "1"), ("b.csv", 0, "k"), ("b.csv", 1, "2")],
                                "file_name string, line_no long, line string")
    (Path(scratch) / "out" / "b.parquet").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        ingest.convert_lines_to_parquet(spark, raw, f"{scratch}/out")
    assert not (Path(scratch) / "out" / "a.parquet").exists()


def test_only_plain_decimals_are_numbers(spark):
    texts = ["12D", "5F", "NaN", "Infinity", " 1.5 ", "-.5", "2e3", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(plain_double(F.col("t")).alias("d"))
    assert [r.d for r in df.collect()] == [None, None, None, None, 1.5, -0.5, 2000.0, None, None]


def test_cluster_without_shared_folder_is_refused():
    from patrolstat.session import shared_dir

    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default=None):
            return default

    class Session:
        sparkContext, conf = Context(), Conf()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Session())
