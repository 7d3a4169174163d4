"""Jobs that write tables: CSV ingest, partitioned write, dedupe and validation."""

from __future__ import annotations

import csv
from pathlib import Path

import pandas as pd
import pytest

from patrolstat.plans import quality, writes
from patrolstat.sources import ingest
from tests.helpers import duckdb_rows

YEAR_COUNTS_SQL = """
SELECT CAST(year(CAST(COALESCE(try_strptime(trim(date_occ), '%m/%d/%Y %I:%M:%S %p'),
                               try_strptime(trim(date_occ), '%m/%d/%Y'),
                               try_strptime(trim(date_occ), '%Y-%m-%dT%H:%M:%S')) AS DATE)) AS INTEGER) AS year,
       count(*) AS rows
FROM incidents GROUP BY 1
"""


def raw_lines_df(spark, files: dict[str, list[str]]):
    rows = [(f, i, line) for f, ls in files.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_infers_types_per_file(spark, scratch):
    raw = raw_lines_df(spark, {
        "a.csv": ["id,name,score,big", "1,x,1.5,1", '2,"y, z",2,9000000000', "", "id,name,score,big", "3,,3.25"],
        "b.csv": ["id,name", "07,p", "x,q\r"],
    })
    out = f"{scratch}/out"
    report = {r.dataset: r for r in ingest.convert_lines_to_parquet(spark, raw, out).collect()}
    assert (report["a"].rows, report["a"].columns) == (3, 4)
    assert (report["b"].rows, report["b"].columns) == (2, 2)
    a = spark.read.parquet(f"{out}/a.parquet")
    assert dict(a.dtypes) == {"id": "int", "name": "string", "score": "double", "big": "bigint"}
    assert sorted(a.collect(), key=lambda r: r.id)[1].name == "y, z"
    assert sorted(a.collect(), key=lambda r: r.id)[2].big is None
    b = spark.read.parquet(f"{out}/b.parquet")
    assert dict(b.dtypes) == {"id": "string", "name": "string"}
    assert sorted(r.id for r in b.collect()) == ["07", "x"]


def test_ingest_refuses_name_collisions_before_writing(spark, scratch):
    raw = raw_lines_df(spark, {"a.v1.csv": ["k", "1"], "a.v2.csv": ["k", "2"]})
    out = Path(scratch) / "out"
    with pytest.raises(ingest.DatasetNameCollision):
        ingest.convert_lines_to_parquet(spark, raw, str(out))
    assert not out.exists()


def test_ingest_fails_on_existing_target_unless_overwrite(spark, scratch):
    raw = raw_lines_df(spark, {"a.csv": ["k", "1"]})
    out = f"{scratch}/out"
    ingest.convert_lines_to_parquet(spark, raw, out)
    with pytest.raises(Exception):
        ingest.convert_lines_to_parquet(spark, raw, out)
    report = ingest.convert_lines_to_parquet(spark, raw, out, mode="overwrite").collect()
    assert report[0].rows == 1


def test_ingest_of_table_files(spark, sf001, scratch):
    report = {r.file_name: r for r in ingest.ingest_csv_to_parquet(spark, sf001, f"{scratch}/o").collect()}
    raw = pd.read_parquet(Path(sf001) / "raw_lines.parquet")
    for f, g in raw.groupby("file_name"):
        g = g.sort_values("line_no")
        text = [x[:-1] if x.endswith("\r") else x for x in g.line]
        data = [t for t in text if t != "" and t != text[0]]
        assert report[f].rows == len(data)
        assert report[f].columns == len(next(csv.reader([text[0]])))
        assert report[f].dataset == f.split(".")[0]


def test_partitioned_write_replaces_partitions_on_rerun(spark, sf0001, scratch):
    path = f"{scratch}/by_year"
    first = {r.year: r.rows for r in writes.partitioned_incident_write(spark, sf0001, path).collect()}
    again = {r.year: r.rows for r in writes.partitioned_incident_write(spark, sf0001, path).collect()}
    assert first == again
    _, expected = duckdb_rows(sf0001, YEAR_COUNTS_SQL)
    assert again == {y: n for y, n in expected}


def test_validate_writes_clean_and_quarantine(spark, sf0001, scratch):
    path = f"{scratch}/checked"
    bad = quality.validate_incidents(spark, sf0001, path)
    clean = spark.read.parquet(f"{path}/clean")
    total = spark.read.parquet(f"{sf0001}/incidents.parquet").count()
    assert bad.count() + clean.count() == total
    assert clean.columns == spark.read.parquet(f"{sf0001}/incidents.parquet").columns
    assert all(r.reasons for r in bad.collect())
    assert all(r.reasons == sorted(set(r.reasons)) and r.reasons for r in bad.collect())


def test_dedupe_merges_copies_of_both_files(spark, odd, scratch):
    out = quality.dedupe_incidents(spark, odd, f"{scratch}/dedupe")
    inc = pd.read_parquet(Path(odd) / "incidents.parquet")
    assert out.agg({"copies": "sum"}).first()[0] == len(inc)
    both = out.where("size(source_files) = 2").count()
    assert both > 0
    keys = [c for c in inc.columns if c != "source_file"]
    assert out.count() == len(inc[keys].astype(str).drop_duplicates())
