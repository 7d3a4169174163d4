"""CSV-file readers on files written by the test."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier

from pyspark.sql import functions as F

from patrolstat.sources import csv_files
from patrolstat.sources.ingest import KINDS, type_rank
from patrolstat.sources.lines import INCIDENT_FIELDS


def write(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def header(area_name: str) -> str:
    names = [n.upper() for n in INCIDENT_FIELDS]
    names[4] = area_name
    return ",".join(names)


def row(dr_no: int, desc: str, area: str = "7") -> str:
    fields = [str(dr_no), "01/02/2015 12:00:00 AM", "01/01/2015 12:00:00 AM", "930", area] + ["x"] * 23
    fields[9] = desc
    return ",".join(fields)


def test_doubled_quotes_read_by_default_and_shift_with_backslash(spark, scratch):
    # Made-up incident rows; the second description holds doubled quotes and a comma.
    a = write(Path(scratch) / "a.csv", [header("AREA "), row(1, "PLAIN"), row(2, '"SAY ""HI"", OK"')])
    b = write(Path(scratch) / "b.csv", [header("AREA"), row(3, "OTHER", area="07")])
    good = {r.dr_no: r for r in csv_files.read_incident_files(spark, [a, b]).collect()}
    assert good["2"].crm_cd_desc == 'SAY "HI", OK' and good["2"].mocodes == "x"
    assert good["3"].area == "07"
    shifted = {r.dr_no: r for r in csv_files.read_incident_files(spark, [a, b], escape=csv_files.BACKSLASH).collect()}
    assert shifted["2"].crm_cd_desc != 'SAY "HI", OK'
    assert shifted["1"].crm_cd_desc == "PLAIN"


def test_inferred_types_fall_back_to_text_when_files_disagree(spark, scratch):
    a = write(Path(scratch) / "a.csv", [header("AREA "), row(1, "PLAIN")])
    b = write(Path(scratch) / "b.csv", [header("AREA"), row(2, "OTHER", area="X7")])
    df = csv_files.read_incident_files(spark, [a, b], infer=True)
    kinds = dict(df.dtypes)
    assert kinds["area"] == "string" and kinds["time_occ"] == "int"
    assert sorted(r.area for r in df.collect()) == ["7", "X7"]


def test_text_lines_drop_header_copies(spark, scratch):
    p = write(Path(scratch) / "t.csv", ["h1,h2", "1,2", "h1,h2", "3,4"])
    assert sorted(r.line for r in csv_files.read_text_lines(spark, p).collect()) == ["1,2", "3,4"]


def test_convert_files_refuses_collisions(spark, scratch):
    import pytest

    from patrolstat.sources.ingest import DatasetNameCollision

    a = write(Path(scratch) / "x" / "a.v1.csv", ["k", "1"])
    b = write(Path(scratch) / "y" / "a.v2.csv", ["k", "2"])
    with pytest.raises(DatasetNameCollision):
        csv_files.convert_csv_files_to_parquet(spark, [a, b], f"{scratch}/out")
    assert not (Path(scratch) / "out").exists()
    report = csv_files.convert_csv_files_to_parquet(spark, [a], f"{scratch}/out").collect()
    assert (report[0].dataset, report[0].rows, report[0].columns) == ("a", 1, 1)


def test_header_copies_go_whatever_the_columns_are_called(spark, scratch):
    for name, lines, rows in (("unnamed", [",v", "1,a", ",v", "2,b"], {("1", "a"), ("2", "b")}),
                              ("repeated", ["v,v", "1,a", "v,v\r", "2,b"], {("1", "a"), ("2", "b")}),
                              ("single", ["k", "1", "k"], {("1",)})):
        path = write(Path(scratch) / name / "t.csv", lines)
        assert {tuple(r) for r in csv_files.read_csv(spark, path).collect()} == rows
    typed = csv_files.read_csv(spark, f"{scratch}/unnamed/t.csv", schema="n int, v string, more double")
    assert {tuple(r) for r in typed.collect()} == {(1, "a", None), (2, "b", None)}
    both = csv_files.read_csv(spark, [write(Path(scratch) / "one.csv", ["a,b", "1,2", "a,b"]),
                                      write(Path(scratch) / "two.csv", ["A,b", "3,4", "A,b"])])
    assert {tuple(r) for r in both.collect()} == {("1", "2"), ("3", "4")}


def test_incident_files_are_looked_at_together(spark, monkeypatch):
    both = Barrier(2, timeout=20)

    def read(spark, path, **options):
        both.wait()
        return spark.createDataFrame([[path] * len(INCIDENT_FIELDS)], list(INCIDENT_FIELDS))

    monkeypatch.setattr(csv_files, "read_csv", read)
    assert [r[0] for r in csv_files.read_incident_files(spark, ["a", "b"]).collect()] == ["a", "b"]


def test_narrowest_type_of_odd_texts(spark):
    kinds = {
        "int": ["0", "-7", "+7", "007", "2147483647", "-2147483648", "00000000000012", "12\r"],
        "bigint": ["2147483648", "-2147483649", "9223372036854775807"],
        "double": ["9223372036854775808", "1.", ".5", "-1e9", " 12", "12 ", "3.5\r"],
        "string": ["", " ", "-", ".", "12D", "NaN", "Infinity", "1 2", "A1", "1A", "1,5", "12:00", "\u0661", "1\u0085", "0x1"],
    }
    rows = [(text, kind) for kind, texts in kinds.items() for text in texts]
    found = spark.createDataFrame(rows, "text string, kind string").withColumn("rank", type_rank(F.col("text"))).collect()
    assert {r.text: KINDS[r["rank"]] for r in found} == {text: kind for text, kind in rows}
