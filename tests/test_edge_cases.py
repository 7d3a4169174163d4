"""Hand-built rows for the rules that change answers without raising errors."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from patrolstat.functions.codes import code_starts_with, located, not_null_island
from patrolstat.functions.dates import parse_date
from patrolstat.functions.daypart import part_of_day
from patrolstat.operators.lookup import last_per_key
from patrolstat.plans.daypart import street_daypart
from patrolstat.plans.division_distance import distance_by_division_km, distance_by_division_miles
from patrolstat.plans.top_months import top_months, top_months_sql
from patrolstat.sources import lines

INCIDENT_SCHEMA = "area int, weapon_used_cd int, lat double, lon double"
STATION_SCHEMA = "prec int, fid int, division string, x double, y double"


def dates_for(counts: dict[int, int], year: int = 2015) -> list[tuple[str]]:
    return [(f"{m:02d}/01/{year} 12:00:00 AM",) for m, n in counts.items() for _ in range(n)]


def test_row_number_keeps_three_and_breaks_ties_by_month(spark):
    df = spark.createDataFrame(dates_for({1: 9, 2: 7, 3: 5, 4: 5, 5: 2}), "date_occ string")
    got = [(r.Month, r.crime_total, r.ranking) for r in top_months(df, ties="row_number").collect()]
    assert got == [(1, 9, 1), (2, 7, 2), (3, 5, 3)]


def test_rank_keeps_ties_and_text(spark):
    df = spark.createDataFrame(dates_for({1: 9, 2: 7, 3: 5, 4: 5, 5: 2}), "date_occ string")
    got = [(r.Year, r.Month, r.ranking) for r in top_months_sql(spark, df).collect()]
    assert got == [("2015", "01", 1), ("2015", "02", 2), ("2015", "03", 3), ("2015", "04", 3)]


def test_null_dates_form_their_own_group(spark):
    df = spark.createDataFrame([(None,), (None,), ("xx/yy/zzzz",)], "date_occ string")
    got = {(r.Year, r.Month): r.crime_total for r in top_months(df).collect()}
    assert got == {(None, None): 3}


@pytest.mark.parametrize("encoding,values", [
    ("minutes", [299, 300, 719, 720, 1019, 1020, 1259, 1260]),
    ("hhmm", [459, 500, 1159, 1200, 1659, 1700, 2059, 2100]),
])
def test_part_of_day_bounds(spark, encoding, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "t int")
    got = [r.p for r in df.select(part_of_day("t", encoding=encoding).alias("p")).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_part_of_day_needs_an_encoding():
    with pytest.raises(ValueError):
        part_of_day("t", encoding="clock")


def test_street_filter_is_exact(spark):
    rows = [(930, "STREET"), (930, "street"), (930, "STREET "), (930, None), (100, "STREET")]
    df = spark.createDataFrame(rows, "time_occ int, premis_desc string")
    got = {r.PartOfDay: r["count"] for r in street_daypart(df, encoding="minutes").collect()}
    assert got == {"Afternoon": 1, "Night": 1}


def test_zero_coordinate_rules(spark):
    pts = [(0.0, 0.0), (0.0, 5.0), (5.0, 0.0), (5.0, 5.0), (None, 0.0), (None, 5.0)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    both = {(r.lat, r.lon) for r in df.where(not_null_island("lat", "lon")).collect()}
    either = {(r.lat, r.lon) for r in df.where(located("lat", "lon")).collect()}
    assert both == {(0.0, 5.0), (5.0, 0.0), (5.0, 5.0), (None, 5.0)}
    assert either == {(5.0, 5.0)}


def test_code_prefix_is_textual(spark):
    df = spark.createDataFrame([(1,), (102,), (1000,), (400,), (None,), (21,)], "c int")
    assert sorted(r.c for r in df.where(code_starts_with("c", "1")).collect()) == [1, 102, 1000]


def test_two_stations_double_rows_in_the_join(spark):
    inc = spark.createDataFrame([(7, 101, 34.0, -118.0)], INCIDENT_SCHEMA)
    st = spark.createDataFrame([(7, 1, "URATIV", -118.1, 34.1), (7, 2, "URATIV", -118.2, 34.2)], STATION_SCHEMA)
    got = distance_by_division_km(inc, st).collect()
    assert [(r.DIVISION, r.incidents_total) for r in got] == [("URATIV", 2)]


def test_null_division_is_dropped_from_the_km_report(spark):
    inc = spark.createDataFrame([(21, 101, 34.0, -118.0), (1, 101, 34.0, -118.0)], INCIDENT_SCHEMA)
    st = spark.createDataFrame([(21, 5, None, -118.1, 34.1), (1, 6, "A", -118.1, 34.1)], STATION_SCHEMA)
    assert [r.DIVISION for r in distance_by_division_km(inc, st).collect()] == ["A"]


def test_null_coordinate_counts_but_is_not_averaged(spark):
    inc = spark.createDataFrame([(1, 101, None, -118.0), (1, 101, 34.0, -118.0)], INCIDENT_SCHEMA)
    st = spark.createDataFrame([(1, 6, "A", -118.0, 34.0)], STATION_SCHEMA)
    r = distance_by_division_km(inc, st).first()
    assert r.incidents_total == 2 and r.average_distance == 0.0


def test_last_station_wins_and_misses_are_infinite(spark):
    points = spark.createDataFrame([(7, "101", 34.0, -118.0), (22, "1", 34.0, -118.0), (1, "400", 34.0, -118.0)],
                                   "area int, weapon_text string, lat double, lon double")
    st = spark.createDataFrame(
        [(1, -118.0, 34.0, 1, "X", "a", 7), (2, -118.0, 34.0, 2, "Y", "b", 7)],
        "line_no bigint, x double, y double, fid int, division string, location string, prec int",
    )
    got = {r.division: (r.mean_distance, r.total_incidents) for r in distance_by_division_miles(points, st).collect()}
    assert got["Y"] == (0.0, 1)
    assert math.isinf(got[None][0]) and got[None][1] == 1
    assert "X" not in got


def test_last_per_key_drops_null_keys(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "b"), (None, 9, "c"), (2, 2, "d")], "k int, o int, v string")
    assert sorted((r.k, r.v) for r in last_per_key(df, "k", "o").collect()) == [(1, "b"), (2, "d")]


def test_csv_dialect_handles_doubled_quotes_and_short_lines(spark):
    # Made-up lines for the test: quoted commas, doubled quotes, an unclosed quote, a short row.
    rows = [("f.csv", 0, "a,b,c"), ("f.csv", 1, '1,"say ""hi"", ok",7'), ("f.csv", 2, 'x,"open, rest'),
            ("f.csv", 3, "short"), ("f.csv", 4, "a,b,c\r"), ("f.csv", 5, ""), ("f.csv", 6, " p ,,q")]
    raw = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.a, r.b, r.c) for r in lines.parsed_lines(raw, ["a", "b", "c"]).collect()}
    assert got == {1: ("1", 'say "hi", ok', "7"), 2: ("x", "open, rest", None), 3: ("short", None, None),
                   6: (" p ", None, "q")}


def test_date_forms(spark):
    df = spark.createDataFrame([("01/31/2013 12:00:00 AM",), ("  01/31/2013 12:00:00 AM",), ("1/8/2015",),
                                ("2015-03-04T00:00:00",), ("02/30/2016 12:00:00 AM",), (None,)], "d string")
    got = [r.x for r in df.select(F.date_format(parse_date("d"), "yyyy-MM-dd").alias("x")).collect()]
    assert got == ["2013-01-31", "2013-01-31", "2015-01-08", "2015-03-04", None, None]
