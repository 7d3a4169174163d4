"""Physical plans: pushed filters, broadcast dimensions, one scan, Python only where stated."""

from __future__ import annotations

import contextlib
import io

from patrolstat.plans import daypart, division_distance, top_months


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_km_report_broadcasts_stations_and_scans_incidents_once(spark, sf0001):
    text = plan_text(division_distance.division_distance_km(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert text.count("incidents.parquet]") == 1
    assert "ReadSchema: struct<area:int,weapon_used_cd:int,lat:double,lon:double>" in text
    assert text.count("ArrowEvalPython (") == 1
    assert "SortMergeJoin" not in text


def test_miles_report_ships_the_station_lookup(spark, sf0001):
    text = plan_text(division_distance.division_distance_miles(spark, sf0001))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_top_months_and_daypart_stay_in_the_jvm(spark, sf0001):
    for df in (top_months.top_months_row_number(spark, sf0001), top_months.top_months_rank(spark, sf0001),
               top_months.top_months_from_csv(spark, sf0001), daypart.street_daypart_counts(spark, sf0001)):
        text = plan_text(df)
        assert "Python" not in text
        assert "BatchEvalPython" not in text


def test_filters_reach_the_scan(spark, sf0001):
    text = plan_text(daypart.street_daypart_counts(spark, sf0001))
    assert "PushedFilters: [IsNotNull(premis_desc), EqualTo(premis_desc,STREET)]" in text
    text = plan_text(top_months.top_months_from_csv(spark, sf0001))
    assert "StringStartsWith(file_name,incidents_)" in text
    assert "WindowGroupLimit" in text
