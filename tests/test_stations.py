"""Station joins and nearest-station searches against brute force in pandas."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patrolstat.functions.geodesic import KM_PER_MILE, vincenty_metres
from patrolstat.plans import division_distance, stations
from tests.helpers import assert_same_rows


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def km(lat, lon, y, x) -> np.ndarray:
    return vincenty_metres(np.asarray(lat, float), np.asarray(lon, float),
                           np.asarray(y, float), np.asarray(x, float)) / 1000.0


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else v


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def weapon_joined(data_dir):
    inc = load(data_dir, "incidents")
    st = load(data_dir, "stations")
    keep_place = (inc.lat.notna() & inc.lon.notna() & ~((inc.lat == 0) & (inc.lon == 0))) | (
        inc.lat.isna() & inc.lon.notna() & (inc.lon != 0)) | (inc.lon.isna() & inc.lat.notna() & (inc.lat != 0))
    weapon = inc.weapon_used_cd.astype("Int64").astype(str).str.startswith("1") & inc.weapon_used_cd.notna()
    j = inc[keep_place & weapon].merge(st, left_on="area", right_on="prec")
    j["distance"] = km(j.lat, j.lon, j.y, j.x)
    return j


def test_division_distance_km(spark, data_dir):
    j = weapon_joined(data_dir)
    j = j[j.division.notna()]
    expected = [(d, none_if_nan(g.distance.mean()), len(g)) for d, g in j.groupby("division")]
    got = division_distance.division_distance_km(spark, data_dir).collect()
    assert_same_rows(got, expected)


def test_approx_median_distance(spark, data_dir):
    j = weapon_joined(data_dir)
    j = j[j.division.notna() & j.distance.notna()]
    got = {r.DIVISION: r for r in division_distance.approx_median_distance_by_division(spark, data_dir).collect()}
    assert set(got) == set(j.division)
    for d, g in j.groupby("division"):
        v = np.sort(g.distance.to_numpy())
        lower_median = v[(len(v) - 1) // 2]
        assert got[d].n == len(v)
        assert abs(got[d].median_km - lower_median) <= 0.02 * lower_median


def test_incidents_station_lookup(spark, data_dir):
    inc = load(data_dir, "incidents")
    st = load(data_dir, "stations").dropna(subset=["prec"]).sort_values("fid").groupby("prec").tail(1)
    j = inc.merge(st[["prec", "division", "y", "x"]], left_on="area", right_on="prec", how="left")
    miles = km(j.lat, j.lon, j.y, j.x) / KM_PER_MILE
    miles = np.where(j.prec.isna(), np.inf, miles)
    expected = [(r.dr_no, r.source_file, none_if_nan(r.status), r.area, none_if_nan(r.division), none_if_nan(m))
                for r, m in zip(j.itertuples(), miles)]
    got = stations.incidents_station_lookup(spark, data_dir).collect()
    assert_same_rows(got, expected)


def test_nearest_station_within_area(spark, data_dir):
    inc = load(data_dir, "incidents")
    inc = inc.assign(rid=np.arange(len(inc)))
    st = load(data_dir, "stations")
    j = inc.merge(st[["prec", "fid", "division", "y", "x"]], left_on="area", right_on="prec")
    j["d"] = km(j.lat, j.lon, j.y, j.x)
    j = j[j.d.notna()].sort_values(["rid", "d", "fid"]).groupby("rid").head(1)
    expected = [(r.dr_no, r.source_file, none_if_nan(r.status), r.area, r.fid, none_if_nan(r.division), r.d)
                for r in j.itertuples()]
    got = stations.nearest_station_within_area(spark, data_dir).collect()
    assert_same_rows(got, expected)


def brute_nearest(data_dir):
    inc = load(data_dir, "incidents")
    inc = inc[inc.lat.notna() & inc.lon.notna() & (inc.lat != 0) & (inc.lon != 0)].copy()
    st = load(data_dir, "stations").dropna(subset=["x", "y"])
    pts = inc[["lat", "lon"]].drop_duplicates()
    best = {}
    for p in pts.itertuples():
        d = km(np.full(len(st), p.lat), np.full(len(st), p.lon), st.y, st.x)
        order = sorted(zip(d, st.fid, st.prec))
        best[(p.lat, p.lon)] = order[0]
    return inc, best


def test_nearest_station_any(spark, data_dir):
    inc, best = brute_nearest(data_dir)
    expected = []
    for r in inc.itertuples():
        d, fid, prec = best[(r.lat, r.lon)]
        expected.append((r.dr_no, r.source_file, none_if_nan(r.status), r.area, fid, prec, d))
    got = stations.nearest_station_any(spark, data_dir).collect()
    assert_same_rows(got, expected)


def test_area_station_mismatch(spark, data_dir):
    inc, best = brute_nearest(data_dir)
    located, other = Counter(), Counter()
    for r in inc.itertuples():
        located[r.area] += 1
        other[r.area] += best[(r.lat, r.lon)][2] != r.area
    expected = [(a, located[a], other[a], other[a] / located[a]) for a in located]
    assert_same_rows(stations.area_station_mismatch(spark, data_dir).collect(), expected)


def test_distance_histogram(spark, data_dir):
    inc = load(data_dir, "incidents")
    inc = inc[inc.lat.notna() & inc.lon.notna() & (inc.lat != 0) & (inc.lon != 0)]
    st = load(data_dir, "stations")
    j = inc.merge(st[st.division.notna()], left_on="area", right_on="prec")
    b = np.minimum(np.floor(km(j.lat, j.lon, j.y, j.x)), 20).astype(int)
    expected = Counter(zip(j.division, b))
    got = stations.distance_histogram_by_division(spark, data_dir).collect()
    assert_same_rows(got, [(d, int(k), n) for (d, k), n in expected.items()])


def test_division_distance_by_year(spark, data_dir):
    j = weapon_joined(data_dir)
    j = j[j.division.notna()]
    yr = j.date_occ.str.slice(6, 10).str.strip()
    j = j.assign(year=pd.to_numeric(yr.where(yr.str.fullmatch(r"[+-]?\d+", na=False)), errors="coerce"))
    expected = []
    for (d, y), g in j.groupby(["division", j.year.fillna(-99999)]):
        expected.append((d, None if y == -99999 else int(y), none_if_nan(g.distance.mean()), len(g)))
    got = division_distance.division_distance_by_year(spark, data_dir).collect()
    assert_same_rows(got, expected)


def test_weapon_distance_by_part_of_day(spark, data_dir):
    j = weapon_joined(data_dir)
    j = j[j.division.notna()]
    t = j.time_occ
    minutes = (t // 100) * 60 + t % 100
    label = np.select([minutes.between(300, 719), minutes.between(720, 1019), minutes.between(1020, 1259)],
                      ["Morning", "Afternoon", "Evening"], "Night")
    j = j.assign(part=label)
    expected = [(p, none_if_nan(g.distance.mean()), len(g)) for p, g in j.groupby("part")]
    assert_same_rows(division_distance.weapon_distance_by_part_of_day(spark, data_dir).collect(), expected)


def savings_by_hand(places: list, points: list, sites: set) -> list:
    """``places`` are (lat, lon, incidents); each site is compared with every place."""
    lat, lon, n = (np.array(c, float) for c in zip(*places))
    nearest = np.min([km(lat, lon, np.full(len(lat), y), np.full(len(lat), x)) for y, x in points], axis=0)
    out = []
    for y, x in sites:
        gain = np.nan_to_num(nearest - km(lat, lon, np.full(len(lat), y), np.full(len(lat), x)))
        gains = gain > 1e-9
        out.append((y, x, int(n[gains].sum()), float((n * gain)[gains].sum())))
    return out


def test_new_station_sites(spark, data_dir):
    inc = load(data_dir, "incidents")
    inc = inc[inc.lat.notna() & inc.lon.notna() & (inc.lat != 0) & (inc.lon != 0)]
    st, sites = load(data_dir, "stations"), load(data_dir, "revgeo")
    expected = savings_by_hand([(*p, n) for p, n in Counter(zip(inc.lat, inc.lon)).items()], list(zip(st.y, st.x)),
                               set(zip(sites.lat, sites.lon)))
    assert_same_rows(stations.new_station_sites(spark, data_dir).collect(), expected, digits=5)


def test_savings_at_stations_and_far_from_them(spark):
    """Places near a pole or the date line find their sites, too; a site at a station saves nothing."""
    points = [(34.0, -118.0), (34.1, -118.2)]
    places = [(34.0, -118.0, 5), (34.05, -118.1, 2), (34.09, -118.19, 1), (-16.0, 179.9, 3), (88.0, 10.0, 4), (10.0, 20.0, 1)]
    sites = [*points, (34.05, -118.1), (-16.0, -179.9), (87.0, -170.0), (11.0, 21.0), (11.0, 21.0)]
    given = spark.createDataFrame(places, "lat double, lon double, n long")
    st = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "fid int, s_lat double, s_lon double")
    new = spark.createDataFrame(sites, "lat double, lon double")
    expected = savings_by_hand(places, points, set(sites))
    found = stations.savings_by_site(given, st, new).collect()
    assert_same_rows(found, expected, digits=5)
    assert [r.incidents for r in found if (r.lat, r.lon) in points] == [0, 0]
    assert {r.incidents for r in stations.savings_by_site(given, st.limit(0), new).collect()} == {0}
    assert {r.incidents for r in stations.savings_by_site(given.limit(0), st, new).collect()} == {0}
