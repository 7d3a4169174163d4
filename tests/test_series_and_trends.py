"""Crime series, level shifts and the release table against independent calculations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patrolstat.functions.geodesic import vincenty_metres
from patrolstat.operators.components import components_of_chains, connected_components
from patrolstat.plans import release, series, trends
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf0001", "odd"])
def dated(request):
    """The folder of a table set and its incidents with a readable date, as ``day``."""
    data_dir = request.getfixturevalue(request.param)
    inc = pd.read_parquet(Path(data_dir) / "incidents.parquet")
    text = inc.date_occ.str.strip()
    day = pd.Series(pd.NaT, index=inc.index)
    for form in ("%m/%d/%Y %I:%M:%S %p", "%m/%d/%Y", "%Y-%m-%dT%H:%M:%S"):
        day = day.fillna(pd.to_datetime(text, format=form, errors="coerce"))
    return data_dir, inc.assign(day=day.dt.normalize())[day.notna()]


def series_by_hand(rows: pd.DataFrame, km: float = 0.2, days: int = 7) -> list[tuple]:
    """Every pair of rows of a kind is compared."""
    out = []
    for code, g in rows.groupby("crm_cd"):
        lat, lon, number, day = g.lat.to_numpy(), g.lon.to_numpy(), g.dr_no.tolist(), g.day.to_numpy().astype("datetime64[D]").astype(int)
        leader = {n: n for n in number}

        def lead(n: int) -> int:
            while leader[n] != n:
                n = leader[n]
            return n

        for i in range(len(g)):
            some = np.flatnonzero((abs(day - day[i]) <= days) & (abs(lat - lat[i]) < 0.01) & (abs(lon - lon[i]) < 0.01))
            near = vincenty_metres(np.full(len(some), lat[i]), np.full(len(some), lon[i]), lat[some], lon[some]) <= 1000 * km
            for j in some[near]:
                a, b = sorted((lead(number[i]), lead(number[j])))
                leader[b] = a
        members = defaultdict(set)
        for n in number:
            members[lead(n)].add(n)
        for first, found in members.items():
            if len(found) > 1:
                mine = g[g.dr_no.isin(found)].day
                out.append((int(code), first, len(found), mine.min().date(), mine.max().date()))
    return out


def test_series_match_brute_force(spark, dated, scratch):
    data_dir, inc = dated
    expected = series_by_hand(inc[inc.lat.notna() & inc.lon.notna() & (inc.lat != 0) & (inc.lon != 0)])
    found = series.crime_series(spark, data_dir, out=scratch + "/series").collect()
    assert len(expected) > 0
    assert_same_rows(found, expected)
    written = spark.read.parquet(scratch + "/series")
    assert written.count() == written.select("crm_cd", "dr_no").distinct().count() == sum(r.reports for r in found)


def test_crowded_series(spark):
    """Invented incidents on a tight grid, some reports with rows at several places and days."""
    rng = np.random.default_rng(11)
    rows = [(int(rng.integers(1, 4)), int(rng.integers(0, 260)), 34 + int(rng.integers(0, 25)) * 0.0009,
             -118 + int(rng.integers(0, 25)) * 0.0011, int(rng.integers(0, 500))) for _ in range(600)]
    rows += [(9, n, 34.0, -118.0, 7 * n) for n in range(40)] + [(8, n, 34.0, -118.0, 8 * n) for n in range(9)]
    rows = [(*r[:4], date(2020, 1, 1) + timedelta(r[4])) for r in rows]
    frame = pd.DataFrame(rows, columns=["crm_cd", "dr_no", "lat", "lon", "day"]).astype({"day": "datetime64[ns]"})
    linked = series.linked_reports(spark.createDataFrame(rows + rows[:50], "crm_cd int, dr_no long, lat double, lon double, date date"))
    found = linked.groupBy("crm_cd", "first_dr_no").agg(F.count("*")).collect()
    expected = {r[:3] for r in series_by_hand(frame)}
    assert {tuple(r) for r in found} == expected and (9, 0, 40) in expected and not any(r[0] == 8 for r in expected)


def test_components_of_structs(spark):
    chain = [(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (60, 60)]
    edges = spark.createDataFrame(chain, "x int, y int").select(*[
        F.struct(F.lit("k").alias("kind"), F.col(c).alias("n")).alias(end) for c, end in (("x", "a"), ("y", "b"))])
    found = {r.id.n: r.component.n for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 50: 50, 51: 50}


def test_crowded_places_make_few_links(spark, monkeypatch):
    """Invented incidents on one day, each at its own place within 100 m: a link for each pair would be 44,850."""
    found, search = [], series.neighbouring_runs
    monkeypatch.setattr(series, "neighbouring_runs", lambda *a: found.append(search(*a)) or found[-1])
    rows = [(1, n, 34 + n % 20 * 0.00004, -118 + n // 20 * 0.00006, date(2020, 1, 1)) for n in range(300)]
    linked = series.linked_reports(spark.createDataFrame(rows, "crm_cd int, dr_no long, lat double, lon double, date date"))
    assert {(r.dr_no, r.first_dr_no) for r in linked.collect()} == {(n, 0) for n in range(300)}
    assert found[0].distinct().count() <= 12


def test_components_of_long_chains(spark):
    """Chains whose numbers are shuffled, a ring, a star, and the same numbers in another group."""
    order = np.random.default_rng(3).permutation(400).tolist()
    edges = [(1, a, b) for a, b in zip(order, order[1:])] + [(2, a, b) for a, b in zip(order[:200], order[1:200])]
    edges += [(3, n, (n + 1) % 30) for n in range(30)] + [(3, 100, n) for n in range(101, 140)] + [(4, 7, 7)]
    found = components_of_chains(spark.createDataFrame(edges, "kind int, a long, b long"), ["kind"])
    expected = {(1, n, 0) for n in range(400)} | {(2, n, min(order[:200])) for n in order[:200]}
    expected |= {(3, n, 0) for n in range(30)} | {(3, n, 100) for n in range(100, 140)}
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def shifts_by_hand(inc: pd.DataFrame, months: int = 12) -> list[tuple]:
    """Exact squared differences of every split."""
    month = inc.day.dt.year * 12 + inc.day.dt.month - 1
    first, n, out = int(month.min()), int(month.max() - month.min() + 1), []
    for (area, code), own in month.groupby([inc.area, inc.crm_cd]):
        history = np.bincount(own - first, minlength=n).tolist()
        total, before, best = sum(history), sum(history[:months]), None
        for k in range(months, n - months + 1):
            spread = -Fraction(before * before, k) - Fraction((total - before) ** 2, n - k)
            if best is None or spread < best[0]:
                best = spread, first + k, before / k, (total - before) / (n - k)
            before += history[k]
        if best:
            out.append((int(area), int(code), date(best[1] // 12, best[1] % 12 + 1, 1), *best[2:]))
    return out


def test_level_shifts_match_brute_force(spark, dated):
    data_dir, inc = dated
    expected = shifts_by_hand(inc)
    assert len(expected) > 0
    assert_same_rows(trends.level_shifts(spark, data_dir).collect(), expected)


def test_equal_splits_go_to_the_earlier_month(spark, scratch):
    """Invented histories of 36 months: a level one ties everywhere, a mirrored one at two months."""
    rows = [(1, 10, m) for m in range(36)] + [(1, 20, m) for m in (*range(14), *range(22, 36)) for _ in range(3)] + [(2, 10, 0)]
    spark.createDataFrame([(a, c, f"{m % 12 + 1}/5/{2001 + m // 12}") for a, c, m in rows],
                          "area int, crm_cd int, date_occ string").write.parquet(scratch + "/incidents.parquet")
    found = {(r.area, r.crm_cd): (r.shift_month, r.mean_before) for r in trends.level_shifts(spark, scratch).collect()}
    assert found == {(1, 10): (date(2002, 1, 1), 1.0), (1, 20): (date(2002, 3, 1), 3.0), (2, 10): (date(2002, 1, 1), 1 / 12)}


def test_released_people_hide_among_five(spark, odd, scratch):
    released = release.release_anonymous_incidents(spark, odd, out=scratch + "/release")
    sizes = Counter(tuple(r)[:5] for r in released.collect())
    assert min(sizes.values()) >= 5 and {"*"} < {key[4] for key in sizes}
    assert spark.read.parquet(scratch + "/release").count() == sum(sizes.values())
