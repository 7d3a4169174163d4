"""Merged files, near repeats, station closures and enriched rows against independent calculations."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patrolstat.functions.geodesic import vincenty_metres
from patrolstat.plans import enrichment, merges, stations
from patrolstat.sources import tables
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf0001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / f"{name}.parquet")


def merged_by_hand(raw: pd.DataFrame) -> tuple[dict, set]:
    """Current records and rejected lines, read with Python's own CSV module."""
    raw = raw[raw.file_name.str.startswith("incidents_")].drop_duplicates(["file_name", "line_no"])
    headers = {r.file_name: r.line.removesuffix("\r") for r in raw[raw.line_no == 0].itertuples()}
    versions, rejected = defaultdict(list), set()
    for r in raw.itertuples():
        line = r.line.removesuffix("\r")
        if line in ("", headers[r.file_name]):
            continue
        fields = next(csv.reader([line]))
        try:
            if len(fields) < len(headers[r.file_name].split(",")):
                raise ValueError
            versions[int(fields[0])].append((r.file_name, r.line_no, int(fields[4]) if fields[4].strip() else None, fields[18] or None))
        except ValueError:
            rejected.add((r.file_name, r.line_no))
    return {n: (*max(v, key=lambda x: x[:2]), len(v)) for n, v in versions.items()}, rejected


def test_merged_files_match_a_plain_reading(spark, data_dir, scratch):
    expected, rejected = merged_by_hand(load(data_dir, "raw_lines"))
    found = merges.merge_incident_files(spark, data_dir, out=scratch + "/store").collect()
    assert_same_rows(found, [(n, *v) for n, v in expected.items()])
    assert {(r.file_name, r.line_no) for r in merges.rejected_lines(spark, scratch + "/store").collect()} == rejected


def test_files_merge_in_any_order_and_any_number_of_times(spark, scratch):
    header = ",".join(f"F{i}" for i in range(28))

    def line(number: str, area: str, status: str) -> str:
        fields = [number, "", "", "", area, *[""] * 13, status, *['"a ""b"", c"'] * 9]
        return ",".join(fields)

    # Made-up report lines: new versions, damaged ones and repeated headers.
    files = {"incidents_a": [header, line("1", "07", "IC"), line("2", "1", "IC"), line("1", "8", "AA"), "", "3,cut"],
             "incidents_b": [header, line("2", "", ""), line("x", "1", "IC"), header, line(" 4 ", "9", "AO") + "\r"],
             "incidents_c": [header, line("2", "5", "JA"), '5,"never closed, ' + line("6", "1", "IC")]}
    rows = {name: spark.createDataFrame([(name, i, t) for i, t in enumerate(lines)], "file_name string, line_no long, line string")
            for name, lines in files.items()}
    expected = {(1, "incidents_a", 3, "8", "AA", 2), (2, "incidents_c", 1, "5", "JA", 3), (4, "incidents_b", 4, "9", "AO", 1)}
    for k, order in enumerate((["a", "b", "c"], ["c", "a", "a", "b"], ["b", "c", "b", "a", "c"])):
        store = f"{scratch}/{k}"
        for i, name in enumerate(order):
            merges.apply_files(rows["incidents_" + name], store)
            if i == 0:
                assert merges.write_current(spark, store).count() == len(
                    {r[0] for r in expected if r[0] != 4 or name == "b"} - ({1} if name != "a" else set()) - ({4} if name != "b" else set()))
        current = merges.write_current(spark, store)
        assert {(r.dr_no, r.file_name, r.line_no, r.area, r.status, r.versions) for r in current.collect()} == expected
        assert {r.lon for r in current.collect()} == {'a "b", c'}
        assert {(r.file_name, r.line_no, r.text.split(",")[0]) for r in merges.rejected_lines(spark, store).collect()} == {
            ("incidents_a", 5, "3"), ("incidents_b", 2, "x"), ("incidents_c", 2, "5")}


def follow_ups_by_hand(rows: pd.DataFrame, km: float = 0.2, days: int = 7) -> Counter:
    followed = Counter()
    for code, g in rows.groupby("crm_cd"):
        lat, lon, number, day = g.lat.to_numpy(), g.lon.to_numpy(), g.dr_no.to_numpy(), g.day.to_numpy()
        for i in range(len(g)):
            some = np.flatnonzero((number != number[i]) & (day >= day[i]) & (day <= day[i] + days)
                                  & (abs(lat - lat[i]) < 0.01) & (abs(lon - lon[i]) < 0.01))
            if len(some):
                metres = vincenty_metres(np.full(len(some), lat[i]), np.full(len(some), lon[i]), lat[some], lon[some])
                followed[int(code)] += int((metres <= 1000 * km).any())
    return followed


def closures_by_hand(inc: pd.DataFrame, st: pd.DataFrame) -> list:
    inc = inc[inc.lat.notna() & inc.lon.notna() & (inc.lat != 0) & (inc.lon != 0)]
    st = st.sort_values("fid")
    km = np.stack([vincenty_metres(inc.lat, inc.lon, np.full(len(inc), s.y), np.full(len(inc), s.x)) / 1000 for s in st.itertuples()], 1)
    own, ordered = km.argmin(1), np.sort(km, 1)
    out = []
    for i, s in enumerate(st.itertuples()):
        mine = ordered[own == i]
        means = (mine[:, 0].mean(), mine[:, 1].mean()) if len(mine) else (None, None)
        out.append((s.fid, s.division, len(mine), *means, float((mine[:, 1] - mine[:, 0]).sum())))
    return out


def test_station_closures_match_brute_force(spark, data_dir):
    assert_same_rows(stations.station_closure_impact(spark, data_dir).collect(),
                     closures_by_hand(load(data_dir, "incidents"), load(data_dir, "stations")), digits=5)


def test_enriched_incidents(spark, data_dir, scratch):
    inc, st, geo, income = (load(data_dir, n) for n in ("incidents", "stations", "revgeo", "income"))
    station = {s.prec: s for s in st.sort_values("fid").itertuples()}
    codes, money = defaultdict(set), defaultdict(list)
    for r in geo.itertuples():
        head = (r.zip_code or "").strip(" ")[:5]
        if len(head) == 5 and head.isdigit():
            codes[r.lat, r.lon].add(head)
    for r in income.itertuples():
        if r.estimated_median_income:
            money[r.zip_code].append(int(r.estimated_median_income.strip("$+").replace(",", "").replace("$", "")))
    expected = Counter()
    for r in inc.itertuples():
        s = station.get(r.area)
        located = r.lat == r.lat and r.lon == r.lon and r.lat and r.lon
        km = float(vincenty_metres([r.lat], [r.lon], [s.y], [s.x])[0]) / 1000 if s and located else None
        found = codes.get((r.lat, r.lon), ())
        zip5 = next(iter(found)) if len(found) == 1 else None
        expected[r.dr_no, r.source_file, r.status, s and s.division, km and round(km, 3), zip5,
                 max(money[int(zip5)], default=None) if zip5 else None] += 1
    rows = enrichment.enrich_incidents(spark, data_dir, out=scratch + "/enriched").collect()
    assert Counter((r.dr_no, r.source_file, r.status, r.division, r.distance_km and round(r.distance_km, 3), r.zip5, r.median_income)
                   for r in rows) == expected
    table = spark.read.parquet(scratch + "/enriched")
    assert set(tables.incidents(spark, data_dir).columns) < set(table.columns)
    assert table.where("year <> year(occ_date)").count() == 0


def test_split_tables_join_back(spark, data_dir, scratch):
    """Every row comes back; a description may differ only where its code has several or the row had none."""
    lookups = {(r.kind, r.code): r for r in enrichment.split_incident_codes(spark, data_dir, out=scratch + "/split").collect()}
    inc = tables.incidents(spark, data_dir)
    kinds = {text: (kind, code) for kind, (code, text) in enrichment.CODE_COLUMNS.items()}
    names = [c for c in inc.columns if c not in ("lat", "lon")]
    expected = Counter()
    for r in inc.collect():
        for text, (kind, code) in kinds.items():
            if r[code] is not None and r[text] is not None:
                found = lookups[kind, str(r[code])]
                assert found.description == r[text] or found.descriptions > 1
        expected[tuple(getattr(lookups.get((kinds[n][0], str(r[kinds[n][1]]))), "description", None) if n in kinds else r[n]
                       for n in names)] += 1
    back = enrichment.described_incidents(spark, scratch + "/split")
    assert Counter(tuple(r) for r in back.select(*names).collect()) == expected
