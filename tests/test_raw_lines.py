"""Jobs over raw CSV lines against a plain-Python reading of the same lines.

Python's csv module (comma, double quotes, doubled quote inside) is the
independent parser; header copies and empty lines are dropped by comparing
with each file's line 0.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest

from patrolstat.plans import daypart, division_distance, raw_files, top_months
from patrolstat.sources import lines
from tests.helpers import assert_same_rows

INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def split(text: str) -> list[str]:
    return next(csv.reader([text])) if text else []


def read_raw(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir) / "raw_lines.parquet")


def data_lines(data_dir: str, prefix: str | None = None, file_name: str | None = None):
    raw = read_raw(data_dir)
    heads = {}
    for r in raw[raw.line_no == 0].itertuples():
        heads[r.file_name] = r.line[:-1] if r.line.endswith("\r") else r.line
    out = []
    for r in raw.itertuples():
        if prefix and not r.file_name.startswith(prefix):
            continue
        if file_name and r.file_name != file_name:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "" or text == heads.get(r.file_name):
            continue
        out.append((r.file_name, r.line_no, text))
    return out


def field(fields: list[str], i: int):
    v = fields[i] if i < len(fields) else None
    return v if v != "" else None


def as_int(v, bits=32):
    if v is None:
        return None
    v = v.strip()
    if not INT_TEXT.match(v):
        return None
    n = int(v)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def as_float(v):
    if v is None:
        return None
    try:
        return float(v.strip())
    except ValueError:
        return None


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_parse_incident_lines(spark, data_dir):
    expected = []
    for f, n, text in data_lines(data_dir, prefix="incidents_"):
        fs = split(text)
        expected.append((f, n, *[field(fs, i) for i in range(28)]))
    got = raw_files.parse_incident_lines(spark, data_dir)
    assert got.columns == ["file_name", "line_no", *lines.INCIDENT_FIELDS]
    assert_same_rows(got.collect(), expected)


def test_csv_scan_typed(spark, data_dir):
    expected = []
    for f, n, text in data_lines(data_dir, prefix="incidents_"):
        fs = split(text)
        expected.append((
            f, n, as_int(field(fs, 0), 64), field(fs, 2), as_int(field(fs, 3)), as_int(field(fs, 4)),
            field(fs, 15), as_int(field(fs, 16)), field(fs, 18), as_float(field(fs, 26)), as_float(field(fs, 27)),
        ))
    assert_same_rows(raw_files.csv_scan_typed(spark, data_dir).collect(), expected)


def test_project_positional_fields(spark, data_dir):
    expected = []
    for f, n, text in data_lines(data_dir, prefix="incidents_"):
        fs = split(text)
        expected.append((f, n, field(fs, 4), field(fs, 14), as_float(field(fs, 26)), as_float(field(fs, 27))))
    assert_same_rows(raw_files.project_positional_fields(spark, data_dir).collect(), expected)


def test_parse_station_lines(spark, data_dir):
    expected = []
    for _, n, text in data_lines(data_dir, file_name="police_stations.csv"):
        fs = split(text)
        expected.append((n, as_float(field(fs, 0)), as_float(field(fs, 1)), as_int(field(fs, 2)),
                         field(fs, 3), field(fs, 4), as_int(field(fs, 5))))
    assert_same_rows(raw_files.parse_station_lines(spark, data_dir).collect(), expected)


def part_minutes(t):
    if t is None:
        return "Night"
    for name, lo, hi in (("Morning", 300, 719), ("Afternoon", 720, 1019), ("Evening", 1020, 1259)):
        if lo <= t <= hi:
            return name
    return "Night"


def test_street_daypart_counts_from_lines(spark, data_dir):
    c = Counter()
    for _, _, text in data_lines(data_dir, prefix="incidents_"):
        fs = split(text)
        if len(fs) > 15 and fs[15] == "STREET":
            c[part_minutes(as_int(field(fs, 3)))] += 1
    got = daypart.street_daypart_counts_from_lines(spark, data_dir).collect()
    assert_same_rows(got, list(c.items()))


def _year_month_counts(data_dir, as_text):
    c = Counter()
    for _, _, text in data_lines(data_dir, prefix="incidents_"):
        d = field(split(text), 2)
        if as_text:
            key = (d[6:10], d[0:2]) if d is not None else (None, None)
        else:
            key = (as_int(d[6:10]), as_int(d[0:2])) if d is not None else (None, None)
        c[key] += 1
    return c


def test_top_months_from_csv(spark, data_dir):
    c = _year_month_counts(data_dir, as_text=False)
    by_year = {}
    for (y, m), n in c.items():
        by_year.setdefault(y, []).append((m, n))
    expected = []
    for y, months in by_year.items():
        months.sort(key=lambda mn: (-mn[1], (mn[0] is not None, mn[0] or 0)))
        expected += [(y, m, n, i + 1) for i, (m, n) in enumerate(months[:3])]
    got = top_months.top_months_from_csv(spark, data_dir).collect()
    assert_same_rows(got, expected)
    years = [r.Year for r in got]
    assert years == sorted(years, key=lambda y: (y is not None, y or 0))


def test_top_months_rank_from_csv(spark, data_dir):
    c = _year_month_counts(data_dir, as_text=True)
    by_year = {}
    for (y, m), n in c.items():
        by_year.setdefault(y, []).append((m, n))
    expected = []
    for y, months in by_year.items():
        for m, n in months:
            rank = 1 + sum(1 for _, other in months if other > n)
            if rank <= 3:
                expected.append((y, m, n, rank))
    assert_same_rows(top_months.top_months_rank_from_csv(spark, data_dir).collect(), expected)


def test_raw_line_audit(spark, data_dir):
    raw = read_raw(data_dir)
    heads = {r.file_name: r.line.rstrip("\r") if r.line.endswith("\r") else r.line
             for r in raw[raw.line_no == 0].itertuples()}
    stats = {}
    for r in raw.itertuples():
        s = stats.setdefault(r.file_name, Counter())
        s["lines"] += 1
        s["cr"] += r.line.endswith("\r")
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == heads.get(r.file_name):
            s["header"] += 1
        elif text == "":
            s["empty"] += 1
        else:
            s["data"] += 1
            s["short"] += len(split(text)) < len(split(heads[r.file_name]))
    expected = [(f, s["lines"], s["header"], s["empty"], s["cr"], s["short"], s["data"]) for f, s in stats.items()]
    assert_same_rows(raw_files.raw_line_audit(spark, data_dir).collect(), expected)


def test_division_distance_miles(spark, data_dir):
    from patrolstat.functions.geodesic import KM_PER_MILE, vincenty_metres

    stations = {}
    for _, n, text in data_lines(data_dir, file_name="police_stations.csv"):
        fs = split(text)
        prec = as_int(field(fs, 5))
        if prec is not None and (prec not in stations or n > stations[prec][0]):
            stations[prec] = (n, field(fs, 3), as_float(field(fs, 1)), as_float(field(fs, 0)))
    groups = {}
    for _, _, text in data_lines(data_dir, prefix="incidents_"):
        fs = split(text)
        lat, lon, weapon = as_float(field(fs, 26)), as_float(field(fs, 27)), field(fs, 16)
        if lat in (None, 0) or lon in (None, 0) or weapon is None or not weapon.startswith("1"):
            continue
        st = stations.get(as_int(field(fs, 4)))
        if st is None:
            key, dist = None, float("inf")
        else:
            key = st[1]
            y, x = st[2], st[3]
            dist = None if y is None or x is None else float(
                vincenty_metres([lat], [lon], [y], [x])[0]) / 1000 / KM_PER_MILE
        groups.setdefault(key, []).append(dist)
    expected = []
    for k, ds in groups.items():
        known = [d for d in ds if d is not None]
        expected.append((k, sum(known) / len(known) if known else None, len(ds)))
    got = division_distance.division_distance_miles(spark, data_dir).collect()
    assert_same_rows(got, expected, digits=6)
