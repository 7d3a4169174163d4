"""Income per area through geocoded points, against pandas."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patrolstat.plans import zipcodes


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def money(text):
    if text is None:
        return None
    digits = re.sub(r"\+$", "", re.sub(r"[$,]", "", text))
    return int(digits) if re.fullmatch(r"[0-9]+", digits) else None


def test_income_by_area(spark, data_dir):
    d = Path(data_dir)
    inc = pd.read_parquet(d / "incidents.parquet")
    rev = pd.read_parquet(d / "revgeo.parquet")
    income = pd.read_parquet(d / "income.parquet")
    head = rev.zip_code.str.slice(0, 5).str.strip()
    rev = rev.assign(z=head.where(head.str.fullmatch(r"[0-9]{5}", na=False)))
    per_point = rev.groupby(["lat", "lon"]).z.agg(lambda s: s.dropna().unique())
    resolved = {k: v[0] for k, v in per_point.items() if len(v) == 1}
    zinc = income.assign(m=income.estimated_median_income.map(money)).groupby("zip_code").m.max().dropna()
    rows = []
    for r in inc.itertuples():
        z = resolved.get((r.lat, r.lon))
        if z is not None and int(z) in zinc.index:
            rows.append((r.area, int(z), zinc[int(z)]))
    got = {r.area: r for r in zipcodes.income_by_area(spark, data_dir).collect()}
    frame = pd.DataFrame(rows, columns=["area", "zip", "income"])
    assert set(got) == set(frame.area)
    for area, g in frame.groupby("area"):
        r = got[area]
        assert r.matched == len(g) and r.zips == g.zip.nunique()
        assert abs(r.mean_income - g.income.mean()) < 1e-6 * g.income.mean()
        v = np.sort(g.income.to_numpy())
        assert v[(len(v) - 1) // 2 - max(1, len(v) // 50)] <= r.median_income <= v[min(len(v) - 1, (len(v) - 1) // 2 + max(1, len(v) // 50))]
