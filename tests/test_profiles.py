"""Column profile and preview against pandas readings of the same table."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patrolstat.plans import filters, quality
from tests.helpers import assert_same_rows


@pytest.fixture(params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_column_null_profile(spark, data_dir):
    inc = pd.read_parquet(Path(data_dir) / "incidents.parquet")
    expected = []
    for c in inc.columns:
        s = inc[c]
        nulls = int(s.isna().sum())
        if s.dtype == object:
            blanks = int(s.dropna().map(lambda v: v.strip(" \t\n\r\x0b\x0c") == "").sum())
            zeros = 0
        else:
            blanks = 0
            zeros = int((s == 0).sum())
        expected.append((c, nulls, blanks, zeros))
    got = quality.column_null_profile(spark, data_dir).collect()
    assert [r.column for r in got] == list(inc.columns)
    assert_same_rows(got, expected)


def test_preview_first_rows(spark, data_dir):
    inc = pd.read_parquet(Path(data_dir) / "incidents.parquet")
    cols = ["dr_no", "source_file", "status", "date_occ", "area", "premis_desc", "weapon_used_cd", "lat", "lon"]
    got = filters.preview_first_rows(spark, data_dir).collect()
    assert len(got) == min(20, len(inc))
    keys = [(r.dr_no, r.source_file, r.status is not None, r.status or "") for r in got]
    assert keys == sorted(keys)
    ordered = inc.assign(_s=inc.status.notna(), _t=inc.status.fillna("")).sort_values(
        ["dr_no", "source_file", "_s", "_t"], kind="stable")
    boundary = ordered.iloc[len(got) - 1]
    before = ordered[(ordered.dr_no < boundary.dr_no)]
    got_keys = {(r.dr_no, r.source_file) for r in got}
    assert set(zip(before.dr_no, before.source_file)) <= got_keys
    for r in got:
        match = inc[(inc.dr_no == r.dr_no) & (inc.source_file == r.source_file)]
        assert len(match) > 0
        assert any(np.isclose(m.lat, r.lat) if r.lat is not None else pd.isna(m.lat)
                   for m in match.itertuples())
