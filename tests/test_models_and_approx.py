"""Approximate reports within their bounds; learned reports meet their quality bars."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from patrolstat.plans import quality


def incidents(data_dir):
    return pd.read_parquet(Path(data_dir) / "incidents.parquet")


def year_of(text):
    if text is None:
        return None
    t = text[6:10].strip()
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_reports_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inc = incidents(data_dir)
    exact = inc.assign(y=inc.date_rptd.map(year_of)).groupby("y", dropna=False).dr_no.nunique()
    got = {r.year: r.approx_reports for r in quality.approx_distinct_reports_by_year(spark, data_dir).collect()}
    assert len(got) == len(exact)
    for y, n in exact.items():
        key = None if pd.isna(y) else int(y)
        assert abs(got[key] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_frequent_crime_codes(spark, request, which):
    data_dir = request.getfixturevalue(which)
    inc = incidents(data_dir)
    n = len(inc)
    counts = inc.crm_cd.value_counts()
    got = {r.crm_cd: r.approx_incidents for r in quality.approx_frequent_crime_codes(spark, data_dir).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.008 * n:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.001 * n


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (order[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
