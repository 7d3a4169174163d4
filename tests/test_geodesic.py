"""Geodesic distance on WGS-84: known values, symmetry, zero self-distance."""

from __future__ import annotations

import numpy as np
import pytest

from patrolstat.functions import geodesic
from patrolstat.functions.geodesic import KM_PER_MILE, vincenty_metres, with_geodesic_km, with_geodesic_miles

# Known distances in metres: analytic cases and worked examples from the
# geodesy literature (equator degree, quarter meridian, a very short line, a
# 10 000 km line).
KNOWN = [
    ((34.0, -118.0, 34.0, -118.0), 0.0),
    ((0.0, 0.0, 0.0, 1.0), 111319.490793),
    ((0.0, 0.0, 90.0, 0.0), 10001965.729313),
    ((-30.12345, 0.0, -30.12344, 0.00005), 4.944208),
    ((40.0, 0.0, 41.79331020506, 137.84490004377), 10000000.0),
]


@pytest.mark.parametrize("points,metres", KNOWN)
def test_known_distances_numpy(points, metres):
    got = vincenty_metres(*[np.array([p]) for p in points])[0]
    assert abs(got - metres) < 1e-3


def test_known_distances_in_spark(spark):
    rows = [(*p, m) for p, m in KNOWN] + [(-30.0, 0.0, 29.9, 179.8, None), (None, 1.0, 2.0, 3.0, None),
                                          (91.0, 0.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, m double")
    out = with_geodesic_km(df, "a", "b", "c", "d", "km").collect()
    for r in out:
        if r.m is None:
            assert r.km is None
        else:
            assert abs(r.km * 1000 - r.m) < 1e-3


def test_symmetry_and_units(spark):
    rng = np.random.default_rng(3)
    pts = np.column_stack([rng.uniform(33, 35, 50), rng.uniform(-119, -117, 50),
                           rng.uniform(33, 35, 50), rng.uniform(-119, -117, 50)])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double, d double")
    fwd = with_geodesic_km(df, "a", "b", "c", "d", "f")
    both = with_geodesic_km(fwd, "c", "d", "a", "b", "r")
    both = with_geodesic_miles(both, "a", "b", "c", "d", "mi")
    for r in both.collect():
        assert abs(r.f - r.r) < 1e-9
        assert abs(r.f / r.mi - KM_PER_MILE) < 1e-9


def test_filter_on_distance_keeps_plan_small(spark):
    df = spark.createDataFrame([(34.0, -118.0, 34.1, -118.1)], "a double, b double, c double, d double")
    out = with_geodesic_km(df, "a", "b", "c", "d", "km").where("km IS NOT NULL AND km > 1")
    assert out.count() == 1


def test_chord_is_a_close_lower_bound_of_the_geodesic(spark):
    points = [(34.0 + a / 7, -118.0 + b / 5, 34.0, -118.0) for a in range(-9, 9) for b in range(-9, 9)]
    points += [(0.0, 0.0, 0.0, 90.0), (89.9, 10.0, 89.9, -170.0), (-45.0, 179.9, -45.1, -179.9)]
    pairs = spark.createDataFrame(points, "a double, b double, c double, d double")
    found = pairs.select(geodesic.chord_km("a", "b", "c", "d").alias("chord"), geodesic.distance_km("a", "b", "c", "d").alias("km"))
    for chord, km in found.collect():
        assert chord <= km + 1e-9
        assert km > 400 or chord > 0.999 * km - 1e-9
