"""Geodesic distance on the WGS-84 ellipsoid.

Vincenty's inverse method (Survey Review 23(176), 1975), iterated until the
longitude on the auxiliary sphere settles to 1e-12 rad, is evaluated by a
vectorised NumPy kernel over Arrow batches (a Pandas UDF). The solver is
iterative with a data-dependent number of steps; written as Catalyst
expressions it must be unrolled, which makes plans large, slow to optimise
and liable to blow up when a predicate on the distance is pushed through the
unrolled stages. As one Arrow-batched kernel it runs at millions of pairs
per second per core, and Spark still does all scanning, joining and
aggregation.

Null inputs, latitudes beyond +-90 and near-antipodal pairs where the
iteration does not settle give null.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patrolstat.functions import ship_by_value

ship_by_value(__name__)

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

KM_PER_MILE = 1.609344

MAX_ITERATIONS = 200
CONVERGED = 1e-12


def vincenty_metres(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray,
                    lon2: np.ndarray) -> np.ndarray:
    """Ellipsoidal distance in metres; NaN where undefined or unsettled."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    lat1, lon1, lat2, lon2 = (np.asarray(x, dtype="float64") for x in (lat1, lon1, lat2, lon2))
    valid = (np.isfinite(lat1) & np.isfinite(lon1) & np.isfinite(lat2) & np.isfinite(lon2)
             & (np.abs(lat1) <= 90) & (np.abs(lat2) <= 90))
    big_l = np.radians(np.where(valid, lon2 - lon1, 0.0))
    u1 = np.arctan((1 - f) * np.tan(np.radians(np.where(valid, lat1, 0.0))))
    u2 = np.arctan((1 - f) * np.tan(np.radians(np.where(valid, lat2, 0.0))))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    lam = big_l.copy()
    settled = np.zeros(lam.shape, dtype=bool)
    ss = cs = sig = c2a = c2sm = np.zeros(lam.shape)
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(MAX_ITERATIONS):
            sl, cl = np.sin(lam), np.cos(lam)
            ss = np.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
            cs = su1 * su2 + cu1 * cu2 * cl
            sig = np.arctan2(ss, cs)
            sa = np.where(ss == 0, 0.0, cu1 * cu2 * sl / ss)
            c2a = 1 - sa * sa
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * su1 * su2 / c2a)
            big_c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
            new = big_l + (1 - big_c) * f * sa * (
                sig + big_c * ss * (c2sm + big_c * cs * (-1 + 2 * c2sm * c2sm))
            )
            settled = np.abs(new - lam) <= CONVERGED
            lam = new
            if settled[valid].all():
                break
        usq = c2a * (a * a - b * b) / (b * b)
        big_a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
        big_b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
        dsig = big_b * ss * (c2sm + big_b / 4 * (
            cs * (-1 + 2 * c2sm * c2sm)
            - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
        metres = b * big_a * (sig - dsig)
    metres = np.where((ss == 0) & (cs > 0), 0.0, metres)
    return np.where(valid & settled, metres, np.nan)


def _as_nullable(values: np.ndarray) -> pd.Series:
    """NaN becomes a SQL null on the way back to Spark."""
    out = pd.array(values, dtype="Float64")
    out[np.isnan(values)] = pd.NA
    return pd.Series(out)


@F.pandas_udf(T.DoubleType())
def geodesic_km(lat1: pd.Series, lon1: pd.Series, lat2: pd.Series, lon2: pd.Series) -> pd.Series:
    """WGS-84 geodesic distance in km between (lat1, lon1) and (lat2, lon2)."""
    return _as_nullable(vincenty_metres(lat1.to_numpy("float64", na_value=np.nan),
                                        lon1.to_numpy("float64", na_value=np.nan),
                                        lat2.to_numpy("float64", na_value=np.nan),
                                        lon2.to_numpy("float64", na_value=np.nan)) / 1000.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                lon2: Column | str) -> Column:
    return geodesic_km(*(_col(c).try_cast("double") for c in (lat1, lon1, lat2, lon2)))


def chord_km(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str) -> Column:
    """Length of the straight line through the earth, never longer than the geodesic and cheap to compute."""
    def position(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
        lat, lon, squared = F.radians(lat), F.radians(lon), WGS84_F * (2 - WGS84_F)
        normal = WGS84_A / 1000 / F.sqrt(1 - squared * F.pow(F.sin(lat), 2))
        return normal * F.cos(lat) * F.cos(lon), normal * F.cos(lat) * F.sin(lon), normal * (1 - squared) * F.sin(lat)

    x, y, z = (F.pow(a - b, 2) for a, b in zip(position(_col(lat1), _col(lon1)), position(_col(lat2), _col(lon2))))
    return F.sqrt(x + y + z)


def distance_miles(lat1: Column | str, lon1: Column | str, lat2: Column | str,
                   lon2: Column | str) -> Column:
    return distance_km(lat1, lon1, lat2, lon2) / KM_PER_MILE


def with_geodesic_km(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                     out: str = "distance_km") -> DataFrame:
    """Add ``out``: distance in km from (lat1, lon1) to (lat2, lon2), degrees."""
    return df.withColumn(out, distance_km(lat1, lon1, lat2, lon2))


def with_geodesic_miles(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str,
                        out: str = "distance_miles") -> DataFrame:
    """Add ``out``: the same distance in statute miles."""
    return df.withColumn(out, distance_miles(lat1, lon1, lat2, lon2))
