"""Top-k per group.

The input is normally an aggregate (one row per group and candidate), so the
window shuffle carries few rows. Spark plans ``rank <= k`` over a window as
a partial and a final ``WindowGroupLimit``, keeping at most k rows per group
before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIES = ("row_number", "rank")


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    ties: str = "row_number", out: str = "ranking") -> DataFrame:
    """Keep rows numbered 1..k within each group.

    ``ties='row_number'`` numbers rows one by one (put tie-breakers in
    ``order``); ``ties='rank'`` lets equal keys share a rank, so a group may
    keep more than k rows.
    """
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, not {ties!r}")
    spec = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    number = F.row_number() if ties == "row_number" else F.rank()
    return df.withColumn(out, number.over(spec)).where(F.col(out) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, out: str = "ranking") -> DataFrame:
    """Global top-k numbered 1..k (a bounded report, not a sample).

    Uses a global sort with limit, which Spark runs as a per-task top-k
    followed by one small merge: no full shuffle of the input.
    """
    top = df.orderBy(*order).limit(k)
    spec = Window.orderBy(*order)
    return top.withColumn(out, F.row_number().over(spec))
