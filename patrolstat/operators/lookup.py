"""Joins of incident rows to small dimension tables (stations, geocoded points).

A dimension is broadcast only after a bounded row count proves it small;
beyond the bound the join is left to Spark's planner (sort-merge with
adaptive skew splitting), so the plan stays correct when a dimension grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table is.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def last_per_key(dim: DataFrame, key: str, order: str) -> DataFrame:
    """One row per non-null ``key``: the row with the highest ``order`` wins.

    A single aggregation with ``max_by`` over a struct of the other columns:
    partial aggregation runs before the shuffle, so a hot key costs one row
    per task, not one row per input row.
    """
    others = [c for c in dim.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(packed, F.col(order)).alias("__row"))
        .select(key, *[F.col(f"__row.{c}").alias(c) for c in others])
    )
