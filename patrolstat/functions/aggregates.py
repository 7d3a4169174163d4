"""Aggregate helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rows() -> Column:
    """Number of rows in the group."""
    return F.count(F.lit(1))


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (0 for an empty input, never null)."""
    return F.count(F.when(cond, F.lit(1)))
