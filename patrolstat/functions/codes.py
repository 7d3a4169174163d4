"""Code and coordinate predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_starts_with(c: Column | str, prefix: str) -> Column:
    """The code written in decimal starts with ``prefix``: a text test, not a range.

    With prefix '1', codes 1, 102 and 1000 pass and 400 fails; null fails.
    """
    return F.coalesce(_col(c).cast("string").startswith(prefix), F.lit(False))


def not_null_island(lat: Column | str, lon: Column | str) -> Column:
    """False for (0, 0); under three-valued logic unknown rows fail too.

    (null, 5) and (0, 5) pass; (null, 0) and (null, null) do not.
    """
    test = ~((_col(lat) == 0) & (_col(lon) == 0))
    return F.coalesce(test, F.lit(False))


def located(lat: Column | str, lon: Column | str) -> Column:
    """Both coordinates known and non-zero."""
    la, lo = _col(lat), _col(lon)
    return la.isNotNull() & lo.isNotNull() & (la != 0) & (lo != 0)
