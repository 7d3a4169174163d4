"""Parts of the day.

The labels are Morning (05:00-11:59), Afternoon (12:00-16:59), Evening
(17:00-20:59) and Night (the rest). Bounds are minutes since midnight,
inclusive. Times are recorded as HHMM integers. ``encoding='minutes'``
compares the stored value with the minute bounds unchanged (the street
report's long-standing definition, under which 0930 counts as minute 930);
``encoding='hhmm'`` converts HHMM to minutes first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds in minutes since midnight for each labelled part of the
# day; any other value, and null, is Night.
DAYPART_BOUNDS = (
    ("Morning", 5 * 60, 11 * 60 + 59),
    ("Afternoon", 12 * 60, 16 * 60 + 59),
    ("Evening", 17 * 60, 20 * 60 + 59),
)
OTHERWISE = "Night"

ENCODINGS = ("minutes", "hhmm")


def hhmm_to_minutes(c: Column) -> Column:
    """HHMM to minutes since midnight: (c div 100) * 60 + c mod 100."""
    rest = c % 100
    return ((c - rest) / 100).cast("int") * 60 + rest


def part_of_day(c: Column | str, *, encoding: str) -> Column:
    """Label a time value; ``encoding`` is required: 'minutes' or 'hhmm'."""
    if encoding not in ENCODINGS:
        raise ValueError(f"encoding must be one of {ENCODINGS}, not {encoding!r}")
    value = F.col(c) if isinstance(c, str) else c
    if encoding == "hhmm":
        value = hhmm_to_minutes(value)
    label = None
    for name, lo, hi in DAYPART_BOUNDS:
        test = value.between(lo, hi)
        label = F.when(test, name) if label is None else label.when(test, name)
    return label.otherwise(OTHERWISE)
