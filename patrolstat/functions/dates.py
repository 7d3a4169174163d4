"""Dates of the incident files.

Dates are text. Most read ``MM/dd/yyyy hh:mm:ss AM``; a few are padded with
spaces, written ``M/d/yyyy`` or as ISO ``yyyy-MM-ddTHH:mm:ss``. Parsing uses
``try_to_timestamp`` so bad text gives null under ANSI mode instead of
failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three accepted forms of a date, in Spark datetime-pattern notation.
DATE_FORMATS = ("MM/dd/yyyy hh:mm:ss a", "M/d/yyyy", "yyyy-MM-dd'T'HH:mm:ss")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """The calendar date of trimmed text in any accepted form, else null."""
    text = F.trim(_col(c))
    stamps = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in DATE_FORMATS]
    return F.to_date(F.coalesce(*stamps))


def with_parsed_dates(df: DataFrame, dates: Mapping[str, str]) -> DataFrame:
    """Add parsed dates (``{out: text column}``) and keep rows where all of them read.

    Each date is parsed once per row: the parsed values come out of a
    one-element ``explode``, so the null test stays above it instead of being
    pushed below with its own copy of the parse.
    """
    parsed = F.struct(*[parse_date(src).alias(out) for out, src in dates.items()])
    d = df.select("*", F.explode(F.array(parsed)).alias("__dates")).select(
        *df.columns, *[F.col(f"__dates.{out}").alias(out) for out in dates]
    )
    keep = None
    for out in dates:
        test = F.col(out).isNotNull()
        keep = test if keep is None else keep & test
    return d.where(keep)


def year_chars(c: Column | str) -> Column:
    """Characters 7-10 as text, exactly as written."""
    return F.substring(_col(c), 7, 4)


def month_chars(c: Column | str) -> Column:
    """Characters 1-2 as text, exactly as written."""
    return F.substring(_col(c), 1, 2)


def trimmed_int(c: Column) -> Column:
    """Trimmed text read as an integer; anything else is null."""
    return F.trim(c).try_cast("int")


def year_from_chars(c: Column | str) -> Column:
    """Year read from characters 7-10, trimmed; non-integers give null."""
    return trimmed_int(year_chars(c))


def month_from_chars(c: Column | str) -> Column:
    """Month read from characters 1-2, trimmed; non-integers give null."""
    return trimmed_int(month_chars(c))
