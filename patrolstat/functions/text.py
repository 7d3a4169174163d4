"""Text normalisation: padding, case folding, zip codes and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Digits with an optional sign, point and exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def collapse_spaces(c: Column) -> Column:
    """Trim outer white space and turn each inner run into one space."""
    return F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")


def fold_premises(c: Column) -> Column:
    """Outer white space removed and letters upper-cased (Unicode rules)."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def zip5(c: Column) -> Column:
    """First five characters, trimmed, when they are five digits; else null."""
    head = F.trim(F.substring(c, 1, 5))
    return F.when(head.rlike(r"^[0-9]{5}$"), head)


def money_whole(c: Column) -> Column:
    """Whole dollars from text such as '$52,315' or '$250,001+'; else null."""
    digits = F.regexp_replace(F.regexp_replace(c, r"[$,]", ""), r"\+$", "")
    return F.when(digits.rlike(r"^[0-9]+$"), digits.try_cast("bigint"))


def open_ended(c: Column) -> Column:
    """True when the money text ends in '+', null when it does not read."""
    return F.when(money_whole(c).isNotNull(), c.endswith("+"))


def plain_double(c: Column) -> Column:
    """Trimmed decimal text as a double; anything else, such as '12D' or 'NaN', is null."""
    text = F.trim(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
