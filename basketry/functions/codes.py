"""Meaning of the coded columns of the action log and the user profiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# action_type codes of the action log
CLICK, CART, PURCHASE, FAVOURITE = 0, 1, 2, 3
# time_stamp code (mmdd) of the 11 November sale day
SALE_DAY = 1111
# age_range codes 1-8 are age bands, 1-3 the young bands; gender 0 female, 1 male
VALID_AGES = tuple(range(1, 9))
YOUNG_AGES = (1, 2, 3)
VALID_GENDERS = (0, 1)


def known_age(col: str | Column = "age_range") -> Column:
    """True when the age band is one of the valid codes 1-8 (NULL never matches)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.between(1, 8), F.lit(False))


def known_gender(col: str | Column = "gender") -> Column:
    """True when the gender is one of the valid codes 0 and 1 (NULL never matches)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*VALID_GENDERS), F.lit(False))


def day_date(code: str) -> Column:
    """The date of a yearless ``mmdd`` day code, in a leap year so that every code has one."""
    day = F.col(code)
    return F.make_date(F.lit(2000), F.floor(day / 100).cast("int"), day % 100)
