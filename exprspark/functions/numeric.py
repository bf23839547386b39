"""Numeric cleaning of expression text.

A cell is a number only if, after trimming spaces and tabs, it is a plain
decimal literal: optional sign, digits with at most one decimal point, and an
optional exponent.  Spark's own cast also accepts ``NaN``, ``Infinity``, ``1d``
and hexadecimal floats, so the pattern guards the cast.  Values beyond the
single-precision range become NULL, because features are stored as float.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal literal: sign, digits with at most one point (at least one digit), exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Largest finite single-precision value.
FLOAT32_MAX = 3.4028234663852886e38


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+\z", "")


def parse_number(c: str | Column) -> Column:
    """Text to double; NULL unless a plain decimal literal within single-precision range."""
    t = trim_blanks(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) <= F.lit(FLOAT32_MAX), v).cast("double")


def to_feature(c: str | Column) -> Column:
    """A parsed number narrowed to single precision."""
    return _col(c).cast("float")
