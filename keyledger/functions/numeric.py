"""Numeric column expressions: missing values, rounding and number tests.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as drop files write it: optional sign, digits with an
# optional fraction, or a bare fraction, and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number without a fraction part.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_to_long(c: Column | str) -> Column:
    """Round a double half away from zero and cast it to ``bigint``.

    This is how a database assigns a fraction to an integer column:
    2.5 becomes 3 and -2.5 becomes -3. Spark's ``round`` uses HALF_UP, which
    rounds away from zero. NULL and NaN become NULL; a value outside the
    ``bigint`` range becomes NULL instead of failing the job.
    """
    return F.round(nan_to_null(c)).try_cast("bigint")


def is_number(text: Column | str) -> Column:
    """True when a trimmed text field spells a decimal number (``NUMBER_PATTERN``).

    Cheaper than a regular expression per field: the text may hold only
    digits, signs, a point and exponent marks, and must parse as a double.
    Together these accept exactly the strings ``NUMBER_PATTERN`` accepts.
    """
    t = _col(text)
    only_number_chars = F.translate(t, "0123456789+-.eE", "") == F.lit("")
    return only_number_chars & (F.length(t) > 0) & t.try_cast("double").isNotNull()


def is_integer(text: Column | str) -> Column:
    """True when a trimmed text field spells a whole number that fits ``bigint``."""
    t = _col(text)
    only_digits = F.translate(t, "0123456789+-", "") == F.lit("")
    return only_digits & (F.length(t) > 0) & t.try_cast("bigint").isNotNull()
