"""Numeric parsing and arithmetic that represent all missing values as null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import translate, try_divide, when

ZERO_TOLERANCE = 1e-9

_PLAIN_NUMBER = r"\A\s*+[+-]?[0-9]++(?:\.[0-9]++)?\s*+\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def snap_to_zero(value: Column) -> Column:
    """Round near-zero values to zero, so floating-point error is not reported with a sign or used as a divisor."""
    return when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if either is null or the base is zero."""
    return (try_divide(value, base) - 1) * 100


def parse_number(text: Column) -> Column:
    """Parse numbers like ``-12`` or ``0.5``. Return null for placeholders (``...``), exponents and decimal commas."""
    return when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_prose_number(text: Column) -> Column:
    """Parse a Portuguese-formatted number such as ``+7,5%`` or ``–R$0,12``, treating an en dash as minus."""
    return translate(text, ",–R$%", ".-").try_cast("double")
