"""Strict date parsing, Portuguese month names and calendar arithmetic."""

from __future__ import annotations

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    floor,
    last_day,
    least,
    lit,
    lpad,
    make_date,
    split,
    substring,
    translate,
    weekday,
    when,
)

# The Portuguese month names in calendar order.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

_FIELD_DIGITS = {
    "dd": "[0-9]{2}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "yyyy": "(?!0000)[0-9]{4}",
}
_FRIDAY = 4


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date that exactly matches ``pattern`` (dd, MM, yyyy or a leading M), or return null.

    The format is validated first because Spark also accepts signed years and year zero, and incurs the cost of an
    exception for any other malformed value. The fields are then put in ISO order and cast, which is several times
    faster than parsing by pattern.
    """
    regex = re.sub("dd|MM?|yyyy", lambda match: _FIELD_DIGITS[match[0]], pattern)
    matches_format = text.rlike(rf"\A{regex}\z")
    if "MM" not in pattern:
        text, pattern = lpad(text, len(pattern) + 1, "0"), f"M{pattern}"
    fields = (
        text.substr(pattern.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
        if field in pattern
    )
    return when(matches_format, concat_ws("-", *fields).try_cast("date"))


def parse_leading_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd prefix, ignoring any trailing text."""
    return parse_date(substring(text, 1, 10), "yyyy-MM-dd")


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    return when(
        year.between(1, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def named_month(name: Column, year: Column, any_case: bool = False) -> Column:
    """Return the first day of the named month, or null if ``name`` is not in ``MONTH_NAMES``."""
    names = " ".join(MONTH_NAMES)
    if any_case:
        name = translate(name, names.upper(), names.lower())
        names = names.lower()
    return month_start(
        year.try_cast("int"), array_position(split(lit(names), " "), name).cast("int")
    )


def month_number(day: Column) -> Column:
    """Return a month index counted from year zero, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def month_end(month_index: Column) -> Column:
    """Return the last day of the month for an index produced by ``month_number``."""
    return last_day(add_months(lit(date(2000, 1, 1)), month_index - (2000 * 12 + 1)))


def month_label(day: Column) -> Column:
    """Format a date as an English axis label, such as ``Feb/24``."""
    return date_format(day, "MMM/yy")


def is_business_day(day: Column) -> Column:
    """Check whether the date falls on Monday to Friday. Holidays are ignored."""
    return weekday(day) <= _FRIDAY


def add_business_days(day: Column, count: int) -> Column:
    """Add ``count`` business days to ``day``, treating weekend dates as the preceding Friday."""
    if count < 1:
        raise ValueError(f"count must be positive, not {count}")
    monday = date_sub(day, weekday(day))
    offset = least(weekday(day), lit(_FRIDAY)) + count
    return date_add(monday, offset + floor(offset / 5).cast("int") * 2)


def previous_month(day: date) -> date:
    """Return the first day of the previous calendar month."""
    return (day.replace(day=1) - timedelta(days=1)).replace(day=1)
