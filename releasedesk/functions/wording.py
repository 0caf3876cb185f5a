"""Number formatting and text templating expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    date_format,
    expr,
    format_string,
    ifnull,
    lit,
    sort_array,
    struct,
    when,
)

MISSING = "N/A"

_NUMBER_FORMAT = re.compile(r"(?P<sign>\+?)\.(?P<decimals>\d)f(?P<unit>.*)")
# Java formats large doubles using their shortest representation. To get the exact decimal value, split ``number``
# into a multiple of 2**32, an integer remainder and a fraction, convert each losslessly and sum them.
_EXACT_DECIMAL = """CAST(
    CAST(bigint(number / 4294967296D) AS DECIMAL(18, 0)) * 4294967296BD + bigint(number % 4294967296D) AS DECIMAL(28, 0)
) + CAST(number % 1 AS DECIMAL(9, 9))"""


def fixed(value: Column, decimals: int, signed: bool = False) -> Column:
    """Format a number in fixed-point notation without thousands separators, preserving nulls.

    Rounds half to even on the double's exact value, so 2.675 becomes ``2.67`` and 0.125 becomes ``0.12``;
    ``format_string`` would round both up. Negative zero has no minus sign. Above 1e27, digits beyond the
    double's shortest representation are printed as zeros.
    """
    digits = f"0.{'0' * decimals}".rstrip(".")
    pattern = f"'+{digits};-{digits}'" if signed else f"'{digits}'"
    exact_sql = f"format_number({_EXACT_DECIMAL}, {pattern})"
    default_sql = f"format_number(number + 0D, {pattern})"
    # A single-element array binds the value to a lambda variable, so its expression appears only once in the plan.
    formatter = expr(
        f"number -> if(abs(number) >= 1e13 AND abs(number) <= 1e27, {exact_sql}, {default_sql})"
    )
    return call_function("transform", array(value), formatter)[0]


def fill(template: str, **values: Column) -> Column:
    """Render an f-string-style template, substituting ``N/A`` for nulls.

    Placeholders resolve to ``values`` first, then to column names. A format spec is either a number format with an
    optional unit, as in ``{mom_pct:+.2f%}``, or a Spark date pattern, as in ``{last_date:MM/yyyy}``.
    """
    format_str = ""
    fields = []
    missing = lit(MISSING)
    for literal, name, spec, _ in Formatter().parse(template):
        format_str += literal.replace("%", "%%")
        if name:
            format_str += "%s"
            fields.append(
                ifnull(
                    _format_value(values[name] if name in values else col(name), spec),
                    missing,
                )
            )
    return format_string(format_str, *fields)


def _format_value(value: Column, spec: str) -> Column:
    if match := _NUMBER_FORMAT.fullmatch(spec):
        text = fixed(value, int(match["decimals"]), signed=bool(match["sign"]))
        return concat(text, lit(match["unit"])) if match["unit"] else text
    return date_format(value, spec) if spec else value.cast("string")


def direction_label(value: Column, positive_label: str, default_label: str) -> Column:
    """Return ``positive_label`` for positive values and ``default_label`` for negative, zero or null values."""
    return when(value > 0, positive_label).otherwise(default_label)


def format_change(direction: Column, change_pct: Column, decimals: int) -> Column:
    """Format a percent change with its direction label, as in ``alta de +1.5%``."""
    return fill(
        f"{{word}} de {{change:+.{decimals}f%}}", word=direction, change=change_pct
    )


def trend_label(
    value: Column, up: str = "up", down: str = "down", flat: str = "flat"
) -> Column:
    """Return ``up``, ``down`` or ``flat`` based on the value's sign, treating null as flat."""
    return when(value > 0, up).when(value < 0, down).otherwise(flat)


def lookup_option(key: Column, options: Mapping[str, Column | str | int]) -> Column:
    """Look up ``key`` in ``options``, returning null for unknown keys."""
    case_expr = None
    for name, option in options.items():
        case_expr = (F if case_expr is None else case_expr).when(key == name, option)
    return lit(None) if case_expr is None else case_expr


def concat_ordered(text: Column, sort_key: Column, separator: str = "\n") -> Column:
    """Concatenate a group's non-null strings, ordered by ``sort_key``."""
    ordered = sort_array(
        collect_list(struct(sort_key.alias("place"), text.alias("text")))
    )
    return array_join(ordered["text"], separator)
