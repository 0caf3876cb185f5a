"""Build struct columns from keyword arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, named_struct


def struct_of(**fields: Column | str | float | None) -> Column:
    """Build a struct with fields in argument order, treating non-Column values as literals."""
    return named_struct(*(lit(part) for field in fields.items() for part in field))
