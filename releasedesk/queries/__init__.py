"""Predefined queries. Each takes a SparkSession and the landing directory and returns a DataFrame.

Date-dependent queries accept a ``run_day``. Queries that write output accept an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

# Used when the caller passes no run day. Queries never read the system clock, so any day can be rerun.
DEFAULT_RUN_DAY = date(2025, 4, 16)
