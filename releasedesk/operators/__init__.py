"""Publisher-agnostic DataFrame transformations.

Window functions here run over a single series after it has been reduced to one row per date, so the size of a
window partition is bounded by the date range, regardless of how often the series was fetched.
"""
