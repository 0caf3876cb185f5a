"""Fit a linear trend and seasonality model to all monthly series at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    count_if,
    day,
    expr,
    max_by,
    month,
    sqrt,
    try_divide,
    when,
)

from releasedesk.functions.dates import month_number

MIN_POINTS_PER_MONTH = 2
# An RMSE below this is only rounding error, so a score normalized by it would be meaningless.
MIN_RMSE = 1e-6


def score_latest_anomaly(points: DataFrame) -> DataFrame:
    """Score each series' latest value by its residual, in RMSE units, against a model fitted to earlier values.

    The model is a common slope plus one intercept per calendar month. Its least-squares solution has a
    closed form: centre time and value on their calendar month's training means, then regress value on
    time. This needs a single shuffle and no matrix operations. Series that are not monthly, or have fewer
    than two training points for any calendar month, are excluded.
    """
    series_window = Window.partitionBy("series_code")
    season_window = Window.partitionBy("series_code", month("obs_date"))
    is_train = col("trains")
    time = month_number(col("obs_date"))
    value = col("obs_value")
    centred = (
        points.filter(value.isNotNull())
        .withColumn("trains", col("obs_date") < F.max("obs_date").over(series_window))
        .withColumns(
            {
                "season_points": count_if(is_train).over(season_window),
                "x": time - avg(when(is_train, time)).over(season_window),
                "y": value - avg(when(is_train, value)).over(season_window),
            }
        )
    )
    x = col("x")
    y = col("y")
    residual = col("residual")
    slope = try_divide(
        F.sum(when(is_train, x * y)).over(series_window),
        F.sum(when(is_train, x * x)).over(series_window),
    )
    covered_months = expr(
        f"bit_count(bit_or(shiftleft(1, month(obs_date))) FILTER (WHERE season_points >= {MIN_POINTS_PER_MONTH}))"
    )
    return (
        centred.withColumn("residual", y - slope * x)
        .groupBy("series_code")
        .agg(
            count_if(is_train).alias("train_points"),
            F.max("obs_date").alias("last_date"),
            max_by(value, "obs_date").alias("last_value"),
            max_by(value - residual, "obs_date").alias("expected"),
            sqrt(avg(when(is_train, residual * residual))).alias("rmse"),
            max_by(residual, "obs_date").alias("residual"),
            (bool_and(day("obs_date") == 1) & (covered_months == 12)).alias("fits"),
        )
        .filter("fits")
        .withColumn("surprise", when(col("rmse") >= MIN_RMSE, residual / col("rmse")))
        .drop("residual", "fits")
    )
