"""Forecast a feed's hourly volume as a baseline for detecting stalls and redeliveries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    make_dt_interval,
    median,
    try_divide,
    weekday,
    zeroifnull,
)

from keyferry.functions.times import hour_start, timestamp_literal
from keyferry.model import ARRIVED_AT
from keyferry.operators.batches import changes_before, changes_since


def count_hourly_arrivals(
    changes: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count `actual_rows` per `hour_start` in [`start`, `end`), including empty hours."""
    counts = (
        changes_before(changes_since(changes, start), end)
        .groupBy(hour_start(col(ARRIVED_AT)).alias("hour_start"))
        .count()
    )
    offsets = changes.sparkSession.range(
        0, (end - start) // timedelta(hours=1), numPartitions=1
    )
    hour = hour_start(timestamp_literal(start)) + make_dt_interval(
        hours=col("id").cast("int")
    )
    return (
        offsets.select(hour.alias("hour_start"))
        .join(counts, "hour_start", "left")
        .select("hour_start", zeroifnull("count").alias("actual_rows"))
    )


def fit_volume_model(hourly_counts: DataFrame) -> DataFrame:
    """Fit `expected_rows` per `weekday` and `hour` to the output of `count_hourly_arrivals`.

    The model multiplies a weekday level by an hour-of-day seasonal factor. Both are medians, so
    they are robust to stalls or redelivered backlogs in the training period. The window functions
    process one row per hour of that period, regardless of the size of the feed.
    """
    volume = col("actual_rows").cast("double")
    daily_mean = avg(volume).over(Window.partitionBy(col("hour_start").cast("date")))
    with_seasonality = (
        _with_weekday_and_hour(hourly_counts)
        .withColumn("_relative", try_divide(volume, daily_mean))
        .withColumn("_shape", median("_relative").over(Window.partitionBy("hour")))
    )
    level = median(try_divide(volume, "_shape")).over(Window.partitionBy("weekday"))
    expected = zeroifnull(level * col("_shape"))
    return with_seasonality.select(
        "weekday", "hour", expected.alias("expected_rows")
    ).distinct()


def predict_volume(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add `expected_rows` for each `hour_start`, using 0 for hours of the week not in the model."""
    joined = _with_weekday_and_hour(hours).join(model, ["weekday", "hour"], "left")
    return joined.select(
        *hours.columns, zeroifnull("expected_rows").alias("expected_rows")
    )


def _with_weekday_and_hour(hours: DataFrame) -> DataFrame:
    start = col("hour_start")
    return hours.withColumns(
        {"weekday": weekday(start.cast("date")), "hour": F.hour(start)}
    )
