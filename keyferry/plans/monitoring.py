"""Plans that monitor the health and volume of the change feeds."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from keyferry.operators import forecast, monitoring
from keyferry.plans.workspace import Workspace, union_feed_reports


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume by operation, missing source timestamps and lag per feed and arrival date."""
    workspace = Workspace(spark, data_dir)
    return union_feed_reports(
        lambda feed, _key: monitoring.compute_daily_health(workspace.changes(feed))
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct keys per feed, for sizing and scheduling merges."""
    workspace = Workspace(spark, data_dir)
    return union_feed_reports(
        lambda feed, key: monitoring.estimate_changed_keys(workspace.changes(feed), key)
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of the account feed's replication lag."""
    return monitoring.estimate_lag_quantiles(
        Workspace(spark, data_dir).changes("account")
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate which accounts produce at least `min_share` of the feed's rows."""
    changes = Workspace(spark, data_dir).changes("account")
    return monitoring.estimate_hot_keys(changes, "account_id", min_share)


def arrival_volume_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_start: datetime = datetime(2024, 3, 1),
    train_end: datetime = datetime(2024, 3, 22),
    horizon: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Fit and save the account feed's hourly volume model, then compare its forecast to actuals."""
    workspace = Workspace(spark, data_dir, output_dir)
    changes = workspace.changes("account")
    fitted_model = forecast.fit_volume_model(
        forecast.count_hourly_arrivals(changes, train_start, train_end)
    )
    model = workspace.store("models/account_volume", fitted_model)
    actuals = forecast.count_hourly_arrivals(changes, train_end, train_end + horizon)
    return forecast.predict_volume(actuals, model)
