"""Tests that approximate plans match exact results within their documented error bounds."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql.functions import lit

from keyferry.functions.times import timestamp_literal
from keyferry.model import ARRIVED_AT, OPERATION
from keyferry.operators import forecast
from keyferry.operators.monitoring import (
    LAG_QUANTILES,
    estimate_changed_keys,
    estimate_hot_keys,
)
from keyferry.plans import monitoring, monitoring_sql
from tests.support.compare import collect_rows, run_sql, collect_sorted_tuples
from tests.support.rows import KEY, RUN_TIME, create_df

LEARN_FROM = datetime(2024, 3, 1)
LEARN_UNTIL = datetime(2024, 3, 22)


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_as_dict(data_dir: str, query: str) -> dict:
    return dict(tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(data_dir, monitoring_sql.EXACT_CHANGED_KEYS).to_pylist()
    estimated_rows = collect_sorted_tuples(
        monitoring.approx_changed_keys(spark, data_dir)
    )
    for estimated, exact in zip(
        estimated_rows, sorted(tuple(row.values()) for row in exact_rows), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_distinct_key_estimate_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    changes_df = spark.range(2_000_000).withColumns(
        {OPERATION: lit("I"), ARRIVED_AT: timestamp_literal(RUN_TIME)}
    )
    assert estimate_changed_keys(changes_df, KEY).first().day_keys == pytest.approx(
        2e6, rel=0.03
    )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_day = query_as_dict(data_dir, monitoring_sql.SORTED_DAILY_LAGS)
    daily_quantiles = collect_rows(monitoring.approx_lag_quantiles(spark, data_dir))
    assert sorted(row["arrival_date"] for row in daily_quantiles) == sorted(lags_by_day)
    for row in daily_quantiles:
        lags = lags_by_day[row["arrival_date"]]
        assert row["row_count"] == len(lags)
        for name, quantile in LAG_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(lags)))
            max_rank = min(len(lags), math.ceil((quantile + 0.005) * len(lags)) + 1)
            assert lags[min_rank - 1] <= row[name] <= lags[max_rank - 1]


def test_hot_keys_are_detected_and_counted_within_error_bounds(spark, data_dir):
    exact_counts = query_as_dict(data_dir, monitoring_sql.ROWS_PER_ACCOUNT)
    total = sum(exact_counts.values())
    hot_keys = collect_sorted_tuples(monitoring.approx_hot_keys(spark, data_dir))
    assert {key for key, *_ in hot_keys} >= {
        key for key in exact_counts if exact_counts[key] >= total / 100
    }
    for key, estimate, total_rows in hot_keys:
        assert exact_counts[key] >= total / 200
        assert estimate == pytest.approx(exact_counts[key], abs=max(1, total / 400))
        assert total_rows == total


def test_hot_key_at_threshold_is_detected_in_high_cardinality_data(spark):
    df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(
        "case when id % 100 = 0 then -1 when id % 250 = 1 then -2 else id end as id"
    )
    assert collect_sorted_tuples(estimate_hot_keys(df, "id")) == [
        (-1, pytest.approx(10_000, abs=2_500), 1_000_000)
    ]


def test_volume_model_beats_mean_baseline_on_holdout_week(spark, large_sample_dir):
    hourly_counts = query_as_dict(
        large_sample_dir, monitoring_sql.ROWS_PER_ARRIVAL_HOUR
    )
    training_total = sum(
        count
        for hour, count in hourly_counts.items()
        if LEARN_FROM <= hour < LEARN_UNTIL
    )
    baseline = training_total / ((LEARN_UNTIL - LEARN_FROM) / timedelta(hours=1))
    holdout_rows = collect_sorted_tuples(
        monitoring.arrival_volume_model(spark, large_sample_dir)
    )

    hours = [LEARN_UNTIL + timedelta(hours=offset) for offset in range(168)]
    assert [row[:2] for row in holdout_rows] == [
        (hour, hourly_counts.get(hour, 0)) for hour in hours
    ]
    model_mae = mean(abs(predicted - actual) for _, actual, predicted in holdout_rows)
    assert model_mae <= 0.75 * mean(
        abs(baseline - actual) for _, actual, _ in holdout_rows
    )


@pytest.mark.parametrize("backlog", [0, 5_000])
def test_volume_model_is_robust_to_replayed_backlog(spark, backlog):
    noon_timestamps = [LEARN_FROM + timedelta(days=day, hours=12) for day in range(21)]
    arrivals = (
        noon_timestamps * 10 + [noon_timestamps[3] + timedelta(hours=5)] * backlog
    )
    changes_df = create_df(spark, zip(arrivals), f"{ARRIVED_AT} timestamp_ntz")
    model_df = forecast.fit_volume_model(
        forecast.count_hourly_arrivals(changes_df, LEARN_FROM, LEARN_UNTIL)
    )
    assert collect_sorted_tuples(model_df) == [
        (weekday, hour, pytest.approx(10 * (hour == 12)))
        for weekday in range(7)
        for hour in range(24)
    ]
