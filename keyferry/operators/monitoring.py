"""Feed health metrics: volume, replication lag, hot keys and pending changes."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from keyferry.functions.changes import (
    changes_key,
    is_data_change,
    all_not_null,
    operation_is,
)
from keyferry.functions.masks import mask_bit_length
from keyferry.functions.times import timestamp_literal, seconds_between
from keyferry.model import (
    ARRIVED_AT,
    BEFORE,
    COMMITTED_AT,
    DELETE,
    INSERT,
    MASK,
    OPERATIONS,
    UPDATE,
    TableKey,
)
from keyferry.operators.batches import changes_since, high_watermark

LAG_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8% using 8 KB per day.
_DISTINCT_SKETCH_BITS = 14
# The quantile rank error is at most 1/2000 of the row count.
_QUANTILE_ACCURACY = 2_000
# The frequency error is at most 3.5/8192 of the row count.
_MAX_TRACKED_KEYS = 6_000
_SKETCH_GROUPS = 64


def summarize_pending_batch(
    target: DataFrame, changes: DataFrame, key: TableKey
) -> DataFrame:
    """Summarize the next batch in one row: watermark, size, widest mask and key change count."""
    watermark = high_watermark(target)
    is_non_delete = ~operation_is(DELETE)
    mask_bits = when(is_non_delete, mask_bit_length(col(MASK)))
    return changes_since(changes, watermark).agg(
        timestamp_literal(watermark).alias("watermark"),
        count("*").alias("batch_rows"),
        count_if(is_non_delete).alias("non_delete_rows"),
        zeroifnull(F.max(mask_bits)).alias("widest_mask_bits"),
        count_if(changes_key(key)).alias("key_changes"),
    )


def compute_daily_health(
    changes: DataFrame, late_after_seconds: int = 3600
) -> DataFrame:
    """Report operation counts, missing commit times and replication lag per arrival date."""
    lag = col("_lag")
    return (
        changes.withColumn("_lag", _lag_seconds())
        .groupBy(_arrival_date())
        .agg(
            count_if(operation_is(INSERT)).alias("inserts"),
            count_if(operation_is(UPDATE)).alias("updates"),
            count_if(operation_is(DELETE)).alias("deletes"),
            count_if(operation_is(BEFORE)).alias("before_images"),
            count_if(~operation_is(*OPERATIONS).eqNullSafe(True)).alias("other_rows"),
            count_if(col(COMMITTED_AT).isNull()).alias("untimed_rows"),
            count_if(lag > late_after_seconds).alias("late_rows"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def estimate_changed_keys(changes: DataFrame, key: TableKey) -> DataFrame:
    """Count data changes per arrival date and estimate their daily and cumulative distinct keys.

    The log is scanned once to build one HyperLogLog sketch per day. The cumulative union reads
    only those sketches.
    """
    daily_sketches = (
        changes.filter(is_data_change() & all_not_null(key.columns))
        .groupBy(_arrival_date())
        .agg(
            count("*").alias("change_rows"),
            hll_sketch_agg(xxhash64(*key.columns), _DISTINCT_SKETCH_BITS).alias(
                "_keys"
            ),
        )
    )
    cumulative_window = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily_sketches.select(
        "arrival_date",
        "change_rows",
        hll_sketch_estimate("_keys").alias("day_keys"),
        hll_sketch_estimate(hll_union_agg("_keys").over(cumulative_window)).alias(
            "cumulative_keys"
        ),
    )


def estimate_lag_quantiles(
    changes: DataFrame, quantiles: Mapping[str, float] = LAG_QUANTILES
) -> DataFrame:
    """Return the row count and approximate lag quantiles, in seconds, per arrival date.

    Only data changes with a commit time are included.
    """
    estimates = percentile_approx(
        _lag_seconds(), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    daily_stats = (
        changes.filter(is_data_change() & col(COMMITTED_AT).isNotNull())
        .groupBy(_arrival_date())
        .agg(count("*").alias("row_count"), estimates.alias("_estimates"))
    )
    quantile_columns = [
        col("_estimates")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return daily_stats.select("arrival_date", "row_count", *quantile_columns)


def estimate_hot_keys(
    changes: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Estimate in one pass which key values occur in at least a `min_support` fraction of rows.

    Only frequent-item sketches are shuffled, and they are merged in two stages. To allow for
    sketch error, any value whose estimate reaches 75% of the threshold is reported.
    """
    report_threshold = min_support * 0.75
    top_k = math.ceil(2 / report_threshold)
    max_tracked = lit(max(_MAX_TRACKED_KEYS, 20 * top_k))
    sketches = (
        changes.filter(col(column).isNotNull())
        .select(column, (spark_partition_id() % _SKETCH_GROUPS).alias("_group"))
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", col(column), max_tracked).alias(
                "_sketch"
            ),
            count("*").alias("total_rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would have no sketch.
    merged = sketches.groupBy(lit(True).alias("_all")).agg(
        call_function("approx_top_k_combine", col("_sketch"), max_tracked).alias(
            "_sketch"
        ),
        F.sum("total_rows").alias("total_rows"),
    )
    top_items = call_function("approx_top_k_estimate", col("_sketch"), lit(top_k))
    return merged.select(
        inline(top_items).alias(column, "estimated_rows"), "total_rows"
    ).filter(col("estimated_rows") >= col("total_rows") * report_threshold)


def _arrival_date() -> Column:
    return col(ARRIVED_AT).cast("date").alias("arrival_date")


def _lag_seconds() -> Column:
    return seconds_between(col(COMMITTED_AT), col(ARRIVED_AT))
