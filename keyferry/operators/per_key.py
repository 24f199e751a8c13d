"""Skew-resistant helpers for selecting one row per key and joining it back."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

_COPIES_PER_TASK = 100_000


def ranking_struct(
    columns: Iterable[str], keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of the non-key columns that sorts by `order_by`, then by the other columns.

    Nulls sort first. Every column acts as a tiebreaker, so results do not depend on input order.
    """
    tiebreakers = [
        name for name in columns if name not in keys and name not in order_by
    ]
    return struct(*order_by, *tiebreakers)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key by `ranking_struct`, plus any extra per-key aggregates.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the minimum row per key. See `max_row_per_key`."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def join_per_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join `df` to a lookup DataFrame with one or a few rows per key. Null keys never match.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits
    the skewed keys of `df` across tasks, but only if the join does not share its shuffle with an
    upstream or downstream aggregation. Adding a hash of the key to the join condition gives the
    join its own partitioning without changing the result, so skew handling always applies.
    """
    right_names = {name: f"_their_{name}" for name in keys}
    cast_right_keys = [
        col(right_names[name]).try_cast(df.schema[name].dataType) for name in keys
    ]
    conditions = [col(name) == col(right_names[name]) for name in keys]
    conditions.append(F.hash(*keys) == F.hash(*cast_right_keys))
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def semi_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in `lookup_df`."""
    return join_per_key(df, lookup_df.select(*keys), keys, "left_semi")


def anti_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in `lookup_df`, including rows with a null key column."""
    return join_per_key(df, lookup_df.select(*keys), keys, "left_anti")


def repeat_rows(
    df: DataFrame, count_col: str, keys: Sequence[str], max_copies: int | None = None
) -> DataFrame:
    """Repeat each row `count_col` times, distributing large counts across tasks.

    Args:
        max_copies: The maximum value of `count_col`, if known. A small value avoids a shuffle.
    """
    copies = col(count_col)
    batches = df.filter(copies > 0).withColumn(
        "_made", explode(sequence(lit(0), copies - 1, lit(_COPIES_PER_TASK)))
    )
    batch_size = least(copies - col("_made"), lit(_COPIES_PER_TASK))
    if max_copies is None or max_copies > _COPIES_PER_TASK:
        batches = batches.repartition(*keys, "_made")
    exploded = batches.withColumn("_copy", explode(sequence(lit(1), batch_size)))
    return exploded.drop(count_col, "_made", "_copy")


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(
        agg_func(ranking_struct(df.columns, keys, order_by)).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    row_columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.select(*row_columns, *aggregates)
