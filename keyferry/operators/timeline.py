"""Skew-resistant window operations per key: lag/lead, running aggregates and as-of joins.

A window partitioned by key sends all rows of a key to one task, and in a change log a single hot
key can account for a large share of the data. A `Timeline` detects hot keys by sampling and
range-partitions their rows into slices by position. The window runs per slice, and its results
are merged with a one-row summary of the key's other slices.

Sampling only determines the split points. The result is exact for any choice of split points.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from keyferry.functions.changes import all_not_null
from keyferry.operators.per_key import join_per_key

MIN_SLICE_ROWS_SETTING = "spark.keyferry.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000

_SLICES_PER_PARTITION = 4
_SMALLEST_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32

Aggregate = Callable[[Column], Column]

_COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda left, right: coalesce(left + right, left, right),
}


@dataclass(frozen=True)
class Lookup:
    """A value computed from other rows with the same key. Built by the factory functions below.

    Attributes:
        ahead: Whether to read following rows instead of preceding rows.
        aggregate: `F.min`, `F.max` or `F.sum` over all those rows, or None for lag/lead.
    """

    value: Column
    ahead: bool
    aggregate: Aggregate | None = None

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return the lookup as a window expression over rows or slice summaries."""
        window = Window.partitionBy(*partition_by)
        if self.aggregate is None:
            return (lead if self.ahead else lag)(value).over(window.orderBy(*order_by))
        # A preceding frame in reverse order is linear; an unbounded following frame is quadratic.
        direction = desc if self.ahead else asc
        preceding_window = window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self.aggregate(value).over(preceding_window)

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate that summarizes a slice for the key's other slices."""
        if self.aggregate is None:
            return (min_by if self.ahead else max_by)(self.value, struct(*order_by))
        return self.aggregate(self.value)

    def merge(self, within_slice: Column, cross_slice: Column) -> Column:
        """Combine a row's within-slice result with the result from the other slices."""
        return (
            _COMBINERS[self.aggregate](within_slice, cross_slice)
            if self.aggregate
            else coalesce(within_slice, cross_slice)
        )


def previous(*fields: str | Column) -> Lookup:
    """Look up a struct of `fields` from the key's previous row; null for the first row."""
    return Lookup(struct(*fields), ahead=False)


def following(*fields: str | Column) -> Lookup:
    """Look up a struct of `fields` from the key's next row; null for the last row."""
    return Lookup(struct(*fields), ahead=True)


def earlier(aggregate: Aggregate, value: Column) -> Lookup:
    """Aggregate `value` over the key's preceding rows; null if none has a value."""
    return Lookup(value, ahead=False, aggregate=aggregate)


def later(aggregate: Aggregate, value: Column) -> Lookup:
    """Aggregate `value` over the key's following rows; null if none has a value."""
    return Lookup(value, ahead=True, aggregate=aggregate)


def fits_in_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether sorting `row_count` rows in one task is cheaper than detecting hot keys."""
    return row_count <= _min_slice_rows(spark) * _SMALLEST_SLICES_PER_TASK


def _min_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


@dataclass(frozen=True)
class Timeline:
    """The row ordering within each key, and the split points for hot keys.

    Attributes:
        keys: The grouping columns. Null keys form a group.
        position: The ordering column. Nulls sort first.
        cuts: Split points as ascending (hot key hash, position as string) pairs. Limited to about
            `_SLICES_PER_PARTITION` per shuffle partition, regardless of data size.
    """

    keys: tuple[str, ...]
    position: str
    cuts: tuple[tuple[int, str | None], ...] = ()

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str], position: str) -> Timeline:
        """Compute split points by counting rows and sampling the key and position columns.

        A key is hot if it has more rows than the average shuffle partition. `rows` only needs the
        same distribution as the data to be ordered, so pass the cheapest such DataFrame: typically
        the stored change log rather than one derived from it.
        """
        spark = rows.sparkSession
        total_rows = rows.count()
        if fits_in_one_task(spark, total_rows):
            return cls(tuple(keys), position)

        rows_per_partition = total_rows // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        slice_rows = max(
            _min_slice_rows(spark), rows_per_partition // _SLICES_PER_PARTITION
        )
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = rows.select(xxhash64(*keys).alias("_hash"), position).sample(
            stride / slice_rows, seed=0
        )
        key_window = Window.partitionBy("_hash")
        numbered = sample.withColumns(
            {
                "_number": row_number().over(key_window.orderBy(position)),
                "_key_rows": count("*").over(key_window) * slice_rows / stride,
            }
        )
        split_points = (
            numbered.filter(
                (col("_number") % stride == 0) & (col("_key_rows") > rows_per_partition)
            )
            .select("_hash", "_number", col(position).cast("string"))
            .collect()
        )
        return cls(
            tuple(keys),
            position,
            tuple(
                (key_hash, boundary) for key_hash, _, boundary in sorted(split_points)
            ),
        )

    def annotate(
        self, rows: DataFrame, tie: Column | None = None, **lookups: Lookup
    ) -> DataFrame:
        """Add one column per lookup.

        Args:
            tie: A boolean tiebreaker for rows with the same position; false sorts first. The
                order of rows that are equal in both is nondeterministic.
        """
        flagged = rows.withColumn("_tie", lit(False) if tie is None else tie)
        order_by = [self.position, "_tie"]
        if not self.cuts:
            return self._windowed(flagged, self.keys, order_by, lookups).drop("_tie")

        slice_id = struct(*self.keys, "_slice").alias("_slice_id")
        summaries = (
            self._sliced(flagged.filter(self._is_hot()))
            .groupBy(*self.keys, "_slice")
            .agg(
                *(
                    lookup.summary(order_by).alias(name)
                    for name, lookup in lookups.items()
                )
            )
        )
        cross_slice_cols = [
            lookup.over(col(name), self.keys, ["_slice"]).alias(name)
            for name, lookup in lookups.items()
        ]
        # At most four rows per split point, so this broadcast does not grow with the data.
        cross_slice_df = broadcast(
            summaries.select(slice_id, struct(*cross_slice_cols).alias("_across"))
        )
        partition_by = [*self.keys, "_slice", "_salt"]
        within_slice_df = self._windowed(
            self._sliced(flagged), partition_by, order_by, lookups
        )
        merged_cols = [
            lookup.merge(col(name), col("_across")[name]).alias(name)
            for name, lookup in lookups.items()
        ]
        joined = within_slice_df.select("*", slice_id).join(
            cross_slice_df, "_slice_id", "left"
        )
        return joined.select(*rows.columns, *merged_cols)

    def match(
        self,
        rows: DataFrame,
        facts: DataFrame,
        output_col: str,
        lookup: Lookup,
        *,
        inclusive: bool,
    ) -> DataFrame:
        """As-of join each row to the `earlier` or `later` aggregate of the facts with its key.

        Rows and facts are unioned and sorted once, avoiding a pairwise join. Null keys never match.

        Args:
            inclusive: Whether to include facts at the same position as the row.
        """
        fact_values = facts.filter(all_not_null(self.keys)).select(
            *self.keys,
            self.position,
            lookup.value.alias("_value"),
            lit(True).alias("_is_fact"),
        )
        combined = rows.withColumn("_is_fact", lit(False)).unionByName(
            fact_values, allowMissingColumns=True
        )
        facts_sort_last = inclusive == lookup.ahead
        matched = self.annotate(
            combined,
            tie=col("_is_fact") == facts_sort_last,
            **{output_col: Lookup(col("_value"), lookup.ahead, lookup.aggregate)},
        )
        return matched.filter(~col("_is_fact")).select(*rows.columns, output_col)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, how: str, where: Column
    ) -> DataFrame:
        """Run `join_per_key`, salting each hot key in proportion to its row count."""
        if not self.cuts:
            return join_per_key(rows, lookup_df, self.keys, how, where)
        split_counts_json = json.dumps(Counter(key_hash for key_hash, _ in self.cuts))
        split_counts = from_json(lit(split_counts_json), "map<string,int>").cast(
            "map<bigint,int>"
        )
        max_salt = when(self._is_hot(), split_counts[xxhash64(*self.keys)]).otherwise(0)
        salt = pmod(F.hash(self.position, spark_partition_id()), max_salt + 1)
        salted = rows.withColumn("_salt", salt)
        replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        return join_per_key(salted, replicated, [*self.keys, "_salt"], how, where).drop(
            "_salt"
        )

    @staticmethod
    def _windowed(
        rows: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str],
        lookups: dict[str, Lookup],
    ) -> DataFrame:
        return rows.withColumns(
            {
                name: lookup.over(lookup.value, partition_by, order_by)
                for name, lookup in lookups.items()
            }
        )

    def _is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(
            sorted({key_hash for key_hash, _ in self.cuts})
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add `_slice`, which increases with position and tiebreaker within a key, and `_salt`.

        Any number of duplicates can fall exactly on a split point, and position cannot separate
        them. They are assigned their own slices and salted by input partition ID.
        """
        position_type = rows.schema[self.position].dataType.simpleString()
        split_points = from_json(
            lit(
                json.dumps(
                    [
                        {"hash": key_hash, "at": boundary}
                        for key_hash, boundary in self.cuts
                    ]
                )
            ),
            "array<struct<hash:bigint,at:string>>",
        ).cast(f"array<struct<hash:bigint,at:{position_type}>>")
        search_key = struct(
            xxhash64(*self.keys).alias("hash"), col(self.position).alias("at")
        )

        def bisect(index: Column, step: Column) -> Column:
            return when(
                get(split_points, index + step - 1) < search_key, index + step
            ).otherwise(index)

        steps = [1 << power for power in reversed(range(len(self.cuts).bit_length()))]
        split_index = when(self._is_hot(), F.aggregate(lit(steps), lit(0), bisect))
        on_split_point = get(split_points, col("_passed")) == search_key
        offset = when(on_split_point, 1 + col("_tie").cast("int")).otherwise(0)
        return (
            rows.withColumn("_passed", split_index)
            .withColumn("_slice", col("_passed") * 3 + offset)
            .withColumn("_salt", when(on_split_point, spark_partition_id()))
            .drop("_passed")
        )
