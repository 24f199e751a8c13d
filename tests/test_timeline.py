"""Tests that splitting hot keys into slices reduces skew without changing results."""

from __future__ import annotations

from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from keyferry.operators.timeline import Timeline, earlier, following, later, previous
from keyferry.session import temporary_settings
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import at, create_df, sequence

POSITIONS = {
    "string": sequence,
    "decimal(38,0)": lambda number: Decimal(10**34 + number),
    "timestamp_ntz": lambda number: at(number / 7),
}
KEYS = ["hot"] * 6 + [None, None, "a", "b", "c"]


@pytest.mark.parametrize("position_type", POSITIONS)
def test_window_lookups_span_slice_boundaries(spark, sliced, position_type):
    rng = Random(position_type)
    rows = [
        {
            "key": rng.choice(KEYS),
            "position": POSITIONS[position_type](number),
            "number": number,
            "rare": rng.choice([None] * 30 + [rng.randrange(100)]),
        }
        for number in range(300)
    ]
    schema = f"key string, position {position_type}, number int, rare int"
    unordered_df = create_df(spark, rng.sample(rows, 300), schema)
    timeline = Timeline.measure(unordered_df, ["key"], "position")
    assert len(timeline.cuts) > 10

    def build_expected_row(index: int, row: dict) -> dict:
        preceding_rows = [other for other in rows[:index] if other["key"] == row["key"]]
        following_rows = [
            other for other in rows[index + 1 :] if other["key"] == row["key"]
        ]
        preceding_values = [
            other["rare"] for other in preceding_rows if other["rare"] is not None
        ]
        return row | {
            "last": preceding_rows[-1]["number"] if preceding_rows else None,
            "next": following_rows[0]["number"] if following_rows else None,
            "so_far": sum(preceding_values) if preceding_values else None,
            "to_come": min(
                (
                    other["rare"]
                    for other in following_rows
                    if other["rare"] is not None
                ),
                default=None,
            ),
        }

    lag_lead_df = timeline.annotate(
        unordered_df, last=previous("number"), next=following("number")
    )
    annotated = timeline.annotate(
        lag_lead_df.withColumns(
            {"last": col("last.number"), "next": col("next.number")}
        ),
        so_far=earlier(F.sum, col("rare")),
        to_come=later(F.min, col("rare")),
    )
    assert_same_rows(
        collect_rows(annotated),
        [build_expected_row(*entry) for entry in enumerate(rows)],
    )


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("look", [earlier, later])
def test_as_of_join_matches_brute_force_join(spark, sliced, look, inclusive):
    rng = Random(0)
    schema = "key string, position int, number int"
    records = [(rng.choice(KEYS), rng.randrange(40), number) for number in range(320)]
    left_rows = records[:300]
    right_rows = records[300:]
    timeline = Timeline.measure(
        create_df(spark, left_rows, schema), ["key"], "position"
    )
    joined = timeline.match(
        create_df(spark, left_rows, schema).repartition(3),
        create_df(spark, right_rows, schema),
        "found",
        look(F.max, col("number")),
        inclusive=inclusive,
    )

    def find_expected_match(key: str | None, position: int) -> int | None:
        offsets = {
            number: right_position - position
            for right_key, right_position, number in right_rows
            if right_key == key
        }
        sign = 1 if look is later else -1
        min_distance = 0 if inclusive else 1
        candidates = [
            number
            for number, offset in offsets.items()
            if offset * sign >= min_distance
        ]
        return max(candidates, default=None) if key else None

    assert {row["number"]: row["found"] for row in collect_rows(joined)} == {
        number: find_expected_match(key, position)
        for key, position, number in left_rows
    }


def running_maximum(timeline: Timeline, rows: DataFrame) -> DataFrame:
    return timeline.annotate(rows, highest=earlier(F.max, col("position")))


def joined_maximum(timeline: Timeline, rows: DataFrame) -> DataFrame:
    max_per_key = rows.groupBy("key").agg(F.max("position").alias("highest"))
    return timeline.join(rows, max_per_key, "inner", col("position") <= col("highest"))


@pytest.mark.parametrize("work", [running_maximum, joined_maximum])
@pytest.mark.parametrize(
    "hot_position", ["id", "7"], ids=["long history", "copies of one row"]
)
def test_hot_key_is_distributed_across_partitions(spark, sliced, hot_position, work):
    skewed_df = spark.range(0, 60_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) as key",
        f"if(id % 3 = 0, {hot_position}, id) as position",
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        result = work(Timeline.measure(skewed_df, ["key"], "position"), skewed_df)
        partition_stats = result.groupBy(spark_partition_id()).agg(
            count("*"), F.max("highest")
        )
        partition_sizes = [size for _, size, _ in partition_stats.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 10


def test_small_inputs_are_not_split(spark):
    df = spark.range(100).selectExpr("1 as key", "id as position")
    assert Timeline.measure(df, ["key"], "position").cuts == ()
