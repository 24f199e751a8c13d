"""Ordered replay of a stored table as a stream, for backfilling streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NumericType, StructType

from keyferry.functions.times import timestamp_literal, seconds_between
from keyferry.model import ARRIVED_AT
from keyferry.session import temporary_settings
from keyferry.sources import files
from keyferry.sources.scratch import ScratchFolder
from keyferry.streaming.increments import LARGE_STATE_SETTINGS, run_available_now

_PARALLEL_FEEDS = 8
# One open file per micro-batch lets a task skip sorting. Above this limit, it falls back to a sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# A task buffers one row group for each open file.
_ROW_GROUP_BYTES = 16 * 1024 * 1024


def stream_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


class Replay(ScratchFolder):
    """Replays tables as consecutive micro-batches, restarting the jobs between batches.

    Example:
        with Replay(spark) as replay:
            replay.run(count_hourly_volume(replay.stream(changes_df), table, checkpoint_path))
    """

    def __init__(self, spark: SparkSession, increments: int = 3) -> None:
        super().__init__(spark, "replay")
        self._increments = increments
        self._feeds: list[str] = []

    def stream(self, df: DataFrame, order: str = ARRIVED_AT) -> DataFrame:
        """Return a stream that replays `df` in equal ranges of a timestamp or numeric column."""
        return stream_folder(self._spark, self.folder(df, order), df.schema)

    def folder(self, df: DataFrame, order: str = ARRIVED_AT) -> str:
        """Like `stream`, but return the directory that will receive the replayed files."""
        return self.folders([df], order)[0]

    def folders(self, dfs: Sequence[DataFrame], order: str = ARRIVED_AT) -> list[str]:
        """Like `folder`, but stage several DataFrames in parallel and return a path for each."""
        feed_paths = [
            f"{self.path}/feed-{len(self._feeds) + n}" for n in range(len(dfs))
        ]
        self._feeds += feed_paths

        @inheritable_thread_target(self._spark)
        def stage_batches(df: DataFrame, feed_path: str) -> None:
            tagged_df = df.withColumn("replay_increment", self._increment_of(df, order))
            writer = tagged_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.partitionBy("replay_increment").parquet(f"{feed_path}/waiting")
            files.make_folder(self._spark, f"{feed_path}/delivered")

        with temporary_settings(self._spark, _UNSORTED_WRITE_SETTINGS):
            with ThreadPoolExecutor(_PARALLEL_FEEDS) as pool:
                list(pool.map(stage_batches, dfs, feed_paths))
        return [f"{feed_path}/delivered" for feed_path in feed_paths]

    def run(
        self,
        *writers: DataStreamWriter,
        settings: Mapping[str, str] = LARGE_STATE_SETTINGS,
    ) -> None:
        """Publish the staged micro-batches one at a time, restarting the writers after each."""
        for batch_id in range(self._increments):
            for feed_path in self._feeds:
                staged_path = f"{feed_path}/waiting/replay_increment={batch_id}"
                if files.exists(self._spark, staged_path):
                    files.move(
                        self._spark, staged_path, f"{feed_path}/delivered/{batch_id}"
                    )
            run_available_now(self._spark, writers, settings)

    def _increment_of(self, df: DataFrame, order: str) -> Column:
        order_value = col(order)
        if not isinstance(df.schema[order].dataType, NumericType):
            order_value = seconds_between(timestamp_literal(datetime.min), order_value)
        order_value = order_value.cast("double")
        min_value, max_value = df.agg(F.min(order_value), F.max(order_value)).first()
        if min_value == max_value:
            return lit(0)
        batch_id = floor(
            (order_value - min_value) / (max_value - min_value) * self._increments
        )
        return least(batch_id, lit(self._increments - 1))
