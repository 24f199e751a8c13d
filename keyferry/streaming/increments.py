"""Helpers for running streaming queries and writing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from keyferry.session import temporary_settings
from keyferry.sources.tables import StoredTable

# Use RocksDB with changelog checkpointing so that streaming state can exceed the heap size.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Each micro-batch commits every state partition, so use few partitions when the state is small.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

INCREMENT = "_increment"

_MAX_SMALL_FILES = 100


def for_each_increment(
    stream_df: DataFrame,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls `batch_handler` with each micro-batch and its batch ID."""
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(batch_handler)


def is_increment_pending(table: StoredTable, increment: int) -> bool:
    """Return True if this micro-batch has not yet been committed to the table.

    Spark can replay the last micro-batch after a restart. Jobs commit the batch ID with their
    rows as the `increment` note, so each table can detect a replay independently. A table is
    tied to one checkpoint, because a new checkpoint restarts batch IDs at zero.
    """
    return table.version().notes.get("increment", -1) < increment


def append_once(
    table: StoredTable, rows: DataFrame, increment: int, **notes: Any
) -> None:
    """Append a micro-batch idempotently, skipping it if it is already committed."""
    if is_increment_pending(table, increment):
        table.append(rows, increment=increment, **notes)


def append_increment_once(
    log_table: StoredTable, rows: DataFrame, increment: int
) -> DataFrame:
    """Like `append_once`, but add the `INCREMENT` column and return the batch's stored rows."""
    if is_increment_pending(log_table, increment):
        tagged_df = rows.withColumn(INCREMENT, lit(increment).cast("long"))
        return log_table.append(tagged_df, increment=increment)
    return log_table.read().filter(col(INCREMENT) == increment)


def vacuum_and_compact(*tables: StoredTable) -> None:
    """Delete superseded files after a micro-batch, and compact small files once they accumulate."""
    for table in tables:
        table.compact(_MAX_SMALL_FILES)


def run_available_now(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    settings: Mapping[str, str],
) -> None:
    """Resume the queries from their checkpoints, process all available data, and stop them.

    A failed query does not stop the others. Its error is raised after all have terminated.
    """
    queries = []
    try:
        with temporary_settings(spark, settings):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if error := query.exception():
            raise error
