"""Append-only outputs of the change stream: deduplicated changes and deduplicated key changes.

Both jobs use Spark's state store; start them with `LARGE_STATE_SETTINGS`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import DataStreamWriter

from keyferry.functions.changes import is_before_image, all_not_null
from keyferry.model import ARRIVED_AT, LOADED_AT, SEQUENCE, TableKey
from keyferry.operators.key_changes import filter_key_changing_updates

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Drop the delivery timestamps and deduplicate the stream, however late duplicates arrive.

    The state holds one SHA-256 digest per change row, regardless of the table's width.
    """
    payload = _deduplicate_within_batches(changes.drop(LOADED_AT, ARRIVED_AT))
    digest = unhex(
        sha2(to_json(struct(*payload.columns), _FULL_PRECISION_OPTIONS), 256)
    )
    return (
        payload.withColumn("_digest", digest)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def pair_key_changes(changes: DataFrame, key: TableKey) -> DataFrame:
    """Emit each key change with `old_` and `new_` key columns once both its images have arrived."""

    def select_prefixed_keys(df: DataFrame, prefix: str) -> DataFrame:
        prefixed_cols = [col(name).alias(f"{prefix}_{name}") for name in key.columns]
        valid_df = df.filter(all_not_null([SEQUENCE, *key.columns])).select(
            SEQUENCE, *prefixed_cols
        )
        return _deduplicate_within_batches(valid_df).dropDuplicates()

    old_keys = select_prefixed_keys(changes.filter(is_before_image()), "old")
    return old_keys.join(
        select_prefixed_keys(filter_key_changing_updates(changes, key), "new"), SEQUENCE
    )


def append_to_folder(
    stream: DataFrame, folder: str, checkpoint: str
) -> DataStreamWriter:
    """Return a stream writer that appends each row to a Parquet folder exactly once."""
    return stream.writeStream.format("parquet").options(
        path=folder, checkpointLocation=checkpoint
    )


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming deduplication has no partial aggregation step, so a heavily duplicated row would
    skew the shuffle and overload one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
