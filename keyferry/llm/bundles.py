"""Shuffle large numbers of small fixed-width records by packing several into each row.

Spark has per-row overhead when storing, shuffling or sorting, and partial aggregation does not help
when most keys are unique. A bundle holds one slice's records for one hash bucket, as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyferry.llm.arrays import (
    binary_column,
    flatten_bytes,
    mix64,
    concat_ranges,
    is_run_start,
)
from keyferry.llm.tasks import Columns, map_sorted_groups

BUNDLE_SCHEMA = "bucket long, records binary"

# A task buffers about this many records at once, on either side of the shuffle.
_SLICE_RECORDS = 1 << 18
# Fewer buckets make Arrow batches of bundles large; more make small tasks emit near-empty bundles.
_MIN_BUCKETS = 1024


@dataclass(frozen=True)
class BucketPartitioner:
    """Hash-partitions records into `n_buckets` buckets, as rows matching `BUNDLE_SCHEMA`."""

    n_buckets: int

    @classmethod
    def sized_for(cls, n_records: int) -> BucketPartitioner:
        """Create a partitioner whose buckets each fit in a slice, given about `n_records`."""
        return cls(max(n_records // _SLICE_RECORDS, _MIN_BUCKETS))

    def by(self, field: str, chunks: Iterable[np.ndarray]) -> Iterator[Columns]:
        """Partition records into bundles by an integer field, so equal values share a bucket."""
        return (
            self._bundles(records, records[field]) for records in _iter_slices(chunks)
        )

    def by_frequent(
        self, field: str, chunks: Iterable[np.ndarray], mark: str | None = None
    ) -> Iterator[Columns]:
        """Partition like `by`, but salt each slice's hot keys across several buckets to limit skew.

        Each of those buckets gets at least two of the key's records, and one is the unsalted
        bucket. A key is therefore unique within a bucket only if it is unique in the whole table.

        Bucket assignment depends on record order, which must be the same when a task is retried.
        Read the records from a stored table, or materialize the bundles before the shuffle.

        Args:
            mark: Name of a boolean field that is set to whether the record's key was salted.
        """
        records_per_salt = max(_SLICE_RECORDS // self.n_buckets, 2)
        for records in _iter_slices(chunks):
            records, counts = sort_and_count(records, field)
            n_salts = np.repeat(np.maximum(counts // records_per_salt, 1), counts)
            if mark:
                records[mark] = n_salts > 1
            yield self._bundles(
                records, records[field] + concat_ranges(0, counts) % n_salts
            )

    def _bundles(self, records: np.ndarray, keys: np.ndarray) -> Columns:
        buckets = (mix64(keys) % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        return dict(
            zip(("bucket", "records"), pack_by_key(buckets, records), strict=True)
        )


def map_buckets(
    bundles: DataFrame,
    dtype: np.dtype,
    func: Callable[[Iterator[np.ndarray]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle bundles by bucket; apply `func` to each task's records in slices of whole buckets."""

    def process_partition(buckets: Iterator[pa.Table]) -> Iterable[Columns]:
        return func(
            _iter_slices(
                unpack_records(b["records"].combine_chunks(), dtype)[0] for b in buckets
            )
        )

    return map_sorted_groups(bundles, "bucket", process_partition, schema)


def sort_and_count(records: np.ndarray, field: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a copy of the records sorted by `field`, and the count of each distinct value."""
    records = records.take(np.argsort(records[field]))
    return records, np.diff(
        np.flatnonzero(is_run_start(records[field])), append=len(records)
    )


def pack_by_key(keys: np.ndarray, records: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and each key's records packed into one binary value."""
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(is_run_start(keys[order]))
    return keys[order[starts]], binary_column(
        records.take(order), np.append(starts, len(order))
    )


def unpack_records(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the records packed in a binary column, and the record count of each value."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), np.diff(offsets) // dtype.itemsize


def columns_to_records(dtype: np.dtype, columns: Columns) -> np.ndarray:
    """Build a structured array from non-null NumPy or Arrow columns. Missing fields are zero."""
    records = np.zeros(len(next(iter(columns.values()))), dtype)
    for name in columns.keys() & dtype.names:
        column = columns[name]
        if fields := dtype[name].names:
            column = columns_to_records(
                dtype[name], {field: column.field(field) for field in fields}
            )
        records[name] = column
    return records


def records_to_columns(records: np.ndarray) -> dict[str, pa.Array]:
    """Convert the fields of a structured array to Arrow columns."""
    return {name: _to_arrow_array(records[name]) for name in records.dtype.names}


def to_numpy_dtype(arrow_type: pa.DataType) -> np.dtype:
    """Convert a numeric Arrow type, or a struct of numeric types, to a NumPy dtype."""
    if pa.types.is_struct(arrow_type):
        return np.dtype(
            [(field.name, to_numpy_dtype(field.type)) for field in arrow_type]
        )
    return np.dtype(arrow_type.to_pandas_dtype())


def _to_arrow_array(values: np.ndarray) -> pa.Array:
    if names := values.dtype.names:
        return pa.StructArray.from_arrays(records_to_columns(values).values(), names)
    return pa.array(values.copy())


def _iter_slices(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= _SLICE_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)
