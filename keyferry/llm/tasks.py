"""Runs numpy code inside Spark tasks, on slices of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyferry.llm.arrays import is_run_start
from keyferry.session import temporary_settings
from keyferry.sources import files
from keyferry.sources.scratch import ScratchFolder

Columns = Mapping[str, Any]

# Bytes of text per slice, sized so the working arrays (about 30x larger) stay in the CPU cache.
SLICE_BYTES = 1 << 20

_ARCHIVE = "keyferry-sources.zip"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ship_package_lock = threading.Lock()


class StepMaterializer(ScratchFolder):
    """Scratch storage that cleans up each step's shuffle files once its output is written."""

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` to scratch storage and return a DataFrame that reads it back."""
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return super().materialize(df, partition_by)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in a shared folder that outlives the call, and read it back."""
    return StepMaterializer(df.sparkSession, label).materialize(df)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields columns by name, which are cast to `schema`."""
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of whole rows with about `slice_bytes` of `text` each."""
    return map_partitions(
        documents, lambda batches: map(func, text_slices(batches, slice_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Columns],
    schema: str,
    slice_rows: int = 1,
) -> DataFrame:
    """Group by an integer key and apply `func` to complete groups.

    Each call receives enough groups to reach `slice_rows` rows, so one group by default. The
    caller must keep group sizes bounded.
    """
    return map_sorted_groups(
        df, key, lambda slices: map(func, slices), schema, slice_rows
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
    slice_rows: int = 1,
) -> DataFrame:
    """Like `map_groups`, but `func` receives an iterator over all slices in a partition."""
    sorted_df = df.repartition(key).sortWithinPartitions(key)
    return map_partitions(
        sorted_df, lambda batches: func(_group_slices(batches, key, slice_rows)), schema
    )


def sum_vectors(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Map each batch to a vector of length `size` with `func` and return the element-wise sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = sum(map(func, batches), np.zeros(size))
        yield {"slot": np.flatnonzero(values), "value": values[values != 0]}

    partial_sums = map_partitions(df, sum_partition, "slot int, value double")
    indices, values = partial_sums.groupBy("slot").sum("value").toArrow().columns
    total = np.zeros(size)
    total[indices.to_numpy()] = values.to_numpy()
    return total


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so a slice exceeds `slice_bytes` by at most one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            is_run_start(np.cumsum(sizes + 64, dtype=np.int64) // slice_bytes)
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def _group_slices(
    batches: Iterable[pa.RecordBatch], key: str, slice_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        is_group_start = is_run_start(keys)
        is_group_start[0], last_key = keys[0] != last_key, keys[-1]
        bounds, start = np.flatnonzero(is_group_start), 0
        while (
            i := bounds.searchsorted(start + slice_rows - sum(map(len, buffer)))
        ) < len(bounds):
            yield pa.Table.from_batches(
                [*buffer, batch.slice(start, bounds[i] - start)]
            )
            buffer, start = [], bounds[i]
        buffer.append(batch.slice(start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [_as_array(columns[field.name], field.type) for field in schema], schema
    )


def _as_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext, so it need not be installed there."""
    with _ship_package_lock:
        if not any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            path = f"{ScratchFolder(spark, 'code').path}/{_ARCHIVE}"
            files.create_file_atomically(spark, path, _zip_package())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def _zip_package() -> bytes:
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
