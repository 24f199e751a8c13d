"""Streaming jobs that run the update routine on each micro-batch of a change feed."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from keyferry.jobs.routine import Outcome, RunReport, apply_batch
from keyferry.jobs.update import DEFAULT_OPTIONS, UpdateOptions, table_watermark
from keyferry.model import (
    ARRIVAL_DATE,
    ARRIVED_AT,
    LayoutError,
    require_columns,
    source_columns,
)
from keyferry.operators.batches import Batch, changes_since, next_watermark
from keyferry.sources import files
from keyferry.sources.lake import Lake, TableJob
from keyferry.sources.manifests import Layout
from keyferry.sources.raw import standardize
from keyferry.sources.tables import StoredTable
from keyferry.streaming.increments import is_increment_pending, for_each_increment

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def find_unstreamable_jobs(
    lake: Lake, jobs: Mapping[int, TableJob]
) -> dict[int, RunReport]:
    """Return the jobs that should not be started as streams, with the reason for each.

    A job needs a raw table and a resolvable key. Each target table allows a single writer, so
    only the first eligible job per table is streamed.
    """
    layouts = lake.layouts(jobs.values())
    rejected_jobs, job_id_by_target = {}, {}
    for job_id, job in sorted(jobs.items()):
        if not lake.has_changes(job):
            rejected_jobs[job_id] = RunReport(Outcome.NOT_LISTED)
            continue
        try:
            layouts[job.table_folder].key(job.key_names)
        except LayoutError as error:
            rejected_jobs[job_id] = RunReport(Outcome.FAILED, error=error)
            continue
        if job_id_by_target.setdefault(job.target_folder, job_id) != job_id:
            rejected_jobs[job_id] = RunReport(Outcome.NO_CHANGES)
    return rejected_jobs


def stream_updates_from_folder(
    lake: Lake,
    job: TableJob,
    source_path: str,
    checkpoint_path: str,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Return a writer that runs the update routine on new Parquet files under a directory.

    Each micro-batch applies the current manifest, soft drops and new columns, and the first one
    creates the table if needed. Changes older than the stream's starting watermark are skipped.
    Rows are timestamped just after the batch's latest arrival, so scheduled runs can resume
    without a gap. The table's notes track `streamed_batches` and `streamed_rows`.

    A stream's schema is fixed at startup. To support schema evolution, only the file paths are
    streamed, and each micro-batch is read with the merged schema of its own files.
    """

    def read_changes(paths_df: DataFrame, _layout: Layout) -> DataFrame:
        paths = [files.literal(path) for (path,) in paths_df.collect()]
        return standardize(
            lake.spark.read.parquet(*paths, mergeSchema=True), job.feed_format
        )

    reader = lake.spark.readStream.schema(_FILE_SCHEMA).option(
        "recursiveFileLookup", True
    )
    path_stream_df = reader.load(files.literal(source_path), "binaryFile").select(
        "path"
    )
    return for_each_increment(
        path_stream_df,
        checkpoint_path,
        _make_batch_handler(lake, job, read_changes, options),
    )


def stream_updates_from_feed(
    lake: Lake,
    job: TableJob,
    changes_df: DataFrame,
    checkpoint_path: str,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> DataStreamWriter:
    """Like `stream_updates_from_folder`, but for any change stream.

    The stream's schema is fixed. If a column in the manifest is missing from it, the job fails
    before committing the micro-batch and can be restarted with that column without data loss.
    """

    def validate_columns(batch_df: DataFrame, layout: Layout) -> DataFrame:
        if layout.is_from_changes:
            require_columns(
                batch_df.columns, source_columns(layout.columns), "the stream"
            )
        return batch_df

    stream_df = standardize(changes_df, job.feed_format)
    return for_each_increment(
        stream_df,
        checkpoint_path,
        _make_batch_handler(lake, job, validate_columns, options),
    )


def _make_batch_handler(
    lake: Lake,
    job: TableJob,
    get_changes: Callable[[DataFrame, Layout], DataFrame],
    options: UpdateOptions,
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = lake.table(job)
        if not is_increment_pending(table, batch_id) or batch_df.isEmpty():
            return
        notes = table.version().notes
        if "stream_start" in notes:
            start_watermark = notes["stream_start"] and datetime.fromisoformat(
                notes["stream_start"]
            )
        else:
            start_watermark = table_watermark(table, options)
        layout = lake.layout(job)
        changes_df = changes_since(get_changes(batch_df, layout), start_watermark).drop(
            ARRIVAL_DATE
        )
        row_count, latest_arrival = changes_df.agg(
            count("*"), F.max(ARRIVED_AT)
        ).first()
        if not row_count:
            return
        apply_batch(
            lake,
            job,
            layout,
            _align_batch_to_manifest(
                Batch(changes_df, row_count, start_watermark), layout, table
            ),
            next_watermark(latest_arrival),
            options,
            increment=batch_id,
            stream_start=start_watermark and start_watermark.isoformat(),
            streamed_batches=notes.get("streamed_batches", 0) + 1,
            streamed_rows=notes.get("streamed_rows", 0) + row_count,
        )

    return process_batch


def _align_batch_to_manifest(batch: Batch, layout: Layout, table: StoredTable) -> Batch:
    """Align columns to the change manifest, so that a late file cannot cause a column drop."""
    if not layout.is_from_changes:
        return batch
    missing_columns = {
        column.name: lit(None).cast(column.dataType)
        for column in table.version().schema
        if column.name in layout.columns and column.name not in batch.rows.columns
    }
    return replace(batch, rows=batch.rows.withColumns(missing_columns)).limited_to(
        layout.columns
    )
