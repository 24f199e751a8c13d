"""Ingest landed change files into a raw table or directly into a current-state table.

`schema` is always the table's declared schema: its header and source columns with normalized
names, including columns that appear in only some files.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from keyferry.functions.changes import changes_key
from keyferry.functions.names import normalize_name
from keyferry.functions.times import timestamp_literal
from keyferry.functions.types import is_read_compatible
from keyferry.jobs.routine import Outcome, RunReport, run_jobs
from keyferry.jobs.update import DEFAULT_OPTIONS, UpdateOptions
from keyferry.model import (
    ARRIVED_AT,
    CORRUPT_RECORD,
    DEFAULT_FORMAT,
    LINE_COLUMNS,
    LOADED_AT,
    FeedFormat,
    LayoutError,
    TableKey,
    require_columns,
    value_columns,
)
from keyferry.operators.backlog import apply_batches
from keyferry.operators.key_changes import before_images
from keyferry.operators.layouts import with_manifest
from keyferry.operators.per_key import join_per_key
from keyferry.operators.schema import conform_to_schema
from keyferry.sources import files
from keyferry.sources.lake import Lake, TableJob
from keyferry.sources.landed import (
    DATA_SUFFIX,
    parse_lines,
    repartition_lines,
    with_location,
)
from keyferry.sources.manifests import get_column_ordinals, read_line_schema
from keyferry.sources.raw import open_raw_table
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable

_log = logging.getLogger(__name__)

PARTITIONS_PER_PASS = 62

# Matches data files and partition directories, which a `StoredTable` never has at its root.
_EXTERNAL_FILES_GLOB = "{*.parquet,*.orc,*=*}"

# Maps normalized column names to ordinals in a partition's manifest; empty if it has no manifest.
Ordinals = Mapping[str, int]


@dataclass(frozen=True)
class LoadReport:
    """Load metrics. Corrupt lines count toward `loaded_lines` but are excluded from updates."""

    loaded_files: int = 0
    loaded_lines: int = 0
    corrupt_lines: int = 0


def load_landed_files(lake: Lake, job: TableJob, arrived_at: datetime) -> LoadReport:
    """Load the job's new data files into its full-load and raw tables.

    This must be the only writer to both tables. The schema comes from the manifests, and columns
    whose type changes are widened. Each file is read once, so it must be complete when it appears.
    """
    spark, listing = lake.spark, lake.listing(job)
    if listing is None:
        return LoadReport()
    full_load = StoredTable(spark, lake.full_load_path(job))
    raw = open_raw_table(spark, lake.raw_path(job))
    with ScratchFolder(spark, "listing") as scratch:
        listing = scratch.materialize(listing)
        new_paths = _list_unprocessed_files(listing, full_load, raw)
        if not new_paths:
            return LoadReport()
        stored_fields = [*full_load.version().schema, *raw.version().schema]
        schema = read_line_schema(listing, job.feed_format, stored_fields)

        def load_files(
            table: StoredTable, paths: list[str], arrival: datetime | None
        ) -> DataFrame:
            if files.glob_exists(
                spark, f"{files.literal(table.path)}/{_EXTERNAL_FILES_GLOB}"
            ):
                raise FileExistsError(f"another loader fills {table.path}")
            lines = (
                repartition_lines(lake.lines(paths))
                if paths
                else lake.lines(new_paths).limit(0)
            )
            appended = _append_lines(
                table, lines, listing, schema, arrival, job.feed_format
            )
            return appended.select(CORRUPT_RECORD)

        full_load_paths = [
            path for path in new_paths if path.startswith(f"{job.table_folder}/")
        ]
        change_paths = sorted(set(new_paths) - set(full_load_paths))
        loaded_dfs = (
            [load_files(full_load, full_load_paths, None)] if full_load_paths else []
        )
        # Create the raw table even without changes; otherwise the full load would never be applied.
        if change_paths or not lake.has_changes(job):
            loaded_dfs.append(load_files(raw, change_paths, arrived_at))
    counts = (
        reduce(DataFrame.union, loaded_dfs)
        .agg(count("*"), count(CORRUPT_RECORD))
        .first()
    )
    report = LoadReport(len(new_paths), *counts)
    if report.corrupt_lines:
        _log.warning(
            "%s: %d new lines are corrupt", job.table_folder, report.corrupt_lines
        )
    return report


def load_and_update(
    lake: Lake,
    job: TableJob,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> tuple[LoadReport, RunReport]:
    """Run the scheduled job end to end: load landed files, then apply all pending changes.

    A run that fails manifest validation is reported as failed, and its changes remain pending.
    """
    try:
        loaded = load_landed_files(lake, job, run_time)
    except LayoutError as error:
        return LoadReport(), RunReport(Outcome.FAILED, error=error)
    return (
        loaded,
        run_jobs(lake, {1: job}, run_time, replace(options, watermark_column=None))[1],
    )


def load_raw_table(
    raw: StoredTable,
    lines: DataFrame,
    listing: DataFrame,
    schema: StructType,
    arrived_at: datetime | None = None,
    feed_format: FeedFormat = DEFAULT_FORMAT,
) -> None:
    """Idempotently append lines to the raw table, skipping those already loaded.

    A line that does not match the schema is stored in `_corrupt_record`, with null data columns.
    Each row's load time is the modification time of its source file.
    """
    lines = repartition_lines(lines)
    if raw.exists():
        file_offsets = (
            raw.read().groupBy("file_path").agg(F.max("line_id").alias("_last_line"))
        )
        is_loaded = col("line_id") <= col("_last_line")
        lines = join_per_key(lines, file_offsets, ["file_path"], "left_anti", is_loaded)
    _append_lines(raw, lines, listing, schema, arrived_at, feed_format)


def apply_landed_partitions(
    table: StoredTable,
    quarantine: StoredTable,
    lines: DataFrame,
    listing: DataFrame,
    schema: StructType,
    key_columns: Sequence[str],
    partitions_per_pass: int = PARTITIONS_PER_PASS,
) -> None:
    """Apply one table's change partitions in order, each as a batch with its own manifest.

    The first partition creates the table. The rest are applied several per pass, with the same
    result as applying them sequentially. The last applied partition is checkpointed in the table
    metadata and later runs resume after it, so only pass complete partitions. Lines from files
    missing from `listing` are skipped.
    """
    last_partition = table.version().notes.get("last_partition", "")
    data_files = with_location(_load_times(listing)).filter(
        col("partition") > last_partition
    )
    with ScratchFolder(table.spark, "landed") as scratch:
        parsed = parse_lines(
            join_per_key(repartition_lines(lines), data_files, ["file_path"]), schema
        )
        parsed = scratch.materialize(
            parsed.withColumn("line_text", when(~col("fits"), col("line_text")))
        )
        _set_aside(parsed.filter(~col("fits")), quarantine)

        layouts = _partition_layouts(parsed, listing)
        changes = parsed.filter("fits").select(
            "partition", "line_id", *schema.names, LOADED_AT
        )
        stored_schema = StructType(
            [*schema, StructField(LOADED_AT, TimestampNTZType())]
        )
        pending = sorted(layouts)
        while pending:
            chunk_size = partitions_per_pass if table.exists() else 1
            chunk, pending = pending[:chunk_size], pending[chunk_size:]
            merged = _apply_partitions(
                table, changes, {p: layouts[p] for p in chunk}, key_columns
            )
            table.replace(merged.select(*stored_schema.names), last_partition=chunk[-1])
        table.create_if_missing(stored_schema)


def _list_unprocessed_files(listing: DataFrame, *tables: StoredTable) -> list[str]:
    unread = listing.select("file_path").filter(col("file_path").endswith(DATA_SUFFIX))
    for table in filter(StoredTable.exists, tables):
        unread = unread.join(
            table.read().select("file_path").distinct(), "file_path", "left_anti"
        )
    return sorted(path for (path,) in unread.collect())


def _append_lines(
    raw: StoredTable,
    lines: DataFrame,
    listing: DataFrame,
    schema: StructType,
    arrived_at: datetime | None,
    feed_format: FeedFormat,
) -> DataFrame:
    parsed = parse_lines(lines, schema, feed_format)
    with_load_times = join_per_key(parsed, _load_times(listing), ["file_path"], "left")
    is_valid = col("fits")
    rows = with_load_times.select(
        *LINE_COLUMNS,
        *(when(is_valid, col(name)).alias(name) for name in schema.names),
        LOADED_AT,
        when(~is_valid, col("line_text")).alias(CORRUPT_RECORD),
    )
    if arrived_at:
        rows = rows.withColumn(ARRIVED_AT, timestamp_literal(arrived_at))
    _migrate_column_types(raw, schema)
    return raw.append(rows, from_landed_lines=True)


def _migrate_column_types(raw: StoredTable, schema: StructType) -> None:
    """Rewrite the table if the new types are not read-compatible. Most type widenings are."""
    stored = raw.version().schema
    target = [schema[old.name] if old.name in schema.names else old for old in stored]
    if not all(
        is_read_compatible(old.dataType, new.dataType)
        for old, new in zip(stored, target)
    ):
        raw.replace(conform_to_schema(raw.read(), StructType(target)))


def _load_times(listing: DataFrame) -> DataFrame:
    return listing.select("file_path", col("modified_at").alias(LOADED_AT))


def _set_aside(corrupt_lines: DataFrame, quarantine: StoredTable) -> None:
    rows = corrupt_lines.select(*LINE_COLUMNS, col("line_text").alias(CORRUPT_RECORD))
    if quarantine.exists():
        rows = rows.join(quarantine.read(), list(LINE_COLUMNS), "left_anti")
    quarantine.append(rows)


def _partition_layouts(changes: DataFrame, listing: DataFrame) -> dict[str, Ordinals]:
    """Return the column ordinals from the effective manifest of each non-empty partition."""
    partitions = changes.select("table_folder", "partition").distinct()
    effective_manifests = with_manifest(partitions, listing, "partition")
    manifest_rows = effective_manifests.select(
        *partitions.columns, "manifest.entries"
    ).collect()
    if len({row.table_folder for row in manifest_rows}) > 1:
        raise ValueError("the lines belong to more than one source table")
    return {
        row.partition: {
            normalize_name(name): pos for name, pos in get_column_ordinals(row.entries)
        }
        for row in manifest_rows
    }


def _apply_partitions(
    table: StoredTable,
    changes: DataFrame,
    layouts: Mapping[str, Ordinals],
    key_columns: Sequence[str],
) -> DataFrame:
    key = TableKey(tuple(key_columns))
    batches = changes.filter(col("partition").isin(*layouts))
    key_updates = batches.filter(_is_key_update(layouts, key))
    old_key_images = before_images(batches, key_updates, within=["partition"])
    target = (
        table.read()
        if table.exists()
        else changes.drop("partition", "line_id").limit(0)
    )
    merged = apply_batches(target, batches, old_key_images, key, "partition")

    # A column missing from a manifest is nulled in all rows except those from later partitions.
    reset_columns = {}
    for name in value_columns(target.columns, key):
        missing_from = [
            p for p, ordinals in layouts.items() if ordinals and name not in ordinals
        ]
        if missing_from:
            reset_columns[name] = when(col("partition") > max(missing_from), col(name))
    return merged.withColumns(reset_columns)


def _is_key_update(layouts: Mapping[str, Ordinals], key: TableKey) -> Column:
    """Check whether an update's mask flags a key column, using its partition's column ordinals."""
    partitions_by_key: dict[TableKey, list[str]] = {}
    for partition, ordinals in layouts.items():
        if ordinals:
            require_columns(
                ordinals, key.columns, f"the manifest of partition {partition}"
            )
            resolved_key = TableKey(
                key.columns, tuple(ordinals[name] for name in key.columns)
            )
            partitions_by_key.setdefault(resolved_key, []).append(partition)
    conditions = (
        col("partition").isin(partitions) & changes_key(resolved_key)
        for resolved_key, partitions in partitions_by_key.items()
    )
    return reduce(or_, conditions, lit(False))
