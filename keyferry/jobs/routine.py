"""Entry point of the routine: create or update a current-state table from a job's parameters."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum
from typing import Any

from pyspark import inheritable_thread_target

from keyferry.jobs.update import (
    DEFAULT_OPTIONS,
    UpdateOptions,
    create_table,
    merge_batch,
    table_watermark,
)
from keyferry.model import LANDED_ORDER
from keyferry.operators.batches import Batch, read_batch
from keyferry.operators.layouts import find_key_updates_by_file
from keyferry.sources.lake import Lake, TableJob
from keyferry.sources.manifests import Layout, read_latest_change_layout
from keyferry.sources.tables import StoredTable

_log = logging.getLogger(__name__)


class Outcome(StrEnum):
    """Final status of a job. Only `CREATED` and `UPDATED` modify the table."""

    NOT_LISTED = "not_listed"
    NO_CHANGES = "no_changes"
    FAILED = "failed"
    CREATED = "created"
    UPDATED = "updated"


@dataclass(frozen=True)
class RunReport:
    """Outcome and metrics of one job run. Metrics that were not computed are None.

    Attributes:
        watermark: The table's watermark before the run.
        batch_rows: Number of raw rows at or after the watermark.
        table_rows: Table row count after the run, including tombstones. Set by `run_jobs`.
    """

    outcome: Outcome
    watermark: datetime | None = None
    batch_rows: int | None = None
    table_rows: int | None = None
    error: Exception | None = None

    def raise_for_failure(self) -> None:
        """Raise the error that made the job fail, if any."""
        if self.error:
            raise self.error


def run_job(
    lake: Lake,
    job: TableJob,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
) -> RunReport:
    """Bring one table up to date, raising on failure.

    Nothing is written if the raw table is missing or no changes are pending. A table that does
    not exist yet is created from its full load and all changes.
    """
    report = _try_run_job(lake, job, lake.layout(job), run_time, options)
    report.raise_for_failure()
    return report


def run_jobs(
    lake: Lake,
    jobs: Mapping[int, TableJob],
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
    max_parallel_tables: int = 8,
) -> dict[int, RunReport]:
    """Run multiple jobs as if in ID order. A failure is reported without stopping other jobs.

    Different tables are processed in parallel. Jobs for the same table run sequentially.
    """
    layouts = lake.layouts(jobs.values())
    ids_by_table = defaultdict(list)
    for job_id in sorted(jobs):
        ids_by_table[jobs[job_id].target_folder].append(job_id)
    reports = {}

    @inheritable_thread_target(lake.spark)
    def run_sequentially(job_ids: list[int]) -> None:
        for job_id in job_ids:
            job = jobs[job_id]
            report = _try_run_job(
                lake, job, layouts[job.table_folder], run_time, options
            )
            reports[job_id] = _with_table_rows(report, lake.table(job))

    with ThreadPoolExecutor(max_parallel_tables) as pool:
        list(pool.map(run_sequentially, ids_by_table.values()))
    return dict(sorted(reports.items()))


def apply_batch(
    lake: Lake,
    job: TableJob,
    layout: Layout,
    batch: Batch,
    run_time: datetime,
    options: UpdateOptions = DEFAULT_OPTIONS,
    **notes: Any,
) -> Outcome:
    """Resolve the job's key, create or update its table from the batch, and compact the table."""
    key = layout.key(job.key_names)
    table = lake.table(job)
    if table.exists():
        merge_batch(table, batch, key, run_time, options, **notes)
        outcome = Outcome.UPDATED
    else:
        create_table(table, lake.full_load(job), batch, key, run_time, options, **notes)
        outcome = Outcome.CREATED
    try:
        table.compact()
    except Exception:
        _log.exception("%s is up to date, but its compaction failed", job.target_folder)
    return outcome


def _try_run_job(
    lake: Lake,
    job: TableJob,
    layout: Layout,
    run_time: datetime,
    options: UpdateOptions,
) -> RunReport:
    report = RunReport(Outcome.NOT_LISTED)
    try:
        if not lake.has_changes(job):
            return report
        table = lake.table(job)
        watermark = table_watermark(table, options)
        batch = read_batch(lake.changes(job, watermark), watermark)
        report = RunReport(Outcome.NO_CHANGES, batch.watermark, batch.size)
        if not batch.size and table.exists():
            return report
        if LANDED_ORDER in batch.rows.columns:
            layout, batch = _apply_manifests(lake, job, layout, batch, options)
        outcome = apply_batch(lake, job, layout, batch, run_time, options)
        return replace(report, outcome=outcome)
    except Exception as error:
        _log.exception("the job for %s failed", job.target_folder)
        return replace(report, outcome=Outcome.FAILED, error=error)


def _apply_manifests(
    lake: Lake, job: TableJob, layout: Layout, batch: Batch, options: UpdateOptions
) -> tuple[Layout, Batch]:
    """Apply manifests to a batch from landed files, whose raw table retains dropped columns."""
    listing = lake.listing(job) if options.masks_by_file else None
    if listing is None:
        return layout, batch.limited_to(layout.columns) if batch.size else batch
    latest_layout = read_latest_change_layout(listing)
    key_updates = find_key_updates_by_file(
        batch.rows, listing, (latest_layout or layout).key(job.key_names)
    )
    batch = replace(batch, key_updates=key_updates)
    return (
        (latest_layout, batch.limited_to(latest_layout.columns))
        if latest_layout
        else (layout, batch)
    )


def _with_table_rows(report: RunReport, table: StoredTable) -> RunReport:
    was_readable = report.batch_rows is not None and table.exists()
    return replace(report, table_rows=table.read().count()) if was_readable else report
