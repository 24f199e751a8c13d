"""Sync current-state tables from change data capture (CDC) feeds, including primary key changes."""

from keyferry.jobs.landing import LoadReport, load_and_update, load_landed_files
from keyferry.jobs.routine import Outcome, RunReport, run_job, run_jobs
from keyferry.jobs.update import UpdateOptions, update_table
from keyferry.model import FeedFormat, LayoutError, TableKey
from keyferry.operators.effects import final_images
from keyferry.operators.key_changes import remove_changed_keys
from keyferry.operators.merge import apply_changes, bootstrap, live_rows, upsert_newer
from keyferry.sources.catalog import CatalogTable
from keyferry.sources.lake import Lake, TableJob
from keyferry.sources.raw import read_changes, standardize
from keyferry.sources.tables import StoredTable

__all__ = [
    "CatalogTable",
    "FeedFormat",
    "Lake",
    "LayoutError",
    "LoadReport",
    "Outcome",
    "RunReport",
    "StoredTable",
    "TableJob",
    "TableKey",
    "UpdateOptions",
    "apply_changes",
    "bootstrap",
    "final_images",
    "live_rows",
    "load_and_update",
    "load_landed_files",
    "read_changes",
    "remove_changed_keys",
    "run_job",
    "run_jobs",
    "standardize",
    "update_table",
    "upsert_newer",
]
