"""Plans for the landing zone's manifests and card table change files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyferry.jobs import landing
from keyferry.model import HEADER_COLUMNS, source_columns
from keyferry.operators import layouts
from keyferry.plans.workspace import CARD_SCHEMA, ODS_DATABASE, Workspace


def job_key_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each job's key to manifest ordinals and a mask, and check it against the source key."""
    workspace = Workspace(spark, data_dir)
    return layouts.validate_job_keys(
        workspace.load("table_jobs"), workspace.load("landed_files")
    )


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source table added, dropped, retyped or reordered a column."""
    return layouts.detect_schema_drift(Workspace(spark, data_dir).load("landed_files"))


def landed_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed card updates that change the key, using the key ordinal in effect at the time."""
    workspace = Workspace(spark, data_dir)
    lines = workspace.load("landed_lines")
    file_listing = workspace.load("landed_files")
    return layouts.find_landed_key_changes(lines, file_listing, CARD_SCHEMA["card_id"])


def landed_to_raw(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed card lines into a typed raw table, including corrupt records."""
    workspace = Workspace(spark, data_dir, output_dir)
    raw_table = workspace.table("raw/card")
    lines = workspace.load("landed_lines")
    file_listing = workspace.load("landed_files")
    landing.load_raw_table(raw_table, lines, file_listing, CARD_SCHEMA)
    return raw_table.read().drop("file_path")


def landed_to_ods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the card ODS table directly from its landed partitions, handling schema drift."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.table(f"{ODS_DATABASE}/card")
    quarantine = workspace.table("quarantine/card")
    lines = workspace.load("landed_lines")
    file_listing = workspace.load("landed_files")
    landing.apply_landed_partitions(
        table, quarantine, lines, file_listing, CARD_SCHEMA, ["card_id"]
    )
    return table.read().select(*source_columns(CARD_SCHEMA.names), *HEADER_COLUMNS)
