"""Data quality checks and audit trails for the raw change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyferry.jobs.maintenance import split_valid_changes
from keyferry.operators import audits, column_changes
from keyferry.plans.workspace import ACCOUNT, ACCOUNT_ORDINALS, POLICY, Workspace


def validate_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the account change log into clean and quarantine tables, and return the latter."""
    workspace = Workspace(spark, data_dir, output_dir)
    clean = workspace.table("clean/account")
    quarantine = workspace.table("quarantine/account")
    split_valid_changes(workspace.load("account_changes"), ACCOUNT, clean, quarantine)
    return quarantine.read()


def dedupe_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated stock change log, with a delivery count for each change."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.store(
        "raw/stock", audits.deduplicate_deliveries(workspace.load("stock_changes"))
    )


def unpaired_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find policy updates without a before-image, and before-images without an update."""
    return audits.find_unpaired_images(
        Workspace(spark, data_dir).changes("policy"), POLICY
    )


def operation_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid operation sequences in account histories, which indicate a lost change."""
    workspace = Workspace(spark, data_dir)
    changes = workspace.changes("account")
    full_load = workspace.load("account_full_load")
    return audits.find_invalid_transitions(changes, full_load, ACCOUNT)


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account changes that arrived after a newer change to the same account."""
    return audits.find_late_changes(
        Workspace(spark, data_dir).changes("account"), ACCOUNT
    )


def mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account updates whose change mask does not match the columns that actually changed."""
    changes = Workspace(spark, data_dir).changes("account")
    return column_changes.audit_masks(changes, ACCOUNT, ACCOUNT_ORDINALS)


def decode_change_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each mask in the policy change log into a number and a list of column ordinals."""
    return column_changes.decode_masks(Workspace(spark, data_dir).changes("policy"))


def column_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an account audit trail with one row per changed column and its old and new values."""
    workspace = Workspace(spark, data_dir, output_dir)
    audit_log = column_changes.build_column_change_log(
        workspace.changes("account"), ACCOUNT, ACCOUNT_ORDINALS
    )
    return workspace.store("audit/account", audit_log)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the updates to each column in the policy table's current manifest."""
    workspace = Workspace(spark, data_dir)
    ordinals = workspace.layout("policy").source_ordinals()
    return column_changes.count_column_updates(workspace.changes("policy"), ordinals)
