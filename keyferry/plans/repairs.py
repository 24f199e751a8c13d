"""Plans for table reconciliation, repair and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from keyferry.jobs import maintenance
from keyferry.operators import reconcile
from keyferry.operators.batches import changes_before, read_batch, high_watermark
from keyferry.operators.effects import compute_batch_effects
from keyferry.plans.workspace import ACCOUNT, ACCOUNT_ORDINALS, STOCK, Workspace
from keyferry.sources.scratch import ScratchFolder

RETENTION_DATE = datetime(2024, 3, 15)


def full_load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff two account snapshots into a change feed to backfill a replication gap."""
    workspace = Workspace(spark, data_dir)
    old_snapshot = workspace.load("account_full_load")
    new_snapshot = workspace.load("account_extract")
    return reconcile.diff_snapshots(
        old_snapshot, new_snapshot, ACCOUNT, ACCOUNT_ORDINALS
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that differ between the current-state table and a full source extract."""
    workspace = Workspace(spark, data_dir)
    target = workspace.load("account_ods")
    extract = workspace.load("account_extract")
    return reconcile.reconcile_rows(target, extract, ACCOUNT)


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ODS and source account counts and balances, per branch and overall, for sign-off."""
    workspace = Workspace(spark, data_dir)
    target = workspace.load("account_ods")
    extract = workspace.load("account_extract")
    return reconcile.reconcile_totals(target, extract, "branch_code", "balance").select(
        when(col("is_overall"), "all").otherwise("branch").alias("scope"),
        "branch_code",
        "source_rows",
        "ods_rows",
        col("source_total").alias("source_balance"),
        col("ods_total").alias("ods_balance"),
        "agrees",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or deleted accounts referenced by live policies, and report the cause."""
    workspace = Workspace(spark, data_dir)
    policies = workspace.load("policy_ods")
    accounts = workspace.load("account_ods")
    changes = workspace.changes("account")
    orphans = reconcile.find_orphan_references(
        policies, accounts, changes, ACCOUNT, "premium"
    )
    return orphans.withColumnsRenamed(
        {"child_rows": "policy_rows", "total": "premium_total"}
    )


def missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unapplied account changes behind the watermark, which incremental runs will not read."""
    workspace = Workspace(spark, data_dir)
    target = workspace.load("account_ods")
    batch = read_batch(
        changes_before(workspace.changes("account"), high_watermark(target))
    )
    effects = compute_batch_effects(batch, ACCOUNT, ScratchFolder(spark, "applied"))
    return reconcile.find_missed_changes(target, effects, ACCOUNT)


def stale_key_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove stale account rows whose keys changed at the source, and return those keys."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    return maintenance.remove_stale_rows(table, workspace.changes("account"), ACCOUNT)


def ods_resync_from_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resync the account table from a full extract, and report the action taken for each row."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("account")
    actions = maintenance.resync_from_extract(
        table, workspace.load("account_extract"), ACCOUNT
    )
    return (
        table.read()
        .join(actions, list(ACCOUNT.columns), "left")
        .fillna({"action": "kept"})
    )


def ods_repair_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stock table by key, and count the rows removed for each key."""
    workspace = Workspace(spark, data_dir, output_dir)
    table = workspace.ods("stock")
    removed_counts = maintenance.repair_duplicates(
        table, STOCK, workspace.table("quarantine/stock")
    )
    return (
        table.read()
        .join(removed_counts, list(STOCK.columns), "left")
        .fillna({"removed_rows": 0})
    )


def purge_tombstones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_date: datetime = RETENTION_DATE,
) -> DataFrame:
    """Remove tombstones older than the retention date from the account table."""
    table = Workspace(spark, data_dir, output_dir).ods("account")
    maintenance.purge_tombstones(table, ACCOUNT, retention_date)
    return table.read()


def raw_log_compaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = RETENTION_DATE,
) -> DataFrame:
    """Compact the account log to one image per key before the cutoff, leaving the rest intact."""
    raw_log = Workspace(spark, data_dir, output_dir).working_copy(
        "raw/account", "account_changes"
    )
    maintenance.compact_raw_log(raw_log, ACCOUNT, cutoff)
    return raw_log.read()
