"""Plans that track primary key changes and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, when

from keyferry.jobs.maintenance import rekey_children
from keyferry.model import SEQUENCE
from keyferry.operators import history, key_changes, lineage
from keyferry.plans.workspace import ACCOUNT, STOCK, Workspace
from keyferry.sources.scratch import ScratchFolder


def key_change_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the old and new key of each stock key change, and the key columns its mask flags."""
    workspace = Workspace(spark, data_dir, output_dir)
    pairs = key_changes.get_key_change_pairs(workspace.changes("stock"), STOCK)
    flagged_label = when(size("marked") > 1, "both").otherwise(get("marked", 0))
    return workspace.store(
        "key_changes/stock", pairs.withColumn("marked", flagged_label)
    )


def key_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account IDs that were freed and reused, so old references may point to another row."""
    return history.key_reuse(Workspace(spark, data_dir).changes("account"), ACCOUNT)


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account key change to the account's final ID."""
    changes = Workspace(spark, data_dir).changes("account")
    return lineage.resolve_key_lineage(
        changes, ACCOUNT, ScratchFolder(spark, "lineage")
    ).select(
        SEQUENCE,
        col("old.account_id").alias("old_account_id"),
        col("new.account_id").alias("new_account_id"),
        col("final.account_id").alias("final_account_id"),
        "hops",
        "deleted",
    )


def key_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group account IDs linked by key changes into connected components to repair together."""
    changes = Workspace(spark, data_dir).changes("account")
    return lineage.find_key_families(
        changes, ACCOUNT, ScratchFolder(spark, "families")
    ).select(
        "key.account_id", col("family.account_id").alias("family_id"), "family_size"
    )


def stable_row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each account change to its row's origin, an identity stable across key changes."""
    changes = Workspace(spark, data_dir).changes("account")
    return lineage.resolve_row_identities(
        changes, ACCOUNT, ScratchFolder(spark, "identities")
    ).select(
        "key.account_id",
        SEQUENCE,
        col("origin.account_id").alias("origin_account_id"),
        "origin_seq",
        "key_changes",
    )


def rekey_child_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the policy table with each account foreign key updated to the account's current ID."""
    workspace = Workspace(spark, data_dir, output_dir)
    policies = workspace.table("rekeyed/policy")
    policies.adopt(workspace.path("policy_ods"))
    rekeyed = rekey_children(
        policies, ["account_id"], workspace.changes("account"), ACCOUNT
    )
    return rekeyed.select("policy_id", "old_account_id", "account_id", "hops")
