"""Plans that derive account history from the full load and change log."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keyferry.functions.changes import change_time, is_data_change
from keyferry.jobs.totals import GroupTotals
from keyferry.model import SEQUENCE
from keyferry.operators import history
from keyferry.operators.batches import read_batch
from keyferry.plans.workspace import ACCOUNT, ACCOUNT_TOTAL_NAMES, Workspace

LAST_RUN_DATE = datetime(2024, 3, 22)


def history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 account history: every version with its validity interval."""
    workspace = Workspace(spark, data_dir, output_dir)
    versions = history.history_versions(*_load_account_inputs(workspace), ACCOUNT)
    return workspace.store("history/account", versions)


def state_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 15, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of the accounts."""
    return history.state_as_of(
        *_load_account_inputs(Workspace(spark, data_dir)), ACCOUNT, as_of
    )


def policy_changes_with_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each policy change to its account's state as of the change time."""
    workspace = Workspace(spark, data_dir)
    policy_changes = workspace.changes("policy").filter(is_data_change())
    events = policy_changes.select(
        "policy_id", SEQUENCE, "account_id", change_time().alias("change_time")
    )
    account_changes, full_load = _load_account_inputs(workspace)
    joined = history.with_state_as_of(
        events,
        "change_time",
        account_changes,
        full_load,
        ACCOUNT,
        ["branch_code", "status", "balance"],
    )
    is_live = col("state").isNotNull()
    return joined.select(*events.columns, is_live.alias("account_live"), "state.*")


def net_changes(
    spark: SparkSession, data_dir: str, since: datetime = LAST_RUN_DATE
) -> DataFrame:
    """Return the net insert, update or delete per account for arrivals from `since` onward."""
    batch = read_batch(Workspace(spark, data_dir).changes("account"), since)
    return history.net_changes(batch.rows, ACCOUNT)


def daily_closing_totals(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 28),
) -> DataFrame:
    """Return the end-of-day count and total balance of live accounts per status."""
    changes, full_load = _load_account_inputs(Workspace(spark, data_dir))
    totals = history.daily_closing_totals(
        changes, full_load, ACCOUNT, "status", "balance", first_day, last_day
    )
    return totals.withColumnsRenamed(ACCOUNT_TOTAL_NAMES)


def branch_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    initial_cutoff: datetime = LAST_RUN_DATE,
) -> DataFrame:
    """Write account counts and balances per branch up to a cutoff, then refresh incrementally."""
    workspace = Workspace(spark, data_dir, output_dir)
    changes, full_load = _load_account_inputs(workspace)
    totals = GroupTotals(workspace.table("totals/branch"), "branch_code", "balance")
    if not totals.table.exists():
        totals.start_from(full_load)
    totals.refresh(changes, until=initial_cutoff)
    totals.refresh(changes)
    return totals.table.read().withColumnsRenamed(ACCOUNT_TOTAL_NAMES)


def _load_account_inputs(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return workspace.changes("account"), workspace.load("account_full_load")
