"""Per-group counts and totals, maintained incrementally from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from keyferry.jobs.totals import GroupTotals
from keyferry.model import TableKey
from keyferry.operators.history import last_steps, leaves_live
from keyferry.operators.per_key import semi_join_keys, anti_join_keys
from keyferry.operators.schema import conform_to_schema
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable
from keyferry.streaming.halves import new_steps
from keyferry.streaming.increments import (
    is_increment_pending,
    for_each_increment,
    vacuum_and_compact,
)
from keyferry.streaming.logs import SequenceLog


class LiveTotals:
    """Counts each live key once, using the group and amount from its latest change.

    The job stores the latest change per key. When a newer one arrives, the old contribution is
    retracted and the new one is added, so missing or late row images do not cause drift.

    Args:
        state_dir: Directory for the job's checkpoint and state tables.
    """

    def __init__(self, totals: GroupTotals, key: TableKey, state_dir: str) -> None:
        self._totals = totals
        self._key = key
        self._checkpoint = f"{state_dir}/progress"
        self._halves = SequenceLog(totals.table.spark, f"{state_dir}/halves")
        self._last_steps = StoredTable(totals.table.spark, f"{state_dir}/last_steps")

    def writer(
        self, changes_df: DataFrame, full_load_df: DataFrame
    ) -> DataStreamWriter:
        """Return the stream writer. The full load is read only when the job is first set up."""
        if not self._last_steps.exists():
            self._last_steps.create(conform_to_schema(full_load_df, changes_df.schema))
        if not self._totals.table.exists():
            self._totals.start_from(full_load_df)
        return for_each_increment(changes_df, self._checkpoint, self.apply)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Totals are written first, as they need the previous state."""
        if not is_increment_pending(self._last_steps, batch_id):
            return
        key_columns = self._key.columns
        with ScratchFolder(self._last_steps.spark, "increment") as scratch:
            incoming_df = new_steps(
                changes_df, batch_id, self._key, self._halves, scratch
            )
            changed_keys_df = incoming_df.select(*key_columns).distinct()
            affected_part = self._last_steps.part_with(
                lambda df: semi_join_keys(df, changed_keys_df, key_columns)
            )
            candidates_df = incoming_df.unionByName(
                semi_join_keys(affected_part.rows, changed_keys_df, key_columns)
            )
            latest_df = scratch.materialize(last_steps(candidates_df, self._key))
            self._shift_totals(
                semi_join_keys(affected_part.rows, latest_df, key_columns),
                latest_df,
                batch_id,
            )
            unchanged_df = anti_join_keys(affected_part.rows, latest_df, key_columns)
            self._last_steps.replace_part(
                affected_part, unchanged_df.unionByName(latest_df), increment=batch_id
            )
        vacuum_and_compact(self._totals.table, self._halves, self._last_steps)

    def _shift_totals(
        self, previous_df: DataFrame, latest_df: DataFrame, batch_id: int
    ) -> None:
        totals = self._totals
        if is_increment_pending(totals.table, batch_id):
            updated_df = totals.added_up(
                totals.table.read(),
                totals.shares(previous_df.filter(leaves_live()), lit(-1)),
                totals.shares(latest_df.filter(leaves_live()), lit(1)),
            )
            totals.table.replace(
                updated_df.filter(col("live_keys") > 0), increment=batch_id
            )
