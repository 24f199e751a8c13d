"""Per-group counts and sums, maintained incrementally by adding and subtracting row images."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from keyferry.functions.changes import exact_sum, operation_is
from keyferry.model import ARRIVED_AT, INSERT, OPERATION, OPERATIONS, SEQUENCE, UPDATE
from keyferry.operators.batches import (
    changes_before,
    changes_since,
    find_overlapping_history,
    high_watermark,
    next_watermark,
)
from keyferry.operators.per_key import min_row_per_key
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable


@dataclass(frozen=True)
class GroupTotals:
    """An aggregate table of the group column, `live_keys` and `total` (exact sum of `amount`)."""

    table: StoredTable
    group: str
    amount: str

    def start_from(self, full_load: DataFrame) -> None:
        """Create the table from the rows of a full load."""
        self.table.create(self.added_up(self.shares(full_load, lit(1))))

    def refresh(self, changes: DataFrame, until: datetime | None = None) -> None:
        """Apply the changes that arrived since the last refresh and before `until`, if given.

        Inserts and updates add their values; before-images and deletes subtract theirs. No
        source table state is needed. Changes are deduplicated to their first delivery, so the
        result does not depend on how they are split across refreshes.
        """
        stored_watermark = self.table.version().notes.get("counted_until")
        since = stored_watermark and datetime.fromisoformat(stored_watermark)
        until = until or next_watermark(high_watermark(changes, ARRIVED_AT))
        if until is None or (since and until <= since):
            return

        dedup_key = [SEQUENCE, OPERATION]
        valid_changes = changes.filter(
            operation_is(*OPERATIONS) & col(SEQUENCE).isNotNull()
        )
        pending = changes_before(changes_since(valid_changes, since), until)
        sign = when(operation_is(INSERT, UPDATE), 1).otherwise(-1)
        with ScratchFolder(self.table.spark, "refresh") as scratch:
            new_changes = min_row_per_key(pending, dedup_key, [ARRIVED_AT])
            if since:
                applied = find_overlapping_history(
                    changes_before(valid_changes, since), pending, scratch
                )
                new_changes = new_changes.join(
                    applied.select(*dedup_key).distinct(), dedup_key, "left_anti"
                )
            totals = self.added_up(self.table.read(), self.shares(new_changes, sign))
            self.table.replace(totals, counted_until=until.isoformat())

    def shares(self, df: DataFrame, sign: Column) -> DataFrame:
        """Return each row's delta to its group's totals: a sign of 1 adds, and -1 subtracts."""
        # Multiplying by the sign would reduce the scale of a high-precision decimal.
        signed_amount = when(sign > 0, col(self.amount)).otherwise(-col(self.amount))
        return df.select(
            self.group, sign.alias("live_keys"), signed_amount.alias("total")
        )

    def added_up(self, *dfs: DataFrame) -> DataFrame:
        """Sum stored totals and deltas by group."""
        combined = reduce(DataFrame.unionByName, dfs)
        return combined.groupBy(self.group).agg(
            F.sum("live_keys").alias("live_keys"),
            exact_sum(combined, "total").alias("total"),
        )
