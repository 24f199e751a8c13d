"""Incremental maintenance of a current-state table from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from keyferry.functions.changes import change_position, supersedes
from keyferry.model import TableKey
from keyferry.operators.effects import RANK_COLUMNS
from keyferry.operators.per_key import (
    max_row_per_key,
    join_per_key,
    semi_join_keys,
    anti_join_keys,
)
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable
from keyferry.streaming.halves import completed_moves, keyed_images
from keyferry.streaming.increments import (
    is_increment_pending,
    for_each_increment,
    append_increment_once,
    vacuum_and_compact,
)
from keyferry.streaming.logs import KeyedLog, SequenceLog

_HIDDEN = "_hidden"


class CurrentState:
    """Maintains the top-ranked row image per key, unless a key change (move) supersedes it.

    Unlike the batch job, the result does not depend on arrival order or micro-batch boundaries.
    To achieve this, moves and the images they supersede are persisted in separate logs, where they
    continue to take precedence over older, late-arriving changes. Each is logged once, and a
    micro-batch reads only the buckets for its own keys.

    Args:
        table: An existing table with the feed's columns, for example its full load.
        state_folder: The folder for the job's checkpoint and state logs.
    """

    def __init__(self, table: StoredTable, key: TableKey, state_folder: str) -> None:
        self._table = table
        self._key = key
        self._checkpoint = f"{state_folder}/progress"
        self._halves = SequenceLog(table.spark, f"{state_folder}/halves")
        self._moves = KeyedLog(table.spark, f"{state_folder}/moves", key.columns)
        self._hidden = KeyedLog(table.spark, f"{state_folder}/hidden", key.columns)

    def writer(self, changes: DataFrame) -> DataStreamWriter:
        """Return a stream writer that merges each micro-batch of changes into the table."""
        return for_each_increment(changes, self._checkpoint, self.apply)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the table. This operation is idempotent."""
        if not is_increment_pending(self._table, batch_id):
            return
        keys = self._key.columns
        self._hidden.create_if_missing(changes.schema)
        with ScratchFolder(self._table.spark, "increment") as scratch:
            moves = completed_moves(changes, batch_id, self._key, self._halves, scratch)
            logged_moves = append_increment_once(
                self._moves, self._decisive(moves), batch_id
            )
            images = keyed_images(changes, self._key)
            affected_keys = (
                images.select(*keys).union(logged_moves.select(*keys)).distinct()
            )

            part = self._table.part_with(
                lambda df: semi_join_keys(df, affected_keys, keys)
            )
            hidden = self._hidden.near(affected_keys).select(
                *changes.columns, lit(True).alias(_HIDDEN)
            )
            existing = part.rows.unionByName(hidden, allowMissingColumns=True)
            candidates = images.unionByName(
                semi_join_keys(existing, affected_keys, keys), allowMissingColumns=True
            )
            latest = scratch.materialize(
                max_row_per_key(candidates, keys, RANK_COLUMNS)
            )
            # Moves are never retracted, so images that are already hidden need no recheck.
            not_hidden = latest.filter(col(_HIDDEN).isNull()).drop(_HIDDEN)
            newly_hidden = append_increment_once(
                self._hidden, self._superseded(not_hidden), batch_id
            )

            unchanged = anti_join_keys(part.rows, latest, keys)
            upserts = anti_join_keys(not_hidden, newly_hidden, keys)
            self._table.replace_part(
                part, unchanged.unionByName(upserts), increment=batch_id
            )
        vacuum_and_compact(self._table, self._halves, self._moves, self._hidden)

    def _decisive(self, moves: DataFrame) -> DataFrame:
        """Return the key and position of each key's last move and any with a later source time."""
        keys = self._key.columns
        positions = moves.select(*keys, change_position(moves).alias("_move"))
        last_positions = positions.groupBy(*keys).agg(F.max("_move").alias("_last"))
        condition = (col("_move") == col("_last")) | (
            col("_move.time") > col("_last.time")
        )
        return join_per_key(positions, last_positions, keys, "left_semi", condition)

    def _superseded(self, images: DataFrame) -> DataFrame:
        """Return images whose key has a move with a higher sequence and an equal or later time."""
        keys = self._key.columns
        positions = images.select(*keys, change_position(images).alias("_leader"))
        condition = supersedes(col("_move"), col("_leader"))
        superseding_moves = join_per_key(
            self._moves.near(images), positions, keys, "left_semi", condition
        )
        return semi_join_keys(images, superseding_moves.select(*keys).distinct(), keys)
