"""Streaming ingestion of CDC lines from the landing zone into the raw layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from keyferry.functions.times import timestamp_literal, utc_now
from keyferry.model import ARRIVED_AT, CORRUPT_RECORD, LINE_COLUMNS, LOADED_AT, SEQUENCE
from keyferry.sources.landed import parse_lines, repartition_lines
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable
from keyferry.streaming.increments import (
    append_once,
    is_increment_pending,
    for_each_increment,
    vacuum_and_compact,
)


@dataclass(frozen=True)
class RawLoader:
    """Writes each landed line exactly once: parsed to the raw table, or as text to quarantine.

    Attributes:
        raw: Preferably opened with `open_raw_table`, so that runs can prune by arrival date.
        ledger: Accepted and quarantined line counts and the sequence range for each file. It is
            written last, so it never counts a line that has not been stored.
        schema: The header and source columns, using their formatted names.
        spellings: See `parse_lines`.
    """

    raw: StoredTable
    quarantine: StoredTable
    ledger: StoredTable
    schema: StructType
    spellings: Mapping[str, str] | None = None

    def writer(self, lines_df: DataFrame, checkpoint_path: str) -> DataStreamWriter:
        """Create the ledger if it is missing and return the stream writer."""
        self.ledger.create_if_missing(
            _aggregate_by_file(_build_ledger_entries(self._parse(lines_df))).schema
        )
        return for_each_increment(lines_df, checkpoint_path, self.apply)

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch, setting its load and arrival timestamps to the current time."""
        if not is_increment_pending(self.ledger, batch_id):
            return
        timestamps = dict.fromkeys(
            [LOADED_AT, ARRIVED_AT], timestamp_literal(utc_now())
        )
        with ScratchFolder(self.raw.spark, "increment") as scratch:
            parsed_df = scratch.materialize(self._parse(repartition_lines(lines_df)))
            valid_df = parsed_df.filter("fits").select(
                *LINE_COLUMNS, *self.schema.names
            )
            invalid_df = parsed_df.filter(~col("fits")).select(
                *LINE_COLUMNS, CORRUPT_RECORD
            )
            append_once(
                self.raw,
                valid_df.withColumns(timestamps),
                batch_id,
                from_landed_lines=True,
            )
            append_once(self.quarantine, invalid_df, batch_id)
            entries_df = self.ledger.read().unionByName(
                _build_ledger_entries(parsed_df)
            )
            self.ledger.replace(_aggregate_by_file(entries_df), increment=batch_id)
        vacuum_and_compact(self.raw, self.quarantine, self.ledger)

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = parse_lines(
            lines_df, self.schema, strict_text=False, spellings=self.spellings
        )
        corrupt_record = when(~col("fits"), col("line_text"))
        return parsed_df.withColumn(CORRUPT_RECORD, corrupt_record).drop("line_text")


def _build_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    is_valid = col("fits")
    sequence = when(is_valid, col(SEQUENCE))
    return parsed_df.select(
        "file_path",
        is_valid.cast("long").alias("accepted_lines"),
        (~is_valid).cast("long").alias("quarantined_lines"),
        sequence.alias("first_seq"),
        sequence.alias("last_seq"),
    )


def _aggregate_by_file(entries_df: DataFrame) -> DataFrame:
    return entries_df.groupBy("file_path").agg(
        F.sum("accepted_lines").alias("accepted_lines"),
        F.sum("quarantined_lines").alias("quarantined_lines"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
