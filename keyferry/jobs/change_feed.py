"""Per-run change data feeds, stored alongside a current-state table for downstream consumers."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keyferry.operators.merge import CHANGE_TYPE
from keyferry.operators.schema import conform_to_schema
from keyferry.sources.files import ManagedFolder
from keyferry.sources.tables import StoredTable

TABLE_VERSION = "table_version"

_FEEDS_METADATA_KEY = "change_feeds"


def store_change_feed(table: StoredTable, feed: DataFrame) -> dict[str, Any]:
    """Write the change feed for the next table version and return the metadata to commit with it.

    The feed is visible only after that metadata is committed, keeping it consistent with the table.
    """
    version = table.version()
    folder = ManagedFolder(table.spark, f"{table.path}/_feeds", "run")
    feed.write.parquet(folder.path)
    return {
        _FEEDS_METADATA_KEY: [
            *version.notes.get(_FEEDS_METADATA_KEY, []),
            (version.number + 1, folder.path),
        ]
    }


def read_change_feed(table: StoredTable, after_version: int = 0) -> DataFrame:
    """Read changes from `publish_feed` runs after `after_version`, in the table's current schema.

    The `TABLE_VERSION` column identifies the run that produced each change.
    """
    empty_df = (
        table.read().limit(0).select(lit(None).cast("string").alias(CHANGE_TYPE), "*")
    )
    feed = empty_df.withColumn(TABLE_VERSION, lit(after_version).cast("long"))
    for version_number, feed_path in table.version().notes.get(_FEEDS_METADATA_KEY, []):
        if version_number > after_version:
            run_changes = conform_to_schema(
                table.spark.read.parquet(feed_path), empty_df.schema
            )
            feed = feed.union(
                run_changes.withColumn(TABLE_VERSION, lit(version_number))
            )
    return feed
