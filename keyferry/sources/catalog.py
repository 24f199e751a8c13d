"""Current-state tables registered in the session catalog and queryable as `database.table`."""

from __future__ import annotations

import json
import uuid
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from keyferry.functions.names import quote_identifier
from keyferry.sources import files
from keyferry.sources.raw import standardize
from keyferry.sources.tables import FileSubset, StoredTable, TableVersion

_VERSION_FILE = "_version.json"


class CatalogTable(StoredTable):
    """An external Parquet table in the catalog, with one directory per version under `path`.

    The catalog is the source of truth for the current version. A catalog entry has a single
    location, so every write rewrites the whole table. If the schema is unchanged, the location is
    updated atomically. If the schema changes, a staging entry replaces the old one, so the table
    may be briefly unavailable, but readers never see new data with the old schema.

    A table created outside this class can be read as usual. On the first write it is renamed to
    `<table>__replaced_<id>` and retained, with its data, for its owner to drop.
    """

    def __init__(
        self, spark: SparkSession, database: str, table: str, path: str
    ) -> None:
        super().__init__(spark, path)
        self._database = database.lower()
        self._table = table.lower()
        self.name = self._named("")
        self._prepared = self._named("__prepared")

    def version(self) -> TableVersion:
        """Return the current version from the catalog. A table created elsewhere is version 1."""
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name):
            if not self._own_version(self._prepared):
                return TableVersion()
            self._rename(self._prepared, self.name)
        return self._own_version(self.name) or TableVersion(
            1, self.spark.table(self.name).schema
        )

    def whole(self) -> FileSubset:
        """Read the full table through the catalog, as SQL users see it."""
        version = self._existing_version()
        self.spark.catalog.refreshTable(self.name)
        return FileSubset(
            version, frozenset(version.files), standardize(self.spark.table(self.name))
        )

    def is_rewritten_whole(self) -> bool:
        """Always return True, because all files of a version must be in one directory."""
        return True

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append `rows` and return them, creating the table if needed."""
        existing_df = self.read() if self.exists() else rows.limit(0)
        self.replace(existing_df.unionByName(rows, allowMissingColumns=True), **notes)
        return rows

    def compact(self, max_files: int = 1) -> None:
        """Delete superseded directories written by this instance.

        Files are already sized appropriately on write, so they need no compaction.
        """
        self._drop_superseded()

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance")

    def _record(self, version: TableVersion) -> None:
        folders = {file.rpartition("/")[0] for file in version.files}
        if len(folders) != 1 or not (folder := folders.pop()).startswith(
            f"{self._root}/"
        ):
            rewritten_files = self._write(self._scan(version.schema, version.files))
            return self._record(replace(version, files=rewritten_files))
        files.create_text(
            self.spark, f"{folder}/{_VERSION_FILE}", version.to_json(folder)
        )

        current = self._own_version(self.name)
        if current and current.schema.simpleString() == version.schema.simpleString():
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(folder)}"
            )
        else:
            self._swap_entry(version, folder, is_own=current is not None)

    def _swap_entry(self, version: TableVersion, folder: str, is_own: bool) -> None:
        """Replace the catalog entry with a staging entry that points to `folder`.

        Only external tables created by this class are dropped, so no files are deleted.
        """
        db_location = _quote_literal(self._root.rpartition("/")[0])
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self._database)} LOCATION {db_location}"
        )
        if self._own_version(self._prepared):
            self.spark.sql(f"DROP TABLE {self._prepared}")
        self.spark.catalog.createTable(
            self._prepared, folder, "parquet", version.schema
        )
        if is_own:
            self.spark.sql(f"DROP TABLE {self.name}")
        elif self.spark.catalog.tableExists(self.name):
            self._set_aside()
        self._rename(self._prepared, self.name)

    def _set_aside(self) -> None:
        backup_name = self._named(f"__replaced_{uuid.uuid4().hex[:8]}")
        self._rename(self.name, backup_name)
        metadata = self._entry(backup_name)
        # Renaming moves a managed table's directory, and some catalogs don't update its partitions.
        if metadata.get("type") == "MANAGED" and metadata.get("partition_columns"):
            self.spark.sql(f"REPAIR TABLE {backup_name} SYNC PARTITIONS")

    def _entry(self, name: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )

    def _own_version(self, name: str) -> TableVersion | None:
        """Return the version a catalog entry points to, or None if this class did not create it."""
        if not self.spark.catalog.tableExists(name):
            return None
        metadata = self._entry(name)
        version_path = f"{metadata.get('location')}/{_VERSION_FILE}"
        if metadata.get("type") != "EXTERNAL" or not files.exists(
            self.spark, version_path
        ):
            return None
        return TableVersion.from_json(
            files.read_text(self.spark, version_path), metadata["location"]
        )

    def _named(self, suffix: str) -> str:
        return f"{quote_identifier(self._database)}.{quote_identifier(self._table + suffix)}"

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {new_name}")


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
