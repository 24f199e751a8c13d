"""Versioned Parquet tables with atomic commits.

Each write goes to a new subfolder and is then committed by creating a small, numbered JSON file
that lists the table's data files. Readers use the highest version number, so a job that fails
before committing leaves the table unchanged. A table supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keyferry.functions.types import is_read_compatible
from keyferry.model import LayoutError
from keyferry.sources import files
from keyferry.sources.scratch import ScratchFolder

# Temporary column with each row's URL-encoded file path, used to find the files a change affects.
FILE = "_file"
# Temporary partition column added on write. Its value is stored only in the folder name.
PARTITION = "partition_value"

_MEGABYTE = 1024 * 1024
# Bounds for the default target file size, which scales with the table size.
_FILE_SIZE_RANGE_BYTES = (8 * _MEGABYTE, 256 * _MEGABYTE)
_CLUSTERED_BY = "clustered_by"

RowFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its schema, data files and their sizes, and commit metadata (`notes`)."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    files: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def total_bytes(self) -> int:
        """The total size of the data files."""
        return sum(self.files.values())

    def to_json(self, folder: str) -> str:
        """Serialize to JSON. Paths under `folder` are made relative so the table can be copied."""
        sizes = {
            file.replace(f"{folder}/", "./", 1): size
            for file, size in self.files.items()
        }
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue(), "files": sizes}
        )

    @classmethod
    def from_json(cls, text: str, folder: str) -> TableVersion:
        """Deserialize a version from JSON, resolving relative paths against `folder`."""
        record = json.loads(text)
        sizes = {
            folder + file[1:] if file.startswith("./") else file: size
            for file, size in record["files"].items()
        }
        return cls(
            record["number"],
            StructType.fromJson(record["schema"]),
            sizes,
            record["notes"],
        )


@dataclass(frozen=True)
class FileSubset:
    """A subset of one version's data files, with a DataFrame of all their rows."""

    version: TableVersion
    files: frozenset[str]
    rows: DataFrame


class StoredTable:
    """A versioned Parquet table stored in a folder.

    Write methods accept commit metadata (`notes`) as keyword arguments. It is committed atomically
    with the data and carried over to later versions, so jobs can use it to track progress.

    Args:
        target_file_bytes: The target file size for compaction. By default it scales with the
            table size, so that every core in the cluster can have a file to process.
        audit: Called with the rows of each new version after they are written and before they
            are committed. Raising an exception aborts the commit and leaves the table unchanged.
        partition_by: An expression with simple values, such as dates, to partition the data by.
            Enables partition pruning through `partitions`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        target_file_bytes: int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        partition_by: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._target_file_bytes = target_file_bytes
        self._audit = audit
        self._written: dict[files.ManagedFolder, set[str]] = {}
        self._last_read = TableVersion()
        self._whole: FileSubset | None = None

    def version(self) -> TableVersion:
        """Return the latest committed version, or an empty version 0 if there is none."""
        path = files.find_last_numbered_path(self.spark, f"{self.path}/_versions")
        if path is None:
            return TableVersion()
        if files.base_name(path) != _version_file_name(self._last_read.number):
            self._last_read = TableVersion.from_json(
                files.read_text(self.spark, path), self._root
            )
        return self._last_read

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version().number > 0

    def is_small(self) -> bool:
        """Return whether the entire table fits in one file of the target size."""
        version = self.version()
        return version.total_bytes <= self._file_bytes(version)

    def is_rewritten_whole(self) -> bool:
        """Return whether a full rewrite is cheaper than searching for the affected files."""
        return len(self.version().files) <= 1 or self.is_small()

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        return self.whole().rows

    def create(self, rows: DataFrame, **notes: Any) -> None:
        """Write the first version. Raise `FileExistsError` if the table already exists."""
        self._publish(self._blank_version(), rows.schema, self._write(rows), notes)

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table with the given schema if none exists."""
        if not self.exists():
            self._publish(TableVersion(), schema, {}, {})

    def adopt(self, parquet_path: str, schema: StructType | None = None) -> None:
        """Register existing Parquet data as the first version, without modifying the source.

        Unpartitioned files are referenced in place. Partitioned data is copied, since its
        partition values are stored in folder names. `schema` may add columns, which read as null.
        """
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(files.literal(parquet_path))
        sizes = files.list_files(self.spark, parquet_path) or self._write(rows)
        self._publish(self._blank_version(), schema or rows.schema, sizes, {})

    def append(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Append rows, creating the table if needed, and return them read back from storage.

        The schema may evolve by adding columns (null in existing rows) or widening numeric types.
        """
        version = self.version()
        columns = {column.name: column for column in (*version.schema, *rows.schema)}
        if incompatible_cols := [
            existing.name
            for existing in version.schema
            if not is_read_compatible(
                existing.dataType, columns[existing.name].dataType
            )
        ]:
            raise LayoutError(
                f"{self.path} holds {', '.join(incompatible_cols)} in another type"
            )
        schema = StructType(list(columns.values()))
        new_files = self._write(rows)
        self._publish(version, schema, version.files | new_files, notes)
        return self._scan(schema, new_files)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        version = self.version()
        self._publish(version, rows.schema, self._rewrite(version, rows, notes), notes)

    def whole(self) -> FileSubset:
        """Return all of the table's files, cached so that Spark lists them once per version."""
        version = self._existing_version()
        if self._whole is None or self._whole.version is not version:
            self._whole = self._part(version, version.files)
        return self._whole

    def read_with_files(self) -> DataFrame:
        """Read the latest committed version with each row's file path in the `FILE` column."""
        return self.read().withColumn(FILE, col("_metadata.file_path"))

    def part_with(self, row_filter: RowFilter) -> FileSubset:
        """Return the files that contain matching rows, so that a rewrite can skip the others.

        The search reads only the columns that the filter uses.
        """
        if self.is_rewritten_whole():
            return self.whole()
        return self.part_named(row_filter(self.read_with_files()))

    def part_named(self, files_df: DataFrame) -> FileSubset:
        """Return the files listed in the `FILE` column. Raise if any is not part of the table."""
        version = self._existing_version()
        paths = {
            unquote(path) for (path,) in files_df.select(FILE).distinct().collect()
        }
        if unknown := paths - version.files.keys():
            raise FileNotFoundError(f"{min(unknown)} is not a file of {self.path}")
        return self._part(version, paths)

    def partitions(self, predicate: Callable[[str], bool]) -> FileSubset:
        """Return the files whose partition value matches `predicate`, plus unpartitioned files."""
        version = self._existing_version()
        values = {file: _parse_partition(file) for file in version.files}
        return self._part(
            version, [f for f, value in values.items() if not value or predicate(value)]
        )

    def replace_part(self, part: FileSubset, rows: DataFrame, **notes: Any) -> None:
        """Replace all rows in the files of `part` with `rows`.

        The new rows may add columns. Column types may change only if `part` is the entire table.
        """
        retained = {
            file: size
            for file, size in part.version.files.items()
            if file not in part.files
        }
        new_files = self._rewrite(part.version, rows, notes)
        self._publish(part.version, rows.schema, retained | new_files, notes)

    def compact(self, max_small_files: int = 1) -> None:
        """Compact files well below the target size, then delete superseded files.

        Only files written by this instance are deleted, once the current version no longer
        references them. Files from earlier runs are retained and listed by `unused_files`.

        Args:
            max_small_files: The number of small files a partition may have without being compacted.
        """
        version = self._existing_version()
        target_bytes = self._file_bytes(version)
        small_files = {
            file: size
            for file, size in version.files.items()
            if size < target_bytes / 4
        }
        counts = Counter(map(_parse_partition, small_files))
        to_compact = [
            file
            for file in small_files
            if counts[_parse_partition(file)] > max_small_files
        ]
        if to_compact:
            part = self._part(version, to_compact)
            file_count = math.ceil(
                sum(small_files[file] for file in to_compact) / target_bytes
            )
            self.replace_part(part, part.rows.coalesce(file_count))
        self._drop_superseded()

    def cluster(self, columns: Sequence[str]) -> None:
        """Rewrite the entire table, range-partitioning its files by the given columns.

        If the table is clustered by key and changes target its newest keys, most files need no
        rewrite. Later rewrites are also range-partitioned.
        """
        self.replace(self.read(), **{_CLUSTERED_BY: list(columns)})
        self._drop_superseded()

    def unused_files(self) -> list[str]:
        """List the data files in the table's folder that the current version does not reference."""
        version = self._existing_version()
        in_use = {_relative_path(self._root, file) for file in version.files}
        reader = self.spark.read.schema(version.schema).option(
            "recursiveFileLookup", True
        )
        all_files = map(unquote, reader.parquet(files.literal(self.path)).inputFiles())
        return sorted(
            file for file in all_files if _relative_path(self._root, file) not in in_use
        )

    @cached_property
    def _root(self) -> str:
        return files.qualify_path(self.spark, self.path)

    def _existing_version(self) -> TableVersion:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"no table at {self.path}")
        return version

    def _blank_version(self) -> TableVersion:
        if self.exists():
            raise FileExistsError(f"there already is a table at {self.path}")
        return TableVersion()

    def _file_bytes(self, version: TableVersion) -> int:
        min_bytes, max_bytes = _FILE_SIZE_RANGE_BYTES
        bytes_per_core = (
            version.total_bytes // self.spark.sparkContext.defaultParallelism
        )
        return self._target_file_bytes or min(max(bytes_per_core, min_bytes), max_bytes)

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        return self.spark.read.schema(schema).parquet(*map(files.literal, paths))

    def _part(self, version: TableVersion, paths: Collection[str]) -> FileSubset:
        return FileSubset(version, frozenset(paths), self._scan(version.schema, paths))

    def _rewrite(
        self, base: TableVersion, rows: DataFrame, notes: dict
    ) -> dict[str, int]:
        """Write replacement rows, range-partitioned by the table's clustering columns, if any."""
        columns = (base.notes | notes).get(_CLUSTERED_BY)
        if not columns:
            return self._write(rows)
        with ScratchFolder(self.spark, "unsorted") as scratch:
            unsorted = scratch.materialize(rows)
            file_count = math.ceil(
                sum(scratch.files("*").values()) / self._file_bytes(base)
            )
            repartitioned = unsorted.repartitionByRange(file_count, *columns)
            return self._write_as_it_is(repartitioned.sortWithinPartitions(*columns))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing by adding the partition column if the table is partitioned."""
        return (
            rows
            if self.partition_by is None
            else rows.withColumn(PARTITION, self.partition_by)
        )

    def _write(self, rows: DataFrame) -> dict[str, int]:
        return self._write_as_it_is(self._arranged(rows))

    def _write_as_it_is(self, rows: DataFrame) -> dict[str, int]:
        folder = files.ManagedFolder(self.spark, self.path, "data")
        self._written[folder] = set()
        is_partitioned = PARTITION in rows.columns
        rows.write.parquet(
            folder.path, partitionBy=PARTITION if is_partitioned else None
        )
        sizes = folder.files(f"{PARTITION}=*" if is_partitioned else None)
        self._written[folder].update(sizes)
        return sizes

    def _publish(
        self, base: TableVersion, schema: StructType, data_files: dict, notes: dict
    ) -> None:
        if self._audit:
            self._audit(self._scan(schema, data_files))
        self._record(
            TableVersion(base.number + 1, schema, data_files, base.notes | notes)
        )

    def _record(self, version: TableVersion) -> None:
        path = f"{self.path}/_versions/{_version_file_name(version.number)}"
        files.create_text(self.spark, path, version.to_json(self._root))

    def _drop_superseded(self) -> None:
        in_use = set(self.version().files)
        for folder, written_files in list(self._written.items()):
            if written_files.isdisjoint(in_use):
                folder.remove()
                del self._written[folder]
                continue
            for file in written_files - in_use:
                folder.remove_file(file)
                written_files.remove(file)


def _version_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _relative_path(folder: str, file: str) -> str:
    """Return the path of `file` relative to `folder`, ignoring differences in URI scheme."""
    return file.rpartition(f"/{files.base_name(folder)}/")[2]


def _parse_partition(file: str) -> str:
    return file.split("/")[-2].partition(f"{PARTITION}=")[2]
