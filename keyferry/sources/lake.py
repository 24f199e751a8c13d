"""Job configuration and data lake path resolution."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyferry.model import DEFAULT_FORMAT, LINE_COLUMNS, FeedFormat
from keyferry.sources import files
from keyferry.sources.catalog import CatalogTable
from keyferry.sources.landed import CHANGE_FOLDER_SUFFIX, read_lines, read_listing
from keyferry.sources.manifests import Layout, read_folder_layouts
from keyferry.sources.raw import read_raw, normalize_timestamps
from keyferry.sources.tables import StoredTable

LANDED_AREA = "landed"

JOB_LIST_SCHEMA = (
    "job_id bigint, table_name string, key_list string, ods_database string,"
    " owner_name string, produto string, banco string"
)


@dataclass(frozen=True)
class TableJob:
    """Job configuration for one current-state table.

    Attributes:
        table_name: The source table name, as it appears in its landing directory.
        key_list: Comma-separated key column names.
        ods_database: The database that holds the current-state table.
        owner: The schema that owns the table in the source database.
        product: The product that the source database belongs to.
        source_database: The source database name.
        feed_format: How values are formatted in the table's feed.
    """

    table_name: str
    key_list: str
    ods_database: str
    owner: str
    product: str
    source_database: str
    feed_format: FeedFormat = DEFAULT_FORMAT

    @property
    def key_names(self) -> list[str]:
        """The column names in `key_list`, with surrounding spaces stripped."""
        return [name for part in self.key_list.split(",") if (name := part.strip(" "))]

    @property
    def source_folder(self) -> str:
        """The source database's directory within each zone of the lake."""
        return f"{self.product}/{self.source_database}".lower()

    @property
    def table_folder(self) -> str:
        """The source table's directory in the landing zone."""
        return f"{LANDED_AREA}/{self.source_folder}/{self.owner}.{self.table_name}"

    @property
    def target_folder(self) -> str:
        """The current-state table's directory within the warehouse."""
        return f"{self.ods_database}/{self.table_name}".lower()


def read_jobs(jobs_df: DataFrame) -> dict[int, TableJob]:
    """Parse one job per configuration row, keyed by `job_id` in ascending order.

    Optional boolean columns named after `FeedFormat` fields set the feed format.
    """
    job_columns = [
        "table_name",
        "key_list",
        "ods_database",
        "owner_name",
        "produto",
        "banco",
    ]
    format_columns = [
        field.name for field in fields(FeedFormat) if field.name in jobs_df.columns
    ]
    rows = jobs_df.select("job_id", *job_columns, *format_columns).collect()
    return {
        row.job_id: TableJob(
            *(row[name] for name in job_columns),
            FeedFormat(**{name: bool(row[name]) for name in format_columns}),
        )
        for row in sorted(rows, key=lambda row: row.job_id)
    }


class Lake:
    """Resolves job inputs and target tables. Subclass it to use a different directory structure.

    The root directory contains:

    * `landed/<product>/<source database>/<owner>.<table>`, and the same with a `__ct` suffix;
    * `raw/<product>/<source database>/<owner><table>`, the raw change table;
    * `full_load/<product>/<source database>/<owner><table>`, if there is a full load;
    * `warehouse/<ods database>/<table>`, the current-state table.

    Args:
        file_format: The Spark data source format of raw tables and full loads.
        in_catalog: Whether current-state tables are looked up and registered in the session
            catalog as `<ods database>.<table>`.
    """

    # Columns that define the sort order of a table's landed lines.
    line_order: Sequence[str] = LINE_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        in_catalog: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._file_format = file_format
        self._in_catalog = in_catalog
        self._tables: dict[str, StoredTable] = {}

    def raw_path(self, job: TableJob) -> str:
        """Return the path of the job's raw change table, which may not exist."""
        return f"{self.root}/raw/{job.source_folder}/{job.owner}{job.table_name}"

    def full_load_path(self, job: TableJob) -> str:
        """Return the path of the job's full load, which may not exist."""
        return f"{self.root}/full_load/{job.source_folder}/{job.owner}{job.table_name}"

    def table_path(self, job: TableJob) -> str:
        """Return the path of the job's current-state table."""
        return f"{self.root}/warehouse/{job.target_folder}"

    def table(self, job: TableJob) -> StoredTable:
        """Return a handle to the job's current-state table, which may not exist yet.

        The instance is cached per path, so it can clean up files that it wrote earlier.
        """
        path = self.table_path(job)
        if self._in_catalog:
            table = CatalogTable(self.spark, job.ods_database, job.table_name, path)
        else:
            table = StoredTable(self.spark, path)
        return self._tables.setdefault(path, table)

    def listing(self, job: TableJob) -> DataFrame | None:
        """List the source table's landed files, or return None if it has no landing directory."""
        folders = [job.table_folder, job.table_folder + CHANGE_FOLDER_SUFFIX]
        existing = [
            name for name in folders if files.exists(self.spark, f"{self.root}/{name}")
        ]
        return read_listing(self.spark, self.root, existing) if existing else None

    def lines(self, file_paths: Sequence[str]) -> DataFrame:
        """Read the lines of the given data files, identified by their paths in the listing."""
        return read_lines(self.spark, self.root, file_paths)

    def layouts(self, jobs: Iterable[TableJob]) -> dict[str, Layout]:
        """Return the current layout of each job's source table, keyed by `table_folder`."""
        return read_folder_layouts(
            self.spark, self.root, {job.table_folder for job in jobs}
        )

    def layout(self, job: TableJob) -> Layout:
        """Return the current layout of the job's source table."""
        return self.layouts([job])[job.table_folder]

    def has_changes(self, job: TableJob) -> bool:
        """Return whether the job's raw change table exists."""
        return files.exists(self.spark, self.raw_path(job))

    def changes(self, job: TableJob, since: datetime | None = None) -> DataFrame | None:
        """Read the job's raw change table, if any. Rows arriving before `since` may be pruned."""
        return self._read_if_present(job, self.raw_path(job), since)

    def full_load(self, job: TableJob) -> DataFrame | None:
        """Read the job's full load, if any."""
        return self._read_if_present(job, self.full_load_path(job), None)

    def _read_if_present(
        self, job: TableJob, path: str, since: datetime | None
    ) -> DataFrame | None:
        if not files.exists(self.spark, path):
            return None
        raw_df = read_raw(self.spark, path, self._file_format, since, self.line_order)
        return normalize_timestamps(raw_df, job.feed_format)
