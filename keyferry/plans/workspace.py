"""Input tables and output locations used by the plans."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cached_property, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyferry.model import COMMITTED_AT, MASK, OPERATION, SEQUENCE, TableKey
from keyferry.sources import files
from keyferry.sources.lake import JOB_LIST_SCHEMA, Lake, TableJob, read_jobs
from keyferry.sources.landed import LINES_SCHEMA, LISTING_SCHEMA
from keyferry.sources.manifests import Layout, read_layout, read_layouts
from keyferry.sources.raw import normalize_timestamps
from keyferry.sources.scratch import ScratchFolder
from keyferry.sources.tables import StoredTable

RUN_TIME = datetime(2024, 4, 1)
ODS_DATABASE = "ods"

ACCOUNT = TableKey(("account_id",), (5,))
STOCK = TableKey(("depot_code", "sku_id"), (5, 6))
POLICY = TableKey(("policy_id",), (69,))
FEEDS = {"account": ACCOUNT, "stock": STOCK, "policy": POLICY}

ACCOUNT_ORDINALS = {
    "account_id": 5,
    "branch_code": 6,
    "holder_name": 7,
    "status": 8,
    "balance": 9,
    "notes": 10,
}
ACCOUNT_TOTAL_NAMES = {"live_keys": "accounts", "total": "balance_total"}

CARD_SCHEMA = StructType(
    [
        StructField(SEQUENCE, StringType()),
        StructField(OPERATION, StringType()),
        StructField(MASK, StringType()),
        StructField(COMMITTED_AT, TimestampNTZType()),
        StructField("card_id", LongType()),
        StructField("legacy_ref", StringType()),
        StructField("holder_name", StringType()),
        StructField("credit_limit", LongType()),
        StructField("tier", StringType()),
    ]
)
CARD_SPELLINGS = {
    "legacy_ref": "Legacy Ref",
    "holder_name": "Holder Name",
    "credit_limit": "Credit-Limit",
}

# These schemas never change, so Spark can skip schema inference.
_FIXED_SCHEMAS = {
    "landed_files": LISTING_SCHEMA,
    "landed_lines": LINES_SCHEMA,
    "landed_load_lines": LINES_SCHEMA,
    "loan_files": LISTING_SCHEMA,
    "loan_lines": LINES_SCHEMA,
    "table_jobs": JOB_LIST_SCHEMA,
}


class Workspace:
    """An input directory with one `<name>.parquet` per table, and an output directory."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir

    @cached_property
    def output_dir(self) -> str:
        """The output directory. Defaults to a scratch directory."""
        return self._output_dir or ScratchFolder(self._spark, "output").path

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self._data_dir}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return self._spark.read.load(
            self.path(name), "parquet", _FIXED_SCHEMAS.get(name)
        )

    def changes(self, feed: str) -> DataFrame:
        """Read a feed's raw change table and normalize its timestamps."""
        return normalize_timestamps(self.load(f"{feed}_changes"))

    def layout(self, table_name: str) -> Layout:
        """Read a source table's current layout from the landing zone."""
        return read_layout(self.load("landed_files"), table_name)

    def jobs(self) -> dict[int, TableJob]:
        """Return all configured jobs, keyed by job ID in ascending order."""
        return read_jobs(self.load("table_jobs"))

    def job(self, table_name: str, database: str = ODS_DATABASE) -> TableJob:
        """Return the first job configured for the given table and database."""
        for job in self.jobs().values():
            if job.target_folder == f"{database}/{table_name}".lower():
                return job
        raise LookupError(f"no job is configured for {database}.{table_name}")

    def table(self, name: str) -> StoredTable:
        """Return a handle to an output table, which may not exist yet."""
        return StoredTable(self._spark, f"{self.output_dir}/{name}")

    def working_copy(
        self, name: str, source: str, schema: StructType | None = None
    ) -> StoredTable:
        """Return an output table, initializing it from the input table `source` if it is missing.

        If the input table is missing too, the output table is not created.
        """
        table = self.table(name)
        if not table.exists() and files.exists(self._spark, self.path(source)):
            table.adopt(self.path(source), schema)
        return table

    def ods(self, feed: str) -> StoredTable:
        """Return a writable working copy of a feed's current-state table."""
        return self.working_copy(f"{ODS_DATABASE}/{feed}", f"{feed}_ods")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an output table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def lake(self) -> Lake:
        """Return a `Lake` backed by this workspace, for running jobs."""
        return WorkspaceLake(self._spark, self)


class WorkspaceLake(Lake):
    """A lake that resolves raw tables by name only and uses a listing table as its landing zone."""

    def __init__(
        self, spark: SparkSession, workspace: Workspace, in_catalog: bool = False
    ) -> None:
        super().__init__(spark, workspace.output_dir, in_catalog=in_catalog)
        self._workspace = workspace

    def raw_path(self, job: TableJob) -> str:
        return self._workspace.path(f"{job.table_name.lower()}_changes")

    def full_load_path(self, job: TableJob) -> str:
        return self._workspace.path(f"{job.table_name.lower()}_full_load")

    def table_path(self, job: TableJob) -> str:
        return f"{self.root}/{job.target_folder}"

    def layouts(self, jobs: Iterable[TableJob]) -> dict[str, Layout]:
        listing = self._workspace.load("landed_files")
        return read_layouts(listing, {job.table_folder for job in jobs})


def union_feed_reports(build_report: Callable[[str, TableKey], DataFrame]) -> DataFrame:
    """Union the reports for all feeds, adding the feed name as `source_table`."""
    reports = (
        build_report(feed, key).select(lit(feed).alias("source_table"), "*")
        for feed, key in FEEDS.items()
    )
    return reduce(DataFrame.union, reports)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
