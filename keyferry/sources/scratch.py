"""Scratch storage in the cluster's shared checkpoint folder.

Intermediate results are materialized there as Parquet. This truncates their lineage, protects
them against executor loss, and gives the optimizer accurate sizes for choosing join strategies.
"""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyferry.sources.files import ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyferry-"))
    return sc.getCheckpointDir()


class ScratchFolder(ManagedFolder):
    """A new scratch folder, removed on exit when used as a context manager.

    Otherwise the folder is retained so that the caller can read its results later.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        super().__init__(spark, f"{get_shared_folder(spark)}/keyferry", label)
        self._numbers = itertools.count()

    def materialize(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `df` to Parquet so it is computed once, and return a DataFrame over the output."""
        path = f"{self.path}/step-{next(self._numbers)}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()
