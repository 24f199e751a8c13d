"""Prebuilt jobs for a directory of replicated tables: accounts, stock, policies and cards.

Every plan takes `(spark, data_dir)` and returns a DataFrame. The input is never modified.
Plans that write tables put them under `output_dir`, which defaults to a new directory in the
session's `spark.checkpoint.dir`. Each module has a companion `_sql` module with equivalent DuckDB
queries, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from keyferry.plans import (
    audits,
    batches,
    history,
    keys,
    landed,
    monitoring,
    repairs,
    updates,
)
