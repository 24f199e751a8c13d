"""Column name normalization: lowercase, then replace each character outside a-z0-9 with `_`."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace

_UNSAFE_CHARACTER = "[^a-z0-9]"


def normalize_name(name: str) -> str:
    """Format one name, for example `Credit-Limit` as `credit_limit`."""
    return re.sub(_UNSAFE_CHARACTER, "_", name.lower())


def formatted_name(name: Column) -> Column:
    """Apply the `normalize_name` rules to a column, such as manifest entry or JSON field names."""
    return regexp_replace(lower(name), _UNSAFE_CHARACTER, "_")


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
