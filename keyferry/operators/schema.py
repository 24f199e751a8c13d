"""Schema evolution for sources that add, drop and widen columns."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays, when
from pyspark.sql.types import StringType, StructField, StructType

from keyferry.functions.names import quote_identifier
from keyferry.model import REPLICATION_COLUMNS, STAMPED_AT, source_columns


def find_dropped_columns(
    target_columns: Iterable[str],
    feed_columns: Iterable[str],
    protected_columns: Collection[str] = (),
) -> list[str]:
    """Return the target's source columns that are missing from the feed, ignoring case.

    Args:
        protected_columns: Target-only columns that are never reported as dropped.
    """
    retained_columns = {name.lower() for name in (*feed_columns, *protected_columns)}
    return [
        name
        for name in source_columns(target_columns)
        if name.lower() not in retained_columns
    ]


def soft_drop_columns(target: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set the columns to null, preserving names and types so downstream readers keep working."""
    return target.withColumns(
        {name: lit(None).cast(target.schema[name].dataType) for name in columns}
    )


def evolve_schema(target: DataFrame, feed: DataFrame) -> StructType:
    """Return the merged schema: existing source columns, new ones, then the replication columns.

    Names are matched case-insensitively. Each column takes the wider of its two types, or string
    if either side is a string, since strings cannot always be cast to other types.
    """
    string_columns = {
        field.name.lower()
        for field in (*target.schema, *feed.schema)
        if isinstance(field.dataType, StringType)
    }

    def cast_string_columns(df: DataFrame) -> DataFrame:
        columns_to_cast = [
            name
            for name, dtype in df.dtypes
            if name.lower() in string_columns and dtype != "string"
        ]
        return df.withColumns(
            {name: col(name).cast("string") for name in columns_to_cast}
        )

    merged = (
        cast_string_columns(target)
        .unionByName(cast_string_columns(feed), allowMissingColumns=True)
        .schema
    )
    replication_columns = [name for name in REPLICATION_COLUMNS if name in merged.names]
    column_order = [*source_columns(merged.names), *replication_columns]
    return StructType(
        [StructField(name, merged[name].dataType) for name in column_order]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with null."""
    existing_columns = {name.lower() for name in df.columns}

    def build_cast_expr(field: StructField) -> str:
        value = (
            quote_identifier(field.name)
            if field.name.lower() in existing_columns
            else "null"
        )
        return f"cast({value} as {field.dataType.simpleString()}) as {quote_identifier(field.name)}"

    return df.selectExpr(*map(build_cast_expr, schema))


def compare_columns(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Report the next run's action for each column, with its target and feed non-null counts.

    Returns column_name, action ('keep', 'add' or 'soft_drop'), ods_values and raw_values.
    """
    counts = _count_non_null_values(target, "ods_values").join(
        _count_non_null_values(feed, "raw_values"), "column_name", "full"
    )
    action = (
        when(col("raw_values").isNull(), "soft_drop")
        .when(col("ods_values").isNull(), "add")
        .otherwise("keep")
    )
    return counts.select(
        "column_name", action.alias("action"), "ods_values", "raw_values"
    )


def _count_non_null_values(df: DataFrame, alias: str) -> DataFrame:
    names = [name for name in df.columns if name.lower() != STAMPED_AT]
    counts = array(*(count(f"`{name}`") for name in names))
    counts_by_name = map_from_arrays(lit([name.lower() for name in names]), counts)
    return df.agg(counts_by_name.alias("counts")).select(
        explode("counts").alias("column_name", alias)
    )
