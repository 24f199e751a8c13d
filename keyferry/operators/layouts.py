"""Source schema evolution: job key validation, schema drift, and key changes in landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_remove,
    array_size,
    col,
    concat_ws,
    create_map,
    exists,
    explode,
    inline,
    lit,
    lower,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from keyferry.functions.changes import operation_is
from keyferry.functions.masks import is_dynamic_bit_set, mask_from_ordinals
from keyferry.functions.names import formatted_name
from keyferry.model import LANDED_ORDER, MASK, OPERATION, SEQUENCE, UPDATE, TableKey
from keyferry.operators.per_key import join_per_key
from keyferry.operators.timeline import Timeline, earlier, previous
from keyferry.sources.lake import LANDED_AREA
from keyferry.sources.landed import parse_lines, repartition_lines, with_location
from keyferry.sources.manifests import parse_change_manifests, current_manifests


def validate_job_keys(table_jobs: DataFrame, listing: DataFrame) -> DataFrame:
    """Validate each job's key list against its table's current manifest.

    Returns job_id, key_ordinals, key_mask and a verdict: 'no_manifest', 'unknown_key',
    'not_source_key' if the list is not exactly the source's primary key, or 'ok'.
    """
    table = concat_ws(".", "owner_name", "table_name")
    folder = concat_ws("/", lit(LANDED_AREA), lower("produto"), lower("banco"), table)
    key_names = array_remove(
        transform(split(lower("key_list"), ","), lambda n: trim(n)), ""
    )
    jobs = table_jobs.select(
        "job_id", folder.alias("table_folder"), key_names.alias("names")
    )

    def is_job_key(entry: Column) -> Column:
        return array_contains("names", lower(entry["name"])).eqNullSafe(True)

    def is_key_mismatch(entry: Column) -> Column:
        return is_job_key(entry) != (entry.primaryKeyPos > 0).eqNullSafe(True)

    manifest_columns = transform("entries", lambda entry: lower(entry["name"]))
    verdict = (
        when(col("entries").isNull(), "no_manifest")
        .when(array_size(array_except("names", manifest_columns)) > 0, "unknown_key")
        .when(exists("entries", is_key_mismatch), "not_source_key")
        .otherwise("ok")
    )
    matched_ordinals = array_compact(F.filter("entries", is_job_key).ordinal)
    resolved = jobs.join(current_manifests(listing), "table_folder", "left").withColumn(
        "ordinals", sort_array(array_distinct(matched_ordinals))
    )
    ordinals = col("ordinals")
    return resolved.select(
        "job_id",
        array_join(ordinals.cast("array<string>"), ",").alias("key_ordinals"),
        when(ordinals.isNotNull(), mask_from_ordinals(ordinals)).alias("key_mask"),
        verdict.alias("verdict"),
    )


def detect_schema_drift(listing: DataFrame) -> DataFrame:
    """Return the columns added, dropped, retyped or shifted between successive change manifests."""
    timeline = Timeline.measure(with_location(listing), ["table_folder"], "file_path")
    with_previous = timeline.annotate(
        parse_change_manifests(listing), before=previous("entries")
    )
    entries_by_side = create_map(lit("old"), "before.entries", lit("new"), "entries")
    entries = (
        with_previous.filter(col("before.entries") != col("entries"))
        .select("file_path", explode(entries_by_side).alias("side", "entries"))
        .select(col("file_path").alias("manifest_path"), "side", inline("entries"))
        .filter(col("name").isNotNull())
    )

    def min_entry_by_ordinal(side: str) -> Column:
        entry = struct(col("ordinal").isNull(), "ordinal", "type")
        return F.min(when(col("side") == side, entry)).alias(side)

    entry_pairs = entries.groupBy("manifest_path", lower("name").alias("col_name")).agg(
        min_entry_by_ordinal("old"), min_entry_by_ordinal("new")
    )
    old, new = col("old"), col("new")
    drift = (
        when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(~old.type.eqNullSafe(new.type), "retyped")
        .when(~old.ordinal.eqNullSafe(new.ordinal), "shifted")
    )
    return entry_pairs.filter(drift.isNotNull()).select(
        "manifest_path",
        "col_name",
        drift.alias("drift"),
        old.ordinal.alias("old_ordinal"),
        old.type.alias("old_type"),
        new.ordinal.alias("new_ordinal"),
        new.type.alias("new_type"),
    )


def with_manifest(df: DataFrame, listing: DataFrame, order_column: str) -> DataFrame:
    """Add a `manifest` struct: file_path and entries of the latest readable change manifest.

    Args:
        df: Any DataFrame with `table_folder` and the order column.
        order_column: 'file_path' matches the table's latest manifest before a data file, which
            is the file's own unless that is missing or truncated. 'partition' matches the latest
            manifest as of the end of a partition.
    """
    timeline = Timeline.measure(with_location(listing), ["table_folder"], order_column)
    latest = earlier(F.max, struct("file_path", "entries"))
    manifests = parse_change_manifests(listing)
    return timeline.match(
        df, manifests, "manifest", latest, inclusive=order_column == "partition"
    )


def find_key_updates_by_file(
    changes: DataFrame, listing: DataFrame, key: TableKey
) -> DataFrame:
    """Return the sequences of landed key updates, decoding each mask with its file's manifest."""
    updates = changes.filter(operation_is(UPDATE)).select(
        f"{LANDED_ORDER}.*", SEQUENCE, MASK
    )
    key_entries = F.filter(
        "manifest.entries",
        lambda entry: formatted_name(entry["name"]).isin(*key.columns),
    )
    data_files = with_location(listing.select("file_path")).filter(
        col("partition").isNotNull()
    )
    ordinals = with_manifest(data_files, listing, "file_path").select(
        "file_path", key_entries.ordinal.alias("ordinals")
    )
    is_key_change = exists(
        "ordinals", lambda ordinal: is_dynamic_bit_set(col(MASK), ordinal)
    )
    return (
        join_per_key(updates, ordinals, ["file_path"])
        .filter(is_key_change)
        .select(SEQUENCE)
    )


def find_landed_key_changes(
    lines: DataFrame, listing: DataFrame, key: StructField
) -> DataFrame:
    """Return landed updates that change a key column, decoding each mask with its file's manifest.

    A column's ordinal can shift when the source schema changes, so it is resolved per file.
    """
    key_entries = F.filter(
        "manifest.entries", lambda entry: lower(entry["name"]) == key.name
    )
    data_files = with_location(lines.select("file_path").distinct())
    key_ordinals = with_manifest(
        data_files.filter(col("partition").isNotNull()), listing, "file_path"
    ).select(
        "file_path",
        array_min(key_entries.ordinal).alias("key_ordinal"),
        col("manifest.file_path").alias("manifest_path"),
    )
    header_fields = [
        StructField(name, StringType()) for name in (SEQUENCE, OPERATION, MASK)
    ]
    schema = StructType([*header_fields, key])
    parsed = parse_lines(
        repartition_lines(lines), schema, strict_text=False, spellings={}
    )
    return (
        join_per_key(parsed.filter(operation_is(UPDATE)), key_ordinals, ["file_path"])
        .filter(is_dynamic_bit_set(col(MASK), col("key_ordinal")))
        .select("line_id", SEQUENCE, key.name, "key_ordinal", "manifest_path")
    )
