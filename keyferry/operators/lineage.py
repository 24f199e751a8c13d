"""Track row lineage across key changes, including chains, swaps, reverts and key reuse.

A link is a single key change: a sequence with its old and new key. Keys are represented as structs
of the key columns, so composite keys need no special handling. Different rows can reuse a key
over time, so every traversal uses the sequence as well as the key.

The results read from the `ScratchFolder` passed in, which must outlive them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when, zeroifnull

from keyferry.functions.changes import (
    change_time,
    changes_key,
    is_before_image,
    is_data_change,
    all_not_null,
    operation_is,
)
from keyferry.model import DELETE, INSERT, SEQUENCE, TableKey
from keyferry.operators.graphs import find_connected_components, resolve_chains
from keyferry.operators.per_key import join_per_key
from keyferry.operators.timeline import Timeline, earlier, later
from keyferry.sources.scratch import ScratchFolder


def build_key_links(changes: DataFrame, key: TableKey) -> DataFrame:
    """Return one row per key change: its sequence, `old` and `new` key, and effective time.

    Conflicting duplicates of either image resolve to the smallest key, compared as a struct.
    The old and new keys are always non-null and different.
    """
    key_struct = _key_struct(key.columns)
    new_keys = (
        changes.filter(changes_key(key))
        .groupBy(SEQUENCE)
        .agg(F.min(key_struct).alias("new"))
    )
    old_keys = changes.filter(is_before_image()).select(
        SEQUENCE, key_struct.alias("old"), change_time().alias("at")
    )
    return (
        join_per_key(old_keys, new_keys, [SEQUENCE])
        .groupBy(SEQUENCE)
        .agg(
            F.min("old").alias("old"),
            F.min("new").alias("new"),
            F.min("at").alias("at"),
        )
        .filter(col("old") != col("new"))
    )


def resolve_key_lineage(
    changes: DataFrame, key: TableKey, scratch: ScratchFolder
) -> DataFrame:
    """Follow each link forward to its row's final key.

    Adds three columns to the links: `final`, the last key reached; `hops`, the number of links
    traversed including this one; and `deleted`, whether the row was deleted under the final key.
    """
    links = scratch.materialize(build_key_links(changes, key))
    exit_events = _get_key_exits(links, changes, key)
    new_keys = links.select(col("new").alias("key"), SEQUENCE)
    next_exit = later(F.min, struct(SEQUENCE, "deleted"))
    with_next_exit = _build_timeline(SEQUENCE, new_keys, exit_events).match(
        new_keys, exit_events, "exit", next_exit, inclusive=False
    )
    is_deleted = col("exit.deleted").eqNullSafe(True)
    nodes = with_next_exit.select(
        col(SEQUENCE).alias("node"),
        when(~is_deleted, col("exit")[SEQUENCE]).alias("next"),
        struct(col("key").alias("final"), is_deleted.alias("deleted")).alias("value"),
    )
    chains = resolve_chains(nodes, scratch).select(
        col("node").alias(SEQUENCE),
        "value.final",
        col("length").alias("hops"),
        "value.deleted",
    )
    return links.join(chains, SEQUENCE)


def find_key_families(
    changes: DataFrame, key: TableKey, scratch: ScratchFolder
) -> DataFrame:
    """Return each linked `key`, its `family` (the smallest connected key) and `family_size`."""
    components = find_connected_components(
        build_key_links(changes, key).select("old", "new"), scratch
    )
    components = scratch.materialize(components.toDF("key", "family"))
    sizes = components.groupBy("family").agg(count("*").alias("family_size"))
    return join_per_key(components, sizes, ["family"])


def resolve_row_identities(
    changes: DataFrame, key: TableKey, scratch: ScratchFolder
) -> DataFrame:
    """Trace every change back to its row's original key.

    Returns the `key` and sequence of each distinct change, its row's first key (`origin`), the
    sequence of the insert (`origin_seq`, null if the row predates the log) and `key_changes`.
    Together, origin and origin_seq form a stable row identifier.
    """
    links = scratch.materialize(build_key_links(changes, key))
    inserts = _select_key_events(changes.filter(operation_is(INSERT)), key).withColumn(
        "is_link", lit(False)
    )
    new_keys = links.select(
        col("new").alias("key"), SEQUENCE, "at", lit(True).alias("is_link")
    )
    old_keys = links.select(col("old").alias("key"), SEQUENCE)
    entry_events = inserts.union(new_keys)
    latest_entry = earlier(F.max, struct(SEQUENCE, "is_link"))
    with_latest_entry = _build_timeline(SEQUENCE, old_keys, entry_events).match(
        old_keys, entry_events, "entry", latest_entry, inclusive=False
    )
    entry_seq = col("entry")[SEQUENCE]
    is_link = col("entry.is_link")
    nodes = with_latest_entry.select(
        col(SEQUENCE).alias("node"),
        when(is_link, entry_seq).alias("next"),
        _origin_struct(when(~is_link, entry_seq)),
    )
    chains = resolve_chains(nodes, scratch).withColumnRenamed("node", SEQUENCE)

    resolved_entries = new_keys.join(chains, SEQUENCE).unionByName(
        inserts.select("*", _origin_struct(col(SEQUENCE))), allowMissingColumns=True
    )
    images = _select_key_events(changes.filter(is_data_change()), key).select(
        "key", SEQUENCE
    )
    latest_resolved_entry = earlier(
        F.max, struct(SEQUENCE, "is_link", "value", "length")
    )
    with_origin = _build_timeline(SEQUENCE, images).match(
        images.distinct(),
        resolved_entries,
        "entry",
        latest_resolved_entry,
        inclusive=True,
    )
    return with_origin.select(
        "key",
        SEQUENCE,
        coalesce("entry.value.origin", "key").alias("origin"),
        "entry.value.origin_seq",
        zeroifnull("entry.length").alias("key_changes"),
    )


def moved_parents(
    children: DataFrame,
    foreign_key: Sequence[str],
    parent_changes: DataFrame,
    parent_key: TableKey,
    scratch: ScratchFolder,
) -> DataFrame:
    """Find parent keys that changed after the child row was written, for `with_current_parent`.

    Returns the stored `key`, the child's timestamp `at`, the `final` key and `hops`, once per
    distinct key and timestamp whose parent key changed. A parent deleted before any key change
    is excluded, because a later link from its key belongs to a different row.
    """
    exit_events = _get_key_exits(
        resolve_key_lineage(parent_changes, parent_key, scratch),
        parent_changes,
        parent_key,
    )
    parent_refs = children.filter(all_not_null(foreign_key)).select(
        _cast_to_parent_key(foreign_key, exit_events).alias("key"),
        change_time().alias("at"),
    )
    next_exit = later(F.min, struct(SEQUENCE, "deleted", "final", "hops"))
    with_next_exit = _build_timeline("at", parent_refs, exit_events).match(
        parent_refs.distinct(), exit_events, "exit", next_exit, inclusive=False
    )
    return with_next_exit.filter(~col("exit.deleted")).select(
        "key", "at", "exit.final", "exit.hops"
    )


def with_current_parent(
    children: DataFrame, foreign_key: Sequence[str], key_mapping: DataFrame
) -> DataFrame:
    """Remap the foreign key to the parent's current key and add `hops`, the links traversed."""
    with_join_keys = children.withColumns(
        {"_key": _cast_to_parent_key(foreign_key, key_mapping), "_at": change_time()}
    )
    lookup = key_mapping.select("key", "at", "final", "hops").toDF(
        "_key", "_at", "_final", "hops"
    )
    joined = join_per_key(with_join_keys, lookup, ["_key", "_at"], "left")
    parent_columns = key_mapping.schema["final"].dataType.names
    remapped_columns = {
        child_column: coalesce(col("_final")[parent_column], child_column)
        for child_column, parent_column in zip(foreign_key, parent_columns, strict=True)
    }
    return joined.withColumns(remapped_columns).select(
        *children.columns, zeroifnull("hops").alias("hops")
    )


def _key_struct(columns: Sequence[str]) -> Column:
    return when(all_not_null(columns), struct(*columns))


def _cast_to_parent_key(foreign_key: Sequence[str], parents: DataFrame) -> Column:
    return _key_struct(foreign_key).cast(parents.schema["key"].dataType.simpleString())


def _origin_struct(insert_seq: Column) -> Column:
    return struct(col("key").alias("origin"), insert_seq.alias("origin_seq")).alias(
        "value"
    )


def _select_key_events(changes: DataFrame, key: TableKey) -> DataFrame:
    return changes.filter(all_not_null([*key.columns, SEQUENCE])).select(
        struct(*key.columns).alias("key"), SEQUENCE, change_time().alias("at")
    )


def _get_key_exits(links: DataFrame, changes: DataFrame, key: TableKey) -> DataFrame:
    """Return the events that vacate a key: links, with their columns, and deletes (`deleted`)."""
    link_exits = links.withColumns({"key": col("old"), "deleted": lit(False)})
    delete_exits = _select_key_events(
        changes.filter(operation_is(DELETE)), key
    ).withColumn("deleted", lit(True))
    return link_exits.unionByName(delete_exits, allowMissingColumns=True)


def _build_timeline(
    order_column: str, df: DataFrame, events: DataFrame | None = None
) -> Timeline:
    key_positions = df.select("key", order_column)
    if events is not None:
        key_positions = key_positions.union(events.select("key", order_column))
    return Timeline.measure(key_positions, ["key"], order_column)
