"""Tests for chain resolution, connected components and key lineage at arbitrary depth."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from keyferry import TableKey
from keyferry.operators.graphs import find_connected_components, resolve_chains
from keyferry.operators.lineage import resolve_key_lineage
from keyferry.sources.scratch import ScratchFolder
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import change, create_df, key_change, create_change_log


@pytest.fixture
def scratch(spark) -> Iterator[ScratchFolder]:
    with ScratchFolder(spark, "test") as folder:
        yield folder


def test_long_chain_resolves_in_few_iterations(spark, scratch):
    nodes_df = spark.range(4000).selectExpr(
        "id as node", "nullif(id + 1, 4000) as next"
    )
    resolved_df = resolve_chains(nodes_df.selectExpr("*", "node as value"), scratch)
    assert collect_sorted_tuples(resolved_df) == [
        (node, 3999, 4000 - node) for node in range(4000)
    ]
    assert len(list(Path(scratch.path).iterdir())) <= 8


def test_connected_components_are_labeled_with_minimum_node_id(spark, scratch):
    ids = Random(0).sample(range(-500, 500), 400)
    path = ids[:200]
    cycle = ids[200:220]
    star = sorted(ids[220:])
    edges = [
        *pairwise(path),
        *pairwise([*cycle, cycle[0]]),
        *((star[-1], leaf) for leaf in star),
    ]
    components_df = find_connected_components(
        create_df(spark, edges * 2 + [(999, 999)], "a int, b int"), scratch
    )
    expected = [
        (node, min(component))
        for component in (path, cycle, star)
        for node in component
    ]
    assert collect_sorted_tuples(components_df) == sorted(expected)


def test_lineage_tracks_reverted_composite_keys_and_stops_at_delete(spark, scratch):
    round_trip_changes = key_change(1, 1, 2, "x") + key_change(2, 2, 1, "x")
    key_reuse_changes = [
        change("D", 3, 1, "x"),
        change("I", 4, 1, "x"),
        *key_change(5, 1, 3, "x"),
    ]
    changes_df = create_change_log(
        spark,
        round_trip_changes + key_reuse_changes + key_change(6, 3, 4, "another row"),
    )
    lineage_df = resolve_key_lineage(
        changes_df, TableKey(("id", "value"), (5, 6)), scratch
    )
    assert collect_sorted_tuples(
        lineage_df.selectExpr("old.id as old", "final.id as final", "hops", "deleted")
    ) == [
        (1, 1, 2, True),
        (1, 3, 1, False),
        (2, 1, 1, True),
        (3, 4, 1, False),
    ]
