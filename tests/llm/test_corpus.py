"""Tests for which row is kept when deduplicating documents by ID."""

from __future__ import annotations

import pytest

from keyferry.llm.corpus import deduplicate_by_id
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import create_df

ROWS = [
    (1, "same", "de"),
    (1, "same", "en"),
    (1, "other", "fr"),
    (2, None, "en"),
    (2, "", "en"),
    (3, "alone", None),
    (None, "no id", "en"),
]


@pytest.mark.parametrize("rows", [ROWS, ROWS[::-1]])
def test_tie_breaking_is_independent_of_row_order(spark, rows):
    df = create_df(spark, rows, "doc_id long, text string, lang string").coalesce(1)
    result = collect_sorted_tuples(deduplicate_by_id(df))
    assert result == [(1, "same", "en"), (2, None, "en"), (3, "alone", None)]
