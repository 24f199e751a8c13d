"""The vectorised text helpers match pure-Python reference implementations on arbitrary input."""

from __future__ import annotations

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keyferry.llm import corpus, totals
from keyferry.llm.alignment import GAP, MATCH, MISMATCH, HashSpans, align_pairs
from keyferry.llm.arrays import lengths_to_offsets
from keyferry.llm.minhash import ShingleSets
from keyferry.llm.spans import find_minimisers
from keyferry.llm.tasks import map_groups
from keyferry.llm.words import Words, split_terms, split_terms_and_symbols, split_words
from keyferry.session import temporary_settings
from tests.llm.corpora import documents, words_of
from tests.support.compare import collect_sorted_tuples

fast_settings = settings(max_examples=150, deadline=None, database=None)
texts = st.lists(st.none() | st.text("abAé😀\x00.! \t\n", max_size=60), max_size=6)


def column(values: list[str | None]) -> pa.Array:
    return pa.array(["cut off", *values], pa.string())[1:]


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@fast_settings
@given(texts)
def test_hashes_match_iff_words_match(values):
    words = split_words(column(values), lower_ascii=True)
    assert to_word_lists(words) == [words_of(text, lower=True) for text in values]
    flat_words = sum(to_word_lists(words), [])
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


@fast_settings
@given(texts)
def test_symbol_runs_are_separate_tokens(values):
    expected = [re.findall(r"[\x00.!]+|[abAé😀]+", text or "") for text in values]
    assert to_word_lists(split_terms_and_symbols(column(values))) == expected


def test_split_terms_lowercases_and_strips_punctuation_across_scripts():
    assert to_word_lists(split_terms(column(["“Élan”—ДОМ, x_1!"]))) == [
        ["élan", "дом", "x", "1"]
    ]


@fast_settings
@given(texts)
def test_shingle_set_cardinalities_match_word_ngram_sets(values):
    words = split_words(column(values))
    actual = (
        ShingleSets.of(words, words.offsets[:-1], words.counts, 3).column().to_pylist()
    )
    expected = [
        {tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))}
        for tokens in to_word_lists(words)
    ]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(set().union(*actual)) == len(set().union(*expected))


@fast_settings
@given(st.lists(st.lists(st.sampled_from("ab"), max_size=30), max_size=4))
def test_each_window_has_one_content_defined_minimiser(word_lists):
    minimisers = find_minimisers(
        split_words(column(list(map(" ".join, word_lists)))), 2, 7
    )
    window_offsets = [
        (
            tuple(word_lists[doc_index][position - offset : position - offset + 7]),
            offset,
        )
        for doc_index, position, _, first_offset, count in zip(*minimisers)
        for offset in range(first_offset, first_offset - count, -1)
    ]
    assert len(window_offsets) == sum(max(len(words) - 6, 0) for words in word_lists)
    assert len(set(window_offsets)) == len(dict(window_offsets))


def best_local_alignment_score(query: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(query), len(passage)):
        diagonal = scores[i, j] + (MATCH if query[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@fast_settings
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(2, 5), min_size=1, max_size=20)] * 2),
        min_size=1,
    )
)
def test_alignments_match_reference_smith_waterman(pairs):
    def to_hash_spans(sequences: tuple[list[int], ...]) -> HashSpans:
        lengths = np.array(list(map(len, sequences)))
        return HashSpans(
            np.concatenate(sequences), lengths_to_offsets(lengths)[:-1], lengths
        )

    alignments = align_pairs(*map(to_hash_spans, zip(*pairs)))
    for (query, passage), (score, start, end) in zip(pairs, alignments.T):
        assert score == best_local_alignment_score(query, passage)
        assert score == best_local_alignment_score(query, passage[start:end])


@fast_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packed_integers_round_trip(values):
    assert totals.unpack(totals.pack(np.array(values, np.int64))).tolist() == values


def test_groups_are_not_split_across_arrow_batches(spark):
    def count_group_sizes(table: pa.Table) -> dict:
        runs = [(key, len(list(run))) for key, run in groupby(table["key"].to_pylist())]
        return dict(zip(["key", "size"], zip(*runs)))

    df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        for slice_rows in (1, 10):
            actual = collect_sorted_tuples(
                map_groups(
                    df, "key", count_group_sizes, "key long, size long", slice_rows
                )
            )
            assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_filter_by_ids_skips_broadcast_above_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", 1)
    docs_df = documents(spark, {1: "a", 2: "b", 3: "c"})
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = corpus.filter_by_ids(docs_df, docs_df.filter("doc_id > 1"))
        filtered_df.explain()
        assert collect_sorted_tuples(filtered_df) == [(2, "b"), (3, "c")]
    assert "Broadcast" not in capsys.readouterr().out
