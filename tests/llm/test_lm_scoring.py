"""The n-gram automaton matches the smoothing formula regardless of sharding."""

from __future__ import annotations

from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from keyferry.llm.automaton import Smoothing
from keyferry.llm.lm_scoring import ShardingConfig, score_with_ngram_model
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
    words_of,
)

BEGIN, END = "\tbegin", "\tend"
TINY_SHARDING = ShardingConfig(block_bytes=900, keys_per_group=1300, most_fan_out=3)


class ReferenceNgramModel:
    """Interpolated n-gram model backed by dictionaries instead of automaton states."""

    def __init__(self, texts: list[str | None], smoothing: Smoothing) -> None:
        self.smoothing = smoothing
        self.counts = Counter()
        self.history_counts = Counter()
        for text in texts:
            for history, word in self.events(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], word] += 1
                    self.history_counts[history[start:]] += 1
        self.words = [word for history, word in self.counts if not history]

    def events(self, text: str | None) -> list[tuple[tuple, str]]:
        tokens = (BEGIN, *words_of(text, lower=True), END)
        max_history = self.smoothing.order - 1
        return [
            (tokens[max(i - max_history, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history: tuple, word: str) -> float:
        count = self.counts[history, word]
        total = self.history_counts[history]
        if not history:
            return (count + 1) / (total + len(self.words) + 1)
        pseudocount = self.smoothing.variety * max(total, 1) ** self.smoothing.growth
        return (count + pseudocount * self.probability(history[1:], word)) / (
            total + pseudocount
        )


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = Random(13)
    phrases = [generate_text(rng, 5) for _ in range(30)]
    return edge_case_texts() | {
        n: " ".join([*rng.choices(phrases, k=n % 9), generate_text(rng, n % 3)])
        for n in range(120)
    }


@pytest.mark.parametrize(
    "order, sharding",
    [(1, ShardingConfig()), (3, TINY_SHARDING), (5, ShardingConfig())],
)
def test_scores_match_reference_model(spark, texts, order, sharding):
    smoothing = Smoothing(order)
    held_out = when(col("doc_id") % 4 == 0, True)
    model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if doc_id % 4], smoothing
    )
    docs_df = create_dirty_documents(spark, texts)
    actual = collect_by_doc_id(
        score_with_ngram_model(docs_df, held_out, smoothing, sharding)
    )

    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        ngrams = model.events(texts[doc_id])
        score = sum(log10(model.probability(*ngram)) for ngram in ngrams)
        expected = {
            "held_out": doc_id % 4 == 0,
            "n_tokens": len(ngrams),
            "n_known": sum(model.counts[(), word] > 0 for _, word in ngrams),
            "train_tokens": model.history_counts[()],
            "base_score": sum(log10(model.probability((), word)) for _, word in ngrams),
            "score": score,
            "perplexity": 10 ** (-score / len(ngrams)),
        }
        assert row == pytest.approx(expected, rel=1e-9)
    gain = sum(actual[n]["score"] - actual[n]["base_score"] for n in range(0, 120, 4))
    assert gain > 100 or order == 1


def test_probabilities_sum_to_one_for_each_history(texts):
    model = ReferenceNgramModel(list(texts.values()), Smoothing())
    for history, _ in model.events(f"{texts[1]} unheard of"):
        total = sum(
            model.probability(history, word) for word in [*model.words, "\tunknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("texts", [{}, {1: "some words", 2: None}])
def test_scores_are_zero_without_training_data(spark, texts):
    actual = collect_by_doc_id(
        score_with_ngram_model(documents(spark, texts), held_out=lit(True))
    )
    assert {
        n: (row["score"], row["n_known"]) for n, row in actual.items()
    } == dict.fromkeys(texts, (0, 0))
