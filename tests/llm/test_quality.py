"""Quality rule counts are exact, and both quality models separate clean from corrupted text."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from keyferry.llm.quality_classifier import PuTrainingConfig, score_quality
from keyferry.llm.quality_rules import QualityRules, apply_quality_rules, hashed_ngrams
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
    words_of,
)
from tests.support.rows import create_df

N_GOOD, N_ALL = 900, 1200

# Synthetic corruptions that simulate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(25)),
]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return clean text for IDs below `N_GOOD` and corrupted text for the rest."""
    rng = Random(10)
    clean_texts = {n: generate_text(rng, rng.randrange(30, 200)) for n in range(N_ALL)}
    return clean_texts | {
        n: TEXT_CORRUPTIONS[n % 3](clean_texts[n]) for n in range(N_GOOD, N_ALL)
    }


def expected_counts(text: str) -> dict:
    words = words_of(text)
    lines = [line for line in text.split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def test_filters_on_exact_counts_without_trusted_documents(spark):
    rng = Random(11)
    fragments = ["a b c d ", "a b c d\n", "é# ", "\n", " \n", "A\r\n", "<x> y z "]
    texts = edge_case_texts() | {
        n: "".join(rng.choices(fragments, k=n)) for n in range(60)
    }
    actual = collect_by_doc_id(
        apply_quality_rules(create_dirty_documents(spark, texts), documents(spark, {}))
    )
    expected = {doc_id: expected_counts(text or "") for doc_id, text in texts.items()}
    assert actual == {
        doc_id: counts | {"kept": not counts["base_failed"], "log_ratio": 0.0}
        for doc_id, counts in expected.items()
    }


def test_likelihood_ratio_rejects_only_corrupted_text(spark, texts):
    docs_df = documents(spark, texts)
    rules = QualityRules()
    actual = collect_by_doc_id(
        apply_quality_rules(docs_df, docs_df.filter("doc_id < 400"))
    )
    assert {doc_id for doc_id, row in actual.items() if row["kept"]} == set(
        range(N_GOOD)
    )

    buckets_by_doc = [
        hashed_ngrams(pa.array([text]), rules.buckets)[0] for text in texts.values()
    ]
    trusted_counts = np.bincount(
        np.hstack(buckets_by_doc[:400]), minlength=rules.buckets
    )
    raw_counts = np.bincount(np.hstack(buckets_by_doc), minlength=rules.buckets)
    epsilon = rules.smoothing / trusted_counts.sum()
    log_ratios = np.log(trusted_counts / trusted_counts.sum() + epsilon) - np.log(
        raw_counts / raw_counts.sum() + epsilon
    )
    expected = [log_ratios[buckets].mean() for buckets in buckets_by_doc]
    assert [actual[doc_id]["log_ratio"] for doc_id in texts] == pytest.approx(expected)


@pytest.mark.parametrize("prior", [None, 0.74])
def test_classifier_learns_from_positive_labels_only(spark, texts, prior):
    trusted_df = create_df(spark, zip([*range(400), 0, None, 10**9]), "doc_id bigint")
    docs_df = create_dirty_documents(spark, texts | edge_case_texts())
    actual = collect_by_doc_id(
        score_quality(docs_df, trusted_df, PuTrainingConfig(prior=prior))
    )

    assert actual.keys() == texts.keys() | edge_case_texts().keys()
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert actual[-(2**62)] == pytest.approx(actual[-7])
    assert actual[0]["class_prior"] == pytest.approx(N_GOOD / N_ALL, abs=0.03)
    is_correct = [
        (actual[n]["score"] >= 0.3) == (n < N_GOOD) for n in range(400, N_ALL)
    ]
    assert np.mean(is_correct) > 0.99


def test_handles_empty_training_data(spark):
    empty_df = documents(spark, {})
    assert apply_quality_rules(empty_df, documents(spark, {1: None})).isEmpty()
    assert score_quality(empty_df, empty_df).isEmpty()
    assert (
        collect_by_doc_id(score_quality(documents(spark, {1: "text"}), empty_df))[1][
            "score"
        ]
        == 0.5
    )
