"""Tests for the toxicity CNN: gradients, held-out accuracy and threshold calibration."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from keyferry.llm.text_cnn import TextCnn, word_buckets
from keyferry.llm.toxicity import (
    ToxicityTrainingConfig,
    calibrate_thresholds,
    score_toxicity,
)
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Made-up words that stand in for real insults.
INSULTS = ["grobnik", "snarfle", "blorgum"]


@pytest.fixture
def network() -> TextCnn:
    normal = np.random.default_rng(0).standard_normal
    embeddings = np.vstack([np.zeros(3), normal((63, 3))])
    return TextCnn(
        np.arange(64), embeddings, normal((4, 6)), normal(4), 0.1 * normal(5)
    )


def test_gradients_match_finite_differences(network):
    texts = pa.array([generate_text(Random(n), n) for n in (0, 1, 9, 30)])
    labels = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - network.predict(texts))).mean()

    buckets, counts = word_buckets(texts, 64)
    dense_grads, embedding_indices, sparse_grads = network.gradients(
        np.split(buckets, np.cumsum(counts)[:-1]), labels
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices, sparse_grads)
    params = [network.filters, network.filter_bias, network.output, network.embeddings]
    for param, gradient in zip(params, [*dense_grads, embedding_grads]):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )
            param[index] -= 1e-7


def test_batch_scores_match_individual_scores(network):
    texts = pa.array([generate_text(Random(n), n % 4) for n in range(12)])
    individual_scores = [
        network.predict(texts[n : n + 1])[0] for n in range(len(texts))
    ]
    assert network.predict(texts) == pytest.approx(individual_scores)


def test_flags_unseen_insult_variants_and_insults_at_end_of_long_texts(spark):
    rng = Random(12)
    texts = {n: generate_text(rng, rng.randrange(20, 300)) for n in range(600)}
    for n in range(0, 600, 5):
        texts[n] += f" {rng.choice(INSULTS).title()}{n}! {generate_text(rng, 20)}"
    texts |= {
        600: f"{generate_text(rng, 30_000)} grobniks",
        601: generate_text(rng, 30_000),
    }
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    language = when(col("doc_id") % 2 == 0, "xx")
    docs_df = create_dirty_documents(spark, texts | edge_case_texts()).withColumn(
        "lang", language
    )

    actual = collect_by_doc_id(
        score_toxicity(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert actual.keys() == texts.keys() | edge_case_texts().keys()
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    assert {n for n, row in actual.items() if row["flagged"]} == set(range(0, 601, 5))


def test_calibrates_thresholds_per_language(spark):
    scores = {"shy": (0.02, 0.105), "bold": (0.605, 0.9), "plain": (0.0, 1.0)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    rare_lang_rows = [("rare", 0.1, 0), ("rare", 0.2, 1)]
    scored_df = create_df(
        spark, rows + rare_lang_rows, "lang string, score double, toxic int"
    )
    actual = collect_sorted_tuples(
        calibrate_thresholds(scored_df, ToxicityTrainingConfig())
    )
    assert actual == [("bold", 0.61), ("plain", 0.3), ("shy", 0.1)]


@pytest.mark.parametrize("texts", [{}, {1: "one", 2: None}])
def test_falls_back_to_smoothed_prior_without_toxic_examples(spark, texts):
    actual = collect_by_doc_id(
        score_toxicity(
            documents(spark, texts), create_df(spark, [(1, 0), (2, 0)], LABELS_SCHEMA)
        )
    )
    scores = {doc_id: row["score"] for doc_id, row in actual.items()}
    assert scores == pytest.approx(dict.fromkeys(texts, 0.25))
