"""Toxicity scoring with a convolutional network and per-language threshold calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    sequence,
    struct,
)

from keyferry.llm.arrays import mix64, lengths_to_offsets
from keyferry.llm.corpus import sample_ids, text_sizes, select_texts, filter_by_id_list
from keyferry.llm.tasks import (
    SLICE_BYTES,
    Columns,
    StepMaterializer,
    keep,
    map_texts,
    text_slices,
)
from keyferry.llm.text_cnn import CnnConfig, TextCnn, train_cnn, word_buckets
from keyferry.llm.words import hash_windows
from keyferry.operators.per_key import join_per_key

_THRESHOLD_STEPS = 100
_SCORE_SCHEMA = "doc_id long, lang string, score double"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Settings for model training and threshold calibration.

    Attributes:
        sample_documents: Maximum number of training documents, split evenly between the labels.
        sample_bytes: Maximum bytes of training text, split evenly between the labels.
        network: Network architecture and training schedule.
        default_threshold: Fallback threshold for languages with too few labels.
        min_examples: Minimum number of documents per label required to calibrate a language.
    """

    sample_documents: int = 10_000
    sample_bytes: int = 24 << 20
    network: CnnConfig = CnnConfig()
    default_threshold: float = 0.3
    min_examples: int = 20


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Train a classifier on `labels` (`doc_id`, `toxic`) and score each document by text alone.

    The model is trained on a bounded sample. All documents are then scored without truncation,
    and all labelled documents are used to calibrate the thresholds. Texts are never shuffled.

    Null text is scored as an empty string. A null or missing `lang` uses the default threshold.
    Null labels are ignored, and a document with conflicting labels counts as toxic. Unless both
    classes are present, every score is the smoothed fraction of toxic labels. Rows with a null
    `doc_id` are dropped, and duplicate IDs count once.

    Returns:
        One row per document: `doc_id`, `lang`, `score` (the probability that it is toxic), the
        language's `threshold`, and `flagged` (whether the score is at or above the threshold).
    """
    spark = documents.sparkSession
    language = col("lang") if "lang" in documents.columns else lit(None)
    texts = select_texts(documents, lang=language.cast("string"))
    is_toxic = (col("toxic").cast("int") != 0).cast("int")
    doc_labels = labels.groupBy("doc_id").agg(F.max(is_toxic).alias("toxic")).dropna()
    with StepMaterializer(spark, "toxicity") as materializer:
        labelled = materializer.materialize(
            text_sizes(texts).join(doc_labels, "doc_id")
        )
        model = spark.sparkContext.broadcast(_train(texts, labelled, config))

        def score_batch(batch: pa.RecordBatch) -> Columns:
            scores = model.value.predict(batch["text"])
            return {"doc_id": batch["doc_id"], "lang": batch["lang"], "score": scores}

        scored = materializer.materialize(map_texts(texts, score_batch, _SCORE_SCHEMA))
        model.destroy()
        thresholds = calibrate_thresholds(scored.join(labelled, "doc_id"), config)
        flagged = (
            join_per_key(scored, materializer.materialize(thresholds), ["lang"], "left")
            .fillna(config.default_threshold, "threshold")
            .withColumn("flagged", col("score") >= col("threshold"))
        )
        return keep(flagged, "toxicity-scores")


def calibrate_thresholds(
    scored: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Find the `threshold` on `score` that maximizes F1 for `toxic`, per `lang` with enough labels.

    Thresholds are multiples of 0.01. Ties go to the threshold closest to the default.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), count("*").alias("labelled")
    )
    lang_window = Window.partitionBy("lang")
    n_toxic = F.sum("toxic").over(lang_window)
    n_labelled = F.sum("labelled").over(lang_window)
    candidates = (
        histogram.withColumn("examples", least(n_toxic, n_labelled - n_toxic))
        .filter(col("examples") >= max(config.min_examples, 1))
        .withColumn("tried", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1))))
    )
    flagged = (col("step") >= col("tried")).cast("int")
    f1 = (
        2
        * F.sum(flagged * col("toxic"))
        / F.sum(flagged * col("labelled") + col("toxic"))
    )
    threshold = (col("tried") / _THRESHOLD_STEPS).alias("threshold")
    f1_scores = candidates.groupBy("lang", threshold).agg(f1.alias("f1"))
    sort_key = struct(
        "f1", -F.abs(col("threshold") - config.default_threshold), "threshold"
    )
    return f1_scores.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def fit_sample(
    sample: pa.Table, toxic_ids: set[int], toxic_prior: float, config: CnnConfig
) -> TextCnn:
    """Train the classifier on a table of `doc_id` and `text`.

    Texts with the same MinHash over word 5-grams are usually duplicates, so only one is kept per
    label. Otherwise every rare word in a heavily duplicated text would appear to predict its label.
    """
    unique_texts: dict[tuple[int, int], np.ndarray] = {}
    for batch in text_slices(sample.sort_by("doc_id").to_batches(), SLICE_BYTES):
        buckets, counts = word_buckets(batch["text"], config.buckets)
        texts = np.split(buckets, lengths_to_offsets(counts)[1:-1])
        for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
            minhash = hash_windows(mix64(np.pad(text[:, 0], (0, 5))), 5)[
                : max(len(text), 1)
            ].min()
            unique_texts.setdefault((int(doc_id in toxic_ids), int(minhash)), text)
    labels = np.array([label for label, _ in unique_texts], int)
    return train_cnn(list(unique_texts.values()), labels, toxic_prior, config)


def _train(
    texts: DataFrame, labelled: DataFrame, config: ToxicityTrainingConfig
) -> TextCnn:
    limits = config.sample_documents // 2, config.sample_bytes // 2
    clean_ids, toxic_ids = (
        sample_ids(labelled.filter(f"toxic = {label}"), *limits) for label in (0, 1)
    )
    sample = (
        filter_by_id_list(texts, clean_ids + toxic_ids)
        .select("doc_id", "text")
        .toArrow()
    )
    n_toxic, n_labelled = labelled.agg(count_if(col("toxic") == 1), count("*")).first()
    return fit_sample(
        sample, set(toxic_ids), (n_toxic + 1) / (n_labelled + 2), config.network
    )
