"""Clusters near-duplicate documents using MinHash LSH with tensored banding."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyferry.llm.corpus import select_texts, filter_by_ids
from keyferry.llm.minhash import SIGNATURE_SCHEMA, ShingleSets, TensoredBanding
from keyferry.llm.similarity import similarity_components
from keyferry.llm.tasks import Columns, StepMaterializer, keep, map_texts
from keyferry.llm.words import split_words


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    miss_rate: float = 1e-5,
    band_rows: int = 2,
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least `percent`%.

    Texts are split on ASCII whitespace, with A-Z lowercased. The false negative rate is at most
    `miss_rate` at the threshold and much lower for more similar pairs. The defaults produce 105
    hash tables with four minhashes per key from only 30 minhashes. Candidate pairs are verified on
    the full sets, and texts are never shuffled as long as the candidate IDs can be broadcast.

    A text with fewer than `shingle_words` words yields one shingle. Null texts and texts without
    words never match. Long texts are not truncated. Rows with a null `doc_id` are dropped and the
    rest deduplicated by ID.

    Returns:
        One row per document: `doc_id`, `n_shingles`, `component_id` (the lowest `doc_id` in its
        connected component) and `kept` (whether `doc_id` equals `component_id`).
    """
    texts = select_texts(documents).withColumnRenamed("doc_id", "id")
    banding = TensoredBanding.tuned(band_rows, percent / 100, miss_rate)

    def build_shingles(batch: pa.RecordBatch) -> ShingleSets:
        words = split_words(batch["text"], lower_ascii=True)
        return ShingleSets.of(words, words.offsets[:-1], words.counts, shingle_words)

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        return {"id": batch["id"], **build_shingles(batch).signatures(banding)}

    def load_shingle_sets(ids: DataFrame) -> DataFrame:
        return map_texts(
            filter_by_ids(texts, ids, "id"),
            lambda batch: {
                "id": batch["id"],
                "shingles": build_shingles(batch).column(),
            },
            "id long, shingles array<long>",
        )

    with StepMaterializer(documents.sparkSession, "near-duplicates") as steps:
        signatures = steps.materialize(
            map_texts(texts, compute_signatures, f"id long, {SIGNATURE_SCHEMA}")
        )
        clusters = similarity_components(
            signatures, banding, load_shingle_sets, percent, steps
        ).select(
            col("id").alias("doc_id"),
            col("size").alias("n_shingles"),
            col("component").alias("component_id"),
            (col("id") == col("component")).alias("kept"),
        )
        return keep(clusters, "near-duplicate-groups")
