"""Removes exact and near-duplicate paragraphs using MinHash LSH."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keyferry.llm.corpus import select_texts, filter_by_ids
from keyferry.llm.minhash import SIGNATURE_SCHEMA, Banding, ShingleSets
from keyferry.llm.similarity import later_members, similarity_components
from keyferry.llm.spans import remove_spans
from keyferry.llm.suffix_dedup import SuffixSamplingConfig, find_repeated_spans
from keyferry.llm.tasks import Columns, StepMaterializer, keep, map_texts
from keyferry.llm.words import split_lines, split_words

_ID_SCHEMA = "id struct<doc_id: long, start: int, end: int>"


@dataclass(frozen=True)
class ParagraphDedupConfig:
    """Settings for detecting duplicate paragraphs.

    Attributes:
        min_words: Paragraphs with fewer words are skipped. By default every line with a word is
            compared; raise this to preserve repeated headings and notices.
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity of matching paragraphs, as a percentage.
        miss_rate: Maximum LSH false negative rate for a pair at the similarity threshold.
        band_rows: Number of minhashes per band.
        pasted_words: Exact duplicate spans of at least this many words are removed in full, even
            within or across paragraphs. If None, only whole paragraphs are compared.
    """

    min_words: int = 1
    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-3
    band_rows: int = 4
    pasted_words: int | None = 30


def remove_repeated_paragraphs(
    documents: DataFrame, matching: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Keep the first paragraph in each `cluster_paragraphs` cluster and remove the rest.

    Paragraph similarity misses passages copied into longer paragraphs, so any span of
    `pasted_words` words is also removed if an exact copy starts earlier in the same text or in a
    document with a lower `doc_id`. The first copy is kept, except where it overlaps a duplicate.

    Null texts become empty, and texts without duplicates are unchanged. Long texts are searched
    in full. Rows with a null `doc_id` are dropped and the rest deduplicated by ID.

    Returns:
        One row per document, as described in `remove_spans`.
    """
    texts = select_texts(documents)
    with StepMaterializer(documents.sparkSession, "paragraphs") as steps:
        duplicates = _find_clusters(texts, matching, steps, later_members).select(
            "id.*"
        )
        spans = keep(duplicates, "repeated-paragraphs")
    if (span_words := matching.pasted_words) is not None:
        sampling = SuffixSamplingConfig(
            span_words, anchor_words=max(span_words // 3, 1), lower_ascii=True
        )
        spans = spans.unionByName(find_repeated_spans(texts, sampling))
    return remove_spans(texts, spans)


def cluster_paragraphs(
    documents: DataFrame, matching: ParagraphDedupConfig = ParagraphDedupConfig()
) -> DataFrame:
    """Cluster lines of at least `min_words` words by shingle set similarity.

    Texts are split on ASCII whitespace, with A-Z lowercased. Paragraphs that collide in an LSH
    band match only if their exact Jaccard similarity meets the threshold.

    Returns:
        One row per paragraph: `doc_id`, `start` and `end` word offsets, and `first`, a struct of
        the same three fields for the earliest paragraph in its cluster.
    """
    with StepMaterializer(documents.sparkSession, "paragraphs") as steps:
        clusters = _find_clusters(
            select_texts(documents), matching, steps, similarity_components
        )
        paragraphs = clusters.select("id.*", col("component").alias("first"))
        return keep(paragraphs, "paragraph-clusters")


def _find_clusters(
    texts: DataFrame,
    matching: ParagraphDedupConfig,
    steps: StepMaterializer,
    cluster_fn: Callable[..., DataFrame],
) -> DataFrame:
    banding = Banding.tuned(
        matching.band_rows, matching.percent / 100, matching.miss_rate
    )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        ids, shingle_sets = _shingle_paragraphs(batch, matching)
        return {"id": ids, **shingle_sets.signatures(banding)}

    def build_shingles(batch: pa.RecordBatch) -> Columns:
        ids, shingle_sets = _shingle_paragraphs(batch, matching)
        return {"id": ids, "shingles": shingle_sets.column()}

    def load_shingle_sets(ids: DataFrame) -> DataFrame:
        candidates = filter_by_ids(texts, ids.select("id.doc_id").distinct())
        return filter_by_ids(
            map_texts(
                candidates, build_shingles, f"{_ID_SCHEMA}, shingles array<long>"
            ),
            ids,
            "id",
        )

    signatures = steps.materialize(
        map_texts(texts, compute_signatures, f"{_ID_SCHEMA}, {SIGNATURE_SCHEMA}")
    )
    return cluster_fn(signatures, banding, load_shingle_sets, matching.percent, steps)


def _shingle_paragraphs(
    batch: pa.RecordBatch, matching: ParagraphDedupConfig
) -> tuple[pa.Array, ShingleSets]:
    words = split_words(batch["text"], lower_ascii=True)
    lines = split_lines(batch["text"])
    starts = words.starts.searchsorted(lines.starts)
    counts = words.starts.searchsorted(lines.ends) - starts
    is_eligible = counts >= matching.min_words
    starts = starts[is_eligible]
    counts = counts[is_eligible]
    doc_indices = lines.owners[is_eligible]
    local_starts = starts - words.offsets[doc_indices]
    ids = pa.StructArray.from_arrays(
        [batch["doc_id"].take(doc_indices), local_starts, local_starts + counts],
        ["doc_id", "start", "end"],
    )
    return ids, ShingleSets.of(words, starts, counts, matching.shingle_words)
