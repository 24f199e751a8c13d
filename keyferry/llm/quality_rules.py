"""Quality filtering by heuristic rules and by n-gram divergence from a trusted corpus.

The n-gram check uses the importance weight of Xie et al. (2023), "Data Selection for Language
Models via Importance Resampling", normalised by length and thresholded instead of resampled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keyferry.llm import text_statistics
from keyferry.llm.corpus import select_texts
from keyferry.llm.tasks import SLICE_BYTES, Columns, map_texts, sum_vectors, text_slices
from keyferry.llm.words import split_terms_and_symbols, split_words

# Symbols that are typical of markup, menus and tables.
SYMBOLS = "#*$%&|<>"

_QUALITY_RESULT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and settings for the quality filter.

    Attributes:
        min_words: Minimum word count.
        repeat_window: A word counts as repeated if it is in a duplicated n-gram of this length.
        max_repeat_percent: Maximum percentage of repeated words.
        min_log_ratio: Minimum mean of ln(trusted probability / raw probability) per n-gram.
        buckets: Number of hash buckets for unigrams and bigrams.
        smoothing: Pseudocount added to each bucket to limit the influence of sparse buckets.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25
    buckets: int = 1 << 15
    smoothing: float = 5.0


def apply_quality_rules(
    documents: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate every document, using the `text` column of `trusted` as the reference corpus.

    One pass over each corpus counts its hashed n-grams, and one more applies the rules. Only the
    fixed-size counts are shuffled. Results are deterministic and independent of partitioning.

    Null or empty text has no words, so it fails with all counts and the ratio at 0. Long texts
    are not truncated. With no trusted text every ratio is 0, and only the heuristic rules apply.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.

    Returns:
        One row per document: `doc_id`, `n_words`, `word_chars` (code points in words),
        `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line),
        `n_repeat_words`, `base_failed` (too short or too repetitive), `kept` and `log_ratio`.
    """
    texts = select_texts(documents)
    raw_counts = _count_ngrams(texts, rules.buckets)
    weights = _log_ratios(
        _count_ngrams(trusted, rules.buckets), raw_counts, rules.smoothing
    )
    return map_texts(
        texts,
        lambda batch: _evaluate_rules(batch, weights, rules),
        _QUALITY_RESULT_SCHEMA,
    )


def hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram. A symbol run is one token."""
    tokens = split_terms_and_symbols(texts)
    bigrams, bigram_starts = tokens.ngrams(2)
    bucket_ids = np.concatenate([tokens.hashes, bigrams]) % np.uint64(n_buckets)
    return bucket_ids.view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[bigram_starts]]
    )


def _count_ngrams(corpus: DataFrame, n_buckets: int) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            np.bincount(hashed_ngrams(chunk["text"], n_buckets)[0], minlength=n_buckets)
            for chunk in text_slices([batch], SLICE_BYTES)
        )

    return sum_vectors(corpus.select("text"), count_batch, n_buckets)


def _log_ratios(
    trusted_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return per-bucket log ratios, scaling the counts to one total so both are smoothed equally."""
    expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def _evaluate_rules(
    batch: pa.RecordBatch, weights: np.ndarray, rules: QualityRules
) -> Columns:
    bucket_ids, text_idx = hashed_ngrams(batch["text"], rules.buckets)
    n_ngrams = np.bincount(text_idx, minlength=len(batch))
    log_ratio = np.bincount(text_idx, weights[bucket_ids], len(batch)) / np.maximum(
        n_ngrams, 1
    )

    words = split_words(batch["text"])
    histograms = text_statistics.byte_histograms(words)
    n_repeat_words = text_statistics.count_repeated_words(words, rules.repeat_window)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | is_repetitive
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "word_chars": text_statistics.count_word_characters(histograms),
        "n_symbols": text_statistics.count_characters(histograms, SYMBOLS),
        "n_dup_lines": text_statistics.count_duplicate_lines(batch["text"], words),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (log_ratio >= rules.min_log_ratio),
        "log_ratio": log_ratio,
    }
