"""Removes duplicate passages using a sparse word-level suffix array.

Only suffixes that start at a minimiser are indexed, about one in sixteen. Identical passages have
their minimiser at the same offset, so their suffixes start with the same anchor and sort next to
each other (Grabowski and Raniszewski, "Sampling the Suffix Array with Minimizers", 2015). The array
is partitioned by anchor, and each suffix stores only the words that its passages cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from keyferry.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    flatten_bytes,
    merge_intervals,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from keyferry.llm.bundles import (
    BUNDLE_SCHEMA,
    BucketPartitioner,
    records_to_columns,
    sort_and_count,
    map_buckets,
    pack_by_key,
    columns_to_records,
    unpack_records,
)
from keyferry.llm.corpus import split_by_bloom_filter, text_sizes, select_texts
from keyferry.llm.spans import find_minimisers, remove_spans
from keyferry.llm.tasks import (
    SLICE_BYTES,
    Columns,
    StepMaterializer,
    keep,
    map_partitions,
    map_sorted_groups,
    map_texts,
    text_slices,
)
from keyferry.llm.words import split_words
from keyferry.operators.per_key import join_per_key

_SUFFIXES_PER_SORT = 4096

# `bucket` holds the hash of the suffix's anchor until `_assign_buckets` salts it.
_SAMPLE_DTYPE = np.dtype(
    [
        ("bucket", np.int64),
        ("doc_id", np.int64),
        ("position", np.int32),
        ("lead", np.int32),
        ("n_passages", np.int32),
        ("is_split", bool),
    ]
)
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("start", np.int32),
        ("end", np.int32),
        ("undecided", np.int64),
        ("is_repeat", bool),
    ]
)
_SUFFIX_SCHEMA = (
    "bucket long, is_split boolean, doc_id long, position int, lead int, words binary"
)
_MATCH_SCHEMA = "doc_id long, start int, end int, undecided long"


@dataclass(frozen=True)
class SuffixSamplingConfig:
    """Settings for passage matching and suffix array sparsity.

    Attributes:
        passage_words: Minimum length, in words, of a repeated passage to remove.
        anchor_words: N-gram size used to select minimisers. Smaller values make the array sparser
            but produce more false candidates. Does not affect the result.
        bucket_suffixes: Anchors with more suffixes than this are salted across several tasks.
        lower_ascii: Whether to lowercase ASCII letters before comparing.
    """

    passage_words: int = 50
    anchor_words: int = 20
    bucket_suffixes: int = 512
    lower_ascii: bool = False


def remove_repeated_passages(
    documents: DataFrame, sampling: SuffixSamplingConfig = SuffixSamplingConfig()
) -> DataFrame:
    """Remove every sequence of `passage_words` words that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position. The first occurrence of a passage
    is kept, except where it overlaps its own repeat. Words are split on ASCII whitespace and
    compared verbatim, ignoring the whitespace between them.

    Null texts become empty, and texts without repeats are unchanged. Long texts are searched in
    full. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.

    Returns:
        One row per document, as described in `remove_spans`.
    """
    texts = select_texts(documents)
    return remove_spans(texts, find_repeated_spans(texts, sampling))


def find_repeated_spans(texts: DataFrame, sampling: SuffixSamplingConfig) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) covering exactly the passages seen earlier."""
    # A word takes at least two bytes, and about two minimisers are selected per window.
    n_bytes = text_sizes(texts).agg(F.sum("size")).first()[0] or 0
    window = max(sampling.passage_words - sampling.anchor_words, 0) + 1
    partitioner = BucketPartitioner.sized_for(n_bytes // (window + 1))

    def compare_buckets(buckets: Iterator[pa.Table]) -> Iterator[Columns]:
        return partitioner.by(
            "doc_id", map(partial(_compare_neighbours, sampling), buckets)
        )

    with StepMaterializer(texts.sparkSession, "suffixes") as scratch:
        candidates = _find_candidate_suffixes(texts, sampling, partitioner, scratch)
        filtered_texts, _ = split_by_bloom_filter(
            texts.select("doc_id", "text"), candidates
        )
        joined = filtered_texts.join(candidates, "doc_id")
        suffixes = map_partitions(
            joined, partial(_read_suffix_hashes, sampling), _SUFFIX_SCHEMA
        )
        bundles = map_sorted_groups(
            suffixes, "bucket", compare_buckets, BUNDLE_SCHEMA, _SUFFIXES_PER_SORT
        )
        matches = map_buckets(bundles, _MATCH_DTYPE, _merge_repeats, _MATCH_SCHEMA)
        return keep(
            _resolve_salted_anchors(scratch.materialize(matches)), "repeated-passages"
        )


def _find_candidate_suffixes(
    texts: DataFrame,
    sampling: SuffixSamplingConfig,
    partitioner: BucketPartitioner,
    scratch: StepMaterializer,
) -> DataFrame:
    """Return each `doc_id` with its suffixes that have a non-unique anchor, packed in `listed`."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sampled = map(
            partial(_sample_suffixes, sampling), text_slices(batches, SLICE_BYTES)
        )
        return partitioner.by_frequent("bucket", sampled, mark="is_split")

    def select_candidates(slices: Iterator[np.ndarray]) -> Iterator[Columns]:
        return partitioner.by(
            "doc_id", map(partial(_assign_buckets, sampling.bucket_suffixes), slices)
        )

    def pack_by_document(slices: Iterator[np.ndarray]) -> Iterator[Columns]:
        for suffixes in slices:
            doc_id, packed = pack_by_key(suffixes["doc_id"], suffixes)
            yield {"doc_id": doc_id, "listed": packed}

    with StepMaterializer(texts.sparkSession, "anchors") as anchor_scratch:
        sampled = anchor_scratch.materialize(
            map_partitions(texts, sample_partition, BUNDLE_SCHEMA)
        )
        candidates = map_buckets(
            sampled, _SAMPLE_DTYPE, select_candidates, BUNDLE_SCHEMA
        )
        per_document = map_buckets(
            candidates, _SAMPLE_DTYPE, pack_by_document, "doc_id long, listed binary"
        )
        return scratch.materialize(per_document)


def _sample_suffixes(
    sampling: SuffixSamplingConfig, batch: pa.RecordBatch
) -> np.ndarray:
    words = split_words(batch["text"], sampling.lower_ascii)
    minimisers = find_minimisers(words, sampling.anchor_words, sampling.passage_words)
    keys = {
        "bucket": minimisers.anchor.view(np.int64),
        "doc_id": batch["doc_id"].take(minimisers.owner),
    }
    return columns_to_records(_SAMPLE_DTYPE, minimisers._asdict() | keys)


def _assign_buckets(bucket_suffixes: int, sampled: np.ndarray) -> np.ndarray:
    """Drop suffixes with a unique anchor and salt the bucket keys of frequent anchors."""
    suffixes, counts = sort_and_count(sampled, "bucket")
    already_split = np.logical_or.reduceat(
        suffixes["is_split"], lengths_to_offsets(counts)[:-1]
    )
    suffixes["is_split"] = np.repeat(already_split | (counts > bucket_suffixes), counts)

    candidates = suffixes.compress(np.repeat(counts > 1, counts))
    counts = counts[counts > 1]
    n_buckets = np.repeat(-(-counts // bucket_suffixes), counts)
    position_hashes = mix64(
        mix64(candidates["doc_id"]).view(np.int64) + candidates["position"]
    ).view(np.int64)
    # The minimum position hash distinguishes the parts of an anchor that was split upstream.
    base_salts = np.repeat(
        reduce_lists(np.minimum, position_hashes, lengths_to_offsets(counts)), counts
    )
    candidates["bucket"] += base_salts + position_hashes % n_buckets
    return candidates


def _read_suffix_hashes(
    sampling: SuffixSamplingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each candidate suffix with a 32-bit hash of every word in the passages it anchors."""
    for batch in text_slices(batches, SLICE_BYTES):
        words = split_words(batch["text"], sampling.lower_ascii)
        suffixes, counts = unpack_records(batch["listed"], _SAMPLE_DTYPE)
        first_words = (
            words.offsets[parent_indices(counts)]
            + suffixes["position"]
            - suffixes["lead"]
        )
        # Process in chunks, since a text that repeats one word has a suffix at every position.
        for start in range(0, len(suffixes), _SUFFIXES_PER_SORT):
            chunk = slice(start, start + _SUFFIXES_PER_SORT)
            lengths = suffixes["n_passages"][chunk] + sampling.passage_words - 1
            hashes = words.hashes[concat_ranges(first_words[chunk], lengths)].astype(
                np.uint32
            )
            yield records_to_columns(suffixes[chunk]) | {
                "words": binary_column(hashes, lengths_to_offsets(lengths))
            }


class _SortedRows:
    """Lexicographic ranks and longest common prefix (LCP) array for the rows of a matrix."""

    def __init__(self, rows: np.ndarray) -> None:
        rows = np.pad(rows, ((0, 0), (0, 1)))
        order = np.argsort(rows.view(f"S{rows[0].nbytes}").ravel())
        differs = rows[order[1:]] != rows[order[:-1]]
        differs[:, -1] = True
        self._common_prefix = np.concatenate([[0], differs.argmax(axis=1)])
        self._rank = np.argsort(order)

    def classes(self, length: int) -> np.ndarray:
        """Return each row's equivalence class id, grouping rows by their first `length` words."""
        return np.cumsum(self._common_prefix < length)[self._rank]


def _compare_neighbours(sampling: SuffixSamplingConfig, bucket: pa.Table) -> np.ndarray:
    """Find repeats by sorting suffixes and extending their matches in both directions.

    Adjacent suffixes in sort order give the match length to the right. The longest match to the
    left may be with a different suffix, so the preceding words are sorted separately.
    """
    suffixes = bucket.sort_by([("doc_id", "ascending"), ("position", "ascending")])
    doc_id = suffixes["doc_id"].to_numpy()
    position = suffixes["position"].to_numpy()
    passage_words = sampling.passage_words
    max_lead = sampling.passage_words - sampling.anchor_words
    aligned, has_passage = _align_at_anchors(suffixes, max_lead, passage_words)
    right = _SortedRows(aligned[:, max_lead:])
    left = _SortedRows(aligned[:, :max_lead][:, ::-1])

    is_repeat = has_passage.copy()
    for lead in range(max_lead + 1):
        rows = np.flatnonzero(has_passage[:, lead])
        passage_ids = right.classes(passage_words - lead) * (
            len(aligned) + 1
        ) + left.classes(lead)
        is_repeat[rows[np.unique(passage_ids[rows], return_index=True)[1]], lead] = (
            False
        )

    matched = np.flatnonzero(is_repeat.any(axis=1))
    start = position[matched] - max_lead + is_repeat[matched, ::-1].argmax(axis=1)
    end = position[matched] + passage_words - is_repeat[matched].argmax(axis=1)

    # A first occurrence in this bucket may have an earlier copy in the anchor's other buckets.
    row, lead = np.nonzero(
        has_passage & ~is_repeat & suffixes["is_split"].to_numpy()[:, None]
    )
    hashes = np.zeros(len(row), np.uint64)
    for offset in range(passage_words):
        hashes = mix64(
            hashes * GOLDEN_RATIO_64 + aligned[row, max_lead - lead + offset]
        )
    matches = {
        "doc_id": np.concatenate([doc_id[matched], doc_id[row]]),
        "start": np.concatenate([start, position[row] - lead]),
        "end": np.concatenate([end, position[row] - lead + passage_words]),
        "undecided": np.pad(hashes.view(np.int64), (len(matched), 0)),
        "is_repeat": np.arange(len(matched) + len(row)) < len(matched),
    }
    return columns_to_records(_MATCH_DTYPE, matches)


def _align_at_anchors(
    suffixes: pa.Table, max_lead: int, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with anchors in column `max_lead`, and a mask of leads with a passage."""
    data, byte_offsets = flatten_bytes(suffixes["words"].combine_chunks())
    lengths = np.diff(byte_offsets) // 4
    first_lead = suffixes["lead"].to_numpy()
    aligned = np.zeros((len(suffixes), max_lead + passage_words), np.uint32)
    aligned[parent_indices(lengths), concat_ranges(max_lead - first_lead, lengths)] = (
        data.view(np.uint32)
    )
    passage_starts = first_lead[:, None] - np.arange(max_lead + 1)
    return aligned, (passage_starts >= 0) & (
        passage_starts + passage_words <= lengths[:, None]
    )


def _merge_repeats(slices: Iterator[np.ndarray]) -> Iterator[Columns]:
    """Merge overlapping repeated spans per document, passing undecided matches through."""
    for matches in slices:
        yield records_to_columns(matches[~matches["is_repeat"]])
        repeats = matches.compress(matches["is_repeat"])
        doc_ids, doc_index = np.unique(repeats["doc_id"], return_inverse=True)
        start, end = merge_intervals(
            *((doc_index << 32) + repeats[f] for f in ("start", "end"))
        )
        doc_index = start >> 32
        yield {
            "doc_id": doc_ids[doc_index],
            "start": start - (doc_index << 32),
            "end": end - (doc_index << 32),
            "undecided": pa.nulls(len(doc_index), pa.int64()),
        }


def _resolve_salted_anchors(matches: DataFrame) -> DataFrame:
    """Return all repeated spans, resolving undecided passages across salted buckets.

    An undecided passage has at most one row per bucket. All but the earliest are repeats.
    """
    undecided = matches.filter("undecided IS NOT NULL")
    position = struct("doc_id", "start")
    first_occurrences = undecided.groupBy("undecided").agg(
        F.min(position).alias("first")
    )
    repeats = join_per_key(
        undecided,
        first_occurrences,
        ["undecided"],
        "left_semi",
        position > col("first"),
    )
    return matches.filter("undecided IS NULL").union(repeats).drop("undecided")
