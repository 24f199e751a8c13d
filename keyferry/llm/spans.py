"""Word span utilities: minimiser selection and span removal."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from keyferry.llm.arrays import (
    binary_column,
    flatten_lists,
    list_column,
    merge_intervals,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    is_run_start,
)
from keyferry.llm.corpus import split_by_bloom_filter
from keyferry.llm.tasks import Columns, map_texts
from keyferry.llm.words import Words, hash_windows, split_words

_LOW_32_BITS_MASK = np.uint64((1 << 32) - 1)
_SPAN_REMOVAL_SCHEMA = (
    "doc_id long, n_words long, removed_words long, "
    "removed_spans array<struct<start: long, end: long>>, text string"
)


class Minimisers(NamedTuple):
    """Content-defined anchor positions, so identical passages are sampled at the same offset.

    Attributes:
        owner: Index of the source text.
        position: Word offset of the anchor within that text.
        anchor: Hash of the anchor's words.
        lead: Words from the start of the first passage that selected the anchor to `position`.
        n_passages: Number of consecutive passages that selected the anchor.
    """

    owner: np.ndarray
    position: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray
    n_passages: np.ndarray


def find_minimisers(words: Words, anchor_words: int, passage_words: int) -> Minimisers:
    """Select the leftmost minimum-hash anchor in each sliding window of `passage_words` words."""
    if not 0 < anchor_words <= passage_words:
        raise ValueError("an anchor must have a word, and no more words than a passage")
    anchors = hash_windows(words.hashes, anchor_words)
    minima = (anchors & ~_LOW_32_BITS_MASK) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    target_width = passage_words - anchor_words + 1
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    passage_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - passage_words + 1, 0)
    )
    selected = (minima[passage_starts] & _LOW_32_BITS_MASK).view(np.int64)
    run_starts = np.flatnonzero(is_run_start(selected))
    anchor_idx = selected[run_starts]
    text_idx = words.offsets.searchsorted(anchor_idx, "right") - 1
    lead = anchor_idx - passage_starts[run_starts]
    n_passages = np.diff(run_starts, append=len(selected))
    return Minimisers(
        text_idx,
        anchor_idx - words.offsets[text_idx],
        anchors[anchor_idx],
        lead,
        n_passages,
    )


def with_collected_rows(
    texts: DataFrame, rows: DataFrame, how: str = "inner"
) -> DataFrame:
    """Collect `rows` by `doc_id` into the struct array column `listed` and join it to `texts`."""
    fields = [name for name in rows.columns if name != "doc_id"]
    rows_by_doc = rows.groupBy("doc_id").agg(
        collect_list(struct(*fields)).alias("listed")
    )
    return texts.join(rows_by_doc, "doc_id", how)


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span's word range [`start`, `end`) from the text with the same `doc_id`.

    Spans may overlap. Whitespace is removed on one side of each span, chosen to preserve line
    endings. The rest of the text is preserved byte for byte.

    A Bloom filter lets texts without spans bypass the join, at the cost of reading both tables
    twice.

    Returns:
        One row per text: `doc_id`, the original `n_words`, `removed_words`, the merged
        `removed_spans`, and the remaining `text`.
    """
    candidates, unmatched = split_by_bloom_filter(texts.select("doc_id", "text"), spans)
    with_spans = with_collected_rows(
        candidates, spans.select("doc_id", "start", "end"), "left"
    )
    return map_texts(
        with_spans.unionByName(unmatched, allowMissingColumns=True),
        _remove_batch_spans,
        _SPAN_REMOVAL_SCHEMA,
    )


def _remove_batch_spans(batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    text_idx, start, end = _merge_spans(batch["listed"])
    span_offsets = text_idx.searchsorted(np.arange(len(batch) + 1))
    first_byte, n_bytes = _byte_ranges_to_remove(words, text_idx, start, end)
    remaining_bytes = np.delete(words.data, concat_ranges(first_byte, n_bytes))
    text_offsets = words.text_offsets - lengths_to_offsets(n_bytes)[span_offsets]
    spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "removed_words": np.diff(lengths_to_offsets(end - start)[span_offsets]),
        "removed_spans": list_column(spans, span_offsets),
        "text": binary_column(remaining_bytes, text_offsets).view(pa.large_string()),
    }


def _merge_spans(span_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their text index, start and end, sorted."""
    spans, counts = flatten_lists(span_lists)
    text_base = parent_indices(counts) << 32
    start, end = merge_intervals(
        *(text_base + spans.field(f).to_numpy() for f in ("start", "end"))
    )
    text_idx = start >> 32
    return text_idx, start - (text_idx << 32), end - (text_idx << 32)


def _byte_ranges_to_remove(
    words: Words, text_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offset and length of each span, including its trailing whitespace.

    A span that ends a line or text includes its leading whitespace instead, unless it starts at
    the text's first word.
    """
    first_word = words.offsets[text_idx] + start
    last_word = words.offsets[text_idx] + end - 1
    ends_text = end == words.counts[text_idx]
    ends_line = np.isin(
        words.data.take(words.ends[last_word], mode="clip"), list(b"\r\n")
    )
    next_word_start = words.starts.take(last_word + 1, mode="clip")
    whitespace_end = np.where(
        ends_text, words.text_offsets[text_idx + 1], next_word_start
    )

    trim_leading = (ends_text | ends_line) & (start > 0)
    first_byte = np.where(
        trim_leading, words.ends[first_word - 1], words.starts[first_word]
    )
    return (
        first_byte,
        np.where(trim_leading, words.ends[last_word], whitespace_end) - first_byte,
    )
