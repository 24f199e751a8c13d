"""Character, line and word statistics for each text in a batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keyferry.llm.arrays import GOLDEN_RATIO_64, count_in_lists, is_run_start
from keyferry.llm.words import Words, is_space, split_lines

_ALL_BYTES = np.arange(256, dtype=np.uint8)


def byte_histograms(words: Words) -> np.ndarray:
    """Count occurrences of each of the 256 byte values in each text."""
    n_texts = len(words.counts)
    bins = np.repeat(np.arange(n_texts) * 256, np.diff(words.text_offsets))
    bins += words.data
    return np.bincount(bins, minlength=n_texts * 256).reshape(n_texts, 256)


def count_characters(histograms: np.ndarray, characters: str) -> np.ndarray:
    """Count total occurrences of the given ASCII characters in each text."""
    return histograms[:, list(characters.encode("ascii"))].sum(axis=1)


def count_word_characters(histograms: np.ndarray) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    starts_code_point = (_ALL_BYTES & 0xC0) != 0x80
    return histograms[:, starts_code_point & ~is_space(_ALL_BYTES)].sum(axis=1)


def count_duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line of that text."""
    lines = split_lines(texts)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    _, first_occurrences = np.unique(
        _per_text_keys(lines.hashes, lines.owners), return_index=True
    )
    has_word[first_occurrences] = False
    return count_in_lists(has_word, lines.offsets)


def count_repeated_words(words: Words, window: int) -> np.ndarray:
    """Count the words in each text covered by a `window`-word n-gram repeated in that text."""
    hashes, ngram_starts = words.ngrams(window)
    keys = _per_text_keys(hashes, words.owners[ngram_starts])
    order = np.argsort(keys)
    is_group_start = is_run_start(keys[order])
    repeat_starts = ngram_starts[order[~(is_group_start & np.roll(is_group_start, -1))]]

    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    coverage_deltas[repeat_starts] += 1
    coverage_deltas[repeat_starts + window] -= 1
    return count_in_lists(np.cumsum(coverage_deltas[:-1]) > 0, words.offsets)


def _per_text_keys(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Combine each hash with its text index, so that keys match only within the same text."""
    return hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
