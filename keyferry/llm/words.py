"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyferry.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with words stored as spans of a shared byte buffer.

    Attributes:
        data: Concatenated UTF-8 bytes of all texts.
        text_offsets: Start offset of each text in `data`, followed by the end offset of the last.
        starts: Start offset of each word in `data`.
        ends: End offset of each word in `data`.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of every n-gram of `size` words within a text."""
        ngram_starts = concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - size + 1, 0)
        )
        return hash_windows(self.hashes, size)[ngram_starts], ngram_starts


def split_words(texts: pa.Array, lower_ascii: bool = False) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z first if `lower_ascii` is set."""
    data, text_offsets = flatten_bytes(pc.ascii_lower(texts) if lower_ascii else texts)
    return _split_byte_runs(data, text_offsets, ~is_space(data))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric tokens in any script, dropping symbols."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    data, text_offsets = flatten_bytes(normalized)
    return _split_byte_runs(data, text_offsets, _is_term_byte(data))


def split_terms_and_symbols(texts: pa.Array) -> Words:
    """Split texts into runs of ASCII symbols and runs of other non-whitespace characters."""
    data, text_offsets = flatten_bytes(texts)
    byte_classes = (~is_space(data)).view(np.uint8) + _is_term_byte(data).view(np.uint8)
    return _split_byte_runs(data, text_offsets, byte_classes)


def split_lines(texts: pa.Array) -> Words:
    """Split texts on line feeds, treating each non-empty line as one token."""
    data, text_offsets = flatten_bytes(texts)
    return _split_byte_runs(data, text_offsets, data != ord("\n"))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | _between(data, "\t", "\r")


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span of any length, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[starts[span_indices] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
        chunks += chunk_offsets.view(np.uint64) * GOLDEN_RATIO_64
        hashes[long_spans] += np.add.reduceat(
            mix64(chunks), lengths_to_offsets(n_extra_chunks)[:-1]
        )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `size` hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[shift : shift + n_windows]
    return mix64(combined)


def _between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    return _between(data | 0x20, "a", "z") | _between(data, "0", "9") | (data >= 0x80)


def _split_byte_runs(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> Words:
    """Split each text into maximal runs of one byte class, dropping delimiters (class zero)."""
    is_boundary = np.empty(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    return Words(data, text_offsets, boundaries[token_runs], boundaries[token_runs + 1])
