"""Encodes texts as token ids, using a cache so each distinct word is tokenized only once."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keyferry.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    lengths_to_offsets,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Each slice's lookup scans the whole chunk cache, so slices should be much larger than the cache.
TOKENIZING_SLICE_BYTES = 4 << 20

_MAX_CACHED_CHUNKS = 350_000
_CHUNKS_PER_CALL = 1_000
_PROBE = "It's  a probe,\tof 12345 cuts... naïve Σ text; (see x.y!) \n end  "


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ValueError(f"name the folder of {name}, or set {TOKENIZER_DIR_VARIABLE}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a broadcast tokenizer and appends an end-of-document id."""

    definition: Broadcast[str]
    end_id: int
    largest_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        """Load and broadcast a `tokenizers` JSON file. Only the driver needs access to it."""
        definition = Path(path).read_text(encoding="utf-8")
        largest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, largest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and each text's offset.

        A text's ids equal `Tokenizer.encode(text, add_special_tokens=False)` followed by `end_id`.
        """
        ids, offsets = _get_cached_encoder(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], self.end_id).astype(
            "<u4", copy=False
        )
        return terminated_ids, offsets + np.arange(len(offsets))


class ChunkEncoder:
    """Splits texts at boundaries no token can span, and caches the token ids of frequent chunks.

    Byte-level and word-level BPE pre-tokenize text into words, numbers and runs of punctuation.
    No pre-token continues from a letter to punctuation, or from a visible character to a space,
    so the chunks between those boundaries can be encoded independently. If splitting changes the
    token ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, definition: str, most_chunks: int = _MAX_CACHED_CHUNKS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._most_chunks = most_chunks
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

        reserved = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._opens_chunk = np.zeros(256, bool)
        self._opens_chunk[
            [ord(c) for c in " " + string.punctuation if c not in reserved]
        ] = True
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE]))[0].tolist() != expected_ids:
            self._opens_chunk[:] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        cache_indices = self._look_up(binary_column(data, chunk_offsets))
        ids = self._ids.take(cache_indices)
        self._forget_rare(cache_indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)]
        return ids.values.to_numpy(), offsets.astype(np.int64)

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # In UTF-8, every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
        is_visible = data > 0x20
        is_visible[1:] &= data[:-1] != 0xC2
        is_visible[2:] &= data[:-2] - np.uint8(0xE1) > 2

        is_boundary = np.zeros(len(data) + 1, bool)
        if self._opens_chunk[ord(" ")]:
            is_boundary[1:-1] = is_visible[:-1] & (data[1:] == ord(" "))
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & is_visible[1:]) + 1
        )
        is_boundary[after_letter] = self._opens_chunk[data[after_letter]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> np.ndarray:
        """Return each chunk's cache index, tokenizing and caching any new chunks first."""
        n_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        new_ids = [
            self._tokenize(encoded.dictionary[start : start + _CHUNKS_PER_CALL])
            for start in range(n_cached, len(encoded.dictionary), _CHUNKS_PER_CALL)
        ]
        self._chunks, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        return encoded.indices.to_numpy()[n_cached:]

    def _tokenize(self, chunks: pa.Array) -> pa.Array:
        words = [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return list_column(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )

    def _forget_rare(self, cache_indices: np.ndarray) -> None:
        use_counts = np.bincount(cache_indices, minlength=len(self._chunks))
        use_counts[: len(self._uses)] += self._uses
        if len(use_counts) > self._most_chunks:
            top_indices = np.argsort(-use_counts, kind="stable")[: self._most_chunks]
            self._chunks, self._ids = self._chunks.take(top_indices), self._ids.take(
                top_indices
            )
            use_counts = use_counts[top_indices]
        self._uses = use_counts


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> ChunkEncoder:
    """Return this Python worker's encoder, whose chunk cache is reused across tasks."""
    return ChunkEncoder(definition)
