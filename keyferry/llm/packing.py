"""Packs documents into fixed-length training sequences by concatenating and chunking."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit, rpad, sort_array, struct

from keyferry.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from keyferry.llm.corpus import select_texts
from keyferry.llm.tasks import Columns, keep, map_partitions, text_slices
from keyferry.llm.tokenizing import TOKENIZING_SLICE_BYTES, DocumentEncoder

_ID_BYTES = 4
_ENCODED_SCHEMA = "part int, doc_id long, local_start long, doc_tokens long, ids binary"
_SEGMENT_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    documents: DataFrame, encoder: DocumentEncoder, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the token IDs of all documents and split them every `sequence_length` tokens.

    The first pass tokenizes each partition and materializes it with local token offsets. Prefix
    sums of the partition totals give each document's global offset, and the second pass splits.
    Neither texts nor token IDs are shuffled. Documents follow the input's partition order, so sort
    or randomize the input to control it. Only the last sequence can be incomplete.

    Null or empty texts yield only the end token. Long texts span as many sequences as needed.
    Rows with a null `doc_id` are dropped and the rest deduplicated by ID.

    Returns:
        One row per segment: `doc_id`, the segment's `start` and `length` within the document's
        `doc_tokens` tokens, its `sequence_id` and `offset` in that sequence, and the token `ids`
        as little-endian uint32.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    tokenize = partial(_encode_partition, encoder)
    encoded = keep(
        map_partitions(select_texts(documents), tokenize, _ENCODED_SCHEMA), "token-ids"
    )
    partition_offsets = documents.sparkSession.sparkContext.broadcast(
        _partition_offsets(encoded)
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            _split_into_segments(batch, partition_offsets.value, sequence_length)
            for batch in batches
        )

    return map_partitions(encoded, split_batches, _SEGMENT_SCHEMA)


def assemble_sequences(
    segments: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Assemble the segments from `pack_documents` into one row per training sequence.

    Returns:
        `sequence_id`, `n_tokens` (excluding padding), the `ids` padded to `sequence_length`, and
        the `boundaries` (offset, doc_id, start, length) at which attention should be reset.
    """
    fields = ("offset", "doc_id", "start", "length")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*fields))).alias("boundaries"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    return sequences.withColumn(
        "ids", rpad("ids", sequence_length * _ID_BYTES, padding)
    )


def _encode_partition(
    encoder: DocumentEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    batch_offset = 0
    for batch in text_slices(batches, TOKENIZING_SLICE_BYTES):
        token_ids, offsets = encoder.encode(batch["text"])
        yield {
            "part": np.full(len(batch), partition_id),
            "doc_id": batch["doc_id"],
            "local_start": batch_offset + offsets[:-1],
            "doc_tokens": np.diff(offsets),
            "ids": binary_column(token_ids, offsets),
        }
        batch_offset += len(token_ids)


def _partition_offsets(encoded: DataFrame) -> np.ndarray:
    """Return each partition's global offset: the token count of all preceding partitions."""
    totals = dict(encoded.groupBy("part").sum("doc_tokens").collect())
    partitions = range(max(totals, default=0) + 1)
    return lengths_to_offsets(
        np.array([totals.get(partition, 0) for partition in partitions])
    )


def _split_into_segments(
    batch: pa.RecordBatch, partition_offsets: np.ndarray, sequence_length: int
) -> Columns:
    doc_tokens = batch["doc_tokens"].to_numpy()
    doc_start = (
        partition_offsets[batch["part"].to_numpy()] + batch["local_start"].to_numpy()
    )
    doc_end = doc_start + doc_tokens
    first_sequence = doc_start // sequence_length
    n_segments = (doc_end - 1) // sequence_length - first_sequence + 1

    doc_indices = parent_indices(n_segments)
    sequence_ids = concat_ranges(first_sequence, n_segments)
    start = np.maximum(doc_start[doc_indices], sequence_ids * sequence_length)
    length = (
        np.minimum(doc_end[doc_indices], (sequence_ids + 1) * sequence_length) - start
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": start - doc_start[doc_indices],
        "length": length,
        "doc_tokens": doc_tokens[doc_indices],
        "sequence_id": sequence_ids,
        "offset": start % sequence_length,
        "ids": binary_column(
            flatten_bytes(batch["ids"])[0], lengths_to_offsets(length) * _ID_BYTES
        ),
    }
