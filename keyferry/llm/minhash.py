"""Word shingle sets, MinHash signatures, and two locality-sensitive hashing (LSH) schemes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from keyferry.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_column,
    flatten_lists,
    list_column,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
    is_run_start,
)
from keyferry.llm.bundles import (
    BUNDLE_SCHEMA,
    BucketPartitioner,
    records_to_columns,
    sort_and_count,
    map_buckets,
    to_numpy_dtype,
    columns_to_records,
    unpack_records,
)
from keyferry.llm.tasks import Columns, map_partitions
from keyferry.llm.words import Words, hash_windows
from keyferry.operators.per_key import join_per_key

SIGNATURE_SCHEMA = "size long, fingerprint binary, bands binary"


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, words: Words, starts: np.ndarray, counts: np.ndarray, size: int
    ) -> ShingleSets:
        """Build the set of `size`-word shingles for each span of `counts` words from `starts`.

        A span shorter than `size` yields a single shingle, and an empty span yields none.
        """
        lengths = np.maximum(counts - size + 1, np.minimum(counts, 1))
        offsets = lengths_to_offsets(lengths)
        windows = np.concatenate(
            [hash_windows(words.hashes, size), np.zeros(size, np.uint64)]
        )
        hashes = windows[concat_ranges(starts, lengths)]
        for short_size in range(1, size):
            short_spans = np.flatnonzero(counts == short_size)
            word_hashes = words.hashes[
                concat_ranges(starts[short_spans], counts[short_spans])
            ]
            hashes[offsets[short_spans]] = hash_windows(word_hashes, short_size)[
                ::short_size
            ]

        for shingle_set in np.split(hashes, offsets[1:-1]):
            shingle_set.sort()
        distinct_indices = np.flatnonzero(is_run_start(hashes, parent_indices(lengths)))
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    def column(self) -> pa.Array:
        """Return the sets as an Arrow column."""
        return list_column(self.hashes.view(np.int64), self.offsets)

    def signatures(self, banding: Banding) -> dict[str, np.ndarray | pa.Array]:
        """Return the `SIGNATURE_SCHEMA` columns: size, 128-bit set fingerprint and band hashes."""
        n_sets = len(self.offsets) - 1
        sums = [
            reduce_lists(np.add, h, self.offsets)
            for h in (self.hashes, mix64(self.hashes))
        ]
        bands = np.tile(mix64(np.arange(banding.bands)), (n_sets, 1))
        # The hashes are already random, so multiplying by an odd number suffices as a permutation.
        for i, multiplier in enumerate(
            mix64(np.arange(banding.bands * banding.rows)) | 1
        ):
            minhashes = reduce_lists(np.minimum, self.hashes * multiplier, self.offsets)
            band = i // banding.rows
            bands[:, band] = mix64(bands[:, band] * GOLDEN_RATIO_64 + minhashes)
        row_offsets = np.arange(n_sets + 1)
        return {
            "size": np.diff(self.offsets),
            "fingerprint": binary_column(
                np.stack(sums, axis=1).ravel(), 2 * row_offsets
            ),
            "bands": binary_column(bands.ravel(), banding.bands * row_offsets),
        }


@dataclass(frozen=True)
class Banding:
    """Standard LSH banding: each band of `rows` minhashes is the key of one hash table."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, rows: int, similarity: float, miss_rate: float) -> Banding:
        """Choose the fewest bands whose false negative rate at `similarity` is <= `miss_rate`."""
        if not (0 < similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError("similarity and miss_rate must lie between 0 and 1")
        candidates = (cls(bands, rows) for bands in count(1))
        return next(
            banding
            for banding in candidates
            if banding.miss_rate(similarity) <= miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity never collide."""
        return (1 - similarity**self.rows) ** self.bands

    def collisions(self, signatures: DataFrame) -> DataFrame:
        """Return `id` and `key` for all LSH keys shared by multiple materialized signatures.

        The `bands` column holds either integer arrays or 64-bit integers packed as binary.
        """
        id_dtype = to_numpy_dtype(to_arrow_type(signatures.schema["id"].dataType))
        dtype = np.dtype([("id", id_dtype), ("key", np.int64)])
        partitioner = BucketPartitioner.sized_for(signatures.count() * self.bands)

        def partition_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return partitioner.by_frequent(
                "key", (_build_lsh_entries(batch, dtype) for batch in batches)
            )

        bundles = map_partitions(
            signatures.select("id", "bands"), partition_entries, BUNDLE_SCHEMA
        )
        schema = f"{signatures.select('id').schema.toDDL()}, key long"
        return map_buckets(bundles, dtype, _find_collisions, schema)


class TensoredBanding(Banding):
    """Uses each pair of bands as the key of one hash table (Andoni and Indyk, E2LSH manual, 2005).

    With b bands there are b(b-1)/2 tables, so the number of minhashes to compute grows only with
    the square root of the number of tables.
    """

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that a pair at this Jaccard similarity shares at most one band."""
        p_match = similarity**self.rows
        return (1 - p_match) ** (self.bands - 1) * (1 - p_match + self.bands * p_match)

    def collisions(self, signatures: DataFrame) -> DataFrame:
        """Return `id` and `key` for all LSH keys shared by multiple materialized signatures.

        A key can collide only if both of its bands do, so only those keys are generated.
        """
        shared_bands = (
            super()
            .collisions(signatures)
            .groupBy("id")
            .agg(collect_list("key").alias("b"))
        )
        first_bands = shared_bands.select("id", "b", explode("b").alias("first"))
        second_bands = F.filter("b", lambda band: band > col("first"))
        pairs = first_bands.select("id", "first", explode(second_bands).alias("second"))
        keys = pairs.select("id", xxhash64("first", "second").alias("key"))
        return filter_colliding_keys(keys).drop("count")


def filter_colliding_keys(df: DataFrame) -> DataFrame:
    """Return the rows whose `key` occurs more than once, with that key's row `count`."""
    return join_per_key(df, df.groupBy("key").count().where("count > 1"), ["key"])


def _build_lsh_entries(signatures: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    bands = signatures["bands"]
    is_list = pa.types.is_nested(bands.type)
    keys, counts = (
        flatten_lists(bands) if is_list else unpack_records(bands, dtype["key"])
    )
    return columns_to_records(
        dtype, {"id": signatures["id"].take(parent_indices(counts)), "key": keys}
    )


def _find_collisions(slices: Iterator[np.ndarray]) -> Iterator[Columns]:
    for entries in slices:
        entries, counts = sort_and_count(entries, "key")
        yield records_to_columns(entries[np.repeat(counts > 1, counts)])
