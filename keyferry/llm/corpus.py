"""Document DataFrame helpers: deduplicate by ID and filter while avoiding shuffles of the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    max_by,
    octet_length,
    struct,
    xxhash64,
)

# A table of this many IDs takes under 50 MB in memory. Larger tables use a shuffle join.
MOST_BROADCAST_IDS = 500_000


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and deduplicate by it, keeping the text that sorts last.

    Ties are broken by the row's string representation, so task retries are deterministic.
    All columns are preserved. Only IDs are shuffled unless there are duplicates.
    """
    valid_docs = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = valid_docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicates = filter_by_ids(valid_docs, duplicate_ids).select(
        struct("*").alias("row"), _text_or_empty().alias("text")
    )
    sort_key = struct("text", col("row").cast("string"))
    deduplicated = duplicates.groupBy("row.doc_id").agg(
        max_by("row", sort_key).alias("row")
    )
    return exclude_ids(valid_docs, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


def select_texts(documents: DataFrame, **extra_columns: Column) -> DataFrame:
    """Return one row per document with `doc_id`, a non-null `text`, and any extra columns."""
    return deduplicate_by_id(
        documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            _text_or_empty().alias("text"),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the documents whose `key`, a fixed-width ID column, is in `ids`."""
    return _join_ids(documents, ids, key, "left_semi")


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `ids`."""
    return _join_ids(documents, ids, "doc_id", "left_anti")


def split_by_bloom_filter(
    documents: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the documents whose `doc_id` may be in `ids` and the rest, without shuffling either.

    The IDs are broadcast as a size-bounded Bloom filter, with three bits per ID in a 64-bit slot.
    False positives increase with the number of IDs, so apply an exact join to the first result.
    """
    hash_sql = "xxhash64(bigint(doc_id))"
    slot = expr(f"pmod({hash_sql}, {MOST_BROADCAST_IDS})")
    bits = expr(
        " | ".join(
            f"(1L << int(({hash_sql} >> {shift}) & 63))" for shift in (46, 52, 58)
        )
    )
    slot_masks = ids.groupBy(slot.alias("id_slot")).agg(bit_or(bits).alias("id_bits"))
    matches = (col("id_slot") == slot) & (col("id_bits").bitwiseAND(bits) == bits)
    bloom = broadcast(slot_masks)
    return documents.join(bloom, matches, "left_semi"), documents.join(
        bloom, matches, "left_anti"
    )


def sample_ids(sizes: DataFrame, max_documents: int, max_bytes: int) -> list[int]:
    """Deterministically sample IDs from (`doc_id`, `size`) rows, within count and byte limits."""
    hash_ordered = sizes.select("doc_id", "size").orderBy(xxhash64("doc_id"), "doc_id")
    sampled_ids, remaining_bytes = [], max_bytes
    for doc_id, size in hash_ordered.limit(max_documents).collect():
        if size <= remaining_bytes:
            sampled_ids.append(doc_id)
            remaining_bytes -= size
    return sampled_ids


def filter_by_id_list(documents: DataFrame, ids: list[int]) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`. Intended for short lists."""
    return documents.filter(f"doc_id IN ({', '.join(map(str, ids)) or 'NULL'})")


def text_sizes(texts: DataFrame) -> DataFrame:
    """Return each `doc_id` and the `size` of its text in bytes."""
    return texts.select("doc_id", octet_length("text").alias("size"))


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a decimal string, modulo `n_folds`, is `fold`."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _join_ids(documents: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    join_keys = ids.select(col(key).alias("wanted_id"))
    right = (
        broadcast(join_keys) if join_keys.count() <= MOST_BROADCAST_IDS else join_keys
    )
    join_condition = col(f"document.{key}") == col("ids.wanted_id")
    return documents.alias("document").join(right.alias("ids"), join_condition, how)
