"""Detects training documents that contain an exact or edited copy of a benchmark item.

Rare n-grams from the items serve as seeds. Joining on the seeds locates candidate passages, which
are verified by local alignment against the item. Words are lowercased runs of letters and
digits, so matching ignores case, punctuation and formatting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from keyferry.llm.alignment import MATCH, HashSpans, align_pairs
from keyferry.llm.arrays import (
    flatten_lists,
    list_column,
    lengths_to_offsets,
    parent_indices,
)
from keyferry.llm.corpus import select_texts, filter_by_ids
from keyferry.llm.spans import with_collected_rows
from keyferry.llm.tasks import Columns, StepMaterializer, keep, map_texts
from keyferry.llm.words import Words, split_terms
from keyferry.operators.per_key import join_per_key

_ALIGNMENT_SCHEMA = "doc_id long, item long, score long, start long, end long"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds for selecting seed n-grams and classifying alignments as leaks.

    Alignments are scored in words: +1 per match and -0.5 per mismatch or gap.

    Attributes:
        seed_words: Number of words per seed.
        max_chance: Maximum probability of a rare seed, estimated from corpus word frequencies.
            The seed's own frequency is not used because frequently leaked items inflate it.
        max_items: N-grams with more benchmark occurrences than this are considered common, as in
            template text. They remain eligible as seeds.
        min_seeds: Always use this many of an item's rarest n-grams, and this many of its rarest
            excluding common ones, so that templated items also get seeds from their own text.
        min_words: Minimum alignment score of a leak. An item with fewer words must match in
            full, and the joint probability of its words must be at most `max_chance`.
        min_similarity: Minimum alignment score as a fraction of the item's word count.
        enough_words: Score that bypasses `min_similarity`, to catch partial copies of long items.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 20
    min_seeds: int = 6
    min_words: int = 8
    min_similarity: float = 0.4
    enough_words: int = 20


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Flag each document that contains an item from `benchmark` (`item_id`, `text`).

    Null and empty texts on either side never match, and an empty benchmark flags nothing.
    Long texts are not truncated. Rows with a null `doc_id` are dropped and the rest deduplicated
    by ID. Items with identical word sequences are deduplicated, keeping the lowest `item_id`.

    Returns:
        One row per document: `doc_id`, `contaminated`, `n_items` matched, and the best match's
        `item_id` (null if none) and `similarity` (0 if none). Ties go to the lowest `item_id`.
    """
    texts = select_texts(documents)
    sort_key = struct((-col("similarity")).alias("rank"), "item_id")
    leak_summary = (
        _compute_leaks(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min(sort_key).alias("best"))
    )
    return texts.join(leak_summary, "doc_id", "left").select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce(-col("best.rank"), lit(0.0)).alias("similarity"),
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the best alignment for each (document, item) match behind `flag_contaminated`.

    Returns:
        `doc_id`, `item_id`, `similarity` (1 for a full copy), and `start` and `end` word offsets.
    """
    return _compute_leaks(select_texts(documents), benchmark, config)


class _BitmapFilter:
    """A hash membership bitmap of at most 32 MB, with few false positives and no false negatives."""

    _BITS_PER_HASH = 1024
    _MOST_BITS = 1 << 28

    def __init__(self, hashes: DataFrame) -> None:
        target_bits = min(self._BITS_PER_HASH * max(hashes.count(), 1), self._MOST_BITS)
        self._mask = (1 << (target_bits - 1).bit_length()) - 1
        slots = hashes.toDF("hash").select(
            col("hash").bitwiseAND(self._mask).alias("slot")
        )
        bitmasks = slots.groupBy(expr("slot div 64")).agg(
            expr("bit_or(1L << int(slot % 64))")
        )
        indices, bits = bitmasks.toArrow().columns
        bitmap = np.zeros((self._mask + 1) // 64, "<i8")
        bitmap[indices.to_numpy()] = bits.to_numpy()
        self._bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set."""
        slots = hashes.view(np.int64) & self._mask
        return np.flatnonzero((self._bitmap.value[slots >> 6] >> (slots & 63)) & 1)


def _compute_leaks(
    texts: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    with StepMaterializer(texts.sparkSession, "decontamination") as steps:
        items = steps.materialize(_distinct_items(benchmark, config.seed_words))
        counts = steps.materialize(_count_item_words(texts, items))
        seeds = steps.materialize(_select_rare_seeds(items, counts, config))
        seeds = steps.materialize(_group_seeds(seeds))
        passages = steps.materialize(
            _find_candidate_passages(texts, seeds, config.seed_words)
        )

        best_alignment = F.max(struct("score", "start", "end")).alias("best")
        alignments = (
            _align(texts, items, passages).groupBy("doc_id", "item").agg(best_alignment)
        )
        score = col("best.score") / MATCH
        similarity = score / col("item_words")
        meets_threshold = (similarity >= config.min_similarity) | (
            score >= config.enough_words
        )
        leaks = (
            join_per_key(
                alignments, items.select("item", "item_id", "item_words"), ["item"]
            )
            .filter(
                meets_threshold & (score >= least(lit(config.min_words), "item_words"))
            )
            .select(
                "doc_id",
                "item_id",
                similarity.alias("similarity"),
                "best.start",
                "best.end",
            )
        )
        return keep(leaks, "leaks")


def _distinct_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Return `item` (a hash), `item_id`, `item_words`, `terms` and `ngrams` per word sequence."""

    def tokenize_items(batch: pa.RecordBatch) -> Columns:
        terms = split_terms(batch["text"])
        ngrams, starts = _item_ngrams(terms, seed_words)
        return {
            "item_id": batch["item_id"],
            "terms": list_column(terms.hashes.view(np.int64), terms.offsets),
            "ngrams": list_column(
                ngrams.view(np.int64), starts.searchsorted(terms.offsets)
            ),
        }

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, terms array<long>, ngrams array<long>"
    return (
        map_texts(benchmark.select("item_id", "text"), tokenize_items, schema)
        .filter(F.size("terms") > 0)
        .groupBy("terms", "ngrams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumns({"item": xxhash64("terms"), "item_words": F.size("terms")})
    )


def _item_ngrams(terms: Words, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `Words.ngrams`, but an item shorter than `seed_words` yields a single n-gram."""
    ngrams_by_size = []
    for size in range(1, seed_words + 1):
        ngrams, starts = terms.ngrams(size)
        is_seed_size = (
            np.minimum(terms.counts, seed_words)[terms.owners[starts]] == size
        )
        ngrams_by_size.append((ngrams[is_seed_size], starts[is_seed_size]))
    ngrams, starts = map(np.concatenate, zip(*ngrams_by_size))
    order = np.argsort(starts)
    return ngrams[order], starts[order]


def _count_item_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences (`uses`) of each item `term`. Term 0 aggregates all other words."""
    term_filter = _BitmapFilter(items.select(explode("terms")))

    def count_terms(batch: pa.RecordBatch) -> Columns:
        hashes = split_terms(batch["text"]).hashes.view(np.int64)
        terms, counts = np.unique(
            hashes[term_filter.passing(hashes)], return_counts=True
        )
        return {
            "term": np.append(terms, 0),
            "uses": np.append(counts, len(hashes) - counts.sum()),
        }

    partial_counts = map_texts(texts, count_terms, "term long, uses long")
    return partial_counts.groupBy("term").agg(F.sum("uses").alias("uses"))


def _select_rare_seeds(
    items: DataFrame, counts: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return each selected `seed` with its `item`, `item_words` and `item_position`."""
    n_corpus_words = counts.agg(F.sum("uses")).first()[0] or 0
    exploded = posexplode(arrays_zip("terms", "ngrams")).alias("item_position", "at")
    words = items.select("item", "item_words", exploded).withColumns(
        {"term": col("at.terms"), "seed": col("at.ngrams")}
    )
    log_frequency = log((coalesce("uses", lit(0)) + 1) / (n_corpus_words + 1))
    item_window = Window.partitionBy("item")
    seed_window = item_window.orderBy("item_position").rowsBetween(
        0, config.seed_words - 1
    )
    is_long = col("item_words") >= config.min_words
    ngrams = (
        join_per_key(words, counts, ["term"], "left")
        .withColumn("chance", exp(F.sum(log_frequency).over(seed_window)))
        .withColumn("item_chance", exp(F.sum(log_frequency).over(item_window)))
        .filter(
            col("seed").isNotNull()
            & (is_long | (col("item_chance") <= config.max_chance))
        )
    )
    common_flags = words.groupBy("seed").agg(
        (count("*") > config.max_items).alias("is_crowded")
    )
    rarity_rank = least(
        row_number().over(item_window.orderBy("chance", "item_position")),
        row_number().over(item_window.orderBy("is_crowded", "chance", "item_position")),
    )
    is_rare = col("chance") <= config.max_chance
    return (
        join_per_key(ngrams, common_flags, ["seed"])
        .withColumn("rarity", rarity_rank)
        .filter(is_rare | (col("rarity") <= config.min_seeds))
        .select("seed", "item", "item_words", "item_position")
    )


def _group_seeds(seeds: DataFrame) -> DataFrame:
    """Assign one `family` ID to seeds found in the same items at the same `shift` from `base`.

    Seeds from a shared passage form one group, so a copy of the passage joins to each of its
    items once instead of once per word.
    """
    base_positions = seeds.groupBy("seed").agg(F.min("item_position").alias("base"))
    shift = col("item_position") - col("base")
    shifted = join_per_key(seeds, base_positions, ["seed"]).withColumn("shift", shift)
    group_ids = shifted.groupBy("seed").agg(
        bit_xor(xxhash64("item", "shift")).alias("family")
    )
    return join_per_key(shifted, group_ids, ["seed"]).drop("item_position")


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return `doc_id`, `item`, `start` and `end` for the passages around matching seeds."""
    seed_filter = _BitmapFilter(seeds.select("seed"))
    short_sizes = (
        seeds.filter(col("item_words") < seed_words).select("item_words").distinct()
    )
    sizes = [seed_words, *(size for (size,) in short_sizes.collect())]

    def probe_seeds(batch: pa.RecordBatch) -> Columns:
        terms = split_terms(batch["text"])
        ngrams, starts = map(np.concatenate, zip(*map(terms.ngrams, sizes)))
        hit_indices = seed_filter.passing(ngrams)
        doc_indices = terms.offsets.searchsorted(starts[hit_indices], "right") - 1
        return {
            "seed": ngrams[hit_indices].view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "position": starts[hit_indices] - terms.offsets[doc_indices],
        }

    candidates = map_texts(texts, probe_seeds, "seed long, doc_id long, position int")
    hits = (
        join_per_key(
            candidates, seeds.select("seed", "family", "base").distinct(), ["seed"]
        )
        .select("doc_id", "family", (col("position") - col("base")).alias("origin"))
        .distinct()
    )
    group_items = seeds.select("family", "item", "item_words", "shift").distinct()
    item_start = col("origin") - col("shift")
    size = col("item_words")
    insertion_margin = ceil(size / 2)
    return (
        join_per_key(hits, group_items, ["family"])
        .groupBy("doc_id", "item", floor(item_start / size))
        .agg(
            F.min(item_start - insertion_margin).alias("start"),
            F.max(item_start + size + insertion_margin).alias("end"),
        )
        .select("doc_id", "item", "start", "end")
    )


def _align(texts: DataFrame, items: DataFrame, passages: DataFrame) -> DataFrame:
    candidates = filter_by_ids(texts, passages.select("doc_id").distinct())
    inputs = with_collected_rows(
        candidates, join_per_key(passages, items.select("item", "terms"), ["item"])
    )
    return map_texts(inputs, _align_batch, _ALIGNMENT_SCHEMA)


def _align_batch(batch: pa.RecordBatch) -> Columns:
    terms = split_terms(batch["text"])
    passages, counts = flatten_lists(batch["listed"])
    doc_indices = parent_indices(counts)
    passage_start = np.maximum(passages.field("start").to_numpy(), 0)
    length = (
        np.minimum(passages.field("end").to_numpy(), terms.counts[doc_indices])
        - passage_start
    )
    item_terms, item_lengths = flatten_lists(passages.field("terms"))
    score, start, end = align_pairs(
        HashSpans(
            item_terms.to_numpy(), lengths_to_offsets(item_lengths)[:-1], item_lengths
        ),
        HashSpans(
            terms.hashes.view(np.int64),
            terms.offsets[doc_indices] + passage_start,
            length,
        ),
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "item": passages.field("item"),
        "score": score,
        "start": passage_start + start,
        "end": passage_start + end,
    }
