"""Scores documents with an n-gram language model trained on the same corpus.

The model is unpruned, so it grows with the corpus and is never collected on one node. Instead,
documents are split into blocks. Each block fetches the global counts of its own n-grams, builds
the part of the backoff automaton reachable from its texts, and uses it to score them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from keyferry.llm import totals
from keyferry.llm.arrays import count_in_lists, mix64, lengths_to_offsets, reduce_lists
from keyferry.llm.automaton import END, BackoffAutomaton, Ngrams, Smoothing
from keyferry.llm.corpus import select_texts
from keyferry.llm.tasks import (
    Columns,
    StepMaterializer,
    keep,
    map_groups,
    map_partitions,
    map_texts,
)
from keyferry.llm.words import split_words

# The hash of the empty word, which never occurs in a text.
_END_KEY = mix64(np.zeros(1, np.uint64))

_BLOCK_SCHEMA = (
    "asker long, n_tokens long, train_tokens long, n_trained_words long, doc_ids array<long>, "
    "held_out array<boolean>, word_keys binary, tokens binary"
)
_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for partitioning the work. They do not affect scores.

    Attributes:
        block_bytes: Bytes of text per block. A task needs about 40 times this much memory.
        keys_per_group: Maximum number of n-grams a task aggregates at once.
        most_fan_out: Maximum number of messages sent by a block or relay.
    """

    block_bytes: int = 4 << 20
    keys_per_group: int = 1_500_000
    most_fan_out: int = 1024


def score_with_ngram_model(
    documents: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Train on the documents where `held_out` is false or null, then score all documents.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    To score one corpus with a model of another, pass both and hold out the first.

    Null or empty texts yield only the end token, and long texts are not truncated. With no training
    documents, all scores are 0. Rows with a null `doc_id` are dropped, the rest deduplicated by ID.

    Returns:
        One row per document: `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
        the total `train_tokens`, the log10 probabilities `base_score` (add-one unigram model) and
        `score` (n-gram model), and the n-gram model's per-token `perplexity`.
    """
    texts = select_texts(documents, held_out=coalesce(held_out, lit(False)))
    with StepMaterializer(documents.sparkSession, "language-model") as steps:
        blocks = steps.materialize(
            map_texts(texts, _encode_block, _BLOCK_SCHEMA, sharding.block_bytes)
        )
        n_tokens, train_tokens = (
            total or 0
            for total in blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
        )
        unigram_mass = train_tokens + _count_trained_words(blocks) + 1
        routing = totals.Routing.for_keys(
            n_tokens, sharding.keys_per_group, sharding.most_fan_out
        )
        scoring_input = blocks
        # Process one n-gram length at a time so that only its shuffle files are on disk.
        for length in range(1, smoothing.order + 1):
            requests = map_partitions(
                blocks,
                partial(_build_count_requests, routing, length),
                totals.REQUEST_SCHEMA,
            )
            responses = totals.answer(requests, routing, steps).withColumn(
                "length", lit(length)
            )
            scoring_input = scoring_input.unionByName(
                responses, allowMissingColumns=True
            )
        score_fn = partial(_score_block, smoothing, train_tokens, unigram_mass)
        return keep(
            map_groups(scoring_input, "asker", score_fn, _SCORE_SCHEMA),
            "language-model-scores",
        )


def _encode_block(batch: pa.RecordBatch) -> Columns:
    """Encode a document batch as one row with its vocabulary (training words first) and tokens."""
    batch = batch.sort_by("held_out")
    words = split_words(batch["text"], lower_ascii=True)
    word_ids, word_keys = pd.factorize(words.hashes)
    tokens = np.insert(word_ids + 1, words.offsets[1:], END)
    n_train_docs = batch["held_out"].false_count
    train_token_ids = tokens[: words.offsets[n_train_docs] + n_train_docs]
    block = {
        "asker": batch["doc_id"][0].as_py(),
        "n_tokens": len(tokens),
        "train_tokens": len(train_token_ids),
        "n_trained_words": train_token_ids.max(initial=-1) + 1,
        "doc_ids": batch["doc_id"].to_numpy(),
        "held_out": batch["held_out"].to_numpy(False),
        "word_keys": np.concatenate([_END_KEY, word_keys]).tobytes(),
        "tokens": totals.pack(tokens),
    }
    return {name: [value] for name, value in block.items()}


class _Block:
    """A decoded `_encode_block` row and its n-grams."""

    def __init__(self, row: pa.RecordBatch | pa.Table, order: int) -> None:
        self.doc_ids = row["doc_ids"][0].values
        self.held_out = row["held_out"][0].values.to_numpy(False)
        self.tokens = totals.unpack(row["tokens"][0].as_py())
        self.lengths = np.diff(np.flatnonzero(self.tokens == END), prepend=-1)
        word_keys = np.frombuffer(row["word_keys"][0].as_py(), np.uint64)
        self.ngrams = Ngrams(
            self.tokens, np.repeat(~self.held_out, self.lengths), word_keys, order
        )

    def by_key(self, length: int) -> np.ndarray:
        """Return the indices of the n-grams of the given length, sorted by key."""
        level = self.ngrams.levels[length - 1]
        return level.start + np.argsort(self.ngrams.key[level])


def _count_trained_words(blocks: DataFrame) -> int:
    def extract_training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for keys, count in zip(*batch.columns):
                yield {"key": np.frombuffer(keys.as_py(), np.int64, count.as_py())}

    vocabularies = blocks.select("word_keys", "n_trained_words")
    return (
        map_partitions(vocabularies, extract_training_words, "key long")
        .distinct()
        .count()
    )


def _build_count_requests(
    routing: totals.Routing, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["asker"].to_pylist()):
            block = _Block(batch.slice(row_index, 1), length)
            indices = block.by_key(length)
            yield routing.questions(
                block_id, block.ngrams.key[indices], block.ngrams.counts[indices]
            )


def _score_block(
    smoothing: Smoothing, train_tokens: int, unigram_mass: int, rows: pa.Table
) -> Columns:
    block = _Block(rows.filter(pc.is_valid(rows["tokens"])), smoothing.order)
    counts = np.zeros(len(block.ngrams.key), np.int64)
    for length in range(1, smoothing.order + 1):
        responses = rows.filter(pc.equal(rows["length"], length))
        counts[block.by_key(length)] = totals.read_totals(responses)
    automaton = BackoffAutomaton(block.ngrams, counts, unigram_mass, smoothing)

    offsets = lengths_to_offsets(block.lengths)
    score = reduce_lists(np.add, automaton.traverse(block.tokens), offsets)
    word_counts = counts[block.ngrams.levels[0]][block.tokens]
    return {
        "doc_id": block.doc_ids,
        "held_out": block.held_out,
        "n_tokens": block.lengths,
        "n_known": count_in_lists(word_counts > 0, offsets),
        "train_tokens": np.full(len(score), train_tokens),
        "base_score": reduce_lists(
            np.add, np.log10((word_counts + 1) / unigram_mass), offsets
        ),
        "score": score,
        "perplexity": 10 ** (-score / block.lengths),
    }
