"""Queries that run each operator with production settings on the tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality,
toxic) and `benchmark.parquet` (item_id, text). Every query takes `(spark, data_dir)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from keyferry.llm.corpus import in_fold, filter_by_ids
from keyferry.llm.decontamination import flag_contaminated
from keyferry.llm.lm_scoring import score_with_ngram_model
from keyferry.llm.near_duplicates import find_near_duplicates
from keyferry.llm.packing import pack_documents
from keyferry.llm.paragraph_dedup import remove_repeated_paragraphs
from keyferry.llm.quality_classifier import score_quality
from keyferry.llm.quality_rules import apply_quality_rules
from keyferry.llm.suffix_dedup import remove_repeated_passages
from keyferry.llm.token_store import TokenStore, write_token_store
from keyferry.llm.tokenizing import DocumentEncoder, tokenizer_file
from keyferry.llm.toxicity import score_toxicity
from keyferry.sources.scratch import ScratchFolder

SEQUENCE_LENGTH = 2048
DECISION_THRESHOLD = 0.3


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def packing_encoder(spark: SparkSession) -> DocumentEncoder:
    """Load the byte-level tokenizer with the EOS id used to pack training sequences."""
    return DocumentEncoder.load(spark, tokenizer_file("byte_bpe_50k.json"), end_id=1)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk's position and checksum."""
    documents = load(spark, data_dir, "documents")
    chunks = pack_documents(documents, packing_encoder(spark), SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus to a token store, read it back and return per-document metadata.

    The store is written to `path`, which defaults to a new directory in `spark.checkpoint.dir`.
    """
    encoder = DocumentEncoder.load(spark, tokenizer_file("word_bpe_49k.json"), end_id=2)
    path = path or ScratchFolder(spark, "token-store").path
    store = write_token_store(load(spark, data_dir, "documents"), encoder, path)
    stored_tokens = TokenStore.open(store.path).read(spark)
    checksum = crc32("ids").alias("ids_crc32")
    return stored_tokens.select("doc_id", "start", "n_tokens", checksum, "n_bytes")


def detect_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-matching item."""
    return flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def deduplicate_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate paragraphs, keeping the first occurrence."""
    return remove_repeated_paragraphs(load(spark, data_dir, "documents"))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words, keeping the first occurrence."""
    return remove_repeated_passages(load(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 4-word shingles."""
    return find_near_duplicates(load(spark, data_dir, "documents"), shingle_words=4)


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents labelled as high quality."""
    positive_labels = load(spark, data_dir, "labels").filter("quality = 1")
    return filter_by_ids(load(spark, data_dir, "documents"), positive_labels)


def evaluate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality rules, with the underlying counts."""
    documents = load(spark, data_dir, "documents")
    return apply_quality_rules(documents, trusted_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out the labels of one of five folds."""
    held_out = in_fold(5, 0)
    trusted = load(spark, data_dir, "labels").filter(~held_out & (col("quality") == 1))
    return _with_prediction(
        score_quality(load(spark, data_dir, "documents"), trusted), held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity, holding out the labels of one of four folds."""
    held_out = in_fold(4, 2)
    labels = load(spark, data_dir, "labels").filter(~held_out)
    return _with_prediction(
        score_toxicity(load(spark, data_dir, "documents"), labels), held_out
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on six of seven folds."""
    return score_with_ngram_model(
        load(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    other_columns = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *other_columns
    )
