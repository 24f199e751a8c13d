"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. All but the last stage preserve the columns of `docs`: extra columns pass
through regardless of name, including null values. Every stage processes texts without truncation
and returns an empty DataFrame for empty input. Rows with a null `doc_id` are dropped, and duplicate
IDs are resolved by keeping the row with the greatest text value (see `deduplicate_by_id`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from keyferry.llm.corpus import deduplicate_by_id, exclude_ids
from keyferry.llm.decontamination import find_leaks
from keyferry.llm.near_duplicates import find_near_duplicates
from keyferry.llm.packing import pack_documents
from keyferry.llm.quality_rules import apply_quality_rules
from keyferry.llm.queries import (
    SEQUENCE_LENGTH,
    load,
    packing_encoder,
    trusted_documents,
)
from keyferry.llm.suffix_dedup import remove_repeated_passages
from keyferry.llm.tasks import StepMaterializer, keep


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules. Null and empty texts fail as too short."""
    quality_results = apply_quality_rules(docs, trusted_documents(spark, sf_dir))
    rejected_ids = keep(quality_results.filter("NOT kept").select("doc_id"), "rejected")
    return exclude_ids(deduplicate_by_id(docs), rejected_ids)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates.

    Near-duplicates share at least 80% of their five-word shingles. Null and empty texts are never
    treated as duplicates and are retained.
    """
    return exclude_ids(
        deduplicate_by_id(docs), find_near_duplicates(docs).filter("NOT kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages and drop any documents left empty as a result.

    A passage has at least 50 words and is retained in the document with the lowest ID. `n_chars`,
    if present, is recomputed for modified texts. Null and empty texts are unchanged.
    """
    trimmed_docs = (
        remove_repeated_passages(docs).filter("removed_words > 0").alias("cut")
    )
    unique_docs = deduplicate_by_id(docs).select(struct("*").alias("row"))
    text = coalesce("cut.text", "row.text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        new_length = length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(new_length, "row.n_chars"))
    return (
        unique_docs.join(trimmed_docs, col("row.doc_id") == col("cut.doc_id"), "left")
        .filter("removed_words IS NULL OR removed_words < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are retained."""
    return exclude_ids(
        deduplicate_by_id(docs), find_leaks(docs, load(spark, sf_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and split them into segments that fill training sequences.

    A null or empty text yields one segment containing only the end-of-document token ID.
    """
    return pack_documents(docs, packing_encoder(spark), SEQUENCE_LENGTH)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output between stages."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with StepMaterializer(spark, "pipeline") as materializer:
        for _, stage in filter_stages:
            docs = materializer.materialize(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), "training-pieces")
