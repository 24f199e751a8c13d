"""Tests for the corpus pipeline stages and for the predefined queries on the sample tables."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, length
from tokenizers import Tokenizer

import corpus_pipeline
from keyferry.llm import queries, queries_sql
from keyferry.llm.tokenizing import tokenizer_file
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
)
from tests.support.compare import assert_same_rows, read_rows, collect_rows, run_sql
from tests.support.rows import create_df


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = Random(14)
    benchmark_text = generate_text(rng, 30)
    passage = generate_text(rng, 60)
    clean_texts = {n: generate_text(rng, 200) for n in range(60)} | {
        60: f"{generate_text(rng, 99)} {passage}"
    }
    unique_text = generate_text(rng, 80)
    # Synthetic low-quality, duplicate and contaminated documents.
    bad_texts = {
        100: generate_text(rng, 900).replace(" ", "### "),
        101: clean_texts[1],
        102: apply_random_edits(rng, clean_texts[2], 2),
        103: f"{unique_text} {passage}",
        104: passage,
        105: f"{generate_text(rng, 100)} {apply_random_edits(rng, benchmark_text, 3)}",
    }
    labels_df = create_df(
        spark, [(n, 1) for n in range(50)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = create_df(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = edge_case_texts() | clean_texts | bad_texts
    docs_df = create_dirty_documents(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    dropped_ids = {}
    remaining_ids = texts.keys()
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs_df.dtypes == expected_dtypes
        retained_docs = collect_by_doc_id(docs_df)
        dropped_ids[name], remaining_ids = (
            remaining_ids - retained_docs.keys(),
            retained_docs.keys(),
        )
    assert dropped_ids == {
        "quality_rules": {100, *edge_case_texts()} - {2**62},
        "near_dedup": {101, 102},
        "suffix_dedup": {104},
        "decontamination": {105},
    }
    assert (retained_docs[103]["text"], retained_docs[103]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert {n: retained_docs[n]["text"] for n in clean_texts} == clean_texts

    token_ids = {doc_id: [] for doc_id in retained_docs}
    for piece in collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("start")
    ):
        token_ids[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert all(
        tokenizer.decode(token_ids[n][:-1]) == row["text"]
        for n, row in retained_docs.items()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, sample_dir, name, stage):
    assert stage(spark, documents(spark, {}), sample_dir).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS).to_pylist()
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(
    "query, name, end_id",
    [
        (queries.packed_pieces, "byte_bpe_50k.json", 1),
        (queries.stored_token_ids, "word_bpe_49k.json", 2),
    ],
)
def test_checksums_match_tokenizer_output(spark, sample_dir, query, name, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    token_ids = {
        row["doc_id"]: [
            *tokenizer.encode(row["text"], add_special_tokens=False).ids,
            end_id,
        ]
        for row in read_rows(sample_dir, "documents")
    }
    token_count = 0
    for row in collect_rows(query(spark, sample_dir)):
        doc_tokens = token_ids[row["doc_id"]]
        row_tokens = (
            doc_tokens[row["start"] :][: row["length"]]
            if "length" in row
            else doc_tokens
        )
        assert row["ids_crc32"] == zlib.crc32(np.array(row_tokens, "<u4"))
        token_count += len(row_tokens)
    assert token_count == sum(map(len, token_ids.values()))


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, large_sample_dir, query, label
):
    labels_df = queries.load(spark, large_sample_dir, "labels")
    held_out_df = (
        query(spark, large_sample_dir).filter("held_out").join(labels_df, "doc_id")
    )
    is_correct = (col("predicted") == col(label)).cast("int")
    recalls = dict(held_out_df.groupBy(label).agg(avg(is_correct)).collect())
    assert min(recalls[0], recalls[1]) > 0.9
