"""Tests that document, paragraph and passage deduplication match brute-force results."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from keyferry.llm import corpus
from keyferry.llm.bundles import BucketPartitioner, columns_to_records, unpack_records
from keyferry.llm.minhash import Banding, TensoredBanding
from keyferry.llm.near_duplicates import find_near_duplicates
from keyferry.llm.paragraph_dedup import (
    ParagraphDedupConfig,
    cluster_paragraphs,
    remove_repeated_paragraphs,
)
from keyferry.llm.similarity import similarity_components
from keyferry.llm.spans import remove_spans
from keyferry.llm.suffix_dedup import (
    SuffixSamplingConfig,
    remove_repeated_passages,
    find_repeated_spans,
)
from keyferry.llm.tasks import StepMaterializer
from keyferry.session import temporary_settings
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
    words_of,
)
from tests.support.compare import collect_rows, collect_sorted_tuples
from tests.support.rows import create_df


def shingles(text: str | None, size: int) -> set[tuple]:
    words = words_of(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def label_connected_components(shingle_sets: dict) -> dict:
    labels = {node: node for node in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted([labels[left], labels[right]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def generate_duplicate_texts(seed: int) -> dict[int, str]:
    """Generate copies, near duplicates around the threshold, an edit chain and a shared passage."""
    rng = Random(seed)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *[generate_text(rng, 70)] * 40,
        *(apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(60)),
        *(f"{generate_text(rng, rng.randrange(40))} {passage}" for _ in range(40)),
        *(generate_text(rng, rng.randrange(200)) for _ in range(30)),
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def removed_positions(row: dict) -> set[int]:
    return {
        i for span in row["removed_spans"] for i in range(span["start"], span["end"])
    }


def test_tensored_banding_needs_fewer_minhashes_for_same_keys_and_recall():
    tensored = TensoredBanding.tuned(2, 0.8, 1e-5)
    classic = Banding.tuned(4, 0.8, 1e-5)
    assert (tensored.bands * tensored.rows, classic.bands * classic.rows) == (30, 88)


def test_near_duplicates_match_brute_force_components(spark):
    texts = edge_case_texts() | generate_duplicate_texts(3)
    shingle_sets = {doc_id: shingles(text, 5) for doc_id, text in texts.items()}
    assert collect_by_doc_id(
        find_near_duplicates(create_dirty_documents(spark, texts))
    ) == {
        doc_id: {
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in label_connected_components(shingle_sets).items()
    }


def test_single_lsh_bucket_matches_brute_force_components(spark):
    rng = Random(4)
    shingle_sets = {
        n: set(rng.sample(range(17), rng.randrange(7, 12))) for n in range(120)
    }
    shingles_df = create_df(
        spark,
        [(n, sorted(s)) for n, s in shingle_sets.items()],
        "id long, shingles array<long>",
    )
    signatures_df = shingles_df.select(
        "id",
        F.size("shingles").alias("size"),
        xxhash64("shingles").alias("fingerprint"),
        lit([0]).alias("bands"),
    )
    with StepMaterializer(spark, "test") as materializer:
        components_df = similarity_components(
            signatures_df, Banding(1, 1), lambda _ids: shingles_df, 80, materializer
        )
        assert dict(
            collect_sorted_tuples(components_df, "id", "component")
        ) == label_connected_components(shingle_sets)


def test_finds_near_duplicates_in_large_group_mostly_below_threshold(spark):
    template = " ".join(f"form{i}" for i in range(172))

    def fill_template(person_id: int, n_words: int) -> str:
        return " ".join([template, *(f"answer{person_id}x{i}" for i in range(n_words))])

    texts = {n: fill_template(n, 24 + n % 6) for n in range(2000)}
    texts |= {2000 + n: fill_template(n, 33) for n in (7, 500, 1999)}
    duplicates_df = find_near_duplicates(documents(spark, texts)).filter("NOT kept")
    assert collect_sorted_tuples(duplicates_df, "doc_id", "component_id") == [
        (2007, 7),
        (2500, 500),
        (3999, 1999),
    ]


def test_paragraph_clusters_match_brute_force_components(spark):
    lines = list(generate_duplicate_texts(5).values())
    texts = {n: "\n\n".join(lines[n::40]) for n in range(40)}
    shingle_sets = {}
    for doc_id, text in texts.items():
        end = 0
        for line in text.split("\n"):
            start, end = end, end + len(words_of(line))
            if end > start:
                shingle_sets[doc_id, start, end] = shingles(line, 5)

    clusters_df = cluster_paragraphs(
        documents(spark, texts), ParagraphDedupConfig(miss_rate=1e-6)
    )
    result = {
        tuple(span): tuple(first_span.values())
        for *span, first_span in collect_sorted_tuples(clusters_df)
    }
    assert result == label_connected_components(shingle_sets)


def test_removes_only_near_duplicate_paragraphs_and_copied_passages(spark):
    rng = Random(6)
    paragraph = generate_text(rng, 150)
    passage = generate_text(rng, 51)
    boilerplate = generate_text(rng, 12)
    unique = [generate_text(rng, 90) for _ in range(7)]
    base_texts = edge_case_texts() | {
        1: f"{unique[0]}\n{paragraph}\n{unique[1]} {passage}\n{boilerplate}",
        4: f"{boilerplate}\n{unique[6]}",
    }
    texts_with_copies = {
        2: f"{unique[2]}\n{apply_random_edits(rng, paragraph, 2)}\n{unique[3]}",
        3: f"{unique[4]} {passage} {unique[5]}",
    }
    result = collect_by_doc_id(
        remove_repeated_paragraphs(
            create_dirty_documents(spark, base_texts | texts_with_copies)
        )
    )
    assert result.pop(2)["text"] == f"{unique[2]}\n{unique[3]}"
    removed = removed_positions(result.pop(3))
    assert removed == set(range(90, 141))
    remaining = {doc_id: row["text"] for doc_id, row in result.items()}
    expected_changes = {-4: "", -2: "again ", 4: unique[6]}
    assert (
        remaining
        == {doc_id: text or "" for doc_id, text in base_texts.items()}
        | expected_changes
    )


def test_removes_duplicate_lines_of_any_length(spark):
    rng = Random(12)
    lines = [generate_text(rng, n_words) for n_words in (21, 16, 10, 4, 1)]
    texts = {
        0: "\n".join(lines),
        1: f"{lines[1]}\n{lines[0]}",
        2: f"{lines[0]} more\nend",
    }
    texts |= {10 + n: f"above{n}\n{line}\nbelow{n}" for n, line in enumerate(lines)}
    result = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))
    assert [result[doc_id]["removed_words"] for doc_id in texts] == [
        0,
        37,
        22,
        21,
        16,
        10,
        4,
        1,
    ]
    remaining = [result[doc_id]["text"] for doc_id in texts]
    assert remaining == [
        texts[0],
        "",
        "end",
        *(f"above{n}\nbelow{n}" for n in range(5)),
    ]


def test_removes_entire_copied_passage_across_and_within_documents(spark):
    rng = Random(11)
    passage = generate_text(rng, 60)
    intra_doc_passage = generate_text(rng, 55)
    unique = generate_text(rng, 90)
    first_half = " ".join(passage.split()[:30])
    middle = " ".join(passage.split()[10:47])
    texts = {
        1: f"a1 {middle} b1",
        2: f"a2 {first_half} b2",
        3: f"a3 {passage} b3",
        4: f"{unique} {passage.replace('k', 'K')} b4",
        5: f"a5 {intra_doc_passage} b5 {intra_doc_passage} c5",
    }
    result = collect_by_doc_id(remove_repeated_paragraphs(documents(spark, texts)))
    removed_counts = {doc_id: row["removed_words"] for doc_id, row in result.items()}
    assert removed_counts == {1: 0, 2: 0, 3: 47, 4: 60, 5: 55}
    assert (result[4]["text"], result[5]["text"]) == (
        f"{unique} b4",
        f"a5 {intra_doc_passage} b5 c5",
    )


@pytest.mark.parametrize(
    "sampling",
    [
        SuffixSamplingConfig(),
        SuffixSamplingConfig(12, 3, bucket_suffixes=8),
        SuffixSamplingConfig(9, 9),
    ],
)
def test_removes_exactly_the_previously_seen_passages(spark, sampling):
    rng = Random(7)
    small_vocab_texts = {
        1000 + n: " ".join(rng.choices("ab", k=150)) for n in range(12)
    }
    texts = edge_case_texts() | generate_duplicate_texts(7) | small_vocab_texts
    result = collect_by_doc_id(
        remove_repeated_passages(create_dirty_documents(spark, texts), sampling)
    )
    assert result.keys() == texts.keys()

    seen, size = set(), sampling.passage_words
    for doc_id, row in sorted(result.items()):
        words, duplicate_positions = words_of(texts[doc_id]), set()
        for i in range(len(words) - size + 1):
            if (passage := tuple(words[i : i + size])) in seen:
                duplicate_positions.update(range(i, i + size))
            seen.add(passage)
        assert removed_positions(row) == duplicate_positions
        assert (row["n_words"], row["removed_words"]) == (
            len(words),
            len(duplicate_positions),
        )
        assert words_of(row["text"]) == [
            w for i, w in enumerate(words) if i not in duplicate_positions
        ]
        assert duplicate_positions or row["text"] == (texts[doc_id] or "")


def test_long_duplicate_passage_yields_single_span(spark):
    text = generate_text(Random(13), 3000)
    spans_df = find_repeated_spans(
        documents(spark, {1: text, 2: f"before {text}"}), SuffixSamplingConfig()
    )
    assert collect_sorted_tuples(spans_df, "doc_id", "start", "end") == [(2, 1, 3001)]


def test_keeps_first_occurrence_when_duplicates_are_in_another_partition(spark):
    passage = generate_text(Random(14), 60)
    duplicates_df = documents(spark, dict.fromkeys(range(1, 700), passage)).coalesce(1)
    spans_df = find_repeated_spans(
        duplicates_df.union(documents(spark, {0: passage})), SuffixSamplingConfig()
    )
    assert set(collect_sorted_tuples(spans_df, "doc_id")) == {
        (doc_id,) for doc_id in range(1, 700)
    }
    assert set(
        collect_sorted_tuples(remove_spans(duplicates_df, spans_df), "text")
    ) == {("",)}


def test_texts_without_duplicates_are_not_shuffled(spark, monkeypatch, capsys):
    original_materialize = StepMaterializer.materialize

    def run_and_explain(df):
        df.collect()
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        StepMaterializer,
        "materialize",
        lambda self, df: original_materialize(self, run_and_explain(df)),
    )
    rng = Random(15)
    texts = [generate_text(rng, 1000) for _ in range(300)]
    docs_df = create_df(spark, enumerate(texts + texts[:5]), "doc_id long, text string")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = collect_by_doc_id(run_and_explain(remove_repeated_passages(docs_df)))
    assert [row["text"] for _, row in sorted(result.items())] == texts + [""] * 5

    stage_sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", capsys.readouterr().out
    )
    shuffle_bytes = sum(
        float(size) * 1024 ** "BKM".index(unit) for size, unit in stage_sizes
    )
    assert 0 < shuffle_bytes < sum(map(len, texts))


@pytest.mark.parametrize("n_slots", [1, 16, corpus.MOST_BROADCAST_IDS])
def test_returns_each_document_once_regardless_of_id_filter_size(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", n_slots)
    doc_ids = [None, *range(-400, 400)]
    span_doc_ids = range(-600, 600, 3)
    docs_df = create_df(
        spark, [(doc_id, "a b") for doc_id in doc_ids], "doc_id int, text string"
    )
    spans_df = create_df(
        spark,
        [(n, 0, 1) for n in (None, *span_doc_ids, *span_doc_ids)],
        "doc_id long, start int, end int",
    )
    remaining = {
        doc_id: row["text"]
        for doc_id, row in collect_by_doc_id(remove_spans(docs_df, spans_df)).items()
    }
    assert remaining == {
        doc_id: "b" if doc_id in span_doc_ids else "a b" for doc_id in doc_ids
    }


def test_band_keys_are_shuffled_once_and_never_joined(spark, capsys):
    rows = [(n, [n, -1 if n < 500 else -n, 10_000 + n // 2]) for n in range(601)]
    signatures_df = create_df(spark, rows, "id long, bands array<long>").coalesce(2)
    collisions_df = Banding(3, 1).collisions(signatures_df)
    collisions_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    expected = [(n, -1) for n in range(500)] + [
        (n, 10_000 + n // 2) for n in range(600)
    ]
    assert sorted(collect_sorted_tuples(collisions_df, "id", "key")) == sorted(expected)


@pytest.mark.parametrize("n_buckets", [4096, 10**7])
def test_hot_key_is_split_across_buckets_without_singletons(n_buckets):
    dtype = np.dtype([("key", np.int64)])
    records = columns_to_records(dtype, {"key": np.full(20_001, 7)})
    (bundles,) = BucketPartitioner(n_buckets).by_frequent("key", [records])
    _, sizes = unpack_records(bundles["records"], dtype)
    assert sizes.sum() == 20_001 and sizes.min() >= 2 and sizes.max() < 400


def test_remove_spans_preserves_line_endings_of_remaining_text(spark):
    expected_by_span = {
        (0, 1): "b\nc d\ne f\n",
        (1, 2): "é\nc d\ne f\n",
        (2, 4): "é b\ne f\n",
        (1, 5): "é f\n",
        (5, 6): "é b\nc d\ne\n",
        (0, 6): "",
    }
    docs_df = documents(
        spark, dict.fromkeys(range(len(expected_by_span)), "é b\nc d\ne f\n")
    )
    rows = [(doc_id, *span) for doc_id, span in enumerate(expected_by_span)]
    spans_df = create_df(spark, rows, "doc_id long, start int, end int")
    remaining = collect_rows(remove_spans(docs_df, spans_df).orderBy("doc_id"))
    assert [row["text"] for row in remaining] == list(expected_by_span.values())


@pytest.mark.parametrize(
    "operator",
    [find_near_duplicates, remove_repeated_paragraphs, remove_repeated_passages],
)
@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, operator, texts):
    assert collect_by_doc_id(operator(documents(spark, texts))).keys() == texts.keys()
