"""Tests that exact and modified benchmark items are detected without flagging clean documents."""

from __future__ import annotations

from random import Random

import pytest

from keyferry.llm.decontamination import find_leaks, flag_contaminated
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
)
from tests.support.compare import collect_sorted_tuples
from tests.support.rows import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
UNCONTAMINATED_RESULT = {
    "contaminated": False,
    "n_items": 0,
    "item_id": None,
    "similarity": 0.0,
}


def test_flags_only_copies_edits_and_excerpts(spark):
    rng = Random(8)
    items = [generate_text(rng, length) for length in (14, 40, 40, 200, 30, 30, 5)]
    edge_case_items = [
        (90, items[0].upper()),
        (91, None),
        (92, ""),
        (None, generate_text(rng, 20)),
    ]
    benchmark_df = create_df(
        spark,
        [*enumerate(items), *enumerate(items), *edge_case_items],
        BENCHMARK_SCHEMA,
    )
    leaks = {
        1: (0, items[0]),
        2: (1, "“" + items[1].upper().replace(" ", ",\n") + "”"),
        3: (2, apply_random_edits(rng, items[2], 9)),
        4: (3, " ".join(items[3].split()[100:125])),
        5: (4, f"{items[5]} {items[4]} {items[4]}"),
        6: (6, items[6]),
        **dict.fromkeys(range(200, 300), (1, items[1])),
    }
    clean = edge_case_texts() | {n: generate_text(rng, 300) for n in range(10, 200)}
    clean |= {7: " ".join(items[3].split()[:7]), 8: " ".join(items[2].split()[::-1])}
    contaminated = {
        n: f"{generate_text(rng, n)} {leak} {generate_text(rng, 50)}"
        for n, (_, leak) in leaks.items()
    }

    result = collect_by_doc_id(
        flag_contaminated(
            create_dirty_documents(spark, clean | contaminated), benchmark_df
        )
    )
    assert {n: result.pop(n) for n in clean} == dict.fromkeys(
        clean, UNCONTAMINATED_RESULT
    )
    assert {n: row["item_id"] for n, row in result.items()} == {
        n: i for n, (i, _) in leaks.items()
    }
    assert (result[2]["similarity"], result[5]["n_items"]) == (1.0, 2)
    assert 0.4 < result[3]["similarity"] < 0.9


def test_find_leaks_reports_word_offsets(spark):
    rng = Random(9)
    item = generate_text(rng, 20)
    texts = {1: f"{generate_text(rng, 500)} {item} {generate_text(rng, 9)}", 2: item}
    benchmark_df = create_df(spark, [("quiz-1", item)], "item_id string, text string")
    result = collect_sorted_tuples(find_leaks(documents(spark, texts), benchmark_df))
    assert result == [(1, "quiz-1", 1.0, 500, 520), (2, "quiz-1", 1.0, 0, 20)]


def test_detects_passage_or_template_shared_by_many_items(spark):
    rng = Random(10)
    passage = generate_text(rng, 200)
    template = [generate_text(rng, 12) for _ in range(4)]

    def build_passage_item(n: int) -> str:
        question = [f"question{n}x{i}" for i in range(10)]
        return " ".join([*question[: n % 7], passage, *question[n % 7 :]])

    def fill_template(n: int) -> str:
        return " ".join(f"{part} {10 * n + i}" for i, part in enumerate(template))

    items = {n: build_passage_item(n) for n in range(30)} | {
        n: fill_template(n) for n in range(30, 60)
    }
    clean = {n: generate_text(rng, 300) for n in range(10, 100)}
    contaminated = {
        1: f"{generate_text(rng, 70)} {passage} {generate_text(rng, 9)}",
        2: fill_template(99),
        3: items[17],
    }
    benchmark_df = create_df(spark, items.items(), BENCHMARK_SCHEMA)

    result = collect_by_doc_id(
        flag_contaminated(documents(spark, clean | contaminated), benchmark_df)
    )
    assert {n: result.pop(n) for n in clean} == dict.fromkeys(
        clean, UNCONTAMINATED_RESULT
    )
    assert {
        n: (row["n_items"], row["item_id"], row["similarity"])
        for n, row in result.items()
    } == {
        1: (30, 0, 200 / 210),
        2: (30, 30, 46.5 / 52),
        3: (30, 17, 1.0),
    }


def test_short_item_matches_only_when_complete_and_distinctive(spark):
    rng = Random(13)
    # The items are synthetic. The last one consists of the corpus's most frequent words.
    items = {
        1: "which moon of quorn hides seven geysers",
        2: "zebulon quixotry",
        3: "ka lo mi",
    }
    clean = {n: generate_text(rng, 300) for n in range(10, 200)}
    clean |= {
        3: items[3],
        4: items[1].replace("seven", "nine"),
        5: items[1].removeprefix("which"),
    }
    contaminated = {
        n: f"{generate_text(rng, 40)} {items[n].title()}? {generate_text(rng, 40)}"
        for n in (1, 2)
    }
    leaks_df = find_leaks(
        documents(spark, clean | contaminated),
        create_df(spark, items.items(), BENCHMARK_SCHEMA),
    )
    assert collect_sorted_tuples(leaks_df) == [(1, 1, 1.0, 40, 47), (2, 2, 1.0, 40, 42)]


@pytest.mark.parametrize(
    "texts, items", [({}, [(1, "word " * 20)]), ({1: "word " * 20}, [])]
)
def test_empty_corpus_or_benchmark_flags_nothing(spark, texts, items):
    result_df = flag_contaminated(
        documents(spark, texts), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert collect_by_doc_id(result_df) == dict.fromkeys(texts, UNCONTAMINATED_RESULT)
