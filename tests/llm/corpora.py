"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import collect_rows
from tests.support.rows import create_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo ber dan fel gor hin jus pé ñu".split()

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "id key count size score kept start end row part ids item item_id listed bucket label "
    "component held_out wanted_id n_words removed_words trusted toxic document cut a.b"
).split()


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random text in which short words recur frequently."""
    syllable_counts = rng.choices([1, 2, 3], k=n_words)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=count)) for count in syllable_counts
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with random words replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(n_edits):
        index, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[index : index + n_removed] = [f"edit{rng.randrange(10**6)}"] * n_added
    return " ".join(words)


def edge_case_texts() -> dict[int, str | None]:
    """Return null, empty, blank, tiny, repetitive, long and non-ASCII texts with extreme IDs."""
    rng = Random(0)
    return {
        -(2**62): None,
        -7: "",
        -6: " \t\r\n\x0b\x0c ",
        -5: "one",
        -4: "ONE",
        -3: "a\x00b c   d\u0085e 😀 Straße ÀÉ İ ΑΣ it's <|endoftext|>  x\r\n\r\nx\r\n",
        -2: "again " * 300,
        -1: "x" * 30_000,
        2**62: "\n".join(generate_text(rng, 400) for _ in range(60)),
    }


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a DataFrame of documents with three partitions."""
    return create_df(spark, texts.items(), "doc_id bigint, text string").repartition(3)


def create_dirty_documents(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Like `documents`, but add duplicate rows and IDs, a null ID, and colliding column names."""
    duplicates = list(texts.items())[::3]
    rows = [
        *texts.items(),
        *duplicates,
        *((doc_id, None) for doc_id, _ in duplicates),
        (None, "no id"),
    ]
    df = create_df(spark, rows, "doc_id bigint, text string").repartition(3)
    extra_columns = [
        lit(None).cast("map<int,int>").alias(name) for name in CLASHING_COLUMNS
    ]
    return df.select("*", *extra_columns)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the IDs are unique."""
    rows = collect_rows(df)
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row.pop("doc_id"): row for row in rows}
