"""Packed sequences and token stores contain exactly the token IDs the tokenizer produces."""

from __future__ import annotations

from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from keyferry.llm.packing import assemble_sequences, pack_documents
from keyferry.llm.token_store import CompressionConfig, TokenStore, write_token_store
from keyferry.llm.tokenizing import ChunkEncoder, DocumentEncoder, tokenizer_file
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    edge_case_texts,
    generate_text,
    create_dirty_documents,
)
from tests.support.compare import collect_rows

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x1c \u0085   　̸́'.,!<=|#1Σé😀語",
    *[
        "  ",
        " ",
        " ",
        "it",
        "'s",
        "'LL",
        "Word",
        "42",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
]


def expected_ids(tokenizer_name: str, texts: dict, end_id: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in texts.items()
    }


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = Random(1)
    return edge_case_texts() | {
        3 * n: generate_text(rng, rng.randrange(60)) for n in range(400)
    }


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL, "with a prefix space"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(
        tokenizer_file(name if name.endswith("json") else BYTE_LEVEL)
    )
    if not name.endswith("json"):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoder = ChunkEncoder(tokenizer.to_str(), most_chunks=50)
    rng = Random(2)
    for _ in range(5):
        batch = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)
        ]
        token_ids, offsets = encoder.encode(pa.array(batch))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_packing_fills_sequences_and_preserves_documents(spark, texts):
    encoder = DocumentEncoder.load(spark, tokenizer_file(BYTE_LEVEL), end_id=1)
    pieces_df = pack_documents(
        create_dirty_documents(spark, texts), encoder, sequence_length=64
    )
    sequences = collect_rows(
        assemble_sequences(pieces_df, 64, pad_id=70_000).orderBy("sequence_id")
    )

    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    assert {row["n_tokens"] for row in sequences[:-1]} == {64}
    actual = {doc_id: [] for doc_id in texts}
    for sequence in sequences:
        token_ids = unpack_token_ids(sequence["ids"])
        offset = 0
        for piece in sequence["boundaries"]:
            assert (piece["offset"], piece["start"]) == (
                offset,
                len(actual[piece["doc_id"]]),
            )
            actual[piece["doc_id"]] += token_ids[offset : offset + piece["length"]]
            offset += piece["length"]
        assert token_ids[offset:] == [70_000] * (64 - offset)
    assert actual == expected_ids(BYTE_LEVEL, texts, 1)
    assert all(
        row["doc_tokens"] == len(actual[row["doc_id"]])
        for row in collect_rows(pieces_df)
    )


@pytest.mark.parametrize("end_id", [2, 100_000])
def test_token_store_round_trips_documents_in_order(spark, texts, tmp_path, end_id):
    encoder = DocumentEncoder.load(spark, tokenizer_file(WORD_LEVEL), end_id)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_store(
        create_dirty_documents(session, texts), encoder, f"{tmp_path}/a 100% store"
    )
    store = TokenStore.open(f"{tmp_path}/a 100% store")
    assert len(store.shards) > 1 and store.dictionary

    expected = dict(sorted(expected_ids(WORD_LEVEL, texts, end_id).items()))
    start_offsets = dict(
        zip(expected, accumulate(map(len, expected.values()), initial=0))
    )
    actual = collect_by_doc_id(store.read(spark))
    assert {
        doc_id: unpack_token_ids(row["ids"]) for doc_id, row in actual.items()
    } == expected
    assert {doc_id: row["start"] for doc_id, row in actual.items()} == start_offsets
    assert {doc_id: store.fetch(doc_id).tolist() for doc_id in texts} == expected
    for unknown_id in (-(2**63), 1, 2**62 + 1):
        with pytest.raises(KeyError):
            store.fetch(unknown_id)


def test_dictionary_compresses_short_documents_and_corruption_is_detected(
    spark, texts, tmp_path
):
    encoder = DocumentEncoder.load(spark, tokenizer_file(WORD_LEVEL), end_id=2)
    short_docs_df = documents(spark, texts).filter("doc_id BETWEEN 0 AND 9999")
    store = write_token_store(short_docs_df, encoder, f"{tmp_path}/with")
    no_dict_store = write_token_store(
        short_docs_df,
        encoder,
        f"{tmp_path}/plain",
        CompressionConfig(sample_documents=0),
    )
    assert store.shards[0].n_bytes < 0.85 * no_dict_store.shards[0].n_bytes
    assert no_dict_store.fetch(3).tolist() == store.fetch(3).tolist()
    with pytest.raises(FileExistsError):
        write_token_store(short_docs_df, encoder, f"{tmp_path}/with")

    # Simulate corruption by zeroing the last four bytes of the shard.
    shard_path = Path(f"{tmp_path}/with/{store.shards[0].name}.bin")
    shard_path.write_bytes(shard_path.read_bytes()[:-4] + b"\0\0\0\0")
    with pytest.raises(zstandard.ZstdError):
        store.fetch(1197)
    Path(f"{tmp_path}/with/dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="another dictionary"):
        TokenStore.open(store.path)


def test_empty_input_produces_no_pieces_or_shards(spark, tmp_path):
    encoder = DocumentEncoder.load(spark, tokenizer_file(BYTE_LEVEL), end_id=1)
    assert pack_documents(documents(spark, {}), encoder).isEmpty()
    write_token_store(documents(spark, {}), encoder, str(tmp_path))
    assert TokenStore.open(str(tmp_path)).read(spark).isEmpty()
