"""Binary storage for token ids, with random access by document.

Each document is a separate zstandard frame. Short documents compress poorly on their own, so all
frames share a dictionary trained on a sample of the corpus. A store is a folder with these
files:

    dictionary.zstd   the shared dictionary; empty if the corpus is too small to train one
    shard-*.bin       the dictionary's SHA-256, then one frame of little-endian ids per document
    shard-*.idx       one `INDEX_ENTRY_DTYPE` record per document
    manifest.json     the id type, the dictionary's hash, and the shards

Documents are sorted by `doc_id`, within and across shards. The manifest is written last and lists
only the shards of completed tasks, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import bisect
import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from keyferry.llm.arrays import binary_column, lengths_to_offsets, is_run_start
from keyferry.llm.corpus import sample_ids, text_sizes, select_texts, filter_by_id_list
from keyferry.llm.tasks import Columns, map_partitions, map_texts, text_slices
from keyferry.llm.tokenizing import TOKENIZING_SLICE_BYTES, DocumentEncoder
from keyferry.sources import files

INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("byte_offset", "<i8"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)

_MANIFEST_FILE = "manifest.json"
_DICTIONARY_FILE = "dictionary.zstd"
_TOKENS_PER_READ = 1 << 20
_SHARD_SCHEMA = (
    "name string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, n_bytes long, ids binary"


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings for a token store.

    Attributes:
        level: The zstandard compression level.
        dictionary_bytes: Maximum dictionary size in bytes.
        sample_documents: Maximum number of documents used to train the dictionary.
        sample_bytes: Maximum bytes of text used to train the dictionary.
    """

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 4_000
    sample_bytes: int = 8 << 20


@dataclass(frozen=True)
class Shard:
    """Metadata for a data file and its index file."""

    name: str
    first_doc_id: int
    n_documents: int
    n_tokens: int
    n_bytes: int


@dataclass(frozen=True)
class TokenStore:
    """A token store reader. Verifies each shard's dictionary hash and each frame's checksum."""

    path: str
    id_type: str
    dictionary: bytes
    shards: tuple[Shard, ...] = ()

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open the store at a URI or an absolute local path. No Spark session is needed."""
        manifest = json.loads(_read_file(path, _MANIFEST_FILE))
        shards = tuple(Shard(**shard) for shard in manifest["shards"])
        store = cls(
            path, manifest["id_type"], _read_file(path, _DICTIONARY_FILE), shards
        )
        if store.dictionary_hash.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"{path} holds another dictionary than it was written with"
            )
        return store

    @property
    def dictionary_hash(self) -> bytes:
        """The SHA-256 digest of the dictionary."""
        return hashlib.sha256(self.dictionary).digest()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, using one task per shard.

        Returns:
            `doc_id`, `start` (the document's global token offset), `n_tokens`, `n_bytes` (its
            compressed frame size), and `ids` as little-endian uint32.
        """
        starts = lengths_to_offsets(
            np.array([shard.n_tokens for shard in self.shards], np.int64)
        )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from self._read_shard(self.shards[shard_id], starts[shard_id])

        shard_ids = spark.range(
            len(self.shards), numPartitions=max(len(self.shards), 1)
        )
        return map_partitions(shard_ids, read_shards, _DOCUMENT_SCHEMA)

    def fetch(self, doc_id: int) -> np.ndarray:
        """Read a document's token ids from one index and one frame. Raise `KeyError` if missing."""
        next_shard_id = bisect.bisect_right(
            self.shards, doc_id, key=lambda shard: shard.first_doc_id
        )
        if next_shard_id:
            index = self._index(self.shards[next_shard_id - 1])
            pos = np.searchsorted(index["doc_id"], doc_id)
            if doc_id in index["doc_id"][pos : pos + 1]:
                return self._decode(
                    self.shards[next_shard_id - 1], index[pos : pos + 1]
                )[0]
        raise KeyError(doc_id)

    def _read_shard(self, shard: Shard, start: int) -> Iterator[Columns]:
        index = self._index(shard)
        is_batch_start = is_run_start(
            lengths_to_offsets(index["n_tokens"])[:-1] // _TOKENS_PER_READ
        )
        for entries in np.split(index, np.flatnonzero(is_batch_start)[1:]):
            documents = self._decode(shard, entries)
            offsets = lengths_to_offsets(np.array([len(ids) for ids in documents]))
            yield {
                "doc_id": entries["doc_id"],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "n_bytes": entries["n_bytes"],
                "ids": binary_column(np.concatenate(documents, dtype="<u4"), offsets),
            }
            start += offsets[-1]

    def _index(self, shard: Shard) -> np.ndarray:
        return np.frombuffer(
            _read_file(self.path, f"{shard.name}.idx"), INDEX_ENTRY_DTYPE
        )

    def _decode(self, shard: Shard, entries: np.ndarray) -> list[np.ndarray]:
        """Read and decompress the token ids of consecutive documents in a shard."""
        file_system, folder = _resolve_filesystem(self.path)
        with file_system.open_input_file(f"{folder}/{shard.name}.bin") as source:
            if source.read(len(self.dictionary_hash)) != self.dictionary_hash:
                raise ValueError(f"{shard.name} was written with another dictionary")
            frames = source.read_at(
                int(entries["n_bytes"].sum()), int(entries["byte_offset"][0])
            )
        codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.dictionary)
        )
        frame_offsets = lengths_to_offsets(entries["n_bytes"]).tolist()
        return [
            np.frombuffer(codec.decompress(frames[start:end]), self.id_type)
            for start, end in zip(frame_offsets, frame_offsets[1:])
        ]


def write_token_store(
    documents: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize documents and write them to a new store at a path accessible to all executors.

    Texts are range-partitioned by `doc_id` in a single shuffle, and each task streams its
    partition to one shard. Token ids take two bytes if the vocabulary fits, otherwise four.

    A null or empty text is stored as just the end-of-document id. Long texts are stored in full,
    in one frame. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    Empty input produces a store with no shards.

    Raises:
        FileExistsError: If a store already exists at `path`. It is never overwritten.
    """
    spark = documents.sparkSession
    texts = select_texts(documents)
    id_type = "<u2" if encoder.largest_id < 1 << 16 else "<u4"
    dictionary = _train_dictionary(texts, encoder, id_type, compression)
    store = TokenStore(files.qualify_path(spark, path), id_type, dictionary)
    files.create_file_atomically(spark, f"{store.path}/{_DICTIONARY_FILE}", dictionary)

    sorted_df = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write = partial(_write_shard, store, encoder, compression.level)
    written_shards = [
        Shard(*row) for row in map_partitions(sorted_df, write, _SHARD_SCHEMA).collect()
    ]
    shards = tuple(sorted(written_shards, key=lambda shard: shard.first_doc_id))
    manifest = {
        "id_type": id_type,
        "end_id": encoder.end_id,
        "dictionary_sha256": store.dictionary_hash.hex(),
        "shards": [asdict(shard) for shard in shards],
    }
    files.create_text(
        spark, f"{store.path}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )
    return replace(store, shards=shards)


def _train_dictionary(
    texts: DataFrame,
    encoder: DocumentEncoder,
    id_type: str,
    compression: CompressionConfig,
) -> bytes:
    def serialize(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "ids": binary_column(ids.astype(id_type), offsets),
        }

    doc_ids = sample_ids(
        text_sizes(texts), compression.sample_documents, compression.sample_bytes
    )
    sample_df = map_texts(
        filter_by_id_list(texts, doc_ids), serialize, "doc_id long, ids binary"
    )
    samples = [bytes(row.ids) for row in sorted(sample_df.collect())]
    try:
        dictionary = zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        # Training fails on too little sample data, so compress without a dictionary.
        return b""
    return dictionary.as_bytes()


def _write_shard(
    store: TokenStore,
    encoder: DocumentEncoder,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    slices = text_slices(batches, TOKENIZING_SLICE_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    task = TaskContext.get()
    name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
    codec = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(store.dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_system, folder = _resolve_filesystem(store.path)
    n_documents = n_tokens = 0
    with (
        file_system.open_output_stream(f"{folder}/{name}.bin") as data,
        file_system.open_output_stream(f"{folder}/{name}.idx") as index,
    ):
        data.write(store.dictionary_hash)
        for batch in chain([first_slice], slices):
            ids, offsets = encoder.encode(batch["text"])
            frames = list(
                map(codec.compress, np.split(ids.astype(store.id_type), offsets[1:-1]))
            )
            entries = np.empty(len(batch), INDEX_ENTRY_DTYPE)
            entries["doc_id"], entries["n_tokens"] = batch[
                "doc_id"
            ].to_numpy(), np.diff(offsets)
            entries["n_bytes"] = list(map(len, frames))
            entries["byte_offset"] = (
                data.tell() + lengths_to_offsets(entries["n_bytes"])[:-1]
            )
            data.write(b"".join(frames))
            index.write(entries.tobytes())
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(ids)
        shard = Shard(
            name, first_slice["doc_id"][0].as_py(), n_documents, n_tokens, data.tell()
        )
    yield {field: [value] for field, value in asdict(shard).items()}


def _read_file(path: str, name: str) -> bytes:
    file_system, folder = _resolve_filesystem(path)
    with file_system.open_input_file(f"{folder}/{name}") as source:
        return source.read()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not URL-encoded, to an Arrow file system and folder."""
    uri = f"file:{path}" if path.startswith("/") else path.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(quote(uri, safe="/:@"))
