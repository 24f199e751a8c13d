"""Look up the corpus-wide counts of the keys in each block of a corpus.

Logically this is a group-by followed by a join back, with several keys per token. As Spark rows,
the keys would be many times larger than the corpus, so they are shuffled as compressed arrays of
sorted hashes. Each block sends one request per key range, which sums the counts and responds in
the same key order. A key is sent once per block regardless of its frequency, and hashing
distributes the keys evenly across ranges.

With a very large number of ranges, requests would become tiny. They are then routed through
relays, each of which merges the requests of several blocks for one wide range and forwards them
to its subranges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from keyferry.llm.arrays import mix64, lengths_to_offsets, is_run_start
from keyferry.llm.tasks import Columns, StepMaterializer, map_groups

REQUEST_SCHEMA = "asker long, group long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, part long, totals binary"


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit integers by byte plane, so unused high bytes take almost no space."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decompress integers that were compressed with `pack`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view(dtype).ravel()


@dataclass(frozen=True)
class Routing:
    """Routes keys to their range in `hops` steps, each splitting a range into `fan_out` parts."""

    fan_out: int
    hops: int
    hop: int = 1

    @classmethod
    def for_keys(cls, n_keys: int, keys_per_group: int, max_fan_out: int) -> Routing:
        """Return the routing with the fewest hops that caps tasks near `keys_per_group` keys."""
        n_groups = max(math.ceil(n_keys / keys_per_group), 1)
        hops = max(math.ceil(math.log(n_groups, max_fan_out)), 1)
        return cls(math.ceil(n_groups ** (1 / hops)), hops)

    def questions(
        self, requester_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> Columns:
        """Build `REQUEST_SCHEMA` rows from distinct, ascending uint64 keys and their counts."""
        n_ranges = self.fan_out**self.hop
        n_relays = self.fan_out ** (self.hops - self.hop)
        key_range = ((keys >> 32) * np.uint64(n_ranges) >> 32).view(np.int64)
        starts = np.flatnonzero(is_run_start(key_range))
        relay_id = int(mix64(np.array([requester_id]))[0]) % n_relays
        deltas = (
            np.diff(part, prepend=np.uint64(0)) for part in np.split(keys, starts)[1:]
        )
        return {
            "asker": np.full(len(starts), requester_id),
            "group": key_range[starts] * n_relays + relay_id,
            "keys": list(map(pack, deltas)),
            "counts": list(map(pack, np.split(counts, starts)[1:])),
        }


def answer(
    questions: DataFrame, routing: Routing, materializer: StepMaterializer
) -> DataFrame:
    """Materialize responses (`asker`, `part`, `totals`) for `read_totals` to read per requester."""
    if routing.hop < routing.hops:
        questions = materializer.materialize(questions)
        onward = replace(routing, hop=routing.hop + 1)
        relayed = map_groups(
            questions, "group", partial(_forward_requests, onward), REQUEST_SCHEMA
        )
        responses = answer(relayed, onward, materializer).withColumnRenamed(
            "asker", "group"
        )
        questions = questions.unionByName(responses, allowMissingColumns=True)
    return materializer.materialize(
        map_groups(questions, "group", _build_responses, _RESPONSE_SCHEMA)
    )


def read_totals(rows: pa.Table) -> np.ndarray:
    """Return the totals for one requester's keys in request order, ignoring non-response rows."""
    responses = rows.select(["part", "totals"]).drop_null().sort_by("part")
    return np.concatenate(
        [np.zeros(0, np.int64), *map(unpack, responses["totals"].to_pylist())]
    )


def _merge_requests(
    questions: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the keys."""
    request_keys = [
        np.cumsum(unpack(deltas, np.uint64)) for deltas in questions["keys"].to_pylist()
    ]
    split_points = lengths_to_offsets(np.array(list(map(len, request_keys))))[1:-1]
    keys, key_indices = np.unique(np.concatenate(request_keys), return_inverse=True)
    sums = np.zeros(len(keys), np.int64)
    key_indices = np.split(key_indices, split_points)
    for indices, counts in zip(key_indices, questions["counts"].to_pylist()):
        sums[indices] += unpack(counts)
    return keys, sums, key_indices


def _forward_requests(onward: Routing, questions: pa.Table) -> Columns:
    keys, sums, _ = _merge_requests(questions)
    return onward.questions(questions["group"][0].as_py(), keys, sums)


def _build_responses(rows: pa.Table) -> Columns:
    requests = rows.filter(pc.is_valid(rows["keys"]))
    _, sums, key_indices = _merge_requests(requests)
    totals = read_totals(rows) if "totals" in rows.column_names else sums
    return {
        "asker": requests["asker"].to_numpy(),
        "part": requests["group"].to_numpy(),
        "totals": [pack(totals[indices]) for indices in key_indices],
    }
