"""Byte-level BPE encoding and decoding of text columns.

Every match of the split pattern (a piece) is encoded on its own, in two tiers:

1. a minimal perfect hash over the vocabulary resolves pieces that are a token as they stand;
2. other pieces start as single bytes, kept as a linked list; a heap yields the adjacent pair with the
   lowest rank, the leftmost of equals, until no pair is in the vocabulary.

The vocabulary file is read once, by the process that builds the plan, and broadcast: it is a model of
fixed size. Each Python worker has one copy, which also keeps the ids of pieces it has seen from task to
task, in a fixed amount of memory.

Null texts give no ids, as empty texts do; repeated rows get equal results, and an empty table stays empty. Texts are encoded whole; ids outside the vocabulary fail the job.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Memory in bytes that a worker spends on pieces it has seen, what each takes besides its text and ids, and the longest.
REMEMBERED_BYTES = 48_000_000
_OVERHEAD = 200
REMEMBERED_LENGTH = 48

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15


def read_ranks(path: str) -> list[bytes]:
    """Tokens in id order from a rank file: one base64 token and its rank per line, ranks from 0 without gaps."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash: each of n distinct keys has its own slot among n.

    Keys are dealt into small buckets. The largest buckets go first; each gets the first displacement that
    sends all its keys to free slots. Buckets of one key take the slots that are left, written as ``-slot - 1``.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = max(1, len(keys))
        self.buckets = n
        members: dict[int, list[tuple[int, int]]] = {}
        for index, key in enumerate(keys):
            value = xxhash.xxh3_64_intdigest(key)
            members.setdefault(value % self.buckets, []).append((value, index))
        self.displacements = [0] * self.buckets
        self.indexes = [-1] * n
        single = []
        for bucket, items in sorted(members.items(), key=lambda item: (-len(item[1]), item[0])):
            if len(items) == 1:
                single.append((bucket, items[0][1]))
                continue
            displacement = 0
            while True:
                slots = {self._slot(value, displacement) for value, _ in items}
                if len(slots) == len(items) and all(self.indexes[slot] < 0 for slot in slots):
                    break
                displacement += 1
            self.displacements[bucket] = displacement
            for value, index in items:
                self.indexes[self._slot(value, displacement)] = index
        free = (slot for slot, index in enumerate(self.indexes) if index < 0)
        for (bucket, index), slot in zip(single, free, strict=False):
            self.displacements[bucket] = -slot - 1
            self.indexes[slot] = index

    def _slot(self, value: int, displacement: int) -> int:
        return ((value ^ (displacement * _STEP & _MASK)) >> 13) % self.size

    def find(self, key: bytes) -> int:
        """Index of ``key``; for any other bytes, the index of some key or -1. The caller compares."""
        value = xxhash.xxh3_64_intdigest(key)
        displacement = self.displacements[value % self.buckets]
        return self.indexes[-displacement - 1 if displacement < 0 else self._slot(value, displacement)]


class PieceEncoder(dict):
    """Maps a piece to its ids, as little-endian 32-bit integers."""

    def __init__(self, tokens: list[bytes], lookup: PerfectHash):
        super().__init__()
        self.tokens = tokens
        self.lookup = lookup
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.used = 0

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        index = self.lookup.find(raw)
        ids = [index] if index >= 0 and self.tokens[index] == raw else self.merge(raw)
        packed = np.array(ids, dtype="<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self.used += len(raw) + len(packed) + _OVERHEAD
            if self.used > REMEMBERED_BYTES:
                self.clear()
                self.used = 0
            self[piece] = packed
        return packed

    def merge(self, raw: bytes) -> list[int]:
        """Ids of a piece that is no token itself."""
        ranks, n = self.ranks, len(raw)
        after = list(range(1, n + 1))  # where the part that starts here ends, and the next one starts
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(raw[i : i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = after[start]
            if middle < 0 or middle >= n or after[middle] != end:
                continue  # one of the two parts has grown or gone
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                rank = ranks.get(raw[start : after[end]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, after[end]))
            if start > 0:
                left = before[start]
                rank = ranks.get(raw[left:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, left, end))
        ids, start = [], 0
        while start < n:
            ids.append(ranks[raw[start : after[start]]])
            start = after[start]
        return ids


class ByteBpe:
    """Encodes and decodes columns with one vocabulary and split pattern."""

    def __init__(self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN):
        tokens = read_ranks(ranks_path)
        self._pieces = spark.sparkContext.broadcast(PieceEncoder(tokens, PerfectHash(tokens)))
        self._pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """The text's token ids, as an array of integers."""
        shared, pattern = self._pieces, self._pattern

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pieces, split = shared.value, regex.compile(pattern)
            for texts in batches:
                packed = [b"".join(map(pieces.__getitem__, split.findall(text.as_py() or ""))) for text in texts]
                offsets = np.cumsum([0, *map(len, packed)]) // 4
                ids = np.frombuffer(b"".join(packed), dtype="<i4")
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

        return token_ids(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for; a text's own UTF-8 bytes if the ids are all of its ids."""
        shared = self._pieces

        @F.arrow_udf("binary")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = np.array([*shared.value.tokens, None], dtype=object)[:-1]
            for lists in batches:
                values, bounds = tokens[lists.values.to_numpy()], lists.offsets.to_numpy()
                joined = [b"".join(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.array(joined, pa.binary())

        return decoded(ids)


def encode_documents(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """``docs`` with the token ids of a text column as one more column, which replaces any of that name."""
    return docs.withColumn(ids, ByteBpe(docs.sparkSession, ranks_path, pattern).encode(F.col(text)))
