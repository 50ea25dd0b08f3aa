"""Token ids of a corpus in compressed files.

Ids are coded with one canonical Huffman code, made from their counts in the whole corpus, with codes of at
most ``MAX_BITS`` bits. A file row is a block: the code bits of some consecutive documents, which can be
decoded without any other block, with the bit offset of every ``SEGMENT``-th id of a document. Documents stand
in ascending order of their id column, over all files together.

Layout below the output path: ``blocks`` (Parquet; ``part`` and ``block`` give the order) and ``code`` (Parquet; the
code length of each id). Lengths alone determine a canonical code.

Null texts are written as empty ones. Rows with equal ids are all kept; which of them comes first is not fixed.
Null ids come first. An empty table gives files without blocks.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creatorlens.llm.scratch import written

MAX_BITS = 18
SEGMENT = 128
BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
PART_IDS = 1 << 23
REMEMBERED_WORDS = 900_000

_BLOCKS = (
    "part int, block int, before long, doc_ids array<long>, lengths array<long>, offsets binary, payload binary"
)


class WordIds(dict):
    """Maps a word to its token ids, as little-endian 32-bit integers. A-Z must be in lower case."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, word: bytes) -> bytes:
        packed = self._encode(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def _encode(self, word: bytes) -> bytes:
        if word[-1] in b".," and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]  # marks behind a letter are always encoded apart
        text = word.decode("utf-8")
        if text.isalpha() and text.islower() and max(text) < "\u0250":
            # The tokenizer would leave these letters as they are and keep them together: ask its model at once.
            piece = text if text.isascii() else self._bytes.pre_tokenize_str(text)[0][0]
            ids = [token.id for token in self._tokenizer.model.tokenize(piece)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _words(text: str | None) -> list[bytes]:
    """Words in lower case, as the tokenizer would make them; but control tokens are told by their case."""
    raw = (text or "").encode("utf-8")
    return [word if b"<" in word else word.lower() for word in raw.split()] if b"<" in raw else raw.lower().split()


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of each text, with ``end_id`` behind the last.

    For byte-level BPE tokenizers that turn text into lower case, drop white space and encode runs of letters apart from
    what surrounds them. Then words between ASCII white space can be encoded one by one, and each Python worker
    remembers the words it has seen.
    """
    words = docs.sparkSession.sparkContext.broadcast(WordIds(Tokenizer.from_file(tokenizer_path)))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = words.value
        for batch in batches:
            packed = [
                b"".join(map(ids.__getitem__, _words(text.as_py()))) + end
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["doc_id", "ids"])

    columns = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return columns.mapInArrow(encode, "doc_id long, ids binary")


def id_counts(tokens: DataFrame) -> DataFrame:
    """How often each id occurs, as ``id`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Lengths of an optimal prefix code with at most ``limit`` bits, by package-merge; 0 for counts of 0."""
    lengths = np.zeros(len(counts), dtype=np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids don't fit codes of {limit} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    levels, packages = [], np.empty(0, dtype=np.int64)
    for _ in range(limit):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        levels.append(order < len(used))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for single in reversed(levels):
        own = int(single[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class Code:
    """A canonical code: shorter codes first, then smaller ids, counted upwards."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.bits = max(1, int(lengths.max(initial=1)))
        used = np.flatnonzero(lengths)
        self._order = used[np.lexsort((used, lengths[used]))]
        spans = np.uint64(1) << (np.uint64(self.bits) - self.lengths[self._order])
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        starts = np.cumsum(spans) - spans
        self.codes[self._order] = starts >> (np.uint64(self.bits) - self.lengths[self._order])
        self._spans = spans.astype(np.int64)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The code bits of a document's ids, and the bit offset of each segment."""
        payload, offsets, base = [], [], 0
        for i in range(0, len(ids), CHUNK_IDS):  # each chunk starts on a new byte
            bits, at = self._encode(ids[i : i + CHUNK_IDS])
            payload.append(bits)
            offsets.append(at[::SEGMENT] + np.uint64(8 * base))
            base += len(bits)
        return b"".join(payload), np.concatenate(offsets)

    def _encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        word, spare = (at >> np.uint64(6)).astype(np.int64), 64 - ((at & np.uint64(63)) + sizes).astype(np.int64)
        codes = self.codes[ids]
        out = np.zeros(int(ends[-1]) // 64 + 2, dtype=np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        left, right = np.maximum(spare, 0).astype(np.uint64), np.maximum(-spare, 0).astype(np.uint64)
        out[word[first]] = np.add.reduceat(codes << left >> right, first)
        split = np.flatnonzero(spare < 0)
        out[word[split] + 1] += codes[split] << (64 + spare[split]).astype(np.uint64)
        return out.byteswap().tobytes()[: (int(ends[-1]) + 7) // 8], at

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """The id and the code length for every possible next ``bits`` bits."""
        ids = np.repeat(self._order, self._spans).astype(np.uint32)
        ids = np.pad(ids, (0, (1 << self.bits) - len(ids)))
        return ids, self.lengths[ids].astype(np.int64)


def decode(payload: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, bits: int, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All ids of some segments, decoded side by side; ``sizes`` are their numbers of ids."""
    data = np.concatenate([payload, np.zeros(8 + SEGMENT * 4, dtype=np.uint8)]).astype(np.uint32)
    window = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    out = np.empty((SEGMENT, len(offsets)), dtype=np.uint32)
    at, last = offsets.astype(np.int64), len(window) - 1
    for i in range(int(sizes.max(initial=0))):
        found = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - bits)
        out[i] = ids[found]
        at += lengths[found]
    return out.T[np.arange(SEGMENT) < sizes[:, None]]


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids`` as ``tokenized`` returns them. ``path`` must not exist yet."""
    spark = tokens.sparkSession
    tokens = written(tokens)
    counts = id_counts(tokens).toArrow()  # a row for each id of the vocabulary at most
    totals = np.zeros(int(max(counts["id"].to_pylist(), default=0)) + 1, dtype=np.int64)
    totals[counts["id"].to_numpy()] = counts["n"].to_numpy()
    lengths = code_lengths(totals, MAX_BITS)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(
        [(int(i), int(lengths[i])) for i in used], "id int, length int"
    ).coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(Code(lengths))
    parts = int(totals.sum()) // PART_IDS + 1
    edges = tokens.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    edges = np.unique(np.array(edges or [], dtype=np.int64))  # a part holds ids from one edge, exclusive, to the next

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in batch.column(1):
                ids = np.frombuffer(ids.as_buffer(), dtype="<u4")
                payload, offsets = code.value.encode(ids)
                rows.append((len(ids), payload, offsets.astype("<u8").tobytes()))
            n, payloads, offsets = zip(*rows, strict=True) if rows else ((), (), ())
            part = np.searchsorted(edges, batch.column(0).fill_null(-(1 << 63)).to_numpy())
            columns = [pa.array(part, pa.int32()), batch.column(0), pa.array(n, pa.int64()), pa.array(payloads, pa.binary()), pa.array(offsets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "n", "payload", "offsets"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before, size, rows = -1, 0, 0, 0, []

        def packed() -> pa.RecordBatch:
            base, offsets = 0, []
            for *_, payload, own in rows:
                offsets.append(np.frombuffer(own, dtype="<u8") + np.uint64(8 * base))
                base += len(payload)
            columns = {
                "part": [part], "block": [block], "before": [before],
                "doc_ids": [[r[1] for r in rows]], "lengths": [[r[2] for r in rows]],
                "offsets": [np.concatenate(offsets).astype("<u8").tobytes()], "payload": [b"".join(r[3] for r in rows)],
            }
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(columns.values(), types, strict=True)], [*columns])

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if rows and (size >= BLOCK_IDS or row[0] != part):
                    yield packed()
                    block, before, size, rows = block + 1, before + size, 0, []
                if row[0] != part:
                    part, block, before = row[0], 0, 0
                rows.append(row)
                size += row[2]
        if rows:
            yield packed()

    coded = tokens.mapInArrow(compress, "part int, doc_id long, n long, payload binary, offsets binary")
    ordered = coded.repartitionById(parts, "part").sortWithinPartitions("part", "doc_id")
    ordered.mapInArrow(pack, _BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``."""
    code = spark.read.parquet(f"{path}/code").toArrow()
    lengths = np.zeros(int(max(code["id"].to_pylist(), default=0)) + 1, dtype=np.int64)
    lengths[code["id"].to_numpy()] = code["length"].to_numpy()
    model = spark.sparkContext.broadcast(Code(lengths))
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    sums = blocks.groupBy("part").agg(F.max(F.col("before") + total).alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("part_start"))
    blocks = blocks.join(F.broadcast(starts), "part")  # a row for each part

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, (ids, lengths) = model.value.bits, model.value.table()
        for batch in batches:
            for start, doc_ids, counts, offsets, payload in zip(*(batch.column(i) for i in range(5)), strict=True):
                counts = counts.values.to_numpy()
                segments = -(-counts // SEGMENT)
                sizes = np.full(segments.sum(), SEGMENT)
                sizes[np.cumsum(segments) - 1] = counts - (segments - 1) * SEGMENT
                found = decode(
                    np.frombuffer(payload.as_buffer(), dtype=np.uint8), np.frombuffer(offsets.as_buffer(), dtype="<u8"), sizes, bits, ids, lengths
                ).astype("<u4")
                ends = np.cumsum(counts)
                values = pa.Array.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(np.concatenate([[0], ends]) * 4), pa.py_buffer(found.tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - counts), pa.array(counts), values.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    rows = blocks.select((F.col("part_start") + F.col("before")).alias("start"), "doc_ids", "lengths", "offsets", "payload")
    return rows.mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")
