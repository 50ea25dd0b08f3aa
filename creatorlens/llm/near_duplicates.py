"""Near duplicates: an exact self-join of documents by the Jaccard similarity of their word shingles.

A document's set holds its distinct runs of ``SHINGLE`` words. Two sets link if their intersection is at least
``percent`` hundredths of their union. The result has each document's component under these links.

1. Equal sets count once from here on.
2. Shingles have one order over the corpus, the rare ones first. Linked sets must share a shingle among the first
   of each; these are joined by. How common shingles are is counted over all documents in a table of fixed size,
   which is coarse but gives every task the same order, and that is all that exact results need.
3. Sets that share such a shingle are compared with one of them, its leader. The components of these links are groups of
   similar documents.
4. Links between groups remain. Sets without links so far are grouped by a shingle they share, and groups are cut into
   blocks of ``BLOCK`` sets. The token-group matrix has a row of bits for each set, and their union for each block.
   A set is held against the union of each block with which it shares a first shingle: shingles whose bit is missing
   are in none of the block's sets. If too many are, the block stays closed to that set; else it is opened, and their
   rows are compared. Rows are as long as their sets are large, or large sets would fill them and pass for similar. The
   sets of a block have rows of one length, and longer ones are folded where two lengths meet.

Sets are compared by their rows of bits first, which bounds the intersection from above, and by all shingles then. Sets
that are already connected are never compared in pairs, however many they are. Shingles and sets are known by
64-bit hashes.

Texts with fewer words than a shingle are one shingle. Null and empty texts have an empty set and link to nothing.
Rows with equal ids and texts get equal results. Null ids are never the smallest of a component, unless there is no other.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.components import connected_components
from creatorlens.llm.documents import apart, content_key, without
from creatorlens.llm.scratch import written
from creatorlens.llm.words import KeySet, WordHashes, shingle_hashes, spaced_words

SHINGLE = 5
PERCENT = 80
BLOCK = 256
ROW_WIDTH = 12  # rows have at least two to this power bits, and four for each shingle
_CELL_BITS = 18


def _shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    words = hashes.of(spaced_words(text))
    return np.unique(shingle_hashes(words, min(SHINGLE, len(words)))) if len(words) else np.empty(0, dtype=np.uint64)


def _common(texts: DataFrame, hashes: Callable[[], WordHashes]) -> np.ndarray:
    """How common shingles are by the first bits of their hash; a table of fixed size.

    Many rare shingles share a cell, but counts are kept exact: a set begins with its lowest cells, and a shingle that is only
    a little more common than others is hardly ever among them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _CELL_BITS, dtype=np.int64)
        for batch in batches:
            cells = [_shingle_set(text.as_py(), hashes()) >> np.uint64(64 - _CELL_BITS) for text in batch.column(0)]
            total += np.bincount(np.concatenate(cells).astype(np.int64), minlength=len(total)) if cells else 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["cell", "n"])

    rows = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _CELL_BITS, dtype=np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _bits(shingles: np.ndarray) -> bytes:
    """A set's row of bits, compressed: most are 0, and rows are copied to each block that they are held against."""
    bits = 1 << max(ROW_WIDTH, (4 * len(shingles) - 1).bit_length())
    row = np.zeros(bits, dtype=np.uint8)
    row[(shingles & np.uint64(bits - 1)).astype(np.int64)] = 1
    return zlib.compress(np.packbits(row).tobytes(), 6, wbits=-15)


def _width(n: str) -> Column:
    """The length of the row of a set with ``n`` shingles, as a power of two."""
    return F.greatest(F.lit(ROW_WIDTH), F.length(F.bin(4 * F.col(n) - 1)))


def _row_of_bits(row: pa.Scalar) -> np.ndarray:
    return np.frombuffer(zlib.decompress(row.as_py(), wbits=-15), dtype=np.uint64)


def _of_one_length(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both rows, or arrays of rows, with the longer ones folded to the length of the others."""
    words = min(one.shape[-1], other.shape[-1])
    return tuple(np.bitwise_or.reduce(rows.reshape(*rows.shape[:-1], -1, words), axis=-2) for rows in (one, other))


def _missing(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of rows, the bits of the first that the second lacks: shingles that it can't hold."""
    return np.bitwise_count(one & ~other).sum(axis=-1, dtype=np.int64)


def _similar(pairs: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` that may link by their sizes and bits."""

    @F.arrow_udf("boolean")
    def may_link(n_a: pa.Array, n_b: pa.Array, bits_a: pa.Array, bits_b: pa.Array) -> pa.Array:
        x, y, lacking = n_a.to_numpy(), n_b.to_numpy(), []
        for one, other in zip(bits_a, bits_b, strict=True):
            a, b = _of_one_length(_row_of_bits(one), _row_of_bits(other))
            lacking.append((_missing(a, b), _missing(b, a)))
        of_a, of_b = np.array(lacking, dtype=np.int64).reshape(-1, 2).T
        both = np.minimum(x - of_a, y - of_b)
        return pa.array(100 * both >= percent * (x + y - both))

    one, other = (signatures.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab")
    sizes = (100 * F.col("n_a") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n_a"))
    both = pairs.join(one, "a").join(other, "b").where(sizes)
    return both.where(may_link("n_a", "n_b", "bits_a", "bits_b")).select("a", "b")


def _linked(pairs: DataFrame, texts: DataFrame, hashes: Callable[[], WordHashes], holders: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets link. ``holders`` has the ``key`` of a document for each ``set``."""
    pairs = written(pairs)
    wanted = written(holders.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set", "left_semi"))
    may_want = KeySet(wanted.select(_key_number("key").alias("number")), "number")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among = may_want.test()
        for batch in batches:
            chosen = batch.filter(pa.array(among(batch.column(0).to_numpy().view(np.uint64))))
            found = [np.sort(_shingle_set(text.as_py(), hashes()).view(np.int64)) for text in chosen.column(2)]
            yield pa.RecordBatch.from_arrays([chosen.column(1), pa.array(found, pa.list_(pa.int64()))], ["key", "shingles"])

    found = texts.select(_key_number("key").alias("number"), "key", "text").mapInArrow(shingles, "key binary, shingles array<long>")
    sets = written(found.join(wanted, "key").dropDuplicates(["set"]).select("set", "shingles"))

    @F.arrow_udf("boolean")
    def link(one: pa.Array, other: pa.Array) -> pa.Array:
        linked = []
        for a, b in zip(one, other, strict=True):
            x, y = a.values.to_numpy(), b.values.to_numpy()
            both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(linked, pa.bool_())

    one, other = (sets.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    return written(pairs.join(one, "a").join(other, "b").where(link("of_a", "of_b")).select("a", "b"))


def _key_number(key: str) -> Column:
    """A number for a content key, as sets of keys need."""
    return F.xxhash64(key)


def near_duplicates(docs: DataFrame, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``doc_id``, ``n_shingles``, and ``component_id``, the smallest id that links lead to."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(WordHashes())
    hashes = lambda: shared.value
    texts = docs.select(content_key(doc_id, text).alias("key"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    common = context.broadcast(_common(texts, hashes))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, names, firsts, bits = [], [], [], []
            for text in batch.column(2):
                shingles = _shingle_set(text.as_py(), hashes())
                n = len(shingles)
                name = xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if n else None
                first = row = None
                if n and name not in seen:
                    seen.add(name)
                    counts = common.value[(shingles >> np.uint64(64 - _CELL_BITS)).astype(np.int64)]
                    first = shingles[np.argsort(counts, kind="stable")[: n - -(-n * percent // 100) + 1]].view(np.int64)
                    row = _bits(shingles)
                sizes.append(n)
                names.append(name)
                firsts.append(first)
                bits.append(row)
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(names, pa.int64()), pa.array(firsts, pa.list_(pa.int64())), pa.array(bits, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc_id", "n_shingles", "set", "first", "bits"])

    schema = "key binary, doc_id long, n_shingles long, set long, first array<long>, bits binary"
    rows = written(texts.mapInArrow(prefixes, schema))

    # Shingles that are among the first of several sets, and all sets that have them there.
    first = rows.select("set", F.explode("first").alias("shingle"))
    several = first.groupBy("shingle").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low < high")
    several = written(several.select("shingle"))
    may_join = KeySet(several, "shingle", bits=25)

    @F.arrow_udf("array<long>")
    def joined(lists: pa.Array) -> pa.Array:
        among = may_join.test()
        found = [one.values.to_numpy() for one in lists]
        return pa.array([one[among(one.view(np.uint64))] for one in found], pa.list_(pa.int64()))

    members = rows.where("first is not null").select("set", F.explode(joined("first")).alias("shingle"))
    members = written(members.join(several, "shingle").select("shingle", "set").distinct())
    sets = rows.where("first is not null").join(members.select("set").distinct(), "set", "left_semi")
    signatures = written(sets.groupBy("set").agg(F.max("n_shingles").alias("n"), F.max("bits").alias("bits"), F.max("key").alias("key")))
    holders = signatures.select("set", "key")

    # Each shingle has another leader, so a set in a large group meets many of its sets and will link with some.
    leaders = members.groupBy("shingle").agg(F.min_by("set", F.xxhash64("set", "shingle")).alias("b"))
    pairs = members.join(leaders, "shingle").select(F.col("set").alias("a"), "b").where("a != b")
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    groups = connected_components(_linked(_similar(pairs, signatures, percent), texts, hashes, holders, percent))
    between = _linked(_pairs_between(members, signatures, groups, percent), texts, hashes, holders, percent)
    components = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(between))

    named = rows.drop("first", "bits").join(components.withColumnRenamed("node", "set"), "set", "left")
    named = named.withColumn("component", F.coalesce("component", "set"))
    lowest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return named.join(lowest, "component", "left").select("key", "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def _pairs_between(members: DataFrame, signatures: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of sets in different components that may link."""
    part = signatures.join(components.withColumnRenamed("node", "set"), "set", "left").select("set", "n", "bits", "component")
    part = written(part.withColumn("part", F.coalesce("component", "set")))
    known = members.join(part.select("set", "part", "component", _width("n").alias("width")), "set")
    mixed = known.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count(F.lit(1)).alias("sets"))
    known = written(known.join(mixed.where("low < high").select("shingle", "sets"), "shingle"))

    # Sets without links are grouped by the most common shingle they are known by, so that similar ones meet in blocks.
    home = F.coalesce(F.max("component"), F.max_by("shingle", F.col("sets")))
    groups = known.groupBy("set", "width").agg(home.alias("group"))
    sizes = groups.groupBy("group", "width").agg(F.count(F.lit(1)).alias("size"))
    number = F.pmod(F.xxhash64("set"), F.ceil(F.col("size") / BLOCK))
    placed = written(groups.join(sizes, ["group", "width"]).select("set", F.xxhash64("group", "width", number).alias("block")))
    known = known.join(placed, "set")
    held = part.join(placed, "set")
    parts = F.struct(F.min("part").alias("low"), F.max("part").alias("high")).alias("parts")
    spans = held.groupBy("block").agg(F.min("n").alias("least"), F.max("n").alias("most"), parts)
    one = F.struct("set", "part", "n", "bits")
    matrix = written(held.groupBy("block").agg(F.collect_list(one).alias("rows")))  # BLOCK rows or so

    # A set asks each block that holds one of its shingles once, if another part and a fitting size may be there.
    holding = known.select("shingle", F.col("block").alias("asked")).distinct()
    asking = known.join(holding, "shingle").where("block <= asked").select("set", "asked").distinct()
    asking = asking.join(part.select("set", "part", "n"), "set").join(spans.withColumnRenamed("block", "asked"), "asked")
    asking = asking.where(f"(parts.low != part or parts.high != part) and 100 * n >= {percent} * least and 100 * most >= {percent} * n")
    asking = written(asking.select("asked", "set", _width("n").alias("width")))
    counts = asking.groupBy("asked", "width").agg(F.count(F.lit(1)).alias("size"))
    together = F.pmod(F.xxhash64("set"), F.ceil(F.col("size") / BLOCK)).alias("together")
    asking = asking.join(counts, ["asked", "width"]).select("asked", "width", "set", together).join(part, "set")
    asking = asking.groupBy("asked", "width", "together").agg(F.collect_list(one).alias("asking"))  # BLOCK rows or so

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def open_blocks(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = []
        for x, y in zip(one, other, strict=True):
            sets, parts, n, bits = _columns(x.values)
            other_sets, other_parts, m, other_bits = _columns(y.values)
            bits, other_bits = _of_one_length(bits, other_bits)
            union = np.bitwise_or.reduce(other_bits)
            found = []
            for i in np.flatnonzero(100 * (n - _missing(bits, union)) >= percent * n):
                at = np.flatnonzero((parts[i] != other_parts) & (100 * n[i] >= percent * m) & (100 * m >= percent * n[i]))
                both = np.minimum(n[i] - _missing(bits[i], other_bits[at]), m[at] - _missing(other_bits[at], bits[i]))
                near = at[100 * both >= percent * (n[i] + m[at] - both)]
                found += [{"a": int(max(sets[i], s)), "b": int(min(sets[i], s))} for s in other_sets[near]]
            pairs.append(found)
        return pa.array(pairs, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    opened = asking.join(matrix, F.col("asked") == F.col("block"))
    return opened.select(F.explode(open_blocks("asking", "rows")).alias("pair")).select("pair.*").distinct()


def _columns(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return *(rows.field(name).to_numpy() for name in ("set", "part", "n")), np.stack([_row_of_bits(row) for row in rows.field("bits")])


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id, and once if its row is repeated.

    Rows with a null id go if their component has any id; else they stay.
    """
    found = near_duplicates(docs, percent, doc_id, text).select("key", "doc_id", "component_id")
    gone = "component_id < doc_id or doc_id is null and component_id is not null"
    rejected = written(found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.expr(gone)).alias("gone")).where("n > 1 or gone"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), content_key(doc_id, text).alias("key"))
    repeated = rejected.where("not coalesce(gone, false)").select("key")
    once = apart(whole, repeated)[1].join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return without(docs, rejected, doc_id, text).union(once.select("row.*"))
