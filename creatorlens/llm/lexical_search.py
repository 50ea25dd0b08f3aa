"""Ranked lexical search of documents by a set of query items, with one scan of the texts and no index.

Terms are runs of a-z, 0-9 and characters beyond ASCII, with A-Z in lower case. An Aho-Corasick automaton holds the
terms of all items, each between two spaces; texts are searched with a space for everything that no term holds. So
every match is a whole term, and one pass over a text counts all terms that any item asks for.

Scores are BM25 in integers. With ``N`` documents that have terms, ``L`` terms in them, ``n`` in one document and ``df``
documents with a term, the term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``, and a document where it stands
``tf`` times gets ``w * (10^9 tf div (1000 tf + 20 m))`` for it, where ``m = 50 + 50 n N div L``.

Items are taken in blocks of ``BLOCK_ITEMS`` with ``BLOCK_TERMS`` terms or so; documents are scanned once for each block.
Each task keeps the best ``top`` documents of each item, so little is shuffled.

Null and empty texts have no terms: such documents match nothing and don't count in ``N``. Items without terms give no
rows. Items of one id count as one, with the terms of all. A repeated document counts and ranks each time. Rows without
an id count too, but aren't ranked.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.scratch import written
from creatorlens.llm.words import between_spaces, plain_words

BLOCK_ITEMS = 1000
BLOCK_TERMS = 100_000
#: Documents whose scores are held at once.
_CHUNK = 1024


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[dict]:
    """Terms by item, a block at a time."""
    block: dict = {}
    for row in items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).orderBy("id").toLocalIterator():
        terms = {word.decode("utf-8") for word in plain_words(row.text)}
        if row.id not in block and (len(block) >= BLOCK_ITEMS or sum(map(len, block.values())) + len(terms) > BLOCK_TERMS):
            yield block
            block = {}
        block[row.id] = block.get(row.id, set()) | terms
    yield block


def _count_terms(docs: DataFrame, terms: list[str], doc_id: str, text: str) -> DataFrame:
    """Per document with terms: how many it has, and the numbers and counts of those in ``terms``."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term} ", number)
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(1):
                spaced = between_spaces(text.as_py())
                gaps = np.frombuffer(spaced, dtype=np.uint8) == 0x20
                sizes.append(int((gaps[:-1] & ~gaps[1:]).sum()))
                found.append(Counter(number for _, number in shared.value.iter(spaced.decode("utf-8"))))
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array([list(one) for one in found], pa.list_(pa.int32())),
                pa.array([list(one.values()) for one in found], pa.list_(pa.int32())),
            ]
            rows = pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])
            yield rows.filter(pa.array([size > 0 for size in sizes], pa.bool_()))

    whole = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return whole.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best of each column, lower ids first among equals."""
    by_id = np.take_along_axis(ids, order := np.argsort(ids, axis=0, kind="stable"), axis=0)
    scores = np.take_along_axis(scores, order, axis=0)
    best = np.argsort(-scores, axis=0, kind="stable")[:top]
    return np.take_along_axis(scores, best, axis=0), np.take_along_axis(by_id, best, axis=0)


def _search_block(docs: DataFrame, block: dict, item_type: str, top: int, doc_id: str, text: str) -> DataFrame:
    names = sorted(set().union(*block.values()))
    numbers = {term: number for number, term in enumerate(names)}
    counted = written(_count_terms(docs, names, doc_id, text))
    size = counted.agg(F.count(F.lit(1)).alias("N"), F.sum("n").alias("L")).first()
    asked = [[numbers[term] for term in terms] for terms in block.values()]
    weights = np.zeros(len(names), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of one block
        weights[row.term] = math.floor(1000 * math.log((2 * size.N + 2) / (2 * row["count"] + 1)))
    by_term = np.array(sorted((term, item) for item, terms in enumerate(asked) for term in terms)).reshape(-1, 2)
    starts = np.searchsorted(by_term[:, 0], np.arange(len(names) + 1))
    shared = docs.sparkSession.sparkContext.broadcast((weights, by_term[:, 1], starts))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, items_of, starts = shared.value
        scores, ids = np.zeros((0, len(block)), dtype=np.int64), np.zeros((0, len(block)), dtype=np.int64)
        for batch in itertools.chain.from_iterable((b.slice(i, _CHUNK) for i in range(0, len(b), _CHUNK)) for b in batches):
            terms, tf = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
            row = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
            tf = tf.astype(np.int64)
            parts = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * batch.column("m").to_numpy()[row]))
            items = starts[terms + 1] - starts[terms]
            # Each term of a document adds to all items that ask for it.
            first = np.repeat(starts[terms] - np.cumsum(items) + items, items) + np.arange(items.sum())
            own = np.zeros((len(batch), len(block)), dtype=np.int64)
            np.add.at(own, (np.repeat(row, items), items_of[first]), np.repeat(parts, items))
            own_ids = np.broadcast_to(batch.column("doc_id").to_numpy()[:, None], own.shape)
            scores, ids = _best(np.concatenate([scores, own]), np.concatenate([ids, own_ids]), top)
        at, item = np.nonzero(scores > 0)
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids[at, item]), pa.array(scores[at, item])], ["item", "doc_id", "score"])

    ranked = counted.where("doc_id is not null and size(terms) > 0")
    ranked = ranked.select("doc_id", "terms", "counts", F.expr(f"50 + (50 * n * {size.N}L) div {size.L or 1}L").alias("m"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = ranked.mapInArrow(rank, "item long, doc_id long, score long").withColumn("rank", place).where(F.col("rank") <= top)
    ids = docs.sparkSession.createDataFrame(list(enumerate(block)), f"item long, item_id {item_type}")
    return best.join(F.broadcast(ids), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search(
    docs: DataFrame, items: DataFrame, top: int = 50, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``top`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, which is above 0."""
    kind = items.schema[item_id].dataType.simpleString()
    blocks = _blocks(items, item_id, item_text)
    found = [_search_block(docs, block, kind, top, doc_id, text) for block in blocks if any(block.values())]
    empty = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return functools.reduce(DataFrame.union, found) if found else empty
