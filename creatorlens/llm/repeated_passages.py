"""Passages that documents share, found to the word, and their removal.

A passage is repeated if it has ``MIN_WORDS`` words or more and an earlier place holds the same words: one in a document
with a smaller id, or one further up in the same document. Shorter ones are common phrases and stay. Sentences play no
part, so a passage may start and end anywhere.

Comparing every run of ``MIN_WORDS`` words would move the whole corpus. So each such run is first known by the least hash
of the shorter runs within it, its print, which its neighbours mostly share. Equal runs have equal prints; only runs
whose print stands in several documents are compared themselves.

Words are runs of characters other than ASCII white space, without regard to A-Z being in upper or lower case. Null texts
stay null and empty texts empty. Rows with equal ids count as one document: none loses a passage to another. Null ids
come before all others, and count as equal.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.scratch import written
from creatorlens.llm.words import WordHashes, shingle_hashes, spaced_words

MIN_WORDS = 30

_WORD = re.compile(rb"\S+")


def run_prints(hashes: np.ndarray, words: int) -> np.ndarray:
    """For every run of ``words`` words, the least hash of the shorter runs within it."""
    within = 1 << max((2 * words // 3).bit_length() - 1, 0)
    least, step = shingle_hashes(hashes, words - within + 1), 1
    while step < within and len(least):
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return least


def _cut(text: str | None, hashes: np.ndarray, elsewhere: np.ndarray, min_words: int) -> tuple[str | None, int]:
    """The text without repeated passages, and how many words these had. ``elsewhere``: runs that other documents keep."""
    runs = shingle_hashes(hashes, min_words).view(np.int64)
    repeated = np.isin(runs, elsewhere) if len(elsewhere) else np.zeros(len(runs), dtype=bool)
    if len(first := np.unique(runs, return_index=True)[1]) < len(runs):
        again = np.ones(len(runs), dtype=bool)
        again[first] = False
        repeated |= again
    places = np.flatnonzero(repeated)
    if not len(places):
        return text, 0
    change = np.zeros(len(hashes) + 1, dtype=np.int64)
    change[places] += 1
    change[places + min_words] -= 1
    covered = np.cumsum(change) > 0
    raw = text.encode("utf-8")
    starts = [*(word.start() for word in _WORD.finditer(raw)), len(raw)]
    kept, at = [], 0
    for start, end in np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2):
        kept.append(raw[at : starts[start]])
        at = starts[end]
    return b"".join([*kept, raw[at:]]).decode("utf-8"), int(covered.sum())


def _shared(docs: DataFrame, runs_of: Callable[[np.ndarray, pa.Scalar | None], np.ndarray]) -> DataFrame:
    """``order``, ``run`` and ``first``, the first document with the run, for all runs that several documents hold.

    ``docs`` has ``order``, ``text`` and perhaps one more column, whose value ``runs_of`` takes with the words' hashes.
    """
    remembered = docs.sparkSession.sparkContext.broadcast(WordHashes())

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = remembered.value
        for batch in batches:
            more = batch.column(2) if batch.num_columns > 2 else [None] * batch.num_rows
            texts = zip(batch.column(1), more, strict=True)
            found = [np.unique(runs_of(hashes.of(spaced_words(text.as_py())), own).view(np.int64)) for text, own in texts]
            values = pa.array(np.concatenate(found)) if found else pa.array([], pa.int64())
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), runs], ["order", "runs"])

    runs = written(docs.mapInArrow(hashed, "order long, runs array<long>")).select("order", F.explode("runs").alias("run"))
    bounds = runs.groupBy("run").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    return runs.join(bounds.drop("last"), "run")


def repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``order`` (of the document), ``runs`` that documents before it hold too, and ``sources``, the first of these."""

    def with_print_in(hashes: np.ndarray, prints: pa.Scalar) -> np.ndarray:
        wanted = np.isin(run_prints(hashes, min_words).view(np.int64), prints.values.to_numpy())
        return shingle_hashes(hashes, min_words)[wanted]

    columns = docs.select(_order(doc_id).alias("order"), F.col(text).alias("text"))
    prints = _shared(columns, lambda hashes, _: run_prints(hashes, min_words))
    prints = prints.groupBy("order").agg(F.collect_set("run").alias("prints"))
    return (
        _shared(columns.join(prints, "order"), with_print_in)
        .where("order > first")
        .groupBy("order")
        .agg(F.collect_set("run").alias("runs"), F.sort_array(F.collect_set("first")).alias("sources"))
    )


def _order(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without repeated passages in the text, and with two more columns, which replace any of these names.

    ``repeated_words`` counts the words removed; ``repeated_from`` has the ids of the documents that keep them, of
    passages within the document its own.
    """
    remembered = docs.sparkSession.sparkContext.broadcast(WordHashes())

    @F.arrow_udf("text string, words int")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        hashes, none = remembered.value, np.empty(0, dtype=np.int64)
        rows = [
            _cut(text.as_py(), hashes.of(spaced_words(text.as_py())), run.values.to_numpy() if run.is_valid else none, min_words)
            for text, run in zip(texts, runs, strict=True)
        ]
        return pa.array([{"text": text, "words": words} for text, words in rows], pa.struct([("text", pa.string()), ("words", pa.int32())]))

    own = [c for c in docs.columns if c not in ("repeated_words", "repeated_from")]
    rows = docs.select(F.struct(*own).alias("row"), _order(doc_id).alias("order"))
    rows = rows.join(repeated_runs(docs, doc_id, text, min_words), "order", "left")
    rows = rows.withColumn("cut", cut(f"row.{text}", "runs"))
    removed = F.col("cut.words") > 0
    return rows.select(
        *(F.col("cut.text").alias(c) if c == text else F.col(f"row.`{c}`") for c in own),
        F.col("cut.words").alias("repeated_words"),
        F.when(removed, F.coalesce("sources", F.array("order"))).otherwise(F.array().cast("array<long>")).alias("repeated_from"),
    )
