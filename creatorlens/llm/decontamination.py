"""Benchmark passages in documents, found by a prefix-filtered set join.

Texts are compared as words: runs of letters and digits, with A-Z in lower case. Each run of ``WINDOW`` words of
a benchmark item is a window; an item of fewer words is one window as a whole. A document word is hit if it lies
in an occurrence of any window.

A window is the set of its shingles (runs of up to three words) at their offsets. All of them must occur, so one
is enough to join by: the rarest, by counts over all documents. Only places survive where the offsets leave room
for the whole window within a run of known shingles, and there all its shingles are compared.

Null and empty texts have no words: such items have no windows, and such documents no hits. Repeated documents
each get their row. An empty benchmark hits nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.documents import without
from creatorlens.llm.scratch import written
from creatorlens.llm.shingle_runs import find_runs
from creatorlens.llm.words import KeySet, WordHashes, plain_words, shingle_hashes

WINDOW = 10
SHINGLE = 3


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id``, ``words`` of a shingle and ``shingles`` of each window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, sizes, windows = [], [], []
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                words = hashes.of(plain_words(text.as_py()))
                k = min(SHINGLE, len(words))
                if not k:
                    continue
                shingles = shingle_hashes(words, k).view(np.int64)
                width = min(WINDOW, len(words)) - k + 1
                found = {tuple(shingles[i : i + width].tolist()) for i in range(len(shingles) - width + 1)}
                ids += [item.as_py()] * len(found)
                sizes += [k] * len(found)
                windows += found
            columns = [pa.array(ids, pa.string()), pa.array(sizes, pa.int32()), pa.array(windows, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "shingles"])

    columns = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text"))
    return columns.mapInArrow(cut, "item_id string, words int, shingles array<long>")


def benchmark_overlap(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Per document: ``key``, ``doc_id``, ``n_words``, ``hits`` (word ranges, end exclusive, in order) and ``item_ids``."""
    windows = written(item_windows(items, item_id, item_text).withColumn("window", F.monotonically_increasing_id()))
    shingles = windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
    shortest = windows.groupBy("words").agg(F.min(F.size("shingles")).alias("n")).collect()  # SHINGLE rows at most
    found = written(find_runs(docs, KeySet(shingles, "shingle"), {r["words"]: r["n"] for r in shortest}, doc_id, text))

    counts = found.select(F.explode("found").alias("shingle")).groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("prefix"))
    )
    prefixes = windows.join(rarest, "window").select(
        "item_id", "words", "shingles", F.size("shingles").alias("width"), "prefix.shingle", "prefix.offset"
    )

    reach = WINDOW - 1  # shingles of a window before or after its prefix, at most
    runs = found.select("key", F.explode("runs").alias("run"))
    places = runs.select("key", "run", F.posexplode("run.shingles").alias("at", "shingle")).select(
        "key",
        "shingle",
        F.col("run.words").alias("words"),
        (F.col("run.start") + F.col("at")).alias("position"),
        F.least("at", F.lit(reach)).alias("before"),
        F.slice("run.shingles", F.greatest(F.col("at") - reach, F.lit(0)) + 1, 2 * reach + 1).alias("around"),
    )
    first = F.col("before") - F.col("offset")
    fits = (first >= 0) & (first + F.col("width") <= F.size("around"))
    hits = (
        places.join(prefixes, ["shingle", "words"])
        .where(fits)
        .where(F.slice("around", F.greatest(first, F.lit(0)) + 1, F.col("width")) == F.col("shingles"))
        .select(
            "key",
            "item_id",
            (F.col("position") - F.col("offset")).alias("start"),
            (F.col("position") - F.col("offset") + F.col("width") + F.col("words") - 1).alias("end"),
        )
    )
    per_document = hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("hits"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return found.select("key", "doc_id", "n_words").join(per_document, "key", "left")


def covered_words(hits: str) -> Column:
    """How many words lie in any of some ranges in order; 0 for null."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("until"))

    def add(total: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(hit["start"], total["until"]), F.lit(0))
        return F.struct((total["n"] + new).alias("n"), F.greatest(total["until"], hit["end"]).alias("until"))

    return F.coalesce(F.aggregate(hits, zero, add)["n"], F.lit(0))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold any benchmark window."""
    return without(docs, written(benchmark_overlap(docs, items, doc_id, text).where("hits is not null").select("key")), doc_id, text)
