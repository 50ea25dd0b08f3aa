"""Search of documents for word shingles that some set of patterns holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.llm.documents import content_key
from creatorlens.llm.words import KeySet, WordHashes, plain_words, shingle_hashes

SCHEMA = (
    "key binary, doc_id long, n_words long, found array<long>, "
    "runs array<struct<start: int, words: int, shingles: array<long>>>"
)
_RUN = pa.struct([("start", pa.int32()), ("words", pa.int32()), ("shingles", pa.list_(pa.int64()))])


def find_runs(docs: DataFrame, wanted: KeySet, shortest: dict[int, int], doc_id: str, text: str) -> DataFrame:
    """A row per document: its words, the hashes of all shingles found, and runs of them at consecutive words.

    ``shortest`` maps the words of a shingle to the fewest shingles that a run must have. ``start`` counts
    words from 0. Hashes are signed here, as Spark has no unsigned integers.
    """

    shared = docs.sparkSession.sparkContext.broadcast(WordHashes())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, among = shared.value, wanted.test()
        for batch in batches:
            n_words, found, runs = [], [], []
            for text in batch.column(2):
                words = hashes.of(plain_words(text.as_py()))
                own, seen = [], []
                for k, least in shortest.items():
                    shingles = shingle_hashes(words, k)
                    at = np.flatnonzero(among(shingles))
                    if not len(at):
                        continue
                    shingles = shingles.view(np.int64)
                    seen.append(shingles[at])
                    starts = np.flatnonzero(np.diff(at, prepend=-9) != 1)
                    sizes = np.diff(starts, append=len(at))
                    for start, size in zip(at[starts[sizes >= least]], sizes[sizes >= least], strict=True):
                        own.append((int(start), k, shingles[start : start + size]))
                n_words.append(len(words))
                found.append(np.concatenate(seen) if seen else np.empty(0, dtype=np.int64))
                runs.append([{"start": start, "words": k, "shingles": part} for start, k, part in own])
            offsets = np.cumsum([0, *map(len, found)])
            every = pa.array(np.concatenate(found)) if found else pa.array([], pa.int64())
            columns = {
                "key": batch.column(0),
                "doc_id": batch.column(1),
                "n_words": pa.array(n_words, pa.int64()),
                "found": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), every),
                "runs": pa.array(runs, pa.list_(_RUN)),
            }
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    columns = docs.select(
        content_key(doc_id, text).alias("key"), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    return columns.mapInArrow(search, SCHEMA)
