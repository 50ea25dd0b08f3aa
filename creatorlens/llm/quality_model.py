"""A classifier of text quality: a factorisation machine.

A document's features are its words, hashed to a fixed number of slots; structure statistics (shares of capitals,
symbols, repeated words and so on), each as the range it falls in; and the text's length. The score is

    sigmoid(b + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j)

with a vector ``v_i`` of ``FACTORS`` numbers for each feature. The sum over pairs is half of
``(sum_i v_i x_i)^2 - sum_i (v_i x_i)^2``, summed over factors, so it takes time linear in the features.

The model is fitted on ``max_rows`` labelled documents at most, taken by a hash of their id. That bounds what the
fitting process holds; scoring runs over all documents. Null texts are scored as empty ones. Without labels of
both kinds, each document gets the smoothed share of good labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 16
FACTORS = 8
MAX_ROWS = 12_000
EPOCHS = 8
REMEMBERED_WORDS = 400_000

_EDGES = np.array([0.002, 0.005, 0.01, 0.02, 0.04, 0.07, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.95])
_COUNT_EDGES = 2.0 ** np.arange(1, 20)
_STATISTICS = 12
_WIDTH = len(_COUNT_EDGES) + 1
#: Words first, then a slot for each range of each statistic.
SIZE = SLOTS + _STATISTICS * _WIDTH
_CAPITALS, _LETTERS, _DIGITS, _MARKS, _SYMBOLS = (
    np.isin(np.arange(256), np.frombuffer(chars, dtype=np.uint8)).astype(np.float64)
    for chars in (bytes(range(65, 91)), bytes([*range(65, 91), *range(97, 123)]), b"0123456789", b"!?", b"#*$%&|<>{}[]=~^\\_@")
)


class _Slots(dict):
    """Maps a word to its slot."""

    def __missing__(self, word: str) -> int:
        slot = zlib.crc32(word.encode("utf-8")) % SLOTS
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = slot
        return slot


def features(text: str | None, slots: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of a text's features."""
    text = text or ""
    words, raw = text.split(), text.encode("utf-8")
    found = np.fromiter(map(slots.__getitem__, words), dtype=np.int32, count=len(words))
    used, counts = np.unique(found, return_counts=True)
    values = np.sqrt(counts)
    values /= max(1e-9, np.sqrt((values**2).sum()))
    n, size = max(1, len(words)), max(1, len(raw))
    bytes_ = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = found[:-1].astype(np.int64) * SLOTS + found[1:]
    shares = [
        bytes_ @ _CAPITALS / max(1, bytes_ @ _LETTERS),
        bytes_ @ _DIGITS / size,
        bytes_ @ _MARKS / size,
        bytes_ @ _SYMBOLS / size,
        (found[:-1] == found[1:]).mean() if len(found) > 1 else 0.0,
        1 - len(used) / n,
        1 - len(np.unique(pairs)) / max(1, len(pairs)),
        1 - len(set(lines)) / max(1, len(lines)),
        counts.max(initial=0) / n,
    ]
    amounts = [len(words), len(text), 4 * len(raw) / n]
    places = np.concatenate([np.searchsorted(_EDGES, shares), np.searchsorted(_COUNT_EDGES, amounts)])
    places += SLOTS + _WIDTH * np.arange(_STATISTICS)
    return np.concatenate([used, places]).astype(np.int32), np.concatenate([values, np.full(_STATISTICS, 0.5)]).astype(np.float32)


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray, values: np.ndarray) -> float:
        terms = self.factors[slots] * values[:, None]
        pairs = 0.5 * float((terms.sum(axis=0) ** 2 - (terms**2).sum(axis=0)).sum())
        return float(_sigmoid(self.bias + float(self.weights[slots] @ values) + pairs))


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Fit by mini-batches with steps scaled by past gradients (AdaGrad)."""
    random = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(SIZE), random.normal(0, 0.02, (SIZE, FACTORS)))
    if len(np.unique(labels)) < 2:
        model.factors[:] = 0
        return model
    past_w, past_v = np.full(SIZE, 1e-3), np.full((SIZE, FACTORS), 1e-3)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for batch in np.array_split(order, len(order) // 32 + 1):
            sizes = np.array([len(rows[i][0]) for i in batch])
            slots, x = (np.concatenate([rows[i][part] for i in batch]) for part in (0, 1))
            starts, x = np.cumsum(sizes) - sizes, x[:, None]
            v = model.factors[slots]
            sums = np.add.reduceat(v * x, starts)
            pairs = 0.5 * (sums**2 - np.add.reduceat((v * x) ** 2, starts)).sum(axis=1)
            linear = np.add.reduceat(model.weights[slots] * x[:, 0], starts)
            error = _sigmoid(model.bias + linear + pairs) - labels[batch]
            model.bias -= rate * float(error.mean())
            each = np.repeat(error, sizes)
            used, back = np.unique(slots, return_inverse=True)
            step_w = np.bincount(back, each * x[:, 0]) / len(batch) + decay * model.weights[used]
            grad = each[:, None] * x * (np.repeat(sums, sizes, axis=0) - v * x)
            step_v = np.stack([np.bincount(back, grad[:, f]) for f in range(FACTORS)], axis=1) / len(batch) + decay * model.factors[used]
            past_w[used] += step_w**2
            past_v[used] += step_v**2
            model.weights[used] -= rate * step_w / np.sqrt(past_w[used])
            model.factors[used] -= rate * step_v / np.sqrt(past_v[used])
    return model


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """Fit on documents with a 0 or 1 in ``labels``. An id with both labels, or with several texts, gives the larger of each."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)  # bounded by max_rows

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in batches:
            found = [features(text.as_py(), slots) for text in batch.column("text")]
            columns = [batch.column("id"), batch.column("label"), *(pa.array([pair[i].tobytes() for pair in found], pa.binary()) for i in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "slots", "values"])

    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), "id")
    texts = texts.groupBy("id", "label").agg(F.max("text").alias("text"))  # one text for each id
    rows = texts.select("id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        extract, f"id {docs.schema[doc_id].dataType.simpleString()}, label int, slots binary, values binary"
    )
    rows = rows.toArrow().sort_by([("id", "ascending"), ("slots", "ascending")])
    pairs = [
        (np.frombuffer(slots.as_buffer(), dtype=np.int32), np.frombuffer(values.as_buffer(), dtype=np.float32))
        for slots, values in zip(rows["slots"], rows["values"], strict=True)
    ]
    return fit(pairs, rows["label"].to_numpy().astype(np.float64))


def quality_score(docs: DataFrame, model: FactorizationMachine, text: str = "text") -> Column:
    """A column with the scores of texts, from 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast((model, _Slots()))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, slots = shared.value
        for texts in batches:
            yield pa.array([model.score(*features(text.as_py(), slots)) for text in texts], pa.float64())

    return score(F.col(text))
