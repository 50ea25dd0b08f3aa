"""Shards of nearly equal bytes for groups that must stay together, by Karmarkar-Karp differencing.

A partial partition deals some groups into ``shards`` sets. Again and again the two partial partitions with the
largest spread (largest less smallest set) become one: the largest set of one joins the smallest of the other,
and so on. At first every group is a partial partition of its own. Tasks combine the groups they hold into one
partial partition each; the driver then combines those, which are as many as the tasks.

No group is ever split: one that is larger than a shard's even share makes its shard that much larger. Rows with
a null group are one group. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.scratch import written

#: Groups whose partial partitions a task holds at a time, and rows that get their slots together.
GROUPS_AT_ONCE = 50_000
ROWS_AT_ONCE = 200_000

Sets = list[tuple[int, int]]  # size and first member of each set (-1: empty), largest first


class Differencing:
    """Combines partial partitions and remembers which members share a set."""

    def __init__(self, shards: int):
        self._shards = shards
        self._joined: list[int] = []

    def add(self, size: int) -> Sets:
        """A new member, as a partial partition of its own."""
        self._joined.append(len(self._joined))
        return [(size, len(self._joined) - 1)]

    def combine(self, parts: Iterable[Sets]) -> Sets:
        """One partial partition of all members of ``parts``."""
        heap = [(self._order(sets), i, sets) for i, sets in enumerate(parts)]
        heapq.heapify(heap)
        at = len(heap)
        while len(heap) > 1:
            _, _, one = heapq.heappop(heap)
            _, _, other = heap[0]
            sets = one + [(0, -1)] * (self._shards - len(one))
            for i, (size, member) in enumerate(other, start=1):
                own, first = sets[-i]
                if first >= 0 and member >= 0:
                    self._joined[member] = first
                sets[-i] = (own + size, first if first >= 0 else member)
            sets.sort(reverse=True)
            heapq.heapreplace(heap, (self._order(sets), at, sets))
            at += 1
        return heap[0][2] if heap else []

    def _order(self, sets: Sets) -> int:
        """Lowest for the largest spread; sets that aren't listed are empty."""
        return (sets[-1][0] if len(sets) == self._shards else 0) - sets[0][0]

    def labels(self, sets: Sets) -> np.ndarray:
        """For each member, the place in ``sets`` of the set that holds it."""
        root = np.array(self._joined, dtype=np.int64)
        while not np.array_equal(root, root[root]):
            root = root[root]
        place = np.zeros(len(root), dtype=np.int32)
        for i, (_, member) in enumerate(sets):
            if member >= 0:
                place[member] = i
        return place[root]


def assign_shards(rows: DataFrame, shards: int, size: str = "size", group: str = "group", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place within the shard (from 0, without gaps).

    Rows of one ``group`` share their shard; the sum of ``size`` is as even as groups allow. Both columns replace any
    of these names.
    """
    spark = rows.sparkSession
    own = [c for c in rows.columns if c not in ("shard", "slot")]
    light = rows.select(F.struct(*own).alias("row"), F.col(size).alias("size"), F.col(group).alias("group"), F.hash(order).alias("spread"))
    kind = light.schema["group"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        method, held, parts, waiting = Differencing(shards), [], [], []
        for batch in batches:
            held.append(batch)
            for total in batch.column("total").to_pylist():
                waiting.append(method.add(total))
                if len(waiting) == GROUPS_AT_ONCE:
                    parts.append(method.combine(waiting))
                    waiting = []
        if waiting:
            parts.append(method.combine(waiting))
        labels, at = method.labels(method.combine(parts)), 0
        for batch in held:
            part = labels[at : at + len(batch)]
            at += len(batch)
            task = pa.array(np.full(len(part), TaskContext.get().partitionId()), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, task, pa.array(part)], ["group", "total", "n", "task", "part"])

    groups = light.groupBy("group").agg(F.sum("size").cast("long").alias("total"), F.count(F.lit(1)).alias("n"))
    dealt = written(groups.mapInArrow(deal, f"group {kind}, total long, n long, task int, part int"))
    sums = dealt.groupBy("task", "part").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect()

    method, parts = Differencing(shards), {}
    for row in sums:  # ``shards`` rows for each task at most
        parts.setdefault(row["task"], []).extend(method.add(row["total"]))
    labels = method.labels(method.combine([sorted(sets, reverse=True) for sets in parts.values()]))
    shard_of = spark.createDataFrame(
        [(row["task"], row["part"], int(label)) for row, label in zip(sums, labels, strict=True)], "task int, part int, shard int"
    )
    blocks = sum(row["n"] for row in sums) // (shards * ROWS_AT_ONCE) + 1
    labelled = dealt.join(F.broadcast(shard_of), ["task", "part"]).select(F.col("group").alias("of"), "shard")
    placed = written(
        light.join(labelled, F.col("group").eqNullSafe(F.col("of"))).select(
            "row", "shard", F.pmod("spread", F.lit(blocks)).alias("block")
        )
    )
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.select("shard", "block", F.coalesce(before, F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(f"row.{order}"))
    return (
        placed.withColumn("within", within)
        .join(starts, ["shard", "block"])
        .select("row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )
