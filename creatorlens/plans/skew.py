"""Skew-aware partitioning for ordered per-key windows.

A window partitioned by ``channel_id`` sends a whole channel to one task; one
channel may hold a large share of all uploads.  ``chunk_by_order`` keeps the
window exact while bounding the rows per task:

* keys with at most ``chunk_rows`` rows stay whole (chunk 0); when no key is
  larger (checked with one aggregate over the key column) the frame is a plain
  window partitioned by key;
* a hot key is cut into value ranges of its order value, using approximate
  quantile cut points, so each chunk holds roughly ``chunk_rows`` rows;
* every chunk after the first is prefixed with copies of the ``history`` rows
  that precede it (halo rows), so frames reaching back up to ``history`` rows
  see exactly the rows they would see in an unsplit window;
* ``seq`` (the 0-based position within the key) is rebuilt from a per-chunk
  row-count table.

The hot-key table holds at most ``total_rows / chunk_rows`` keys, and the chunk
table at most that many rows plus one per cut point, so both are broadcast with
a size bound that follows from their construction.  The window itself runs
partitioned by ``(key, _chunk)``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

DEFAULT_CHUNK_ROWS = 2_000_000
DEFAULT_GRID = 1024
#: Keys looked at for each range of a prefix sum.
EDGE_KEYS = 50
HELPER_COLUMNS = ("_chunk", "_halo", "_chunk_start", "_halo_n", "_key_min", "_ord")


@dataclass
class ChunkedFrame:
    """Rows plus halo copies, partitioned for an exact ordered window."""

    df: DataFrame
    key: str
    order: list[Column]
    hot_chunks: DataFrame

    def attach(self, dim: DataFrame, how: str = "left") -> ChunkedFrame:
        """Join a table keyed by ``key`` on ``(key, _chunk)``.

        The dimension row of a hot key is repeated once per chunk (a bounded
        number of copies), so the join and the window share one hash
        partitioning on ``(key, _chunk)`` and the fact side is shuffled once.
        """
        if self.hot_chunks.isEmpty():
            per_chunk = dim.withColumn("_chunk", F.lit(0))
        else:
            per_chunk = dim.join(F.broadcast(self.hot_chunks), self.key, "left").withColumn(
                "_chunk", F.coalesce(F.col("_chunk"), F.lit(0))
            )
        return ChunkedFrame(self.df.join(per_chunk, [self.key, "_chunk"], how), self.key, self.order, self.hot_chunks)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_chunk").orderBy(*self.order)

    @property
    def partition(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_chunk")

    def seq(self) -> Column:
        """0-based position of the row within its key, across chunks."""
        return (F.col("_chunk_start") - F.col("_halo_n") + F.row_number().over(self.window) - 1).cast("long")

    def key_min(self, col: str) -> Column:
        """The key's smallest value of ``col`` (the column named as ``min_col``)."""
        return F.coalesce(F.col("_key_min"), F.min(col).over(self.partition))

    def finish(self, df: DataFrame) -> DataFrame:
        """Drop halo copies and helper columns after the window has run."""
        return df.where(~F.col("_halo")).drop(*HELPER_COLUMNS)


def _count_le(bounds: Column, x: Column, steps: int) -> Column:
    """Number of elements <= x in an ascending array, by binary search."""
    init = F.struct(F.lit(0).alias("lo"), F.size(bounds).alias("hi"))

    def step(acc: Column, _i: Column) -> Column:
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(bounds, mid + 1) <= x
        moved = F.when(
            go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step, lambda acc: acc["lo"])


def chunk_for_history(
    df: DataFrame,
    key: str,
    ts_col: str,
    tie_col: str,
    history: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    grid: int = DEFAULT_GRID,
) -> ChunkedFrame:
    """Windows ordered by a non-null timestamp, then a non-null tie column."""
    return chunk_by_order(df, key, F.unix_micros(F.col(ts_col)), [tie_col], history, chunk_rows, grid, min_col=ts_col)


def chunk_by_order(
    df: DataFrame,
    key: str,
    order_value: Column,
    tie_cols: list[str],
    history: int,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    grid: int = DEFAULT_GRID,
    min_col: str | None = None,
) -> ChunkedFrame:
    """Prepare ``df`` for windows ordered by ``order_value`` then ``tie_cols``, all ascending.

    ``order_value`` must be a non-null long and the tie columns non-null.
    ``history`` is the furthest any frame reaches back, in rows (0 for ranking).
    """
    order = [F.col("_ord").asc()] + [F.col(c).asc() for c in tie_cols]
    reverse = [F.col("_ord").desc()] + [F.col(c).desc() for c in tie_cols]
    base = df.withColumn("_ord", order_value)

    counts = base.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > chunk_rows).select(key)
    if hot.limit(1).count() == 0:
        # No key is large enough to split: one plain window partitioned by key.
        plain = base.withColumns(
            {
                "_chunk": F.lit(0),
                "_halo": F.lit(False),
                "_key_min": F.lit(None).cast(base.schema[min_col].dataType) if min_col else F.lit(None),
                "_chunk_start": F.lit(0).cast("long"),
                "_halo_n": F.lit(0).cast("long"),
            }
        )
        no_chunks = base.sparkSession.createDataFrame([], base.select(key).schema.add("_chunk", IntegerType()))
        return ChunkedFrame(plain, key, order, no_chunks)
    fractions = [i / grid for i in range(1, grid)]
    steps = int(math.ceil(math.log2(grid))) + 1
    hot_rows = base.join(F.broadcast(hot), key, "left_semi")
    bounds = hot_rows.groupBy(key).agg(
        F.percentile_approx("_ord", fractions, 10 * grid).alias("_grid"),
        (F.min(min_col) if min_col else F.lit(None)).alias("_key_min"),
        F.count(F.lit(1)).alias("_n"),
    )
    step = F.greatest(F.lit(1), F.ceil(F.lit(grid) / F.ceil(F.col("_n") / F.lit(chunk_rows)))).cast("int")
    hot_info = bounds.select(
        key,
        "_key_min",
        F.array_distinct(F.filter("_grid", lambda b, i: (i + 1) % step == 0)).alias("_bounds"),
    )

    def with_chunk(frame: DataFrame) -> DataFrame:
        joined = frame.join(F.broadcast(hot_info), key, "left")
        chunk = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(_count_le(F.col("_bounds"), F.col("_ord"), steps))
        return joined.withColumn("_chunk", chunk.cast("int")).drop("_bounds")

    hot_chunked = with_chunk(hot_rows)
    chunk_stats = hot_chunked.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_cn"))
    start_w = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_stats = chunk_stats.select(
        key,
        "_chunk",
        F.coalesce(F.sum("_cn").over(start_w), F.lit(0)).cast("long").alias("_chunk_start"),
    ).withColumn("_halo_n", F.least(F.col("_chunk_start"), F.lit(max(history, 0))).cast("long"))

    main = with_chunk(base).withColumn("_halo", F.lit(False))
    if history > 0:
        # The last `history` rows of every chunk, offered to each of the next
        # `history` chunks; every chunk after the first holds at least one row
        # (cut points are data values), so the candidates always contain the
        # rows just before a chunk.
        tail_w = Window.partitionBy(key, "_chunk").orderBy(*reverse)
        tails = hot_chunked.withColumn("_r", F.row_number().over(tail_w)).where(F.col("_r") <= history).drop("_r")
        offered = tails.withColumn("_target", F.explode(F.sequence(F.col("_chunk") + 1, F.col("_chunk") + history)))
        pick_w = Window.partitionBy(key, "_target").orderBy(*reverse)
        halo = (
            offered.withColumn("_r", F.row_number().over(pick_w))
            .where(F.col("_r") <= history)
            .drop("_r", "_chunk")
            .withColumnRenamed("_target", "_chunk")
            .withColumn("_halo", F.lit(True))
            .join(F.broadcast(chunk_stats.select(key, "_chunk")), [key, "_chunk"], "left_semi")
        )
        main = main.unionByName(halo)
    out = main.join(F.broadcast(chunk_stats), [key, "_chunk"], "left").select(
        *main.columns,
        F.coalesce(F.col("_chunk_start"), F.lit(0)).alias("_chunk_start"),
        F.coalesce(F.col("_halo_n"), F.lit(0)).alias("_halo_n"),
    )
    return ChunkedFrame(out, key, order, chunk_stats.select(key, "_chunk"))


def cut_points(df: DataFrame, key: str, order_col: str, chunk_rows: int = DEFAULT_CHUNK_ROWS, grid: int = DEFAULT_GRID) -> DataFrame | None:
    """``key`` and ascending ``_bounds`` that cut each key of over ``chunk_rows`` rows into ranges of about that many.

    None when no key is that large.  Rows are counted and sketched where they lie, and the result, at most one
    bound per ``chunk_rows`` rows, is a constant of the plan: so every use agrees on it and none computes it again.
    """
    hot = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where((F.col("_n") > chunk_rows) & F.col(key).isNotNull()).toArrow()
    if not len(hot):
        return None
    spark = df.sparkSession
    rows = df.join(F.broadcast(spark.createDataFrame(hot)), key)
    fractions = [i / grid for i in range(1, grid)]
    found = rows.groupBy(key, "_n").agg(F.percentile_approx(order_col, fractions, 10 * grid).alias("_grid"))
    step = F.greatest(F.lit(1), F.ceil(F.lit(grid) / F.ceil(F.col("_n") / F.lit(chunk_rows)))).cast("int")
    bounds = F.array_distinct(F.filter("_grid", lambda b, i: (i + 1) % step == 0))
    return spark.createDataFrame(found.select(key, bounds.alias("_bounds")).toArrow())


def with_range(df: DataFrame, cuts: DataFrame, key: str, order_value: Column, grid: int = DEFAULT_GRID) -> DataFrame:
    """``_chunk``, the range of each row among the ``cut_points``, and ``_cuts``, the number of its key's last range."""
    steps = int(math.ceil(math.log2(grid))) + 1
    joined = df.withColumn("_ord", order_value).join(F.broadcast(cuts), key, "left")
    chunk = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(_count_le(F.col("_bounds"), F.col("_ord"), steps))
    return joined.select(*df.columns, chunk.cast("int").alias("_chunk"), F.coalesce(F.size("_bounds"), F.lit(0)).alias("_cuts"))


def prefix_sum_by_order(
    df: DataFrame, order_col: str, value_col: str, out_col: str = "_before", parts: int | None = None
) -> DataFrame:
    """Sum of ``value_col`` over all rows that sort before each row by ``order_col`` (unique, non-null).

    A distributed prefix sum over ranges of ``order_col``: range totals (one row per range) give each range's offset,
    and a window within each range adds the local running sum.  The range edges are chosen once, from a bounded set
    of keys with the smallest hashes, and are constants of the plan, so every use of the ranges agrees on them.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(order_col).orderBy(F.xxhash64(order_col), order_col).limit(EDGE_KEYS * parts)
    keys = sorted(row[0] for row in keys.collect())
    edges = sorted({keys[len(keys) * i // parts] for i in range(1, parts)}) if keys else []
    steps = int(math.ceil(math.log2(len(edges) + 1))) + 1
    place = _count_le(F.array(*map(F.lit, edges)), F.col(order_col), steps) if edges else F.lit(0)
    ranged = df.withColumn("_range", place.cast("int"))
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_tot"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(local), F.lit(0)))
    total = (F.col("_offset") + F.col("_local")).cast("long")
    return with_local.join(F.broadcast(offsets), "_range").withColumn(out_col, total).drop("_range", "_offset", "_local")


def exact_median(
    df: DataFrame,
    key: str,
    order_value: Column,
    tie_cols: list[str],
    value: Column,
    out_col: str = "median",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Exact median of ``value`` per key, the mean of the two middle values for even counts.

    ``order_value`` is a non-null long that sorts like ``value``.  Rows are
    ranked with the chunked window above, so a key with a large share of the
    rows never lands in one task or one aggregation buffer; only the one or
    two middle rows per key are kept.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    chunked = chunk_by_order(df.withColumn("_v", value), key, order_value, tie_cols, history=0, chunk_rows=chunk_rows)
    ranked = chunked.finish(chunked.df.withColumn("_seq", chunked.seq())).select(key, "_seq", "_v")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.ceil((F.col("_n") - 1) / 2)
    middle = ranked.join(counts, key).where((F.col("_seq") == lo) | (F.col("_seq") == hi))
    return middle.groupBy(key).agg(F.avg("_v").alias(out_col))
