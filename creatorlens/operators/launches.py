"""Uploads against what their channel had really reached by then, from the snapshot history.

Stored view counts are today's. They can't tell how a channel stood when an upload came out, nor how an upload did at the
age of a week. Both are read from snapshots here, so that later views never enter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import MICROS_PER_DAY, safe_div
from creatorlens.operators.features import clean_rows
from creatorlens.plans.skew import DEFAULT_CHUNK_ROWS, chunk_for_history, cut_points, with_range

AGES = (7, 28)


def _taken(snapshots: DataFrame, uploads: DataFrame) -> DataFrame:
    """Snapshots of uploads, with times in microseconds: ``taken``, ``landed`` and the upload's ``published``."""
    rows = snapshots.select(
        "channel_id",
        "video_id",
        F.unix_micros("snapshot_at_utc").alias("taken"),
        F.unix_micros("ingested_at_utc").alias("landed"),
        F.col("views").alias("seen"),
    )
    known = uploads.select("channel_id", "video_id", F.unix_micros("published_at").alias("published"), "published_at")
    return rows.join(known, ["channel_id", "video_id"])


def views_at_ages(videos: DataFrame, snapshots: DataFrame, ages: tuple[int, ...] = AGES) -> DataFrame:
    """Views of each upload at some ages in days, on the straight line between the snapshots on both sides.

    The last snapshot before an age and the first one after it are a maximum and a minimum, so one aggregation by
    video finds them for all ages, and no snapshot is joined to an age. Of several snapshots taken at one time, the first
    landed counts. Ages without a snapshot on both sides give no row.
    """
    rows = _taken(snapshots, clean_rows(videos))
    age_of = F.col("taken") - F.col("published")
    sides = []
    for age in ages:
        at = age * MICROS_PER_DAY
        before = F.struct("taken", (-F.col("landed")).alias("order"), "seen")
        after = F.struct("taken", F.col("landed").alias("order"), "seen")
        sides += [F.max(F.when(age_of <= at, before)).alias(f"before_{age}"), F.min(F.when(age_of >= at, after)).alias(f"after_{age}")]
    by_video = rows.groupBy("video_id", "channel_id", "published_at", "published").agg(*sides)
    per_age = F.array(*(F.struct(F.lit(age).alias("age_days"), F.col(f"before_{age}").alias("a"), F.col(f"after_{age}").alias("b")) for age in ages))
    found = by_video.select("video_id", "channel_id", "published_at", "published", F.inline(per_age)).where("a is not null and b is not null")
    since = F.col("published") + F.col("age_days") * F.lit(MICROS_PER_DAY) - F.col("a.taken")
    share = F.coalesce(safe_div(since, F.col("b.taken") - F.col("a.taken")), F.lit(0.0))
    views = F.col("a.seen") + (F.col("b.seen") - F.col("a.seen")) * share
    return found.select("video_id", "channel_id", "published_at", "age_days", views.alias("views_at_age"))


def launch_benchmark(
    videos: DataFrame, snapshots: DataFrame, ages: tuple[int, ...] = AGES, n: int = 10, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Views at each age against the median of the channel's ``n`` latest earlier uploads that have a figure for that age."""
    rows = views_at_ages(videos, snapshots, ages).withColumn("series", F.struct("channel_id", "age_days"))
    chunked = chunk_for_history(rows, "series", "published_at", "video_id", history=n, chunk_rows=chunk_rows)
    earlier = chunked.window.rowsBetween(-n, -1)
    typical = F.when(F.count("views_at_age").over(earlier) == n, F.percentile("views_at_age", 0.5).over(earlier))
    found = chunked.finish(chunked.df.withColumn("typical_views", typical))
    return found.select("video_id", "channel_id", "age_days", "views_at_age", "typical_views", safe_div("views_at_age", "typical_views").alias("ratio"))


def point_in_time_baseline(videos: DataFrame, snapshots: DataFrame, n: int = 10, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The mean views that the channel's ``n`` latest known uploads had when each upload came out.

    An earlier upload is known from its first snapshot on. Uploads and snapshots of a channel are read in order of time.
    Only the ``n`` latest known uploads need remembering, as a known one never becomes unknown again; so a channel takes
    the same memory however long its history is. The history of a large channel is cut into ranges of time, and each
    range begins with the last snapshots of the uploads that were remembered at its start.
    """
    uploads = clean_rows(videos)
    published = F.unix_micros("published_at")
    # Ranges are cut before snapshots meet their uploads, as that needs no shuffle of all snapshots.
    times = snapshots.select("channel_id", F.unix_micros("snapshot_at_utc").alias("at")).unionByName(uploads.select("channel_id", published.alias("at")))
    cuts = cut_points(times, "channel_id", "at", chunk_rows)
    fields = ["channel_id", "video_id", "published", "kind", "taken", "landed", "seen"]
    shots = _taken(snapshots, uploads).withColumn("kind", F.lit(1)).select(*fields)
    asked = uploads.select("channel_id", "video_id", published.alias("published"), F.lit(0).alias("kind"), published.alias("taken"), F.lit(0).cast("long").alias("landed"), F.col("views").alias("seen"))
    # A snapshot counts for later uploads alone. One taken before its own upload came out counts from then on.
    at, late_order = F.greatest("taken", "published"), (F.col("taken") <= F.col("published")).cast("int")
    if cuts is None:
        events = shots.unionByName(asked).withColumn("_chunk", F.lit(0))
    else:
        ranged = with_range(shots, cuts, "channel_id", at)
        events = ranged.drop("_cuts").unionByName(with_range(asked, cuts, "channel_id", at).drop("_cuts")).unionByName(_remembered(ranged, n))
    order = ["channel_id", "_chunk", at, late_order, "video_id", "kind", "taken", "landed"]
    ordered = events.repartition("channel_id", "_chunk").sortWithinPartitions(*order)
    swept = ordered.select("channel_id", "_chunk", "video_id", "published", "kind", "taken", "seen").mapInArrow(
        _sweep(n), "video_id string, channel_id string, views long, known_baseline_views double"
    )
    return swept.withColumn("known_perf_ratio", safe_div("views", "known_baseline_views"))


def _remembered(shots: DataFrame, n: int) -> DataFrame:
    """For each range of a large channel, the last snapshots of the ``n`` latest uploads known in each earlier range."""
    last = shots.where("_cuts > 0").groupBy("channel_id", "_chunk", "video_id", "published", "_cuts").agg(
        F.max(F.struct("taken", (-F.col("landed")).alias("order"), "kind", "landed", "seen")).alias("last")
    )
    place = F.row_number().over(Window.partitionBy("channel_id", "_chunk").orderBy(F.desc("published"), F.desc("video_id")))
    last = last.withColumn("place", place).where((F.col("place") <= n) & (F.col("_chunk") < F.col("_cuts")))
    later = F.explode(F.sequence(F.col("_chunk") + 1, F.col("_cuts")))
    return last.select("channel_id", "video_id", "published", *(F.col(f"last.{field}").alias(field) for field in ("kind", "taken", "landed", "seen")), later.alias("_chunk"))


def _sweep(n: int):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, known = None, {}
        for batch in batches:
            found = []
            for channel, chunk, video, published, kind, taken, seen in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (channel, chunk) != group:
                    group, known = (channel, chunk), {}
                place = (published, video)
                if kind == 0:
                    if len(known) == n:
                        found.append((video, channel, seen, sum(views for _, views in known.values()) / n))
                elif place in known:
                    if taken > known[place][0]:
                        known[place] = (taken, seen)
                elif len(known) < n:
                    known[place] = (taken, seen)
                elif place > (oldest := min(known)):
                    del known[oldest]
                    known[place] = (taken, seen)
            types = {"video_id": pa.string(), "channel_id": pa.string(), "views": pa.int64(), "known_baseline_views": pa.float64()}
            columns = zip(*found, strict=True) if found else ([] for _ in types)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    return sweep


# Reference SQL (DuckDB, tables registered as views under their names).
_UPLOADS_CTE = """
clean AS (
    SELECT video_id, channel_id, published_at, views FROM videos
    WHERE channel_id IS NOT NULL AND published_at IS NOT NULL AND views IS NOT NULL
),
firsts AS (
    SELECT video_id, channel_id, snapshot_at_utc AS taken, arg_min(views, ingested_at_utc) AS seen
    FROM video_snapshots GROUP BY ALL
)"""

LAUNCH_BENCHMARK_SQL = "WITH" + _UPLOADS_CTE + """,
wanted AS (SELECT *, published_at + to_days(age_days) AS t FROM clean, (SELECT unnest([7, 28]) AS age_days)),
sides AS (
    SELECT w.video_id, w.channel_id, w.published_at, w.age_days, w.t,
           max(taken) FILTER (WHERE taken <= t) AS a, arg_max(seen, taken) FILTER (WHERE taken <= t) AS a_seen,
           min(taken) FILTER (WHERE taken >= t) AS b, arg_min(seen, taken) FILTER (WHERE taken >= t) AS b_seen
    FROM wanted w JOIN firsts f ON f.video_id = w.video_id AND f.channel_id = w.channel_id
    GROUP BY ALL
),
found AS (
    SELECT *, CASE WHEN a = b THEN a_seen
                   ELSE a_seen + (b_seen - a_seen) * ((epoch_us(t) - epoch_us(a)) / (epoch_us(b) - epoch_us(a))) END AS views_at_age
    FROM sides WHERE a IS NOT NULL AND b IS NOT NULL
),
typical AS (
    SELECT *, CASE WHEN count(*) OVER w = 10 THEN median(views_at_age) OVER w END AS typical_views
    FROM found
    WINDOW w AS (PARTITION BY channel_id, age_days ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT video_id, channel_id, age_days, views_at_age, typical_views, views_at_age / nullif(typical_views, 0) AS ratio FROM typical"""

POINT_IN_TIME_BASELINE_SQL = "WITH" + _UPLOADS_CTE + """,
known AS (
    SELECT u.video_id, u.channel_id, u.views, e.published_at AS earlier_at, e.video_id AS earlier, arg_max(f.seen, f.taken) AS seen
    FROM clean u
    JOIN clean e ON e.channel_id = u.channel_id
     AND (e.published_at < u.published_at OR (e.published_at = u.published_at AND e.video_id < u.video_id))
    JOIN firsts f ON f.channel_id = e.channel_id AND f.video_id = e.video_id AND f.taken <= u.published_at
    GROUP BY ALL
),
latest AS (
    SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY earlier_at DESC, earlier DESC) <= 10
)
SELECT video_id, channel_id, views, avg(seen) AS known_baseline_views, views / nullif(avg(seen), 0) AS known_perf_ratio
FROM latest GROUP BY video_id, channel_id, views HAVING count(*) = 10"""
