"""Growth from the snapshot history: deltas between consecutive snapshots, movers and coverage.

The snapshot table is the largest one.  It is shuffled once, hash-partitioned
by ``video_id``; first-write deduplication, pairing, latest-pair selection and
the join to stored videos all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import MICROS_PER_HOUR, days_between, micros_between, safe_div
from creatorlens.operators.reports import DEFAULT_PRESET, top_k, videos_in_preset_range
from creatorlens.plans.skew import exact_median

DELTA_COLUMNS = [
    "video_id",
    "channel_id",
    "snapshot_at_utc",
    "prev_snapshot_at_utc",
    "views",
    "prev_views",
    "views_delta",
    "days_delta",
    "views_per_day",
]


def _video_window() -> Window:
    return Window.partitionBy("video_id", "channel_id").orderBy("snapshot_at_utc", "ingested_at_utc")


def first_write_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per (channel, video, snapshot time): the earliest landed copy wins.

    Runs as a window over the video's history (partitioned by ``video_id``), so
    the pairing that follows needs no further shuffle.
    """
    w = _video_window()
    rows = snapshots.repartition("video_id").withColumn("_prev_at", F.lag("snapshot_at_utc").over(w))
    return rows.where(F.col("_prev_at").isNull() | (F.col("_prev_at") != F.col("snapshot_at_utc"))).drop("_prev_at")


def snapshot_deltas(snapshots: DataFrame) -> DataFrame:
    """Every consecutive pair of a video's deduplicated snapshots, with views gained and velocity."""
    w = _video_window()
    firsts = first_write_snapshots(snapshots)
    paired = firsts.withColumns(
        {
            "prev_snapshot_at_utc": F.lag("snapshot_at_utc").over(w),
            "prev_views": F.lag("views").over(w),
        }
    ).where(F.col("prev_snapshot_at_utc").isNotNull())
    days = days_between("snapshot_at_utc", "prev_snapshot_at_utc")
    return paired.select(
        "video_id",
        "channel_id",
        "snapshot_at_utc",
        "prev_snapshot_at_utc",
        "views",
        "prev_views",
        (F.col("views") - F.col("prev_views")).alias("views_delta"),
        days.alias("days_delta"),
        safe_div(F.col("views") - F.col("prev_views"), days).alias("views_per_day"),
    )


def deltas_min_gap(deltas: DataFrame, min_gap_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Drop pairs closer than the gap (exactly the gap passes); pairs are not re-formed."""
    return deltas.where(micros_between("snapshot_at_utc", "prev_snapshot_at_utc") >= min_gap_micros)


def growth_deltas(
    snapshots: DataFrame,
    videos: DataFrame,
    preset: str = DEFAULT_PRESET,
    min_gap_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Deltas of at least the gap for videos published in their channel's window, with title and publish time."""
    deltas = deltas_min_gap(snapshot_deltas(snapshots), min_gap_micros)
    in_range = videos_in_preset_range(videos, preset).select("video_id", "title", "published_at")
    joined = deltas.join(in_range, "video_id")
    return joined.select(
        "video_id",
        "channel_id",
        "snapshot_at_utc",
        "title",
        "published_at",
        "views",
        "prev_views",
        "views_delta",
        "days_delta",
        "views_per_day",
    )


def top_movers(growth: DataFrame, metric: str = "views_delta", n: int = 15) -> DataFrame:
    if metric not in ("views_delta", "views_per_day"):
        raise ValueError(f"unknown metric {metric!r}")
    order = [F.col(metric).desc_nulls_last(), F.col("video_id").asc(), F.col("snapshot_at_utc").desc()]
    return top_k(growth, "channel_id", order, n).select(
        "channel_id", "rank", "video_id", "snapshot_at_utc", "title", "views_delta", "views_per_day"
    )


def latest_video_velocity(snapshots: DataFrame) -> DataFrame:
    """Each video's most recent pair of snapshots."""
    deltas = snapshot_deltas(snapshots)
    w = Window.partitionBy("video_id", "channel_id").orderBy(F.col("snapshot_at_utc").desc())
    latest = deltas.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select(
        "channel_id",
        "video_id",
        "snapshot_at_utc",
        "prev_snapshot_at_utc",
        "views",
        "prev_views",
        "views_delta",
        "days_delta",
        "views_per_day",
    )


def snapshot_coverage(
    snapshots: DataFrame,
    min_gap_micros: int = MICROS_PER_HOUR,
    short_gap_minutes: float = 60.0,
    low_coverage_videos: int = 5,
) -> DataFrame:
    """Per channel: videos with deltas, delta time window, median and smallest gap, and warnings."""
    deltas = deltas_min_gap(snapshot_deltas(snapshots), min_gap_micros)
    agg = deltas.groupBy("channel_id").agg(
        F.count_distinct("video_id").alias("videos_with_deltas"),
        F.min("snapshot_at_utc").alias("oldest_delta_at"),
        F.max("snapshot_at_utc").alias("newest_delta_at"),
        (F.min("days_delta") * 1440.0).alias("min_gap_minutes"),
    )
    # Exact median gap per channel, ranked by the exact microsecond gap.
    median = exact_median(
        deltas,
        "channel_id",
        micros_between("snapshot_at_utc", "prev_snapshot_at_utc"),
        ["video_id", "snapshot_at_utc"],
        F.col("days_delta") * 24.0,
        "median_gap_hours",
    )
    agg = agg.join(median, "channel_id").select(
        "channel_id", "videos_with_deltas", "oldest_delta_at", "newest_delta_at", "median_gap_hours", "min_gap_minutes"
    )
    return agg.withColumns(
        {
            "warn_short_gap": F.col("min_gap_minutes") < short_gap_minutes,
            "warn_low_coverage": F.col("videos_with_deltas") < low_coverage_videos,
        }
    )


def channel_daily_velocity(snapshots: DataFrame) -> DataFrame:
    """Views gained per channel and UTC day, each delta spread evenly over the time between its snapshots.

    A delta gives its first and last day their shares. The days between all get the same, so they take two rows whatever
    their number: the daily gain begins after the first day and stops with the last. A running sum over a channel's
    days adds them up. A video's deltas follow each other, so it counts from its first snapshot to its last.
    """
    deltas = snapshot_deltas(snapshots)
    day = F.lit(24 * MICROS_PER_HOUR)
    start, end = F.unix_micros("prev_snapshot_at_utc"), F.unix_micros("snapshot_at_utc")
    first, last = F.floor(start / day), F.floor((end - 1) / day)
    per_day = F.col("views_delta") / (end - start) * day
    row = lambda at, share, change, videos: F.struct(
        at.alias("at"), share.cast("double").alias("share"), change.cast("decimal(28,12)").alias("change"), videos.cast("long").alias("videos")
    )
    none = F.lit(0)
    between = F.when(last > first + 1, per_day).otherwise(none)  # a decimal: it must cancel out to the last digit
    within = F.array(row(first, F.col("views_delta"), none, none))
    across = F.array(
        row(first, per_day * ((first + 1) * day - start) / day, none, none),
        row(first + 1, none, between, none),
        row(last, per_day * (end - last * day) / day, -between, none),
    )
    shares = deltas.select("channel_id", F.inline(F.when(first == last, within).otherwise(across)))
    spans = deltas.groupBy("channel_id", "video_id").agg(F.min(first).alias("first"), F.max(last).alias("last"))
    counts = F.array(row(F.col("first"), none, none, F.lit(1)), row(F.col("last") + 1, none, none, F.lit(-1)))
    changes = shares.union(spans.select("channel_id", F.inline(counts))).groupBy("channel_id", "at")
    changes = changes.agg(*(F.sum(c).alias(c) for c in ("share", "change", "videos")))
    by_day = Window.partitionBy("channel_id").orderBy("at")
    running = changes.select(
        "channel_id", "at", "share", F.sum("change").over(by_day).alias("daily"), F.sum("videos").over(by_day).alias("videos"), F.lead("at").over(by_day).alias("until")
    )
    days = running.where("videos > 0").select("*", F.explode(F.sequence("at", F.col("until") - 1)).alias("each"))
    gained = F.col("daily").cast("double") + F.when(F.col("each") == F.col("at"), F.col("share")).otherwise(0.0)
    return days.select("channel_id", F.date_from_unix_date(F.col("each").cast("int")).alias("day"), gained.alias("views_gained"), "videos")


# Reference SQL (DuckDB, tables registered as views under their names); the
# test suite compares each growth query with it.
_DELTAS_CTE = """
firsts AS (
    SELECT video_id, channel_id, snapshot_at_utc, arg_min(views, ingested_at_utc) AS views
    FROM video_snapshots GROUP BY video_id, channel_id, snapshot_at_utc
),
paired AS (
    SELECT *, lag(snapshot_at_utc) OVER w AS prev_snapshot_at_utc, lag(views) OVER w AS prev_views
    FROM firsts
    WINDOW w AS (PARTITION BY channel_id, video_id ORDER BY snapshot_at_utc)
),
deltas AS (
    SELECT video_id, channel_id, snapshot_at_utc, prev_snapshot_at_utc, views, prev_views, views - prev_views AS views_delta,
           (epoch_us(snapshot_at_utc) - epoch_us(prev_snapshot_at_utc)) / 86400000000.0 AS days_delta,
           (views - prev_views) / ((epoch_us(snapshot_at_utc) - epoch_us(prev_snapshot_at_utc)) / 86400000000.0)
               AS views_per_day,
           epoch_us(snapshot_at_utc) - epoch_us(prev_snapshot_at_utc) AS gap_us
    FROM paired WHERE prev_snapshot_at_utc IS NOT NULL
)"""

SNAPSHOT_DELTAS_SQL = "WITH" + _DELTAS_CTE + """
SELECT video_id, channel_id, snapshot_at_utc, prev_snapshot_at_utc, views, prev_views, views_delta, days_delta, views_per_day
FROM deltas"""

LATEST_VIDEO_VELOCITY_SQL = "WITH" + _DELTAS_CTE + """
SELECT channel_id, video_id, snapshot_at_utc, prev_snapshot_at_utc, views, prev_views, views_delta, days_delta, views_per_day
FROM deltas
QUALIFY row_number() OVER (PARTITION BY channel_id, video_id ORDER BY snapshot_at_utc DESC) = 1"""

SNAPSHOT_COVERAGE_SQL = "WITH" + _DELTAS_CTE + """
SELECT channel_id, count(DISTINCT video_id) AS videos_with_deltas, min(snapshot_at_utc) AS oldest_delta_at,
       max(snapshot_at_utc) AS newest_delta_at, median(days_delta * 24.0) AS median_gap_hours,
       min(days_delta) * 1440.0 AS min_gap_minutes,
       min(days_delta) * 1440.0 < 60 AS warn_short_gap, count(DISTINCT video_id) < 5 AS warn_low_coverage
FROM deltas WHERE gap_us >= 3600000000
GROUP BY channel_id"""

_GROWTH_CTE = _DELTAS_CTE + """,
dated AS (
    SELECT *, CAST(timezone('UTC', published_at) AS DATE) AS pub_date FROM videos WHERE published_at IS NOT NULL
),
bounds AS (
    SELECT channel_id, max(pub_date) AS range_end, greatest(max(pub_date) - 180, min(pub_date)) AS range_start
    FROM dated GROUP BY channel_id
),
in_range AS (
    SELECT d.video_id, d.title, d.published_at FROM dated d JOIN bounds b USING (channel_id)
    WHERE d.pub_date BETWEEN b.range_start AND b.range_end
),
growth AS (
    SELECT d.video_id, d.channel_id, d.snapshot_at_utc, r.title, r.published_at, d.views, d.prev_views, d.views_delta,
           d.days_delta, d.views_per_day
    FROM deltas d JOIN in_range r USING (video_id)
    WHERE d.gap_us >= 3600000000
)"""

GROWTH_DELTAS_SQL = "WITH" + _GROWTH_CTE + """
SELECT * FROM growth"""

TOP_MOVERS_SQL = "WITH" + _GROWTH_CTE + """
SELECT channel_id, rank, video_id, snapshot_at_utc, title, views_delta, views_per_day FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views_delta DESC NULLS LAST, video_id,
                                      snapshot_at_utc DESC) AS INTEGER) AS rank
    FROM growth)
WHERE rank <= 15"""


CHANNEL_DAILY_VELOCITY_SQL = "WITH" + _DELTAS_CTE.rstrip().rstrip(",") + """,
days AS (
    SELECT *, unnest(generate_series(date_trunc('day', prev_snapshot_at_utc), snapshot_at_utc, INTERVAL 1 DAY)) AS day FROM deltas
),
shares AS (
    SELECT channel_id, video_id, CAST(day AS DATE) AS day, views_delta,
           epoch_us(least(snapshot_at_utc, day + INTERVAL 1 DAY)) - epoch_us(greatest(prev_snapshot_at_utc, day)) AS part,
           epoch_us(snapshot_at_utc) - epoch_us(prev_snapshot_at_utc) AS whole
    FROM days
)
SELECT channel_id, day, sum(views_delta * (part / whole)) AS views_gained, count(DISTINCT video_id) AS videos
FROM shares WHERE part > 0 GROUP BY channel_id, day"""
