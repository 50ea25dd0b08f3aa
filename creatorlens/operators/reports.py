"""Channel reports: date windows, view series, cadence, rankings and engagement.

Each report answers for every channel at once.  Per-channel figures (date
bounds, histogram ranges) are computed with partial aggregation and joined
back, never with an unbounded window over a whole channel; rankings use
bounded top-k windows, which Spark limits on the map side before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import safe_div
from creatorlens.plans.skew import DEFAULT_CHUNK_ROWS, chunk_by_order, exact_median

PRESETS = {"7d": 7, "28d": 28, "90d": 90, "180d": 180, "365d": 365, "all": None}
DEFAULT_PRESET = "180d"
#: A preset's name, or the first and last UTC date of a range of one's own.
DateRange = str | tuple[dt.date, dt.date]
LONG_MAX = 9_223_372_036_854_775_807


def engagement_ratios(videos: DataFrame) -> DataFrame:
    """Like ratio and engagement per stored video, NULL at zero or missing views or a missing counter."""
    return videos.select(
        "video_id",
        "channel_id",
        "views",
        "likes",
        "comments",
        safe_div("likes", "views").alias("like_ratio"),
        safe_div(F.col("likes") + F.col("comments"), "views").alias("engagement"),
    )


def range_bounds(videos: DataFrame, dates: DateRange = DEFAULT_PRESET) -> DataFrame:
    """Per channel: range_start and range_end.

    A preset window ends at the channel's latest upload date. A range of one's own is cut to the channel's uploads; one
    that begins after the last of them becomes the day it ends on.
    """
    dated = videos.where(F.col("published_at").isNotNull())
    per_channel = dated.groupBy("channel_id").agg(
        F.min(F.to_date("published_at")).alias("_min_d"), F.max(F.to_date("published_at")).alias("range_end")
    )
    if not isinstance(dates, str):
        start, end = (F.lit(date).cast("date") for date in dates)
        end = F.least(end, "range_end")
        return per_channel.select("channel_id", F.least(F.greatest(start, "_min_d"), end).alias("range_start"), end.alias("range_end"))
    days = PRESETS[dates]
    start = F.col("_min_d") if days is None else F.greatest(F.date_sub("range_end", days), F.col("_min_d"))
    return per_channel.select("channel_id", start.alias("range_start"), "range_end")


def videos_in_preset_range(videos: DataFrame, preset: DateRange = DEFAULT_PRESET) -> DataFrame:
    """Stored videos whose UTC publish date lies in their channel's range, a preset or one's own; all columns kept."""
    dated = videos.where(F.col("published_at").isNotNull())
    bounds = range_bounds(videos, preset)
    return dated.join(bounds, "channel_id").where(
        F.to_date("published_at").between(F.col("range_start"), F.col("range_end"))
    )


def period_report(videos: DataFrame, dates: DateRange, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per channel: uploads, views, median views, mean engagement and best video of a date range, also without uploads."""
    counted = videos_in_preset_range(videos, dates)
    engagement = safe_div(F.col("likes") + F.col("comments"), "views")
    sums = counted.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum("views").alias("views"),
        F.avg(engagement).alias("mean_engagement"),
        F.min_by("video_id", F.struct(-F.col("views"), "video_id")).alias("top_video_id"),
    )
    median = exact_median(counted, "channel_id", F.col("views"), ["video_id"], F.col("views").cast("double"), "median_views", chunk_rows)
    found = range_bounds(videos, dates).join(sums, "channel_id", "left").join(median, "channel_id", "left").fillna(0, ["uploads", "views"])
    return found.select("channel_id", "range_start", "range_end", "uploads", "views", "median_views", "mean_engagement", "top_video_id")


def bucket_start(ts: str | Column, granularity: str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    if granularity == "day":
        return F.to_date(ts)
    if granularity == "week":
        return F.to_date(F.date_trunc("week", ts))
    if granularity == "month":
        return F.to_date(F.date_trunc("month", ts))
    raise ValueError(f"unknown granularity {granularity!r}")


def views_by_period(in_range: DataFrame, granularity: str = "week", preview_titles: int = 5) -> DataFrame:
    """Views, uploads and titles per (channel, period) of uploads in range."""
    rows = in_range.withColumn("bucket", bucket_start("published_at", granularity))
    agg = rows.groupBy("channel_id", "bucket").agg(
        F.sum(F.coalesce(F.col("views"), F.lit(0))).cast("long").alias("views"),
        F.count(F.lit(1)).alias("uploads"),
        F.sort_array(
            F.collect_list(F.struct("published_at", "video_id", F.coalesce(F.col("title"), F.lit("")).alias("title")))
        ).alias("_t"),
    )
    titles = F.transform("_t", lambda s: s["title"])
    return agg.select(
        "channel_id",
        "bucket",
        "views",
        "uploads",
        titles.alias("titles"),
        F.concat(
            F.array_join(F.slice(titles, 1, preview_titles), "<br>"),
            F.when(F.size(titles) > preview_titles, F.lit("<br>...")).otherwise(F.lit("")),
        ).alias("preview"),
    )


def rolling_views(buckets: DataFrame, window: int = 5) -> DataFrame:
    """Mean of the current and up to window-1 earlier existing buckets, per channel."""
    w = Window.partitionBy("channel_id").orderBy("bucket").rowsBetween(-(window - 1), 0)
    return buckets.select("channel_id", "bucket", "views", F.avg(F.col("views").cast("double")).over(w).alias("rolling_views"))


def views_trendline(buckets: DataFrame) -> DataFrame:
    """Least-squares line of views against bucket ordinal 0..n-1, per channel; NULL under two buckets."""
    ordered = Window.partitionBy("channel_id").orderBy("bucket")
    whole = Window.partitionBy("channel_id")
    with_i = buckets.withColumn("_i", (F.row_number().over(ordered) - 1).cast("double"))
    y = F.col("views").cast("double")
    slope = F.regr_slope(y, "_i").over(whole)
    intercept = F.regr_intercept(y, "_i").over(whole)
    n = F.count(F.lit(1)).over(whole)
    trend = F.when(n >= 2, intercept + slope * F.col("_i"))
    return with_i.select("channel_id", "bucket", "views", trend.alias("trend"))


def upload_cadence(in_range: DataFrame) -> DataFrame:
    return (
        in_range.groupBy("channel_id", bucket_start("published_at", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("uploads"))
    )


def top_k(df: DataFrame, key: str | list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First k rows per key in ``order``, numbered from 1 (map-side limited before the shuffle)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def top_videos(in_range: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_k(in_range, "channel_id", [F.col("views").desc_nulls_last(), F.col("video_id").asc()], n)
    return ranked.select("channel_id", "rank", "video_id", "title", "views", "published_at")


def video_table(in_range: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every video of the channel windows with engagement ratios and its views rank within the channel."""
    order_value = F.coalesce(-F.col("views"), F.lit(LONG_MAX))
    chunked = chunk_by_order(in_range, "channel_id", order_value, ["video_id"], history=0, chunk_rows=chunk_rows)
    ranked = chunked.finish(chunked.df.withColumn("view_rank", (chunked.seq() + 1).cast("int")))
    return ranked.select(
        "channel_id",
        "video_id",
        "title",
        "published_at",
        "duration_sec",
        "views",
        "likes",
        "comments",
        safe_div("likes", "views").alias("like_ratio"),
        safe_div(F.col("likes") + F.col("comments"), "views").alias("engagement"),
        "view_rank",
    )


def recent_videos(videos: DataFrame, k: int = 50) -> DataFrame:
    ranked = top_k(videos, "channel_id", [F.col("published_at").desc_nulls_last(), F.col("video_id").asc()], k)
    return ranked.select("channel_id", "rank", "video_id", "published_at")


def known_video_ids(videos: DataFrame) -> DataFrame:
    return videos.select("channel_id", "video_id").distinct()


def approx_channel_view_quantiles(videos: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile views per channel in one pass (rank error about n/accuracy)."""
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return (
        videos.where(F.col("views").isNotNull())
        .groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "channel_id",
            "n",
            F.col("_q")[0].alias("q50"),
            F.col("_q")[1].alias("q90"),
            F.col("_q")[2].alias("q99"),
        )
    )


RAW_EXPORT_COLUMNS = ["video_id", "channel_id", "title", "published", "duration_sec", "views", "likes", "comments"]


def raw_export(videos: DataFrame) -> DataFrame:
    """Allowlisted raw video fields, publish time renamed to ``published``."""
    return videos.withColumnRenamed("published_at", "published").select(
        *[c for c in RAW_EXPORT_COLUMNS if c in videos.columns or c == "published"]
    )


def write_raw_csv(videos: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; quotes doubled so titles round-trip unchanged."""
    (
        raw_export(videos)
        .write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def read_raw_csv(spark, path: str) -> DataFrame:
    schema = (
        "video_id string, channel_id string, title string, published timestamp, duration_sec double, "
        "views long, likes long, comments long"
    )
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


# Reference SQL (DuckDB, tables registered as views under their names); the
# test suite compares each report with it.
_RANGE_CTE = """
dated AS (
    SELECT *, CAST(timezone('UTC', published_at) AS DATE) AS pub_date FROM videos WHERE published_at IS NOT NULL
),
bounds AS (
    SELECT channel_id, max(pub_date) AS range_end, greatest(max(pub_date) - 180, min(pub_date)) AS range_start
    FROM dated GROUP BY channel_id
),
in_range AS (
    SELECT d.*, b.range_start, b.range_end FROM dated d JOIN bounds b USING (channel_id)
    WHERE d.pub_date BETWEEN b.range_start AND b.range_end
)"""

ENGAGEMENT_RATIOS_SQL = """
SELECT video_id, channel_id, views, likes, comments,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS like_ratio,
       CASE WHEN views = 0 THEN NULL ELSE (likes + comments) / views END AS engagement
FROM videos"""

VIDEOS_IN_PRESET_RANGE_SQL = "WITH" + _RANGE_CTE + """
SELECT channel_id, video_id, published_at, range_start, range_end FROM in_range"""

UPLOAD_CADENCE_SQL = "WITH" + _RANGE_CTE + """
SELECT channel_id, CAST(date_trunc('month', pub_date) AS DATE) AS month, count(*) AS uploads
FROM in_range GROUP BY ALL"""

TOP_VIDEOS_SQL = "WITH" + _RANGE_CTE + """
SELECT channel_id, rank, video_id, title, views, published_at FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS rank
    FROM in_range)
WHERE rank <= 10"""

VIDEO_TABLE_SQL = "WITH" + _RANGE_CTE + """
SELECT channel_id, video_id, title, published_at, duration_sec, views, likes, comments,
       CASE WHEN views = 0 THEN NULL ELSE likes / views END AS like_ratio,
       CASE WHEN views = 0 THEN NULL ELSE (likes + comments) / views END AS engagement,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS view_rank
FROM in_range"""

RECENT_VIDEOS_SQL = """
SELECT channel_id, rank, video_id, published_at FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, video_id) AS INTEGER)
              AS rank
    FROM videos)
WHERE rank <= 50"""

KNOWN_VIDEO_IDS_SQL = "SELECT DISTINCT channel_id, video_id FROM videos"

_WEEKLY_CTE = _RANGE_CTE + """,
weekly AS (
    SELECT channel_id, CAST(date_trunc('week', pub_date) AS DATE) AS bucket, CAST(sum(coalesce(views, 0)) AS BIGINT) AS views
    FROM in_range GROUP BY ALL
)"""

ROLLING_VIEWS_SQL = "WITH" + _WEEKLY_CTE + """
SELECT channel_id, bucket, views,
       avg(CAST(views AS DOUBLE)) OVER (PARTITION BY channel_id ORDER BY bucket ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
           AS rolling_views
FROM weekly"""

VIEWS_TRENDLINE_SQL = "WITH" + _WEEKLY_CTE + """,
numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY bucket) - 1 AS DOUBLE) AS i FROM weekly
)
SELECT channel_id, bucket, views,
       CASE WHEN count(*) OVER c >= 2
            THEN regr_intercept(CAST(views AS DOUBLE), i) OVER c + regr_slope(CAST(views AS DOUBLE), i) OVER c * i END AS trend
FROM numbered
WINDOW c AS (PARTITION BY channel_id)"""

VIEWS_BY_PERIOD_SQL = "WITH" + _RANGE_CTE + """,
grouped AS (
    SELECT channel_id, CAST(date_trunc('week', pub_date) AS DATE) AS bucket,
           CAST(sum(coalesce(views, 0)) AS BIGINT) AS views, count(*) AS uploads,
           list(coalesce(title, '') ORDER BY published_at, video_id) AS titles
    FROM in_range GROUP BY ALL
)
SELECT channel_id, bucket, views, uploads, titles,
       array_to_string(list_slice(titles, 1, 5), '<br>') || CASE WHEN len(titles) > 5 THEN '<br>...' ELSE '' END AS preview
FROM grouped"""

EXPORT_RAW_CSV_SQL = """
SELECT video_id, channel_id, title, published_at AS published, duration_sec, views, likes, comments FROM videos"""


PERIOD_REPORT_SQL = """
WITH dated AS (SELECT *, CAST(published_at AS DATE) AS d FROM videos WHERE published_at IS NOT NULL),
ranges AS (
    SELECT channel_id, least(greatest(DATE '2023-10-01', min(d)), least(DATE '2023-12-31', max(d))) AS range_start,
           least(DATE '2023-12-31', max(d)) AS range_end
    FROM dated GROUP BY channel_id
)
SELECT r.channel_id, r.range_start, r.range_end, count(v.video_id) AS uploads, CAST(coalesce(sum(v.views), 0) AS BIGINT) AS views,
       median(v.views) AS median_views, avg((v.likes + v.comments) / nullif(v.views, 0)) AS mean_engagement,
       first(v.video_id ORDER BY v.views DESC, v.video_id) AS top_video_id
FROM ranges r LEFT JOIN dated v ON v.channel_id = r.channel_id AND v.d BETWEEN r.range_start AND r.range_end
GROUP BY ALL"""
