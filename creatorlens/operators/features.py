"""Leakage-aware per-upload features and the view-performance target.

Every upload of a channel is described by its own title, calendar and
duration, by the channel's stored size figures, and by statistics of the
channel's *previous* uploads only (so the features of an upload never depend on
its own or later results).  The target is the upload's views relative to the
mean views of the previous N uploads.

Channel order is ``published_at`` then ``video_id``.  All history features run
as one pass of stacked windows partitioned by channel (split into bounded chunks
for very large channels, see ``creatorlens.plans.skew``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import clip, days_between, safe_div
from creatorlens.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS, sentiment, shape_columns
from creatorlens.plans.skew import DEFAULT_CHUNK_ROWS, chunk_for_history

BASE_COLUMNS = ["video_id", "channel_id", "title", "published_at", "duration_sec", "views", "likes", "comments"]

# The 53 pre-publish model features, in model input order.
PRE_PUBLISH_FEATURES = [
    "log_duration",
    "title_len",
    "title_words",
    "title_upper_ratio",
    "title_digit_ratio",
    "title_exclaim_count",
    "title_question_count",
    "title_has_number",
    "title_has_question",
    "title_has_exclaim",
    "title_sentiment",
    "published_hour",
    "published_dow",
    "published_month",
    "days_since_upload",
    "days_since_channel_start",
    "uploads_before_video",
    "prev_views",
    "prev_like_ratio",
    "prev_comment_ratio",
    "prev_engagement",
    "prev_short_rate",
    "ch_roll_avg_views",
    "ch_roll_med_views",
    "ch_roll_std_views",
    "ch_roll_min_views",
    "ch_roll_max_views",
    "ch_roll_avg_duration",
    "ch_roll_avg_title_len",
    "ch_roll_avg_like_ratio",
    "ch_roll_avg_comment_ratio",
    "ch_roll_avg_engagement",
    "ch_roll_avg_gap_days",
    "ch_roll_std_gap_days",
    "ch_roll_short_rate",
    "ch_recent_3_avg_views",
    "ch_recent_5_avg_views",
    "ch_recent_3_engagement",
    "ch_recent_5_engagement",
    "baseline_log_views",
    "baseline_to_prev_views_ratio",
    "baseline_to_channel_total_views_ratio",
    "channel_subscriber_count",
    "channel_view_count",
    "channel_video_count",
    "channel_views_per_video",
    "channel_subs_per_video",
    "channel_views_per_sub",
    "channel_has_subscriber_count",
    "channel_has_view_count",
    "channel_has_video_count",
    "ch_trend_slope",
    "is_short",
]

# Features known only after publication (off by default).
POST_PUBLISH_FEATURES = ["like_ratio", "comment_ratio", "engagement"]


def feature_list(use_post: bool = False) -> list[str]:
    return PRE_PUBLISH_FEATURES + (POST_PUBLISH_FEATURES if use_post else [])


def clean_rows(videos: DataFrame) -> DataFrame:
    """Stored videos that feature building accepts: channel, publish time and views present."""
    return (
        videos.where(F.col("channel_id").isNotNull() & F.col("published_at").isNotNull() & F.col("views").isNotNull())
        .select(
            "video_id",
            "channel_id",
            F.coalesce(F.col("title"), F.lit("")).alias("title"),
            "published_at",
            F.col("duration_sec").cast("double").alias("duration_sec"),
            F.col("views").cast("long").alias("views"),
            F.col("likes").cast("long").alias("likes"),
            F.col("comments").cast("long").alias("comments"),
        )
    )


def title_columns(positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> dict[str, Column]:
    cols = shape_columns("title")
    cols["title_sentiment"] = sentiment("title", positive, negative)
    return cols


def calendar_duration_columns() -> dict[str, Column]:
    dur0 = F.coalesce(F.col("duration_sec"), F.lit(0.0))
    return {
        "published_hour": F.hour("published_at").cast("int"),
        "published_dow": F.weekday("published_at").cast("int"),
        "published_month": F.month("published_at").cast("int"),
        "is_short": (dur0 <= 60).cast("int"),
        "log_duration": F.log1p(F.greatest(dur0, F.lit(0.0))),
    }


def post_publish_columns() -> dict[str, Column]:
    likes = F.coalesce(F.col("likes"), F.lit(0))
    comments = F.coalesce(F.col("comments"), F.lit(0))

    def ratio(x: Column) -> Column:
        return F.greatest(F.coalesce(safe_div(x, F.col("views")), F.lit(0.0)), F.lit(0.0))

    return {
        "like_ratio": ratio(likes),
        "comment_ratio": ratio(comments),
        "engagement": ratio(likes + comments),
    }


def channel_scale_columns() -> dict[str, Column]:
    subs, vc, vids = F.col("channel_subscriber_count"), F.col("channel_view_count"), F.col("channel_video_count")
    return {
        "channel_has_subscriber_count": subs.isNotNull().cast("int"),
        "channel_has_view_count": vc.isNotNull().cast("int"),
        "channel_has_video_count": vids.isNotNull().cast("int"),
        "channel_views_per_video": safe_div(vc, vids),
        "channel_subs_per_video": safe_div(subs, vids),
        "channel_views_per_sub": safe_div(vc, subs),
    }


def channel_dimension(channels: DataFrame) -> DataFrame:
    """One row per channel with its stored size figures, renamed for features."""
    return channels.select(
        "channel_id",
        F.col("subscriber_count").cast("long").alias("channel_subscriber_count"),
        F.col("view_count").cast("long").alias("channel_view_count"),
        F.col("video_count").cast("long").alias("channel_video_count"),
    )


def per_row_features(clean: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    return clean.withColumns(title_columns(positive, negative)).withColumns(calendar_duration_columns()).withColumns(
        post_publish_columns()
    )


def _full(fn, c: str, n: int, w) -> Column:
    """A rolling statistic over the previous n rows, NULL unless all n values are present."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(c).over(frame) == n, fn(c).over(frame))


def window_features(df: DataFrame, w, n: int) -> DataFrame:
    """History features over window ``w`` (ordered uploads of one channel); needs ``seq`` and ``_first_ts``."""
    prev_ts = F.lag("published_at", 1).over(w)
    df = df.withColumns(
        {
            "prev_views": F.lag("views", 1).over(w),
            "prev_like_ratio": F.lag("like_ratio", 1).over(w),
            "prev_comment_ratio": F.lag("comment_ratio", 1).over(w),
            "prev_engagement": F.lag("engagement", 1).over(w),
            "prev_short_rate": F.coalesce(F.lag("is_short", 1).over(w).cast("double"), F.lit(0.0)),
            "days_since_upload": clip(days_between("published_at", prev_ts), 0.0, 365.0),
            "_views_d": F.col("views").cast("double"),
            "_short_d": F.col("is_short").cast("double"),
            "_title_len_d": F.col("title_len").cast("double"),
        }
    )
    roll = {
        "ch_roll_avg_views": _full(F.avg, "_views_d", n, w),
        "ch_roll_std_views": _full(F.stddev_samp, "_views_d", n, w),
        "ch_roll_min_views": _full(F.min, "_views_d", n, w),
        "ch_roll_max_views": _full(F.max, "_views_d", n, w),
        "ch_roll_med_views": _full(lambda c: F.percentile(c, 0.5), "_views_d", n, w),
        "ch_roll_avg_duration": _full(F.avg, "duration_sec", n, w),
        "ch_roll_avg_title_len": _full(F.avg, "_title_len_d", n, w),
        "ch_roll_short_rate": _full(F.avg, "_short_d", n, w),
        "ch_roll_avg_like_ratio": _full(F.avg, "like_ratio", n, w),
        "ch_roll_avg_comment_ratio": _full(F.avg, "comment_ratio", n, w),
        "ch_roll_avg_engagement": _full(F.avg, "engagement", n, w),
        "ch_roll_avg_gap_days": _full(F.avg, "days_since_upload", n, w),
        "ch_roll_std_gap_days": _full(F.stddev_samp, "days_since_upload", n, w),
        "ch_recent_3_avg_views": _full(F.avg, "_views_d", 3, w),
        "ch_recent_5_avg_views": _full(F.avg, "_views_d", 5, w),
        "ch_recent_3_engagement": _full(F.avg, "engagement", 3, w),
        "ch_recent_5_engagement": _full(F.avg, "engagement", 5, w),
        "ch_trend_slope": _full(
            (lambda c: F.lit(0.0)) if n == 1 else (lambda c: F.regr_slope(c, F.col("seq").cast("double"))),
            "_views_d",
            n,
            w,
        ),
        "uploads_before_video": F.col("seq").cast("double"),
        "days_since_channel_start": clip(days_between("published_at", "_first_ts"), 0.0, 36500.0),
    }
    df = df.withColumns(roll)
    return df


def history_features(
    videos: DataFrame,
    channels: DataFrame | None,
    baseline_n: int = 10,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    positive=POSITIVE_WORDS,
    negative=NEGATIVE_WORDS,
) -> DataFrame:
    """Every clean upload with all per-row, channel and history features (no rows dropped)."""
    n = baseline_n
    rows = per_row_features(clean_rows(videos), positive, negative)
    chunked = chunk_for_history(rows, "channel_id", "published_at", "video_id", history=max(n, 5) + 1, chunk_rows=chunk_rows)
    if channels is not None:
        chunked = chunked.attach(channel_dimension(channels))
    w = chunked.window
    df = chunked.df
    if channels is None:
        df = df.withColumns(
            {
                "channel_subscriber_count": F.lit(None).cast("long"),
                "channel_view_count": F.lit(None).cast("long"),
                "channel_video_count": F.lit(None).cast("long"),
            }
        )

    df = df.withColumns({"seq": chunked.seq(), "_first_ts": chunked.key_min("published_at")})
    df = window_features(df, w, n)
    df = chunked.finish(df)
    return target_columns(df)


def target_columns(df: DataFrame) -> DataFrame:
    """Channel scale ratios, baseline features and the target, after the window pass."""
    df = df.drop("_first_ts", "_views_d", "_short_d", "_title_len_d")
    df = df.withColumns(channel_scale_columns())
    base = F.col("ch_roll_avg_views")
    df = df.withColumns(
        {
            "baseline_views": base,
            "baseline_log_views": F.log1p(base),
            "baseline_to_prev_views_ratio": safe_div(base, "prev_views"),
            "baseline_to_channel_total_views_ratio": safe_div(base, "channel_view_count"),
            "perf_ratio": safe_div("views", base),
        }
    )
    return df.withColumn("y", F.log1p("perf_ratio"))


def feature_frame(
    videos: DataFrame,
    channels: DataFrame | None,
    baseline_n: int = 10,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Feature rows with a usable target: the first N uploads of each channel and zero baselines drop out."""
    hist = history_features(videos, channels, baseline_n, chunk_rows)
    return hist.where(F.col("baseline_views").isNotNull() & (F.col("baseline_views") != 0) & F.col("y").isNotNull())


def clean_feature_input(videos: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Clean rows numbered by ``seq`` from 0 in channel order."""
    rows = clean_rows(videos)
    chunked = chunk_for_history(rows, "channel_id", "published_at", "video_id", history=1, chunk_rows=chunk_rows)
    out = chunked.df.withColumn("seq", chunked.seq())
    return chunked.finish(out).select(*BASE_COLUMNS, "seq")


def title_features(videos: DataFrame, positive=POSITIVE_WORDS, negative=NEGATIVE_WORDS) -> DataFrame:
    return clean_rows(videos).select("video_id", *[c.alias(k) for k, c in title_columns(positive, negative).items()])


def publish_and_duration_features(videos: DataFrame) -> DataFrame:
    return clean_rows(videos).select("video_id", *[c.alias(k) for k, c in calendar_duration_columns().items()])


def post_publish_features(videos: DataFrame) -> DataFrame:
    return clean_rows(videos).select("video_id", *[c.alias(k) for k, c in post_publish_columns().items()])


def channel_scale_features(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Clean uploads with their channel's stored figures and scale ratios."""
    joined = clean_rows(videos).select("video_id", "channel_id").join(channel_dimension(channels), "channel_id", "left")
    return joined.select(
        "video_id",
        "channel_id",
        "channel_subscriber_count",
        "channel_view_count",
        "channel_video_count",
        *[c.alias(k) for k, c in channel_scale_columns().items()],
    )


def select_history(hist: DataFrame, cols: list[str]) -> DataFrame:
    return hist.select("video_id", *cols)


PREVIOUS_COLUMNS = ["prev_views", "prev_like_ratio", "prev_comment_ratio", "prev_engagement", "prev_short_rate", "days_since_upload"]
ROLLING_VIEW_COLUMNS = ["ch_roll_avg_views", "ch_roll_std_views", "ch_roll_min_views", "ch_roll_max_views", "ch_roll_med_views"]
ROLLING_CONTENT_COLUMNS = [
    "ch_roll_avg_duration",
    "ch_roll_avg_title_len",
    "ch_roll_short_rate",
    "ch_roll_avg_like_ratio",
    "ch_roll_avg_comment_ratio",
    "ch_roll_avg_engagement",
]
ROLLING_GAP_COLUMNS = ["ch_roll_avg_gap_days", "ch_roll_std_gap_days"]
MOMENTUM_COLUMNS = ["ch_recent_3_avg_views", "ch_recent_5_avg_views", "ch_recent_3_engagement", "ch_recent_5_engagement"]
CLOCK_COLUMNS = ["uploads_before_video", "days_since_channel_start"]
TARGET_COLUMNS = [
    "channel_id",
    "views",
    "baseline_views",
    "baseline_log_views",
    "baseline_to_prev_views_ratio",
    "baseline_to_channel_total_views_ratio",
    "perf_ratio",
    "y",
]


def performance_target(videos: DataFrame, channels: DataFrame, baseline_n: int = 10, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    return feature_frame(videos, channels, baseline_n, chunk_rows).select("video_id", *TARGET_COLUMNS)


def top_outperformers(videos: DataFrame, channels: DataFrame | None = None, n: int = 20, baseline_n: int = 10,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The n uploads with the highest views relative to their channel's previous uploads."""
    frame = feature_frame(videos, channels, baseline_n, chunk_rows)
    top = frame.orderBy(F.col("perf_ratio").desc(), F.col("video_id").asc()).limit(n)
    w = Window.orderBy(F.col("perf_ratio").desc(), F.col("video_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "video_id",
        "channel_id",
        "title",
        "views",
        "baseline_views",
        "perf_ratio",
    )


def planned_upload_features(
    plans: DataFrame, videos: DataFrame, channels: DataFrame | None, baseline_n: int = 10
) -> DataFrame:
    """Features of each planned upload as the next upload of its channel, exactly as training computes them.

    Each plan is placed after its channel's last ``max(N, 5) + 1`` clean uploads
    (a bounded tail per channel) and the window features run per plan, so plans
    never see one another.  Position and channel age come from per-channel
    counts.  Only channels with at least N stored uploads give a row.  A plan's
    own counters are unknown and set to 0; they never enter its pre-publish features.
    """
    n = baseline_n
    h = max(n, 5) + 1
    clean = per_row_features(clean_rows(videos))
    stats = clean.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("_count"), F.min("published_at").alias("_first_ts")
    ).where(F.col("_count") >= n)
    tail_w = Window.partitionBy("channel_id").orderBy(F.col("published_at").desc(), F.col("video_id").desc())
    tail = clean.withColumn("_back", F.row_number().over(tail_w)).where(F.col("_back") <= h)
    eligible = plans.join(stats, "channel_id")
    hist = eligible.select("plan_id", "channel_id", "_count", "_first_ts").join(tail, "channel_id").withColumns(
        {"seq": F.col("_count") - F.col("_back"), "_is_plan": F.lit(0)}
    ).drop("_back")
    plan_rows = per_row_features(
        eligible.select(
            F.col("plan_id").alias("video_id"),
            "channel_id",
            F.coalesce(F.col("title"), F.lit("")).alias("title"),
            F.col("planned_at").alias("published_at"),
            F.col("duration_sec").cast("double").alias("duration_sec"),
            F.lit(0).cast("long").alias("views"),
            F.lit(0).cast("long").alias("likes"),
            F.lit(0).cast("long").alias("comments"),
            "plan_id", "_count", "_first_ts",
        )
    ).withColumns({"seq": F.col("_count"), "_is_plan": F.lit(1)})
    rows = hist.unionByName(plan_rows.select(*hist.columns))
    w = Window.partitionBy("plan_id").orderBy("_is_plan", "published_at", "video_id")
    out = window_features(rows, w, n).where(F.col("_is_plan") == 1).drop("_is_plan", "_count")
    if channels is not None:
        out = out.join(channel_dimension(channels), "channel_id", "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("long") for c in ["channel_subscriber_count", "channel_view_count", "channel_video_count"]})
    return target_columns(out).drop("video_id")


# Reference SQL (DuckDB, tables registered as views under their names) for the
# deterministic feature queries; the test suite compares each query with it.
_CLEAN_CTE = """
clean AS (
    SELECT video_id, channel_id, coalesce(title, '') AS title, published_at, CAST(duration_sec AS DOUBLE) AS duration_sec,
           views, likes, comments
    FROM videos
    WHERE channel_id IS NOT NULL AND published_at IS NOT NULL AND views IS NOT NULL
),
ratios AS (
    SELECT *,
           CASE WHEN views = 0 THEN 0.0 ELSE greatest(coalesce(likes, 0) / views, 0.0) END AS like_ratio,
           CASE WHEN views = 0 THEN 0.0 ELSE greatest(coalesce(comments, 0) / views, 0.0) END AS comment_ratio,
           CASE WHEN views = 0 THEN 0.0 ELSE greatest((coalesce(likes, 0) + coalesce(comments, 0)) / views, 0.0) END AS engagement,
           CASE WHEN coalesce(duration_sec, 0) <= 60 THEN 1 ELSE 0 END AS is_short
    FROM clean
)"""

CLEAN_FEATURE_INPUT_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id, channel_id, title, published_at, duration_sec, views, likes, comments,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) - 1 AS BIGINT) AS seq
FROM clean"""

PUBLISH_AND_DURATION_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id,
       CAST(hour(timezone('UTC', published_at)) AS INTEGER) AS published_hour,
       CAST(isodow(timezone('UTC', published_at)) - 1 AS INTEGER) AS published_dow,
       CAST(month(timezone('UTC', published_at)) AS INTEGER) AS published_month,
       CAST(is_short AS INTEGER) AS is_short,
       ln(1 + greatest(coalesce(duration_sec, 0.0), 0.0)) AS log_duration
FROM ratios"""

POST_PUBLISH_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id, like_ratio, comment_ratio, engagement FROM ratios"""

CHANNEL_SCALE_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT c.video_id, c.channel_id,
       ch.subscriber_count AS channel_subscriber_count, ch.view_count AS channel_view_count,
       ch.video_count AS channel_video_count,
       CAST(ch.subscriber_count IS NOT NULL AS INTEGER) AS channel_has_subscriber_count,
       CAST(ch.view_count IS NOT NULL AS INTEGER) AS channel_has_view_count,
       CAST(ch.video_count IS NOT NULL AS INTEGER) AS channel_has_video_count,
       CASE WHEN ch.video_count = 0 THEN NULL ELSE ch.view_count / ch.video_count END AS channel_views_per_video,
       CASE WHEN ch.video_count = 0 THEN NULL ELSE ch.subscriber_count / ch.video_count END AS channel_subs_per_video,
       CASE WHEN ch.subscriber_count = 0 THEN NULL ELSE ch.view_count / ch.subscriber_count END AS channel_views_per_sub
FROM clean c LEFT JOIN channels ch USING (channel_id)"""

ROLLING_VIEW_STATS_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id,
       CASE WHEN count(views) OVER w = 10 THEN avg(CAST(views AS DOUBLE)) OVER w END AS ch_roll_avg_views,
       CASE WHEN count(views) OVER w = 10 THEN stddev_samp(CAST(views AS DOUBLE)) OVER w END AS ch_roll_std_views,
       CASE WHEN count(views) OVER w = 10 THEN CAST(min(views) OVER w AS DOUBLE) END AS ch_roll_min_views,
       CASE WHEN count(views) OVER w = 10 THEN CAST(max(views) OVER w AS DOUBLE) END AS ch_roll_max_views,
       CASE WHEN count(views) OVER w = 10 THEN median(CAST(views AS DOUBLE)) OVER w END AS ch_roll_med_views
FROM clean
WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

PREVIOUS_VIDEO_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id,
       lag(views) OVER w AS prev_views,
       lag(like_ratio) OVER w AS prev_like_ratio,
       lag(comment_ratio) OVER w AS prev_comment_ratio,
       lag(engagement) OVER w AS prev_engagement,
       CAST(coalesce(lag(is_short) OVER w, 0) AS DOUBLE) AS prev_short_rate,
       CASE WHEN lag(published_at) OVER w IS NOT NULL
            THEN least(greatest((epoch_us(published_at) - epoch_us(lag(published_at) OVER w)) / 86400000000.0, 0.0), 365.0)
       END AS days_since_upload
FROM ratios
WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id)"""

RECENT_MOMENTUM_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id,
       CASE WHEN count(views) OVER w3 = 3 THEN avg(CAST(views AS DOUBLE)) OVER w3 END AS ch_recent_3_avg_views,
       CASE WHEN count(views) OVER w5 = 5 THEN avg(CAST(views AS DOUBLE)) OVER w5 END AS ch_recent_5_avg_views,
       CASE WHEN count(engagement) OVER w3 = 3 THEN avg(engagement) OVER w3 END AS ch_recent_3_engagement,
       CASE WHEN count(engagement) OVER w5 = 5 THEN avg(engagement) OVER w5 END AS ch_recent_5_engagement
FROM ratios
WINDOW w3 AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w5 AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)"""

CHANNEL_CLOCKS_SQL = "WITH" + _CLEAN_CTE + """
SELECT video_id,
       CAST(row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) - 1 AS DOUBLE) AS uploads_before_video,
       least(greatest((epoch_us(published_at) - epoch_us(min(published_at) OVER (PARTITION BY channel_id))) / 86400000000.0,
                      0.0), 36500.0) AS days_since_channel_start
FROM clean"""

PERFORMANCE_TARGET_SQL = "WITH" + _CLEAN_CTE + """,
base AS (
    SELECT *,
           CASE WHEN count(views) OVER w = 10 THEN avg(CAST(views AS DOUBLE)) OVER w END AS baseline_views,
           lag(views) OVER (PARTITION BY channel_id ORDER BY published_at, video_id) AS prev_views
    FROM clean
    WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT b.video_id, b.channel_id, b.views, b.baseline_views,
       ln(1 + b.baseline_views) AS baseline_log_views,
       CASE WHEN b.prev_views = 0 THEN NULL ELSE b.baseline_views / b.prev_views END AS baseline_to_prev_views_ratio,
       CASE WHEN ch.view_count = 0 THEN NULL ELSE b.baseline_views / ch.view_count END AS baseline_to_channel_total_views_ratio,
       b.views / b.baseline_views AS perf_ratio,
       ln(1 + b.views / b.baseline_views) AS y
FROM base b LEFT JOIN channels ch USING (channel_id)
WHERE b.baseline_views IS NOT NULL AND b.baseline_views <> 0"""

TOP_OUTPERFORMERS_SQL = "WITH" + _CLEAN_CTE + """,
base AS (
    SELECT *, CASE WHEN count(views) OVER w = 10 THEN avg(CAST(views AS DOUBLE)) OVER w END AS baseline_views
    FROM clean
    WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT *, views / baseline_views AS perf_ratio FROM base WHERE baseline_views IS NOT NULL AND baseline_views <> 0
)
SELECT CAST(row_number() OVER (ORDER BY perf_ratio DESC, video_id) AS INTEGER) AS rank,
       video_id, channel_id, title, views, baseline_views, perf_ratio
FROM scored
ORDER BY perf_ratio DESC, video_id
LIMIT 20"""


def _sql_word_list(words) -> str:
    return ", ".join("'" + w + "'" for w in words)


TITLE_FEATURES_SQL = "WITH" + _CLEAN_CTE + """,
shaped AS (
    SELECT video_id, title,
           least(length(title), 250) AS len_capped,
           len(regexp_extract_all(title, '[^\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+')) AS words,
           len(regexp_extract_all(title, '[A-Z]')) AS uppers,
           len(regexp_extract_all(title, '\\p{Nd}')) AS digits,
           len(regexp_extract_all(title, '!')) AS exclaims,
           len(regexp_extract_all(title, '\\?')) AS questions,
           regexp_extract_all(lower(title), '[a-z0-9'']+') AS tokens
    FROM clean
)
SELECT video_id,
       CAST(len_capped AS INTEGER) AS title_len,
       CAST(least(words, 60) AS INTEGER) AS title_words,
       CASE WHEN len_capped > 0 THEN least(1.0, uppers / len_capped) ELSE 0.0 END AS title_upper_ratio,
       CASE WHEN len_capped > 0 THEN least(1.0, digits / len_capped) ELSE 0.0 END AS title_digit_ratio,
       CAST(least(exclaims, 10) AS INTEGER) AS title_exclaim_count,
       CAST(least(questions, 10) AS INTEGER) AS title_question_count,
       CAST(digits > 0 AS INTEGER) AS title_has_number,
       CAST(questions > 0 AS INTEGER) AS title_has_question,
       CAST(exclaims > 0 AS INTEGER) AS title_has_exclaim,
       CASE WHEN len(tokens) = 0 THEN 0.0
            ELSE least(1.0, greatest(-1.0,
                 (len(list_filter(tokens, lambda t: t IN (""" + _sql_word_list(POSITIVE_WORDS) + """)))
                  - len(list_filter(tokens, lambda t: t IN (""" + _sql_word_list(NEGATIVE_WORDS) + """)))) / len(tokens)))
       END AS title_sentiment
FROM shaped"""

ROLLING_CONTENT_ENGAGEMENT_SQL = "WITH" + _CLEAN_CTE + """,
shaped AS (SELECT *, CAST(least(length(title), 250) AS DOUBLE) AS title_len FROM ratios)
SELECT video_id,
       CASE WHEN count(duration_sec) OVER w = 10 THEN avg(duration_sec) OVER w END AS ch_roll_avg_duration,
       CASE WHEN count(title_len) OVER w = 10 THEN avg(title_len) OVER w END AS ch_roll_avg_title_len,
       CASE WHEN count(is_short) OVER w = 10 THEN avg(CAST(is_short AS DOUBLE)) OVER w END AS ch_roll_short_rate,
       CASE WHEN count(like_ratio) OVER w = 10 THEN avg(like_ratio) OVER w END AS ch_roll_avg_like_ratio,
       CASE WHEN count(comment_ratio) OVER w = 10 THEN avg(comment_ratio) OVER w END AS ch_roll_avg_comment_ratio,
       CASE WHEN count(engagement) OVER w = 10 THEN avg(engagement) OVER w END AS ch_roll_avg_engagement
FROM shaped
WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

ROLLING_GAP_STATS_SQL = "WITH" + _CLEAN_CTE + """,
gaps AS (
    SELECT *,
           CASE WHEN lag(published_at) OVER o IS NOT NULL
                THEN least(greatest((epoch_us(published_at) - epoch_us(lag(published_at) OVER o)) / 86400000000.0, 0.0), 365.0)
           END AS gap
    FROM clean WINDOW o AS (PARTITION BY channel_id ORDER BY published_at, video_id)
)
SELECT video_id,
       CASE WHEN count(gap) OVER w = 10 THEN avg(gap) OVER w END AS ch_roll_avg_gap_days,
       CASE WHEN count(gap) OVER w = 10 THEN stddev_samp(gap) OVER w END AS ch_roll_std_gap_days
FROM gaps
WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

ROLLING_SLOPE_SQL = "WITH" + _CLEAN_CTE + """,
numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) AS DOUBLE) AS x FROM clean
)
SELECT video_id,
       CASE WHEN count(views) OVER w = 10 THEN regr_slope(CAST(views AS DOUBLE), x) OVER w END AS ch_trend_slope
FROM numbered
WINDOW w AS (PARTITION BY channel_id ORDER BY published_at, video_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

_SPLIT_CTE = PERFORMANCE_TARGET_SQL.replace(
    "SELECT b.video_id, b.channel_id, b.views, b.baseline_views,",
    "SELECT b.video_id, b.channel_id, b.published_at, b.views, b.baseline_views,",
)
_TIME_SPLIT_CTE = "WITH target AS (" + _SPLIT_CTE + """),
positioned AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) - 1 AS i,
           count(*) OVER (PARTITION BY channel_id) AS n
    FROM target
),
split AS (SELECT *, n > 1 AND i * 5 >= 4 * (n - 1) AS is_test FROM positioned)"""

SPLIT_BY_TIME_SQL = _TIME_SPLIT_CTE + "\nSELECT video_id, channel_id, is_test FROM split"

BASELINE_PREDICTOR_METRICS_SQL = _TIME_SPLIT_CTE + """
SELECT avg(abs(views - greatest(0.0, baseline_views))) AS MAE_views,
       avg(abs(greatest(views, 1.0) - greatest(greatest(0.0, baseline_views), 1.0)) / greatest(views, 1.0)) AS MAPE_views,
       avg(abs(perf_ratio - 1.0)) AS MAE_ratio,
       avg(abs(greatest(perf_ratio, 1e-6) - 1.0) / greatest(perf_ratio, 1e-6)) AS MAPE_ratio
FROM split WHERE is_test"""

EVALUATION_PROFILE_SQL = _TIME_SPLIT_CTE + """
SELECT count(*) FILTER (WHERE is_test) AS test_rows,
       count(DISTINCT channel_id) FILTER (WHERE NOT is_test) AS train_channels,
       count(DISTINCT channel_id) FILTER (WHERE is_test) AS test_channels,
       avg(CAST(views AS DOUBLE)) FILTER (WHERE is_test) AS mean_views_test,
       median(CAST(views AS DOUBLE)) FILTER (WHERE is_test) AS median_views_test,
       avg(baseline_views) FILTER (WHERE is_test) AS mean_baseline_views,
       median(baseline_views) FILTER (WHERE is_test) AS median_baseline_views,
       CASE WHEN avg(baseline_views) FILTER (WHERE is_test) > 0
            THEN avg(abs(views - greatest(0.0, baseline_views))) FILTER (WHERE is_test)
                 / avg(baseline_views) FILTER (WHERE is_test) END AS mae_over_mean_baseline
FROM split"""

EVEN_SAMPLE_SQL = _TIME_SPLIT_CTE + """,
ordered AS (
    SELECT video_id, channel_id, row_number() OVER (ORDER BY channel_id, published_at, video_id) - 1 AS j,
           count(*) OVER () AS n
    FROM split WHERE is_test
),
sized AS (SELECT *, least(n, 2000) AS m FROM ordered)
SELECT video_id, channel_id, CAST(j AS BIGINT) AS j FROM sized
WHERE (m = 1 AND j = 0)
   OR (m > 1 AND (CAST(ceil(j * (m - 1) / (n - 1)) AS BIGINT) * (n - 1)) // (m - 1) = j)"""
