"""Title words that go with uploads above or below their channel's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.features import PERFORMANCE_TARGET_SQL, feature_frame


def title_word_lift(videos: DataFrame, baseline_n: int = 10) -> DataFrame:
    """Per title word: uploads and channels that use it, and their mean target against that of all other uploads.

    Words are runs of letters a-z, digits and apostrophes of the lower-cased title, each counted once a title.
    """
    rows = feature_frame(videos, None, baseline_n).select("video_id", "channel_id", "y")
    rows = rows.join(videos.select("video_id", F.coalesce("title", F.lit("")).alias("title")), "video_id")
    words = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit("([a-z0-9']+)"), F.lit(1)))
    # First by channel, so that channels are counted without gathering all uploads of a common word.
    by_channel = rows.select("channel_id", "y", F.explode(words).alias("token")).groupBy("token", "channel_id")
    by_channel = by_channel.agg(F.count("y").alias("n"), F.sum("y").alias("sum"))
    found = by_channel.groupBy("token").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("channels"), F.sum("sum").alias("sum"))
    whole = rows.agg(F.struct(F.count("y").alias("n"), F.sum("y").alias("sum"))).scalar()
    others = whole["n"] - F.col("n")
    found = found.withColumns({
        "mean_y_with": F.col("sum") / F.col("n"),
        "mean_y_without": F.when(others > 0, (whole["sum"] - F.col("sum")) / others),
    })
    lift = F.try_divide("mean_y_with", "mean_y_without")
    return found.select("token", F.col("n").alias("uploads"), "channels", "mean_y_with", "mean_y_without", lift.alias("lift"))


# Reference SQL (DuckDB, tables registered as views under their names).
TITLE_WORD_LIFT_SQL = "WITH target AS (" + PERFORMANCE_TARGET_SQL + """),
rows AS (SELECT t.video_id, v.channel_id, t.y, lower(coalesce(v.title, '')) AS title FROM target t JOIN videos v USING (video_id)),
words AS (SELECT channel_id, y, unnest(list_distinct(regexp_extract_all(title, '[a-z0-9'']+'))) AS token FROM rows),
found AS (
    SELECT token, count(*) AS uploads, count(DISTINCT channel_id) AS channels, avg(y) AS mean_y_with, sum(y) AS total
    FROM words GROUP BY token
),
compared AS (
    SELECT f.*, CASE WHEN a.n > uploads THEN (a.total - f.total) / (a.n - uploads) END AS mean_y_without
    FROM found f, (SELECT count(*) AS n, sum(y) AS total FROM rows) a
)
SELECT token, uploads, channels, mean_y_with, mean_y_without, mean_y_with / nullif(mean_y_without, 0) AS lift FROM compared"""
