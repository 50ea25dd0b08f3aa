"""Videos and channels that keyword sessions share, to relate keywords and spot saturated topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 1000


def session_members(search_responses: DataFrame) -> DataFrame:
    """Distinct videos and channels per keyword session: ``query_id``, ``kind`` and ``member``.

    Hits without a video ID count for neither. Repeated hits and pages change nothing.
    """
    hits = search_responses.where("kind = 'keyword'").select("query_id", F.explode("items").alias("hit"))
    hits = hits.where("hit.id.videoId != ''")
    both = F.array(
        F.struct(F.lit("video").alias("kind"), F.col("hit.id.videoId").alias("member")),
        F.struct(F.lit("channel").alias("kind"), F.col("hit.snippet.channelId").alias("member")),
    )
    return hits.select("query_id", F.inline(both)).where("member != ''").distinct()


def keyword_session_overlap(search_responses: DataFrame, tile: int = TILE) -> DataFrame:
    """Per pair of sessions that share a video or channel: how many, and their share of what either has.

    Sessions meet in the list of each member. A video that nearly every search returns has a very long list, so lists are cut
    into tiles of about ``tile`` sessions, and each pair of tiles is joined on its own: no task holds more than one such pair.
    """
    members = session_members(search_responses)
    sizes = members.groupBy("kind", "member").agg(F.count(F.lit(1)).alias("sessions")).where("sessions > 1")
    tiles = F.ceil(F.col("sessions") / tile)
    placed = members.join(sizes, ["kind", "member"]).withColumn("tiles", tiles)
    placed = placed.withColumn("tile", F.pmod(F.xxhash64("query_id"), "tiles"))

    cell = ["kind", "member", "low", "high"]
    one = placed.select("kind", "member", F.col("query_id").alias("a"), F.col("tile").alias("low"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("high"))
    other = placed.select("kind", "member", F.col("query_id").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), "tile")).alias("low"), F.col("tile").alias("high"))
    met = one.join(other, cell).where("low < high or a < b")
    of = lambda kind: F.count_if(F.col("kind") == kind)
    pairs = met.groupBy(F.least("a", "b").alias("query_a"), F.greatest("a", "b").alias("query_b"))
    pairs = pairs.agg(of("video").alias("shared_videos"), of("channel").alias("shared_channels"))

    totals = members.groupBy("query_id").agg(of("video").alias("videos"), of("channel").alias("channels"))
    for side in "ab":
        named = totals.select(F.col("query_id").alias(f"query_{side}"), F.col("videos").alias(f"videos_{side}"), F.col("channels").alias(f"channels_{side}"))
        pairs = pairs.join(named, f"query_{side}")
    return pairs.select(
        "query_a", "query_b", "shared_videos", "shared_channels",
        _overlap("videos").alias("video_overlap"), _overlap("channels").alias("channel_overlap"),
    )


def _overlap(what: str) -> Column:
    either = F.col(f"{what}_a") + F.col(f"{what}_b") - F.col(f"shared_{what}")
    return F.coalesce(F.try_divide(F.col(f"shared_{what}").cast("double"), either.cast("double")), F.lit(0.0))


# Reference SQL (DuckDB, tables registered as views under their names).
KEYWORD_SESSION_OVERLAP_SQL = """
WITH hits AS (SELECT query_id, unnest(items) AS it FROM search_responses WHERE kind = 'keyword'),
kept AS (SELECT query_id, it.id.videoId AS video, it.snippet.channelId AS channel FROM hits WHERE it.id.videoId <> ''),
members AS (
    SELECT DISTINCT query_id, 'video' AS kind, video AS member FROM kept
    UNION ALL
    SELECT DISTINCT query_id, 'channel', channel FROM kept WHERE channel <> ''
),
totals AS (
    SELECT query_id, count(*) FILTER (WHERE kind = 'video') AS videos, count(*) FILTER (WHERE kind = 'channel') AS channels
    FROM members GROUP BY query_id
),
pairs AS (
    SELECT a.query_id AS query_a, b.query_id AS query_b, count(*) FILTER (WHERE a.kind = 'video') AS shared_videos,
           count(*) FILTER (WHERE a.kind = 'channel') AS shared_channels
    FROM members a JOIN members b ON a.kind = b.kind AND a.member = b.member AND a.query_id < b.query_id
    GROUP BY a.query_id, b.query_id
)
SELECT p.*, shared_videos / (a.videos + b.videos - shared_videos) AS video_overlap,
       CASE WHEN a.channels + b.channels = 0 THEN 0.0
            ELSE shared_channels / (a.channels + b.channels - shared_channels) END AS channel_overlap
FROM pairs p JOIN totals a ON a.query_id = query_a JOIN totals b ON b.query_id = query_b"""
