"""Repair of gaps in stored uploads.

An incremental harvest reads a channel's upload list down to the first stored video. What lies below and isn't stored was
missed, by a failed run or the cap on a harvest, and no later harvest would fetch it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.operators.ingest import append_snapshots, new_uploads, upsert_videos
from creatorlens.sources.landed import NORMALIZE_VIDEOS_SQL, latest_items, playlist_items, valid_video_rows


def missed_uploads(playlist_pages: DataFrame, videos: DataFrame, max_videos: int = 200) -> DataFrame:
    """Listed videos that are stored under no channel and that the next incremental harvest won't return either."""
    listed = playlist_items(playlist_pages, None).groupBy("playlist_id", "channel_id", "video_id").agg(F.min("position").alias("position"))
    missed = listed.join(videos.select("video_id"), "video_id", "left_anti")
    return missed.join(new_uploads(playlist_pages, videos, max_videos).select("playlist_id", "video_id"), ["playlist_id", "video_id"], "left_anti")


def run_backfill(warehouse, playlist_pages: DataFrame, video_responses: DataFrame, max_videos: int = 200) -> DataFrame:
    """Stores missed uploads that have a valid payload; returns all missed ones, with ``found`` telling which had one.

    Snapshots are committed before videos: if a run fails between, the videos are still missed and the next run stores them,
    without a second snapshot. The fetch log stays as it is, for no channel was harvested.
    """
    warehouse.init_tables()
    videos = warehouse.read("videos")
    missed = missed_uploads(playlist_pages, videos, max_videos)
    valid = valid_video_rows(video_responses)
    wanted = missed.select("video_id").distinct()
    added = append_snapshots(valid, warehouse.read("video_snapshots"), wanted)
    merged = upsert_videos(valid, videos, wanted)
    warehouse.append("video_snapshots", added.withColumn("ingested_at_utc", F.current_timestamp()))
    warehouse.write("videos", merged)
    latest = latest_items(valid.join(wanted, "video_id", "left_semi"), "video_id")
    latest = latest.select("video_id", F.lit(True).alias("found"), "title", "published_at", "views")
    return missed.join(latest, "video_id", "left").select(
        "playlist_id", "channel_id", "video_id", "position", F.coalesce("found", F.lit(False)).alias("found"), "title", "published_at", "views"
    )


# Reference SQL (DuckDB, tables registered as views under their names) for harvests of up to 200 videos.
BACKFILL_UPLOADS_SQL = "WITH normalized AS (" + NORMALIZE_VIDEOS_SQL + """),
latest AS (
    SELECT * FROM normalized WHERE valid
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at_utc DESC, page DESC, pos DESC, response_id DESC) = 1
),
pages AS (
    SELECT * FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page ORDER BY fetched_at_utc DESC) = 1
),
items AS (SELECT playlist_id, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM pages),
listed AS (
    SELECT playlist_id, 'UC' || substr(playlist_id, 3) AS channel_id, it.contentDetails.videoId AS video_id,
           CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY page, pos) - 1 AS INTEGER) AS position
    FROM items WHERE it.contentDetails.videoId IS NOT NULL
),
stops AS (SELECT playlist_id, min(position) AS stop FROM listed JOIN videos USING (channel_id, video_id) GROUP BY playlist_id),
firsts AS (SELECT playlist_id, channel_id, video_id, min(position) AS position FROM listed GROUP BY ALL)
SELECT f.playlist_id, f.channel_id, f.video_id, f.position, l.video_id IS NOT NULL AS found, l.title, l.published_at, l.views
FROM firsts f LEFT JOIN stops s USING (playlist_id) LEFT JOIN latest l USING (video_id)
WHERE f.video_id NOT IN (SELECT video_id FROM videos) AND f.position >= least(coalesce(s.stop, 200), 200)"""
