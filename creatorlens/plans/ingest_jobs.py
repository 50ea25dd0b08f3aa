"""Named ingestion jobs over a folder of landed and stored tables.

These return what a harvest step would produce or write, without writing; the
writing entry point is ``creatorlens.operators.ingest.run_harvest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import backfill, ingest
from creatorlens.session import new_folder, prepare
from creatorlens.sources import channel_list as cl
from creatorlens.sources import landed
from creatorlens.sources.tables import read_table
from creatorlens.sources.warehouse import Warehouse


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def read_channel_list(spark: SparkSession, base: str) -> DataFrame:
    return cl.channel_tokens(_read(spark, base, "channel_list"))


def classify_channel_refs(spark: SparkSession, base: str) -> DataFrame:
    return cl.classify_channel_refs(cl.channel_tokens(_read(spark, base, "channel_list")))


def resolve_channels(spark: SparkSession, base: str) -> DataFrame:
    tokens = cl.channel_tokens(_read(spark, base, "channel_list"))
    return ingest.resolve_channels(tokens, _read(spark, base, "search_responses"))


def stale_channels(spark: SparkSession, base: str, ttl_hours: float = 12.0, force: bool = False) -> DataFrame:
    tokens = cl.channel_tokens(_read(spark, base, "channel_list"))
    resolved = ingest.resolve_channels(tokens, _read(spark, base, "search_responses"))
    return ingest.stale_channels(resolved, _read(spark, base, "fetch_log"), ttl_hours=ttl_hours, force=force)


def ingest_channel_payloads(spark: SparkSession, base: str) -> DataFrame:
    return ingest.merge_channels(_read(spark, base, "channel_responses"), _read(spark, base, "channels"))


def normalize_videos(spark: SparkSession, base: str) -> DataFrame:
    return landed.normalize_videos(_read(spark, base, "video_responses"))


def normalize_with_ratios(spark: SparkSession, base: str) -> DataFrame:
    return landed.normalize_with_ratios(_read(spark, base, "video_responses"))


def upsert_videos(spark: SparkSession, base: str) -> DataFrame:
    valid = landed.valid_video_rows(_read(spark, base, "video_responses"))
    return ingest.upsert_videos(valid, _read(spark, base, "videos"))


def append_snapshots(spark: SparkSession, base: str) -> DataFrame:
    valid = landed.valid_video_rows(_read(spark, base, "video_responses"))
    return ingest.append_snapshots(valid, _read(spark, base, "video_snapshots"))


def resnapshot_recent(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    appended, _ = ingest.resnapshot_recent(
        _read(spark, base, "videos"), _read(spark, base, "video_responses"), _read(spark, base, "video_snapshots"), k
    )
    return appended


def read_playlist_items(spark: SparkSession, base: str, max_videos: int = 200) -> DataFrame:
    return landed.playlist_items(_read(spark, base, "playlist_pages"), max_videos)


def new_uploads(spark: SparkSession, base: str, max_videos: int = 200) -> DataFrame:
    return ingest.new_uploads(_read(spark, base, "playlist_pages"), _read(spark, base, "videos"), max_videos)


def read_search_results(spark: SparkSession, base: str, max_results: int = 50) -> DataFrame:
    return landed.search_results(_read(spark, base, "search_responses"), max_results)


def video_metadata(spark: SparkSession, base: str) -> DataFrame:
    return landed.video_metadata(_read(spark, base, "search_responses"), _read(spark, base, "video_responses"))


def harvest_channels(spark: SparkSession, base: str) -> DataFrame:
    names = [
        "channel_list", "search_responses", "channel_responses", "playlist_pages", "video_responses",
        "channels", "videos", "video_snapshots", "fetch_log",
    ]
    t = {n: _read(spark, base, n) for n in names}
    plan = ingest.plan_harvest(
        t["channel_list"], t["search_responses"], t["channel_responses"], t["playlist_pages"], t["video_responses"],
        t["channels"], t["videos"], t["video_snapshots"], t["fetch_log"],
    )
    return plan.report


def backfill_uploads(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Runs on the warehouse at ``root``, by default a new one that begins with the stored tables."""
    warehouse = Warehouse(prepare(spark), root or new_folder(spark, "warehouse"), seed=base)
    return backfill.run_backfill(warehouse, _read(spark, base, "playlist_pages"), _read(spark, base, "video_responses"))
