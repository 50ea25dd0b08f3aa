"""Incremental harvest: resolve the channel list, gate by TTL, find new uploads, merge payloads.

The harvest of every listed channel is one set of DataFrame jobs.  ``plan_harvest``
computes the per-token report and the new state of the four stored tables
without writing anything; ``run_harvest`` writes them in the order that keeps a
failed run retryable: snapshots first (once a video is stored, the incremental
playlist scan stops at it), then videos, channels, and the fetch log last.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import micros_between
from creatorlens.operators.reports import recent_videos, top_k
from creatorlens.sources.channel_list import (
    CLASSIFY_SELECT,
    DEFAULT_HOST,
    TOKENS_CTE,
    channel_tokens,
    classify_channel_refs,
)
from creatorlens.sources.landed import (
    channel_batch_times,
    first_items,
    latest_channel_payloads,
    latest_items,
    playlist_items,
    search_pages,
    NORMALIZE_VIDEOS_SQL,
    valid_video_rows,
    video_items,
)

DEFAULT_AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
VIDEO_COLUMNS = ["video_id", "channel_id", "title", "published_at", "duration_sec", "views", "likes", "comments"]
SNAPSHOT_COLUMNS = ["video_id", "channel_id", "snapshot_at_utc", "views", "likes", "comments"]


def resolve_channels(tokens: DataFrame, search_responses: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Channel ID per distinct token: IDs as given, handles and names from landed channel searches."""
    refs = classify_channel_refs(tokens, host)
    pages = search_pages(search_responses, "channel")
    # One session per lookup text: the latest fetched, then the greatest query_id.
    sessions = pages.groupBy("q", "query_id").agg(F.max("fetched_at_utc").alias("_at"))
    chosen = top_k(sessions, "q", [F.col("_at").desc(), F.col("query_id").desc()], 1, "_r").select("q", "query_id")
    items = pages.join(chosen, ["q", "query_id"]).select(
        "q", "page", F.posexplode("items").alias("_pos", "_it")
    )
    found = items.select(
        "q", "page", "_pos", F.coalesce(F.col("_it.id.channelId"), F.col("_it.snippet.channelId")).alias("_cid")
    ).where(F.col("_cid").isNotNull())
    first = found.groupBy("q").agg(F.min_by("_cid", F.struct("page", "_pos")).alias("_found"))
    joined = refs.join(first, refs["value"] == first["q"], "left")
    channel = F.when(F.col("kind") == "id", F.col("value")).otherwise(F.col("_found"))
    return joined.select("token", "kind", channel.alias("channel_id"), channel.isNotNull().alias("resolved"))


def stale_channels(
    resolved: DataFrame,
    fetch_log: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    ttl_hours: float = 12.0,
    force: bool = False,
) -> DataFrame:
    """Refresh decision per resolved channel: forced, never fetched, unparsable stamp, expired or fresh."""
    ids = resolved.where(F.col("channel_id").isNotNull()).select("channel_id").distinct()
    log = fetch_log.select("channel_id", "last_fetched_at_utc", F.lit(True).alias("_seen"))
    joined = ids.join(log, "channel_id", "left")
    age = micros_between(F.lit(as_of).cast("timestamp"), "last_fetched_at_utc")
    reason = (
        F.when(F.lit(force), "forced")
        .when(F.col("_seen").isNull(), "never")
        .when(F.col("last_fetched_at_utc").isNull(), "unparsable")
        .when(age > int(ttl_hours * 3_600_000_000), "expired")
        .otherwise("fresh")
    )
    return joined.select(
        "channel_id", "last_fetched_at_utc", (reason != "fresh").alias("due"), reason.alias("reason")
    )


def new_uploads(playlist_pages: DataFrame, videos: DataFrame, max_videos: int = 200) -> DataFrame:
    """The playlist prefix before the first video already stored for that channel, capped; no backfill."""
    items = playlist_items(playlist_pages, None)
    known = videos.select("channel_id", "video_id").distinct().withColumn("_known", F.lit(True))
    marked = items.join(known, ["channel_id", "video_id"], "left")
    stops = marked.where(F.col("_known")).groupBy("playlist_id").agg(F.min("position").alias("_stop"))
    kept = items.join(stops, "playlist_id", "left").where(
        (F.col("_stop").isNull() | (F.col("position") < F.col("_stop"))) & (F.col("position") < max_videos)
    )
    return kept.select("playlist_id", "channel_id", "position", "video_id")


def merge_channels(channel_responses: DataFrame, channels: DataFrame) -> DataFrame:
    """Stored channels with every successful latest response replacing its row whole."""
    latest = latest_channel_payloads(channel_responses).where("ok")
    fresh = latest.select(
        "channel_id", "title", "subscriber_count", "view_count", "video_count", "fetched_at_utc"
    )
    kept = channels.join(fresh.select("channel_id"), "channel_id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def merge_fetch_log(fetch_log: DataFrame, fetched: DataFrame) -> DataFrame:
    """Fetch log with ``fetched(channel_id, last_fetched_at_utc)`` replacing its channels' rows."""
    kept = fetch_log.join(fetched.select("channel_id"), "channel_id", "left_anti")
    return kept.select("channel_id", "last_fetched_at_utc").unionByName(fetched.select("channel_id", "last_fetched_at_utc"))


def _restrict(valid_items: DataFrame, ids: DataFrame | None) -> DataFrame:
    return valid_items if ids is None else valid_items.join(ids.select("video_id").distinct(), "video_id", "left_semi")


def batch_video_rows(valid_items: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Winning row per video (last in landing order) with its channel's batch time as fetch time.

    Batch times come from the whole landed batch; ``ids`` optionally limits which videos are written.
    """
    times = channel_batch_times(valid_items)
    winners = latest_items(_restrict(valid_items, ids), "video_id")
    return winners.join(times, "channel_id", "left").select(
        *VIDEO_COLUMNS, F.col("batch_at").alias("fetched_at_utc")
    )


def upsert_videos(valid_items: DataFrame, videos: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Stored videos with each batch video's row replaced whole (channel included)."""
    batch = batch_video_rows(valid_items, ids)
    kept = videos.join(batch.select("video_id"), "video_id", "left_anti")
    return kept.select(*batch.columns).unionByName(batch)


def snapshot_candidates(valid_items: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One snapshot per batch video: first row's counters, at its channel's batch time."""
    times = channel_batch_times(valid_items)
    firsts = first_items(_restrict(valid_items, ids), "video_id")
    return firsts.join(times, "channel_id", "left").select(
        "video_id", "channel_id", F.col("batch_at").alias("snapshot_at_utc"), "views", "likes", "comments"
    )


def append_snapshots(valid_items: DataFrame, snapshots: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Snapshots of the batch whose (video, time) is not stored yet: the rows to append."""
    cand = snapshot_candidates(valid_items, ids)
    stored = snapshots.select("video_id", "snapshot_at_utc")
    return cand.join(stored, ["video_id", "snapshot_at_utc"], "left_anti").select(*SNAPSHOT_COLUMNS)


def resnapshot_recent(
    videos: DataFrame, video_responses: DataFrame, snapshots: DataFrame, k: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Fresh snapshots of each channel's k newest stored uploads, and the refreshed video rows.

    Returns ``(appended snapshots, upserted videos table)``; the fetch log is untouched.
    """
    recent = recent_videos(videos, k).select("video_id", F.col("channel_id").alias("_stored_channel"))
    valid = valid_video_rows(video_responses)
    times = channel_batch_times(valid).withColumnRenamed("channel_id", "_stored_channel")
    firsts = first_items(valid.join(recent.select("video_id"), "video_id", "left_semi"), "video_id").drop("channel_id")
    cand = (
        firsts.join(recent, "video_id")
        .join(times, "_stored_channel")
        .select(
            "video_id",
            F.col("_stored_channel").alias("channel_id"),
            F.col("batch_at").alias("snapshot_at_utc"),
            "views",
            "likes",
            "comments",
        )
    )
    appended = cand.join(snapshots.select("video_id", "snapshot_at_utc"), ["video_id", "snapshot_at_utc"], "left_anti")
    refreshed = upsert_videos(valid, videos, recent)
    return appended.select(*SNAPSHOT_COLUMNS), refreshed


@dataclass
class HarvestPlan:
    report: DataFrame
    snapshots_to_append: DataFrame
    videos: DataFrame
    channels: DataFrame
    fetch_log: DataFrame
    rejects: DataFrame
    unresolved: DataFrame


def plan_harvest(
    channel_list: DataFrame,
    search_responses: DataFrame,
    channel_responses: DataFrame,
    playlist_pages: DataFrame,
    video_responses: DataFrame,
    channels: DataFrame,
    videos: DataFrame,
    snapshots: DataFrame,
    fetch_log: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    ttl_hours: float = 12.0,
    max_videos: int = 200,
    force: bool = False,
    mode: str = "incremental",
) -> HarvestPlan:
    """Everything one harvest would change, as DataFrames, plus the per-token report."""
    tokens = channel_tokens(channel_list)
    resolved = resolve_channels(tokens, search_responses)
    stale = stale_channels(resolved, fetch_log, as_of, ttl_hours, force)
    payloads = latest_channel_payloads(channel_responses).select(
        "channel_id", F.col("ok").alias("_fetch_ok"), F.col("fetched_at_utc").alias("_fetched_at")
    )
    decided = stale.join(payloads, "channel_id", "left").select(
        "channel_id",
        F.when(~F.col("due"), "fresh")
        .when(F.coalesce(F.col("_fetch_ok"), F.lit(False)), "ok")
        .otherwise("failed")
        .alias("status"),
        "_fetched_at",
    )
    ok_channels = decided.where(F.col("status") == "ok")

    if mode == "full":
        listed = playlist_items(playlist_pages, max_videos)
    else:
        listed = new_uploads(playlist_pages, videos, max_videos)
    wanted = listed.join(ok_channels.select("channel_id"), "channel_id", "left_semi").select("channel_id", "video_id")

    items = valid_video_rows(video_responses)
    batch_ids = items.select("video_id").distinct().join(wanted.select("video_id").distinct(), "video_id")
    new_counts = (
        wanted.join(batch_ids, "video_id", "left_semi")
        .groupBy("channel_id")
        .agg(F.count_distinct("video_id").alias("new_videos"))
    )

    report = (
        resolved.join(decided, "channel_id", "left")
        .join(new_counts, "channel_id", "left")
        .select(
            "token",
            "channel_id",
            F.when(~F.col("resolved"), "unresolved").otherwise(F.col("status")).alias("status"),
            F.when(F.col("status") == "ok", F.coalesce(F.col("new_videos"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("new_videos"),
        )
    )

    ok_responses = channel_responses.join(ok_channels.select("channel_id"), "channel_id", "left_semi")
    fetched = ok_channels.select("channel_id", F.col("_fetched_at").alias("last_fetched_at_utc"))
    rejects = video_items_rejected(video_responses)
    return HarvestPlan(
        report=report,
        snapshots_to_append=append_snapshots(items, snapshots, batch_ids),
        videos=upsert_videos(items, videos, batch_ids),
        channels=merge_channels(ok_responses, channels),
        fetch_log=merge_fetch_log(fetch_log, fetched),
        rejects=rejects,
        unresolved=resolved.where(~F.col("resolved")).select("token", "kind"),
    )


def video_items_rejected(video_responses: DataFrame) -> DataFrame:
    """Quarantined payload items with the reason they were rejected."""
    return video_items(video_responses).where(~F.col("valid")).select(
        "response_id", "pos", "raw_id", "fetched_at_utc", "page", "reason"
    )


def run_harvest(warehouse, landed: dict[str, DataFrame], **params) -> DataFrame:
    """Plan and write one harvest into a ``Warehouse``; returns the per-token report.

    Write order: snapshots, videos, channels, fetch log.  The plan reads fixed,
    committed versions, so the report and every new state stay reproducible
    after the writes (a recomputed partition reads the same inputs).
    """
    warehouse.init_tables()
    plan = plan_harvest(
        landed["channel_list"],
        landed["search_responses"],
        landed["channel_responses"],
        landed["playlist_pages"],
        landed["video_responses"],
        warehouse.read("channels"),
        warehouse.read("videos"),
        warehouse.read("video_snapshots"),
        warehouse.read("fetch_log"),
        **params,
    )
    as_of = params.get("as_of", DEFAULT_AS_OF)
    warehouse.append(
        "video_snapshots", plan.snapshots_to_append.withColumn("ingested_at_utc", F.lit(as_of).cast("timestamp"))
    )
    warehouse.write("videos", plan.videos)
    warehouse.write("channels", plan.channels)
    warehouse.write("fetch_log", plan.fetch_log)
    run_id = uuid.uuid4().hex
    plan.rejects.write.mode("errorifexists").parquet(os.path.join(warehouse.root, "_rejects", f"run={run_id}"))
    plan.unresolved.write.mode("errorifexists").parquet(os.path.join(warehouse.root, "_unresolved", f"run={run_id}"))
    return plan.report


def run_resnapshot(warehouse, video_responses: DataFrame, k: int = 50) -> DataFrame:
    """Snapshot each channel's k newest stored uploads again from landed payloads and write the result.

    Snapshots are appended first, then the refreshed videos are written; the
    fetch log is left alone because no channel was harvested.  Returns the
    appended rows.
    """
    warehouse.init_tables()
    appended, refreshed = resnapshot_recent(
        warehouse.read("videos"), video_responses, warehouse.read("video_snapshots"), k
    )
    stamp = F.current_timestamp()
    warehouse.append("video_snapshots", appended.withColumn("ingested_at_utc", stamp))
    warehouse.write("videos", refreshed)
    return appended


# Reference SQL (DuckDB, tables registered as views under their names) for
# resolution and the TTL gate at the default as_of (2024-02-01 00:00 UTC) and TTL (12 h).
_RESOLVED_CTE = (
    "WITH"
    + TOKENS_CTE
    + """,
refs AS (""" + CLASSIFY_SELECT + """),
pages AS (
    SELECT * FROM search_responses WHERE kind = 'channel'
    QUALIFY row_number() OVER (PARTITION BY query_id, anchor_video_id, page ORDER BY fetched_at_utc DESC) = 1
),
sessions AS (SELECT q, query_id, max(fetched_at_utc) AS last_at FROM pages GROUP BY q, query_id),
chosen AS (
    SELECT q, query_id FROM sessions QUALIFY row_number() OVER (PARTITION BY q ORDER BY last_at DESC, query_id DESC) = 1
),
items AS (
    SELECT p.q, p.page, unnest(p.items) AS it, generate_subscripts(p.items, 1) AS pos
    FROM pages p JOIN chosen c ON p.q = c.q AND p.query_id = c.query_id
),
found AS (
    SELECT q, coalesce(it.id.channelId, it.snippet.channelId) AS cid FROM items
    WHERE coalesce(it.id.channelId, it.snippet.channelId) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q ORDER BY page, pos) = 1
),
resolved AS (
    SELECT r.token, r.kind, CASE WHEN r.kind = 'id' THEN r.value ELSE f.cid END AS channel_id
    FROM refs r LEFT JOIN found f ON r.value = f.q
)"""
)

RESOLVE_CHANNELS_SQL = _RESOLVED_CTE + """
SELECT token, kind, channel_id, channel_id IS NOT NULL AS resolved FROM resolved"""

STALE_CHANNELS_SQL = _RESOLVED_CTE + """,
ids AS (SELECT DISTINCT channel_id FROM resolved WHERE channel_id IS NOT NULL),
joined AS (
    SELECT i.channel_id, l.last_fetched_at_utc, l.channel_id IS NOT NULL AS seen,
           epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(l.last_fetched_at_utc) AS age_us
    FROM ids i LEFT JOIN fetch_log l ON i.channel_id = l.channel_id
),
decided AS (
    SELECT channel_id, last_fetched_at_utc,
           CASE WHEN NOT seen THEN 'never'
                WHEN last_fetched_at_utc IS NULL THEN 'unparsable'
                WHEN age_us > 12 * 3600000000 THEN 'expired'
                ELSE 'fresh' END AS reason
    FROM joined
)
SELECT channel_id, last_fetched_at_utc, reason <> 'fresh' AS due, reason FROM decided"""

_VALID_BATCH_CTE = (
    "WITH normalized AS (" + NORMALIZE_VIDEOS_SQL + """),
valid AS (SELECT * FROM normalized WHERE valid),
batch_times AS (SELECT channel_id, min(fetched_at_utc) AS batch_at FROM valid GROUP BY channel_id)"""
)

APPEND_SNAPSHOTS_SQL = _VALID_BATCH_CTE + """,
firsts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at_utc, page, pos, response_id) = 1
),
candidates AS (
    SELECT f.video_id, f.channel_id, b.batch_at AS snapshot_at_utc, f.views, f.likes, f.comments
    FROM firsts f LEFT JOIN batch_times b ON f.channel_id IS NOT DISTINCT FROM b.channel_id
)
SELECT c.* FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM video_snapshots s WHERE s.video_id = c.video_id AND s.snapshot_at_utc = c.snapshot_at_utc
)"""

UPSERT_VIDEOS_SQL = _VALID_BATCH_CTE + """,
lasts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at_utc DESC, page DESC, pos DESC,
                                                           response_id DESC) = 1
),
batch AS (
    SELECT l.video_id, l.channel_id, l.title, l.published_at, l.duration_sec, l.views, l.likes, l.comments,
           b.batch_at AS fetched_at_utc
    FROM lasts l LEFT JOIN batch_times b ON l.channel_id IS NOT DISTINCT FROM b.channel_id
)
SELECT video_id, channel_id, title, published_at, duration_sec, views, likes, comments, fetched_at_utc
FROM videos WHERE video_id NOT IN (SELECT video_id FROM batch)
UNION ALL
SELECT * FROM batch"""

INGEST_CHANNEL_PAYLOADS_SQL = """
WITH latest AS (
    SELECT * FROM channel_responses
    QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY fetched_at_utc DESC) = 1
),
fresh AS (
    SELECT channel_id, items[1].snippet.title AS title,
           CASE WHEN regexp_full_match(items[1].statistics.subscriberCount, '[0-9]+')
                THEN TRY_CAST(items[1].statistics.subscriberCount AS BIGINT) END AS subscriber_count,
           CASE WHEN regexp_full_match(items[1].statistics.viewCount, '[0-9]+')
                THEN TRY_CAST(items[1].statistics.viewCount AS BIGINT) END AS view_count,
           CASE WHEN regexp_full_match(items[1].statistics.videoCount, '[0-9]+')
                THEN TRY_CAST(items[1].statistics.videoCount AS BIGINT) END AS video_count,
           fetched_at_utc
    FROM latest WHERE len(items) > 0
)
SELECT channel_id, title, subscriber_count, view_count, video_count, fetched_at_utc
FROM channels WHERE channel_id NOT IN (SELECT channel_id FROM fresh)
UNION ALL
SELECT * FROM fresh"""

NEW_UPLOADS_SQL = """
WITH pages AS (
    SELECT * FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page ORDER BY fetched_at_utc DESC) = 1
),
items AS (
    SELECT playlist_id, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM pages
),
listed AS (
    SELECT playlist_id, 'UC' || substr(playlist_id, 3) AS channel_id, it.contentDetails.videoId AS video_id,
           CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY page, pos) - 1 AS INTEGER) AS position
    FROM items WHERE it.contentDetails.videoId IS NOT NULL
),
stops AS (
    SELECT l.playlist_id, min(l.position) AS stop
    FROM listed l JOIN (SELECT DISTINCT channel_id, video_id FROM videos) v
         ON l.channel_id = v.channel_id AND l.video_id = v.video_id
    GROUP BY l.playlist_id
)
SELECT l.playlist_id, l.channel_id, l.position, l.video_id
FROM listed l LEFT JOIN stops s USING (playlist_id)
WHERE (s.stop IS NULL OR l.position < s.stop) AND l.position < 200"""
