"""Readers of landed API responses: video, channel, playlist and search pages.

Landed responses keep the remote service's nested JSON shape (one response per
row, ``items`` an array of structs).  These readers flatten them into typed rows
with built-in array and string expressions; nothing is parsed in Python.
Malformed items are kept with ``valid = false`` and a ``reason`` instead of
failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import (
    digits_to_long,
    is_digit_string,
    iso_duration_seconds,
    iso_instant,
    strip_ws,
    valid_video_id,
)
from creatorlens.operators.reports import top_k

# Landed response schemas, as DDL, for reading landed JSON files.
VIDEO_RESPONSE_DDL = (
    "response_id long, fetched_at_utc timestamp, page int, items array<struct<id:string, "
    "snippet:struct<title:string, publishedAt:string, channelId:string, channelTitle:string, tags:array<string>, "
    "defaultAudioLanguage:string>, statistics:struct<viewCount:string, likeCount:string, commentCount:string>, "
    "contentDetails:struct<duration:string>>>"
)
CHANNEL_RESPONSE_DDL = (
    "channel_id string, fetched_at_utc timestamp, items array<struct<id:string, snippet:struct<title:string>, "
    "statistics:struct<subscriberCount:string, viewCount:string, videoCount:string>, "
    "contentDetails:struct<relatedPlaylists:struct<uploads:string>>>>"
)
PLAYLIST_PAGE_DDL = "playlist_id string, fetched_at_utc timestamp, page int, items array<struct<contentDetails:struct<videoId:string>>>"
SEARCH_RESPONSE_DDL = (
    "query_id string, kind string, q string, anchor_video_id string, page int, fetched_at_utc timestamp, "
    "page_info struct<totalResults:long>, items array<struct<id:struct<kind:string, videoId:string, channelId:string>, "
    "snippet:struct<channelId:string, channelTitle:string, title:string, publishedAt:string>>>"
)


def read_landed_json(spark, path: str, ddl: str) -> DataFrame:
    """Landed responses stored as JSON lines, read with a fixed schema."""
    return spark.read.schema(ddl).json(path)


def _counter(c: Column) -> tuple[Column, Column]:
    """(value as long with missing as 0, whether the field is well formed)."""
    ok = c.isNull() | is_digit_string(c)
    return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(digits_to_long(c)), ok


def video_items(video_responses: DataFrame) -> DataFrame:
    """Every item of every distinct response, typed, with validity and the reason when invalid."""
    responses = video_responses.dropDuplicates(["response_id"])
    items = responses.select(
        "response_id", "fetched_at_utc", "page", F.posexplode("items").alias("pos", "item")
    )
    raw_id = strip_ws(F.col("item.id"))
    id_ok = valid_video_id(raw_id)
    published = iso_instant(F.col("item.snippet.publishedAt"))
    pub_ok = published.isNotNull()
    duration = iso_duration_seconds(F.col("item.contentDetails.duration"))
    dur_ok = duration.isNotNull()
    views, views_ok = _counter(F.col("item.statistics.viewCount"))
    likes, likes_ok = _counter(F.col("item.statistics.likeCount"))
    comments, comments_ok = _counter(F.col("item.statistics.commentCount"))
    checks = [
        (id_ok, "bad_video_id"),
        (pub_ok, "bad_published_at"),
        (dur_ok, "bad_duration"),
        (views_ok, "bad_view_count"),
        (likes_ok, "bad_like_count"),
        (comments_ok, "bad_comment_count"),
    ]
    reasons = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for ok, name in checks]))
    valid = id_ok & pub_ok & dur_ok & views_ok & likes_ok & comments_ok
    return items.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(id_ok, raw_id).alias("video_id"),
        F.col("item.snippet.channelId").alias("channel_id"),
        F.col("item.snippet.title").alias("title"),
        published.alias("published_at"),
        duration.alias("duration_sec"),
        views.alias("views"),
        likes.alias("likes"),
        comments.alias("comments"),
        "fetched_at_utc",
        "page",
        valid.alias("valid"),
        F.when(~valid, F.array_join(reasons, ";")).alias("reason"),
        raw_id.alias("raw_id"),
        F.col("item.snippet.channelTitle").alias("channel_title"),
        F.col("item.snippet.tags").alias("tags"),
        F.col("item.snippet.defaultAudioLanguage").alias("language"),
        F.col("item.statistics.viewCount").alias("view_count_text"),
        F.col("item.statistics.likeCount").alias("like_count_text"),
        F.col("item.statistics.commentCount").alias("comment_count_text"),
        F.col("item.snippet.publishedAt").alias("published_text"),
    )


NORMALIZED_COLUMNS = [
    "response_id",
    "pos",
    "video_id",
    "channel_id",
    "title",
    "published_at",
    "duration_sec",
    "views",
    "likes",
    "comments",
    "fetched_at_utc",
    "page",
    "valid",
    "reason",
]


def normalize_videos(video_responses: DataFrame) -> DataFrame:
    return video_items(video_responses).select(*NORMALIZED_COLUMNS)


def valid_video_rows(video_responses: DataFrame) -> DataFrame:
    return video_items(video_responses).where("valid")


def normalize_with_ratios(video_responses: DataFrame) -> DataFrame:
    valid = valid_video_rows(video_responses)

    def ratio(x: Column) -> Column:
        return F.coalesce(F.try_divide(x.cast("double"), F.col("views").cast("double")), F.lit(0.0))

    return valid.select(
        "response_id",
        "pos",
        "video_id",
        "views",
        "likes",
        "comments",
        "duration_sec",
        "published_at",
        ratio(F.col("likes")).alias("like_ratio"),
        ratio(F.col("likes") + F.col("comments")).alias("engagement"),
    )


ARRIVAL_ORDER = ["fetched_at_utc", "page", "pos", "response_id"]


def latest_items(items: DataFrame, key: str) -> DataFrame:
    """The last item per key in landing order (fetched_at_utc, page, pos, response_id)."""
    return top_k(items, key, [F.col(c).desc() for c in ARRIVAL_ORDER], 1, "_r").drop("_r")


def first_items(items: DataFrame, key: str) -> DataFrame:
    """The first item per key in landing order."""
    return top_k(items, key, [F.col(c).asc() for c in ARRIVAL_ORDER], 1, "_r").drop("_r")


def channel_batch_times(valid_items: DataFrame) -> DataFrame:
    """Per channel: the earliest fetch time among responses holding its valid items."""
    return valid_items.groupBy("channel_id").agg(F.min("fetched_at_utc").alias("batch_at"))


def latest_channel_payloads(channel_responses: DataFrame) -> DataFrame:
    """Per requested channel, its latest response: whether it succeeded, and the first item's fields."""
    latest = top_k(channel_responses, "channel_id", [F.col("fetched_at_utc").desc()], 1, "_r").drop("_r")
    first = F.get(F.col("items"), 0)
    return latest.select(
        "channel_id",
        "fetched_at_utc",
        (F.coalesce(F.size("items"), F.lit(0)) > 0).alias("ok"),
        first["snippet"]["title"].alias("title"),
        digits_to_long(first["statistics"]["subscriberCount"]).alias("subscriber_count"),
        digits_to_long(first["statistics"]["viewCount"]).alias("view_count"),
        digits_to_long(first["statistics"]["videoCount"]).alias("video_count"),
        first["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist"),
    )


def number_page_items(pages: DataFrame, keys: list[str], keep) -> DataFrame:
    """Explode page items with a 0-based position across pages (page order, then array order).

    ``keep`` selects the items that take a position.  Positions come from
    per-page counts summed in page order. The window adds up one row per page
    as it reads them, so no task holds a whole key's items at once.
    """
    tagged = pages.withColumn(
        "_kept", F.filter(F.transform("items", lambda x, i: F.struct(i.alias("pos"), x.alias("item"))), lambda s: keep(s["item"]))
    ).withColumn("_cnt", F.size("_kept"))
    w = Window.partitionBy(*keys).orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    placed = tagged.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt", "items")
    exploded = placed.select("*", F.posexplode("_kept").alias("_local", "_k")).drop("_kept")
    return exploded.withColumn("position", (F.col("_off") + F.col("_local")).cast("int")).drop("_off", "_local")


def playlist_items(playlist_pages: DataFrame, max_videos: int | None = 200) -> DataFrame:
    """Upload list per playlist, newest first, numbered from 0; later fetch of a page wins."""
    pages = top_k(playlist_pages, ["playlist_id", "page"], [F.col("fetched_at_utc").desc()], 1, "_r").drop("_r")
    rows = number_page_items(pages, ["playlist_id"], lambda it: it["contentDetails"]["videoId"].isNotNull())
    if max_videos is not None:
        rows = rows.where(F.col("position") < max_videos)
    return rows.select(
        "playlist_id",
        F.concat(F.lit("UC"), F.substring("playlist_id", 3, 1 << 20)).alias("channel_id"),
        "position",
        F.col("_k.item.contentDetails.videoId").alias("video_id"),
    )


def search_pages(search_responses: DataFrame, kind: str) -> DataFrame:
    """Pages of one kind; a page landed more than once counts once (latest fetch)."""
    keys = ["query_id", "anchor_video_id", "page"]
    rows = search_responses.where(F.col("kind") == kind)
    return top_k(rows, keys, [F.col("fetched_at_utc").desc()], 1, "_r").drop("_r")


def search_results(search_responses: DataFrame, max_results: int | None = 50) -> DataFrame:
    """Ranked video hits per keyword session with the total from its lowest page."""
    pages = search_pages(search_responses, "keyword")
    totals = pages.groupBy("query_id").agg(
        F.coalesce(F.min_by("page_info.totalResults", "page"), F.lit(0)).cast("long").alias("total_results"),
        F.min_by("q", "page").alias("q"),
    )
    hits = number_page_items(pages.drop("q"), ["query_id"], lambda it: it["id"]["videoId"].isNotNull())
    if max_results is not None:
        hits = hits.where(F.col("position") < max_results)
    return hits.join(totals, "query_id").select(
        "query_id",
        "q",
        (F.col("position") + 1).cast("int").alias("rank"),
        "total_results",
        F.col("_k.item.id.videoId").alias("video_id"),
        F.col("_k.item.snippet.channelId").alias("channel_id"),
        F.col("_k.item.snippet.channelTitle").alias("channel_title"),
        F.col("_k.item.snippet.title").alias("title"),
        iso_instant(F.col("_k.item.snippet.publishedAt")).alias("published_at"),
    )


def related_lists(search_responses: DataFrame) -> DataFrame:
    """Landed related-video lists per (session, anchor): video IDs in page then array order, from 0."""
    pages = search_pages(search_responses, "related")
    rows = number_page_items(pages, ["query_id", "anchor_video_id"], lambda it: it["id"]["videoId"].isNotNull())
    return rows.select(
        "query_id",
        F.col("anchor_video_id").alias("anchor"),
        "position",
        F.col("_k.item.id.videoId").alias("video_id"),
    )


def mentioned_video_ids(search_responses: DataFrame) -> DataFrame:
    """Every valid video ID a search mentions (hits and anchors), stripped and distinct."""
    hits = search_responses.select(F.explode("items").alias("it")).select(strip_ws(F.col("it.id.videoId")).alias("video_id"))
    anchors = search_responses.select(strip_ws(F.col("anchor_video_id")).alias("video_id"))
    ids = hits.unionByName(anchors)
    return ids.where(valid_video_id("video_id")).distinct()


def payload_lookup(video_responses: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """The latest landed item per stripped video ID (any item, valid or not).

    With ``wanted`` (a ``video_id`` column), items are first reduced to those
    IDs, so only matching items are shuffled to find the latest one.
    """
    items = video_items(video_responses).where(F.col("raw_id").isNotNull())
    if wanted is not None:
        ids = wanted.select(F.col("video_id").alias("raw_id")).distinct()
        items = items.join(ids, "raw_id", "left_semi")
    latest = latest_items(items, "raw_id")
    return latest.withColumnRenamed("raw_id", "payload_id")


def video_metadata(search_responses: DataFrame, video_responses: DataFrame) -> DataFrame:
    """Title, uploader and views for every searched video ID that has a landed payload."""
    ids = mentioned_video_ids(search_responses)
    payloads = payload_lookup(video_responses, ids)
    joined = ids.join(payloads, ids["video_id"] == payloads["payload_id"])
    return joined.select(
        ids["video_id"],
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("channel_title"), F.lit("")).alias("channel_title"),
        F.coalesce(digits_to_long(F.col("view_count_text")), F.lit(0)).cast("long").alias("views"),
    )


# Reference SQL (DuckDB, tables registered as views under their names); the
# test suite compares the page readers with it.
READ_PLAYLIST_ITEMS_SQL = """
WITH pages AS (
    SELECT * FROM playlist_pages
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page ORDER BY fetched_at_utc DESC) = 1
),
items AS (
    SELECT playlist_id, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM pages
),
numbered AS (
    SELECT playlist_id, it.contentDetails.videoId AS video_id,
           CAST(row_number() OVER (PARTITION BY playlist_id ORDER BY page, pos) - 1 AS INTEGER) AS position
    FROM items WHERE it.contentDetails.videoId IS NOT NULL
)
SELECT playlist_id, 'UC' || substr(playlist_id, 3) AS channel_id, position, video_id
FROM numbered WHERE position < 200"""

READ_SEARCH_RESULTS_SQL = """
WITH pages AS (
    SELECT * FROM search_responses WHERE kind = 'keyword'
    QUALIFY row_number() OVER (PARTITION BY query_id, anchor_video_id, page ORDER BY fetched_at_utc DESC) = 1
),
lowest AS (
    SELECT query_id, CAST(coalesce(page_info.totalResults, 0) AS BIGINT) AS total_results, q FROM pages
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY page) = 1
),
items AS (
    SELECT query_id, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM pages
),
ranked AS (
    SELECT query_id, it,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY page, pos) AS INTEGER) AS rank
    FROM items WHERE it.id.videoId IS NOT NULL
)
SELECT r.query_id, l.q, r.rank, l.total_results, r.it.id.videoId AS video_id, r.it.snippet.channelId AS channel_id,
       r.it.snippet.channelTitle AS channel_title, r.it.snippet.title AS title,
       CASE WHEN regexp_full_match(trim(r.it.snippet.publishedAt), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(CAST(trim(r.it.snippet.publishedAt) AS DATE) AS TIMESTAMPTZ)
            WHEN regexp_full_match(trim(r.it.snippet.publishedAt),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})')
            THEN TRY_CAST(trim(r.it.snippet.publishedAt) AS TIMESTAMPTZ) END AS published_at
FROM ranked r JOIN lowest l USING (query_id)
WHERE r.rank <= 50"""

_WS_SQL = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_DURATION_SQL = r"P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+(?:\.[0-9]+)?)S)?)?"
_INSTANT_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})"


def _duration_part_sql(i: int) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract(d, '^{_DURATION_SQL}$', {i}), '') AS DOUBLE), 0.0)"


NORMALIZE_VIDEOS_SQL = f"""
WITH responses AS (
    SELECT * FROM video_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at_utc) = 1
),
items AS (
    SELECT response_id, fetched_at_utc, page, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS pos FROM responses
),
fields AS (
    SELECT *,
           regexp_replace(it.id, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS raw_id,
           trim(it.snippet.publishedAt) AS p,
           it.contentDetails.duration AS d,
           it.statistics.viewCount AS vc, it.statistics.likeCount AS lc, it.statistics.commentCount AS cc
    FROM items
),
parsed AS (
    SELECT *,
           coalesce(regexp_full_match(raw_id, '[A-Za-z0-9_-]{{11}}'), false) AS id_ok,
           CASE WHEN regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(TRY_CAST(p AS DATE) AS TIMESTAMPTZ)
                WHEN regexp_full_match(p, '{_INSTANT_SQL}') THEN TRY_CAST(p AS TIMESTAMPTZ) END AS pub,
           CASE WHEN regexp_full_match(d, '{_DURATION_SQL}') AND d <> 'P' AND NOT ends_with(d, 'T')
                THEN {_duration_part_sql(1)} * 86400 + {_duration_part_sql(2)} * 3600 + {_duration_part_sql(3)} * 60
                     + {_duration_part_sql(4)} END AS dur,
           vc IS NULL OR regexp_full_match(vc, '[0-9]+') AS vc_ok,
           lc IS NULL OR regexp_full_match(lc, '[0-9]+') AS lc_ok,
           cc IS NULL OR regexp_full_match(cc, '[0-9]+') AS cc_ok
    FROM fields
)
SELECT response_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN id_ok THEN raw_id END AS video_id,
       it.snippet.channelId AS channel_id, it.snippet.title AS title,
       pub AS published_at, dur AS duration_sec,
       CASE WHEN vc IS NULL THEN 0 WHEN vc_ok THEN TRY_CAST(vc AS BIGINT) END AS views,
       CASE WHEN lc IS NULL THEN 0 WHEN lc_ok THEN TRY_CAST(lc AS BIGINT) END AS likes,
       CASE WHEN cc IS NULL THEN 0 WHEN cc_ok THEN TRY_CAST(cc AS BIGINT) END AS comments,
       fetched_at_utc, page,
       id_ok AND pub IS NOT NULL AND dur IS NOT NULL AND vc_ok AND lc_ok AND cc_ok AS valid,
       CASE WHEN NOT (id_ok AND pub IS NOT NULL AND dur IS NOT NULL AND vc_ok AND lc_ok AND cc_ok) THEN
           array_to_string(list_filter([
               CASE WHEN NOT id_ok THEN 'bad_video_id' END,
               CASE WHEN pub IS NULL THEN 'bad_published_at' END,
               CASE WHEN dur IS NULL THEN 'bad_duration' END,
               CASE WHEN NOT vc_ok THEN 'bad_view_count' END,
               CASE WHEN NOT lc_ok THEN 'bad_like_count' END,
               CASE WHEN NOT cc_ok THEN 'bad_comment_count' END], lambda x: x IS NOT NULL), ';') END AS reason
FROM parsed"""

NORMALIZE_WITH_RATIOS_SQL = "WITH normalized AS (" + NORMALIZE_VIDEOS_SQL + """)
SELECT response_id, pos, video_id, views, likes, comments, duration_sec, published_at,
       CASE WHEN views = 0 THEN 0.0 ELSE likes / views END AS like_ratio,
       CASE WHEN views = 0 THEN 0.0 ELSE (likes + comments) / views END AS engagement
FROM normalized WHERE valid"""

VIDEO_METADATA_SQL = f"""
WITH ids AS (
    SELECT DISTINCT video_id FROM (
        SELECT regexp_replace(unnest(items).id.videoId, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS video_id FROM search_responses
        UNION ALL
        SELECT regexp_replace(anchor_video_id, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') FROM search_responses
    ) WHERE regexp_full_match(video_id, '[A-Za-z0-9_-]{{11}}')
),
responses AS (
    SELECT * FROM video_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at_utc) = 1
),
items AS (
    SELECT response_id, fetched_at_utc, page, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS pos FROM responses
),
latest AS (
    SELECT regexp_replace(it.id, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS pid, it FROM items
    WHERE it.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(it.id, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')
                               ORDER BY fetched_at_utc DESC, page DESC, pos DESC, response_id DESC) = 1
)
SELECT i.video_id, coalesce(l.it.snippet.title, '') AS title, coalesce(l.it.snippet.channelTitle, '') AS channel_title,
       CAST(CASE WHEN regexp_full_match(l.it.statistics.viewCount, '[0-9]+') THEN TRY_CAST(l.it.statistics.viewCount AS BIGINT)
                 ELSE 0 END AS BIGINT) AS views
FROM ids i JOIN latest l ON i.video_id = l.pid"""
