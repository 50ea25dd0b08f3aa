"""Keyword research over landed searches and the landed video catalog.

A keyword session (``query_id``) holds the landed search pages for one query,
plus landed related-video lists for its first hits (anchors).  Everything here
answers for all sessions at once: per-session lists are bounded (a few pages of
hits), and the catalog search counts matches in blocks, so only the best ones
are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import days_between, digits_to_long, iso_instant
from creatorlens.functions.text import phrases, title_to_query as title_query_expr, title_tokens
from creatorlens.operators.reports import top_k
from creatorlens.sources.landed import (
    READ_SEARCH_RESULTS_SQL,
    latest_items,
    number_page_items,
    payload_lookup,
    search_pages,
    search_results,
    valid_video_rows,
    video_metadata,
)

DEFAULT_AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
#: Queries and videos that meet in one task of a catalog search.
QUERY_BLOCK = 20_000
VIDEO_BLOCK = 50_000


def seed_anchors(seeds: DataFrame, anchors: int = 2) -> DataFrame:
    """The distinct IDs at the first ``anchors`` seed ranks, with their best rank."""
    return (
        seeds.where(F.col("rank") <= anchors)
        .groupBy("query_id", F.col("video_id").alias("anchor"))
        .agg(F.min("rank").alias("anchor_rank"))
    )


def related_for_anchors(search_responses: DataFrame, anchors_df: DataFrame, k: int = 10) -> DataFrame:
    """Each anchor's landed related list: non-null IDs other than the anchor, first k, ranked from 1."""
    pages = search_pages(search_responses, "related").join(
        anchors_df.select("query_id", F.col("anchor").alias("anchor_video_id")), ["query_id", "anchor_video_id"], "left_semi"
    )
    anchor = F.col("anchor_video_id")
    rows = number_page_items(
        pages, ["query_id", "anchor_video_id"], lambda it: it["id"]["videoId"].isNotNull() & (it["id"]["videoId"] != anchor)
    )
    rows = rows.where(F.col("position") < k)
    return rows.select(
        "query_id",
        F.col("anchor_video_id").alias("anchor"),
        (F.col("position") + 1).cast("int").alias("rank"),
        F.col("_k.item.id.videoId").alias("related"),
    ).join(anchors_df, ["query_id", "anchor"])


def merge_seed_and_related(
    search_responses: DataFrame, anchors: int = 2, k: int = 10, max_results: int = 50
) -> DataFrame:
    """Seeds in rank order, then each anchor's related list in anchor order; first occurrence kept, capped."""
    seeds = search_results(search_responses, max_results)
    anchors_df = seed_anchors(seeds, anchors)
    related = related_for_anchors(search_responses, anchors_df, k)
    seed_rows = seeds.select(
        "query_id", "video_id", F.struct(F.lit(0).alias("g"), F.col("rank").alias("a"), F.lit(0).alias("r")).alias("_o"),
        F.lit("seed").alias("origin"), F.lit(None).cast("string").alias("anchor"),
    )
    rel_rows = related.select(
        "query_id", F.col("related").alias("video_id"),
        F.struct(F.lit(1).alias("g"), F.col("anchor_rank").alias("a"), F.col("rank").alias("r")).alias("_o"),
        F.lit("related").alias("origin"), "anchor",
    )
    firsts = (
        seed_rows.unionByName(rel_rows)
        .groupBy("query_id", "video_id")
        .agg(F.min(F.struct("_o", "origin", "anchor")).alias("_m"))
        .select("query_id", "video_id", F.col("_m._o").alias("_o"), F.col("_m.origin").alias("origin"), F.col("_m.anchor").alias("anchor"))
    )
    ranked = top_k(firsts, "query_id", [F.col("_o").asc(), F.col("video_id").asc()], max_results, "pos")
    return ranked.select("query_id", "pos", "video_id", "origin", "anchor")


def keyword_video_rows(
    search_responses: DataFrame, video_responses: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
    merged: DataFrame | None = None,
) -> DataFrame:
    """Views, likes, comments, age and views per day of each analysed video of each session."""
    merged = merged if merged is not None else merge_seed_and_related(search_responses)
    payloads = payload_lookup(video_responses, merged)
    joined = merged.select("query_id", "video_id").join(
        payloads, merged["video_id"] == payloads["payload_id"]
    )
    published = iso_instant(F.col("published_text"))
    age = F.greatest(days_between(F.lit(as_of).cast("timestamp"), published), F.lit(1.0))

    def count_or_null(text: Column) -> Column:
        return F.when(text.isNull(), F.lit(None).cast("long")).otherwise(F.coalesce(digits_to_long(text), F.lit(0)))

    views = F.coalesce(digits_to_long(F.col("view_count_text")), F.lit(0)).cast("long")
    return joined.select(
        "query_id",
        merged["video_id"],
        "channel_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("channel_title"), F.lit("")).alias("uploader"),
        published.alias("published_at"),
        views.alias("views"),
        count_or_null(F.col("like_count_text")).alias("likes"),
        count_or_null(F.col("comment_count_text")).alias("comments"),
        F.when(published.isNotNull(), age).alias("age_days"),
        F.when(published.isNotNull(), views.cast("double") / age).alias("views_per_day"),
        "tags",
    )


def session_totals(search_responses: DataFrame) -> DataFrame:
    pages = search_pages(search_responses, "keyword")
    return pages.groupBy("query_id").agg(
        F.coalesce(F.min_by("page_info.totalResults", "page"), F.lit(0)).cast("long").alias("total_results"),
        F.min_by("q", "page").alias("q"),
    )


def opportunity_label(score: Column) -> Column:
    return (
        F.when(score.isNull(), "—")
        .when(score < 100, "Low")
        .when(score < 300, "Medium")
        .when(score < 800, "High")
        .otherwise("Very high")
    )


def opportunity_score(totals: DataFrame, rows: DataFrame) -> DataFrame:
    """Median views per day against log10 of the session's total results."""
    per = rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("videos"), F.percentile("views_per_day", 0.5).alias("median_vpd")
    )
    joined = totals.join(per, "query_id", "left")
    score = F.when(
        (F.col("total_results") > 1) & F.col("median_vpd").isNotNull(),
        F.col("median_vpd") / F.log10(F.col("total_results").cast("double")),
    )
    return joined.select(
        "query_id",
        "q",
        "total_results",
        F.coalesce(F.col("videos"), F.lit(0)).cast("long").alias("videos"),
        "median_vpd",
        score.alias("opportunity"),
        opportunity_label(score).alias("label"),
    )


def top_keyword_videos(rows: DataFrame, metric: str = "views_per_day", n: int = 25) -> DataFrame:
    if metric not in ("views_per_day", "views", "age_days"):
        raise ValueError(f"unknown metric {metric!r}")
    ranked = top_k(rows, "query_id", [F.col(metric).desc_nulls_last(), F.col("video_id").asc()], n)
    return ranked.select("query_id", "rank", "video_id", "title", "views", "views_per_day", "age_days")


def tag_frequency(rows: DataFrame, n: int = 50) -> DataFrame:
    tags = rows.select("query_id", F.explode("tags").alias("_t")).where(F.col("_t").isNotNull())
    counts = tags.groupBy("query_id", F.lower("_t").alias("tag")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, "query_id", [F.col("count").desc(), F.col("tag").asc()], n).select("query_id", "rank", "tag", "count")


def phrase_counts(rows: DataFrame, max_n: int = 3) -> DataFrame:
    """Occurrences of every title phrase per session (before any top-k cut)."""
    grams = rows.select("query_id", F.explode(phrases(title_tokens("title"), max_n)).alias("phrase"))
    return grams.groupBy("query_id", "phrase").agg(F.count(F.lit(1)).alias("count"))


def phrase_frequency(rows: DataFrame, n: int = 50, max_n: int = 3) -> DataFrame:
    counts = phrase_counts(rows, max_n)
    return top_k(counts, "query_id", [F.col("count").desc(), F.col("phrase").asc()], n).select(
        "query_id", "rank", "phrase", "count"
    )


def discovered_channels(seeds: DataFrame) -> DataFrame:
    """Channels behind each session's seed hits, most hits first, with the title of the best-ranked hit."""
    rows = seeds.select(
        "query_id",
        F.coalesce(F.col("channel_id"), F.lit("")).alias("channel_id"),
        F.coalesce(F.col("channel_title"), F.lit("")).alias("channel_title"),
        "title",
        "rank",
    ).where(F.col("channel_id") != "")
    return rows.groupBy("query_id", "channel_id", "channel_title").agg(
        F.count(F.lit(1)).alias("hits"), F.min_by("title", "rank").alias("sample_title")
    ).orderBy("query_id", F.col("hits").desc(), "channel_title", "channel_id")


def write_discovered_channel_ids(discovered: DataFrame, path: str) -> None:
    """Discovered channel IDs, one per line, in the format the harvest list reader accepts."""
    discovered.select(F.col("channel_id").alias("value")).distinct().coalesce(1).write.mode("errorifexists").text(path)


def title_to_query(anchors_with_titles: DataFrame) -> DataFrame:
    """Query text per anchor from its title; NULL with a reason when nothing usable remains."""
    q = title_query_expr(F.col("title"))
    return anchors_with_titles.select(
        "query_id",
        "anchor",
        q.alias("query"),
        F.when(q.isNull(), F.lit("empty_title_query")).alias("reason"),
    )


def catalog(video_responses: DataFrame) -> DataFrame:
    """The searchable catalog: latest valid payload per video, with its distinct title and tag tokens."""
    latest = latest_items(valid_video_rows(video_responses), "video_id")
    tag_tokens = F.flatten(F.transform(F.coalesce(F.col("tags"), F.array().cast("array<string>")), lambda t: title_tokens(t)))
    return latest.select(
        "video_id",
        "views",
        "likes",
        "published_at",
        "language",
        F.array_distinct(F.concat(title_tokens("title"), tag_tokens)).alias("tokens"),
    )


def search_catalog_for(
    queries: DataFrame,
    keys: list[str],
    text_col: str,
    cat: DataFrame,
    order: str = "relevance",
    max_results: int = 50,
    language: str | None = None,
    published_after: dt.datetime | None = None,
    published_before: dt.datetime | None = None,
) -> DataFrame:
    """Ranked catalog matches per query key: relevance = distinct query tokens found in the video's tokens.

    Most sessions match a large share of the catalog, so matches are never rows of their own. Blocks of queries meet
    blocks of videos, and each meeting gives one row per query: its number of matches and its best ``max_results``.
    """
    if language is not None:
        cat = cat.where(F.col("language") == language)
    if published_after is not None:
        cat = cat.where(F.col("published_at") > F.lit(published_after).cast("timestamp"))
    if published_before is not None:
        cat = cat.where(F.col("published_at") < F.lit(published_before).cast("timestamp"))
    value = {
        "relevance": F.col("views"),
        "viewCount": F.col("views"),
        "date": F.unix_micros("published_at"),
        "rating": F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")),
    }[order]
    asked = queries.select(*keys, F.array_distinct(title_tokens(F.col(text_col))).alias("tokens"))
    asked = asked.where(F.size("tokens") > 0).dropna(subset=keys)
    videos = cat.select("video_id", value.alias("value"), "tokens").where("video_id is not null and size(tokens) > 0")
    query_blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    video_blocks = max(1, -(-videos.count() // VIDEO_BLOCK))

    def block(of: list[str], blocks: int) -> Column:
        return F.pmod(F.xxhash64(*of), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    asked = asked.withColumn("_q", block(keys, query_blocks)).withColumn("_v", every(video_blocks))
    videos = videos.withColumn("_v", block(["video_id"], video_blocks)).withColumn("_q", every(query_blocks))
    names = ", ".join(f"`{key}` {asked.schema[key].dataType.simpleString()}" for key in keys)
    best_type = f"array<struct<relevance: int, value: {videos.schema['value'].dataType.simpleString()}, video_id: string>>"
    found = asked.groupBy("_q", "_v").cogroup(videos.groupBy("_q", "_v")).applyInArrow(
        best_matches(keys, order == "relevance", max_results), f"{names}, matches long, best {best_type}"
    )
    found = found.withColumn("total", F.sum("matches").over(Window.partitionBy(*keys)))
    first = [F.col("relevance").desc()] if order == "relevance" else []
    ranked = top_k(found.select(*keys, "total", F.inline("best")), keys, [*first, F.col("value").desc_nulls_last(), F.col("video_id").asc()], max_results)
    return ranked.select(*keys, "rank", "video_id", "relevance", "total")


def best_matches(keys: list[str], by_relevance: bool, k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of queries and one of videos: per query with matches, how many there are and the ``k`` best."""

    def match(asked: pa.Table, videos: pa.Table) -> pa.Table:
        videos = videos.sort_by([("value", "descending"), ("video_id", "ascending")])
        tokens = videos["tokens"].combine_chunks()
        words = tokens.flatten().dictionary_encode()
        row_of = np.repeat(np.arange(len(videos)), tokens.value_lengths().to_numpy(zero_copy_only=False))
        codes = words.indices.to_numpy()
        # The videos of each word, best first, stand side by side.
        videos_of = row_of[np.argsort(codes, kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))])
        wanted = asked["tokens"].combine_chunks()
        numbers = pc.fill_null(pc.index_in(wanted.flatten(), value_set=words.dictionary), -1).to_numpy()
        ends = np.cumsum(wanted.value_lengths().to_numpy(zero_copy_only=False))
        query, matches, places, relevances = [], [], [], []
        for i, own in enumerate(np.split(numbers, ends[:-1])):
            rows = [videos_of[starts[word] : starts[word + 1]] for word in own if word >= 0]
            if not rows:
                continue
            relevance = np.bincount(np.concatenate(rows), minlength=len(videos))
            hits = np.flatnonzero(relevance)
            levels = range(len(rows), 0, -1) if by_relevance else [None]
            best = hits[:0]
            for level in levels:
                at = hits if level is None else hits[relevance[hits] == level]
                best = np.concatenate([best, at[: k - len(best)]])
                if len(best) == k:
                    break
            query.append(i)
            matches.append(len(hits))
            places.append(best)
            relevances.append(relevance[best])
        sizes = np.cumsum([0, *map(len, places)])
        at = np.concatenate([*places, np.zeros(0, dtype=np.int64)])
        relevance = pa.array(np.concatenate([*relevances, np.zeros(0, dtype=np.int64)]), pa.int32())
        taken = videos.select(["value", "video_id"]).take(pa.array(at, pa.int64())).combine_chunks()
        columns = [relevance, *(column.combine_chunks() for column in taken.columns)]
        best = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, ["relevance", "value", "video_id"]))
        return asked.select(keys).take(pa.array(query, pa.int64())).append_column("matches", pa.array(matches, pa.int64())).append_column("best", best)

    return match


def search_catalog(search_responses: DataFrame, video_responses: DataFrame, order: str = "relevance",
                   max_results: int = 50, **filters) -> DataFrame:
    queries = session_totals(search_responses).select("query_id", "q")
    return search_catalog_for(queries, ["query_id"], "q", catalog(video_responses), order, max_results, **filters)


def anchors_with_titles(search_responses: DataFrame, video_responses: DataFrame, anchors: int = 2) -> DataFrame:
    seeds = search_results(search_responses, 50)
    anchors_df = seed_anchors(seeds, anchors)
    meta = video_metadata(search_responses, video_responses).select(
        F.col("video_id").alias("anchor"), "title"
    )
    return anchors_df.join(meta, "anchor", "left")


def related_videos(search_responses: DataFrame, video_responses: DataFrame, k: int = 10, anchors: int = 2) -> tuple[DataFrame, DataFrame]:
    """Related videos per (session, anchor) from a catalog search on the anchor's title query.

    Returns ``(related rows, anchors without a query and their reason)``.
    """
    anchored = anchors_with_titles(search_responses, video_responses, anchors)
    queries = title_to_query(anchored).join(anchored.select("query_id", "anchor", "anchor_rank"), ["query_id", "anchor"])
    usable = queries.where(F.col("query").isNotNull())
    hits = search_catalog_for(usable, ["query_id", "anchor"], "query", catalog(video_responses), "relevance", k + 5)
    kept = hits.where(F.col("video_id") != F.col("anchor"))
    renum = top_k(kept, ["query_id", "anchor"], [F.col("rank").asc()], k, "_new").select(
        "query_id", "anchor", F.col("_new").alias("rank"), F.col("video_id").alias("related")
    )
    out = renum.join(usable.select("query_id", "anchor", "anchor_rank"), ["query_id", "anchor"]).select(
        "query_id", "anchor", "anchor_rank", "rank", "related"
    )
    failed = queries.where(F.col("query").isNull()).select("query_id", "anchor", "reason")
    return out, failed


# Reference SQL (DuckDB, tables registered as views under their names).
DISCOVERED_CHANNELS_SQL = "WITH hits AS (" + READ_SEARCH_RESULTS_SQL + """)
SELECT query_id, coalesce(channel_id, '') AS channel_id, coalesce(channel_title, '') AS channel_title,
       count(*) AS hits, arg_min(title, rank) AS sample_title
FROM hits
WHERE coalesce(channel_id, '') <> ''
GROUP BY ALL"""

_WS_SQL = r"[\s\x{0b}\p{Z}\x{1c}-\x{1f}\x{85}]"
_INSTANT_SQL = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})"

_MERGED_CTE = "hits AS (" + READ_SEARCH_RESULTS_SQL + """),
anchors AS (SELECT query_id, video_id AS anchor, min(rank) AS anchor_rank FROM hits WHERE rank <= 2 GROUP BY ALL),
rpages AS (
    SELECT * FROM search_responses WHERE kind = 'related'
    QUALIFY row_number() OVER (PARTITION BY query_id, anchor_video_id, page ORDER BY fetched_at_utc DESC) = 1
),
ritems AS (
    SELECT query_id, anchor_video_id AS anchor, page, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM rpages
),
rel AS (
    SELECT query_id, anchor, it.id.videoId AS related,
           row_number() OVER (PARTITION BY query_id, anchor ORDER BY page, pos) AS rank
    FROM ritems WHERE it.id.videoId IS NOT NULL AND it.id.videoId <> anchor
),
related AS (SELECT r.*, a.anchor_rank FROM rel r JOIN anchors a USING (query_id, anchor) WHERE r.rank <= 10),
unioned AS (
    SELECT query_id, video_id, 0 AS g, rank AS a, 0 AS r, 'seed' AS origin, CAST(NULL AS VARCHAR) AS anchor FROM hits
    UNION ALL
    SELECT query_id, related, 1, anchor_rank, rank, 'related', anchor FROM related
),
firsts AS (
    SELECT * FROM unioned QUALIFY row_number() OVER (PARTITION BY query_id, video_id ORDER BY g, a, r) = 1
),
merged AS (
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY g, a, r, video_id) AS INTEGER) AS pos,
           video_id, origin, anchor
    FROM firsts
)"""

MERGE_SEED_AND_RELATED_SQL = "WITH " + _MERGED_CTE + "\nSELECT * FROM merged WHERE pos <= 50"

ROWS_CTE = _MERGED_CTE + f""",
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
),
described AS (
    SELECT m.query_id, m.video_id, l.it, trim(l.it.snippet.publishedAt) AS p FROM merged m JOIN latest l ON m.video_id = l.pid
    WHERE m.pos <= 50
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(p, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(TRY_CAST(p AS DATE) AS TIMESTAMPTZ)
                WHEN regexp_full_match(p, '{_INSTANT_SQL}') THEN TRY_CAST(p AS TIMESTAMPTZ) END AS published_at,
           CAST(CASE WHEN regexp_full_match(it.statistics.viewCount, '[0-9]+') THEN TRY_CAST(it.statistics.viewCount AS BIGINT)
                     ELSE 0 END AS BIGINT) AS views
    FROM described
),
kw_rows AS (
    SELECT query_id, video_id, it.snippet.channelId AS channel_id, coalesce(it.snippet.title, '') AS title,
           coalesce(it.snippet.channelTitle, '') AS uploader, published_at, views,
           CASE WHEN it.statistics.likeCount IS NULL THEN NULL
                WHEN regexp_full_match(it.statistics.likeCount, '[0-9]+') THEN TRY_CAST(it.statistics.likeCount AS BIGINT)
                ELSE 0 END AS likes,
           CASE WHEN it.statistics.commentCount IS NULL THEN NULL
                WHEN regexp_full_match(it.statistics.commentCount, '[0-9]+') THEN TRY_CAST(it.statistics.commentCount AS BIGINT)
                ELSE 0 END AS comments,
           CASE WHEN published_at IS NOT NULL THEN greatest((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00')
                - epoch_us(published_at)) / 86400000000.0, 1.0) END AS age_days,
           it.snippet.tags AS tags
    FROM typed
)"""

KEYWORD_VIDEO_ROWS_SQL = "WITH " + ROWS_CTE + """
SELECT query_id, video_id, channel_id, title, uploader, published_at, views, likes, comments, age_days,
       views / age_days AS views_per_day
FROM kw_rows"""

TOP_KEYWORD_VIDEOS_SQL = "WITH " + ROWS_CTE + """
SELECT query_id, rank, video_id, title, views, views_per_day, age_days FROM (
    SELECT *, views / age_days AS views_per_day,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY views / age_days DESC NULLS LAST, video_id) AS INTEGER)
               AS rank
    FROM kw_rows)
WHERE rank <= 25"""

TAG_FREQUENCY_SQL = "WITH " + ROWS_CTE + """,
tag_rows AS (SELECT query_id, lower(unnest(tags)) AS tag FROM kw_rows WHERE tags IS NOT NULL),
counted AS (SELECT query_id, tag, count(*) AS count FROM tag_rows WHERE tag IS NOT NULL GROUP BY ALL)
SELECT query_id, rank, tag, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY count DESC, tag) AS INTEGER) AS rank FROM counted)
WHERE rank <= 50"""

PHRASE_FREQUENCY_SQL = "WITH " + ROWS_CTE + """,
toks AS (SELECT query_id, regexp_extract_all(lower(title), '[a-z0-9'']+') AS t FROM kw_rows),
grams AS (
    SELECT query_id, unnest(list_concat(
        list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]),
        list_transform(range(1, len(t) - 1), lambda i: t[i] || ' ' || t[i + 1] || ' ' || t[i + 2]))) AS phrase
    FROM toks
),
counted AS (SELECT query_id, phrase, count(*) AS count FROM grams GROUP BY ALL)
SELECT query_id, rank, phrase, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY count DESC, phrase) AS INTEGER) AS rank FROM counted)
WHERE rank <= 50"""

OPPORTUNITY_SCORE_SQL = "WITH " + ROWS_CTE + """,
kpages AS (
    SELECT * FROM search_responses WHERE kind = 'keyword'
    QUALIFY row_number() OVER (PARTITION BY query_id, anchor_video_id, page ORDER BY fetched_at_utc DESC) = 1
),
totals AS (
    SELECT query_id, CAST(coalesce(page_info.totalResults, 0) AS BIGINT) AS total_results, q FROM kpages
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY page) = 1
),
per AS (SELECT query_id, count(*) AS videos, median(views / age_days) AS median_vpd FROM kw_rows GROUP BY query_id),
scored AS (
    SELECT t.query_id, t.q, t.total_results, coalesce(p.videos, 0) AS videos, p.median_vpd,
           CASE WHEN t.total_results > 1 AND p.median_vpd IS NOT NULL THEN p.median_vpd / log10(t.total_results) END
               AS opportunity
    FROM totals t LEFT JOIN per p USING (query_id)
)
SELECT query_id, q, total_results, videos, median_vpd, opportunity,
       CASE WHEN opportunity IS NULL THEN '—' WHEN opportunity < 100 THEN 'Low' WHEN opportunity < 300 THEN 'Medium'
            WHEN opportunity < 800 THEN 'High' ELSE 'Very high' END AS label
FROM scored"""
