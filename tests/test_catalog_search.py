"""Searches of the video catalog against brute force, on made-up words."""

import random

import pytest
from pyspark.sql import functions as F

from creatorlens.operators import keywords

WORDS = ["guitar", "tour", "tiny", "part", "best", "synth", "Loop", "it's"]


@pytest.fixture(scope="module")
def made_up(spark):
    rng = random.Random(3)
    queries = [(f"q{i}", " ".join(rng.choices(WORDS, k=3))) for i in range(30)] + [("none", "?"), ("null", None)]
    videos = [
        (f"v{i:03}", rng.choice([None, 5, 9, i]), rng.choice([None, 0, 3]), sorted({w.lower() for w in rng.choices(WORDS, k=rng.randint(0, 4))}))
        for i in range(300)
    ]
    cat = spark.createDataFrame(videos, "video_id string, views long, likes long, tokens array<string>")
    cat = cat.withColumn("published_at", F.timestamp_seconds(F.col("views"))).withColumn("language", F.lit("en"))
    return queries, videos, spark.createDataFrame(queries, "query_id string, q string"), cat


def _by_hand(queries, videos, order, k):
    def place(hit):
        video, views, likes, relevance = hit
        rating = likes / views if views and likes is not None else None
        value = rating if order == "rating" else views
        return (-relevance if order == "relevance" else 0, value is None, -(value or 0), video)

    rows = set()
    for query, text in queries:
        asked = set((text or "").lower().replace("?", "").split())
        hits = [(video, views, likes, len(asked & set(tokens))) for video, views, likes, tokens in videos if asked & set(tokens)]
        rows |= {(query, i + 1, hit[0], hit[3], len(hits)) for i, hit in enumerate(sorted(hits, key=place)[:k])}
    return rows


@pytest.mark.parametrize("order", ["relevance", "viewCount", "date", "rating"])
def test_search_equals_brute_force_in_any_blocks(made_up, monkeypatch, order):
    queries, videos, asked, cat = made_up
    monkeypatch.setattr(keywords, "QUERY_BLOCK", 12, raising=False)
    monkeypatch.setattr(keywords, "VIDEO_BLOCK", 80, raising=False)
    found = keywords.search_catalog_for(asked, ["query_id"], "q", cat, order, max_results=7)
    assert {tuple(row) for row in found.collect()} == _by_hand(queries, videos, order, 7)


def test_matches_are_not_rows_of_a_join(made_up, capsys):
    """Matches grow with queries times videos, so they must not be shuffled one by one."""
    _, _, asked, cat = made_up
    keywords.search_catalog_for(asked, ["query_id"], "q", cat).explain()
    assert "Join" not in capsys.readouterr().out


def test_related_videos_equal_brute_force(spark, small_dir, monkeypatch):
    monkeypatch.setattr(keywords, "VIDEO_BLOCK", 50, raising=False)
    search, videos = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("search_responses", "video_responses"))
    cat = [(row.video_id, row.views, set(row.tokens)) for row in keywords.catalog(videos).collect()]
    anchored = keywords.anchors_with_titles(search, videos)
    asked = keywords.title_to_query(anchored).where("query is not null").withColumn("tokens", keywords.title_tokens("query"))
    expected = set()
    for row in asked.collect():
        hits = sorted((-len(set(row.tokens) & tokens), -views, video) for video, views, tokens in cat if set(row.tokens) & tokens)
        others = [video for _, _, video in hits[:15] if video != row.anchor][:10]
        expected |= {(row.query_id, row.anchor, i + 1, video) for i, video in enumerate(others)}
    found, _ = keywords.related_videos(search, videos)
    assert expected and {(r.query_id, r.anchor, r["rank"], r.related) for r in found.collect()} == expected


def test_related_videos_join_no_words(spark, small_dir, capsys):
    """Titles share words with much of the catalog, so words must not be joined."""
    found, _ = keywords.related_videos(*(spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("search_responses", "video_responses")))
    found.explain()
    assert "[token#" not in capsys.readouterr().out
