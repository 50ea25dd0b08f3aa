import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.functions.columns import iso_duration_seconds
from creatorlens.operators import graph, growth, ingest, keywords, outliers, reports
from creatorlens.sources import channel_list as cl
from creatorlens.sources import landed
from tests.conftest import data_dir

UTC = dt.timezone.utc


def ts(d, h=0.0):
    return dt.datetime(2024, 1, d, tzinfo=UTC) + dt.timedelta(hours=h)


def test_channel_list_cleaning(spark):
    lines = spark.createDataFrame([("# c",), ("   ",), ("\t@a # note  ",), ("C# talks",), ("@a # again",)], "line string")
    assert [r.token for r in cl.channel_tokens(lines).collect()] == ["@a", "C# talks", "@a"]


def test_classify_refs(spark):
    cid = "UC" + "x" * 22
    tokens = spark.createDataFrame([(cid,), ("UCLA",), ("https://www.videosite.example/@a/videos",),
                                    (f"https://www.videosite.example/channel/{cid}/about",)], "token string")
    got = {r.token: (r.kind, r.value) for r in cl.classify_channel_refs(tokens).collect()}
    assert got[cid] == ("id", cid)
    assert got["UCLA"] == ("name", "UCLA")
    assert got["https://www.videosite.example/@a/videos"] == ("handle", "@a")
    assert got[f"https://www.videosite.example/channel/{cid}/about"] == ("id", cid)


def test_iso_durations(spark):
    df = spark.createDataFrame([("PT1H2M3S",), ("P1DT1S",), ("PT1.5S",), ("P0D",), ("P1M",), ("garbage",), ("PT",)], "d string")
    got = [r.s for r in df.select(iso_duration_seconds("d").alias("s")).collect()]
    assert got == [3723.0, 86401.0, 1.5, 0.0, None, None, None]


def test_stale_channels_ttl(spark):
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    resolved = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "channel_id string")
    log = spark.createDataFrame(
        [("a", as_of - dt.timedelta(hours=12)), ("b", as_of - dt.timedelta(hours=12, seconds=1)), ("d", None)],
        "channel_id string, last_fetched_at_utc timestamp",
    )
    got = {r.channel_id: (r.due, r.reason) for r in ingest.stale_channels(resolved, log, as_of, 12).collect()}
    assert got == {"a": (False, "fresh"), "b": (True, "expired"), "c": (True, "never"), "d": (True, "unparsable")}


def test_new_uploads_stop_at_first_known(spark):
    items = [{"contentDetails": {"videoId": v}} for v in ["e", "d", "c", "b", "a"]]
    pages = spark.createDataFrame([("UUxx", ts(31), 0, items)], landed.PLAYLIST_PAGE_DDL)
    videos = spark.createDataFrame([("c", "UCxx")], "video_id string, channel_id string")
    assert [r.video_id for r in ingest.new_uploads(pages, videos).orderBy("position").collect()] == ["e", "d"]


def _payload(vid, views, cid="UCxx"):
    return {
        "id": vid,
        "snippet": {"title": "t", "publishedAt": "2024-01-05T00:00:00Z", "channelId": cid, "channelTitle": "c",
                    "tags": None, "defaultAudioLanguage": None},
        "statistics": {"viewCount": str(views), "likeCount": None, "commentCount": "1"},
        "contentDetails": {"duration": "PT1M"},
    }


def test_batch_upsert_last_wins_snapshot_first_wins(spark):
    vid = "abcdefghijk"
    responses = spark.createDataFrame(
        [(1, ts(31, 1), 0, [_payload(vid, 1)]), (2, ts(31, 2), 0, [_payload(vid, 2)])], landed.VIDEO_RESPONSE_DDL
    )
    valid = landed.valid_video_rows(responses)
    stored_videos = spark.createDataFrame([], "video_id string, channel_id string, title string, published_at timestamp, "
                                          "duration_sec double, views long, likes long, comments long, fetched_at_utc timestamp")
    stored_snaps = spark.createDataFrame([], "video_id string, snapshot_at_utc timestamp")
    v = ingest.upsert_videos(valid, stored_videos).collect()
    s = ingest.append_snapshots(valid, stored_snaps).collect()
    assert [(r.views, r.likes, r.fetched_at_utc) for r in v] == [(2, 0, ts(31, 1).replace(tzinfo=None))]
    assert [(r.views, r.snapshot_at_utc) for r in s] == [(1, ts(31, 1).replace(tzinfo=None))]
    # Replaying after the append adds nothing.
    appended = spark.createDataFrame([(r.video_id, r.snapshot_at_utc) for r in s], "video_id string, snapshot_at_utc timestamp")
    assert ingest.append_snapshots(valid, appended).count() == 0


def test_invalid_payload_is_quarantined(spark):
    # A deliberately malformed payload, made up for this test.
    bad = _payload(" abcdefghijk ", "N/A")
    bad["contentDetails"]["duration"] = "P1M"
    responses = spark.createDataFrame([(1, ts(31), 0, [bad])], landed.VIDEO_RESPONSE_DDL)
    r = landed.normalize_videos(responses).collect()[0]
    assert r.valid is False and r.video_id == "abcdefghijk"
    assert "bad_duration" in r.reason and "bad_view_count" in r.reason
    assert r.duration_sec is None and r.views is None


def test_snapshot_deltas_and_gap_filter(spark):
    rows = [("v", "UCx", ts(1, h), views, ts(2)) for h, views in [(0, 100), (12, 160), (12.5, 170), (36.5, 150)]]
    rows.append(("v", "UCx", ts(1, 12), 999, ts(3)))  # a later conflicting copy of an existing snapshot
    snaps = spark.createDataFrame(rows, "video_id string, channel_id string, snapshot_at_utc timestamp, views long, "
                                        "ingested_at_utc timestamp")
    d = growth.snapshot_deltas(snaps).orderBy("snapshot_at_utc").collect()
    assert [r.views_delta for r in d] == [60, 10, -20]
    assert [round(r.views_per_day, 6) for r in d] == [120.0, 480.0, -20.0]
    kept = growth.deltas_min_gap(growth.snapshot_deltas(snaps)).orderBy("snapshot_at_utc").collect()
    assert [r.views_delta for r in kept] == [60, -20]


def _videos(spark, rows):
    return spark.createDataFrame(rows, "video_id string, channel_id string, title string, published_at timestamp, views long")


def test_preset_window_last_7_days(spark):
    vids = _videos(spark, [(f"v{d}", "UCx", "t", ts(d), 1) for d in range(1, 31)])
    got = reports.videos_in_preset_range(vids, "7d").agg(F.min("published_at"), F.max("published_at"), F.count("*")).first()
    assert got[2] == 8 and got[0].day == 23 and got[1].day == 30


def test_weekly_buckets_start_monday(spark):
    vids = _videos(spark, [("a", "UCx", "x", ts(7, 12), 5), ("b", "UCx", "y", ts(8, 1), 7)])
    got = sorted((r.bucket.day, r.views) for r in reports.views_by_period(vids, "week").collect())
    assert got == [(1, 5), (8, 7)]


def test_rolling_and_trend(spark):
    b = spark.createDataFrame([("UCx", dt.date(2024, 1, d), v) for d, v in [(1, 10), (8, 30), (15, 20)]],
                              "channel_id string, bucket date, views long")
    roll = [r.rolling_views for r in reports.rolling_views(b, 2).orderBy("bucket").collect()]
    trend = [r.trend for r in reports.views_trendline(b).orderBy("bucket").collect()]
    assert roll == [10.0, 20.0, 25.0]
    assert trend == pytest.approx([15.0, 20.0, 25.0])


def test_phrase_counts_bigrams(spark):
    rows = spark.createDataFrame([("q", "a b a b"), ("q", "solo")], "query_id string, title string")
    got = {r.phrase: r["count"] for r in keywords.phrase_counts(rows, 2).collect()}
    assert got == {"a b": 2, "b a": 1}


def test_opportunity_score(spark):
    totals = spark.createDataFrame([("q1", "x", 100), ("q2", "y", 1)], "query_id string, q string, total_results long")
    rows = spark.createDataFrame([("q1", v) for v in (100.0, 300.0, 900.0)] + [("q2", 5.0)], "query_id string, views_per_day double")
    got = {r.query_id: (r.opportunity, r.label) for r in keywords.opportunity_score(totals, rows).collect()}
    assert got["q1"][0] == pytest.approx(150.0) and got["q1"][1] == "Medium"
    assert got["q2"] == (None, "—")


def test_graph_edge_weights(spark):
    rel = [("q", "A", i + 1, x) for i, x in enumerate("BCD")] + [("q", "B", i + 1, x) for i, x in enumerate("ACD")]
    related = spark.createDataFrame(rel, "query_id string, anchor string, rank int, related string")
    nodes = spark.createDataFrame([("q", x, 10) for x in "ABCD"], "query_id string, video_id string, views long")
    _, edges = graph.topic_graph_edges(nodes, related)
    got = {(r.src, r.dst): r.weight for r in edges.collect()}
    assert got == {("A", "B"): 1, ("A", "C"): 2, ("A", "D"): 2, ("B", "C"): 2, ("B", "D"): 2, ("C", "D"): 2}


def test_fit_expectation_matches_lstsq(spark):
    rng = np.random.default_rng(1)
    rows = []
    for ch, const_dur in [("a", False), ("b", True)]:
        for i in range(15):
            la, ld, en = rng.uniform(1, 6), (3.0 if const_dur else rng.uniform(2, 8)), rng.uniform(0, 0.1)
            lv = 2 + 0.5 * la + 0.3 * ld + 4 * en + rng.normal(0, 0.1)
            rows.append((f"{ch}{i}", ch, la, ld, en, lv))
    df = spark.createDataFrame(rows, "video_id string, channel_id string, log_age double, log_duration double, "
                                     "engagement double, log_views double")
    got = {r.channel_id: np.array([r.b0, r.b1, r.b2, r.b3]) for r in outliers.fit_expectation(df).collect()}
    for ch in ("a", "b"):
        sub = [r for r in rows if r[1] == ch]
        x = np.array([[1.0, r[2], r[3], r[4]] for r in sub])
        y = np.array([r[5] for r in sub])
        want = np.linalg.lstsq(x, y, rcond=None)[0]
        np.testing.assert_allclose(got[ch], want, rtol=1e-5, atol=1e-6)


def test_prefix_sum_by_order(spark):
    from creatorlens.plans.skew import prefix_sum_by_order

    df = spark.createDataFrame([(f"k{i:03d}", i % 5) for i in range(200)], "k string, v long")
    got = {r.k: r._before for r in prefix_sum_by_order(df, "k", "v").collect()}
    running = 0
    for i in range(200):
        assert got[f"k{i:03d}"] == running
        running += i % 5


def test_prefix_sum_of_many_keys_with_other_columns(spark):
    from creatorlens.plans.skew import prefix_sum_by_order

    n = 300_000
    df = spark.range(n).select(
        F.format_string("k%07d", (F.col("id") * 7919) % n).alias("k"), ((F.col("id") * 7919) % n % 5).alias("v"), F.rand(1).alias("other")
    )
    # Keys in order are k0000000, k0000001 and so on, with values 0 to 4 in turn.
    number = F.substring("k", 2, 7).cast("long")
    rest = number % 5
    expected = F.floor(number / 5) * 10 + rest * (rest - 1) / 2
    assert prefix_sum_by_order(df, "k", "v").where(F.col("_before") != expected).count() == 0


def test_raw_csv_round_trip(spark, tmp_path):
    # Awkward titles made up for this test: commas, quotes, line breaks, tabs, Unicode and edge spaces.
    titles = ['plain', 'a, b', 'say "hi"', 'line\nbreak', '\ttab ', ' 東京 Bike!! 🎸 ', None]
    rows = [(f"v{i:010d}", "UCx", t, ts(1 + i), 61.0, 10 * i, None if i % 2 else i, i, ts(31)) for i, t in enumerate(titles)]
    videos = spark.createDataFrame(rows, "video_id string, channel_id string, title string, published_at timestamp, "
                                         "duration_sec double, views long, likes long, comments long, fetched_at_utc timestamp")
    path = str(tmp_path / "export")
    reports.write_raw_csv(videos, path)
    back = reports.read_raw_csv(spark, path)
    assert back.columns == reports.RAW_EXPORT_COLUMNS
    want = sorted(tuple(r) for r in reports.raw_export(videos).collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want


def test_heavy_hitter_tags_meet_bounds(spark):
    from creatorlens.operators import sketches

    videos = spark.read.parquet(data_dir("sf0.01") + "/video_responses.parquet")
    occ = sketches.tag_occurrences(videos)
    total = occ.count()
    exact = {r.item: r["count"] for r in occ.groupBy("item").count().collect()}
    got = {r.tag: r.est_count for r in sketches.approx_tag_frequency(videos).collect()}
    for tag, c in exact.items():
        if c >= 0.002 * total:
            assert tag in got
    for tag, est in got.items():
        assert exact[tag] >= 0.001 * total
        assert abs(est - exact[tag]) <= 0.001 * total


def test_heavy_hitters_small_summary(spark):
    from creatorlens.operators import sketches

    # Skewed made-up stream: one item dominates, a long tail of rare items.
    items = ["hot"] * 3000 + ["warm"] * 300 + [f"rare{i}" for i in range(2000)]
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(7)
    got = {r.item: r.est_count for r in sketches.heavy_hitters(df, len(items), 0.02, 0.01).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 3000) <= 0.01 * len(items) and abs(got["warm"] - 300) <= 0.01 * len(items)


def test_view_quantiles_rank_error(spark):
    videos = spark.read.parquet(data_dir("sf0.01") + "/videos.parquet")
    got = {r.channel_id: r for r in reports.approx_channel_view_quantiles(videos).collect()}
    pdf = videos.where("views is not null").select("channel_id", "views").toPandas()
    for ch, g in pdf.groupby("channel_id"):
        vals = np.sort(g["views"].to_numpy())
        n = len(vals)
        r = got[ch]
        assert r.n == n and r.q50 <= r.q90 <= r.q99
        for p, q in [(0.5, r.q50), (0.9, r.q90), (0.99, r.q99)]:
            target = math.ceil(p * n)
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_exact_median_chunked(spark):
    from creatorlens.plans.skew import exact_median

    rng = np.random.default_rng(5)
    rows = [("hot", i, int(v)) for i, v in enumerate(rng.integers(0, 1000, 301))]
    rows += [("even", i, int(v)) for i, v in enumerate(rng.integers(0, 50, 10))]
    df = spark.createDataFrame(rows, "k string, i long, v long")
    for chunk_rows in (40, 10_000):
        got = {r.k: r.median for r in exact_median(df, "k", F.col("v"), ["i"], F.col("v").cast("double"),
                                                    chunk_rows=chunk_rows).collect()}
        for k in ("hot", "even"):
            assert got[k] == pytest.approx(float(np.median([r[2] for r in rows if r[0] == k])))
