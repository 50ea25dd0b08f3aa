"""Views at an age and the baseline a channel had reached, on small hand-made histories."""

import datetime as dt
import random

import pytest

from creatorlens.operators.launches import launch_benchmark, point_in_time_baseline, views_at_ages

DAY = dt.datetime(2024, 1, 1)
VIDEOS = "video_id string, channel_id string, title string, published_at timestamp, duration_sec double, views long, likes long, comments long"
SNAPSHOTS = "video_id string, channel_id string, snapshot_at_utc timestamp, ingested_at_utc timestamp, views long"


def _at(days):
    return DAY + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def history(spark):
    """Made-up uploads, some at the same moment, with late, repeated and early snapshots."""
    rng = random.Random(1)
    videos, shots = [], []
    for i in range(160):
        at = rng.randrange(0, 90)
        videos.append((f"v{i:03}", "hot" if i % 3 else "c2", None, _at(at), 60.0, rng.randrange(1000), None, None))
        for _ in range(rng.randrange(0, 8)):
            taken = _at(at + rng.choice([-1, 0, 1, 3, 7, 7.5, 20, 28, 40]))
            shots.append((videos[-1][0], videos[-1][1], taken, taken + dt.timedelta(hours=rng.randrange(200)), rng.randrange(1000)))
    return videos, shots + shots[::9]


def _first_landed(shots):
    firsts = {}
    for video, _, taken, landed, views in shots:
        if (video, taken) not in firsts or landed < firsts[video, taken][0]:
            firsts[video, taken] = (landed, views)
    return firsts


def _known_baselines(videos, shots, n):
    """The same by trying every pair of uploads."""
    firsts, out = _first_landed(shots), {}
    for video, channel, _, published, *_ in videos:
        known = []
        for other, its_channel, _, its_time, *_ in videos:
            seen = [(taken, views) for (v, taken), (_, views) in firsts.items() if v == other and taken <= published]
            if its_channel == channel and (its_time, other) < (published, video) and seen:
                known.append((its_time, other, max(seen)[1]))
        if len(known) >= n:
            out[video] = sum(views for *_, views in sorted(known)[-n:]) / n
    return out


@pytest.fixture(scope="module")
def unambiguous(history):
    """Without snapshots of one video that were taken and landed at the same times with other counts."""
    videos, shots = history
    return videos, list({(s[0], s[2], s[3]): s for s in shots}.values())


@pytest.mark.parametrize("chunk_rows", [1_000_000, 40])
def test_baseline_known_at_publishing_equals_all_pairs(spark, unambiguous, chunk_rows):
    videos, shots = unambiguous
    found = point_in_time_baseline(spark.createDataFrame(videos, VIDEOS), spark.createDataFrame(shots, SNAPSHOTS), n=4, chunk_rows=chunk_rows)
    rows = found.collect()
    assert len(rows) > 50
    assert {row.video_id: row.known_baseline_views for row in rows} == _known_baselines(videos, shots, 4)


def test_later_snapshots_change_no_baseline(spark, unambiguous):
    videos, shots = unambiguous
    cut = _at(45)
    frame = spark.createDataFrame(videos, VIDEOS)
    until_cut = lambda rows: {r.video_id: r.known_baseline_views for r in point_in_time_baseline(frame, spark.createDataFrame(rows, SNAPSHOTS), n=3).where(f"video_id in ({early})").collect()}
    early = ",".join(f"'{v[0]}'" for v in videos if v[3] <= cut)
    changed = [shot if shot[2] <= cut else (*shot[:4], 10**9) for shot in shots]
    assert until_cut(shots) == until_cut(changed) != {}


def test_views_between_two_snapshots(spark):
    videos = spark.createDataFrame([("a", "c", None, _at(0), 1.0, 5, None, None), ("b", "c", None, _at(0), 1.0, 5, None, None)], VIDEOS)
    shots = [("a", "c", _at(6), _at(6), 100), ("a", "c", _at(8), _at(9), 300), ("a", "c", _at(8), _at(8), 200), ("a", "x", _at(7), _at(7), 9), ("b", "c", _at(7), _at(7), 70), ("b", "c", _at(27), _at(27), 1)]
    rows = views_at_ages(videos, spark.createDataFrame(shots, SNAPSHOTS)).collect()
    assert sorted((r.video_id, r.age_days, r.views_at_age) for r in rows) == [("a", 7, 150.0), ("b", 7, 70.0)]


def test_benchmark_of_split_channels(spark, unambiguous):
    videos, shots = (spark.createDataFrame(rows, schema) for rows, schema in zip(unambiguous, (VIDEOS, SNAPSHOTS), strict=True))
    whole, split = (sorted(map(tuple, launch_benchmark(videos, shots, n=3, chunk_rows=size).collect()), key=str) for size in (1_000_000, 12))
    assert whole == split and any(row[4] is not None for row in whole)


def test_ranges_of_large_channels_read_snapshots_twice_at_most(spark, unambiguous, capsys):
    """Once for the sweep and once for what each range remembers: cutting the ranges must not shuffle them again."""
    videos, shots = (spark.createDataFrame(rows, schema) for rows, schema in zip(unambiguous, (VIDEOS, SNAPSHOTS), strict=True))
    point_in_time_baseline(videos, shots, n=3, chunk_rows=40).explain()
    plan = capsys.readouterr().out
    assert 0 < sum("Scan" in line and "snapshot_at_utc" in line for line in plan.splitlines()) <= 2
