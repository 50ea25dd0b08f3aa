import datetime as dt
from itertools import combinations

from creatorlens.operators.backfill import run_backfill
from creatorlens.operators.session_overlap import keyword_session_overlap
from creatorlens.sources.landed import SEARCH_RESPONSE_DDL
from creatorlens.sources.warehouse import Warehouse


def test_a_very_common_video_is_joined_in_tiles(spark):
    at = dt.datetime(2024, 1, 1)
    videos = {f"q{i:02}": {"common", f"v{i % 7}"} for i in range(40)}
    hit = lambda video: ((None, video, None), (f"c-{video}", None, None, None))
    rows = [(q, "keyword", "word", None, 1, at, None, [hit(v) for v in sorted(found)] + [hit(None), hit("")]) for q, found in videos.items()]
    search = spark.createDataFrame(rows + rows[:5], SEARCH_RESPONSE_DDL)
    want = {(a, b): (len(videos[a] & videos[b]), len(videos[a] & videos[b]) / len(videos[a] | videos[b])) for a, b in combinations(sorted(videos), 2)}
    got = keyword_session_overlap(search, tile=6).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.shared_videos, r.video_overlap) == (r.shared_channels, r.channel_overlap) == want[r.query_a, r.query_b]


def test_a_second_backfill_finds_nothing_to_store(spark, small_dir, tmp_path):
    pages, payloads = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("playlist_pages", "video_responses"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed=small_dir)
    stored = warehouse.read("videos")
    # Made-up gap: half of the stored videos is missing, as after a failed harvest.
    middle = stored.approxQuantile("views", [0.5], 0.0)[0]
    warehouse.init_tables()
    warehouse.write("videos", stored.where(f"views > {middle}"))
    log = sorted(map(str, warehouse.read("fetch_log").collect()))
    found = {r.video_id for r in run_backfill(warehouse, pages, payloads).where("found").collect()}
    assert found and found <= {r.video_id for r in warehouse.read("videos").collect()}
    snapshots = warehouse.read("video_snapshots").count()
    again = {r.video_id for r in run_backfill(warehouse, pages, payloads).where("found").collect()}
    assert not again & found
    assert warehouse.read("video_snapshots").count() >= snapshots
    assert sorted(map(str, warehouse.read("fetch_log").collect())) == log
