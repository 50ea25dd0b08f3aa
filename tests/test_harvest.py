import os


from creatorlens.operators.ingest import run_harvest
from creatorlens.sources.warehouse import Warehouse
from tests.conftest import data_dir

LANDED = ["channel_list", "search_responses", "channel_responses", "playlist_pages", "video_responses"]


def _snapshot(wh):
    out = {}
    for t in ["channels", "videos", "video_snapshots", "fetch_log"]:
        df = wh.read(t)
        cols = [c for c in df.columns if c != "ingested_at_utc"]
        out[t] = sorted(tuple(r) for r in df.select(*cols).collect())
    return out


def test_harvest_writes_and_replay_changes_nothing(spark, tmp_path):
    base = data_dir("sf0.001")
    landed = {n: spark.read.parquet(os.path.join(base, f"{n}.parquet")) for n in LANDED}
    wh = Warehouse(spark, str(tmp_path / "warehouse"), seed=base)
    before_videos = wh.read("videos").count()
    report = run_harvest(wh, landed)
    rows = report.collect()
    assert len(rows) == len({r.token for r in rows})
    assert {r.status for r in rows} <= {"ok", "fresh", "failed", "unresolved"}
    first = _snapshot(wh)
    new = sum(r.new_videos for r in rows if r.status == "ok")
    assert len(first["videos"]) == before_videos + new
    run_harvest(wh, landed).collect()
    assert _snapshot(wh) == first


def test_empty_warehouse_is_created(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "empty"))
    wh.init_tables()
    assert wh.read("videos").count() == 0 and wh.current_version("video_snapshots") == 0
