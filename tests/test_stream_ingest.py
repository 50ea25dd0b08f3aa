"""The ingest stream against the batch rules, through a stop, a restart, a merge of its parts and repeated commits."""

import os

from pyspark.sql import functions as F

from creatorlens.operators import ingest
from creatorlens.sources.landed import valid_video_rows
from creatorlens.sources.warehouse import Warehouse
from creatorlens.streaming.ingest import compact, publish, read_landed_stream, start_ingest_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_ends_with_the_tables_of_one_batch(spark, small_dir, tmp_path):
    landed = spark.read.parquet(os.path.join(small_dir, "video_responses.parquet"))
    landing, state, checkpoint = (str(tmp_path / name) for name in ("landing", "state", "checkpoint"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), seed=small_dir)
    for part in range(3):
        landed.where(F.pmod("response_id", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        start_ingest_stream(read_landed_stream(spark, landing), state, checkpoint).awaitTermination()
        publish(warehouse, state, "stream")
        compact(spark, state)
        publish(warehouse, state, "stream")  # nothing new: no commit
    assert warehouse.current_version("videos") == 3

    valid = valid_video_rows(landed)
    stored = {name: spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")) for name in ("videos", "video_snapshots")}
    columns = warehouse.read("videos").columns
    assert _rows(warehouse.read("videos")) == _rows(ingest.upsert_videos(valid, stored["videos"]).select(columns))
    appended = ingest.append_snapshots(valid, stored["video_snapshots"])
    found = warehouse.read_source("video_snapshots", "stream")
    assert _rows(found.select(appended.columns)) == _rows(appended)
    assert warehouse.read("video_snapshots").count() == stored["video_snapshots"].count() + appended.count()
