"""The velocity stream on made-up snapshots that land late and out of order."""

from creatorlens.operators.growth import snapshot_deltas
from creatorlens.streaming.velocity import read_velocity, start_velocity_stream

SCHEMA = "video_id string, channel_id string, snapshot_at_utc timestamp, views long, ingested_at_utc timestamp"


def _rows(spark, *rows):
    made = spark.createDataFrame([("v", "c", *row) for row in rows], "video_id string, channel_id string, at string, views long, landed string")
    return made.selectExpr("video_id", "channel_id", "timestamp(at) snapshot_at_utc", "views", "timestamp(landed) ingested_at_utc")


def test_late_rows_and_earlier_writes_revise_pairs(spark, tmp_path):
    landing, sink, checkpoint = (str(tmp_path / name) for name in ("landing", "sink", "checkpoint"))
    batches = [
        _rows(spark, ("2024-01-01", 10, "2024-01-01"), ("2024-01-05", 50, "2024-01-09")),
        # A late row between the two, and an earlier write of the second one.
        _rows(spark, ("2024-01-03", 20, "2024-01-10"), ("2024-01-05", 40, "2024-01-05"), ("2024-01-01", 10, "2024-01-01")),
    ]
    for batch in batches:
        batch.write.mode("append").parquet(landing)
        start_velocity_stream(spark.readStream.schema(SCHEMA).parquet(landing), sink, checkpoint).awaitTermination()
    got = read_velocity(spark, sink)
    assert sorted((r.prev_views, r.views) for r in got.collect()) == [(10, 20), (20, 40)]
    want = snapshot_deltas(batches[0].union(batches[1]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert spark.read.parquet(sink).where("batch_id = 1").first().late_rows == 1
