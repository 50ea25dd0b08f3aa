"""View velocity maintained continuously as snapshots land.

Snapshots arrive in landing order, some days after they were taken.  A
streaming aggregation keeps every video's known snapshots as its state.  When
a micro-batch brings rows for a video, the video's history is emitted anew with
the batch id: one point per snapshot time (the first write wins), in order,
and the number of late ones.  Pairs are formed on reading, from the latest
history of each video, so a pair that a late row has split never survives, and
the result is exactly the batch ``snapshot_deltas`` over everything landed so far.

The sink is append-only (Parquet with a checkpoint), which makes the query
restartable: after a stop, Spark resumes from the checkpoint with the state
of every video, and the reader picks the latest history of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creatorlens.functions.columns import days_between, safe_div
from creatorlens.operators.growth import DELTA_COLUMNS


def _late_rows(points: Column) -> Column:
    """How many points landed after a later snapshot of their video had landed."""
    start = F.struct(F.lit(None).cast("long").alias("landed"), F.lit(0).cast("long").alias("late"))

    def step(seen: Column, point: Column) -> Column:
        is_late = F.coalesce(point["landed"] > seen["landed"], F.lit(False))
        return F.struct(F.least(seen["landed"], point["landed"]).alias("landed"), (seen["late"] + is_late.cast("long")).alias("late"))

    return F.aggregate(F.reverse(points), start, step, lambda seen: seen["late"])


def velocity_updates(snapshots: DataFrame) -> DataFrame:
    """The history of every video that a streaming snapshot source brings rows for."""
    point = F.struct(
        F.unix_micros("snapshot_at_utc").alias("at"), F.unix_micros("ingested_at_utc").alias("landed"), "views"
    )
    known = snapshots.where(F.col("views").isNotNull()).groupBy("video_id", "channel_id").agg(
        F.sort_array(F.collect_set(point)).alias("known")
    )
    firsts = known.select(
        "video_id", "channel_id",
        F.filter("known", lambda p, i: (i == 0) | (p["at"] != F.get("known", i - 1)["at"])).alias("points"),
    )
    kept = F.transform("points", lambda p: F.struct(p["at"].alias("at"), p["views"].alias("views")))
    return firsts.select("video_id", "channel_id", kept.alias("points"), _late_rows(F.col("points")).alias("late_rows"))


def start_velocity_stream(snapshots: DataFrame, sink_path: str, checkpoint_path: str, available_now: bool = True):
    """Run the velocity stream into an append-only Parquet sink with a checkpoint."""
    writer = (
        velocity_updates(snapshots)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_batch(df, batch_id, sink_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _write_batch(df: DataFrame, batch_id: int, sink_path: str) -> None:
    # Every attempt of a batch writes its own folder; a replayed batch after a
    # restart repeats identical rows, which the reader collapses.
    df.write.mode("errorifexists").parquet(f"{sink_path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_velocity(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current deltas: the pairs in the latest history of each video."""
    latest = Window.partitionBy("video_id", "channel_id").orderBy(F.col("batch_id").desc())
    videos = spark.read.parquet(sink_path).withColumn("_r", F.row_number().over(latest)).where("_r = 1")
    later = F.slice("points", 2, F.greatest(F.size("points") - 1, F.lit(0)))
    pairs = F.transform(later, lambda p, i: F.struct(p.alias("point"), F.get("points", i).alias("prev")))
    rows = videos.select("video_id", "channel_id", F.explode(pairs).alias("pair")).select(
        "video_id", "channel_id",
        F.timestamp_micros("pair.point.at").alias("snapshot_at_utc"),
        F.timestamp_micros("pair.prev.at").alias("prev_snapshot_at_utc"),
        F.col("pair.point.views").alias("views"),
        F.col("pair.prev.views").alias("prev_views"),
    )
    days = days_between("snapshot_at_utc", "prev_snapshot_at_utc")
    gained = F.col("views") - F.col("prev_views")
    return rows.withColumns(
        {"views_delta": gained, "days_delta": days, "views_per_day": safe_div(gained, days)}
    ).select(*DELTA_COLUMNS)
