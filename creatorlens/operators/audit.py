"""Checks of the stored tables against their keys and references, which Parquet files can't enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_RULES = ["snapshot_video", "snapshot_channel", "snapshot_repeat"]


def broken_rows(channels: DataFrame, videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each row that breaks a rule, once for each rule that it breaks.

    ``video_channel``, ``snapshot_channel``: the channel isn't stored. ``snapshot_video``: the video isn't stored.
    ``snapshot_repeat``: the video has another snapshot of the same time; all of them are listed.
    """
    known = channels.select("channel_id").distinct()
    orphans = videos.join(known, "channel_id", "left_anti").select(F.lit("video_channel").alias("rule"), "video_id", "channel_id")

    times = snapshots.groupBy("video_id", "snapshot_at_utc").agg(F.count(F.lit(1)).alias("copies"))
    repeats = times.where("copies > 1").select("video_id", "snapshot_at_utc", F.lit(True).alias("repeated"))
    marked = snapshots.join(videos.select("video_id", F.lit(True).alias("has_video")).distinct(), "video_id", "left")
    marked = marked.join(repeats, ["video_id", "snapshot_at_utc"], "left")
    marked = marked.join(known.withColumn("has_channel", F.lit(True)), "channel_id", "left")
    breaks = [F.col("has_video").isNull(), F.col("has_channel").isNull(), F.col("repeated").isNotNull()]
    rules = F.array_compact(F.array(*(F.when(broken, F.lit(rule)) for rule, broken in zip(SNAPSHOT_RULES, breaks, strict=True))))
    found = marked.select(F.explode(rules).alias("rule"), "video_id", "channel_id", "snapshot_at_utc", "ingested_at_utc", "views")
    return found.unionByName(orphans, allowMissingColumns=True)


def audit_warehouse(channels: DataFrame, videos: DataFrame, snapshots: DataFrame, path: str) -> DataFrame:
    """Writes the broken rows to the new folder ``path``; returns per rule how many rows were checked and how many break it."""
    broken_rows(channels, videos, snapshots).write.partitionBy("rule").parquet(path)
    schema = "video_id string, channel_id string, snapshot_at_utc timestamp, ingested_at_utc timestamp, views long, rule string"
    broken = channels.sparkSession.read.schema(schema).parquet(path).groupBy("rule").agg(F.count(F.lit(1)).alias("broken"))
    checked = videos.agg(F.count(F.lit(1)).alias("checked")).select(F.lit("video_channel").alias("rule"), "checked")
    of_snapshots = snapshots.agg(F.count(F.lit(1)).alias("checked"))
    checked = checked.union(of_snapshots.select(F.explode(F.array(*map(F.lit, SNAPSHOT_RULES))), "checked"))
    return checked.join(broken, "rule", "left").select("rule", "checked", F.coalesce("broken", F.lit(0)).cast("long").alias("broken"))


# Reference SQL (DuckDB, tables registered as views under their names).
AUDIT_WAREHOUSE_SQL = """
SELECT 'video_channel' AS rule, count(*) AS checked,
       count(*) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM channels)) AS broken FROM videos
UNION ALL
SELECT 'snapshot_video', count(*), count(*) FILTER (WHERE video_id NOT IN (SELECT video_id FROM videos)) FROM video_snapshots
UNION ALL
SELECT 'snapshot_channel', count(*), count(*) FILTER (WHERE channel_id NOT IN (SELECT channel_id FROM channels)) FROM video_snapshots
UNION ALL
SELECT 'snapshot_repeat', count(*), count(*) FILTER (WHERE copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY video_id, snapshot_at_utc) AS copies FROM video_snapshots)"""
