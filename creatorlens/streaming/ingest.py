"""Continuous ingestion of landed video payloads with Structured Streaming.

The batch rules are stated over everything landed: a channel's snapshot time
is the earliest fetch among responses holding its valid items, a video's
snapshot takes its first row in landing order, and its stored row the last.
Each micro-batch therefore appends only partial aggregates of its own rows:

* ``video_first`` - the first valid row per video in the batch (snapshots),
* ``video_last``  - the last valid row per video in the batch (video upserts),
* ``channel_min`` - the earliest fetch per channel in the batch,
* ``rejects``     - quarantined items with their reason.

Merged with min / max over all parts they give exactly the whole-table result,
whatever the split into micro-batches, and min / max are idempotent, so a batch
replayed after a restart changes nothing.  Snapshot parts are written before
video parts in every micro-batch.

``publish`` commits what the parts say so far to the warehouse, under the number
of the newest micro-batch. ``compact`` merges parts into one, so that a stream
that runs for long stays quick to read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.sources.landed import ARRIVAL_ORDER, VIDEO_RESPONSE_DDL, video_items
from creatorlens.sources.warehouse import Warehouse

ROW_COLUMNS = ["video_id", "channel_id", "title", "published_at", "duration_sec", "views", "likes", "comments"]


def _order_key() -> F.Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def _write_part(df: DataFrame, state_path: str, name: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(os.path.join(state_path, name, f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}"))


def ingest_batch(batch: DataFrame, batch_id: int, state_path: str) -> None:
    """Write one micro-batch's partial aggregates (snapshots side first)."""
    items = video_items(batch.dropDuplicates(["response_id"])).persist()
    valid = items.where("valid")
    row = F.struct(_order_key().alias("k"), *[F.col(c) for c in ROW_COLUMNS])
    firsts = valid.groupBy("video_id").agg(F.min(row).alias("r")).select("video_id", "r")
    lasts = valid.groupBy("video_id").agg(F.max(row).alias("r")).select("video_id", "r")
    mins = valid.groupBy("channel_id").agg(F.min("fetched_at_utc").alias("batch_at"))
    rejects = items.where(~F.col("valid")).select("response_id", "pos", "raw_id", "fetched_at_utc", "page", "reason")
    _write_part(firsts, state_path, "video_first", batch_id)
    _write_part(lasts, state_path, "video_last", batch_id)
    _write_part(rejects, state_path, "rejects", batch_id)
    _write_part(mins, state_path, "channel_min", batch_id)  # the last: a batch with this part is complete
    items.unpersist()


def start_ingest_stream(responses: DataFrame, state_path: str, checkpoint_path: str, available_now: bool = True):
    writer = (
        responses.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, state_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landed_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(VIDEO_RESPONSE_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _merge(spark: SparkSession, state_path: str, name: str) -> DataFrame:
    """All parts of one kind, merged: the earliest time per channel, or the first or last row per video."""
    through, base = _compacted(spark, state_path)
    rows = spark.read.parquet(os.path.join(state_path, name)).where(F.col("batch_id") > through).drop("batch_id", "attempt")
    if base is not None:
        rows = rows.unionByName(spark.read.parquet(os.path.join(base, name)))
    if name == "channel_min":
        return rows.groupBy("channel_id").agg(F.min("batch_at").alias("batch_at"))
    return rows.groupBy("video_id").agg((F.min if name == "video_first" else F.max)("r").alias("r"))


def _merged(spark: SparkSession, state_path: str):
    firsts, lasts = (_merge(spark, state_path, name).select("r.*").drop("k") for name in ("video_first", "video_last"))
    return _merge(spark, state_path, "channel_min"), firsts, lasts


def newest_batch(spark: SparkSession, state_path: str) -> int:
    """The newest complete micro-batch with valid rows; -1 if there is none."""
    newest = spark.read.parquet(os.path.join(state_path, "channel_min")).agg(F.max("batch_id")).first()[0]
    return -1 if newest is None else newest


def _compacted(spark: SparkSession, state_path: str) -> tuple[int, str | None]:
    """The newest batch that merged parts cover, and their folder."""
    try:
        row = spark.read.schema("through long, path string").parquet(os.path.join(state_path, "compactions")).orderBy(F.desc("through")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        row = None
    return (row.through, row.path) if row else (-1, None)


def compact(spark: SparkSession, state_path: str) -> None:
    """Merge the parts of all complete micro-batches; later reads take the merged ones in their place.

    Call it while the stream is stopped. The parts themselves stay, for a retention job to remove.
    """
    through = newest_batch(spark, state_path)
    if through > _compacted(spark, state_path)[0]:
        path = os.path.join(state_path, "merged", uuid.uuid4().hex)
        for name in ("video_first", "video_last", "channel_min"):
            _merge(spark, state_path, name).write.parquet(os.path.join(path, name))
        log = spark.createDataFrame([(through, path)], "through long, path string")
        log.coalesce(1).write.mode("append").parquet(os.path.join(state_path, "compactions"))


def publish(warehouse: Warehouse, state_path: str, source: str) -> None:
    """Commit the stream's snapshots, then its videos, to the stored tables.

    Each commit carries the newest micro-batch it covers, and one that is there already isn't made again. A channel's
    snapshot time may move back while its responses still arrive. So the stream's snapshots are one part of the
    stored table, which each commit replaces: no video gets a second one.
    """
    spark, batch = warehouse.spark, newest_batch(warehouse.spark, state_path)
    warehouse.init_tables()
    if batch > warehouse.committed_batch("video_snapshots", source):
        stored = warehouse.read("video_snapshots", without=source)
        rows = appended_snapshots(spark, state_path, stored).withColumn("ingested_at_utc", F.current_timestamp())
        warehouse.append("video_snapshots", rows, source, batch)
    if batch > warehouse.committed_batch("videos", source):
        warehouse.write("videos", upserted_videos(spark, state_path, warehouse.read("videos")), source, batch)


def appended_snapshots(spark: SparkSession, state_path: str, stored_snapshots: DataFrame) -> DataFrame:
    """Snapshots the stream appends: one per video at its channel's batch time, stored keys skipped."""
    times, firsts, _ = _merged(spark, state_path)
    cand = firsts.join(times, "channel_id", "left").select(
        "video_id", "channel_id", F.col("batch_at").alias("snapshot_at_utc"), "views", "likes", "comments"
    )
    kept = cand.join(stored_snapshots.select("video_id", "snapshot_at_utc"), ["video_id", "snapshot_at_utc"], "left_anti")
    return kept.select("video_id", "channel_id", "snapshot_at_utc", "views", "likes", "comments")


def upserted_videos(spark: SparkSession, state_path: str, stored_videos: DataFrame) -> DataFrame:
    """The videos table after the stream: each landed video's last row, fetch time = its channel's batch time."""
    times, _, lasts = _merged(spark, state_path)
    batch = lasts.join(times, "channel_id", "left").select(*ROW_COLUMNS, F.col("batch_at").alias("fetched_at_utc"))
    kept = stored_videos.join(batch.select("video_id"), "video_id", "left_anti")
    return kept.select(*batch.columns).unionByName(batch)
