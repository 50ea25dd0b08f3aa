"""Readers of the stored warehouse tables and landed response tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Warehouse tables written by this library live as versions under
``<table>/_v=<n>/`` (see ``creatorlens.sources.warehouse``); readers take the
newest complete version when one exists.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STORED_SCHEMAS = {
    "channels": "channel_id string, title string, subscriber_count long, view_count long, video_count long, "
    "fetched_at_utc timestamp",
    "videos": "video_id string, channel_id string, title string, published_at timestamp, duration_sec double, "
    "views long, likes long, comments long, fetched_at_utc timestamp",
    "video_snapshots": "video_id string, channel_id string, snapshot_at_utc timestamp, views long, likes long, "
    "comments long, ingested_at_utc timestamp",
    "fetch_log": "channel_id string, last_fetched_at_utc timestamp",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(STORED_SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of tables."""
    return spark.read.parquet(table_path(base, name))
