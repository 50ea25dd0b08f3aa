"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; all stored times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def new_folder(spark: SparkSession, name: str) -> str:
    """A new path for a job's output below ``spark.checkpoint.dir``, which the driver and all executors share.

    Where that is unset and Spark runs in one process, it is below a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="creatorlens-")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
