"""A versioned Parquet warehouse for the four stored tables.

Parquet has no in-place MERGE, and a job must not overwrite what it is
reading.  Every write therefore produces a new version folder
``<root>/<table>/v=<n>-<unique id>``; it becomes current only when a row naming it is
appended to the commit log ``<root>/_commits`` after the data is complete.
Readers take the newest committed version, so a failed job leaves the previous
state intact and a retried job simply writes a fresh version.  One writer at a
time is assumed.

The append-only ``video_snapshots`` table is never rewritten: each append is a
new committed part ``v=<n>`` and a read unions all committed parts. A job that
commits again and again, such as a stream, names itself as the ``source`` of its
parts and numbers them by ``batch``; then its newest part replaces its earlier ones.

Tables that have never been written can be seeded from a folder of
``<table>.parquet`` datasets; with no seed they start empty with their schema.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.sources.tables import STORED_SCHEMAS, schema_of, table_path

COMMIT_DDL = "table string, version long, path string, committed_at timestamp, source string, batch long"
APPEND_ONLY = {"video_snapshots"}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root
        self.seed = seed

    def _commit_path(self) -> str:
        return os.path.join(self.root, "_commits")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_DDL).parquet(self._commit_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def committed_paths(self, table: str) -> list[str]:
        """Folders of the committed versions of a table, oldest first."""
        commits = self._commits()
        if commits is None:
            return []
        rows = commits.where(F.col("table") == table).orderBy("version").select("path").collect()
        return [r["path"] for r in rows]

    def committed_batch(self, table: str, source: str) -> int:
        """The newest batch that a source has committed to a table; -1 if there is none."""
        commits = self._commits()
        newest = None if commits is None else commits.where((F.col("table") == table) & (F.col("source") == source)).agg(F.max("batch")).first()[0]
        return -1 if newest is None else newest

    def _parts(self, table: str, without: str | None) -> list[str]:
        """Folders that make up an append-only table, except those of the source ``without``."""
        commits = self._commits()
        rows = [] if commits is None else commits.where(F.col("table") == table).orderBy("version").collect()
        newest = {row.source or row.path: row.path for row in rows}
        return [path for source, path in newest.items() if source != without]

    def current_version(self, table: str) -> int | None:
        paths = self.committed_paths(table)
        return len(paths) - 1 if paths else None

    def read(self, table: str, without: str | None = None) -> DataFrame:
        """The current rows of a table; of an append-only one, on request, without those of one source."""
        paths = self.committed_paths(table)
        if paths:
            if table in APPEND_ONLY:
                parts = self._parts(table, without)
                return self.spark.read.schema(schema_of(table)).parquet(*parts) if parts else self.spark.createDataFrame([], schema_of(table))
            return self.spark.read.schema(schema_of(table)).parquet(paths[-1])
        if self.seed is not None:
            seeded = self.spark.read.parquet(table_path(self.seed, table))
            return seeded.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(table).fields])
        return self.spark.createDataFrame([], schema_of(table))

    def read_source(self, table: str, source: str) -> DataFrame:
        """The rows that one source has in an append-only table."""
        commits = self._commits()
        own = None if commits is None else commits.where((F.col("table") == table) & (F.col("source") == source)).orderBy(F.desc("version")).first()
        rows = self.spark.read.schema(schema_of(table))
        return rows.parquet(own.path) if own else self.spark.createDataFrame([], schema_of(table))

    def init_tables(self) -> None:
        """Create every stored table that has no version yet, empty or from the seed."""
        for table in STORED_SCHEMAS:
            if self.current_version(table) is None:
                self.write(table, self.read(table))

    def append(self, table: str, rows: DataFrame, source: str | None = None, batch: int | None = None) -> int:
        """Append rows to an append-only table as a new committed part."""
        if table not in APPEND_ONLY:
            raise ValueError(f"{table} is replaced by versions, not appended")
        return self.write(table, rows, source, batch)

    def write(self, table: str, df: DataFrame, source: str | None = None, batch: int | None = None) -> int:
        """Write ``df`` as the next version (or, for append-only tables, the next part) and commit it."""
        current = self.current_version(table)
        version = 0 if current is None else current + 1
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(table).fields])
        path = os.path.join(self.root, table, f"v={version}-{uuid.uuid4().hex}")
        ordered.write.mode("errorifexists").parquet(path)
        stamp = dt.datetime.now(dt.timezone.utc)
        commit = self.spark.createDataFrame([(table, version, path, stamp, source, batch)], COMMIT_DDL)
        commit.coalesce(1).write.mode("append").parquet(self._commit_path())
        return version
