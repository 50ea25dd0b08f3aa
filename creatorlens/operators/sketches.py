"""Bounded-memory summaries: heavy-hitter tags with a guaranteed error bound.

Each partition keeps a Misra–Gries summary of at most ``k`` counters while it
streams its Arrow batches; the summaries are merged by summing counts per tag.
A summary never over-counts and under-counts a tag by at most (its rows)/(k+1),
so the merged estimate is within M/(k+1) of the true count, where M is the
total number of occurrences.  The merged table has at most
``partitions × k`` rows, whatever the number of distinct tags.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.sources.landed import latest_items, valid_video_rows


def _misra_gries(k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf["item"].value_counts()
            counts = counts.add(batch, fill_value=0).astype("int64")
            if len(counts) > k:
                cut = counts.nlargest(k + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        if len(counts):
            yield pd.DataFrame({"item": counts.index.astype(str), "count": counts.to_numpy(dtype="int64")})

    return run


def heavy_hitters(items: DataFrame, total: int, report_share: float = 0.002, floor_share: float = 0.001) -> DataFrame:
    """Items whose share of ``total`` is at least ``report_share``, none below ``floor_share``.

    ``items`` has one row per occurrence in column ``item``.  The summary size
    is chosen so the error is below half the gap between the two shares.
    """
    gap = report_share - floor_share
    k = int(2.0 / gap) + 1
    summaries = items.mapInPandas(_misra_gries(k), "item string, count long")
    merged = summaries.groupBy("item").agg(F.sum("count").alias("est_count"))
    threshold = (report_share - gap / 2.0) * total
    return merged.where(F.col("est_count") >= F.lit(threshold))


def tag_occurrences(video_responses: DataFrame) -> DataFrame:
    """Lower-cased tags of the latest valid payload per video, one row per occurrence."""
    latest = latest_items(valid_video_rows(video_responses), "video_id")
    return latest.select(F.explode("tags").alias("_t")).where(F.col("_t").isNotNull()).select(
        F.lower("_t").alias("item")
    )


def approx_tag_frequency(video_responses: DataFrame, report_share: float = 0.002, floor_share: float = 0.001) -> DataFrame:
    occ = tag_occurrences(video_responses)
    total = occ.count()
    return heavy_hitters(occ, total, report_share, floor_share).select(
        F.col("item").alias("tag"), F.col("est_count").cast("long").alias("est_count")
    )
