"""Per-channel view expectation: which videos beat or miss what their channel would predict.

For every channel a least-squares model of ``log1p(views)`` on ``log1p(age)``,
``log1p(duration)`` and engagement is fitted from its eligible videos.  The fit
is distributed: each channel's normal equations (XᵀX, Xᵀy) are summed with
partial aggregation, so a huge channel never gathers in one task, and only the
4×4 systems reach Python, where a vectorised pseudo-inverse returns the
minimum-norm solution (also when the design is singular).
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creatorlens.functions.columns import days_between, safe_div
from creatorlens.operators.reports import DEFAULT_PRESET, top_k, videos_in_preset_range

DEFAULT_AS_OF = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
REGRESSORS = ["log_age", "log_duration", "engagement"]
_EIGEN_CUTOFF = 1e-11


def outlier_features(
    videos: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_views: int = 1000,
    include_shorts: bool = True,
) -> DataFrame:
    """Eligible videos with the expectation model's inputs (and their views)."""
    views0 = F.coalesce(F.col("views"), F.lit(0))
    eligible = F.col("published_at").isNotNull() & (views0 >= min_views)
    if not include_shorts:
        eligible = eligible & (F.coalesce(F.col("duration_sec"), F.lit(0.0)) > 60)
    age = F.greatest(days_between(F.lit(as_of).cast("timestamp"), "published_at"), F.lit(0.01))
    likes0 = F.coalesce(F.col("likes"), F.lit(0))
    comments0 = F.coalesce(F.col("comments"), F.lit(0))
    return videos.where(eligible).select(
        "video_id",
        "channel_id",
        age.alias("age_days"),
        F.log1p(age).alias("log_age"),
        F.log1p(F.col("views").cast("double")).alias("log_views"),
        F.log1p(F.greatest(F.coalesce(F.col("duration_sec"), F.lit(0.0)), F.lit(0.0))).alias("log_duration"),
        F.greatest(F.coalesce(safe_div(likes0 + comments0, "views"), F.lit(0.0)), F.lit(0.0)).alias("engagement"),
        "views",
    )


def _normal_equation_sums(rows: DataFrame) -> DataFrame:
    xs = [F.lit(1.0)] + [F.col(c) for c in REGRESSORS]
    y = F.col("log_views")
    aggs = [F.count(F.lit(1)).alias("n_train")]
    for i in range(4):
        for j in range(i, 4):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}{j}"))
        aggs.append(F.sum(xs[i] * y).alias(f"xy_{i}"))
    return rows.groupBy("channel_id").agg(*aggs)


def _solve_batches(batches):
    for pdf in batches:
        if pdf.empty:
            continue
        k = len(pdf)
        xtx = np.zeros((k, 4, 4))
        for i in range(4):
            for j in range(i, 4):
                xtx[:, i, j] = xtx[:, j, i] = pdf[f"xx_{i}{j}"].to_numpy(float)
        xty = np.stack([pdf[f"xy_{i}"].to_numpy(float) for i in range(4)], axis=1)
        vals, vecs = np.linalg.eigh(xtx)
        top = np.abs(vals).max(axis=1, keepdims=True)
        keep = np.abs(vals) > _EIGEN_CUTOFF * np.where(top > 0, top, 1.0)
        inv_vals = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
        pinv = np.einsum("kij,kj,klj->kil", vecs, inv_vals, vecs)
        coef = np.einsum("kij,kj->ki", pinv, xty)
        yield pd.DataFrame(
            {
                "channel_id": pdf["channel_id"],
                "n_train": pdf["n_train"].astype("int64"),
                "b0": coef[:, 0],
                "b1": coef[:, 1],
                "b2": coef[:, 2],
                "b3": coef[:, 3],
            }
        )


def fit_expectation(features: DataFrame, min_rows: int = 10) -> DataFrame:
    """Minimum-norm least-squares coefficients per channel with at least ``min_rows`` eligible videos."""
    sums = _normal_equation_sums(features).where(F.col("n_train") >= min_rows)
    schema = "channel_id string, n_train long, b0 double, b1 double, b2 double, b3 double"
    return sums.mapInPandas(_solve_batches, schema)


def score_expectation(
    videos: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    min_views: int = 1000,
    include_shorts: bool = True,
    preset: str = DEFAULT_PRESET,
    train_on_range: bool = False,
) -> DataFrame:
    """Predicted views, log residual and actual-to-expected ratio of each channel's recent eligible videos."""
    feats = outlier_features(videos, as_of, min_views, include_shorts)
    in_range = videos_in_preset_range(videos, preset).select("video_id")
    scored_rows = feats.join(in_range, "video_id", "left_semi")
    coef = fit_expectation(scored_rows if train_on_range else feats)
    joined = scored_rows.join(coef, "channel_id")
    pred_log = F.col("b0") + F.col("b1") * F.col("log_age") + F.col("b2") * F.col("log_duration") + F.col("b3") * F.col(
        "engagement"
    )
    pred_views = F.greatest(F.expm1(pred_log), F.lit(0.0))
    return joined.select(
        "video_id",
        "channel_id",
        "views",
        pred_log.alias("pred_log_views"),
        pred_views.alias("pred_views"),
        (F.col("log_views") - pred_log).alias("residual_log"),
        safe_div("views", pred_views).alias("score_ratio"),
    )


def winners_and_underperformers(scored: DataFrame, n: int = 15) -> DataFrame:
    cols = ["channel_id", "side", "rank", "video_id", "residual_log", "score_ratio"]
    win = top_k(scored, "channel_id", [F.col("residual_log").desc(), F.col("video_id").asc()], n).withColumn(
        "side", F.lit("winner")
    )
    lose = top_k(scored, "channel_id", [F.col("residual_log").asc(), F.col("video_id").asc()], n).withColumn(
        "side", F.lit("underperformer")
    )
    return win.select(*cols).unionByName(lose.select(*cols))


def residual_histogram(scored: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of residual_log per channel in equal-width bins between its least and greatest value."""
    rng = scored.groupBy("channel_id").agg(F.min("residual_log").alias("_lo"), F.max("residual_log").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    rows = scored.join(rng, "channel_id")
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("residual_log") - F.col("_lo")) / width) + 1, F.lit(bins))
    )
    counted = rows.withColumn("bin", b.cast("int")).groupBy("channel_id", "bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(
        "channel_id",
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * width).alias("bin_hi"),
        "count",
    )


# Reference SQL (DuckDB, tables registered as views under their names) for the
# eligible rows of the expectation model, at the default as_of and thresholds.
OUTLIER_FEATURES_SQL = """
SELECT video_id, channel_id, age_days, ln(1 + age_days) AS log_age, ln(1 + views) AS log_views,
       ln(1 + greatest(coalesce(duration_sec, 0.0), 0.0)) AS log_duration,
       CASE WHEN views = 0 THEN 0.0
            ELSE greatest((coalesce(likes, 0) + coalesce(comments, 0)) / views, 0.0) END AS engagement
FROM (
    SELECT *, greatest((epoch_us(TIMESTAMPTZ '2024-02-01 00:00:00+00') - epoch_us(published_at)) / 86400000000.0, 0.01)
              AS age_days
    FROM videos
    WHERE published_at IS NOT NULL AND coalesce(views, 0) >= 1000
)"""
