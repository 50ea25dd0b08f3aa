"""Named feature jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import features as ft
from creatorlens.session import prepare
from creatorlens.sources.tables import read_table


def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, base, "videos"), read_table(spark, base, "channels")


def build_feature_frame(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    videos, channels = _inputs(spark, base)
    frame = ft.feature_frame(videos, channels, baseline_n)
    return frame.select(
        "video_id", "channel_id", "published_at", "views", *ft.PRE_PUBLISH_FEATURES, *ft.POST_PUBLISH_FEATURES,
        "baseline_views", "perf_ratio", "y",
    )


def clean_feature_input(spark: SparkSession, base: str) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.clean_feature_input(videos)


def title_features(spark: SparkSession, base: str) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.title_features(videos)


def publish_and_duration_features(spark: SparkSession, base: str) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.publish_and_duration_features(videos)


def post_publish_features(spark: SparkSession, base: str) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.post_publish_features(videos)


def channel_scale_features(spark: SparkSession, base: str) -> DataFrame:
    videos, channels = _inputs(spark, base)
    return ft.channel_scale_features(videos, channels)


def _history(spark: SparkSession, base: str, cols: list[str], baseline_n: int = 10) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.history_features(videos, None, baseline_n).select("video_id", *cols)


def previous_video_features(spark: SparkSession, base: str) -> DataFrame:
    return _history(spark, base, ft.PREVIOUS_COLUMNS)


def rolling_view_stats(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return _history(spark, base, ft.ROLLING_VIEW_COLUMNS, baseline_n)


def rolling_content_engagement(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return _history(spark, base, ft.ROLLING_CONTENT_COLUMNS, baseline_n)


def rolling_gap_stats(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return _history(spark, base, ft.ROLLING_GAP_COLUMNS, baseline_n)


def recent_momentum(spark: SparkSession, base: str) -> DataFrame:
    return _history(spark, base, ft.MOMENTUM_COLUMNS)


def rolling_slope(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return _history(spark, base, ["ch_trend_slope"], baseline_n)


def channel_clocks(spark: SparkSession, base: str) -> DataFrame:
    return _history(spark, base, ft.CLOCK_COLUMNS)


def performance_target(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    videos, channels = _inputs(spark, base)
    return ft.performance_target(videos, channels, baseline_n)


def top_outperformers(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    videos, _ = _inputs(spark, base)
    return ft.top_outperformers(videos, None, n)
