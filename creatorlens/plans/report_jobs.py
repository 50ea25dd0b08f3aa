"""Named report, growth, outlier and trial-log jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creatorlens.operators import audit, growth, launches, outliers, reports, title_words, trials
from creatorlens.session import new_folder, prepare
from creatorlens.sources.tables import read_table


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def engagement_ratios(spark: SparkSession, base: str) -> DataFrame:
    return reports.engagement_ratios(_read(spark, base, "videos"))


def videos_in_preset_range(spark: SparkSession, base: str, preset: str = reports.DEFAULT_PRESET) -> DataFrame:
    rows = reports.videos_in_preset_range(_read(spark, base, "videos"), preset)
    return rows.select("channel_id", "video_id", "published_at", "range_start", "range_end")


def views_by_period(spark: SparkSession, base: str, granularity: str = "week") -> DataFrame:
    in_range = reports.videos_in_preset_range(_read(spark, base, "videos"))
    return reports.views_by_period(in_range, granularity)


def _weekly(spark: SparkSession, base: str) -> DataFrame:
    in_range = reports.videos_in_preset_range(_read(spark, base, "videos"))
    return reports.views_by_period(in_range, "week").select("channel_id", "bucket", "views")


def rolling_views(spark: SparkSession, base: str, window: int = 5) -> DataFrame:
    return reports.rolling_views(_weekly(spark, base), window)


def views_trendline(spark: SparkSession, base: str) -> DataFrame:
    return reports.views_trendline(_weekly(spark, base))


def upload_cadence(spark: SparkSession, base: str) -> DataFrame:
    return reports.upload_cadence(reports.videos_in_preset_range(_read(spark, base, "videos")))


def top_videos(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return reports.top_videos(reports.videos_in_preset_range(_read(spark, base, "videos")), n)


def video_table(spark: SparkSession, base: str) -> DataFrame:
    return reports.video_table(reports.videos_in_preset_range(_read(spark, base, "videos")))


def recent_videos(spark: SparkSession, base: str, k: int = 50) -> DataFrame:
    return reports.recent_videos(_read(spark, base, "videos"), k)


def known_video_ids(spark: SparkSession, base: str) -> DataFrame:
    return reports.known_video_ids(_read(spark, base, "videos"))


def approx_channel_view_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_channel_view_quantiles(_read(spark, base, "videos"))


def export_raw_csv(spark: SparkSession, base: str) -> DataFrame:
    return reports.raw_export(_read(spark, base, "videos"))


def snapshot_deltas(spark: SparkSession, base: str) -> DataFrame:
    return growth.snapshot_deltas(_read(spark, base, "video_snapshots"))


def growth_deltas(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_deltas(_read(spark, base, "video_snapshots"), _read(spark, base, "videos"))


def top_movers(spark: SparkSession, base: str, metric: str = "views_delta", n: int = 15) -> DataFrame:
    rows = growth.growth_deltas(_read(spark, base, "video_snapshots"), _read(spark, base, "videos"))
    return growth.top_movers(rows, metric, n)


def latest_video_velocity(spark: SparkSession, base: str) -> DataFrame:
    return growth.latest_video_velocity(_read(spark, base, "video_snapshots"))


def snapshot_coverage(spark: SparkSession, base: str) -> DataFrame:
    return growth.snapshot_coverage(_read(spark, base, "video_snapshots"))


def outlier_features(spark: SparkSession, base: str) -> DataFrame:
    return outliers.outlier_features(_read(spark, base, "videos")).drop("views")


def fit_expectation(spark: SparkSession, base: str) -> DataFrame:
    return outliers.fit_expectation(outliers.outlier_features(_read(spark, base, "videos")))


def score_expectation(spark: SparkSession, base: str) -> DataFrame:
    return outliers.score_expectation(_read(spark, base, "videos"))


def winners_and_underperformers(spark: SparkSession, base: str, n: int = 15) -> DataFrame:
    return outliers.winners_and_underperformers(outliers.score_expectation(_read(spark, base, "videos")), n)


def residual_histogram(spark: SparkSession, base: str) -> DataFrame:
    return outliers.residual_histogram(outliers.score_expectation(_read(spark, base, "videos")))


def leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return trials.leaderboard(_read(spark, base, "trial_log"))


def model_family_summary(spark: SparkSession, base: str) -> DataFrame:
    return trials.model_family_summary(_read(spark, base, "trial_log"))


def top_importances(spark: SparkSession, base: str) -> DataFrame:
    return trials.top_importances(_read(spark, base, "trial_log"))


def launch_benchmark(spark: SparkSession, base: str) -> DataFrame:
    return launches.launch_benchmark(_read(spark, base, "videos"), _read(spark, base, "video_snapshots"))


def point_in_time_baseline(spark: SparkSession, base: str) -> DataFrame:
    return launches.point_in_time_baseline(_read(spark, base, "videos"), _read(spark, base, "video_snapshots"))


def period_report(
    spark: SparkSession, base: str, start: dt.date = dt.date(2023, 10, 1), end: dt.date = dt.date(2023, 12, 31)
) -> DataFrame:
    return reports.period_report(_read(spark, base, "videos"), (start, end))


def best_trial_importances(spark: SparkSession, base: str) -> DataFrame:
    return trials.best_trial_importances(_read(spark, base, "trial_log"))


def channel_daily_velocity(spark: SparkSession, base: str) -> DataFrame:
    return growth.channel_daily_velocity(_read(spark, base, "video_snapshots"))


def audit_warehouse(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Broken rows go to ``path``, by default a new folder."""
    tables = (_read(spark, base, name) for name in ("channels", "videos", "video_snapshots"))
    return audit.audit_warehouse(*tables, path or new_folder(spark, "audit"))


def title_word_lift(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return title_words.title_word_lift(_read(spark, base, "videos"), baseline_n)
