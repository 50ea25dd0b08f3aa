import random

import numpy as np

import pytest
from pyspark.sql import functions as F
from creatorlens.operators import features as ft
from creatorlens.plans import model_jobs
from tests.conftest import data_dir


def test_planned_features_equal_training_features(spark):
    """A plan placed exactly like a stored upload gets that upload's pre-publish features."""
    base = data_dir("sf0.001")
    videos = spark.read.parquet(base + "/videos.parquet")
    hist = ft.history_features(videos, None, 10)
    last = hist.where("seq >= 12").orderBy(F.col("seq").desc(), "channel_id").limit(1).collect()[0]
    history = videos.where(F.col("video_id") != last.video_id)
    plan = spark.createDataFrame(
        [("p1", last.channel_id, last.title, last.duration_sec, last.published_at)],
        "plan_id string, channel_id string, title string, duration_sec double, planned_at timestamp",
    )
    got = ft.planned_upload_features(plan, history.where(F.col("published_at") < F.lit(last.published_at)), None).collect()[0]
    for f in ["ch_roll_avg_views", "ch_roll_med_views", "ch_trend_slope", "days_since_upload", "title_len",
              "uploads_before_video", "days_since_channel_start", "prev_views", "ch_roll_avg_gap_days"]:
        assert got[f] == pytest.approx(last[f]), f


def test_planned_views_train_the_default_model_in_few_jobs(spark):
    context = spark.sparkContext
    context.setJobGroup("planned-views", "training and scoring")
    try:
        scored = model_jobs.predict_planned_views(spark, data_dir("sf0.01")).collect()
        jobs = context.statusTracker().getJobIdsForGroup("planned-views")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert scored and all(r.pred_ratio >= 0 for r in scored)
    assert len(jobs) < 300


def test_importance_of_the_default_model_takes_few_jobs(spark):
    context = spark.sparkContext
    context.setJobGroup("importance", "training and importance")
    try:
        ranked = model_jobs.permutation_importance(spark, data_dir("sf0.01")).collect()
        jobs = context.statusTracker().getJobIdsForGroup("importance")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(r.feature for r in ranked) == sorted(ft.PRE_PUBLISH_FEATURES)
    assert len(jobs) < 400
