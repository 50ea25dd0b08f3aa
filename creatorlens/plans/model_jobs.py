"""Named modelling jobs over a folder of tables: splits, metrics, fits, importance, search and planning."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creatorlens.models import splits, trees
from creatorlens.operators import features as ft
from creatorlens.session import prepare
from creatorlens.sources.tables import read_table

PREDICTION_COLUMNS = ["video_id", "channel_id", "views", "baseline_views", "yhat", "pred_ratio", "pred_views"]


def _frame(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    prepare(spark)
    return ft.feature_frame(read_table(spark, base, "videos"), read_table(spark, base, "channels"), baseline_n)


def _time_split(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    return splits.split_by_time(_frame(spark, base, baseline_n))


def split_by_time(spark: SparkSession, base: str) -> DataFrame:
    return _time_split(spark, base).select("video_id", "channel_id", "is_test")


def split_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return splits.split_by_channel(_frame(spark, base)).select("video_id", "channel_id", "is_test")


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    from creatorlens.models.mlp import fit_standardizer

    train = _time_split(spark, base).where(~F.col("is_test"))
    return fit_standardizer(train, ft.PRE_PUBLISH_FEATURES)


def even_sample(spark: SparkSession, base: str) -> DataFrame:
    return splits.even_sample(_time_split(spark, base))


def baseline_predictor_metrics(spark: SparkSession, base: str) -> DataFrame:
    return splits.baseline_predictor_metrics(_time_split(spark, base))


def evaluation_profile(spark: SparkSession, base: str) -> DataFrame:
    return splits.evaluation_profile(_time_split(spark, base))


_DEFAULT_MODELS: dict[tuple[str, str], trees.FitResult] = {}


def train_default(spark: SparkSession, base: str) -> trees.FitResult:
    """The default boosted-tree model on the time split, trained once per application and folder.

    Training, importance and planned-upload scoring share it instead of
    refitting 600 rounds each time.
    """
    key = (spark.sparkContext.applicationId, base)
    if key not in _DEFAULT_MODELS:
        split = _time_split(spark, base)
        _DEFAULT_MODELS[key] = trees.fit_and_predict(
            split.where(~F.col("is_test")), split.where("is_test"), trees.default_boosted_trees(),
            ft.PRE_PUBLISH_FEATURES, clip_hi=None,
        )
    return _DEFAULT_MODELS[key]


def train_view_model(spark: SparkSession, base: str) -> DataFrame:
    return train_default(spark, base).predictions.select(*PREDICTION_COLUMNS)


def _fit_family(spark: SparkSession, base: str, family: str, seed: int = 42) -> DataFrame:
    split = _time_split(spark, base)
    _, est, _ = trees.FAMILIES[family](random.Random(seed), seed)
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    if family == "xgb":
        result, best_iteration = trees.fit_with_patience(train, test, est, ft.PRE_PUBLISH_FEATURES, seed=seed)
        return result.predictions.select(*PREDICTION_COLUMNS).withColumn(
            "best_iteration", F.lit(best_iteration).cast("int")
        )
    result = trees.fit_and_predict(train, test, est, ft.PRE_PUBLISH_FEATURES, clip_hi=50.0, seed=seed)
    return result.predictions.select(*PREDICTION_COLUMNS)


def fit_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    return _fit_family(spark, base, "hgbr")


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    return _fit_family(spark, base, "rf")


def fit_extra_trees(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    from creatorlens.models import extra_trees

    split = _time_split(spark, base).persist()
    _, _, p = trees.sample_extra_trees(random.Random(seed), seed)
    share = p["max_features"]
    tries = math.sqrt(len(ft.PRE_PUBLISH_FEATURES)) if share == "sqrt" else float(share) * len(ft.PRE_PUBLISH_FEATURES)
    model = extra_trees.fit_extra_trees(
        split.where(~F.col("is_test")), ft.PRE_PUBLISH_FEATURES, trees=p["n_estimators"], max_depth=p["max_depth"] or 30,
        min_leaf=p["min_samples_leaf"], tries=max(1, int(tries)), seed=seed,
    )
    test = split.where("is_test")
    scored = test.select("video_id", "channel_id", "views", "baseline_views", extra_trees.predicted(test, model, ft.PRE_PUBLISH_FEATURES).alias("yhat"))
    ratio = splits.prediction_ratio(F.col("yhat"), 50.0)
    return scored.withColumn("pred_ratio", ratio).withColumn("pred_views", splits.predicted_views(F.col("baseline_views"), F.col("pred_ratio")))


def fit_stochastic_boosting(spark: SparkSession, base: str) -> DataFrame:
    return _fit_family(spark, base, "xgb")


def permutation_importance(spark: SparkSession, base: str) -> DataFrame:
    split = _time_split(spark, base)
    result = train_default(spark, base)
    sample = split.join(splits.even_sample(split).select("video_id", "j"), "video_id")
    return trees.permutation_importance(result.model, sample, ft.PRE_PUBLISH_FEATURES)


def fit_mlp_regressor(spark: SparkSession, base: str, seed: int = 42, trial: int = 0) -> DataFrame:
    from creatorlens.models import mlp

    feats = ft.PRE_PUBLISH_FEATURES
    split = _time_split(spark, base).select("video_id", "channel_id", "views", "baseline_views", "y", "is_test", *feats).persist()
    train = split.where(~F.col("is_test"))
    test = split.where("is_test")
    params = mlp.sample_mlp(random.Random(seed + trial), seed + trial)
    model = mlp.fit_mlp(train, feats, mlp.fit_standardizer(train, feats), params)
    scored = mlp.predict_mlp(model, test.select("video_id", "channel_id", "views", "baseline_views", *feats))
    ratio = splits.prediction_ratio(F.col("yhat"), 50.0)
    return scored.select(
        "video_id", "channel_id", "views", "baseline_views", "yhat",
        ratio.alias("pred_ratio"),
        splits.predicted_views(F.col("baseline_views"), ratio).alias("pred_views"),
        F.lit(model.epochs_run).cast("int").alias("epochs_run"),
        F.lit(model.train_loss).alias("train_loss"),
        F.lit(model.best_validation_r2).alias("best_validation_r2"),
    )


def planned_upload_features(spark: SparkSession, base: str, baseline_n: int = 10) -> DataFrame:
    prepare(spark)
    return ft.planned_upload_features(
        read_table(spark, base, "planned_uploads"), read_table(spark, base, "videos"), read_table(spark, base, "channels"),
        baseline_n,
    )


def predict_planned(model, features: list[str], planned: DataFrame) -> DataFrame:
    """Predicted views of planned uploads with a fitted pipeline; features it does not know count as 0."""
    cols = [F.col(f) if f in planned.columns else F.lit(0.0).alias(f) for f in features]
    rows = planned.select("plan_id", "channel_id", "baseline_views", *cols).fillna(0.0, subset=features)
    scored = model.transform(rows)
    ratio = splits.prediction_ratio(F.col("prediction"), None)
    return scored.select(
        "plan_id", "channel_id", "baseline_views", F.col("prediction").alias("yhat"),
        ratio.alias("pred_ratio"), splits.predicted_views(F.col("baseline_views"), ratio).alias("pred_views"),
    )


def predict_planned_views(spark: SparkSession, base: str, bundle_path: str | None = None) -> DataFrame:
    """Score planned uploads with a saved bundle, or with a freshly trained default model when none is given."""
    if bundle_path is not None:
        model, features, _ = trees.load_bundle(spark, bundle_path)
    else:
        result = train_default(spark, base)
        model, features = result.model, result.features
    return predict_planned(model, features, planned_upload_features(spark, base))


def random_search(spark: SparkSession, base: str, trials: int = 3, seed: int = 42) -> DataFrame:
    from creatorlens.models.search import run_search

    prepare(spark)
    return run_search(read_table(spark, base, "videos"), read_table(spark, base, "channels"), trials=trials, seed=seed)


def train_and_save(spark: SparkSession, base: str, bundle_path: str, estimator=None, repeats: int = 8) -> dict:
    """Train the view model, report metrics, evaluation profile and importances, and save a bundle.

    ``estimator`` defaults to the 600-round boosted trees.  Returns the
    metrics, the profile row and the importance rows; the bundle holds the
    model, the ordered feature names, the metrics, the settings and the importances.
    """
    split = _time_split(spark, base)
    est = estimator if estimator is not None else trees.default_boosted_trees()
    result = trees.fit_and_predict(
        split.where(~F.col("is_test")), split.where("is_test"), est, ft.PRE_PUBLISH_FEATURES, clip_hi=None
    )
    metrics = splits.error_metrics(result.predictions).first().asDict()
    metrics["r2_y"] = trees.r2(result.predictions)
    profile = splits.evaluation_profile(split).first().asDict()
    sample = split.join(splits.even_sample(split).select("video_id", "j"), "video_id")
    importances = trees.permutation_importance(result.model, sample, ft.PRE_PUBLISH_FEATURES, repeats=repeats)
    settings = {"split_mode": "per_channel_time", "test_frac": 0.2, "baseline_n": 10, "use_post": False,
                "estimator": {p.name: str(v) for p, v in est.extractParamMap().items()}}
    trees.save_bundle(bundle_path, result.model, ft.PRE_PUBLISH_FEATURES, metrics, settings, importances)
    return {"metrics": metrics, "profile": profile, "importances": [r.asDict() for r in importances.collect()]}
