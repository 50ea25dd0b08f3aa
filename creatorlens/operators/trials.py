"""Model-search trial log: leaderboard, per-family summary and top importances.

The landed log is a sequence of checkpoints, each rewriting every trial so far;
only the latest checkpoint of a trial counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.operators.reports import top_k


def latest_trials(trial_log: DataFrame) -> DataFrame:
    """One row per (run_id, trial): the one from the latest checkpoint."""
    latest = top_k(trial_log, ["run_id", "trial"], [F.col("checkpoint_at").desc()], 1, "_r")
    return latest.drop("_r")


def leaderboard(trial_log: DataFrame) -> DataFrame:
    """Trials per (run, split mode): successes first, lowest score first, earliest trial first."""
    trials = latest_trials(trial_log)
    w = Window.partitionBy("run_id", "split_mode").orderBy(
        F.col("ok").desc(), F.col("score").asc_nulls_last(), F.col("trial").asc()
    )
    ranked = trials.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select(
        "run_id",
        "split_mode",
        "rank",
        "trial",
        "model",
        "ok",
        "score",
        "error",
        "params",
        ((F.col("rank") == 1) & (F.col("ok") == 1)).alias("is_best"),
    )


def write_leaderboard_csv(board: DataFrame, path: str) -> None:
    """The final leaderboard as CSV with a header and params as JSON text."""
    (
        board.withColumn("params", F.to_json("params"))
        .orderBy("run_id", "split_mode", "rank")
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .csv(path)
    )


def model_family_summary(trial_log: DataFrame) -> DataFrame:
    ok = latest_trials(trial_log).where(F.col("ok") == 1)
    return ok.groupBy("run_id", "split_mode", "model").agg(
        F.count(F.lit(1)).alias("trials"),
        F.min("score").alias("best_score"),
        F.percentile("score", 0.5).alias("median_score"),
        F.percentile(F.col("epochs_run").cast("double"), 0.5).alias("median_epochs"),
    )


def top_importances(trial_log: DataFrame, k: int = 5) -> DataFrame:
    """Each trial's k features with the largest absolute mean importance (ties by feature name)."""
    trials = latest_trials(trial_log).where(F.size("importances") > 0)

    def cmp(a, b):
        aa, ab = F.abs(a["mean"]), F.abs(b["mean"])
        by_abs = F.when(aa > ab, -1).when(aa < ab, 1)
        by_name = F.when(a["feature"] < b["feature"], -1).when(a["feature"] > b["feature"], 1).otherwise(0)
        return F.coalesce(by_abs, by_name)

    top = trials.select("run_id", "trial", F.slice(F.array_sort("importances", cmp), 1, k).alias("_top"))
    exploded = top.select("run_id", "trial", F.posexplode("_top").alias("_pos", "_imp"))
    return exploded.select(
        "run_id",
        "trial",
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_imp.feature").alias("feature"),
        F.col("_imp.mean").alias("mean"),
        F.col("_imp.std").alias("std"),
        F.abs(F.col("_imp.mean")).alias("abs_mean"),
    )


def best_trial_importances(trial_log: DataFrame, k: int = 10) -> DataFrame:
    """The k features that help each search's best model most, by mean importance with its sign."""
    best = leaderboard(trial_log).where("is_best").select("run_id", "trial")
    entries = latest_trials(trial_log).join(best, ["run_id", "trial"]).select("run_id", "split_mode", "trial", "model", F.inline("importances"))
    ranked = top_k(entries, ["run_id", "split_mode"], [F.desc_nulls_last("mean"), F.asc("feature")], k)
    return ranked.select("run_id", "split_mode", F.col("rank").cast("int").alias("rank"), "trial", "model", "feature", "mean", "std")


# Reference SQL (DuckDB, tables registered as views under their names); the
# test suite compares each trial-log query with it.
_LATEST_CTE = """
latest AS (
    SELECT * FROM trial_log
    QUALIFY row_number() OVER (PARTITION BY run_id, trial ORDER BY checkpoint_at DESC) = 1
)"""

MODEL_FAMILY_SUMMARY_SQL = "WITH" + _LATEST_CTE + """
SELECT run_id, split_mode, model, count(*) AS trials, min(score) AS best_score, median(score) AS median_score,
       median(CAST(epochs_run AS DOUBLE)) AS median_epochs
FROM latest WHERE ok = 1
GROUP BY ALL"""

TOP_IMPORTANCES_SQL = "WITH" + _LATEST_CTE + """,
entries AS (
    SELECT run_id, trial, unnest(importances) AS imp FROM latest WHERE len(importances) > 0
)
SELECT run_id, trial, rank, feature, mean, std, abs_mean FROM (
    SELECT run_id, trial, imp.feature AS feature, imp.mean AS mean, imp.std AS std, abs(imp.mean) AS abs_mean,
           CAST(row_number() OVER (PARTITION BY run_id, trial ORDER BY abs(imp.mean) DESC, imp.feature) AS INTEGER) AS rank
    FROM entries)
WHERE rank <= 5"""

LEADERBOARD_SQL = "WITH" + _LATEST_CTE + """
SELECT run_id, split_mode, rank, trial, model, ok, score, error, params, rank = 1 AND ok = 1 AS is_best FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_id, split_mode ORDER BY ok DESC, score ASC NULLS LAST, trial)
                   AS INTEGER) AS rank
    FROM latest)"""


BEST_TRIAL_IMPORTANCES_SQL = "WITH" + _LATEST_CTE + """,
best AS (
    SELECT * FROM latest
    QUALIFY row_number() OVER (PARTITION BY run_id, split_mode ORDER BY ok DESC, score ASC NULLS LAST, trial) = 1
),
entries AS (SELECT run_id, split_mode, trial, model, unnest(importances) AS imp FROM best WHERE ok = 1)
SELECT run_id, split_mode, trial, model, imp.feature AS feature, imp.mean AS mean, imp.std AS std,
       CAST(row_number() OVER (PARTITION BY run_id, split_mode ORDER BY imp.mean DESC NULLS LAST, imp.feature) AS INTEGER) AS rank
FROM entries QUALIFY rank <= 10"""
