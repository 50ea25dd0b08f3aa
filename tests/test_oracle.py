"""Each deterministic query against its reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from creatorlens.operators import audit, backfill, features, graph, growth, ingest, keywords, launches, outliers, reports
from creatorlens.operators import session_overlap, title_words, trials
from creatorlens.plans import feature_jobs, ingest_jobs, keyword_jobs, model_jobs, report_jobs
from creatorlens.sources import channel_list, landed
from tests.conftest import data_dir

TABLES = ["channels", "videos", "video_snapshots", "fetch_log", "trial_log", "planned_uploads", "channel_list",
          "playlist_pages", "search_responses", "video_responses", "channel_responses"]

CASES = {
    "clean_feature_input": (features.CLEAN_FEATURE_INPUT_SQL, feature_jobs.clean_feature_input),
    "title_features": (features.TITLE_FEATURES_SQL, feature_jobs.title_features),
    "publish_and_duration_features": (features.PUBLISH_AND_DURATION_FEATURES_SQL, feature_jobs.publish_and_duration_features),
    "post_publish_features": (features.POST_PUBLISH_FEATURES_SQL, feature_jobs.post_publish_features),
    "channel_scale_features": (features.CHANNEL_SCALE_FEATURES_SQL, feature_jobs.channel_scale_features),
    "rolling_view_stats": (features.ROLLING_VIEW_STATS_SQL, feature_jobs.rolling_view_stats),
    "previous_video_features": (features.PREVIOUS_VIDEO_FEATURES_SQL, feature_jobs.previous_video_features),
    "recent_momentum": (features.RECENT_MOMENTUM_SQL, feature_jobs.recent_momentum),
    "channel_clocks": (features.CHANNEL_CLOCKS_SQL, feature_jobs.channel_clocks),
    "performance_target": (features.PERFORMANCE_TARGET_SQL, feature_jobs.performance_target),
    "top_outperformers": (features.TOP_OUTPERFORMERS_SQL, feature_jobs.top_outperformers),
    "rolling_content_engagement": (features.ROLLING_CONTENT_ENGAGEMENT_SQL, feature_jobs.rolling_content_engagement),
    "rolling_gap_stats": (features.ROLLING_GAP_STATS_SQL, feature_jobs.rolling_gap_stats),
    "rolling_slope": (features.ROLLING_SLOPE_SQL, feature_jobs.rolling_slope),
    "split_by_time": (features.SPLIT_BY_TIME_SQL, model_jobs.split_by_time),
    "baseline_predictor_metrics": (features.BASELINE_PREDICTOR_METRICS_SQL, model_jobs.baseline_predictor_metrics),
    "evaluation_profile": (features.EVALUATION_PROFILE_SQL, model_jobs.evaluation_profile),
    "even_sample": (features.EVEN_SAMPLE_SQL, model_jobs.even_sample),
    "export_raw_csv": (reports.EXPORT_RAW_CSV_SQL, report_jobs.export_raw_csv),
    "engagement_ratios": (reports.ENGAGEMENT_RATIOS_SQL, report_jobs.engagement_ratios),
    "videos_in_preset_range": (reports.VIDEOS_IN_PRESET_RANGE_SQL, report_jobs.videos_in_preset_range),
    "upload_cadence": (reports.UPLOAD_CADENCE_SQL, report_jobs.upload_cadence),
    "top_videos": (reports.TOP_VIDEOS_SQL, report_jobs.top_videos),
    "video_table": (reports.VIDEO_TABLE_SQL, report_jobs.video_table),
    "recent_videos": (reports.RECENT_VIDEOS_SQL, report_jobs.recent_videos),
    "known_video_ids": (reports.KNOWN_VIDEO_IDS_SQL, report_jobs.known_video_ids),
    "rolling_views": (reports.ROLLING_VIEWS_SQL, report_jobs.rolling_views),
    "views_trendline": (reports.VIEWS_TRENDLINE_SQL, report_jobs.views_trendline),
    "views_by_period": (reports.VIEWS_BY_PERIOD_SQL, report_jobs.views_by_period),
    "snapshot_deltas": (growth.SNAPSHOT_DELTAS_SQL, report_jobs.snapshot_deltas),
    "latest_video_velocity": (growth.LATEST_VIDEO_VELOCITY_SQL, report_jobs.latest_video_velocity),
    "snapshot_coverage": (growth.SNAPSHOT_COVERAGE_SQL, report_jobs.snapshot_coverage),
    "growth_deltas": (growth.GROWTH_DELTAS_SQL, report_jobs.growth_deltas),
    "top_movers": (growth.TOP_MOVERS_SQL, report_jobs.top_movers),
    "launch_benchmark": (launches.LAUNCH_BENCHMARK_SQL, report_jobs.launch_benchmark),
    "point_in_time_baseline": (launches.POINT_IN_TIME_BASELINE_SQL, report_jobs.point_in_time_baseline),
    "period_report": (reports.PERIOD_REPORT_SQL, report_jobs.period_report),
    "best_trial_importances": (trials.BEST_TRIAL_IMPORTANCES_SQL, report_jobs.best_trial_importances),
    "channel_daily_velocity": (growth.CHANNEL_DAILY_VELOCITY_SQL, report_jobs.channel_daily_velocity),
    "audit_warehouse": (audit.AUDIT_WAREHOUSE_SQL, report_jobs.audit_warehouse),
    "title_word_lift": (title_words.TITLE_WORD_LIFT_SQL, report_jobs.title_word_lift),
    "keyword_session_overlap": (session_overlap.KEYWORD_SESSION_OVERLAP_SQL, keyword_jobs.keyword_session_overlap),
    "backfill_uploads": (backfill.BACKFILL_UPLOADS_SQL, ingest_jobs.backfill_uploads),
    "outlier_features": (outliers.OUTLIER_FEATURES_SQL, report_jobs.outlier_features),
    "model_family_summary": (trials.MODEL_FAMILY_SUMMARY_SQL, report_jobs.model_family_summary),
    "top_importances": (trials.TOP_IMPORTANCES_SQL, report_jobs.top_importances),
    "leaderboard": (trials.LEADERBOARD_SQL, report_jobs.leaderboard),
    "read_channel_list": (channel_list.READ_CHANNEL_LIST_SQL, ingest_jobs.read_channel_list),
    "classify_channel_refs": (channel_list.CLASSIFY_CHANNEL_REFS_SQL, ingest_jobs.classify_channel_refs),
    "read_playlist_items": (landed.READ_PLAYLIST_ITEMS_SQL, ingest_jobs.read_playlist_items),
    "read_search_results": (landed.READ_SEARCH_RESULTS_SQL, ingest_jobs.read_search_results),
    "resolve_channels": (ingest.RESOLVE_CHANNELS_SQL, ingest_jobs.resolve_channels),
    "normalize_videos": (landed.NORMALIZE_VIDEOS_SQL, ingest_jobs.normalize_videos),
    "append_snapshots": (ingest.APPEND_SNAPSHOTS_SQL, ingest_jobs.append_snapshots),
    "upsert_videos": (ingest.UPSERT_VIDEOS_SQL, ingest_jobs.upsert_videos),
    "ingest_channel_payloads": (ingest.INGEST_CHANNEL_PAYLOADS_SQL, ingest_jobs.ingest_channel_payloads),
    "new_uploads": (ingest.NEW_UPLOADS_SQL, ingest_jobs.new_uploads),
    "normalize_with_ratios": (landed.NORMALIZE_WITH_RATIOS_SQL, ingest_jobs.normalize_with_ratios),
    "video_metadata": (landed.VIDEO_METADATA_SQL, ingest_jobs.video_metadata),
    "discovered_channels": (keywords.DISCOVERED_CHANNELS_SQL, keyword_jobs.discovered_channels),
    "merge_seed_and_related": (keywords.MERGE_SEED_AND_RELATED_SQL, keyword_jobs.merge_seed_and_related),
    "keyword_video_rows": (keywords.KEYWORD_VIDEO_ROWS_SQL, keyword_jobs.keyword_video_rows),
    "top_keyword_videos": (keywords.TOP_KEYWORD_VIDEOS_SQL, keyword_jobs.top_keyword_videos),
    "tag_frequency": (keywords.TAG_FREQUENCY_SQL, keyword_jobs.tag_frequency),
    "phrase_frequency": (keywords.PHRASE_FREQUENCY_SQL, keyword_jobs.phrase_frequency),
    "opportunity_score": (keywords.OPPORTUNITY_SCORE_SQL, keyword_jobs.opportunity_score),
    "graph_nodes": (graph.GRAPH_NODES_SQL, keyword_jobs.graph_nodes),
    "nodes_missing_metadata": (graph.NODES_MISSING_METADATA_SQL, keyword_jobs.nodes_missing_metadata),
    "topic_graph_edges": (graph.TOPIC_GRAPH_EDGES_SQL, keyword_jobs.topic_graph_edges),
    "cap_graph_by_degree": (graph.CAP_GRAPH_BY_DEGREE_SQL, keyword_jobs.cap_graph_by_degree),
    "topic_graph": (graph.TOPIC_GRAPH_SQL, keyword_jobs.topic_graph),
    "node_top_phrase": (graph.NODE_TOP_PHRASE_SQL, keyword_jobs.node_top_phrase),
    "node_attributes": (graph.NODE_ATTRIBUTES_SQL, keyword_jobs.node_attributes),
    "stale_channels": (ingest.STALE_CHANNELS_SQL, ingest_jobs.stale_channels),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        if set(v) == {"key", "value"}:
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _rows(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def folders():
    return {"sf0.01": data_dir("sf0.01"), "odd": os.path.join(os.environ["TEST_DATA_DIR"], "odd")}


@pytest.fixture(scope="module")
def ducks(folders):
    return {k: _duck(v) for k, v in folders.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, ducks, folders, name, scale):
    sql, job = CASES[name]
    got_df = job(spark, folders[scale])
    columns = got_df.columns
    got = _rows([r.asDict(recursive=True) for r in got_df.collect()], columns)
    cur = ducks[scale].execute(sql)
    names = [d[0] for d in cur.description]
    want = _rows([dict(zip(names, row)) for row in cur.fetchall()], columns)
    assert len(got) == len(want)
    assert got == want
