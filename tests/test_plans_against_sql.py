"""Compare every query expressible in SQL with its reference SQL, using tables with edge-case rows."""

import pytest

from ebbtide.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion_sql,
    scoring,
    scoring_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
    training,
    training_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_same_rows, run_sql

SQL_EQUIVALENTS = {
    features.user_features: features_sql.USER_FEATURES,
    features.user_features_discovered: features_sql.DISCOVERED_FEATURES,
    features.features_last_30_days: features_sql.TRAILING_FEATURES,
    features.features_point_in_time: features_sql.WEEKLY_SNAPSHOTS,
    features.refresh_user_features: features_sql.REFRESHED_FEATURES,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_summary: features_sql.FEATURE_SUMMARY,
    features.feature_auc: features_sql.FEATURE_AUC,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.unseen_categories: features_sql.UNSEEN_CATEGORIES,
    segments.standardize_segment_inputs: segments_sql.STANDARDIZED_INPUTS,
    segments.assign_segments: segments_sql.NEAREST_SEGMENTS,
    segments.refine_segments: segments_sql.REFINED_CENTRES,
    segments.segment_risk_mix: segments_sql.SEGMENT_RISK_MIX,
    training.stratified_split: training_sql.HOLDOUT_SPLIT,
    training.stratified_folds: training_sql.TRAINING_FOLDS,
    training.scale_model_inputs: training_sql.SCALED_INPUTS,
    training.naive_bayes_fit: training_sql.NAIVE_BAYES_PARAMETERS,
    training.naive_bayes_scores: training_sql.NAIVE_BAYES_SCORES,
    training.cross_validate: training_sql.OUT_OF_FOLD_PREDICTIONS,
    training.custom_model_comparison: training_sql.RULE_COMPARISON,
    evaluation.classification_metrics: evaluation_sql.HOLDOUT_METRICS,
    evaluation.roc_auc: evaluation_sql.HOLDOUT_ROC_AUC,
    evaluation.best_f1_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.select_best_model: evaluation_sql.RANKED_MODELS,
    evaluation.evaluation_report: evaluation_sql.EVALUATION_REPORTS,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.ensemble_loss_curve: evaluation_sql.LOSS_CURVE,
    scoring.batch_score: scoring_sql.USER_SCORES,
    scoring.rescore_new_activity: scoring_sql.RESCORED_USERS,
    scoring.risk_tiers: scoring_sql.LOGGED_RISK_TIERS,
    scoring.tier_distribution: scoring_sql.TIER_DISTRIBUTION,
    scoring.tier_calibration: scoring_sql.TIER_CALIBRATION,
    scoring.risk_tier_migration: scoring_sql.TIER_MIGRATION,
    scoring.top_risk_users: scoring_sql.TOP_RISK_USERS,
    scoring.risk_by_account_group: scoring_sql.RISK_BY_ACCOUNT_GROUP,
    scoring.run_summary: scoring_sql.RUN_SUMMARY,
    upkeep.labelled_snapshots: upkeep_sql.LABELLED_SNAPSHOTS,
    upkeep.backtest_saved_model: upkeep_sql.BACKTEST,
    streams.stream_ingest_events: ingestion_sql.INGESTED_EVENTS,
    streams.stream_dedupe_events: streams_sql.DISTINCT_EVENT_VERSIONS,
    streams.stream_hourly_activity: streams_sql.HOURLY_ACTIVITY,
    streams.stream_subscription_activity: streams_sql.SUBSCRIPTION_ACTIVITY,
    streams.stream_user_features: features_sql.USER_FEATURES,
    streams.stream_score_users: streams_sql.CURRENT_SCORES,
    streams.stream_inactivity_spells: streams_sql.INACTIVITY_SPELLS,
}


@pytest.mark.parametrize("query", SQL_EQUIVALENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, messy_dir, query):
    assert_same_rows(
        query(spark, messy_dir), run_sql(messy_dir, SQL_EQUIVALENTS[query])
    )
