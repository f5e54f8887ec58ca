"""Churn scores and risk tiers from the current model, and the reports built on them."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, USER
from ebbtide.functions.tiers import RISK_TIERS, RiskTiers
from ebbtide.functions.times import timestamp_literal
from ebbtide.jobs.score import build_scored_table, rescore_active_users, upsert_scores
from ebbtide.operators import scoring
from ebbtide.operators.features import filter_labelled_users, with_account_features
from ebbtide.operators.parsing import parse_event_lines
from ebbtide.operators.periods import build_previous_and_current_features
from ebbtide.plans.evaluation import RUN_MODEL_KEYS
from ebbtide.plans.tables import (
    DELIVERIES_END,
    HISTORY_END,
    features,
    load_scored_users,
    write_features,
    table,
)
from ebbtide.runtime import make_scratch_path
from ebbtide.sources.models import load_model


def batch_score(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Write the scored table and return each user's churn prediction, probability and risk tier."""
    features_path = write_features(spark, data_dir, as_of)
    scores_path = make_scratch_path(spark, "scores")
    result = build_scored_table(
        spark, features_path, model_path=data_dir, scores_path=scores_path
    )
    return result.table.select(USER, "subscription_tier", LABEL, *scoring.SCORE_COLUMNS)


def rescore_new_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERIES_END
) -> DataFrame:
    """Rescore only users with new events and return the full scored table, including previous risk tiers."""
    model = load_model(spark, data_dir)
    scores_path = make_scratch_path(spark, "scores")
    upsert_scores(
        features(spark, data_dir, HISTORY_END), model, scores_path, HISTORY_END.date()
    )
    history = table(spark, data_dir, "event_log")
    accounts = table(spark, data_dir, "user_accounts")
    new_events = parse_event_lines(table(spark, data_dir, "event_lines"))
    return rescore_active_users(
        history, new_events, accounts, model, scores_path, as_of
    )


def risk_tiers(
    spark: SparkSession, data_dir: str, tiers: RiskTiers = RISK_TIERS
) -> DataFrame:
    """Assign a risk tier to each logged prediction, or ``unknown`` if it has no probability."""
    predictions = scoring.with_risk_tiers(
        table(spark, data_dir, "model_predictions"), tiers
    )
    return predictions.select(*RUN_MODEL_KEYS, USER, "churn_probability", "risk_tier")


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per risk tier for each run and model, including empty tiers."""
    return scoring.compute_tier_distribution(
        risk_tiers(spark, data_dir), RUN_MODEL_KEYS
    )


def tier_calibration(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute predicted churn, observed churn and lift per risk tier for labelled users."""
    labelled_users = filter_labelled_users(
        features(spark, data_dir, as_of), table(spark, data_dir, "user_accounts")
    )
    return scoring.compute_tier_calibration(
        scoring.score_users(labelled_users, load_model(spark, data_dir))
    )


def risk_tier_migration(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    days_between: int = 7,
) -> DataFrame:
    """Compute risk tier transitions between scores at ``as_of`` and scores ``days_between`` days earlier."""
    behaviour = build_previous_and_current_features(
        table(spark, data_dir, "event_log"), as_of - timedelta(days_between), as_of
    )
    users = with_account_features(behaviour, table(spark, data_dir, "user_accounts"))
    scored_snapshots = scoring.score_users(users, load_model(spark, data_dir))
    return scoring.compute_tier_migration(
        scored_snapshots, is_later=F.col("cutoff") == timestamp_literal(as_of)
    )


def top_risk_users(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, count: int = 100
) -> DataFrame:
    """Return the users with the highest churn probability per subscription tier, for retention targeting."""
    return scoring.get_top_risk_users(
        load_scored_users(spark, data_dir, as_of), count=count
    ).select(
        "subscription_tier",
        "risk_rank",
        USER,
        "churn_probability",
        "risk_tier",
        "total_revenue",
        "recency_days",
    )


def risk_by_account_group(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Aggregate predicted churn and revenue at risk by subscription tier and country."""
    return scoring.aggregate_risk_by_account_group(
        load_scored_users(spark, data_dir, as_of),
        table(spark, data_dir, "user_accounts"),
    )


def run_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return a run's summary metrics as a single row."""
    events = table(spark, data_dir, "event_log")
    accounts = table(spark, data_dir, "user_accounts")
    return scoring.summarize_run(
        events, accounts, load_scored_users(spark, data_dir, as_of)
    )
