"""Feature table queries and pre-training feature checks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.jobs.features import build_feature_table, write_snapshots
from ebbtide.jobs.refresh import FeatureState, refresh_feature_table
from ebbtide.operators import audits, feature_checks, sketches
from ebbtide.operators import features as feature_operators
from ebbtide.operators.features import MAX_CATEGORIES, Categories
from ebbtide.operators.parsing import parse_event_lines
from ebbtide.operators.periods import Period
from ebbtide.plans.ingestion import FIRST_LOAD_END
from ebbtide.plans.tables import (
    DELIVERIES_END,
    HISTORY_END,
    features,
    table,
    table_path,
)
from ebbtide.runtime import make_scratch_path, stage
from ebbtide.sources.accounts import write_accounts_csv
from ebbtide.sources.events import write_event_table
from ebbtide.sources.models import read_scaler_table, scaler_from_table
from ebbtide.sources.user_tables import write_user_table

WEEKLY_CUTOFFS = tuple(date(2025, 2, 10) + timedelta(weeks=week) for week in range(8))
BASE_PERIOD = Period(datetime(2025, 2, 1), datetime(2025, 3, 1))
CURRENT_PERIOD = Period(datetime(2025, 3, 1), datetime(2025, 3, 29))


def user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Write and return the feature table: one row of behaviour and account features per user with events."""
    events_path = table_path(data_dir, "event_log")
    accounts_path = table_path(data_dir, "user_accounts")
    return build_feature_table(
        spark, events_path, accounts_path, make_scratch_path(spark, "features"), as_of
    )


def user_features_discovered(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    max_categories: int = MAX_CATEGORIES,
) -> DataFrame:
    """Write a wide feature table covering every event type and channel in the data, and return it unpivoted."""
    events_path = make_scratch_path(spark, "events")
    accounts_path = make_scratch_path(spark, "accounts")
    write_event_table(table(spark, data_dir, "event_log"), events_path)
    write_accounts_csv(table(spark, data_dir, "user_accounts"), accounts_path)
    paths = events_path, accounts_path, make_scratch_path(spark, "features")
    wide_features = build_feature_table(
        spark, *paths, as_of, categories=None, max_categories=max_categories
    )
    return feature_operators.unpivot_features(wide_features, [USER])


def features_last_30_days(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, days: int = 30
) -> DataFrame:
    """Build the feature table over a trailing window, reading only the matching date partitions."""
    events_path = make_scratch_path(spark, "events")
    features_path = make_scratch_path(spark, "features")
    write_event_table(table(spark, data_dir, "event_log"), events_path)
    accounts_path = table_path(data_dir, "user_accounts")
    return build_feature_table(
        spark, events_path, accounts_path, features_path, as_of, trailing_days=days
    )


def features_point_in_time(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = WEEKLY_CUTOFFS
) -> DataFrame:
    """Build weekly feature snapshots using only the data available at each cutoff, to prevent data leakage."""
    return write_snapshots(
        table(spark, data_dir, "event_log"),
        make_scratch_path(spark, "snapshots"),
        cutoffs,
    )


def refresh_user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERIES_END
) -> DataFrame:
    """Build the feature table from historical events, then apply two incremental refreshes from new deliveries."""
    state = FeatureState(spark, make_scratch_path(spark, "state"))
    features_path = make_scratch_path(spark, "features")
    accounts = table(spark, data_dir, "user_accounts")
    new_events = stage(parse_event_lines(table(spark, data_dir, "event_lines")))
    in_first_load = F.col("drop_date") <= FIRST_LOAD_END
    first_load_as_of = datetime.combine(FIRST_LOAD_END + timedelta(days=1), time())

    state.add(table(spark, data_dir, "event_log"), source="history")
    refresh_feature_table(state, accounts, features_path, HISTORY_END)
    state.add(new_events.filter(in_first_load))
    refresh_feature_table(state, accounts, features_path, first_load_as_of)
    state.add(new_events.filter(~in_first_load))
    return refresh_feature_table(state, accounts, features_path, as_of)


def feature_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Write and return each user's label and ordered feature vector, with feature names in the column metadata."""
    matrix = feature_operators.build_feature_matrix(features(spark, data_dir, as_of))
    return write_user_table(matrix, make_scratch_path(spark, "feature-matrix"))


def feature_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and zero count, to detect constants and outliers."""
    return feature_checks.feature_summary(features(spark, data_dir, as_of))


def feature_auc(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute each feature's univariate ROC AUC, to identify churn drivers and target leakage."""
    return feature_checks.feature_auc(features(spark, data_dir, as_of))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    base: Period = BASE_PERIOD,
    current: Period = CURRENT_PERIOD,
) -> DataFrame:
    """Measure each feature's distribution drift between two periods, to decide when to retrain."""
    return feature_checks.feature_drift(
        table(spark, data_dir, "event_log"), base, current
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types and channels that have no feature in the current model."""
    input_cols = scaler_from_table(read_scaler_table(spark, data_dir)).getInputCols()
    return audits.unseen_categories(
        table(spark, data_dir, "event_log"), Categories.counted_by(input_cols)
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Estimate percentiles 1 to 99 of every model feature."""
    return sketches.estimate_feature_percentiles(features(spark, data_dir, as_of))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for every date with events."""
    return sketches.active_users(table(spark, data_dir, "event_log"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and pages with at least 0.5% of all events, such as shared accounts."""
    return sketches.find_heavy_hitters(table(spark, data_dir, "event_log"))
