"""Loaders for the tables in a data directory, each stored as ``<name>.parquet``, and common derived DataFrames.

``event_log``          stored events with their ``drop_date``
``event_lines``        raw JSON lines of subsequent deliveries
``user_accounts``      the user dimension with the churn label
``account_lines``      raw CSV lines of the next user export
``account_history``    timestamped tier changes, churn events and reactivations
``model_predictions``  the prediction log of past training runs
``comparison_files``   model comparisons from past experiments
``saved_scaler``, ``saved_trees``  the current model
``segment_centres``    analyst-defined segment centroids, in unscaled units
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.defaults import SEGMENT_INPUTS, USER
from ebbtide.functions.times import timestamp_literal
from ebbtide.jobs.features import build_feature_table
from ebbtide.operators.features import (
    compute_behaviour_features,
    summarize_events,
    build_user_features,
)
from ebbtide.operators.scoring import score_users
from ebbtide.runtime import materialize, make_scratch_path
from ebbtide.schemas import ACCOUNT_SCHEMA, EVENT_SCHEMA, STORED_EVENT_SCHEMA
from ebbtide.segments.points import UserPoints, user_points
from ebbtide.sources.models import load_model

# End timestamps (midnight) of the stored history and of the subsequent deliveries.
HISTORY_END = datetime(2025, 4, 1)
DELIVERIES_END = datetime(2025, 5, 1)

_SCHEMAS = {
    "event_log": StructType([*EVENT_SCHEMA, STORED_EVENT_SCHEMA["drop_date"]]),
    "event_lines": "line_id bigint, drop_date date, line string",
    "user_accounts": ACCOUNT_SCHEMA,
    "account_lines": "line_id bigint, line string",
    "account_history": (
        "change_id bigint, user_id string, changed_at timestamp_ntz, subscription_tier string, churned int"
    ),
    "model_predictions": (
        "run_id bigint, model string, model_order int, user_id string, fold int, churned int, prediction int, "
        "probability double"
    ),
    "comparison_files": "comparison_id bigint, body string",
    "segment_centres": ", ".join(
        ["segment_id bigint", *(f"{name} double" for name in SEGMENT_INPUTS)]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def features(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    return build_user_features(
        table(spark, data_dir, "event_log"),
        table(spark, data_dir, "user_accounts"),
        as_of,
    )


def write_features(spark: SparkSession, data_dir: str, as_of: datetime) -> str:
    """Write the feature table to scratch space and return its path."""
    path = make_scratch_path(spark, "features")
    build_feature_table(
        spark,
        table_path(data_dir, "event_log"),
        table_path(data_dir, "user_accounts"),
        path,
        as_of,
    )
    return path


def load_scored_users(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Return each user's features with scores from the current model."""
    return score_users(features(spark, data_dir, as_of), load_model(spark, data_dir))


def load_user_points(spark: SparkSession, data_dir: str) -> UserPoints:
    """Return the standardized segmentation features for each user."""
    # Segmentation features don't use page or device, so null them out to prune them from the scan and shuffle.
    null_columns = dict.fromkeys(["page", "device"], F.lit(None).cast("string"))
    events = table(spark, data_dir, "event_log").withColumns(null_columns)
    behaviour_features = compute_behaviour_features(
        summarize_events(events), timestamp_literal(HISTORY_END)
    )
    return user_points(materialize(behaviour_features.select(USER, *SEGMENT_INPUTS)))
