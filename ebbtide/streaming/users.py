"""Incrementally update user features and scores from the event stream. Each batch updates only its own users."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ebbtide.defaults import USER
from ebbtide.functions.tiers import RISK_TIERS, RiskTiers
from ebbtide.functions.times import utc_now
from ebbtide.models.training import categories_of
from ebbtide.operators.features import (
    CATEGORIES,
    Categories,
    build_distinct_count_aggregates,
    build_event_aggregates,
    build_features_from_summaries,
    flag_observations,
    explode_observations,
    with_category_codes,
)
from ebbtide.operators.frames import union_all
from ebbtide.operators.scoring import score_users
from ebbtide.streaming.repeats import deduplicate_stream
from ebbtide.streaming.running import upsert_each_batch


def stream_user_summaries(
    events: DataFrame, categories: Categories = CATEGORIES
) -> DataFrame:
    """Return a stream of running aggregates over each user's full event history.

    Only a user's first observation of a page, device or date is aggregated, which keeps distinct counts exact
    with fixed-size aggregation state per user. The deduplication state stores each distinct observation
    separately and is distributed across all tasks.
    """
    events = with_category_codes(events.filter(F.isnotnull(USER)), categories)
    aggregation_input = union_all(
        [events, flag_observations(deduplicate_stream(explode_observations(events)))]
    )
    return aggregation_input.groupBy(USER).agg(
        *build_event_aggregates(categories), *build_distinct_count_aggregates()
    )


def feature_writer(
    events: DataFrame,
    accounts: DataFrame,
    table_path: str,
    as_of: datetime | None = None,
    categories: Categories = CATEGORIES,
) -> DataStreamWriter:
    """Keep the feature table up to date. Without ``as_of``, each row is as of the batch that last updated it."""

    def build_batch_features(summaries: DataFrame, _) -> DataFrame:
        return build_features_from_summaries(
            summaries, accounts, as_of or utc_now(), categories
        )

    return upsert_each_batch(
        stream_user_summaries(events, categories),
        table_path,
        [USER],
        build_batch_features,
    )


def score_writer(
    events: DataFrame,
    accounts: DataFrame,
    model: PipelineModel,
    table_path: str,
    as_of: datetime | None = None,
    tiers: RiskTiers = RISK_TIERS,
) -> DataStreamWriter:
    """Keep the score table up to date, rescoring users on their full history whenever they have new events."""
    categories = categories_of(model)

    def score_batch(summaries: DataFrame, _) -> DataFrame:
        features = build_features_from_summaries(
            summaries, accounts, as_of or utc_now(), categories
        )
        return score_users(features, model, tiers)

    return upsert_each_batch(
        stream_user_summaries(events, categories), table_path, [USER], score_batch
    )
