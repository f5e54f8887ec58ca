"""Streaming jobs run against a replay of the historical events.

Deliveries are replayed in batches, in their original order, and the stream is stopped and restarted between batches.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ebbtide.defaults import USER
from ebbtide.operators.scoring import SCORE_COLUMNS
from ebbtide.plans.tables import HISTORY_END, table
from ebbtide.runtime import make_scratch_path
from ebbtide.schemas import CALENDAR_SCHEMA, EVENT_SCHEMA
from ebbtide.sources.events import (
    read_event_table,
    stream_delivery_lines,
    stream_event_table,
)
from ebbtide.sources.files import Folder
from ebbtide.sources.keyed_table import read_table
from ebbtide.sources.models import load_model
from ebbtide.sources.replay import deliver_lines, in_delivery_order
from ebbtide.streaming.activity import (
    hourly_activity_writer,
    subscription_activity_writer,
)
from ebbtide.streaming.events import deduplicating_writer, ingest_writer
from ebbtide.streaming.inactivity import inactivity_writer, read_inactivity_periods
from ebbtide.streaming.running import run_stream
from ebbtide.streaming.users import feature_writer, score_writer

WAVES = 3


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files as they arrive, processing each line exactly once, and return the event table."""
    raw_path, events_path, checkpoint_path = (
        make_scratch_path(spark, name) for name in ("raw", "events", "stream")
    )
    Folder(spark, raw_path).create()
    writer = ingest_writer(stream_delivery_lines(spark, raw_path), events_path)
    for batch in in_delivery_order(table(spark, data_dir, "event_lines"), WAVES):
        deliver_lines(batch, raw_path)
        run_stream(spark, writer, checkpoint_path)
    return read_event_table(spark, events_path).select(
        *EVENT_SCHEMA.names, *CALENDAR_SCHEMA.names
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered events so that each version of an event is counted once."""
    return read_event_table(
        spark, _replay_event_log(spark, data_dir, deduplicating_writer), EVENT_SCHEMA
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed events, purchases and revenue by event-time hour and channel, including late events."""
    return read_table(spark, _replay_event_log(spark, data_dir, hourly_activity_writer))


def stream_subscription_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events and active users by date and subscription tier."""
    accounts = table(spark, data_dir, "user_accounts")
    path = _replay_event_log(
        spark,
        data_dir,
        lambda events, dest: subscription_activity_writer(events, accounts, dest),
    )
    return read_table(spark, path)


def stream_user_features(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Build the feature table incrementally from the event stream."""
    accounts = table(spark, data_dir, "user_accounts")
    path = _replay_event_log(
        spark,
        data_dir,
        lambda events, dest: feature_writer(events, accounts, dest, as_of),
    )
    return read_table(spark, path)


def stream_score_users(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Score users incrementally from the event stream with the current model."""
    accounts = table(spark, data_dir, "user_accounts")
    model = load_model(spark, data_dir)
    path = _replay_event_log(
        spark,
        data_dir,
        lambda events, dest: score_writer(events, accounts, model, dest, as_of),
    )
    return read_table(spark, path).select(USER, "total_events", *SCORE_COLUMNS)


def stream_inactivity_spells(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the start and end of each user's inactivity periods of two weeks or more."""
    return read_inactivity_periods(
        spark, _replay_event_log(spark, data_dir, inactivity_writer), as_of
    )


def _replay_event_log(
    spark: SparkSession,
    data_dir: str,
    make_writer: Callable[[DataFrame, str], DataStreamWriter],
) -> str:
    """Stream the stored events through ``make_writer(events, table_path)`` and return ``table_path``."""
    landing_path, table_path, checkpoint_path = (
        make_scratch_path(spark, name) for name in ("landing", "table", "stream")
    )
    Folder(spark, landing_path).create()
    writer = make_writer(stream_event_table(spark, landing_path), table_path)
    for batch in in_delivery_order(table(spark, data_dir, "event_log"), WAVES):
        batch.write.parquet(landing_path, "append")
        run_stream(spark, writer, checkpoint_path)
    return table_path
