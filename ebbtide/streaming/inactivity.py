"""Track user inactivity periods, updating them when late events split or remove them.

Only activity spans (the ``stretches`` column) are stored per user: the first and last timestamp of each
run of activity. An event within a span cannot start an inactivity period, so intermediate timestamps are
not needed. Spans are at least ``quiet_days`` apart, so their count is bounded by elapsed time, not event volume.

An open inactivity period follows a user's last span once enough time passes, with no event to trigger an
update. The table therefore stores the gap after every span and is read as of a given timestamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ebbtide.defaults import USER
from ebbtide.functions.times import timestamp_literal, full_days_between
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.streaming.running import upsert_each_batch

INACTIVITY_DAYS = 14


def inactivity_writer(
    events: DataFrame, table_path: str, quiet_days: int = INACTIVITY_DAYS
) -> DataStreamWriter:
    """Maintain each user's activity gaps of at least ``quiet_days``, plus the gap since their last event."""

    def build_user_updates(batch: DataFrame, table: KeyedTable) -> DataFrame:
        spans = _compute_activity_spans(batch, quiet_days)
        if table.exists():
            existing = table.read().join(
                batch.select(USER).distinct(), USER, "left_semi"
            )
            spans = spans.unionByName(
                existing.select(USER, F.inline("stretches")).drop("returned_at")
            )
        return _merge_activity_spans(spans, quiet_days).withColumn(
            "min_quiet_days", F.lit(quiet_days)
        )

    return upsert_each_batch(
        events.select(USER, "event_timestamp").dropna(),
        table_path,
        [USER],
        build_user_updates,
    )


def read_inactivity_periods(
    spark: SparkSession, table_path: str, as_of: datetime
) -> DataFrame:
    """Return one row per inactivity period, based on events before ``as_of``. Open periods have a null ``returned_at``."""
    returned_at = F.when(
        F.col("returned_at") < timestamp_literal(as_of), F.col("returned_at")
    )
    spans = (
        KeyedTable(spark, table_path)
        .read()
        .select(USER, "min_quiet_days", F.inline("stretches"))
    )
    return (
        spans.withColumn(
            "quiet_days",
            full_days_between(
                F.col("last_seen"), F.coalesce(returned_at, timestamp_literal(as_of))
            ),
        )
        .filter(F.col("quiet_days") >= F.col("min_quiet_days"))
        .select(
            USER,
            F.col("last_seen").alias("quiet_since"),
            returned_at.alias("returned_at"),
            "quiet_days",
        )
    )


def _compute_activity_spans(events: DataFrame, quiet_days: int) -> DataFrame:
    """Return each user's first and last timestamp per bucket of ``quiet_days`` days.

    A bucket is too short to contain an inactivity period.
    """
    date_bucket = F.floor(
        F.unix_date(F.col("event_timestamp").cast("date")) / quiet_days
    )
    return (
        events.groupBy(USER, date_bucket.alias("block"))
        .agg(
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
        .drop("block")
    )


def _merge_activity_spans(spans: DataFrame, quiet_days: int) -> DataFrame:
    """Merge each user's spans that overlap or are less than ``quiet_days`` apart into ``stretches``.

    Each merged span records the start of the next one as ``returned_at``.
    """
    user_window = Window.partitionBy(USER).orderBy("first_seen", "last_seen")
    previous_last_seen = F.max("last_seen").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "ends_spell",
            full_days_between(previous_last_seen, F.col("first_seen")) >= quiet_days,
        )
        .withColumn("stretch", F.count_if("ends_spell").over(user_window))
        .groupBy(USER, "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("returned_at", F.lead("first_seen").over(user_window))
        .groupBy(USER)
        .agg(
            F.collect_list(F.struct("first_seen", "last_seen", "returned_at")).alias(
                "stretches"
            )
        )
    )
