"""Streaming activity aggregates, updated as late events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ebbtide.defaults import USER
from ebbtide.functions.arithmetic import nan_to_null
from ebbtide.functions.tiers import encode_subscription
from ebbtide.functions.times import truncate_to_hour
from ebbtide.sources.keyed_table import KeyedTable
from ebbtide.streaming.repeats import deduplicate_stream
from ebbtide.streaming.running import upsert_each_batch

_TIER_DAY_KEYS = ["event_date", "subscription_tier_encoded"]
_TIER_MEASURES = ["event_rows", "unmatched_rows", "active_users"]


def hourly_activity_writer(events: DataFrame, table_path: str) -> DataStreamWriter:
    """Return a writer that upserts event counts, purchase counts and revenue per clock hour and channel."""
    totals = (
        events.filter(F.isnotnull("event_timestamp"))
        .groupBy(
            truncate_to_hour(F.col("event_timestamp")).alias("hour_start"), "channel"
        )
        .agg(
            F.count("*").alias("event_rows"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
            F.zeroifnull(F.sum(nan_to_null("revenue"))).alias("revenue"),
        )
    )
    return upsert_each_batch(totals, table_path, ["hour_start", "channel"])


def subscription_activity_writer(
    events: DataFrame, accounts: DataFrame, table_path: str
) -> DataStreamWriter:
    """Return a writer that upserts event, unmatched event and exact active user counts per date and subscription tier.

    Unmatched events are those without an account. The stream emits a marker row for the first occurrence of
    each user and date. Each micro-batch is aggregated to one row per user and date before joining to
    ``accounts``, so a very active user does not skew the join.
    """
    user_dates = events.select(
        USER, F.col("event_timestamp").cast("date").alias("event_date")
    ).dropna()
    events_with_markers = user_dates.withColumn("is_mark", F.lit(False)).unionByName(
        deduplicate_stream(user_dates).withColumn("is_mark", F.lit(True))
    )
    tiers = accounts.select(USER, "subscription_tier", F.lit(True).alias("has_account"))

    def merge_totals(batch: DataFrame, table: KeyedTable) -> DataFrame:
        increments = (
            batch.groupBy(USER, "event_date")
            .agg(
                F.count_if(~F.col("is_mark")).alias("event_rows"),
                F.count_if("is_mark").alias("active_users"),
            )
            .join(tiers, USER, "left")
            .withColumns(
                {
                    "subscription_tier_encoded": encode_subscription(
                        F.col("subscription_tier")
                    ),
                    "unmatched_rows": F.when(
                        F.isnull("has_account"), F.col("event_rows")
                    ).otherwise(0),
                }
            )
            .select(*_TIER_DAY_KEYS, *_TIER_MEASURES)
        )
        partial_totals = (
            increments.unionByName(table.read()) if table.exists() else increments
        )
        return partial_totals.groupBy(_TIER_DAY_KEYS).agg(
            *(F.sum(name).alias(name) for name in _TIER_MEASURES)
        )

    return upsert_each_batch(
        events_with_markers, table_path, _TIER_DAY_KEYS, merge_totals
    )
