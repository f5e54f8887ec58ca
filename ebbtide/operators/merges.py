"""Upsert events and accounts, recording the merge action for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.operators.frames import deduplicate_by_key, union_all
from ebbtide.schemas import ACCOUNT_SCHEMA, EVENT_SCHEMA

# For duplicate event IDs, keep the row that sorts highest on these columns. Stored rows have no line ID, so
# the value columns act as tie-breakers, which makes the result independent of row order.
_EVENT_PRECEDENCE = (
    "is_new",
    "drop_date",
    "line_id",
    "event_timestamp",
    "session_duration_s",
    "pages_viewed",
    "revenue",
    "user_id",
    "event_type",
    "page",
    "device",
    "channel",
)


def merge_events(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert events, returning the latest version of each with an ``action``: inserted, replaced or kept.

    ``incoming`` must have ``drop_date`` and ``line_id`` columns. Events without an ID are dropped. The latest
    version is selected with an aggregate, so duplicates of a hot ID are reduced before the shuffle.
    """
    combined = union_all(
        [
            existing.withColumn("is_new", F.lit(False)),
            incoming.withColumn("is_new", F.lit(True)),
        ]
    )
    latest = (
        combined.filter(F.isnotnull("event_id"))
        .groupBy("event_id")
        .agg(
            F.max(F.struct(*_EVENT_PRECEDENCE)).alias("winner"),
            F.bool_and("is_new").alias("only_new"),
        )
        .select("event_id", "winner.*", "only_new")
    )
    action = (
        F.when(F.col("only_new"), "inserted")
        .when(F.col("is_new"), "replaced")
        .otherwise("kept")
    )
    return latest.select(*EVENT_SCHEMA.names, "drop_date", action.alias("action"))


def merge_accounts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert an account export, returning all accounts with an ``action``: inserted, updated, unchanged or kept.

    For each user, the incoming row with the highest ``line_id`` overwrites the entire account, including with nulls.
    """
    attributes = F.struct(*(name for name in ACCOUNT_SCHEMA.names if name != USER))
    latest = deduplicate_by_key(
        incoming.filter(F.isnotnull(USER)), [USER], [F.desc("line_id")]
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.select(USER, attributes.alias("old"))
        .join(latest.select(USER, attributes.alias("new")), USER, "full")
        .select(USER, F.coalesce(new, old).alias("account"), action.alias("action"))
        .select(USER, "account.*", "action")
    )
