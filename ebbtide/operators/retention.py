"""Account survival analysis and weekly cohort retention.

Histories are aggregated per user and then per day or week, with partial aggregation before each shuffle. Window
partitions and collected sets are bounded by the date range, regardless of skew across users or tiers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, USER
from ebbtide.functions.times import timestamp_literal, full_days_between
from ebbtide.operators.labels import get_effective_changes


def compute_account_lifetimes(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each account's initial ``subscription_tier``, its lifetime and whether it ``has_left`` before ``as_of``.

    ``day`` counts full days from the first change to the first churn, or to ``as_of`` if the account has not churned.
    """
    changes = get_effective_changes(
        history.filter(F.col("changed_at") < timestamp_literal(as_of))
    )
    accounts = changes.groupBy(USER).agg(
        F.min(F.struct("changed_at", "subscription_tier")).alias("opened"),
        F.min(F.when(F.col(LABEL) == 1, F.col("changed_at"))).alias("left_at"),
    )
    lifetime = full_days_between(
        F.col("opened.changed_at"), F.coalesce("left_at", timestamp_literal(as_of))
    )
    return accounts.select(
        USER,
        "opened.subscription_tier",
        lifetime.alias("day"),
        F.isnotnull("left_at").alias("has_left"),
    )


def compute_survival_curves(
    lifetimes: DataFrame, group_col: str = "subscription_tier"
) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per group and ``day``, with Greenwood's standard error.

    Open accounts count as ``at_risk`` while observed, and then as ``censored``. Days with no churn or censoring
    are omitted. Nulls form their own group, and the standard error is null once survival reaches zero.
    """
    churned = F.col("churned")
    at_risk = F.col("at_risk")
    daily_counts = lifetimes.groupBy(group_col, "day").agg(
        F.count_if("has_left").alias("churned"),
        F.count_if(~F.col("has_left")).alias("censored"),
    )
    desc_window, asc_window = (
        Window.partitionBy(group_col).orderBy(order("day")) for order in (F.desc, F.asc)
    )
    greenwood_sum = F.sum(F.try_divide(churned / at_risk, at_risk - churned)).over(
        asc_window
    )
    return (
        daily_counts.withColumn(
            "at_risk", F.sum(churned + F.col("censored")).over(desc_window)
        )
        .withColumn("survival", F.product(1 - churned / at_risk).over(asc_window))
        .withColumn(
            "standard_error",
            F.when(churned < at_risk, F.col("survival") * F.sqrt(greenwood_sum)),
        )
    )


def compute_activity_cohorts(events: DataFrame, as_of: datetime) -> DataFrame:
    """Compute retention by ``weeks_later``, grouping users into cohorts by the week of their first event.

    Weeks start on Monday. Only events with a user id and a timestamp before ``as_of`` are counted. Weeks with no
    active users are omitted.
    """
    event_date = F.col("event_timestamp").cast("date")
    eligible = events.filter(
        F.isnotnull(USER) & (F.col("event_timestamp") < timestamp_literal(as_of))
    )
    weekly_activity = (
        eligible.groupBy(USER)
        .agg(
            F.collect_set(F.date_sub(event_date, F.weekday(event_date))).alias("weeks")
        )
        .select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
        .groupBy(
            "cohort",
            (F.datediff("week", "cohort") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    cohorts = weekly_activity.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
