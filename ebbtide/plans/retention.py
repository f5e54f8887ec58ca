"""Survival and cohort retention queries that do not depend on a model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators import retention
from ebbtide.plans.tables import DELIVERIES_END, HISTORY_END, table


def survival_curves(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERIES_END
) -> DataFrame:
    """Compute account survival rates by initial tier and days since signup, to show when users tend to churn."""
    return retention.compute_survival_curves(
        retention.compute_account_lifetimes(
            table(spark, data_dir, "account_history"), as_of
        )
    )


def activity_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute weekly retention by first active week, to compare newer cohorts with older ones."""
    return retention.compute_activity_cohorts(
        table(spark, data_dir, "event_log"), as_of
    )
