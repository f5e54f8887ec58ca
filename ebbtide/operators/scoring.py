"""User churn scores, risk tiers and summary reports for retention teams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, USER
from ebbtide.functions.tiers import RISK_TIERS, UNKNOWN_RISK, RiskTiers
from ebbtide.models.training import predict
from ebbtide.operators.features import join_accounts
from ebbtide.operators.frames import create_local_dataframe, union_all
from ebbtide.operators.metrics import roc_auc
from ebbtide.runtime import stage

SCORE_COLUMNS = ("churn_prediction", "churn_probability", "risk_tier")


def with_risk_tiers(predictions: DataFrame, tiers: RiskTiers = RISK_TIERS) -> DataFrame:
    """Replace ``prediction`` and ``probability`` with the score columns.

    A null probability falls back to the predicted class, and its tier is ``unknown``.
    """
    scores = {
        "churn_prediction": F.col("prediction"),
        "churn_probability": F.coalesce(
            "probability", F.col("prediction").cast("double")
        ),
        "risk_tier": tiers.of(F.col("probability")),
    }
    return predictions.withColumns(scores).drop("prediction", "probability")


def score_users(
    users: DataFrame, model: PipelineModel, tiers: RiskTiers = RISK_TIERS
) -> DataFrame:
    """Return ``users`` with the score columns added."""
    return with_risk_tiers(predict(model, users), tiers)


def compute_tier_distribution(
    scored: DataFrame, keys: Sequence[str] = (), tiers: RiskTiers = RISK_TIERS
) -> DataFrame:
    """Count users by ``keys`` and tier, including empty tiers, and rank the tiers by descending size."""
    tier_sizes = [
        F.struct(
            (-F.count_if(F.col("risk_tier") == name)).alias("negated_users"),
            F.lit(position).alias("position"),
            F.lit(name).alias("risk_tier"),
        )
        for position, name in enumerate([*tiers.names, UNKNOWN_RISK])
    ]
    user_count = -F.col("tier.negated_users")
    return (
        scored.groupBy(*keys)
        .agg(
            F.count("*").alias("all_users"),
            F.sort_array(F.array(*tier_sizes)).alias("tiers"),
        )
        .select(*keys, "all_users", F.posexplode("tiers").alias("place", "tier"))
        .select(
            *keys,
            "tier.risk_tier",
            user_count.alias("users"),
            F.try_divide(user_count, "all_users").alias("user_share"),
            (F.col("place") + 1).alias("size_rank"),
        )
    )


def compute_tier_calibration(
    labelled: DataFrame, tiers: RiskTiers = RISK_TIERS
) -> DataFrame:
    """Compare predicted and observed churn per tier, including lift and share of all churners."""
    churned = F.col(LABEL) == 1

    def build_tier_stats(tier_name: str) -> Column:
        in_tier = F.col("risk_tier") == tier_name
        return F.struct(
            F.lit(tier_name).alias("risk_tier"),
            F.count_if(in_tier).alias("users"),
            F.count_if(in_tier & churned).alias("churners"),
            F.avg(F.when(in_tier, F.col("churn_probability"))).alias(
                "mean_probability"
            ),
        )

    overall = labelled.agg(
        F.array(*map(build_tier_stats, tiers.names)).alias("tiers"),
        F.count_if(churned).alias("all_churners"),
        F.avg(LABEL).alias("base_rate"),
    )
    churn_rate = F.try_divide("churners", "users")
    ratios = {
        "churn_rate": churn_rate,
        "lift": F.try_divide(churn_rate, "base_rate"),
        "churner_share": F.try_divide("churners", "all_churners"),
    }
    per_tier = overall.select(F.inline("tiers"), "all_churners", "base_rate")
    return per_tier.withColumns(ratios).drop("all_churners", "base_rate")


def backtest(
    scored: DataFrame, cutoffs: Sequence[date], tiers: RiskTiers = RISK_TIERS
) -> DataFrame:
    """Compare predicted and observed churn per cutoff and tier, including empty groups, with each cutoff's AUC."""
    scored = stage(scored.select("cutoff", "risk_tier", LABEL, "churn_probability"))
    auc_by_cutoff = roc_auc(
        scored.withColumn("probability", F.round("churn_probability", 9)), ["cutoff"]
    )
    tier_stats = scored.groupBy("cutoff", "risk_tier").agg(
        F.count("*").alias("users"),
        F.sum(LABEL).alias("churners"),
        F.avg("churn_probability").alias("mean_probability"),
    )
    grid = create_local_dataframe(
        scored.sparkSession,
        product(set(cutoffs), tiers.names),
        "cutoff date, risk_tier string",
    )
    churn_rate = F.try_divide("churners", "users")
    base_rate = F.try_divide(
        *(
            F.sum(name).over(Window.partitionBy("cutoff"))
            for name in ("churners", "users")
        )
    )
    return (
        grid.join(tier_stats, ["cutoff", "risk_tier"], "left")
        .fillna(0, ["users", "churners"])
        .withColumns(
            {"churn_rate": churn_rate, "lift": F.try_divide(churn_rate, base_rate)}
        )
        .join(auc_by_cutoff.select("cutoff", "roc_auc"), "cutoff", "left")
    )


def compute_tier_migration(scored: DataFrame, is_later: Column) -> DataFrame:
    """Summarize tier transitions between two scoring runs, for users in the later run.

    Users with no earlier score have a ``from_tier`` of ``new``.
    """

    def max_when(condition: Column, name: str) -> Column:
        return F.max(F.when(condition, F.col(name)))

    transitions = (
        scored.groupBy(USER)
        .agg(
            F.coalesce(max_when(~is_later, "risk_tier"), F.lit("new")).alias(
                "from_tier"
            ),
            max_when(is_later, "risk_tier").alias("to_tier"),
            (
                max_when(is_later, "churn_probability")
                - max_when(~is_later, "churn_probability")
            ).alias("change"),
        )
        .filter(F.isnotnull("to_tier"))
        .groupBy("from_tier", "to_tier")
        .agg(F.count("*").alias("users"), F.avg("change").alias("mean_change"))
    )
    return transitions.select(
        "from_tier",
        "to_tier",
        "users",
        _user_share_within("from_tier").alias("from_share"),
        "mean_change",
    )


def get_top_risk_users(
    scored: DataFrame, group_col: str = "subscription_tier", count: int = 100
) -> DataFrame:
    """Return the top ``count`` users by churn probability in each group, numbered by ``risk_rank``.

    For counts of up to 1000, Spark applies the rank filter before the shuffle as well, so each task sends
    only that many rows per group.
    """
    rank_window = Window.partitionBy(group_col).orderBy(
        F.round("churn_probability", 9).desc(), USER
    )
    return scored.withColumn("risk_rank", F.row_number().over(rank_window)).filter(
        F.col("risk_rank") <= count
    )


def aggregate_risk_by_account_group(
    scored: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate predicted churners and revenue at risk by subscription tier and country."""
    return (
        join_accounts(scored, accounts.select(USER, "country"), "left")
        .groupBy("subscription_tier", "country")
        .agg(
            F.count("*").alias("users"),
            F.count_if(F.col("churn_prediction") == 1).alias("predicted_churners"),
            F.sum("churn_probability").alias("expected_churners"),
            F.sum("total_revenue").alias("total_revenue"),
            F.sum(F.col("total_revenue") * F.col("churn_probability")).alias(
                "revenue_at_risk"
            ),
        )
    )


def aggregate_risk_by_segment(scored: DataFrame, segment_col: str) -> DataFrame:
    """Aggregate user counts, churn and revenue by ``segment_col`` and risk tier."""
    stats = scored.groupBy(segment_col, "risk_tier").agg(
        F.count("*").alias("users"),
        F.avg(LABEL).alias("churn_rate"),
        F.avg("churn_probability").alias("mean_probability"),
        F.sum("total_revenue").alias("total_revenue"),
    )
    share = _user_share_within(segment_col).alias("segment_share")
    return stats.select(
        segment_col,
        "risk_tier",
        "users",
        share,
        "churn_rate",
        "mean_probability",
        "total_revenue",
    )


def summarize_run(
    events: DataFrame, accounts: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return a single-row summary of row counts, label rates and the predicted churn rate."""
    stats = union_all(
        [
            events.agg(F.count("*").alias("event_rows")),
            accounts.agg(
                F.count("*").alias("accounts"), F.avg(LABEL).alias("account_churn_rate")
            ),
            scored.agg(
                F.count("*").alias("scored_users"),
                F.avg(LABEL).alias("positive_rate"),
                F.avg("churn_prediction").alias("predicted_churn_rate"),
            ),
        ]
    )
    return stats.agg(*(F.max(name).alias(name) for name in stats.columns))


def _user_share_within(group_col: str) -> Column:
    return F.col("users") / F.sum("users").over(Window.partitionBy(group_col))
