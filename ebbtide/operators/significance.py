"""Confidence intervals and significance tests for comparing models on the holdout. See ``metrics`` for the inputs."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, USER
from ebbtide.functions.arithmetic import safe_divide
from ebbtide.operators.frames import with_running_totals
from ebbtide.operators.metrics import (
    area_under_curve,
    count_classes_by_score,
    rank_logged_models,
)
from ebbtide.operators.splits import is_holdout


def compute_auc_intervals(
    df: DataFrame, keys: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute the exact ROC AUC, DeLong's (1988) standard error and a normal confidence interval clipped to [0, 1].

    Placement values are derived from running totals to avoid generating positive-negative pairs. Rows with a null
    probability are excluded. The standard error is null unless both classes have at least two users.
    """
    classes = "positives", "negatives"
    ranked = with_running_totals(
        count_classes_by_score(df, keys, "probability"),
        keys,
        F.asc("probability"),
        classes,
    )

    def variance_component(class_col: str, other_col: str) -> Column:
        placement = F.try_divide(
            F.col(f"{other_col}_so_far") - F.col(other_col) / 2, f"{other_col}_total"
        )
        mean, mean_square = (
            F.try_divide(F.sum(F.col(class_col) * placement**power), F.sum(class_col))
            for power in (1, 2)
        )
        return F.try_divide(F.abs(mean_square - mean * mean), F.sum(class_col) - 1)

    estimates = ranked.groupBy(*keys).agg(
        area_under_curve().alias("roc_auc"),
        F.sqrt(
            variance_component(*classes) + variance_component(*reversed(classes))
        ).alias("standard_error"),
    )
    auc = F.col("roc_auc")
    margin = _critical_value(confidence) * F.col("standard_error")
    bounds = {"lower": auc - margin, "upper": auc + margin}
    return estimates.withColumns(
        {
            name: F.when(x < 0, 0).when(x > 1, 1).otherwise(x)
            for name, x in bounds.items()
        }
    )


def compare_with_winner(predictions: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Run McNemar's test between each run's best model and every other model, on holdout users scored by both.

    Only discordant pairs contribute to the statistic. ``z_score`` is positive if the best model, selected by F1,
    makes fewer errors, and 0 if the models always agree. No multiple-comparison correction is applied.
    """
    is_correct = F.col("prediction") == F.col(LABEL)
    holdout = predictions.filter(is_holdout()).select(
        "run_id", "model", USER, is_correct.alias("is_right")
    )
    winners = (
        rank_logged_models(predictions)
        .filter(F.col("f1_rank") == 1)
        .select("run_id", "model")
    )
    winner_rows = holdout.join(winners, ["run_id", "model"], "semi").toDF(
        "run_id", "winner", USER, "winner_is_right"
    )
    paired = holdout.join(winner_rows, ["run_id", USER]).filter(
        F.col("model") != F.col("winner")
    )
    counts = paired.groupBy("run_id", "model", "winner").agg(
        F.count("*").alias("users"),
        F.count_if(F.col("winner_is_right") & ~F.col("is_right")).alias(
            "only_winner_right"
        ),
        F.count_if(~F.col("winner_is_right") & F.col("is_right")).alias(
            "only_model_right"
        ),
    )
    winner_only = F.col("only_winner_right")
    model_only = F.col("only_model_right")
    results = counts.withColumn(
        "z_score",
        safe_divide(winner_only - model_only, F.sqrt(winner_only + model_only)),
    )
    return results.withColumn(
        "is_significant", F.abs("z_score") > _critical_value(confidence)
    )


def _critical_value(confidence: float) -> float:
    if not 0 < confidence < 1:
        raise ValueError(f"confidence must lie between 0 and 1, not {confidence}")
    return NormalDist().inv_cdf((1 + confidence) / 2)
