"""Classification metrics for the churn class, for any number of models at once.

The input is a prediction log with ``churned``, ``prediction``, ``probability`` (null if the model does not
output one) and ``fold``. ``keys`` are the non-null grouping columns that identify a model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL
from ebbtide.functions.arithmetic import safe_divide, round_metric
from ebbtide.operators.frames import with_running_totals
from ebbtide.operators.splits import is_holdout

CAMPAIGN_PERCENTS = (1, 2, 5, *range(10, 101, 10))


def build_confusion_aggregates() -> list[Column]:
    """Return aggregate expressions that count true and false positives and negatives."""
    churned = F.col(LABEL) == 1
    predicted_churn = F.col("prediction") == 1
    return [
        F.count_if(churned & predicted_churn).alias("tp"),
        F.count_if(~churned & predicted_churn).alias("fp"),
        F.count_if(churned & ~predicted_churn).alias("fn"),
        F.count_if(~churned & ~predicted_churn).alias("tn"),
    ]


def f1_score() -> Column:
    """Return the unrounded F1 from the ``build_confusion_aggregates`` columns, or 0 if it is undefined."""
    return safe_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def compute_classification_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute confusion matrix counts and rounded accuracy, precision, recall and F1."""
    tp, fp, fn, tn = (F.col(name) for name in ("tp", "fp", "fn", "tn"))
    counts = predictions.groupBy(*keys).agg(*build_confusion_aggregates())
    return counts.withColumns(
        {
            "accuracy": round_metric(safe_divide(tp + tn, tp + fp + fn + tn)),
            "precision": round_metric(safe_divide(tp, tp + fp)),
            "recall": round_metric(safe_divide(tp, tp + fn)),
            "f1": round_metric(f1_score()),
        }
    )


def count_classes_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score. Rows with a null score count as neither."""
    scored_label = F.when(F.isnotnull(score_col), F.col(LABEL))
    return df.groupBy(*keys, score_col).agg(
        F.count_if(scored_label == 1).alias("positives"),
        F.count_if(scored_label == 0).alias("negatives"),
    )


def area_under_curve() -> Column:
    """Return the ROC AUC aggregate over ``count_classes_by_score`` rows.

    Requires ``negatives_so_far``, the running total of negatives in ascending score order.
    """
    negatives_below = F.col("negatives_so_far") - F.col("negatives") / 2
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    return F.try_divide(F.sum(F.col("positives") * negatives_below), pair_count)


def roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str = "probability"
) -> DataFrame:
    """Compute the exact ROC AUC, giving ties half weight. The AUC is null if either class is empty."""
    ranked = with_running_totals(
        count_classes_by_score(df, keys, score_col),
        keys,
        F.asc(score_col),
        ["negatives"],
    )
    return ranked.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        area_under_curve().alias("roc_auc"),
    )


def compute_campaign_gains(
    df: DataFrame, keys: Sequence[str], percents: Sequence[int] = CAMPAIGN_PERCENTS
) -> DataFrame:
    """Compute cumulative gains and lift from contacting the top ``percent`` of users by probability.

    Users tied at the cutoff are counted pro rata, matching the expected result of random tie-breaking, so counts may
    be fractional. Rows with a null probability are excluded. Recall and lift are null if there are no churners.
    """
    if not percents or not all(0 < percent <= 100 for percent in percents):
        raise ValueError("Give at least one percentage, each above 0 and at most 100")
    counts = count_classes_by_score(
        df.filter(F.isnotnull("probability")), keys, "probability"
    )
    counts = counts.withColumn("users", F.col("positives") + F.col("negatives"))
    ranked = with_running_totals(
        counts, keys, F.desc("probability"), ["users", "positives"]
    )
    users = F.col("users")
    cumulative_users = F.col("users_so_far")
    total = F.col("users_total")

    def is_cutoff_row(percent: Column) -> Column:
        return (100 * (cumulative_users - users) < percent * total) & (
            percent * total <= 100 * cumulative_users
        )

    contacted = F.col("percent") * total / 100
    churners_reached = (
        F.col("positives_so_far")
        - (cumulative_users - contacted) * F.col("positives") / users
    )
    recall = F.try_divide(churners_reached, "positives_total")
    return ranked.withColumn(
        "percent", F.explode(F.filter(F.lit(sorted(set(percents))), is_cutoff_row))
    ).select(
        *keys,
        "percent",
        contacted.alias("users_contacted"),
        churners_reached.alias("churners_reached"),
        (churners_reached / contacted).alias("precision"),
        recall.alias("recall"),
        (100 * recall / F.col("percent")).alias("lift"),
    )


def find_best_f1_threshold(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the probability threshold that maximizes pooled cross-validation F1, and report its holdout F1.

    Every distinct cross-validation probability is a candidate, with rows at or above it predicted positive. Ties
    resolve to the highest threshold. Holdout rows are counted in the same running totals to avoid a second pass.
    """
    churned = F.col(LABEL) == 1
    conditions = {
        "cv_rows": ~is_holdout(),
        "cv_churners": ~is_holdout() & churned,
        "holdout_rows": is_holdout(),
        "holdout_churners": is_holdout() & churned,
    }
    counts_by_probability = (
        predictions.filter(F.isnotnull("probability"))
        .groupBy(*keys, "probability")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )

    def compute_f1(split: str) -> Column:
        predicted_positives = F.col(f"{split}_rows_so_far")
        tp = F.col(f"{split}_churners_so_far")
        return safe_divide(
            2 * tp, predicted_positives + F.col(f"{split}_churners_total")
        ).alias(f"{split}_f1")

    candidate = F.struct(
        compute_f1("cv"),
        F.col("probability").alias("threshold"),
        F.col("cv_rows_so_far").alias("flagged"),
        compute_f1("holdout"),
    )
    return (
        with_running_totals(
            counts_by_probability, keys, F.desc("probability"), list(conditions)
        )
        .filter(F.col("cv_rows") > 0)
        .groupBy(*keys)
        .agg(F.max(candidate).alias("best"))
        .select(
            *keys, "best.threshold", "best.flagged", "best.cv_f1", "best.holdout_f1"
        )
    )


def rank_logged_models(predictions: DataFrame) -> DataFrame:
    """Compute holdout and cross-validation F1 per ``run_id`` and ``model``, and rank models within each run.

    ``f1_rank`` orders by rounded holdout F1, then ``model_order``, then name, so ranks are unique within a run.
    """
    per_fold = predictions.groupBy("run_id", "model", "fold").agg(
        F.min("model_order").alias("model_order"), *build_confusion_aggregates()
    )
    fold_f1 = F.when(~is_holdout(), f1_score())
    per_model = per_fold.groupBy("run_id", "model").agg(
        F.min("model_order").alias("model_order"),
        round_metric(F.zeroifnull(F.max(F.when(is_holdout(), f1_score())))).alias("f1"),
        F.count(fold_f1).cast("int").alias("folds"),
        round_metric(F.avg(fold_f1)).alias("cv_f1_mean"),
        round_metric(F.stddev_pop(fold_f1)).alias("cv_f1_std"),
    )
    rank_window = Window.partitionBy("run_id").orderBy(
        F.desc("f1"), "model_order", "model"
    )
    return per_model.withColumn("f1_rank", F.row_number().over(rank_window))
