"""Metrics from logged predictions, and reports from stored model comparisons."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.jobs.report import write_reports
from ebbtide.models.training import with_label
from ebbtide.operators import comparisons, metrics, significance
from ebbtide.operators.sketches import estimate_roc_auc
from ebbtide.operators.splits import is_holdout
from ebbtide.plans.tables import HISTORY_END, features, table
from ebbtide.runtime import make_scratch_path
from ebbtide.sources.comparisons import read_comparison_files, write_comparison_files
from ebbtide.sources.models import load_model

RUN_MODEL_KEYS = ("run_id", "model")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout confusion matrix counts, accuracy, precision, recall and F1 per run and model."""
    holdout = table(spark, data_dir, "model_predictions").filter(is_holdout())
    return metrics.compute_classification_metrics(holdout, RUN_MODEL_KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact holdout ROC AUC per run and model."""
    return metrics.roc_auc(
        table(spark, data_dir, "model_predictions").filter(is_holdout()), RUN_MODEL_KEYS
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC per run, model and fold in one pass."""
    return estimate_roc_auc(
        table(spark, data_dir, "model_predictions"), [*RUN_MODEL_KEYS, "fold"]
    )


def auc_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each model's holdout AUC and confidence interval, to check whether the holdout is large enough."""
    holdout = table(spark, data_dir, "model_predictions").filter(is_holdout())
    return significance.compute_auc_intervals(holdout, RUN_MODEL_KEYS, confidence)


def winner_significance(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Test whether each run's best model differs significantly from its other models on the same users."""
    return significance.compare_with_winner(
        table(spark, data_dir, "model_predictions"), confidence
    )


def campaign_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative gains for the top 1% to 100% of holdout users, to size a retention campaign."""
    return metrics.compute_campaign_gains(
        table(spark, data_dir, "model_predictions").filter(is_holdout()), RUN_MODEL_KEYS
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes each model's cross-validation F1, and report its holdout F1."""
    return metrics.find_best_f1_threshold(
        table(spark, data_dir, "model_predictions"), RUN_MODEL_KEYS
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's models by holdout F1, write one comparison file per run and read the results back."""
    metric_names = ["f1", "folds", "cv_f1_mean", "cv_f1_std", "f1_rank"]
    path = make_scratch_path(spark, "comparisons")
    ranked = metrics.rank_logged_models(table(spark, data_dir, "model_predictions"))
    write_comparison_files(
        comparisons.comparison_documents(ranked, metric_names, ["run_id"]), path
    )
    run_id = F.regexp_extract("source", r"/run_id=([^/]+)/[^/]+$", 1).cast("bigint")
    files = read_comparison_files(spark, path).select(run_id.alias("run_id"), "body")
    int_casts = {name: F.col(name).cast("int") for name in ("folds", "f1_rank")}
    loaded_metrics = comparisons.model_metrics(
        comparisons.parse_comparisons(files), metric_names
    )
    return loaded_metrics.withColumns(int_casts).withColumn(
        "is_best", F.col("f1_rank") == 1
    )


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for every readable comparison and return its best model and model rankings."""
    reports = write_reports(
        table(spark, data_dir, "comparison_files"), make_scratch_path(spark, "reports")
    )
    return reports.table.select(
        "comparison_id", "best_model", "best_f1", "model_rankings.*"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which models rank first by F1, accuracy and AUC across all stored comparisons."""
    return comparisons.leaderboard(
        comparisons.parse_comparisons(table(spark, data_dir, "comparison_files"))
    )


def ensemble_loss_curve(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute the current model's loss and accuracy after each tree, on users at ``as_of``, to tune ensemble size."""
    scaler, ensemble = load_model(spark, data_dir).stages
    return ensemble.loss_curve(
        scaler.transform(with_label(features(spark, data_dir, as_of)))
    )
