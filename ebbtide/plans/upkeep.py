"""Model maintenance: explainability, calibration, backtesting, retraining and promotion."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, LABEL_DAYS, USER
from ebbtide.functions.tiers import RISK_TIERS
from ebbtide.jobs import promote
from ebbtide.models import explanations
from ebbtide.models.boosting import DepthwiseBoosting
from ebbtide.models.calibration import apply_calibration, fit_calibration
from ebbtide.operators.features import build_feature_matrix
from ebbtide.operators.labels import build_labelled_features
from ebbtide.operators.scoring import backtest, score_users
from ebbtide.operators.splits import is_holdout
from ebbtide.plans.evaluation import RUN_MODEL_KEYS
from ebbtide.plans.features import WEEKLY_CUTOFFS
from ebbtide.plans.tables import HISTORY_END, features, table
from ebbtide.runtime import make_scratch_path, stage
from ebbtide.sources.models import load_model, read_calibration, write_calibration
from ebbtide.sources.user_tables import write_user_table


def score_explanations(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Rank the features that increase each high-risk user's score, so retention teams know what to act on."""
    return explanations.explain_scores(
        stage(features(spark, data_dir, as_of)), load_model(spark, data_dir)
    )


def feature_importance(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return the magnitude and direction of each feature's effect on current scores, to sanity-check the model."""
    return explanations.feature_importance(
        stage(features(spark, data_dir, as_of)), load_model(spark, data_dir)
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate holdout probabilities using out-of-fold predictions, so risk tiers are comparable across models."""
    predictions = table(spark, data_dir, "model_predictions")
    path = make_scratch_path(spark, "calibration")
    write_calibration(
        fit_calibration(predictions.filter(~is_holdout()), RUN_MODEL_KEYS), path
    )
    holdout = predictions.filter(is_holdout()).select(
        *RUN_MODEL_KEYS, USER, "probability"
    )
    calibrated = apply_calibration(
        holdout, read_calibration(spark, path), RUN_MODEL_KEYS
    )
    return calibrated.withColumn(
        "risk_tier", RISK_TIERS.of(F.round("calibrated_probability", 9))
    )


def labelled_snapshots(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = WEEKLY_CUTOFFS,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Write a leakage-free training table of users retained at each cutoff, labelled by churn within ``label_days``."""
    keys = "cutoff", USER, "subscription_tier", "churned_at"
    feature_matrix = build_feature_matrix(
        _load_labelled_snapshots(spark, data_dir, cutoffs, label_days), keys
    )
    return write_user_table(
        feature_matrix, make_scratch_path(spark, "labelled-snapshots")
    )


def backtest_saved_model(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = WEEKLY_CUTOFFS,
    label_days: int = LABEL_DAYS,
) -> DataFrame:
    """Compute the current model's AUC and risk tier calibration at each past cutoff to monitor model drift."""
    return backtest(
        score_users(
            _load_labelled_snapshots(spark, data_dir, cutoffs, label_days),
            load_model(spark, data_dir),
        ),
        cutoffs,
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    test_cutoff: date = WEEKLY_CUTOFFS[-1],
    label_days: int = LABEL_DAYS,
    **settings,
) -> DataFrame:
    """Compare the current and retrained models on an out-of-time test set and report the promotion decision."""
    snapshots = stage(
        _load_labelled_snapshots(
            spark, data_dir, [*WEEKLY_CUTOFFS, test_cutoff], label_days
        )
    )
    predictions, *promotion_result = promote.retrain_and_promote(
        snapshots,
        data_dir,
        make_scratch_path(spark, "promotion"),
        test_cutoff,
        label_days,
        DepthwiseBoosting(**settings),
    )
    probability_cols = (
        F.max(F.when(F.col("model") == name, F.col("probability"))).alias(
            f"{name}_probability"
        )
        for name in ("saved", "new")
    )
    user_probabilities = predictions.groupBy(USER, F.col(LABEL).alias("label")).agg(
        *probability_cols
    )
    return user_probabilities.withColumns(
        dict(zip(["saved_f1", "new_f1", "promoted"], map(F.lit, promotion_result)))
    )


def _load_labelled_snapshots(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date], label_days: int
) -> DataFrame:
    events = table(spark, data_dir, "event_log")
    account_history = table(spark, data_dir, "account_history")
    return build_labelled_features(events, account_history, cutoffs, label_days)
