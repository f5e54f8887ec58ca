"""Train/test splitting, training, cross-validation and comparison of churn classifiers."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import FOLDS, HOLDOUT_FRACTION, LABEL, SEED, USER
from ebbtide.jobs.end_to_end import RunFolders, run_all_stages
from ebbtide.jobs.train import train_models
from ebbtide.models import training
from ebbtide.models.baselines import AboveMeanRule, GroupRate, MajorityClass
from ebbtide.models.boosting import (
    AdaBoost,
    DepthwiseBoosting,
    GradientBoosting,
    LeafwiseBoosting,
)
from ebbtide.models.naive_bayes import GaussianNaiveBayes
from ebbtide.models.standardizer import Standardizer
from ebbtide.operators.features import (
    filter_labelled_users,
    get_model_inputs,
    with_account_features,
)
from ebbtide.operators.frames import create_local_dataframe, union_all
from ebbtide.operators.scoring import SCORE_COLUMNS
from ebbtide.operators.splits import assign_folds, is_holdout
from ebbtide.plans.tables import (
    DELIVERIES_END,
    HISTORY_END,
    features,
    write_features,
    table,
)
from ebbtide.runtime import materialize, make_scratch_path
from ebbtide.sources.accounts import write_accounts_csv
from ebbtide.sources.models import load_model, save_model
from ebbtide.sources.replay import deliver_lines


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return a deterministic train/test split of users, stratified by label."""
    fold_assignments = assign_folds(
        _labels(spark, data_dir), holdout_fraction=holdout_fraction, seed=seed
    )
    return fold_assignments.select(USER, LABEL, _is_test())


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign each training user to a stratified cross-validation fold; holdout users get -1."""
    return assign_folds(_labels(spark, data_dir), folds, seed=seed)


def scale_model_inputs(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Fit a scaler on training users only, save and reload it, then standardize all users' features."""
    users = _load_features_with_folds(spark, data_dir, as_of)
    scaler = Standardizer(inputCols=get_model_inputs(users)).fit(
        users.filter(~is_holdout())
    )
    scaled = _save_and_reload(spark, PipelineModel([scaler])).transform(users)
    return scaled.select(
        USER, LABEL, _is_test(), vector_to_array("features").alias("scaled")
    )


def naive_bayes_fit(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Fit the naive Bayes baseline on labelled users and return its parameters."""
    users = materialize(_load_labelled_features(spark, data_dir, as_of))
    scaler = Standardizer(inputCols=get_model_inputs(users)).fit(users)
    class_stats = GaussianNaiveBayes().class_figures(
        scaler.transform(training.with_label(users))
    )
    input_cols = scaler.getInputCols()
    total_users = sum(row.users for row in class_stats if row.input == 0)
    parameters = [
        (
            int(label),
            input_cols[feature_index],
            class_size,
            class_size / total_users,
            mean,
            variance,
        )
        for label, feature_index, class_size, mean, variance in class_stats
    ]
    schema = f"{LABEL} int, feature string, users bigint, prior double, class_mean double, class_variance double"
    return create_local_dataframe(spark, parameters, schema)


def naive_bayes_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Score all users with the naive Bayes baseline after saving and reloading it with its scaler."""
    users = materialize(features(spark, data_dir, as_of))
    labelled_users = filter_labelled_users(
        users, table(spark, data_dir, "user_accounts")
    )
    model = _save_and_reload(
        spark, training.fit_model(labelled_users, GaussianNaiveBayes())
    )
    return model.transform(users).select(
        USER,
        "log_odds",
        F.col("prediction").cast("int").alias("churn_prediction"),
        F.round("probability", 6).alias("churn_probability"),
    )


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = HISTORY_END,
    classifier: Estimator | None = None,
) -> DataFrame:
    """Return out-of-fold predictions and F1 scores for labelled users, using naive Bayes by default."""
    cv_results = training.cross_validate(
        _load_labelled_features(spark, data_dir, as_of),
        classifier or GaussianNaiveBayes(),
    )
    prediction = F.col("prediction").alias("churn_prediction")
    return cv_results.select(
        USER, LABEL, "fold", prediction, "fold_f1", "cv_f1_mean", "cv_f1_std"
    )


def gradient_boosting(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, **settings
) -> DataFrame:
    """Fit gradient-boosted regression trees and return predictions for training and holdout users."""
    return _train_and_predict(spark, data_dir, as_of, GradientBoosting(**settings))


def boost_depthwise(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, **settings
) -> DataFrame:
    """Fit a regularized second-order boosting model and return predictions for training and holdout users."""
    return _train_and_predict(spark, data_dir, as_of, DepthwiseBoosting(**settings))


def boost_leafwise(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, **settings
) -> DataFrame:
    """Fit a leaf-wise second-order boosting model and return predictions for training and holdout users."""
    return _train_and_predict(spark, data_dir, as_of, LeafwiseBoosting(**settings))


def adaboost(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END, **settings
) -> DataFrame:
    """Fit AdaBoost with decision stumps and return predictions for training and holdout users."""
    return _train_and_predict(spark, data_dir, as_of, AdaBoost(**settings))


def compare_models(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Return holdout and cross-validation metrics for the five standard classifiers and save the best model."""
    output_paths = make_scratch_path(spark, "model"), make_scratch_path(
        spark, "comparison"
    )
    return train_models(
        spark, write_features(spark, data_dir, as_of), *output_paths
    ).table.select(
        *(
            "model",
            "model_order",
            "tp",
            "fp",
            "fn",
            "tn",
            "accuracy",
            "precision",
            "recall",
            "f1",
            "roc_auc",
        ),
        *("fold_f1", "cv_f1_mean", "cv_f1_std", "is_best"),
    )


def custom_model_comparison(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compare three heuristic baselines and return their metrics and per-user predictions."""
    baselines = {
        "majority": MajorityClass(),
        "recency_rule": AboveMeanRule(inputCol="recency_days"),
        "tier_rate": GroupRate(inputCol="subscription_tier_encoded"),
    }
    output_paths = make_scratch_path(spark, "model"), make_scratch_path(
        spark, "comparison"
    )
    comparison = train_models(
        spark,
        write_features(spark, data_dir, as_of),
        *output_paths,
        models=baselines,
        folds=0,
    )
    predictions = union_all(
        training.predict(model, comparison.users).select(
            F.lit(name).alias("model"), *_prediction_columns()
        )
        for name, model in comparison.models.items()
    )
    model_metrics = comparison.table.select("model", "f1", "roc_auc", "is_best")
    return predictions.join(F.broadcast(model_metrics), "model")


def churn_end_to_end(
    spark: SparkSession, data_dir: str, as_of: datetime = DELIVERIES_END
) -> DataFrame:
    """Run the full pipeline on raw files and return each user's features, segment and score from the best model."""
    raw_path, accounts_path, run_path = (
        make_scratch_path(spark, name) for name in ("raw", "accounts", "run")
    )
    deliver_lines(table(spark, data_dir, "event_lines"), raw_path)
    write_accounts_csv(table(spark, data_dir, "user_accounts"), accounts_path)
    run_all_stages(spark, raw_path, accounts_path, run_path, as_of)

    output_paths = RunFolders.under(run_path)
    (best_model,) = (
        spark.read.schema("best_model string").json(output_paths.report).first()
    )
    return assign_folds(spark.read.parquet(output_paths.scores)).select(
        *(USER, "total_events", "recency_days", LABEL, "cluster"),
        *(_is_test(), F.lit(best_model).alias("best_model"), *SCORE_COLUMNS),
    )


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    users = table(spark, data_dir, "event_log").select(USER).dropna().distinct()
    return materialize(
        with_account_features(users, table(spark, data_dir, "user_accounts")).select(
            USER, LABEL
        )
    )


def _load_labelled_features(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return filter_labelled_users(
        features(spark, data_dir, as_of), table(spark, data_dir, "user_accounts")
    )


def _load_features_with_folds(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    return materialize(assign_folds(materialize(features(spark, data_dir, as_of))))


def _save_and_reload(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    path = make_scratch_path(spark, "model")
    save_model(model, path)
    return load_model(spark, path)


def _train_and_predict(
    spark: SparkSession, data_dir: str, as_of: datetime, classifier: Estimator
) -> DataFrame:
    users = _load_features_with_folds(spark, data_dir, as_of)
    model = _save_and_reload(
        spark, training.fit_model(users.filter(~is_holdout()), classifier)
    )
    return training.predict(model, users).select(_prediction_columns())


def _is_test() -> Column:
    return is_holdout().alias("is_test")


def _prediction_columns() -> list[Column | str]:
    score_cols = F.col("prediction").alias("churn_prediction"), F.col(
        "probability"
    ).alias("churn_probability")
    return [USER, LABEL, _is_test(), *score_cols]
