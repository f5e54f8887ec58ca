"""Fitting, cross-validating and comparing churn classifiers.

A fitted churn model is a ``PipelineModel`` of two stages: the scaler with its ordered inputs, and the
classifier. It is saved and loaded like any other pipeline.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import FOLDS, HOLDOUT, HOLDOUT_FRACTION, LABEL, SEED, USER
from ebbtide.functions.arithmetic import round_metric
from ebbtide.models.boosting import (
    AdaBoost,
    BoostedTrees,
    DepthwiseBoosting,
    GradientBoosting,
    LeafwiseBoosting,
    fit_together,
)
from ebbtide.models.ensemble import TreeEnsembleModel, apply_ensembles
from ebbtide.models.naive_bayes import GaussianNaiveBayes
from ebbtide.models.stages import require_both_classes
from ebbtide.models.standardizer import Standardizer, StandardizerModel
from ebbtide.operators.features import Categories, build_input_array, get_model_inputs
from ebbtide.operators.frames import create_local_dataframe, union_all, add_missing_rows
from ebbtide.operators.metrics import (
    compute_classification_metrics,
    build_confusion_aggregates,
    f1_score,
    roc_auc,
)
from ebbtide.operators.scaling import ScalerStats, fit_scaler_stats
from ebbtide.operators.splits import assign_folds, is_holdout
from ebbtide.runtime import run_in_parallel, materialize


def standard_models() -> dict[str, Estimator]:
    """Return the five classifiers compared by default, in tie-breaking order."""
    return {
        "naive_bayes": GaussianNaiveBayes(),
        "boost_depthwise": DepthwiseBoosting(),
        "boost_leafwise": LeafwiseBoosting(),
        "gradient_boosting": GradientBoosting(),
        "adaboost": AdaBoost(),
    }


def with_label(users: DataFrame) -> DataFrame:
    return users.withColumn("label", F.col(LABEL).cast("double"))


def fit_model(users: DataFrame, classifier: Estimator) -> PipelineModel:
    """Fit the scaler and classifier on all of ``users``, with every numeric feature as an input."""
    scaler = Standardizer(inputCols=get_model_inputs(users)).fit(users)
    return PipelineModel([scaler, classifier.fit(scaler.transform(with_label(users)))])


def categories_of(model: PipelineModel) -> Categories:
    """Return the event types and channels that a fitted model needs features for."""
    return Categories.counted_by(model.stages[0].getInputCols())


def predict(model: PipelineModel, users: DataFrame) -> DataFrame:
    """Add ``prediction`` and the positive-class ``probability``, which is null if the model does not output one."""
    scored = model.transform(users)
    if "probability" not in scored.columns:
        probability = F.lit(None)
    elif isinstance(scored.schema["probability"].dataType, VectorUDT):
        probability = vector_to_array("probability")[1]
    else:
        probability = F.col("probability")
    return scored.select(
        *users.columns,
        F.col("prediction").cast("int"),
        probability.cast("double").alias("probability"),
    )


class FoldFit(NamedTuple):
    """A model fitted on the training set excluding the fold ``left_out``."""

    name: str
    left_out: int
    model: PipelineModel
    seconds: float


def fit_folds(
    users: DataFrame, models: Mapping[str, Estimator], left_out_folds: Sequence[int]
) -> list[FoldFit]:
    """Fit every model once per left-out fold. Holdout users are always excluded.

    Leaving out ``HOLDOUT`` therefore fits on the full training set. Each fit, including its scaler, uses only its
    own training split. Boosted models share passes over the data; other models are fitted separately per fold.
    """
    train_df = users.filter(~is_holdout())
    boosting_configs = {
        name: model.recipe()
        for name, model in models.items()
        if isinstance(model, BoostedTrees)
    }

    def fit_single_fold(fit_key: tuple[str, int]) -> FoldFit:
        name, fold = fit_key
        start_time = time.monotonic()
        model = fit_model(train_df.filter(F.col("fold") != fold), models[name])
        return FoldFit(name, fold, model, time.monotonic() - start_time)

    def fit_fold_scaler(fold: int) -> ScalerStats:
        return fit_scaler_stats(train_df.filter(F.col("fold") != fold), input_cols)

    spark = users.sparkSession
    input_cols = get_model_inputs(users)
    fits = run_in_parallel(
        spark,
        fit_single_fold,
        product(
            [name for name in models if name not in boosting_configs], left_out_folds
        ),
    )
    scaler_stats = dict(
        zip(
            left_out_folds,
            run_in_parallel(
                spark, fit_fold_scaler, left_out_folds if boosting_configs else ()
            ),
        )
    )
    scalers = {
        fold: StandardizerModel.of(stats) for fold, stats in scaler_stats.items()
    }
    for max_bins in {config.max_bins for config in boosting_configs.values()}:
        fit_keys = [
            (name, fold)
            for name, fold in product(boosting_configs, left_out_folds)
            if boosting_configs[name].max_bins == max_bins
        ]
        unscaled = with_label(train_df).withColumn(
            "inputs", build_input_array(input_cols)
        )
        trained = fit_together(
            unscaled,
            [(boosting_configs[name], fold) for name, fold in fit_keys],
            scaler_stats,
        )
        fits += [
            FoldFit(name, fold, PipelineModel([scalers[fold], model]), seconds)
            for (name, fold), (model, seconds) in zip(fit_keys, trained)
        ]
    return fits


def predict_out_of_fold(users: DataFrame, fits: Sequence[FoldFit]) -> DataFrame:
    """Return the predictions of each model in ``fits`` on its left-out fold.

    Tree ensembles that share a scaler are all applied in one pass over the users.
    """
    prediction_dfs = []
    fits_by_scaler = defaultdict(list)
    for fit in fits:
        scaler, classifier = fit.model.stages
        if isinstance(classifier, TreeEnsembleModel):
            fits_by_scaler[scaler].append(fit)
        else:
            validation_df = users.filter(F.col("fold") == fit.left_out)
            prediction_dfs.append(
                predict(fit.model, validation_df).withColumn("model", F.lit(fit.name))
            )
    for scaler, ensemble_fits in fits_by_scaler.items():
        lookup_rows = [
            (fit.left_out, fit.name, index) for index, fit in enumerate(ensemble_fits)
        ]
        fit_lookup = create_local_dataframe(
            users.sparkSession, lookup_rows, "fold int, model string, _fit int"
        )
        joined = scaler.transform(users).join(F.broadcast(fit_lookup), "fold")
        prediction_dfs.append(
            apply_ensembles(
                joined, [fit.model.stages[-1] for fit in ensemble_fits], F.col("_fit")
            )
        )
    prediction = F.col("prediction").cast("int")
    return union_all(
        df.select("model", USER, LABEL, "fold", prediction, "probability")
        for df in prediction_dfs
    )


def fold_scores(predictions: DataFrame, folds: int) -> DataFrame:
    """Return each model's ``fold_f1`` array with its unrounded mean and population standard deviation."""
    per_fold = predictions.groupBy("model", "fold").agg(*build_confusion_aggregates())
    f1_by_fold = [
        F.zeroifnull(F.max(F.when(F.col("fold") == fold, f1_score())))
        for fold in range(folds)
    ]
    mean = F.aggregate("fold_f1", F.lit(0.0), lambda acc, f1: acc + f1) / folds
    sum_of_squares = F.aggregate(
        "fold_f1", F.lit(0.0), lambda acc, f1: acc + (f1 - F.col("cv_f1_mean")) ** 2
    )
    per_model = per_fold.groupBy("model").agg(F.array(*f1_by_fold).alias("fold_f1"))
    return per_model.withColumn("cv_f1_mean", mean).withColumn(
        "cv_f1_std", F.sqrt(sum_of_squares / folds)
    )


def cross_validate(
    users: DataFrame, classifier: Estimator, folds: int = FOLDS, seed: int = SEED
) -> DataFrame:
    """Return each user's out-of-fold prediction with the fold's F1 and the F1 mean and standard deviation."""
    users_with_folds = materialize(
        assign_folds(materialize(users), folds, holdout_fraction=0.0, seed=seed)
    )
    fits = fit_folds(users_with_folds, {"classifier": classifier}, range(folds))
    predictions = materialize(predict_out_of_fold(users_with_folds, fits))
    fold_metrics = fold_scores(predictions, folds).select(
        F.posexplode("fold_f1").alias("fold", "fold_f1"), "cv_f1_mean", "cv_f1_std"
    )
    return predictions.drop("model").join(F.broadcast(fold_metrics), "fold")


@dataclass(frozen=True)
class ModelComparison:
    """``table`` has one row of metrics per model; ``users`` is the input with each user's ``fold``."""

    table: DataFrame
    users: DataFrame
    models: Mapping[str, PipelineModel]
    best: str


def compare_models(
    users: DataFrame,
    models: Mapping[str, Estimator],
    folds: int = FOLDS,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
    selection_metric: str = "f1",
) -> ModelComparison:
    """Cross-validate, fit and evaluate every model on the same stratified split.

    The best model has the highest rounded ``selection_metric``, with ties broken by order in ``models``. The
    default is holdout F1; use ``cv_f1_mean`` to exclude the holdout from model selection. ``folds=0`` disables
    cross-validation. ``users`` is read twice; pass a stored or materialized table.
    """
    if not models:
        raise ValueError("There are no models to compare")
    if folds == 1 or (folds == 0 and selection_metric.startswith("cv_")):
        raise ValueError("Cross-validation needs at least two folds")
    users_with_folds = materialize(
        assign_folds(users, max(folds, 1), holdout_fraction, seed)
    )
    require_both_classes(
        dict(users_with_folds.filter(~is_holdout()).groupBy(LABEL).count().collect())
    )
    fits = fit_folds(users_with_folds, models, [HOLDOUT, *range(folds)])
    predictions = materialize(predict_out_of_fold(users_with_folds, fits))

    holdout = predictions.filter(is_holdout())
    auc_scores = roc_auc(holdout, ["model"]).select(
        "model", round_metric("roc_auc").alias("roc_auc")
    )
    holdout_metrics = add_missing_rows(
        compute_classification_metrics(holdout, ["model"]), "model", list(models)
    )
    metrics = holdout_metrics.fillna(0).join(auc_scores, "model", "left")
    if folds:
        rounded_cols = {
            name: round_metric(name) for name in ("cv_f1_mean", "cv_f1_std")
        }
        metrics = metrics.join(
            fold_scores(predictions, folds).withColumns(rounded_cols), "model", "left"
        )
    training_times = {
        name: round(sum(fit.seconds for fit in fits if fit.name == name), 2)
        for name in models
    }
    model_order = {name: position for position, name in enumerate(models, start=1)}
    metrics = materialize(
        metrics.withColumns(
            {
                "model_order": _lookup_by_model(model_order),
                "training_time_s": _lookup_by_model(training_times),
            }
        )
    )

    best_name = metrics.orderBy(F.desc(selection_metric), "model_order").first().model
    final_models = {fit.name: fit.model for fit in fits if fit.left_out == HOLDOUT}
    comparison = metrics.withColumn("is_best", F.col("model") == best_name).orderBy(
        "model_order"
    )
    return ModelComparison(comparison, users_with_folds, final_models, best_name)


def _lookup_by_model(values: Mapping[str, float]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("model")
    ]
