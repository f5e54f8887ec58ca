"""Retrain on historical snapshots, promoting the candidate only if it beats the current model on a later snapshot."""

from __future__ import annotations

import logging
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, LABEL_DAYS, USER
from ebbtide.models.boosting import DepthwiseBoosting
from ebbtide.models.stages import require_both_classes
from ebbtide.models.training import fit_model, predict
from ebbtide.operators.comparisons import comparison_documents
from ebbtide.operators.frames import create_local_dataframe, union_all, add_missing_rows
from ebbtide.operators.metrics import compute_classification_metrics
from ebbtide.runtime import stage
from ebbtide.sources.comparisons import write_comparison_files
from ebbtide.sources.models import load_model, save_model

log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    """Result of a promotion run. ``predictions`` has one row per test user and ``model`` (``saved`` or ``new``)."""

    predictions: DataFrame
    saved_f1: float
    new_f1: float
    promoted: bool


def retrain_and_promote(
    snapshots: DataFrame,
    model_path: str,
    output_path: str,
    test_cutoff: date,
    label_days: int = LABEL_DAYS,
    classifier: Estimator | None = None,
) -> PromotionResult:
    """Train a candidate model and promote it only if its rounded F1 exceeds that of the model at ``model_path``.

    ``snapshots`` is the materialized output of ``build_labelled_features``. Training uses only the snapshots whose
    labels were known at ``test_cutoff``.

    Writes the new model to ``candidate`` under ``output_path``, then the JSON ``comparison`` and ``decision``, and
    finally the selected model, exactly as evaluated, to ``model``. Scoring should load that directory, which can
    also be the ``model_path`` of the next run.
    """
    spark = snapshots.sparkSession
    models = {"saved": load_model(spark, model_path)}
    train_df = snapshots.filter(F.col("cutoff") <= test_cutoff - timedelta(label_days))
    require_both_classes(dict(train_df.groupBy(LABEL).count().collect()))
    save_model(
        fit_model(train_df, classifier or DepthwiseBoosting()),
        f"{output_path}/candidate",
    )
    models["new"] = load_model(spark, f"{output_path}/candidate")

    test_df = snapshots.filter(F.col("cutoff") == test_cutoff)
    scored_dfs = (
        predict(model, test_df).withColumn("model", F.lit(name))
        for name, model in models.items()
    )
    predictions = stage(
        union_all(
            df.select("model", USER, LABEL, "prediction", "probability")
            for df in scored_dfs
        )
    )
    metrics = add_missing_rows(
        compute_classification_metrics(predictions, ["model"]), "model", list(models)
    ).fillna(0)
    metrics = stage(
        metrics.withColumn("model_order", (F.col("model") == "new").cast("int"))
    )
    f1 = dict(metrics.select("model", "f1").collect())
    result = PromotionResult(
        predictions, f1["saved"], f1["new"], promoted=f1["new"] > f1["saved"]
    )

    comparison = comparison_documents(
        metrics, ["accuracy", "f1", "precision", "recall"]
    )
    write_comparison_files(comparison, f"{output_path}/comparison")
    decision_schema = "test_cutoff date, label_days int, saved_f1 double, new_f1 double, promoted boolean"
    decision_df = create_local_dataframe(
        spark, [(test_cutoff, label_days, *result[1:])], decision_schema
    )
    decision_df.write.json(f"{output_path}/decision", "overwrite")
    save_model(models["new" if result.promoted else "saved"], f"{output_path}/model")
    log.info(
        "F1 at %s is %s; the new model is promoted: %s",
        test_cutoff,
        f1,
        result.promoted,
    )
    return result
