"""Tests for model comparison, persistence, prediction and the end-to-end pipeline."""

import json

import numpy as np
import pytest
from ebbtide.models.training import compare_models, fit_model, predict, standard_models
from ebbtide.operators.features import build_user_features
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.plans import training
from ebbtide.plans.tables import table
from ebbtide.sources.models import model_from_tables
from tests.support import collect_by_key, data_dir, make_df_from_arrays


@pytest.fixture(scope="module")
def users(spark):
    rng = np.random.default_rng(0)
    churned = (rng.random(400) < 0.35).astype(np.int32)
    signal = 2.5 * churned + rng.normal(size=400)
    return make_df_from_arrays(
        spark,
        user_id=np.arange(400),
        churned=churned,
        signal=signal,
        constant=[0.1] * 400,
    )


def test_model_from_tables_routes_value_equal_to_threshold_to_left_child(spark):
    scaler_df = create_local_dataframe(
        spark,
        [(1, "x", 10.0, 2.0)],
        "input_no long, feature string, centre double, spread double",
    )
    nodes = [
        (5, 3, True, "", 0.0, 1.0),
        (5, 1, False, "x", 0.5, 0.0),
        (5, 2, True, "", 0.0, -1.0),
        (9, 1, True, "", 0.0, 1.0),
    ]
    trees_df = create_local_dataframe(
        spark,
        nodes,
        "tree_id long, node_no long, is_leaf boolean, feature string, threshold double, leaf_value double",
    )
    scores_df = predict(
        model_from_tables(scaler_df, trees_df),
        create_local_dataframe(spark, [(11.0,), (11.5,)], "x double"),
    )
    assert sorted(scores_df.collect()) == [
        (11.0, 0, 0.5),
        (11.5, 1, pytest.approx(1 / (1 + np.exp(-2)))),
    ]
    with pytest.raises(ValueError, match="does not list"):
        model_from_tables(scaler_df.replace("x", "y"), trees_df)


def test_compare_models_trains_and_evaluates_standard_models_on_sample_data(spark):
    metrics = collect_by_key(
        training.compare_models(spark, data_dir("sf0.01")), "model"
    )
    assert sorted(metrics, key=lambda name: metrics[name]["model_order"]) == list(
        standard_models()
    )
    assert (
        len({row["tp"] + row["fp"] + row["fn"] + row["tn"] for row in metrics.values()})
        == 1
    )
    assert [row["f1"] for row in metrics.values() if row["is_best"]] == [
        max(row["f1"] for row in metrics.values())
    ]
    assert (
        min(row["roc_auc"] for name, row in metrics.items() if name != "naive_bayes")
        >= 0.7
    )
