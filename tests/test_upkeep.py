"""Tests for explanations, calibration, point-in-time labels and model promotion against reference implementations."""

import math
from datetime import date, datetime, timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from ebbtide.jobs.promote import retrain_and_promote
from ebbtide.models.calibration import apply_calibration, fit_calibration
from ebbtide.models.ensemble import TreeEnsembleModel
from ebbtide.models.explanations import explain_scores, feature_importance
from ebbtide.models.standardizer import StandardizerModel
from ebbtide.models.trees import Node, Tree
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.labels import get_active_accounts
from ebbtide.plans import features, scoring, upkeep
from ebbtide.plans.tables import table
from ebbtide.sources.models import load_model
from tests.support import (
    collect_by_key,
    make_df_from_arrays,
    pairwise_auc,
    collect_records,
)

INPUT_COLUMNS = ["d", "a", "c", "b", "unused"]
CHANGES_SCHEMA = "change_id bigint, user_id string, changed_at timestamp_ntz, subscription_tier string, churned int"


def make_pipeline_model(trees, input_cols=INPUT_COLUMNS, intercept=0.0):
    scaler = StandardizerModel(
        inputCols=input_cols,
        centres=[1] * len(input_cols),
        spreads=[2] * len(input_cols),
    )
    return PipelineModel(
        [scaler, TreeEnsembleModel.of(map(Tree.from_nodes, trees), intercept=intercept)]
    )


def make_random_tree_nodes(rng, node_id=1):
    """Generate a random tree's nodes. Features can repeat along a path, and some splits leave one branch empty."""
    if node_id >= 32 or node_id > 1 and rng.random() < 0.2:
        return [Node(node_id, None, 0.0, rng.normal())]
    children = (
        node
        for side in (0, 1)
        for node in make_random_tree_nodes(rng, 2 * node_id + side)
    )
    return [
        Node(node_id, int(rng.integers(4)), rng.integers(-2, 5) / 2, 0.0),
        *children,
    ]


def brute_force_shapley_values(trees, scaled_inputs):
    def evaluate_subtree(nodes, coalition, node_id, node_mask):
        node = nodes[node_id]
        if node.input is None:
            return np.full(len(scaled_inputs), node.value)
        left_mask = scaled_inputs[:, node.input] <= node.threshold
        left_weight = (
            left_mask
            if node.input in coalition
            else left_mask[node_mask].mean() if node_mask.any() else 0.5
        )
        child_values = evaluate_subtree(
            nodes, coalition, 2 * node_id, node_mask & left_mask
        ), evaluate_subtree(nodes, coalition, 2 * node_id + 1, node_mask & ~left_mask)
        return left_weight * child_values[0] + (1 - left_weight) * child_values[1]

    def evaluate_coalition(coalition):
        return sum(
            evaluate_subtree(
                {node.number: node for node in tree},
                coalition,
                1,
                np.ones(len(scaled_inputs), bool),
            )
            for tree in trees
        )

    n_features = scaled_inputs.shape[1]
    shapley_values = np.zeros(scaled_inputs.shape)
    for feature_idx in range(n_features):
        for size in range(n_features):
            for subset in combinations(set(range(n_features)) - {feature_idx}, size):
                shapley_values[:, feature_idx] += (
                    evaluate_coalition({feature_idx, *subset})
                    - evaluate_coalition(subset)
                ) / (n_features * math.comb(n_features - 1, size))
    return shapley_values


@pytest.mark.parametrize("n_users", [12, 300])
def test_contributions_and_importances_match_exact_shapley_values(spark, n_users):
    rng = np.random.default_rng(1)
    trees = [make_random_tree_nodes(rng) for _ in range(4)] + [
        [Node(1, None, 0.0, 0.3)]
    ]
    inputs = rng.integers(6, size=(n_users, 5)).astype(float)
    model = make_pipeline_model(trees, intercept=0.2)
    users_df = make_df_from_arrays(
        spark, user_id=np.arange(n_users), **dict(zip(INPUT_COLUMNS, inputs.T))
    )
    expected = brute_force_shapley_values(trees, (inputs - 1) / 2)

    explanations_pdf = explain_scores(
        users_df, model, ["low", "medium", "high", "critical"]
    ).toPandas()
    for name, expected_matrix in ("contribution", expected), ("feature_value", inputs):
        matrix = explanations_pdf.pivot(index="user_id", columns="feature", values=name)
        np.testing.assert_allclose(matrix[INPUT_COLUMNS], expected_matrix, atol=1e-12)
    assert explanations_pdf.base_value.to_numpy() == pytest.approx(
        explanations_pdf.log_odds.mean()
    )
    for user_id, user_pdf in explanations_pdf.groupby("user_id"):
        ranked = sorted(zip(-expected[user_id].round(9), INPUT_COLUMNS))
        assert list(user_pdf.sort_values("reason_rank").feature) == [
            name for _, name in ranked
        ]

    actual = collect_by_key(feature_importance(users_df, model), "feature")
    importances = np.abs(expected).mean(axis=0)
    for feature_idx, name in enumerate(INPUT_COLUMNS[:4]):
        correlation = np.corrcoef(inputs[:, feature_idx], expected[:, feature_idx])[
            0, 1
        ]
        share, rank = (
            importances[feature_idx] / importances.sum(),
            (importances >= importances[feature_idx]).sum(),
        )
        assert list(actual[name].values())[1:] == pytest.approx(
            [importances[feature_idx], share, correlation, rank]
        )
    assert list(actual["unused"].values())[1:] == [0, 0, None, 5]
    empty_input_result = feature_importance(users_df.limit(0), model).collect()
    assert empty_input_result == [
        (name, 0, None, None, rank)
        for rank, name in enumerate(sorted(INPUT_COLUMNS), start=1)
    ]


def test_saved_model_contributions_sum_to_score_for_high_risk_users(spark, messy_dir):
    scores = collect_by_key(
        scoring.batch_score(spark, messy_dir).where("churn_probability > 0.6")
    )
    explanations_pdf = upkeep.score_explanations(spark, messy_dir).toPandas()
    assert set(explanations_pdf.user_id) == scores.keys()
    for user_id, user_pdf in explanations_pdf.groupby("user_id"):
        assert sorted(user_pdf.reason_rank) == list(range(1, 37))
        assert (
            user_pdf.base_value + user_pdf.contribution.sum()
        ).to_numpy() == pytest.approx(user_pdf.log_odds.to_numpy(), abs=1e-10)
        assert 1 / (1 + math.exp(-user_pdf.log_odds.iloc[0])) == pytest.approx(
            scores[user_id]["churn_probability"]
        )


def isotonic_by_min_max(probabilities, labels):
    """Fit isotonic regression with the min-max formula: fit[i] = max over s <= i of min over e >= i of the mean label in [s, e]."""
    points, point_indices = np.unique(probabilities, return_inverse=True)
    cum_positives, cum_counts = (
        np.append(0, np.bincount(point_indices, weights).cumsum())
        for weights in (labels, None)
    )
    fit = [
        max(
            (
                (cum_positives[i + 1 :] - cum_positives[start])
                / (cum_counts[i + 1 :] - cum_counts[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(points))
    ]
    return points, fit


@pytest.mark.usefixtures("many_partitions")
def test_distributed_calibration_matches_exact_isotonic_regression(spark):
    rng = np.random.default_rng(2)
    risk = rng.random(900).round(2)
    labels = (rng.random(900) < risk).astype(int)
    scores_by_model = {
        "fair": risk,
        "crowded": 0.5 + risk / 1e6,
        "reversed": 1 - risk,
        "constant": np.full(900, 0.3),
    }
    names = np.repeat(list(scores_by_model), 900)
    probabilities = np.concatenate(list(scores_by_model.values()))
    train_df = make_df_from_arrays(
        spark, model=names, probability=probabilities, churned=np.tile(labels, 4)
    )
    test_probabilities = [None, 0.0, 0.3, 0.5000004567, 1.0, *rng.random(50)]
    test_df = create_local_dataframe(
        spark,
        product([*scores_by_model, "new"], test_probabilities),
        "model string, probability double",
    )

    calibrated_pdf = apply_calibration(
        test_df, fit_calibration(train_df, ["model"]), ["model"]
    ).toPandas()
    assert dict(calibrated_pdf.groupby("model").size()) == dict.fromkeys(
        scores_by_model, len(test_probabilities) - 1
    )
    for name, model_pdf in calibrated_pdf.groupby("model"):
        expected = np.interp(
            model_pdf.probability, *isotonic_by_min_max(scores_by_model[name], labels)
        )
        np.testing.assert_allclose(
            model_pdf.calibrated_probability, expected, atol=1e-12
        )


def test_holdout_scores_are_calibrated_on_folds_of_same_run_and_model(spark, messy_dir):
    predictions_pdf = table(spark, messy_dir, "model_predictions").dropna().toPandas()
    calibrated_groups = dict(
        list(
            upkeep.calibrate_probabilities(spark, messy_dir)
            .toPandas()
            .groupby(["run_id", "model"])
        )
    )
    for key, group_pdf in predictions_pdf.groupby(["run_id", "model"]):
        folds_pdf = group_pdf[group_pdf.fold != -1]
        holdout_pdf = group_pdf[group_pdf.fold == -1].sort_values("user_id")
        if len(folds_pdf) and len(holdout_pdf):
            actual_pdf = calibrated_groups.pop(key).sort_values("user_id")
            expected = np.interp(
                holdout_pdf.probability,
                *isotonic_by_min_max(folds_pdf.probability, folds_pdf.churned),
            )
            np.testing.assert_allclose(
                actual_pdf.calibrated_probability, expected, atol=1e-12
            )
            tiers = np.array(["low", "medium", "high", "critical"])[
                np.searchsorted([0.3, 0.6, 0.8], expected.round(9))
            ]
            assert list(actual_pdf.risk_tier) == list(tiers)
    assert not calibrated_groups


def test_churn_labels_at_window_boundaries(spark):
    cutoff = datetime(2025, 3, 3)
    epsilon = timedelta(microseconds=1)
    signup = (datetime(2025, 1, 1), "free", 0)
    window_end = cutoff + timedelta(28)
    changes = {
        "leaves at once": [
            signup,
            (cutoff, "premium", 1),
            (cutoff + epsilon, "free", 0),
            (window_end - epsilon, "free", 1),
        ],
        "leaves last": [
            signup,
            (cutoff - epsilon, None, None),
            (window_end - epsilon, "free", 1),
        ],
        "leaves too late": [signup, (window_end, "free", 1)],
        "corrected": [
            signup,
            (cutoff, "free", 1),
            (cutoff, "free", 0),
            (None, "free", 1),
        ],
        "came back": [
            (cutoff - epsilon, "basic", 0),
            (datetime(2025, 2, 1), "free", 1),
            signup,
        ],
        "gone": [signup, (cutoff - epsilon, "free", 1)],
        "not there yet": [(cutoff, "free", 0)],
        None: [signup],
    }
    rows = [
        (user_id, *change)
        for user_id, user_changes in changes.items()
        for change in user_changes
    ]
    history_df = create_local_dataframe(
        spark, [(change_id, *row) for change_id, row in enumerate(rows)], CHANGES_SCHEMA
    )
    active_df = get_active_accounts(history_df, [cutoff.date()])
    assert {
        row["user_id"]: (row["subscription_tier"], row["churned_at"])
        for row in collect_records(active_df)
    } == {
        "leaves at once": ("free", cutoff),
        "leaves last": (None, window_end - epsilon),
        "leaves too late": ("free", None),
        "corrected": ("free", None),
        "came back": ("basic", None),
    }


def test_snapshots_backtest_and_promotion_are_consistent(spark, messy_dir):
    labelled_df = upkeep.labelled_snapshots(spark, messy_dir)
    scaler, ensemble = load_model(spark, messy_dir).stages
    assert labelled_df.schema["features"].metadata["inputs"] == scaler.getInputCols()
    labelled_pdf = labelled_df.toPandas()
    tier_codes = {"basic": 1, "premium": 2}
    expected_features = {
        tuple(row[:2]): row[2:]
        for row in features.features_point_in_time(spark, messy_dir).collect()
    }
    for row in labelled_pdf.itertuples():
        tier_code = tier_codes.get(row.subscription_tier, 0)
        assert list(row.features) == pytest.approx(
            [*expected_features[row.cutoff, row.user_id], tier_code]
        )
    assert (
        labelled_pdf.label.eq(labelled_pdf.churned_at.notna()).all()
        and labelled_pdf.label.any()
    )

    scaled_columns = np.ascontiguousarray(
        ((np.stack(labelled_pdf.features) - scaler["centres"]) / scaler["spreads"]).T
    )
    labelled_pdf["p"] = 1 / (
        1 + np.exp(-sum(tree.predict(scaled_columns) for tree in ensemble.trees()))
    )
    labelled_pdf["tier"] = np.array(["low", "medium", "high", "critical"])[
        np.searchsorted([0.3, 0.6, 0.8], labelled_pdf.p)
    ]
    backtest_rows = upkeep.backtest_saved_model(
        spark, messy_dir, [date(2000, 1, 3), *features.WEEKLY_CUTOFFS]
    ).collect()
    assert len(backtest_rows) == 36
    for cutoff, tier, *metrics in backtest_rows:
        cutoff_pdf = labelled_pdf[labelled_pdf.cutoff == cutoff]
        expected = [0, 0, None, None, None]
        if len(tier_pdf := cutoff_pdf[cutoff_pdf.tier == tier]):
            churn_rate = tier_pdf.label.mean()
            expected = [
                len(tier_pdf),
                tier_pdf.label.sum(),
                tier_pdf.p.mean(),
                churn_rate,
                churn_rate / cutoff_pdf.label.mean(),
            ]
        auc = (
            pairwise_auc(cutoff_pdf.label.to_numpy(), cutoff_pdf.p.round(9).to_numpy())
            if len(cutoff_pdf)
            else None
        )
        assert metrics == pytest.approx([*expected, auc])

    comparison_pdf = (
        upkeep.retrain_and_promote(spark, messy_dir, numTrees=5)
        .toPandas()
        .sort_values("user_id")
    )
    holdout_pdf = labelled_pdf[labelled_pdf.cutoff == date(2025, 3, 31)].sort_values(
        "user_id"
    )
    np.testing.assert_allclose(
        comparison_pdf[["label", "saved_probability"]], holdout_pdf[["label", "p"]]
    )
    for name in ("saved", "new"):
        predicted_positive = comparison_pdf[f"{name}_probability"] > 0.5
        f1 = (
            2
            * comparison_pdf.label[predicted_positive].sum()
            / (predicted_positive.sum() + comparison_pdf.label.sum())
        )
        assert set(comparison_pdf[f"{name}_f1"]) == {round(f1, 4)}
    assert comparison_pdf.promoted.eq(
        comparison_pdf.new_f1 > comparison_pdf.saved_f1
    ).all()
