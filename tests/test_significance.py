import math

import numpy as np
import pytest

from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.metrics import compute_campaign_gains
from ebbtide.operators.significance import compute_auc_intervals, compare_with_winner

SCORES_SCHEMA = "model string, churned int, probability double"


def test_auc_intervals_match_pairwise_reference(spark, many_partitions):
    rng = np.random.default_rng(0)
    positive_scores = rng.beta(3, 2, 70).round(1)
    negative_scores = rng.beta(2, 3, 110).round(1)
    rows = [
        ("tied", label, score)
        for label, scores in enumerate([negative_scores, positive_scores])
        for score in scores
    ]
    rows += [
        ("tied", 1, None),
        ("silent", 1, None),
        ("one class", 1, 0.3),
        ("one class", 1, 0.4),
    ]
    rows += [("lone", 1, 0.9), ("lone", 0, 0.1), ("lone", 0, 0.2)]
    rows += [
        ("small", label, score)
        for label, score in [(0, 0.1), (1, 0.2), (0, 0.3), (1, 0.4)]
    ]
    intervals = {
        row[0]: row[1:]
        for row in compute_auc_intervals(
            create_local_dataframe(spark, rows, SCORES_SCHEMA), ["model"]
        ).collect()
    }

    concordance = (np.sign(positive_scores[:, None] - negative_scores) + 1) / 2
    auc = concordance.mean()
    std_error = math.sqrt(
        concordance.mean(1).var(ddof=1) / 70 + concordance.mean(0).var(ddof=1) / 110
    )
    assert intervals["tied"] == pytest.approx(
        (auc, std_error, auc - 1.959964 * std_error, auc + 1.959964 * std_error)
    )
    assert intervals["small"] == pytest.approx(
        (0.75, math.sqrt(1 / 8), 0.75 - 1.959964 * math.sqrt(1 / 8), 1.0)
    )
    assert intervals["lone"] == (1.0, None, None, None)
    assert intervals["silent"] == intervals["one class"] == (None,) * 4


def test_compare_with_winner_uses_discordant_pairs(spark):
    misclassified_by_model = {
        "best": {0},
        "twin": {0},
        "near": {1, 2},
        "poor": set(range(1, 10)),
    }
    rows = [
        (
            1,
            model,
            order,
            f"u{user}",
            -1,
            user % 2,
            (user + (user in misclassified)) % 2,
        )
        for order, (model, misclassified) in enumerate(misclassified_by_model.items())
        for user in range(20)
    ]
    rows += [
        (1, "best", 0, "trained", 0, 1, 1),
        (1, "twin", 1, "trained", 0, 1, 0),
        (2, "alone", 0, "u0", -1, 1, 1),
    ]
    schema = "run_id long, model string, model_order int, user_id string, fold int, churned int, prediction int"
    assert sorted(
        map(
            tuple,
            compare_with_winner(create_local_dataframe(spark, rows, schema)).collect(),
        )
    ) == [
        (1, "near", "best", 20, 2, 1, pytest.approx(1 / math.sqrt(3)), False),
        (1, "poor", "best", 20, 9, 1, pytest.approx(8 / math.sqrt(10)), True),
        (1, "twin", "best", 20, 0, 0, 0.0, False),
    ]


def test_campaign_gains_prorate_tied_scores(spark, many_partitions):
    scores = [
        (1, 0.9),
        (1, 0.5),
        (0, 0.5),
        (0, 0.5),
        (1, 0.5),
        *[(0, 0.2)] * 4,
        (1, 0.1),
        (1, None),
    ]
    rows = [
        *(("model", *score) for score in scores),
        ("no churners", 0, 0.5),
        ("silent", 1, None),
    ]
    gains_df = compute_campaign_gains(
        create_local_dataframe(spark, rows, SCORES_SCHEMA), ["model"], [10, 30, 100]
    )
    assert {row[:2]: row[2:] for row in gains_df.collect()} == {
        ("model", 10): pytest.approx((1, 1, 1, 1 / 4, 5 / 2)),
        ("model", 30): pytest.approx((3, 2, 2 / 3, 1 / 2, 5 / 3)),
        ("model", 100): pytest.approx((10, 4, 2 / 5, 1, 1)),
        **{
            ("no churners", percent): (percent / 100, 0, 0, None, None)
            for percent in (10, 30, 100)
        },
    }
