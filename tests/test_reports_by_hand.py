"""Report tests on a synthetic five-user shop dataset, small enough to compute expected values by hand."""

import json
import math
from datetime import date

import numpy as np
import pytest

from ebbtide.operators.features import get_model_inputs
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.plans import features, segments, tables, training
from tests.support import data_dir, make_null_event, make_event

MARCH_10 = date(2025, 3, 10)
MARCH_25 = date(2025, 3, 25)
APRIL_1 = date(2025, 4, 1)
APRIL_2 = date(2025, 4, 2)

EVENTS = [
    make_event(event_id="a", user_id="ann", revenue=8.0),
    make_event(event_id="b", user_id="bob", revenue=-4.0, drop_date=MARCH_25),
    make_event(event_id="c", user_id="cat", revenue=10.0),
    make_event(event_id="C", user_id="cat", drop_date=MARCH_25),
    make_event(event_id="d", user_id="dan", page=None),
    make_event(event_id="d", user_id="dan", page=None, drop_date=MARCH_25),
    make_event(event_id="d", user_id="dan", page="/other"),
    make_event(event_id="e1", user_id="eve", event_type="Click", revenue=4.0),
    make_event(event_id="e2", user_id="eve", channel=""),
    make_event(event_id="e3", user_id="eve", event_type=None),
    *[make_null_event(event_type="Click", drop_date=date(2025, 2, 1))] * 2,
]
ACCOUNTS = [
    ("ann", None, "premium", "DE", 1),
    ("bob", None, "premium", "DE", 0),
    ("cat", None, "free", None, 1),
    ("dan", None, "free", None, None),
    ("fay", None, "basic", "FR", 0),
]
# The model predicts 3/4 for one event, 1/2 for two and 1/4 for more. The first tree alone predicts 1/4 for two events.
SCALER = [
    ("total_events", 1, 2.0, 0.5),
    ("count_click", 2, 0.0, 1.0),
    ("channel_direct", 3, 0.0, 1.0),
]
TREES = [
    (10, 1, False, "total_events", -2.0, 0.0),
    (10, 2, True, "", 0.0, math.log(3)),
    (10, 3, True, "", 0.0, -math.log(3)),
    (20, 1, False, "total_events", 0.0, 0.0),
    (20, 2, False, "total_events", -1.0, 0.0),
    (20, 3, True, "", 0.0, 0.0),
    (20, 4, True, "", 0.0, 0.0),
    (20, 5, True, "", 0.0, math.log(3)),
]
# Model, order, fold, label, prediction and probability.
PREDICTIONS = [
    *[
        ("wide", 2, 0, 1, 1, 0.9),
        ("wide", 2, 0, 0, 1, 0.8),
        ("wide", 2, 1, 0, 1, 0.6),
        ("wide", 2, 1, 1, 0, 0.3),
    ],
    *[
        ("wide", 2, -1, 1, 1, 0.95),
        ("wide", 2, -1, 1, 1, 0.7),
        ("wide", 2, -1, 1, 0, None),
        ("wide", 2, -1, 0, 0, 0.0),
    ],
    *[("blind", 1, -1, 1, 1, None)] * 2,
    ("blind", 1, -1, 0, 1, None),
    ("unsure", 3, 4, 0, 0, 0.5),
]
COMPARISONS = [
    *[json.dumps({"b": {"f1": 0.5, "roc_auc": None}, "a": {"f1": 0.5}})] * 2,
    json.dumps({"b": {"f1": 0.2}, "a": {"f1": 0.8}, "A": {"accuracy": 0.9}}),
    *("{}", '{"a": {"f1": 1'),
]
LINES = [
    *[
        (
            APRIL_1,
            '{"event_id": "", "user_id": "u", "timestamp": "2025-04-01T01:00:00+02:00"}',
        )
    ]
    * 2,
    (APRIL_1, '{"user_id": "u", "timestamp": "2025-04-02T00:00:00"}'),
    (APRIL_1, '{"event_id": "x", "user_id": "u", "timestamp": "soon"}'),
    (APRIL_1, '{"event_id": "cut'),
    (APRIL_1, " "),
    (APRIL_2, ""),
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    shop_dir = tmp_path_factory.mktemp("shop")
    rows_by_table = {
        "event_log": EVENTS,
        "user_accounts": ACCOUNTS,
        "saved_scaler": SCALER,
        "saved_trees": TREES,
        "segment_centres": [
            (7, 1.5, 0.0, 0.0, 0.0, 0.0),
            (8, 3.0, 0.0, 0.0, 0.0, 0.0),
            (9, 50.0, 0.0, 0.0, 0.0, 0.0),
        ],
        "model_predictions": [
            (1, model, order, f"u{n}", *rest)
            for n, (model, order, *rest) in enumerate(PREDICTIONS)
        ],
        "comparison_files": enumerate(COMPARISONS),
        "event_lines": [(n, *line) for n, line in enumerate(LINES)],
    }
    for name, rows in rows_by_table.items():
        schema = spark.read.parquet(
            tables.table_path(data_dir("sf0.001"), name)
        ).schema.toDDL()
        create_local_dataframe(spark, rows, schema).write.parquet(
            tables.table_path(shop_dir, name)
        )
    return str(shop_dir)


def test_naive_bayes_parameters(spark, shop):
    """The labelled users have 1, 1 and 2 events, so the mean is 4/3 and the standard deviation is sqrt(2)/3."""
    fitted = {
        (label, feature): params
        for label, feature, *params in training.naive_bayes_fit(spark, shop).collect()
    }
    assert len(fitted) == 2 * 36
    assert fitted[0, "total_events"] == pytest.approx([1, 1 / 3, -(0.5**0.5), 1e-9])
    assert fitted[1, "total_events"] == pytest.approx([2, 2 / 3, 0.5**0.5 / 2, 9 / 8])
    assert fitted[1, "avg_hour"] == pytest.approx([2, 2 / 3, 0, 1e-9])


def test_cross_validation_matches_out_of_fold_naive_bayes(spark, messy_dir):
    features_df = tables.features(spark, messy_dir, tables.HISTORY_END)
    results = (
        training.cross_validate(spark, messy_dir)
        .toPandas()
        .merge(features_df.toPandas(), on=["user_id", "churned"])
    )
    inputs = results[get_model_inputs(features_df)].to_numpy(float)
    labels = results.churned.to_numpy()
    f1_scores = []
    for fold in range(5):
        test_mask = (results.fold == fold).to_numpy()
        std = np.where(
            np.ptp(inputs[~test_mask], axis=0) > 0, inputs[~test_mask].std(axis=0), 1
        )
        scaled = (inputs - inputs[~test_mask].mean(axis=0)) / std
        log_likelihoods = []
        for label in (0, 1):
            class_samples = scaled[~test_mask & (labels == label)]
            variance = class_samples.var(axis=0) + 1e-9
            distances = (
                scaled[test_mask] - class_samples.mean(axis=0)
            ) ** 2 / variance + np.log(variance)
            log_likelihoods.append(
                np.log(len(class_samples)) - distances.sum(axis=1) / 2
            )
        predictions = log_likelihoods[1] > log_likelihoods[0]
        f1_scores.append(
            2
            * (predictions & labels[test_mask]).sum()
            / (predictions.sum() + labels[test_mask].sum())
        )
        assert list(results.churn_prediction[test_mask]) == list(predictions)
        assert results.fold_f1[test_mask].to_numpy() == pytest.approx(f1_scores[-1])
    assert results[
        ["cv_f1_mean", "cv_f1_std"]
    ].drop_duplicates().to_numpy().ravel() == pytest.approx(
        [np.mean(f1_scores), np.std(f1_scores)]
    )
    assert (
        np.ptp(
            results.groupby(["churned", "fold"]).size().unstack().to_numpy(), axis=1
        ).max()
        <= 1
    )
