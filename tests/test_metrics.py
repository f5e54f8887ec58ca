"""Tests for splits, running totals, exact metrics and sketches, with enough partitions to exercise merge logic."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ebbtide.functions.tiers import RISK_TIERS, RiskTiers
from ebbtide.operators import metrics, sketches
from ebbtide.operators.frames import with_running_totals, create_local_dataframe
from ebbtide.operators.splits import assign_folds
from ebbtide.plans import evaluation, features, features_sql
from tests.support import (
    collect_by_key,
    make_df_from_arrays,
    pairwise_auc,
    collect_records,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_running_totals_for_group_spanning_many_partitions(spark):
    rng = np.random.default_rng(0)
    groups = rng.choice(3, 3000, p=[0.9, 0.09, 0.01])
    input_pdf = pd.DataFrame(
        {
            "group": groups,
            "place": rng.permutation(3000),
            "n": rng.integers(9, size=3000),
        }
    )
    result = with_running_totals(
        make_df_from_arrays(spark, **input_pdf), ["group"], F.desc("place"), ["n"]
    ).toPandas()
    result = result.sort_values("place", ascending=False)
    assert len(result) == len(input_pdf)
    assert result.n_so_far.equals(result.groupby("group").n.cumsum())
    assert result.n_total.equals(result.groupby("group").n.transform("sum"))


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    users = spark.range(1003).select(
        F.col("id").alias("user_id"), (F.col("id") < 337).cast("int").alias("churned")
    )
    assignments = sorted(assign_folds(users).collect())
    fold_sizes = Counter((row.churned, row.fold) for row in assignments)

    assert (fold_sizes[1, -1], fold_sizes[0, -1]) == (67, 133)
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [54] * 5
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [106, 106, 107, 107, 107]
    assert sorted(assign_folds(users.repartition(5)).collect()) == assignments
    assert sorted(assign_folds(users, seed=1).collect()) != assignments
    with pytest.raises(Exception, match="must be 0 or 1"):
        assign_folds(users.withColumn("churned", F.col("user_id"))).collect()


def test_metrics_round_half_to_even_and_are_zero_when_undefined(spark):
    rows = [("timid", 1, 0), ("timid", 0, 0), ("rare", 1, 1)] + [("rare", 0, 1)] * 31
    predictions = create_local_dataframe(
        spark, rows, "model string, churned int, prediction int"
    )
    result = collect_by_key(
        metrics.compute_classification_metrics(predictions, ["model"]), "model"
    )
    assert [
        result["timid"][name] for name in ("accuracy", "precision", "recall", "f1")
    ] == [0.5, 0.0, 0.0, 0.0]
    assert result["rare"]["precision"] == 0.0312


@pytest.fixture(scope="module")
def score_shapes():
    rng = np.random.default_rng(1)
    labels = (rng.random(30_000) < 0.1).astype(np.int32)
    signal = labels + rng.normal(size=len(labels))
    return labels, {
        "smooth": 1 / (1 + np.exp(-signal)),
        "ties": np.round(1 / (1 + np.exp(-signal)), 1),
        "at the ends": 1 / (1 + np.exp(-60 * signal)),
        "in the middle": 0.5 + 1e-12 * signal,
        "constant": np.full(len(labels), 0.3),
    }


def test_exact_and_approximate_roc_auc_match_pairwise_auc(spark, score_shapes):
    labels, distributions = score_shapes
    predictions = make_df_from_arrays(
        spark,
        model=np.repeat(list(distributions), len(labels)),
        churned=np.tile(labels, len(distributions)),
        probability=np.concatenate(list(distributions.values())),
    )
    exact = collect_by_key(metrics.roc_auc(predictions, ["model"]), "model")
    estimated = collect_by_key(
        sketches.estimate_roc_auc(predictions, ["model"]), "model"
    )
    for name, scores in distributions.items():
        expected_auc = pairwise_auc(labels, scores)
        assert exact[name]["roc_auc"] == pytest.approx(expected_auc, abs=1e-12)
        assert estimated[name] == exact[name] | {
            "roc_auc": pytest.approx(expected_auc, abs=0.004)
        }


def test_approximate_roc_auc_matches_sql_on_prediction_log(spark, messy_dir):
    from_clause = "FROM model_predictions WHERE probability IS NOT NULL"
    exact = run_sql(
        messy_dir,
        features_sql.roc_auc_sql(from_clause, "run_id, model, fold", "probability"),
    )
    expected = {tuple(row.values())[:5]: row["roc_auc"] for row in exact.to_pylist()}
    estimated = {
        row[:5]: row.roc_auc
        for row in evaluation.approx_roc_auc(spark, messy_dir).collect()
    }
    assert estimated == pytest.approx(expected, abs=0.004)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, messy_dir):
    users = features.user_features(spark, messy_dir).toArrow()
    percentiles = features.approx_feature_quantiles(spark, messy_dir).collect()
    assert len(percentiles) == 36 * 99
    for feature, pct, value in percentiles:
        values = users[feature].to_numpy()
        tolerance = 0.0005 + 1 / len(users)
        assert value in values
        assert (
            np.mean(values < value) - tolerance
            <= pct / 100
            <= np.mean(values <= value) + tolerance
        )


def test_active_user_estimates_above_sketch_size_ignore_order_and_duplicates(spark):
    rng = np.random.default_rng(2)
    days = rng.choice([0, 1, 2, 7, 8, 35], 120_000)
    users = rng.integers(90_000, size=120_000)
    timestamps = np.datetime64("2025-01-01T12:00:00", "us") + days * np.timedelta64(
        1, "D"
    )
    events = make_df_from_arrays(
        spark, user_id=users.astype(str), event_timestamp=timestamps.astype(str)
    ).withColumn("event_timestamp", F.col("event_timestamp").cast("timestamp_ntz"))
    estimates = collect_by_key(sketches.active_users(events), "event_date")

    assert len(estimates) == 6
    for day in np.unique(days).tolist():
        row = estimates[date(2025, 1, 1) + timedelta(day)]
        assert row["event_rows"] == np.sum(days == day)
        for window_days in (1, 7, 30):
            distinct_count = len(
                np.unique(users[(days <= day) & (days > day - window_days)])
            )
            assert row[f"users_{window_days}d"] == pytest.approx(
                distinct_count, rel=0.03
            )
    with_duplicates = collect_by_key(
        sketches.active_users(events.union(events).repartition(3)), "event_date"
    )
    assert with_duplicates == {
        day: row | {"event_rows": 2 * row["event_rows"]}
        for day, row in estimates.items()
    }


def test_active_user_estimates_are_exact_for_small_table_and_include_empty_id(
    spark, messy_dir
):
    daily_sql = "SELECT event_timestamp::DATE, count(DISTINCT user_id) FROM event_log WHERE user_id IS NOT NULL GROUP BY 1"
    expected = {
        day: count
        for day, count in zip(*run_sql(messy_dir, daily_sql).to_pydict().values())
        if day
    }
    assert (
        dict(
            features.approx_active_users(spark, messy_dir)
            .select("event_date", "users_1d")
            .collect()
        )
        == expected
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    head_counts = {"kiosk": 100_000, "": 1_500, "just under": 1_199}
    tail = np.arange(300_000 - sum(head_counts.values())).astype(str)
    head = np.repeat(list(head_counts), list(head_counts.values()))
    pages = np.random.default_rng(3).permutation(np.concatenate([head, tail]))
    actual = dict(
        sketches.find_heavy_hitters(make_df_from_arrays(spark, page=pages), ["page"])
        .drop("field")
        .collect()
    )
    assert actual == pytest.approx({"kiosk": 100_000, "": 1_500}, abs=150)


def test_event_log_heavy_hitters_match_exact_counts(spark, messy_dir):
    actual = collect_records(features.approx_heavy_hitters(spark, messy_dir))
    for field in ("user_id", "page"):
        counts = Counter(
            run_sql(messy_dir, f"SELECT {field} FROM event_log")[field]
            .drop_null()
            .to_pylist()
        )
        expected = {
            value: count
            for value, count in counts.items()
            if count >= 0.0045 * counts.total()
        }
        assert {
            row["value"]: row["estimated_rows"]
            for row in actual
            if row["field"] == field
        } == expected


def test_boundary_probabilities_map_to_lower_risk_tier(spark):
    expected = [
        (0.0, "low"),
        (0.3, "low"),
        (0.30001, "medium"),
        (0.6, "medium"),
        (0.8, "high"),
        (1.0, "critical"),
    ]
    expected += [(invalid, "unknown") for invalid in (None, float("nan"), -0.1, 1.1)]
    cases = create_local_dataframe(
        spark, expected, "probability double, expected string"
    )
    assert cases.where(
        ~RISK_TIERS.of(F.col("probability")).eqNullSafe(F.col("expected"))
    ).isEmpty()
    assert (
        cases.where(
            RiskTiers(("stay", "go"), (0.6,)).of(F.col("probability")) == "go"
        ).count()
        == 2
    )
    with pytest.raises(ValueError, match="ascend"):
        RiskTiers(("a", "b", "c"), (0.6, 0.3))
