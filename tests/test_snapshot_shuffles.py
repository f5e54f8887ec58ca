"""Tests that snapshots are forward-filled to later cutoffs only after their final shuffle."""

from datetime import date, datetime, timedelta

import pytest
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.labels import build_labelled_features
from ebbtide.operators.periods import build_feature_snapshots
from tests.plan_metrics import count_shuffled_rows
from tests.support import make_event, make_events_df, make_skewed_events_df


@pytest.mark.usefixtures("many_partitions")
def test_cutoffs_without_new_events_do_not_shuffle_extra_feature_rows(spark):
    user_ids = [f"u{i}" for i in range(20)]
    events_df = make_events_df(
        spark, [make_event(user_id=user_id) for user_id in user_ids]
    )
    history_df = create_local_dataframe(
        spark,
        [
            (change_id, user_id, datetime(2025, 1, 1), "basic", 0)
            for change_id, user_id in enumerate(user_ids)
        ],
        "change_id bigint, user_id string, changed_at timestamp_ntz, subscription_tier string, churned int",
    )
    cutoffs = [date(2025, 3, 17) + timedelta(weeks=week) for week in range(8)]
    single_cutoff_count = count_shuffled_rows(
        build_feature_snapshots(events_df, cutoffs[:1]), min_columns=30
    )
    for snapshots_df in build_feature_snapshots(
        events_df, cutoffs
    ), build_labelled_features(events_df, history_df, cutoffs):
        assert count_shuffled_rows(snapshots_df, min_columns=30) == single_cutoff_count
        assert len(snapshots_df.collect()) == len(user_ids) * len(cutoffs)


@pytest.mark.usefixtures("many_partitions")
def test_labelling_does_not_shuffle_aggregated_snapshots(spark, monkeypatch):
    monkeypatch.setattr("ebbtide.operators.frames._TASK_ROWS", 3, raising=False)
    events_df = make_skewed_events_df(spark, 30, 0)
    history_df = events_df.selectExpr(
        "1L AS change_id",
        "user_id",
        "event_timestamp AS changed_at",
        "'basic' AS subscription_tier",
        "0 AS churned",
    )
    labelled_df = build_labelled_features(
        events_df, history_df, [date(2025, 3, 17), date(2025, 3, 24)]
    )
    assert count_shuffled_rows(labelled_df, min_columns=30) == 0
    assert len(labelled_df.collect()) == 2 * 30
