"""The number of shuffled account history rows does not grow with the number of cutoffs."""

from datetime import date, datetime, timedelta

import pytest

from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.labels import build_labelled_features, get_active_accounts
from tests.plan_metrics import count_shuffled_rows
from tests.support import make_event, make_events_df

CUTOFFS = [date(2025, 3, 17) + timedelta(weeks=week) for week in range(8)]


def make_history_df(spark, changes):
    schema = "change_id bigint, user_id string, changed_at timestamp_ntz, subscription_tier string, churned int"
    return create_local_dataframe(
        spark,
        [(change_id, *change) for change_id, change in enumerate(changes)],
        schema,
    )


@pytest.mark.usefixtures("many_partitions")
def test_shuffled_row_count_is_independent_of_cutoff_count(spark):
    users = [f"u{i}" for i in range(20)]
    events = make_events_df(spark, [make_event(user_id=user) for user in users])
    history = make_history_df(
        spark, [(user, datetime(2025, 1, 1), "basic", 0) for user in users]
    )
    single_cutoff_df, all_cutoffs_df = (
        build_labelled_features(events, history, cutoffs)
        for cutoffs in (CUTOFFS[:1], CUTOFFS)
    )
    assert count_shuffled_rows(all_cutoffs_df) == count_shuffled_rows(single_cutoff_df)
    assert len(all_cutoffs_df.collect()) == len(users) * len(CUTOFFS)


def test_account_state_carries_forward_and_churn_labels_every_cutoff_within_horizon(
    spark,
):
    first_churn_at = datetime(2025, 4, 10)
    second_churn_at = datetime(2025, 5, 12)
    changes = [
        (datetime(2025, 3, 17), "free", 0),
        (datetime(2025, 4, 1), "free", 1),
        (datetime(2025, 4, 1), "premium", 0),
        (first_churn_at, "premium", 1),
        (datetime(2025, 4, 22), None, None),
        (second_churn_at, "basic", 1),
    ]
    history = make_history_df(spark, [("u", *change) for change in changes])
    events = make_events_df(
        spark, [make_event(user_id="u"), make_event(user_id="no account")]
    )
    cutoffs = [*reversed(CUTOFFS), CUTOFFS[2]]
    for labelled in get_active_accounts(history, cutoffs, 14), build_labelled_features(
        events, history, cutoffs, 14
    ):
        assert sorted(
            labelled.select(
                "cutoff", "user_id", "subscription_tier", "churned_at"
            ).collect()
        ) == [
            (date(2025, 3, 24), "u", "free", None),
            (date(2025, 3, 31), "u", "free", first_churn_at),
            (date(2025, 4, 7), "u", "premium", first_churn_at),
            (date(2025, 4, 28), "u", None, None),
            (date(2025, 5, 5), "u", None, second_churn_at),
        ]
