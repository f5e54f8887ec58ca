import math
from datetime import date, datetime

import pytest

from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.retention import (
    compute_account_lifetimes,
    compute_activity_cohorts,
    compute_survival_curves,
)

HISTORY_SCHEMA = "change_id long, user_id string, changed_at timestamp_ntz, subscription_tier string, churned int"


def march_timestamp(day, hour=0):
    return datetime(2025, 3, day, hour)


def test_survival_curves_count_first_churn_and_censor_retained_accounts(spark):
    changes = [
        *[
            (user, march_timestamp(1), "free", 0)
            for user in ("early", "back", "corrected", "later")
        ],
        ("early", march_timestamp(3, 23), "free", 1),
        *[
            ("back", march_timestamp(day), "basic", churned)
            for day, churned in [(6, 1), (7, 0), (9, 1)]
        ],
        *[("corrected", march_timestamp(4), "free", churned) for churned in (1, 0)],
        ("later", march_timestamp(11), "free", 1),
        ("new", march_timestamp(9), "free", None),
        ("gone", march_timestamp(2), None, 1),
        ("future", march_timestamp(12), "free", 0),
        ("undated", None, "free", 1),
        (None, march_timestamp(1), "free", 1),
    ]
    history = create_local_dataframe(
        spark,
        [(change_id, *change) for change_id, change in enumerate(changes)],
        HISTORY_SCHEMA,
    )
    actual = {
        row[:2]: row[2:]
        for row in compute_survival_curves(
            compute_account_lifetimes(history, march_timestamp(11))
        ).collect()
    }
    std_error = 8 / 15 * math.sqrt(1 / 20 + 1 / 6)
    assert actual == {
        ("free", 2): pytest.approx((1, 1, 5, 4 / 5, 4 / 5 * math.sqrt(1 / 20))),
        ("free", 5): pytest.approx((1, 0, 3, 8 / 15, std_error)),
        ("free", 10): pytest.approx((0, 2, 2, 8 / 15, std_error)),
        (None, 0): (1, 0, 1, 0.0, None),
    }
    assert compute_survival_curves(
        compute_account_lifetimes(history.limit(0), march_timestamp(11))
    ).isEmpty()


def test_cohorts_start_on_monday_and_count_distinct_users_per_week(spark):
    rows = [("ann", march_timestamp(day, 23)) for day in (3, 9, 9, 10, 24)] + [
        ("bob", march_timestamp(9)),
        ("cat", march_timestamp(10)),
    ]
    rows += [("cat", march_timestamp(31)), ("dan", None), (None, march_timestamp(3))]
    events = create_local_dataframe(
        spark, rows, "user_id string, event_timestamp timestamp_ntz"
    )
    assert sorted(
        map(tuple, compute_activity_cohorts(events, march_timestamp(31)).collect())
    ) == [
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 1, 1, 2, 0.5),
        (date(2025, 3, 3), 3, 1, 2, 0.5),
        (date(2025, 3, 10), 0, 1, 1, 1.0),
    ]
