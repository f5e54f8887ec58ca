from datetime import date, datetime, timedelta

import pytest
from ebbtide.operators.feature_checks import feature_auc, feature_drift, feature_summary
from ebbtide.operators.features import (
    Categories,
    discover_categories,
    build_feature_matrix,
    build_user_features,
)
from ebbtide.operators.periods import Period
from tests.support import (
    make_accounts_df,
    collect_by_key,
    make_null_event,
    make_event,
    make_events_df,
    collect_records,
)

AS_OF = datetime(2025, 4, 1)


def test_user_features_match_hand_computed_values(spark):
    fields = (
        "event_type",
        "page",
        "device",
        "channel",
        "session_duration_s",
        "pages_viewed",
        "revenue",
    )
    visits = {
        datetime(2025, 2, 27, 22): ("search", "/find", "tablet", "social", 40, 1, 0.0),
        datetime(2025, 3, 2, 6): ("review", "/kettle", "tablet", "email", 300, 4, 0.0),
        datetime(2025, 3, 2, 8): (
            "purchase",
            "/kettle",
            "kiosk",
            "email",
            None,
            7,
            34.5,
        ),
        datetime(2025, 3, 20, 12): ("review", "/returns", None, "email", 20, 2, -10.0),
    }
    rows = [
        make_event(user_id="shopper", event_timestamp=ts, **dict(zip(fields, visit)))
        for ts, visit in visits.items()
    ]
    events = make_events_df(
        spark,
        [*rows, make_event(user_id="passer-by", event_type="search", channel="social")],
    )
    accounts = make_accounts_df(
        spark,
        [("shopper", None, "basic", None, 1), ("silent", None, "premium", None, 0)],
    )
    users = collect_by_key(
        build_user_features(events, accounts, AS_OF, discover_categories(events))
    )

    expected = {
        "user_id": "shopper",
        "total_events": 4,
        "unique_pages": 3,
        "unique_devices": 2,
        "total_revenue": 24.5,
        "avg_session_duration": 120.0,
        "max_session_duration": 300,
        "avg_pages_per_session": 3.5,
        "days_active": 3,
        **{"count_purchase": 1, "count_review": 2, "count_search": 1},
        **{"ratio_purchase": 0.25, "ratio_review": 0.5, "ratio_search": 0.25},
        "purchase_rate": 0.25,
        "channel_email": 3,
        "channel_social": 1,
        "avg_hour": 12.0,
        "std_hour": pytest.approx(((10**2 + 6**2 + 4**2) / 3) ** 0.5),
        "tenure_days": 20,
        "recency_days": 11,
        "subscription_tier": "basic",
        "churned": 1,
        "subscription_tier_encoded": 1,
    }
    assert list(users["shopper"].items()) == list(expected.items())
    assert users.keys() == {"shopper", "passer-by"}
    assert [
        users["passer-by"][name] for name in ("ratio_search", "std_hour", "churned")
    ] == [1.0, 0.0, 0]


def test_days_active_counts_distinct_dates_over_long_history(spark):
    timestamps = [
        datetime(1969, 9, 1, hour) + timedelta(offset)
        for offset in range(300)
        for hour in (0, 23)
    ]
    events = make_events_df(
        spark, [make_event(event_timestamp=ts) for ts in timestamps]
    )
    assert (
        build_user_features(events, make_accounts_df(spark), AS_OF).first().days_active
        == 300
    )


def test_missing_values_and_day_boundaries(spark):
    rows = [
        make_event(user_id=None),
        make_null_event(user_id="blank"),
        make_event(user_id="half typed", event_type="purchase", revenue=float("nan")),
        make_event(user_id="half typed", event_type=None, revenue=-2.0),
        make_event(user_id="unlisted", event_type="discount_used"),
        make_event(user_id="unlisted", event_type="click"),
        make_event(user_id="unlisted", event_type="click", event_id=None),
        make_event(user_id="night owl", event_timestamp=datetime(2025, 3, 31, 23)),
        make_event(user_id="night owl", event_timestamp=datetime(2025, 4, 1, 1)),
    ]
    users = collect_by_key(
        build_user_features(make_events_df(spark, rows), make_accounts_df(spark), AS_OF)
    )

    assert users.keys() == {"blank", "half typed", "unlisted", "night owl"}
    assert set(users["blank"].values()) == {"blank", 0, None}
    assert [
        users["half typed"][name]
        for name in ("total_events", "purchase_rate", "total_revenue")
    ] == [2, 1.0, -2.0]
    assert (users["unlisted"]["count_click"], users["unlisted"]["ratio_click"]) == (
        1,
        0.5,
    )
    assert [
        users["night owl"][name]
        for name in ("days_active", "tenure_days", "recency_days")
    ] == [2, 0, -1]


def test_category_discovery_keeps_purchase_rate_and_enforces_max_categories(spark):
    rows = [
        make_event(event_type="discount_used", channel="Paid Search"),
        make_event(user_id=None, event_type="purchase"),
    ]
    events = make_events_df(spark, rows)
    (user,) = collect_records(
        build_user_features(
            events, make_accounts_df(spark), AS_OF, discover_categories(events)
        )
    )
    assert (user["ratio_discount_used"], user["purchase_rate"]) == (1.0, 0.0)
    assert "count_purchase" not in user
    assert Categories.counted_by(list(user)) == Categories(
        ("discount_used",), ("Paid Search",)
    )
    with pytest.raises(ValueError, match="more than 1 event types"):
        discover_categories(events, max_categories=1)


def test_feature_drift_for_identical_and_empty_periods(spark):
    events = make_events_df(
        spark, [make_event(user_id="a"), make_event(user_id="b", revenue=3.0)]
    )
    march = Period(datetime(2025, 3, 1), AS_OF)
    may = Period(datetime(2025, 5, 1), datetime(2025, 6, 1))
    assert {
        row["ks"] for row in collect_records(feature_drift(events, march, march))
    } == {0.0}
    revenue_drift = collect_by_key(feature_drift(events, march, may), "feature")[
        "total_revenue"
    ]
    assert list(revenue_drift.values()) == ["total_revenue", 2, 0, 1.5, None, None]


def test_feature_checks_report_every_feature_for_empty_input(spark):
    empty_features = build_user_features(
        make_events_df(spark, []), make_accounts_df(spark), AS_OF
    )
    assert [
        (row["users"], row["mean_value"])
        for row in collect_records(feature_summary(empty_features))
    ] == [(0, None)] * 36
    assert [
        (row["positives"], row["auc"])
        for row in collect_records(feature_auc(empty_features))
    ] == [(0, None)] * 36
