"""Point-in-time churn labels built from account history, so that no future data leaks into training rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, LABEL_DAYS, USER
from ebbtide.functions.sql import identifier
from ebbtide.functions.tiers import encode_subscription
from ebbtide.operators.features import CATEGORIES, Categories, join_accounts
from ebbtide.operators.frames import deduplicate_by_key
from ebbtide.operators.periods import build_feature_snapshots


def get_effective_changes(history: DataFrame) -> DataFrame:
    """Deduplicate changes by user and timestamp, keeping the highest ``change_id`` and dropping null keys."""
    return deduplicate_by_key(
        history.dropna(subset=[USER, "changed_at"]),
        [USER, "changed_at"],
        [F.desc("change_id")],
    )


def get_active_accounts(
    history: DataFrame,
    cutoffs: Sequence[date],
    label_days: int = LABEL_DAYS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the accounts that exist and are not churned at each ``cutoff``, with their tier and ``churned_at``.

    ``churned_at`` is the first churn time within ``label_days`` of the cutoff, or null. For changes with the same
    timestamp, the highest ``change_id`` is used. If ``among`` (a DataFrame of users at these cutoffs) is given,
    its rows are filtered to active accounts and its columns are preserved.

    Each account is shuffled as a single row and only then evaluated at each cutoff.
    """
    _validate_label_days(label_days)
    cutoffs = sorted(set(cutoffs))
    timelines = _build_account_timelines(
        get_effective_changes(history), cutoffs, label_days
    )
    if among is None:
        user_cutoffs = timelines.withColumn("cutoff", F.explode(F.lit(cutoffs)))
        keep_cols = ["cutoff", USER]
    else:
        user_cutoffs = join_accounts(among, timelines, "inner")
        keep_cols = among.columns
    cutoff_position = F.array_position(F.lit(cutoffs), F.col("cutoff")).cast("int")
    churned_at = F.element_at("_departures", cutoff_position).alias("churned_at")
    return (
        user_cutoffs.withColumn(
            "_state", F.array_max(F.slice("_states", 1, cutoff_position))
        )
        .filter(F.isnotnull("_state") & ~F.col("_state")[LABEL].eqNullSafe(1))
        .select(*map(identifier, keep_cols), "_state.subscription_tier", churned_at)
    )


def _build_account_timelines(
    changes: DataFrame, cutoffs: Sequence[date], label_days: int
) -> DataFrame:
    """Aggregate changes into one row per user, with two mostly null arrays aligned with the ascending ``cutoffs``.

    ``_states`` holds the latest change since the previous cutoff, and ``_departures`` the first churn time in the
    label window. Map-side aggregation keeps frequently changing accounts from overloading a task.
    """
    change_date = F.col("changed_at").cast("date")
    state = F.struct("changed_at", "subscription_tier", LABEL)
    states, churn_times = [], []
    for prev_cutoff, cutoff in zip([None, *cutoffs], cutoffs):
        in_interval = (
            (change_date >= prev_cutoff) & (change_date < cutoff)
            if prev_cutoff
            else change_date < cutoff
        )
        churns_in_window = F.datediff(change_date, F.lit(cutoff)).between(
            0, label_days - 1
        ) & (F.col(LABEL) == 1)
        states.append(F.max(F.when(in_interval, state)))
        churn_times.append(F.min(F.when(churns_in_window, F.col("changed_at"))))
    return changes.groupBy(USER).agg(
        F.array(*states).alias("_states"), F.array(*churn_times).alias("_departures")
    )


def _validate_label_days(label_days: int) -> None:
    if label_days < 1:
        raise ValueError(f"A label needs at least one day, not {label_days}")


def build_labelled_features(
    events: DataFrame,
    history: DataFrame,
    cutoffs: Sequence[date],
    label_days: int = LABEL_DAYS,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Build features for the accounts active at each cutoff, labelled by whether they churn within ``label_days``.

    Snapshots are already partitioned by user, so joining the accounts as one row per user avoids reshuffling them.
    """
    _validate_label_days(label_days)
    active = get_active_accounts(
        history,
        cutoffs,
        label_days,
        among=build_feature_snapshots(events, cutoffs, categories),
    )
    return active.withColumns(
        {
            LABEL: F.isnotnull("churned_at").cast("int"),
            "subscription_tier_encoded": encode_subscription(
                F.col("subscription_tier")
            ),
        }
    )
