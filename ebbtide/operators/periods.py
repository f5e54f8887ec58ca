"""Time-bounded features: trailing periods and point-in-time snapshots."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.functions.times import timestamp_literal
from ebbtide.operators.features import (
    CATEGORIES,
    Categories,
    compute_behaviour_features,
    compute_cumulative_summaries,
    summarize_events,
)
from ebbtide.runtime import stage


@dataclass(frozen=True)
class Period:
    """A time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    def __post_init__(self):
        if self.start >= self.end:
            raise ValueError(
                f"A period must end after it starts, not run from {self.start} to {self.end}"
            )

    @classmethod
    def trailing(cls, days: int, end: datetime) -> Period:
        return cls(end - timedelta(days), end)

    def has_event(self) -> Column:
        event_time = F.col("event_timestamp")
        return (event_time >= timestamp_literal(self.start)) & (
            event_time < timestamp_literal(self.end)
        )

    def has_event_date(self) -> Column:
        """Return the partition filter corresponding to ``has_event``."""
        inclusive_end = self.end - timedelta(microseconds=1)
        return F.col("event_date").between(self.start.date(), inclusive_end.date())


def build_feature_snapshots(
    events: DataFrame,
    cutoffs: Sequence[date],
    categories: Categories = CATEGORIES,
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Build behaviour features as of the start of each cutoff date, from events that occurred and arrived before it."""
    if not cutoffs:
        raise ValueError("At least one cutoff is needed")
    cutoffs = sorted(set(cutoffs))
    eligible = events.filter(
        (F.col("event_timestamp") < timestamp_literal(cutoffs[-1]))
        & (F.col("drop_date") < cutoffs[-1])
    )
    available_date = F.greatest(F.col("event_timestamp").cast("date"), "drop_date")
    first_cutoff = F.coalesce(
        *(F.when(available_date < cutoff, cutoff) for cutoff in cutoffs)
    )
    return _build_features_at_cutoffs(
        eligible, first_cutoff, F.lit(cutoffs), categories, materialize
    )


def build_previous_and_current_features(
    events: DataFrame,
    previous: datetime,
    current: datetime,
    categories: Categories = CATEGORIES,
) -> DataFrame:
    """Build behaviour features at two ``cutoff`` timestamps.

    The ``previous`` snapshot uses events delivered before that day; the ``current`` snapshot uses all events.
    """
    if previous >= current:
        raise ValueError(f"{previous} is not before {current}")
    first_cutoff = F.when(
        F.col("drop_date") < previous.date(), timestamp_literal(previous)
    ).otherwise(timestamp_literal(current))
    return _build_features_at_cutoffs(
        events,
        first_cutoff,
        F.array(timestamp_literal(previous), timestamp_literal(current)),
        categories,
    )


def _build_features_at_cutoffs(
    events: DataFrame,
    first_cutoff: Column,
    cutoffs: Column,
    categories: Categories,
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Aggregate each event once, at its first cutoff, and build features from cumulative per-user summaries.

    A cumulative summary is valid until the user's next increment. It is exploded to the cutoffs it covers only after
    the last shuffle.
    """
    increments = summarize_events(
        events.withColumn("cutoff", first_cutoff),
        categories,
        slice_by="cutoff",
        store=materialize,
    )
    valid_until = F.lead("cutoff").over(Window.partitionBy(USER).orderBy("cutoff"))
    cumulative = compute_cumulative_summaries(increments, "cutoff").withColumn(
        "_until", valid_until
    )
    covered_cutoffs = F.filter(
        cutoffs,
        lambda c: (c >= F.col("cutoff")) & (F.isnull("_until") | (c < F.col("_until"))),
    )
    summaries = cumulative.withColumn("cutoff", F.explode(covered_cutoffs))
    return compute_behaviour_features(
        summaries, F.col("cutoff").cast("timestamp_ntz"), categories, ["cutoff"]
    )
