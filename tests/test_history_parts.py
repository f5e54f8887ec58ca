"""Splitting skewed users' event histories into parts gives the same summaries as aggregating them unsplit."""

import pytest

from ebbtide.operators.features import summarize_events
from ebbtide.plans import tables
from tests.plan_metrics import output_row_counts
from tests.support import (
    assert_same_rows,
    make_event,
    make_events_df,
    make_skewed_events_df,
)


def test_aggregations_avoid_per_page_rows_for_unskewed_users(spark):
    rows = [make_event(user_id=f"u{i % 5}", page=f"/{i}") for i in range(500)]
    assert (
        max(
            output_row_counts(
                summarize_events(make_events_df(spark, rows).repartition(2)),
                "Aggregate",
            )
        )
        <= 2 * 5
    )


def test_split_and_unsplit_histories_produce_same_summaries(
    spark, messy_dir, monkeypatch
):
    events = tables.table(spark, messy_dir, "event_log").selectExpr(
        "*", "weekofyear(drop_date) AS week"
    )
    variants = {}, {"by": ["week"]}, {"slice_by": "week"}
    unsplit_summaries = [
        summarize_events(events, **variant).toArrow() for variant in variants
    ]
    monkeypatch.setattr("ebbtide.operators.features._MAX_PART_EVENTS", 10)
    monkeypatch.setattr("ebbtide.operators.features._MIN_SPLIT_PARTS", 3)
    for variant, expected in zip(variants, unsplit_summaries):
        assert_same_rows(summarize_events(events, **variant), expected)


@pytest.mark.usefixtures("short_parts")
@pytest.mark.parametrize("busy_events, tasks", [(0, 10), (20, 12)])
def test_partition_count_scales_with_event_count_beyond_session_default(
    spark, monkeypatch, busy_events, tasks
):
    monkeypatch.setattr("ebbtide.operators.frames._TASK_ROWS", 10, raising=False)
    assert (
        summarize_events(
            make_skewed_events_df(spark, 100, busy_events)
        ).rdd.getNumPartitions()
        == tasks
    )


@pytest.mark.usefixtures("short_parts")
def test_partial_summaries_are_merged_only_for_skewed_users(spark):
    summaries = summarize_events(make_skewed_events_df(spark, 100, 20))
    assert max(output_row_counts(summaries, "Aggregate")) < 100
    assert sorted(
        (row.total_events, row.unique_pages) for row in summaries.collect()
    ) == [(1, 1)] * 100 + [(20, 5)]
