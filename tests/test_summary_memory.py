"""Tests that aggregation tasks buffer events in a single sort without also holding summaries in memory."""

from datetime import date, datetime
from hashlib import sha256

import pytest

from ebbtide.operators.features import CATEGORIES, Categories, compute_partial_summaries
from ebbtide.operators.periods import build_previous_and_current_features
from ebbtide.runtime import session_setting
from tests.plan_metrics import executed_plan_nodes, blocking_operator_names
from tests.support import make_event, make_events_df, make_skewed_events_df

THEN = datetime(2025, 3, 25)
NOW = datetime(2025, 4, 1)


@pytest.mark.usefixtures("short_parts")
@pytest.mark.parametrize("busy_events", [0, 20])
def test_partial_summaries_use_single_sort(spark, busy_events):
    summaries_df = compute_partial_summaries(
        make_skewed_events_df(spark, 300, busy_events)
    )
    assert blocking_operator_names(summaries_df) == ["Sort"]
    assert sum(row.total_events for row in summaries_df.collect()) == 300 + busy_events


def test_categories_do_not_add_columns_to_sort(spark):
    def get_sort_column_counts(categories):
        nodes = executed_plan_nodes(
            compute_partial_summaries(make_skewed_events_df(spark, 5, 0), categories)
        )
        return [node.output().size() for node in nodes if node.nodeName() == "Sort"]

    (baseline_count,) = get_sort_column_counts(Categories((), ()))
    assert get_sort_column_counts(CATEGORIES) == [baseline_count]


def test_summaries_sliced_by_date_share_single_sort(spark):
    earlier = date(2025, 3, 10)
    later = date(2025, 3, 28)
    visits = [
        (later, "/new"),
        (earlier, "/start"),
        (later, "/start"),
        (later, "/START"),
    ]
    rows = [
        make_event(user_id=user_id, drop_date=day, page=page)
        for day, page in visits
        for user_id in ("u", "U")
    ]
    summaries_df = compute_partial_summaries(
        make_events_df(spark, rows), slice_by="drop_date"
    )
    assert blocking_operator_names(summaries_df) == ["Sort"]
    assert sorted(
        (row.user_id, row.drop_date, sorted(row.seen_page))
        for row in summaries_df.collect()
    ) == [
        (user_id, day, pages)
        for user_id in "Uu"
        for day, pages in [(earlier, ["/start"]), (later, ["/START", "/new"])]
    ]


@pytest.mark.parametrize("field", ["page", "device"])
def test_longer_strings_do_not_increase_shuffle_size(spark, field):
    def measure_uncompressed_shuffle_bytes(length):
        events_df = make_events_df(
            spark, [make_event(**{field: str(i).zfill(length)}) for i in range(20)]
        )
        nodes = executed_plan_nodes(
            build_previous_and_current_features(events_df, THEN, NOW)
        )
        return sum(
            node.metrics().apply("dataSize").value()
            for node in nodes
            if node.nodeName() == "Exchange"
        )

    assert (
        measure_uncompressed_shuffle_bytes(8000)
        == measure_uncompressed_shuffle_bytes(100)
        > 0
    )


@pytest.mark.usefixtures("short_parts")
@pytest.mark.parametrize("copies", [1, 5])
def test_distinct_counts_of_long_strings_are_exact_for_split_and_unsplit_histories(
    spark, copies
):
    text = "/" + "é" * 4000
    earlier = [(date(2025, 3, 10), value) for value in (text, f"{text}a", "", None)]
    later = [
        (date(2025, 3, 28), value)
        for value in (text, f"{text}A", sha256(text.encode()).hexdigest())
    ]
    rows = [
        make_event(event_id=f"e{i}", drop_date=day, page=value, device=value)
        for i, (day, value) in enumerate((earlier + later) * copies)
    ]
    features = build_previous_and_current_features(
        make_events_df(spark, rows), THEN, NOW
    ).collect()
    assert sorted(
        (row.cutoff, row.unique_pages, row.unique_devices) for row in features
    ) == [(THEN, 3, 3), (NOW, 5, 5)]


@pytest.mark.usefixtures("short_parts")
@pytest.mark.parametrize("busy_events", [0, 20])
def test_highly_compressible_partitions_are_not_over_coalesced(
    spark, monkeypatch, busy_events
):
    monkeypatch.setattr("ebbtide.operators.frames._TASK_ROWS", 10)
    min_partitions = spark.sparkContext.defaultParallelism + 2
    events_df = make_skewed_events_df(
        spark, 10 * min_partitions - busy_events, busy_events
    )
    with session_setting(
        spark, "spark.sql.shuffle.partitions", str(2 * min_partitions)
    ):
        assert (
            build_previous_and_current_features(
                events_df, THEN, NOW
            ).rdd.getNumPartitions()
            == 2 * min_partitions
        )
