"""Tests for the preprocessing of streaming rows before state store lookups."""

from ebbtide.operators.features import explode_observations
from ebbtide.runtime import session_setting
from ebbtide.streaming.repeats import deduplicate_stream
from ebbtide.streaming.users import stream_user_summaries
from tests.plan_metrics import output_row_counts
from tests.support import make_event, make_events_df


def test_deduplicates_each_partition_across_arrow_batches(spark):
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "10"):
        df = spark.range(0, 1000, 1, 2).selectExpr("id % 50 AS key")
        assert output_row_counts(deduplicate_stream(df), "MapInArrow") == [2 * 50]


def test_observation_keys_have_bounded_length_and_preserve_distinct_counts(spark):
    pages = ["", "mobile", "/" * 63, "/" * 64, "/" * 5000, "/" * 5000 + "a"]
    events_df = make_events_df(
        spark, [make_event(page=page) for page in [*pages, *pages, None]]
    )
    assert (
        max(len(row.sighting) for row in explode_observations(events_df).collect())
        <= 65
    )
    assert stream_user_summaries(events_df).select(
        "unique_pages", "unique_devices", "days_active"
    ).first() == (6, 1, 1)
