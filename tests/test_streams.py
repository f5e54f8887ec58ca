import json
import random
from datetime import datetime, timedelta
from itertools import pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from ebbtide.operators.features import build_user_features
from ebbtide.sources.events import (
    read_event_table,
    stream_delivery_lines,
    stream_event_table,
)
from ebbtide.sources.files import CommitLog
from ebbtide.sources.keyed_table import read_table
from ebbtide.streaming.activity import (
    hourly_activity_writer,
    subscription_activity_writer,
)
from ebbtide.streaming.events import ingest_writer
from ebbtide.streaming.inactivity import inactivity_writer, read_inactivity_periods
from ebbtide.streaming.running import run_stream
from ebbtide.streaming.users import feature_writer
from tests.support import (
    make_accounts_df,
    assert_same_rows,
    write_raw_events,
    make_event,
    make_events_df,
    stopped_at,
)


class StreamHarness:
    """Provide a landing directory, a stream that reads it, and output table and checkpoint paths."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.landing, self.table, self.checkpoint = (
            str(base_dir / name) for name in ("in", "table", "checkpoint")
        )
        (base_dir / "in").mkdir()
        self.events = stream_event_table(spark, self.landing)

    def run(self, writer, rows=()):
        if rows:
            make_events_df(self.spark, rows).coalesce(1).write.parquet(
                self.landing, "append"
            )
        return run_stream(self.spark, writer, self.checkpoint)

    def stop_after_the_table_commits(self, writer, rows):
        """Simulate a failure after the batch is committed to the table but before it is checkpointed."""
        original_record = CommitLog.record

        def record_then_fail(commit_log, state):
            original_record(commit_log, state)
            raise RuntimeError("stopped by the test")

        with patch.object(CommitLog, "record", record_then_fail), pytest.raises(
            StreamingQueryException
        ):
            self.run(writer, rows)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ingest_reports_batch_metrics_resumes_and_feeds_downstream_queries(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    table_path = str(tmp_path / "events")
    checkpoint_dir = str(tmp_path / "checkpoint")
    valid_line = json.dumps(
        {"event_id": "a", "user_id": "u", "timestamp": "2025-04-01T10:20:30"}
    )
    write_raw_events(raw_dir, "2025-04-01", [valid_line, "{}"])
    writer = ingest_writer(stream_delivery_lines(spark, str(raw_dir)), table_path)

    (report,) = run_stream(spark, writer, checkpoint_dir)
    assert report == {
        "batch": 0,
        "event_rows": 2,
        "null_event_id": 1,
        "null_user_id": 1,
    }
    assert run_stream(spark, writer, checkpoint_dir) == []
    write_raw_events(raw_dir, "2025-04-02", [valid_line])
    (report,) = run_stream(spark, writer, checkpoint_dir)
    assert report == {
        "batch": 1,
        "event_rows": 1,
        "null_event_id": 0,
        "null_user_id": 0,
    }
    assert read_event_table(spark, table_path).count() == 3

    hourly_path = str(tmp_path / "hourly")
    run_stream(
        spark,
        hourly_activity_writer(stream_event_table(spark, table_path), hourly_path),
        str(tmp_path / "downstream"),
    )
    assert read_table(spark, hourly_path).collect() == [
        (datetime(2025, 4, 1, 10), None, 2, 0, 0.0)
    ]


def test_feature_stream_recovers_from_failures_before_and_after_commit(spark, feed):
    accounts_df = make_accounts_df(spark, [("u", None, "basic", None, 1)])
    as_of = datetime(2025, 4, 1)
    batches = [
        [make_event(), make_event(user_id="v")],
        [make_event(page="/b")],
        [make_event(page="/b"), make_event(page="/c")],
        [make_event()],
    ]
    writer = feature_writer(feed.events, accounts_df, feed.table, as_of)

    feed.run(writer, batches[0])
    with stopped_at(CommitLog, "record"):
        feed.run(writer, batches[1])
    feed.stop_after_the_table_commits(writer, batches[2])
    feed.run(writer, batches[3])

    expected_df = build_user_features(
        make_events_df(spark, sum(batches, [])), accounts_df, as_of
    )
    assert_same_rows(read_table(spark, feed.table), expected_df)


def test_batch_replay_is_idempotent(spark, feed):
    writer = subscription_activity_writer(
        feed.events, make_accounts_df(spark), feed.table
    )
    feed.stop_after_the_table_commits(writer, [make_event(), make_event()])
    feed.run(writer, [make_event(), make_event(user_id="v")])
    assert read_table(spark, feed.table).select(
        "event_rows", "unmatched_rows", "active_users"
    ).collect() == [(4, 4, 2)]


def test_table_rejects_stream_with_different_checkpoint(spark, feed, tmp_path):
    writer = hourly_activity_writer(feed.events, feed.table)
    feed.run(writer, [make_event()])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream(spark, writer, str(tmp_path / "fresh"))


def test_stream_uses_disk_backed_state_store_without_changing_session_config(
    spark, feed, tmp_path
):
    feed.run(hourly_activity_writer(feed.events, feed.table), [make_event()])
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_inactivity_periods_match_reference_with_out_of_order_events(spark, feed):
    rng = random.Random(1)
    start = datetime(2025, 1, 1)
    min_gap = timedelta(days=5)
    visits = [
        (f"u{rng.randrange(40)}", start + timedelta(hours=12 * rng.randrange(120)))
        for _ in range(450)
    ]
    writer = inactivity_writer(feed.events, feed.table, min_gap.days)
    for batch in range(3):
        feed.run(
            writer,
            [
                make_event(user_id=user_id, event_timestamp=ts)
                for user_id, ts in visits[batch::3]
            ],
        )

    for as_of in (start + timedelta(days=31), start + timedelta(days=70)):
        expected = set()
        for user_id in {user_id for user_id, _ in visits}:
            timestamps = sorted(
                {
                    ts
                    for visit_user_id, ts in visits
                    if visit_user_id == user_id and ts < as_of
                }
            )
            for gap_start, gap_end in pairwise([*timestamps, None]):
                if (gap_end or as_of) - gap_start >= min_gap:
                    expected.add(
                        (
                            user_id,
                            gap_start,
                            gap_end,
                            ((gap_end or as_of) - gap_start).days,
                        )
                    )
        periods = read_inactivity_periods(spark, feed.table, as_of).collect()
        assert len(periods) == len(expected)
        assert set(map(tuple, periods)) == expected
