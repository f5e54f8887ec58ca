"""Tests for the distinct observations stored by a feature refresh."""

import hashlib

from ebbtide.operators.features import (
    get_distinct_observations,
    compute_partial_summaries,
)
from ebbtide.runtime import stage
from tests.plan_metrics import count_shuffled_rows
from tests.support import make_event, make_events_df


def test_each_value_is_hashed_once_and_only_split_histories_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr("ebbtide.operators.features._MAX_PART_EVENTS", 50)
    monkeypatch.setattr("ebbtide.operators.features._MIN_SPLIT_PARTS", 2)
    rows = [make_event(user_id="busy", event_id=str(i)) for i in range(60)]
    rows += [make_event(page=f"/{i % 20}") for i in range(40)]
    observations = get_distinct_observations(
        stage(compute_partial_summaries(make_events_df(spark, rows)))
    )
    assert 3 <= count_shuffled_rows(observations) <= 2 * 3

    digests = [bytes(row.sighting) for row in observations.collect()]
    assert len(digests) == len(set(digests)) == 3 + 22
    assert hashlib.sha256(b'["u","seen_date","2025-03-10"]').digest()[:16] in digests
