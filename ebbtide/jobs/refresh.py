"""Refresh the feature table incrementally, without rescanning the event history."""

from __future__ import annotations

import logging
import uuid
from dataclasses import astuple
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.operators.features import (
    CATEGORIES,
    DISTINCT_COUNTS,
    Categories,
    build_distinct_count_aggregates,
    get_distinct_observations,
    build_features_from_summaries,
    compute_partial_summaries,
    merge_summaries,
    finalize_summaries,
)
from ebbtide.runtime import Workspace, collect_at_most
from ebbtide.sources.events import MAX_DELIVERIES, read_event_files, read_event_table
from ebbtide.sources.files import Folder
from ebbtide.sources.key_sets import KeySet
from ebbtide.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


class FeatureState:
    """Per-user state for incremental refreshes: a summary, and the distinct pages, devices and dates observed.

    Observations are stored as rows rather than per-user sets, so a very active user does not produce one huge value.
    They are bucketed, with ``buckets`` fixed by the first load, so a refresh shuffles only its own observations.
    Each load's inputs are recorded in the same journal entry as the summaries, so nothing is lost or double-counted
    when a run is interrupted or retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Categories = CATEGORIES,
        buckets: int | None = None,
    ):
        self.spark = spark
        self._path = path
        self._categories = categories
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._summaries = KeyedTable(spark, f"{path}/summaries", [USER])

    def add(self, events: DataFrame, source: str = "events") -> list[date]:
        """Ingest the unprocessed deliveries in ``events`` and return their dates.

        A delivery is identified by source and ``drop_date``, and must be complete. Redelivery with a different row
        count raises an error, since new rows cannot be distinguished from processed ones. ``add_files`` has no such
        restriction.
        """
        metadata = self._notes()
        processed = metadata["deliveries"].get(source, {})
        row_counts = dict(
            collect_at_most(
                events.groupBy("drop_date").count(), MAX_DELIVERIES, "deliveries"
            )
        )
        if None in row_counts:
            raise ValueError(
                "Every event needs a drop_date to be taken in exactly once"
            )
        incoming = {day.isoformat(): count for day, count in row_counts.items()}
        if changed_dates := sorted(
            day for day, count in incoming.items() if processed.get(day, count) != count
        ):
            raise ValueError(
                f"These deliveries of {source} have changed since they were taken in: {changed_dates}"
            )

        new_dates = sorted(
            day for day in row_counts if day.isoformat() not in processed
        )
        if new_dates or not self._summaries.exists():
            metadata["deliveries"][source] = processed | incoming
            self._take_in(events.filter(F.col("drop_date").isin(new_dates)), metadata)
        return new_dates

    def add_files(self, events_path: str) -> list[str]:
        """Ingest new files from an append-only event table and return their paths. No other event files are opened."""
        metadata = self._notes()
        manifests = Folder(self.spark, f"{self._path}/files")
        processed_files = {
            path
            for name in metadata["file_lists"]
            for path in manifests.read(name).decode().splitlines()
        }
        current_files = set(read_event_table(self.spark, events_path).inputFiles())
        if processed_files - current_files:
            raise ValueError(
                f"{events_path} has been rewritten, not added to; start a new feature state"
            )

        new_files = sorted(current_files - processed_files)
        if new_files or not self._summaries.exists():
            metadata["file_lists"].append(f"{uuid.uuid4().hex}.txt")
            manifests.write(metadata["file_lists"][-1], "\n".join(new_files).encode())
            self._take_in(read_event_files(self.spark, new_files), metadata)
        return new_files

    def features(self, accounts: DataFrame, as_of: datetime) -> DataFrame:
        """Build features for all users from the events ingested so far."""
        return build_features_from_summaries(
            self._summaries.read(), accounts, as_of, self._categories
        )

    def _notes(self) -> dict:
        categories = [list(names) for names in astuple(self._categories)]
        defaults = {
            "deliveries": {},
            "file_lists": [],
            "sightings": [],
            "buckets": self._buckets,
        }
        metadata = defaults | {"categories": categories} | self._summaries.notes()
        if metadata["categories"] != categories:
            raise ValueError(
                f"The feature state at {self._path} counts other event types or channels"
            )
        return metadata

    def _take_in(self, events: DataFrame, metadata: dict) -> None:
        location = Folder(self.spark, f"{self._path}/sightings").absolute()
        seen_keys = KeySet(
            self.spark, location, "sighting", metadata["buckets"], metadata["sightings"]
        )
        with Workspace(self.spark, "refresh") as workspace:
            partials = workspace.stage(
                compute_partial_summaries(events, self._categories)
            )
            new_observations = seen_keys.unseen(
                get_distinct_observations(partials), workspace.stage, are_distinct=True
            )
            distinct_count_deltas = new_observations.groupBy(USER).agg(
                *build_distinct_count_aggregates()
            )
            totals = finalize_summaries(partials, events, self._categories).drop(
                *DISTINCT_COUNTS
            )
            updates_df = totals.join(distinct_count_deltas, USER, "left")
            if self._summaries.exists():
                existing_df = self._summaries.read().join(
                    partials.select(USER).distinct(), USER, "left_semi"
                )
                updates_df = merge_summaries(existing_df.unionByName(updates_df))
            self._summaries.upsert(
                updates_df,
                **metadata | {"sightings": seen_keys.with_keys(new_observations)},
            )
        log.info("Added a load of events to %s", self._path)


def refresh_feature_table(
    state: FeatureState, accounts: DataFrame, features_path: str, as_of: datetime
) -> DataFrame:
    """Rebuild the feature table at ``as_of`` from all events ingested into ``state``.

    All users are rewritten, because recency also changes for those without new events.
    """
    table = KeyedTable(state.spark, features_path, [USER])
    table.replace(state.features(accounts, as_of))
    return table.read()
