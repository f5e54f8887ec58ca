"""Upserts into the event and account tables. Both are idempotent and safe to interrupt."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.operators.merges import merge_accounts, merge_events
from ebbtide.operators.parsing import with_calendar_parts
from ebbtide.runtime import Workspace, materialize
from ebbtide.sources.keyed_table import DatePartitionedTable, KeyedTable

log = logging.getLogger(__name__)


def merge_delivery(
    delivery_df: DataFrame, table_path: str, history_df: DataFrame | None = None
) -> dict[str, int]:
    """Upsert parsed events, with their ``drop_date`` and ``line_id``, into the merged event table.

    The first merge initializes the table from ``history_df``, which may contain duplicates. Later merges ignore
    ``history_df``, look up the existing ids, and rewrite only the date partitions affected by the delivery.
    """
    table = DatePartitionedTable(
        delivery_df.sparkSession, table_path, ["event_id"], "event_date"
    )
    with Workspace(delivery_df.sparkSession, "merge") as workspace:
        delivery_df = workspace.stage(delivery_df)
        incoming_ids = delivery_df.select("event_id")
        if table.exists():
            matched_ids = (
                table.read()
                .select("event_id")
                .join(incoming_ids.distinct(), "event_id", "left_semi")
            )
            table.upsert(
                workspace.stage(
                    with_calendar_parts(merge_events(matched_ids, delivery_df))
                )
            )
        else:
            history_df = incoming_ids.limit(0) if history_df is None else history_df
            incoming_ids = incoming_ids.unionByName(history_df.select("event_id"))
            table.replace(with_calendar_parts(merge_events(history_df, delivery_df)))
        report = {
            "rows_without_event_id": incoming_ids.filter(F.isnull("event_id")).count()
        }
    log.info("Merged a delivery into %s: %s", table_path, report)
    return report


def upsert_accounts(
    export_df: DataFrame, table_path: str, initial_df: DataFrame | None = None
) -> dict[str, int]:
    """Upsert a parsed export, with its ``line_id``, into the user table. ``initial_df`` seeds the first run."""
    table = KeyedTable(export_df.sparkSession, table_path, [USER])
    export_df = materialize(export_df)
    if table.exists():
        existing_df = table.read()
    else:
        existing_df = export_df.limit(0) if initial_df is None else initial_df
    table.replace(merge_accounts(existing_df, export_df))
    report = {"rows_without_user_id": export_df.filter(F.isnull(USER)).count()}
    log.info("Applied a user export to %s: %s", table_path, report)
    return report
