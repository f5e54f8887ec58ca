"""Readers and writers for daily JSON Lines deliveries and the date-partitioned event table."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ebbtide.functions.text import line_position
from ebbtide.functions.times import format_event_time
from ebbtide.operators.parsing import parse_event_lines, with_calendar_parts
from ebbtide.schemas import EVENT_SCHEMA, RAW_EVENT_SCHEMA, STORED_EVENT_SCHEMA
from ebbtide.sources.files import Folder, literal_path, create_overwrite_writer
from ebbtide.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

DELIVERY_FOLDERS = "date=*"
DELIVERY_FILES = "*.{jsonl,json,txt}{,.gz,.bz2,.zst}"
# Deliveries are daily, so exceeding this limit suggests corrupt dates.
MAX_DELIVERIES = 100_000


def list_deliveries(spark: SparkSession, raw_path: str) -> list[str]:
    """List the names of the ``date=YYYY-MM-DD`` folders under ``raw_path`` that contain a delivery file."""
    raw_folder = Folder(spark, raw_path)
    if not raw_folder.exists():
        raise FileNotFoundError(f"No raw event folder at {raw_path}")
    return [
        name
        for name in raw_folder.names(DELIVERY_FOLDERS)
        if raw_folder.has(f"{name}/{DELIVERY_FILES}")
    ]


def read_delivery_lines(
    spark: SparkSession, raw_path: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read each ``line`` and its ``drop_date`` from the given delivery folders (all by default)."""
    folders = list_deliveries(spark, raw_path) if folders is None else folders
    reader = spark.read.schema("line string").options(
        basePath=raw_path, pathGlobFilter=DELIVERY_FILES
    )
    lines = reader.text([f"{raw_path}/{folder}" for folder in folders])
    partition_date = F.col("date") if "date" in lines.columns else F.lit(None)
    return lines.select("line", partition_date.cast("date").alias("drop_date"))


def stream_delivery_lines(
    spark: SparkSession, raw_path: str, **options: str
) -> DataFrame:
    """Stream lines from delivery files as they arrive. ``options`` are passed to Spark's file source."""
    reader = spark.readStream.schema("line string, date date")
    reader = reader.options(basePath=raw_path, pathGlobFilter=DELIVERY_FILES, **options)
    return reader.text(f"{raw_path}/{DELIVERY_FOLDERS}").withColumnRenamed(
        "date", "drop_date"
    )


def read_delivered_events(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read typed events with their ``drop_date`` and a ``line_id`` that sorts each delivery in file order."""
    return parse_event_lines(
        read_delivery_lines(spark, raw_path).withColumn("line_id", line_position())
    )


def write_daily_jsonl(events: DataFrame, raw_path: str) -> dict[str, int]:
    """Overwrite ``raw_path`` with one delivery per event date, falling back to ``drop_date`` for null timestamps.

    JSON does not support NaN or infinity, so non-finite revenues are written as null. Returns their count.
    """
    event_time = F.col("event_timestamp")
    is_non_finite = F.isnan("revenue") | (F.abs("revenue") == math.inf)
    json_cols = {
        "timestamp": format_event_time(event_time),
        "revenue": F.when(~is_non_finite, F.col("revenue")),
    }
    partition_date = F.coalesce(event_time.cast("date"), "drop_date").alias("date")
    create_overwrite_writer(
        events.withColumns(json_cols).select(*RAW_EVENT_SCHEMA.names, partition_date),
        "date",
    ).json(raw_path)
    report = {"non_finite_revenues": events.filter(is_non_finite).count()}
    log.info("Exported events to %s: %s", raw_path, report)
    return report


def read_daily_jsonl(spark: SparkSession, raw_path: str) -> DataFrame:
    """Read an export's raw fields and ``date`` partition column, leaving timestamps as strings."""
    return spark.read.schema(
        StructType([*RAW_EVENT_SCHEMA, StructField("date", DateType())])
    ).json(raw_path)


def write_event_table(events: DataFrame, path: str) -> None:
    """Overwrite the event table at ``path``, partitioned by event date."""
    create_overwrite_writer(with_calendar_parts(events), "event_date").parquet(path)


def write_hourly_event_table(events: DataFrame, path: str) -> None:
    """Overwrite the event table at ``path``, partitioned by event date and hour."""
    create_overwrite_writer(with_calendar_parts(events), "event_date", "hour").parquet(
        path
    )


def overwrite_hourly_date_partition(events: DataFrame, path: str, day: date) -> None:
    """Overwrite one date partition of an hourly event table with that date's rows from ``events``."""
    dated_events = (
        events if "event_date" in events.columns else with_calendar_parts(events)
    )
    day_events = with_calendar_parts(
        dated_events.filter(F.col("event_date") == day)
    ).drop("event_date")
    create_overwrite_writer(day_events, "hour").parquet(f"{path}/event_date={day}")


def read_event_table(
    spark: SparkSession, path: str, schema: StructType = STORED_EVENT_SCHEMA
) -> DataFrame:
    """Read a daily, hourly, keyed or unpartitioned event table. Filters on ``event_date`` prune partitions."""
    keyed_table = KeyedTable(spark, path)
    if keyed_table.exists():
        return keyed_table.read().select(schema.names)
    events = spark.read.schema(schema).parquet(path)
    if "event_timestamp" in schema.names and not Folder(spark, path).has(
        "event_date=*"
    ):
        events = with_calendar_parts(events)
    return events.select(schema.names)


def read_event_files(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read specific files of an event table, given their URIs as returned by ``inputFiles``."""
    return spark.read.schema(EVENT_SCHEMA).parquet(*map(literal_path, files))


def stream_event_table(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream stored events as their files arrive. ``options`` are passed to Spark's file source."""
    return spark.readStream.schema(STORED_EVENT_SCHEMA).options(**options).parquet(path)
