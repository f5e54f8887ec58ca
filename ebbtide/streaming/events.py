"""Streaming writers that append to an event table. Spark's file sink guarantees exactly-once output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ebbtide.operators.audits import key_counts
from ebbtide.operators.parsing import parse_event_lines
from ebbtide.schemas import EVENT_SCHEMA
from ebbtide.streaming.repeats import deduplicate_stream


def ingest_writer(lines: DataFrame, table_path: str) -> DataStreamWriter:
    """Parse raw lines into the date-partitioned event table, recording row and missing-key counts as metrics."""
    events = (
        parse_event_lines(lines)
        .hint("rebalance", "event_date")
        .observe("keys", *key_counts())
    )
    return (
        events.writeStream.format("parquet")
        .partitionBy("event_date")
        .option("path", table_path)
    )


def deduplicating_writer(events: DataFrame, table_path: str) -> DataStreamWriter:
    """Append each version of an event once, regardless of how late its duplicates arrive.

    Events with a null ID cannot be identified and bypass deduplication. The state stores a SHA-256 digest
    per version instead of the full row, since the page alone can be thousands of characters long.
    """
    # Normalize before hashing: JSON would truncate timestamps to milliseconds and distinguish 0.0 from -0.0.
    payload = (
        F.struct(*EVENT_SCHEMA.names)
        .withField("event_timestamp", F.col("event_timestamp").cast("string"))
        .withField("revenue", F.col("revenue") + 0.0)
    )
    hashed_events = events.filter(F.isnotnull("event_id")).withColumn(
        "_version", F.unhex(F.sha2(F.to_json(payload), 256))
    )
    deduplicated = deduplicate_stream(hashed_events, ["_version"]).drop("_version")
    output_events = deduplicated.unionByName(events.filter(F.isnull("event_id")))
    return output_events.writeStream.format("parquet").option("path", table_path)
