"""Schemas of the raw and stored data."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One JSON record in a daily clickstream delivery.
RAW_EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_type", StringType()),
        StructField("page", StringType()),
        StructField("timestamp", StringType()),
        StructField("device", StringType()),
        StructField("channel", StringType()),
        StructField("session_duration_s", IntegerType()),
        StructField("pages_viewed", IntegerType()),
        StructField("revenue", DoubleType()),
    ]
)

# The event payload with a parsed timestamp. Rows that match on all of these columns are duplicates.
EVENT_SCHEMA = StructType(
    [field for field in RAW_EVENT_SCHEMA if field.name != "timestamp"]
    + [StructField("event_timestamp", TimestampNTZType())]
)

CALENDAR_SCHEMA = StructType(
    [
        StructField("event_date", DateType()),
        StructField("hour", IntegerType()),
        StructField("day_of_week", IntegerType()),
    ]
)

# The event table also stores each row's delivery date.
STORED_EVENT_SCHEMA = StructType(
    [*EVENT_SCHEMA, *CALENDAR_SCHEMA, StructField("drop_date", DateType())]
)

# The columns of the user export, in file order.
ACCOUNT_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("signup_date", StringType()),
        StructField("subscription_tier", StringType()),
        StructField("country", StringType()),
        StructField("churned", IntegerType()),
    ]
)

# A model comparison file: model name -> metric name -> value, with models in training order.
COMPARISON_SCHEMA = MapType(StringType(), MapType(StringType(), DoubleType()))
