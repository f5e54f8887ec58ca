"""Parse raw text lines into typed events and accounts. Supports batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL
from ebbtide.functions.text import (
    ends_inside_quotes,
    is_blank,
    is_mistyped,
    json_value,
    read_json_document,
    preserve_number_literals,
)
from ebbtide.functions.times import calendar_parts, parse_event_time
from ebbtide.schemas import (
    ACCOUNT_SCHEMA,
    CALENDAR_SCHEMA,
    EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
)

ACCOUNT_HEADER = ",".join(ACCOUNT_SCHEMA.names)
ACCOUNT_TEXT_FIELDS = ", ".join(f"{name} string" for name in ACCOUNT_SCHEMA.names)


def with_calendar_parts(events: DataFrame) -> DataFrame:
    return events.withColumns(calendar_parts(F.col("event_timestamp")))


def _decode_event_lines(lines: DataFrame) -> DataFrame:
    """Add the raw event fields of ``line``, plus ``is_object`` and ``is_mistyped``, keeping every row."""
    line = F.col("line")
    document = F.col("_document")
    event = F.col("_event")
    parsed = lines.withColumn("_document", read_json_document(line, RAW_EVENT_SCHEMA))
    parsed = parsed.withColumn("_event", json_value(line, document))
    event_with_literals = preserve_number_literals(line, event, RAW_EVENT_SCHEMA)
    decoded = F.struct(
        event_with_literals.alias("_event"), is_mistyped(document).alias("is_mistyped")
    )
    # The generator blocks predicate pushdown, which would otherwise re-parse the line for each filter.
    inlined = parsed.select(*lines.columns, F.inline(F.array(decoded)))
    return inlined.select(
        *lines.columns, "_event.*", event.isNotNull().alias("is_object"), "is_mistyped"
    )


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Add typed event columns for each ``line``, and ``defect``, its first failed check (null if valid)."""
    events = _decode_event_lines(lines).withColumn(
        "event_timestamp", parse_event_time(F.col("timestamp"))
    )
    defect = (
        F.when(is_blank(F.col("line")), "blank")
        .when(~F.col("is_object"), "not_json")
        .when(F.isnull("event_id"), "no_event_id")
        .when(F.isnull("user_id"), "no_user_id")
        .when(F.isnotnull("timestamp") & F.isnull("event_timestamp"), "bad_timestamp")
        .when(F.col("is_mistyped"), "bad_number")
    )
    return with_calendar_parts(events).select(
        *EVENT_SCHEMA.names,
        *CALENDAR_SCHEMA.names,
        *lines.columns,
        defect.alias("defect"),
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` into an event, preserving the other input columns.

    Parsing is permissive: a value that does not match its field type becomes null, and a line that is not a
    single JSON object becomes a row of nulls.
    """
    return validate_event_lines(lines.filter(~is_blank(F.col("line")))).drop(
        "line", "defect"
    )


def parse_account_lines(lines: DataFrame) -> DataFrame:
    """Parse each CSV ``line`` into an account, preserving the other input columns. Skip blank and header lines.

    Records never span lines, so an unterminated quote is closed at the end of its line.
    """
    line = F.col("line")
    repaired_line = F.when(
        ends_inside_quotes(line), F.concat(line, F.lit('"'))
    ).otherwise(line)
    fields = F.from_csv(repaired_line, ACCOUNT_TEXT_FIELDS, {"escape": '"'})
    records = lines.filter(~is_blank(line) & (line != ACCOUNT_HEADER)).withColumn(
        "_fields", fields
    )
    return cast_account_fields(records.select("_fields.*", *lines.columns).drop("line"))


def cast_account_fields(raw_accounts: DataFrame) -> DataFrame:
    """Cast CSV strings to the account schema. Empty strings and labels other than ``0`` or ``1`` become null."""

    def cast_field(name: str) -> Column:
        field = F.col(name)
        if name == LABEL:
            return F.when(field.isin("0", "1"), field).cast("int")
        return F.nullif(field, F.lit(""))

    return raw_accounts.withColumns(
        {name: cast_field(name) for name in ACCOUNT_SCHEMA.names}
    )
