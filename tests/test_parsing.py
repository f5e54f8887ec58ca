"""Tests for parsing raw event and account lines. All input, valid or malformed, is synthetic."""

import csv
import json
import random
import re
from datetime import date, datetime
from itertools import product

from pyspark.sql import functions as F

from ebbtide.functions.text import escape_name, unescape_name
from ebbtide.functions.times import (
    format_event_time,
    truncate_to_hour,
    parse_event_time,
    full_days_between,
)
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.operators.parsing import (
    validate_event_lines,
    parse_account_lines,
    parse_event_lines,
)
from ebbtide.schemas import ACCOUNT_SCHEMA
from tests.support import collect_by_key, collect_records


def make_lines_df(spark, lines):
    return create_local_dataframe(
        spark, enumerate(lines), "line_id bigint, line string"
    )


def test_event_times_are_parsed_strictly_and_converted_to_utc(spark):
    expected = {
        "2024-06-01T13:05:09": datetime(2024, 6, 1, 13, 5, 9),
        "2024-06-01 13:05:09": datetime(2024, 6, 1, 13, 5, 9),
        "2024-06-01T13:05:09.25Z": datetime(2024, 6, 1, 13, 5, 9, 250000),
        "2024-06-01T13:05:09.123456789": datetime(2024, 6, 1, 13, 5, 9, 123456),
        "2024-06-01T01:00:00+02:30": datetime(2024, 5, 31, 22, 30),
        "2024-06-01T23:00:00-0500": datetime(2024, 6, 2, 4),
        "2024-06-01T23:00:00-00:30": datetime(2024, 6, 1, 23, 30),
        "2024-06-01T23:00:00+01": datetime(2024, 6, 1, 22),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        *(
            "",
            "junk",
            "now",
            "1717247109",
            "2024-06-01",
            "2024-6-1T1:2:3",
            "2024-06-01T13:05",
            None,
        ),
        *(
            "2023-02-29T00:00:00",
            "2024-06-01T24:00:00",
            "2024-06-01T23:59:60",
            "0000-01-01T00:00:00",
        ),
        *(" 2024-06-01T13:05:09", "2024-06-01T13:05:09\n", "2024-06-01T13:05:09+25:00"),
    ]
    expected |= dict.fromkeys(invalid_inputs)
    input_df = create_local_dataframe(
        spark, [(text,) for text in expected], "text string"
    )
    parsed = collect_records(
        input_df.withColumn("time", parse_event_time(F.col("text")))
    )
    assert {row["text"]: row["time"] for row in parsed} == expected


def test_time_expressions_ignore_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 120000)
    rows = [
        (dst_gap_time, datetime(2025, 3, 10, 2, 30, 0, 120000)),
        (datetime(2025, 3, 9, 4), dst_gap_time),
    ]
    start, end = F.col("start"), F.col("end")
    result = create_local_dataframe(
        spark, rows, "start timestamp_ntz, end timestamp_ntz"
    ).select(
        format_event_time(start).alias("text"),
        truncate_to_hour(start).alias("hour"),
        full_days_between(start, end).alias("days"),
    )
    assert collect_records(result) == [
        {
            "text": "2025-03-09T02:30:00.120000",
            "hour": datetime(2025, 3, 9, 2),
            "days": 1,
        },
        {"text": "2025-03-09T04:00:00", "hour": datetime(2025, 3, 9, 4), "days": -1},
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    line = json.dumps(
        {
            "event_id": 7,
            "user_id": " U ",
            "page": {"a": [1]},
            "timestamp": "2024-06-01T13:05:09",
            "session_duration_s": "3",
            "pages_viewed": 2.5,
            "revenue": 14,
            "Device": "tablet",
            "client": {"channel": "nested"},
        }
    )
    assert collect_records(
        parse_event_lines(make_lines_df(spark, [line]).drop("line_id"))
    ) == [
        {
            **dict.fromkeys(
                [
                    "event_type",
                    "device",
                    "channel",
                    "session_duration_s",
                    "pages_viewed",
                ]
            ),
            "event_id": "7",
            "user_id": " U ",
            "page": '{"a":[1]}',
            "revenue": 14.0,
            "event_timestamp": datetime(2024, 6, 1, 13, 5, 9),
            "event_date": date(2024, 6, 1),
            "hour": 13,
            "day_of_week": 7,
        }
    ]


def test_malformed_lines_yield_null_rows_and_blank_lines_are_dropped(spark):
    record = '{"event_id": "a"}'
    malformed = [
        record[:-1],
        record + "x",
        record * 2,
        f"{record},{record}",
        record + "]",
        f"[{record}]",
        "null",
        "1",
    ]
    rows = collect_records(
        parse_event_lines(
            make_lines_df(spark, [*malformed, "", " \t", "\u00a0\u2003\u3000"]).drop(
                "line_id"
            )
        )
    )
    assert len(rows) == len(malformed)
    assert {value for row in rows for value in row.values()} == {None}


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    numbers = ["12345678901234567890.5", "1e3", "-0", "1.10", "2E+999", "7"]
    lines = [
        f'{{"page": "a\\"-1 \\\\", "event_id" : {number}, "device": [1], "revenue": 1e3}}'
        for number in numbers
    ]
    parsed = collect_by_key(parse_event_lines(make_lines_df(spark, lines)), "line_id")
    assert [parsed[line_id]["event_id"] for line_id in range(len(lines))] == numbers
    assert {
        (row["page"], row["device"], row["revenue"]) for row in parsed.values()
    } == {('a"-1 \\', "[1]", 1000)}


def test_nested_numbers_in_string_fields_are_preserved_verbatim(spark):
    values = [
        '[1e3,"1e3",-0]',
        '{"a":{"b":[12345678901234567890.5]},"7":"\\"2.50"}',
        "[1.10,2.20,true,null]",
        "{}",
    ]
    lines = [
        f'{{"page": {value}, "user_id": "[1.0]", "channel": false, "revenue": 2.50}}'
        for value in values
    ]
    parsed = collect_by_key(parse_event_lines(make_lines_df(spark, lines)), "line_id")
    assert [parsed[line_id]["page"] for line_id in range(len(lines))] == values
    assert {
        (row["user_id"], row["channel"], row["revenue"]) for row in parsed.values()
    } == {("[1.0]", "false", 2.5)}


def test_json_validation_matches_stdlib_on_fuzzed_lines(spark):
    base_line = '{"event_id":"a\\"b","page":{"p":[1,"x"]},"pages_viewed":[2],"revenue":"1","x":{"y":null},"device":-1.5}'
    rng, lines = random.Random(0), set()
    for _ in range(20_000):
        line = base_line
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *'{}[]",:\\\t x0'])
                + line[pos + rng.choice([0, 1, 1, 3, 200]) :]
            )
        lines.add(line)

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    validated = (
        validate_event_lines(make_lines_df(spark, lines).repartition(8))
        .select("line", "defect")
        .collect()
    )
    assert [
        line
        for line, defect in validated
        if is_json_object(line) == (defect in ("blank", "not_json"))
    ] == []


def test_validation_reports_first_defect_per_line(spark):
    expected = {
        " ": "blank",
        "oops": "not_json",
        '{"revenue": "x"}': "no_event_id",
        '{"event_id": "", "user_id": null, "timestamp": 5}': "no_user_id",
        '{"event_id": "", "user_id": "", "timestamp": 5, "revenue": "x"}': "bad_timestamp",
        '{"event_id": "", "user_id": "", "pages_viewed": 3000000000}': "bad_number",
        '{"event_id": "", "user_id": "", "revenue": ""}': "bad_number",
        '{"event_id": [], "user_id": "", "timestamp": null, "revenue": -1, "extra": {}}': None,
    }
    validated = collect_by_key(
        validate_event_lines(make_lines_df(spark, expected)), "line"
    )
    assert {line: row["defect"] for line, row in validated.items()} == expected


def test_filters_do_not_duplicate_json_parsing(spark):
    events = parse_event_lines(
        spark.range(1).select(F.col("id").cast("string").alias("line"))
    )
    filtered = events.filter("user_id IS NOT NULL AND event_date > DATE '2025-01-01'")
    plan = filtered._jdf.queryExecution().optimizedPlan().toString()
    # The other two from_json calls check syntax and parse numbers. They run only for a few edge-case lines.
    assert sorted(re.findall(r"from_json\(StructField\((\w+)", plan)) == [
        "closed",
        "event_id",
        "values",
    ]


def test_csv_parsing_matches_stdlib_on_short_lines(spark):
    valid_csv_pattern = re.compile(
        r'(?:(?:"(?:[^"]|"")*+"|[^",][^,]*|),)*(?:"(?:[^"]|"")*+"?|[^",][^,]*|)'
    )
    candidates = (
        "".join(chars)
        for length in range(1, 7)
        for chars in product('a," \\', repeat=length)
    )
    lines = [
        line
        for line in candidates
        if line.strip() and valid_csv_pattern.fullmatch(line)
    ]
    parsed = collect_by_key(
        parse_account_lines(make_lines_df(spark, lines).repartition(8)), "line_id"
    )
    for line_id, line in enumerate(lines):
        fields = [field or None for field in next(csv.reader([line]))] + [None] * 4
        assert [parsed[line_id][name] for name in ACCOUNT_SCHEMA.names[:4]] == fields[
            :4
        ], line


def test_parses_long_csv_fields_and_churn_labels(spark):
    long_field = 'x""' * 20_000
    labelled_lines = ["b,,,,1", "c,,,,0,more", "d,,,,yes", "e,,,,1.0"]
    lines = [
        f'a,,"{long_field}',
        *labelled_lines,
        ",".join(ACCOUNT_SCHEMA.names),
        "f" + "," * 20_000,
    ]
    accounts = collect_by_key(parse_account_lines(make_lines_df(spark, lines)))
    assert {user: row["churned"] for user, row in accounts.items()} == dict.fromkeys(
        "adef"
    ) | {"b": 1, "c": 0}
    assert accounts["a"]["subscription_tier"] == 'x"' * 20_000


def test_escaped_names_round_trip_and_are_unique_ignoring_case():
    names = ["click", "Click", " click", "", "a.b", "a`b", "%43lick", "é", "é"]
    escaped = [escape_name(name) for name in names]
    assert [unescape_name(name) for name in escaped] == names
    assert len({name.lower() for name in escaped}) == len(names)
