"""Helpers for building small inputs and comparing tables."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.frames import create_local_dataframe
from ebbtide.runtime import materialize, make_scratch_path

EVENT_LOG_SCHEMA = (
    "event_id string, user_id string, event_type string, page string, device string, channel string, "
    "session_duration_s int, pages_viewed int, revenue double, event_timestamp timestamp_ntz, drop_date date"
)
ACCOUNTS_SCHEMA = "user_id string, signup_date string, subscription_tier string, country string, churned int"

_DEFAULT_EVENT = {
    "event_id": "e",
    "user_id": "u",
    "event_type": "click",
    "page": "/start",
    "device": "mobile",
    "channel": "direct",
    "session_duration_s": 60,
    "pages_viewed": 2,
    "revenue": 0.0,
    "event_timestamp": datetime(2025, 3, 10, 12),
    "drop_date": date(2025, 3, 10),
}


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables, such as {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_event(**values) -> tuple:
    """Build an event log row, using defaults for unspecified fields."""
    assert values.keys() <= _DEFAULT_EVENT.keys()
    return tuple((_DEFAULT_EVENT | values).values())


def make_null_event(**values) -> tuple:
    """Build an event log row with every field null except ``drop_date`` and those set in ``values``."""
    return make_event(
        **({name: None for name in _DEFAULT_EVENT if name != "drop_date"} | values)
    )


def make_events_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, EVENT_LOG_SCHEMA)


def make_skewed_events_df(
    spark: SparkSession, n_users: int, n_hot_key_events: int
) -> DataFrame:
    """Build one event for each of ``n_users`` users, plus ``n_hot_key_events`` over five pages for a hot-key user."""
    regular_events = [make_event(user_id=f"u{n}") for n in range(n_users)]
    hot_key_events = [
        make_event(user_id="kiosk", event_id=f"e{n}", page=f"/{n % 5}")
        for n in range(n_hot_key_events)
    ]
    return make_events_df(spark, regular_events + hot_key_events)


def make_accounts_df(spark: SparkSession, rows: Iterable[tuple] = ()) -> DataFrame:
    return create_local_dataframe(spark, rows, ACCOUNTS_SCHEMA)


def make_df_from_arrays(spark: SparkSession, **columns) -> DataFrame:
    """Build a multi-partition DataFrame from equal-length arrays."""
    return materialize(spark.createDataFrame(pa.table(columns)).repartition(4))


def write_raw_events(raw_dir: Path, day: str, lines: Iterable[str]) -> None:
    partition_dir = raw_dir / f"date={day}"
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "events.jsonl").write_text("".join(f"{line}\n" for line in lines))


@contextmanager
def stopped_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before call number ``call`` to ``owner.function`` and assert the enclosed job fails."""
    original = getattr(owner, function)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, function, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def scratch_files(spark: SparkSession) -> set[Path]:
    """Return the Parquet files in the session's scratch directory."""
    return set(
        Path(urlparse(make_scratch_path(spark, "any")).path).parent.rglob("*.parquet")
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "user_id") -> dict:
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert both tables have the same columns and rows, ignoring row order and allowing floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_records(actual), _sorted_records(expected)
    ):
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _close(actual_row[name], expected_row[name])
        }
        assert not differences, f"{differences} in {actual_row}"


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive (churned) example with every negative (retained) example."""
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    return float(
        np.mean(
            [
                np.mean((score > negatives) + 0.5 * (score == negatives))
                for score in positives
            ]
        )
    )


def _sorted_records(table: pa.Table) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        exact_values = [
            repr(value) for value in row.values() if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
        ]

    return sorted(table.to_pylist(), key=sort_key)


def _close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
