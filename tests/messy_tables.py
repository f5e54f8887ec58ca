"""Edge-case rows for every table. All rows, including the corrupted text, are synthetic test data."""

from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_null_event, make_event

# A local time that falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

EVENTS = [
    make_null_event(),
    make_null_event(),
    make_null_event(user_id="only nulls"),
    make_event(
        event_id="nan",
        user_id="quirky",
        revenue=float("nan"),
        event_timestamp=DST_GAP_TIMESTAMP,
    ),
    make_event(
        event_id="nan",
        user_id="quirky",
        revenue=float("nan"),
        event_timestamp=DST_GAP_TIMESTAMP,
    ),
    make_event(
        event_id="micro",
        user_id="quirky",
        event_timestamp=datetime(2025, 3, 1, 1, 2, 3, 400),
    ),
    make_event(
        event_id="micro",
        user_id="quirky",
        event_timestamp=datetime(2025, 3, 1, 1, 2, 3, 500),
    ),
    make_event(event_id="far apart", user_id="quirky", drop_date=date(2025, 2, 1)),
    make_event(event_id="far apart", user_id="quirky", drop_date=date(2025, 3, 31)),
    make_event(event_id="", user_id="", event_type="", page="", device="", channel=""),
    make_event(
        event_id=None, user_id="quirky", event_type="only`without.id", channel="100% É"
    ),
    make_event(
        event_id="text",
        user_id="\N{GRINNING FACE}",
        page='/a"b\\\r\nc\t',
        event_type="évaluation",
    ),
    make_event(
        event_id="text", user_id="￮", page="/" + "x" * 9000, event_type="PURCHASE"
    ),
    make_event(
        event_id="big 1",
        user_id="huge",
        session_duration_s=2**31 - 1,
        pages_viewed=2**31 - 1,
    ),
    make_event(
        event_id="big 2",
        user_id="huge",
        session_duration_s=2**31 - 1,
        pages_viewed=-(2**31),
    ),
    make_event(
        event_id="edge 1", user_id="edges", event_timestamp=datetime(2025, 3, 2)
    ),
    make_event(
        event_id="edge 2", user_id="edges", event_timestamp=datetime(2025, 3, 16)
    ),
    make_event(
        event_id="edge 3", user_id="edges", event_timestamp=datetime(2025, 4, 1)
    ),
    make_event(
        event_id="ahead", user_id="fast clock", event_timestamp=datetime(2025, 4, 1, 2)
    ),
    make_event(
        event_id="behind",
        user_id="slow clock",
        event_timestamp=datetime(1969, 12, 31, 23, 59, 59),
    ),
    make_event(
        event_id="first day", user_id="broken clock", event_timestamp=datetime.min
    ),
    make_event(
        event_id="last day", user_id="broken clock", event_timestamp=datetime.max
    ),
    make_event(
        event_id="same day as a delivery", user_id="edges", drop_date=date(2025, 4, 2)
    ),
]


def _event_json_line(**fields) -> str:
    return json.dumps(
        {"event_id": "line", "user_id": "quirky", "timestamp": "2025-04-02T10:00:00"}
        | fields
    )


EVENT_LINES = [
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}",
    _event_json_line() + '],"x":[1',
    *(
        "\t",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{_event_json_line()}]",
        "{}",
        _event_json_line() + " trailing",
        _event_json_line() + _event_json_line(),
    ),
    _event_json_line().replace('"', "'"),
    f"  {_event_json_line(event_id='padded')}  ",
    _event_json_line(event_id="far apart", page=None),
    _event_json_line(event_id=17, user_id=True, page={"path": ["a", 1]}),
    _event_json_line(event_id="", user_id=""),
    _event_json_line(session_duration_s=2**31, pages_viewed=-(2**31), revenue=3),
    _event_json_line(session_duration_s={"s": 1}, pages_viewed=True, revenue="NaN"),
    _event_json_line(timestamp="2025-02-30T10:00:00"),
    _event_json_line(timestamp="2025-04-02"),
    _event_json_line(timestamp="2025-04-02T00:30:00.1234567+05:45"),
    _event_json_line(timestamp="2025-03-09T02:30:00", user_id="newcomer"),
    json.dumps({"Event_Id": "case", "USER_ID": "matters"}),
]

ACCOUNTS = [
    ("quirky", " 2024-01-01 ", 'a "b", c\\', "line\nbreak", 1),
    ("edges", "", "premium", "back\\slash", 0),
    ("huge", None, "basic ", "#hash", None),
    (" no events", "null", "NaN", "carriage\r\nreturn", 1),
]

ACCOUNT_CHANGES = [
    (None, datetime(2025, 1, 1), "basic", 0),
    ("quirky", None, "basic", 1),
    ("quirky", datetime.min, None, None),
    ("quirky", DST_GAP_TIMESTAMP, "premium", 1),
    ("quirky", DST_GAP_TIMESTAMP, "premium", 0),
    ("quirky", datetime(2025, 3, 31), "premium", 1),
]

ACCOUNT_LINES = [
    *(
        " \t",
        "user_id,signup_date,subscription_tier,country,churned",
        ",,,,",
        "lonely",
        "#not,a,comment",
    ),
    'quirky,2024,"never closed, 1',
    'edges,,"",a"b,"1"',
    'huge,,"basic ",#hash, 1',
    'doubled,"""",",",",""",01,surplus',
    'cut,"',
]

COMPARISONS = [
    *(
        "null",
        "[]",
        '{"a": null}',
        '{"a": 1}',
        '{"a": {"f1": "0.5"}}',
        '{"a": {"f1": 0.5}} x',
        '{"a": {}}',
    ),
    '{"z": {"f1": 0, "accuracy": 1}, "A": {"f1": 0.0}, "a": {"f1": null, "roc_auc": null}}',
    '{"with \\"quote\\"": {"roc_auc": 1e-1}, "": {"f1": 0.25}, "a.b": {"f1": 0.25, "roc_auc": 0.2}}',
]

PREDICTIONS = [
    (1, "holdout only", 2, "a", -1, 1, 1, 1.0),
    (1, "holdout only", 2, "b", -1, 0, 0, 0.0),
    (1, "Holdout only", 2, "a", -1, 1, 1, None),
    (1, 'folds "only"', 1, "a", 0, 1, 0, 0.3),
    (1, 'folds "only"', 1, "b", 3, 0, 1, 0.8),
    (-2, "", 1, "a", -1, 0, 0, 0.6),
]


def write_messy_tables(source_dir: str, target_dir: Path) -> None:
    first_id = 10**9
    extra_rows_by_table = {
        "event_log": EVENTS,
        "event_lines": [
            (first_id + n, date(2025, 4, 2), line) for n, line in enumerate(EVENT_LINES)
        ],
        "user_accounts": ACCOUNTS,
        "account_lines": list(enumerate(ACCOUNT_LINES, first_id)),
        "comparison_files": list(enumerate(COMPARISONS, first_id)),
        "model_predictions": PREDICTIONS,
        "account_history": [
            (first_id + n, *change) for n, change in enumerate(ACCOUNT_CHANGES)
        ],
        "saved_scaler": [],
        "saved_trees": [],
        "segment_centres": [],
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), target_dir / f"{name}.parquet"
        )
