"""Jobs that modify stored tables must be idempotent and safe to interrupt."""

import json
from datetime import date, datetime

import pytest
from ebbtide.jobs.merge import merge_delivery, upsert_accounts
from ebbtide.jobs.refresh import FeatureState, refresh_feature_table
from ebbtide.operators.features import Categories, build_user_features
from ebbtide.operators.frames import create_local_dataframe
from ebbtide.sources.events import (
    read_daily_jsonl,
    read_delivered_events,
    read_delivery_lines,
    read_event_table,
    overwrite_hourly_date_partition,
    write_daily_jsonl,
    write_hourly_event_table,
)
from ebbtide.sources.files import CommitLog
from ebbtide.sources.keyed_table import KeyedTable, read_table
from tests.support import (
    make_accounts_df,
    assert_same_rows,
    write_raw_events,
    make_event,
    make_events_df,
    get_executed_plan,
    stopped_at,
)


def event_json_line(event_id, day=1, **fields):
    return json.dumps(
        {
            "event_id": event_id,
            "user_id": "u",
            "timestamp": f"2025-04-{day:02d}T08:00:00",
        }
        | fields
    )


def read_event_ids(spark, path):
    return sorted(row.event_id for row in read_event_table(spark, path).collect())


def test_non_finite_revenues_are_exported_as_null_and_counted(spark, tmp_path):
    events = make_events_df(
        spark,
        [make_event(revenue=float(value)) for value in ("nan", "inf", "-inf", "1e308")],
    )
    assert write_daily_jsonl(events, str(tmp_path)) == {"non_finite_revenues": 3}
    assert read_daily_jsonl(spark, str(tmp_path)).select(
        "revenue"
    ).dropna().collect() == [(1e308,)]


def test_unpartitioned_event_table_derives_event_date_from_timestamp(spark, tmp_path):
    make_events_df(spark, [make_event()]).write.parquet(str(tmp_path / "log"))
    assert read_event_table(spark, str(tmp_path / "log")).first().event_date == date(
        2025, 3, 10
    )


def test_merge_is_idempotent_and_recovers_from_interruption(spark, tmp_path):
    table_path = str(tmp_path / "merged")
    history = make_events_df(
        spark,
        [
            make_event(event_id="old"),
            make_event(event_id="resent"),
            make_event(event_id=None),
        ],
    )
    write_raw_events(
        tmp_path / "first",
        "2025-04-01",
        [
            event_json_line("resent", page="/z"),
            event_json_line("resent", day=3, page="/a"),
            event_json_line(None),
        ],
    )
    write_raw_events(
        tmp_path / "second",
        "2025-04-02",
        [event_json_line("old", page="/b"), event_json_line("new", page="/c")],
    )
    first_delivery, second_delivery = (
        read_delivered_events(spark, str(tmp_path / name))
        for name in ("first", "second")
    )

    def read_event_pages():
        return sorted(
            read_event_table(spark, table_path).select("event_id", "page").collect()
        )

    assert merge_delivery(first_delivery, table_path, history) == {
        "rows_without_event_id": 2
    }
    with stopped_at(CommitLog, "record"):
        merge_delivery(second_delivery, table_path)
    assert read_event_pages() == [("old", "/start"), ("resent", "/a")]
    merge_delivery(second_delivery, table_path)
    assert (
        dict(read_table(spark, table_path).select("event_id", "action").collect())[
            "new"
        ]
        == "inserted"
    )
    merge_delivery(second_delivery, table_path)
    assert read_event_pages() == [("new", "/c"), ("old", "/b"), ("resent", "/a")]


@pytest.mark.usefixtures("many_partitions")
def test_merge_rewrites_only_affected_partitions_and_reads_need_no_shuffle(
    spark, tmp_path
):
    table_path = str(tmp_path / "merged")

    def merge(name, *lines):
        write_raw_events(tmp_path / name, "2025-04-09", lines)
        merge_delivery(read_delivered_events(spark, str(tmp_path / name)), table_path)
        return {
            path.split("/")[-2][-2:]: path
            for path in read_event_table(spark, table_path).inputFiles()
        }

    assert merge("nothing") == {}
    before = merge(
        "first",
        event_json_line("stays", 1),
        event_json_line("moves", 2),
        event_json_line("dated later", timestamp=None),
        event_json_line("other", 3),
    )
    after = merge(
        "second", event_json_line("moves", 3), event_json_line("dated later", 4)
    )
    assert (
        after.keys() == {"01", "03", "04"}
        and after["01"] == before["01"]
        and after["03"] != before["03"]
    )
    assert read_event_ids(spark, table_path) == [
        "dated later",
        "moves",
        "other",
        "stays",
    ]
    assert len(KeyedTable(spark, table_path).unused_folders()) == 3
    plan = get_executed_plan(
        read_event_table(spark, table_path).filter("event_date = DATE '2025-04-03'")
    )
    assert "Exchange" not in plan and "PartitionFilters: [isnotnull(event_date" in plan


def test_date_partition_overwrite_drops_stale_hours_and_preserves_other_dates(
    spark, tmp_path
):
    def make_event_at(event_id, day, hour):
        return make_event(
            event_id=event_id, event_timestamp=datetime(2025, 3, day, hour)
        )

    write_hourly_event_table(
        make_events_df(
            spark,
            [
                make_event_at("a", 1, 5),
                make_event_at("b", 2, 6),
                make_event_at("c", 2, 7),
            ],
        ),
        str(tmp_path),
    )
    overwrite_hourly_date_partition(
        make_events_df(spark, [make_event_at("x", 1, 1), make_event_at("d", 2, 7)]),
        str(tmp_path),
        date(2025, 3, 2),
    )
    stored = read_event_table(spark, str(tmp_path)).select(
        "event_id", "event_date", "hour"
    )
    assert sorted(stored.collect()) == [
        ("a", date(2025, 3, 1), 5),
        ("d", date(2025, 3, 2), 7),
    ]


def test_refresh_processes_each_delivery_exactly_once(spark, tmp_path):
    as_of = datetime(2025, 5, 1)
    accounts = make_accounts_df(spark)
    output_path = str(tmp_path / "features")
    initial_rows = [make_event(), make_event(user_id="gone")]
    new_rows = [
        make_event(
            drop_date=date(2025, 4, 1),
            event_timestamp=datetime(2025, 1, 5, 3),
            device="tablet",
        ),
        make_event(drop_date=date(2025, 4, 2)),
        make_event(drop_date=date(2025, 4, 2), user_id="new"),
    ]
    all_events = make_events_df(spark, initial_rows + new_rows)
    state = FeatureState(spark, str(tmp_path / "state"))

    state.add(make_events_df(spark, initial_rows))
    refresh_feature_table(state, accounts, output_path, datetime(2025, 4, 1))
    with stopped_at(CommitLog, "record"):
        state.add(all_events)
    assert state.add(all_events) == [date(2025, 4, 1), date(2025, 4, 2)]
    assert state.add(all_events) == []
    refreshed = refresh_feature_table(state, accounts, output_path, as_of)

    assert_same_rows(refreshed, build_user_features(all_events, accounts, as_of))
    with pytest.raises(ValueError, match="other event types"):
        FeatureState(spark, str(tmp_path / "state"), Categories(("click",), ())).add(
            all_events
        )
    with pytest.raises(ValueError, match="have changed.*2025-04-02"):
        state.add(make_events_df(spark, new_rows + new_rows[-1:]))


def test_file_based_refresh_ingests_same_day_appends_without_rereading_files(
    spark, tmp_path
):
    as_of = datetime(2025, 5, 1)
    accounts = make_accounts_df(spark)
    table_path = tmp_path / "the events"
    state = FeatureState(spark, str(tmp_path / "the state"))
    rows = []
    for batch in (
        [make_event()],
        [make_event(), make_event(page="/noon")],
        [make_event(page="/noon"), make_event(user_id="late")],
    ):
        make_events_df(spark, batch).write.parquet(str(table_path), "append")
        rows += batch
        assert state.add_files(str(table_path)) and not state.add_files(str(table_path))
        for ingested_file in table_path.glob("*.parquet"):
            # Deliberately corrupt the file so the job fails if it is read again.
            ingested_file.write_text("not Parquet")
    assert_same_rows(
        state.features(accounts, as_of),
        build_user_features(make_events_df(spark, rows), accounts, as_of),
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("ebbtide")
    ]

    make_events_df(spark, rows).write.parquet(str(table_path), "overwrite")
    with pytest.raises(ValueError, match="rewritten"):
        state.add_files(str(table_path))


def test_keyed_table_upserts_null_keys_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    expected = {}
    assert not table.exists()
    for version, keys in enumerate(
        [["a", None], [None, "b"], ["b"], ["a", "c"], [None]]
    ):
        table.upsert(
            create_local_dataframe(
                spark, [(key, version) for key in keys], "key string, version int"
            ),
            last=version,
        )
        expected |= dict.fromkeys(keys, version)
        assert_same_rows(
            table.read(),
            create_local_dataframe(spark, expected.items(), "key string, version int"),
        )
    assert table.notes() == {"last": 4}
    assert len(table.unused_folders()) == 3
