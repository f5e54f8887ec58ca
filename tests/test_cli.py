"""End-to-end tests for every CLI command, using upstream commands' output as input."""

import json

import pytest

from ebbtide.cli import main
from ebbtide.sources.keyed_table import read_table
from tests.support import write_raw_events

NUM_USERS = 20


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a directory with two days of raw data and the outputs of ingestion, feature generation and training."""
    root = tmp_path_factory.mktemp("commands")
    for day in ("2025-04-01", "2025-04-02"):
        events = (
            {
                "event_id": f"{day}/{n}",
                "user_id": f"u{n}",
                "timestamp": f"{day}T08:00:00",
                "session_duration_s": n,
            }
            for n in range(NUM_USERS)
        )
        write_raw_events(root / "raw", day, map(json.dumps, events))
    accounts = (
        f"u{user},2024-01-01T00:00:00,free,DE,{int(user >= 10)}\n"
        for user in range(NUM_USERS)
    )
    (root / "users.csv").write_text(
        "user_id,signup_date,subscription_tier,country,churned\n" + "".join(accounts)
    )
    run(root, "ingest @raw @events")
    run(root, "features @events @users.csv @features --as-of 2025-05-01")
    run(root, "train @features @model @comparison --models naive_bayes --folds 0")
    return root


def run(root, command):
    """Run a CLI command, expanding each ``@name`` to a path under ``root``."""
    main([arg.replace("@", f"{root}/") for arg in command.split()])


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("ingest-valid @raw OUT @quarantine", 2 * NUM_USERS),
        ("append @raw OUT", 2 * NUM_USERS),
        ("merge-events @raw OUT --history @events", 2 * NUM_USERS),
        ("store-hourly @events OUT --date 2025-04-02", NUM_USERS),
        ("upsert-accounts @users.csv OUT", NUM_USERS),
        ("features @events @users.csv OUT --discover --max-categories 5", NUM_USERS),
        ("snapshots @events OUT --cutoffs 2025-04-02 2025-04-03", 2 * NUM_USERS),
        ("refresh @events @users.csv @state OUT", NUM_USERS),
        ("segment @features OUT --count 2", NUM_USERS),
        ("score @features @model OUT --tier-names stay go --tier-edges 0.5", NUM_USERS),
        ("rescore @events @raw @users.csv @model OUT", NUM_USERS),
        ("stream-ingest @raw OUT OUT-checkpoint", 2 * NUM_USERS),
        ("stream-dedupe @events OUT OUT-checkpoint", 2 * NUM_USERS),
        ("stream-hourly @events OUT OUT-checkpoint", 2),
        ("stream-subscriptions @events @users.csv OUT OUT-checkpoint", 2),
        ("stream-features @events @users.csv OUT OUT-checkpoint", NUM_USERS),
        ("stream-scores @events @users.csv @model OUT OUT-checkpoint", NUM_USERS),
        ("stream-inactivity @events OUT OUT-checkpoint", NUM_USERS),
    ],
    ids=lambda value: str(value).split()[0],
)
def test_command_writes_expected_row_count(spark, folder, tmp_path, command, rows):
    run(folder, command.replace("OUT", str(tmp_path / "out")))
    assert read_table(spark, str(tmp_path / "out")).count() == rows


def test_full_pipeline_and_report_run_on_exported_data(spark, folder):
    run(folder, "export-events @events @exported-raw")
    run(folder, "export-accounts @users.csv @exported-users")
    run(folder, "run @exported-raw @exported-users @run --models naive_bayes")
    run(folder, "report @run/comparison @report")
    assert read_table(spark, f"{folder}/run/scores").count() == NUM_USERS
    assert spark.read.json(f"{folder}/report").first().best_model == "naive_bayes"


def test_builtin_query_prints_results_and_is_listed(folder, messy_dir, capsys):
    run(folder, f"query account_coverage {messy_dir}")
    assert "no_account" in capsys.readouterr().out
    run(folder, "--list-queries")
    assert "account_coverage: How many users" in capsys.readouterr().out
