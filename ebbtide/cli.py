"""Command-line interface with one subcommand per job, each taking its input and output directories."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.ml import Estimator
from pyspark.sql import SparkSession

from ebbtide import defaults
from ebbtide.functions.tiers import RiskTiers
from ebbtide.functions.times import utc_now
from ebbtide.jobs import (
    end_to_end,
    features,
    ingest,
    merge,
    promote,
    refresh,
    report,
    score,
    segment,
    train,
)
from ebbtide.models.explanations import explain_scores
from ebbtide.models.training import categories_of, standard_models
from ebbtide.operators.features import MAX_CATEGORIES, Categories
from ebbtide.operators.labels import build_labelled_features
from ebbtide.plans.catalogue import discover_queries
from ebbtide.runtime import Workspace
from ebbtide.sources import accounts, events
from ebbtide.sources.models import load_model
from ebbtide.sources.user_tables import read_model_inputs, write_user_table
from ebbtide.streaming import activity, inactivity, users
from ebbtide.streaming.events import deduplicating_writer, ingest_writer
from ebbtide.streaming.running import run_stream

Job = Callable[[SparkSession, argparse.Namespace], object]

_ARGUMENTS = {
    "raw": {"help": "folder of date=YYYY-MM-DD deliveries of JSON lines"},
    "events": {"help": "event table"},
    "quarantine": {"help": "folder for rejected lines"},
    "export": {"help": "CSV export of the users"},
    "accounts": {"help": "user dimension, as CSV or as a stored table"},
    "changes": {"help": "Parquet table of the accounts' dated changes"},
    "state": {"help": "folder for what refreshes remember per user"},
    "features": {"help": "feature table"},
    "segments": {"help": "segmented table"},
    "model": {"help": "saved model"},
    "comparison": {"help": "folder of model comparison files"},
    "scores": {"help": "scored table"},
    "output": {"help": "output folder"},
    "checkpoint": {"help": "the stream's checkpoint folder, on shared storage"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "name",
        "help": "see --list-queries",
    },
    "data": {"help": "folder of Parquet tables"},
    "--history": {
        "help": "event table to start from, if the merged table does not exist yet"
    },
    "--initial": {
        "help": "user dimension to start from, if the user table does not exist yet"
    },
    "--segments": {
        "help": "segmented table, read instead of the feature table if it exists"
    },
    "--output": {"help": "write the result here as Parquet instead of showing it"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time that recency is measured to",
    },
    "--date": {"type": date.fromisoformat, "help": "rewrite only this date"},
    "--cutoffs": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "metavar": "DATE",
    },
    "--event-types": {"nargs": "+", "default": defaults.EVENT_TYPES, "metavar": "TYPE"},
    "--channels": {"nargs": "+", "default": defaults.CHANNELS, "metavar": "CHANNEL"},
    "--discover": {
        "action": "store_true",
        "help": "use every event type and channel in the data",
    },
    "--max-categories": {
        "type": int,
        "default": MAX_CATEGORIES,
        "help": "fail if more than this are discovered",
    },
    "--trailing-days": {"type": int, "help": "use only the events of this many days"},
    "--label-days": {
        "type": int,
        "default": defaults.LABEL_DAYS,
        "help": "how soon a churner leaves after a cutoff",
    },
    "--count": {
        "type": int,
        "default": defaults.SEGMENTS,
        "help": "number of segments",
    },
    "--inputs": {
        "nargs": "+",
        "default": defaults.SEGMENT_INPUTS,
        "metavar": "FEATURE",
    },
    "--models": {
        "nargs": "+",
        "choices": list(standard_models()),
        "default": list(standard_models()),
    },
    "--folds": {
        "type": int,
        "default": defaults.FOLDS,
        "help": "0 skips cross-validation",
    },
    "--holdout": {
        "type": float,
        "default": defaults.HOLDOUT_FRACTION,
        "help": "share of users to test on",
    },
    "--choose-by": {
        "choices": ["f1", "cv_f1_mean", "accuracy", "roc_auc"],
        "default": "f1",
    },
    "--seed": {"type": int, "default": defaults.SEED},
    "--tier-names": {
        "nargs": "+",
        "default": defaults.RISK_TIER_NAMES,
        "metavar": "NAME",
    },
    "--tier-edges": {
        "nargs": "+",
        "type": float,
        "default": defaults.RISK_TIER_EDGES,
        "metavar": "EDGE",
    },
    "--quiet-days": {"type": int, "default": inactivity.INACTIVITY_DAYS},
    "--interval": {
        "help": "keep running with this time between batches, such as '1 minute'"
    },
}

_parser = argparse.ArgumentParser(
    prog="ebbtide", description="Churn analytics jobs on Spark."
)
_parser.add_argument(
    "--list-queries",
    action="store_true",
    help="describe the ready-made queries and exit",
)
_commands = _parser.add_subparsers(metavar="command")


def _command(name: str, arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        command = _commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        for argument in arguments.split():
            command.add_argument(argument, **_ARGUMENTS[argument])
        command.set_defaults(job=job)
        return job

    return register


def _categories(args: argparse.Namespace) -> Categories | None:
    discover = getattr(args, "discover", False)
    return (
        None if discover else Categories(tuple(args.event_types), tuple(args.channels))
    )


def _select_models(args: argparse.Namespace) -> dict[str, Estimator]:
    return {name: standard_models()[name] for name in args.models}


@_command(
    "run",
    "raw accounts output --as-of --event-types --channels --discover --max-categories --models",
)
def _run(spark, args):
    """Run every stage from raw files to scored users, resuming after the last completed stage."""
    paths = args.raw, args.accounts, args.output
    end_to_end.run_all_stages(
        spark,
        *paths,
        args.as_of,
        _categories(args),
        _select_models(args),
        args.max_categories,
    )


@_command("ingest", "raw events")
def _ingest(spark, args):
    """Overwrite the event table with all deliveries, keeping malformed lines as nulls."""
    ingest.ingest_events(spark, args.raw, args.events)


@_command("ingest-valid", "raw events quarantine")
def _ingest_valid(spark, args):
    """Overwrite the event table with the valid lines and quarantine the rest with a rejection reason."""
    ingest.ingest_valid_events(
        events.read_delivery_lines(spark, args.raw), args.events, args.quarantine
    )


@_command("append", "raw events")
def _append(spark, args):
    """Append deliveries that are not yet in the event table."""
    ingest.append_new_deliveries(spark, args.raw, args.events)


@_command("merge-events", "raw events --history")
def _merge_events(spark, args):
    """Upsert deliveries into a table that keeps the latest version of each event id."""
    history_df = events.read_event_table(spark, args.history) if args.history else None
    merge.merge_delivery(
        events.read_delivered_events(spark, args.raw), args.events, history_df
    )


@_command("store-hourly", "events output --date")
def _store_hourly(spark, args):
    """Write the events partitioned by date and hour."""
    events_df = events.read_event_table(spark, args.events)
    if args.date:
        events.overwrite_hourly_date_partition(events_df, args.output, args.date)
    else:
        events.write_hourly_event_table(events_df, args.output)


@_command("export-events", "events raw")
def _export_events(spark, args):
    """Export the event table as daily JSON Lines directories."""
    events.write_daily_jsonl(events.read_event_table(spark, args.events), args.raw)


@_command("upsert-accounts", "export accounts --initial")
def _upsert_accounts(spark, args):
    """Upsert a CSV export into the stored user dimension."""
    initial_df = accounts.read_accounts(spark, args.initial) if args.initial else None
    merge.upsert_accounts(
        accounts.read_account_export(spark, args.export), args.accounts, initial_df
    )


@_command("export-accounts", "accounts export")
def _export_accounts(spark, args):
    """Export the user dimension as CSV with a header."""
    accounts.write_accounts_csv(
        accounts.read_accounts(spark, args.accounts), args.export
    )


@_command(
    "features",
    "events accounts features --as-of --event-types --channels --discover --max-categories --trailing-days",
)
def _features(spark, args):
    """Build the feature table."""
    paths = args.events, args.accounts, args.features
    features.build_feature_table(
        spark,
        *paths,
        args.as_of,
        _categories(args),
        args.trailing_days,
        args.max_categories,
    )


@_command("snapshots", "events output --cutoffs --event-types --channels")
def _snapshots(spark, args):
    """Write point-in-time feature snapshots for the cutoff dates."""
    features.write_snapshots(
        events.read_event_table(spark, args.events),
        args.output,
        args.cutoffs,
        _categories(args),
    )


@_command("refresh", "events accounts state features --as-of --event-types --channels")
def _refresh(spark, args):
    """Refresh the feature table incrementally, reading only new files in the event table."""
    state = refresh.FeatureState(spark, args.state, _categories(args))
    state.add_files(args.events)
    accounts_df = accounts.read_accounts(spark, args.accounts)
    refresh.refresh_feature_table(
        state, accounts_df, args.features, args.as_of or utc_now()
    )


@_command("segment", "features segments --count --inputs --seed")
def _segment(spark, args):
    """Cluster users into behavioural segments."""
    segment.build_segment_table(
        spark, args.features, args.segments, args.count, args.inputs, seed=args.seed
    )


@_command(
    "train",
    "features model comparison --segments --models --folds --holdout --choose-by --seed",
)
def _train(spark, args):
    """Compare churn classifiers and save the best."""
    settings = {
        "folds": args.folds,
        "holdout_fraction": args.holdout,
        "seed": args.seed,
        "choose_by": args.choose_by,
    }
    train.train_models(
        spark,
        args.features,
        args.model,
        args.comparison,
        args.segments,
        _select_models(args),
        **settings,
    )


@_command("report", "comparison output")
def _report(spark, args):
    """Write an evaluation report for every model comparison."""
    report.report_on_folder(spark, args.comparison, args.output)


@_command("score", "features model scores --segments --tier-names --tier-edges")
def _score(spark, args):
    """Score every user with a churn probability and a risk tier."""
    tiers = RiskTiers(tuple(args.tier_names), tuple(args.tier_edges))
    score.build_scored_table(
        spark, args.features, args.model, args.scores, args.segments, tiers
    )


@_command("rescore", "events raw accounts model scores --as-of")
def _rescore(spark, args):
    """Rescore the users in deliveries that are not in the event table yet."""
    history_df = events.read_event_table(spark, args.events)
    delivery_df = events.read_delivered_events(spark, args.raw)
    accounts_df = accounts.read_accounts(spark, args.accounts)
    model = load_model(spark, args.model)
    score.rescore_active_users(
        history_df,
        delivery_df,
        accounts_df,
        model,
        args.scores,
        args.as_of or utc_now(),
    )


@_command("explain", "features model output")
def _explain(spark, args):
    """Rank the features that increase each high-risk user's score."""
    explanations_df = explain_scores(
        read_model_inputs(spark, args.features), load_model(spark, args.model)
    )
    write_user_table(explanations_df, args.output)


@_command("retrain", "events changes model output --cutoffs --label-days")
def _retrain(spark, args):
    """Train on the earlier cutoffs, compare with the saved model on the latest cutoff, and save the better model."""
    events_df = events.read_event_table(spark, args.events)
    changes_df = spark.read.parquet(args.changes)
    categories = categories_of(load_model(spark, args.model))
    with Workspace(spark, "retrain") as workspace:
        snapshots = workspace.stage(
            build_labelled_features(
                events_df, changes_df, args.cutoffs, args.label_days, categories
            )
        )
        promote.retrain_and_promote(
            snapshots, args.model, args.output, max(args.cutoffs), args.label_days
        )


@_command("stream-ingest", "raw events checkpoint --interval")
def _stream_ingest(spark, args):
    """Ingest delivery files as they land."""
    writer = ingest_writer(events.stream_delivery_lines(spark, args.raw), args.events)
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-dedupe", "events output checkpoint --interval")
def _stream_dedupe(spark, args):
    """Deduplicate the event stream, emitting each version of an event once."""
    writer = deduplicating_writer(
        events.stream_event_table(spark, args.events), args.output
    )
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-hourly", "events output checkpoint --interval")
def _stream_hourly(spark, args):
    """Maintain event, purchase and revenue totals per hour and channel."""
    writer = activity.hourly_activity_writer(
        events.stream_event_table(spark, args.events), args.output
    )
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-subscriptions", "events accounts output checkpoint --interval")
def _stream_subscriptions(spark, args):
    """Maintain daily activity aggregates per subscription tier."""
    stream = events.stream_event_table(spark, args.events)
    accounts_df = accounts.read_accounts(spark, args.accounts)
    writer = activity.subscription_activity_writer(stream, accounts_df, args.output)
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-features", "events accounts features checkpoint --as-of --interval")
def _stream_features(spark, args):
    """Update the feature table as events arrive."""
    stream = events.stream_event_table(spark, args.events)
    accounts_df = accounts.read_accounts(spark, args.accounts)
    writer = users.feature_writer(stream, accounts_df, args.features, args.as_of)
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-scores", "events accounts model scores checkpoint --as-of --interval")
def _stream_scores(spark, args):
    """Rescore users as their events arrive."""
    stream = events.stream_event_table(spark, args.events)
    accounts_df = accounts.read_accounts(spark, args.accounts)
    writer = users.score_writer(
        stream, accounts_df, load_model(spark, args.model), args.scores, args.as_of
    )
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("stream-inactivity", "events output checkpoint --quiet-days --interval")
def _stream_inactivity(spark, args):
    """Track when users become inactive and when they reactivate."""
    stream = events.stream_event_table(spark, args.events)
    writer = inactivity.inactivity_writer(stream, args.output, args.quiet_days)
    run_stream(spark, writer, args.checkpoint, args.interval)


@_command("query", "name data --as-of --output")
def _query(spark, args):
    """Run a predefined query on a directory of tables."""
    query = discover_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query).parameters:
        _parser.error(f"{args.name} takes no --as-of")
    result = query(spark, args.data, **({"as_of": args.as_of} if args.as_of else {}))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser.parse_args(argv)
    if args.list_queries:
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in discover_queries().items()
            )
        )
        return
    if "job" not in args:
        _parser.error("a command is required")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ebbtide").setLevel(logging.INFO)
    args.job(SparkSession.builder.appName("ebbtide").getOrCreate(), args)
