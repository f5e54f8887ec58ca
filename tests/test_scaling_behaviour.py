"""Tests for cluster-scale behaviour: query plans, data skew, cache eviction and shared storage."""

import operator
import re
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.operators.blocks import RowBlocks
from ebbtide.operators.features import build_user_features
from ebbtide.operators.frames import skew_safe_left_join
from ebbtide.operators.merges import merge_events
from ebbtide.operators.metrics import roc_auc
from ebbtide.operators.splits import assign_folds
from ebbtide.plans import scoring, tables
from ebbtide.runtime import (
    Workspace,
    ensure_checkpoint_root,
    collect_at_most,
    session_setting,
    stage,
)
from ebbtide.sources.key_sets import KeySet
from tests.support import make_accounts_df, assert_same_rows, get_executed_plan

NUM_ROWS = 120_000


def max_shuffle_partition_bytes(df):
    """Execute ``df`` and return the size in bytes of its largest shuffle partition."""
    df.collect()
    sizes = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            sizes += node.mapStats().get().bytesByPartitionId()
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        stack += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return max(sizes)


def make_page_events_df(spark, hot):
    """Create events that each have a distinct page. If ``hot``, a third of them belong to one user."""
    row_id = F.col("id")
    return spark.range(NUM_ROWS).select(
        row_id.cast("string").alias("event_id"),
        F.when(F.lit(hot) & (row_id % 3 == 0), "kiosk")
        .otherwise((row_id % 5000).cast("string"))
        .alias("user_id"),
        F.md5(row_id.cast("string")).alias("page"),
        *(F.lit("x").alias(name) for name in ("event_type", "device", "channel")),
        *(
            F.lit(1).alias(name)
            for name in ("session_duration_s", "pages_viewed", "revenue", "line_id")
        ),
        F.lit("2025-03-01").cast("timestamp_ntz").alias("event_timestamp"),
        F.lit("2025-03-01").cast("date").alias("drop_date"),
    )


@pytest.mark.usefixtures("many_partitions")
def test_hot_user_id_does_not_skew_feature_partitions(spark):
    uniform_df, skewed_df = (
        build_user_features(
            make_page_events_df(spark, hot),
            make_accounts_df(spark),
            datetime(2025, 4, 1),
        )
        for hot in (False, True)
    )
    assert max_shuffle_partition_bytes(skewed_df) < 1.2 * max_shuffle_partition_bytes(
        uniform_df
    )
    assert skewed_df.filter("user_id = 'kiosk'").first().unique_pages == NUM_ROWS // 3


@pytest.mark.usefixtures("many_partitions")
def test_hot_event_id_does_not_skew_merge_partitions(spark):
    uniform_df = make_page_events_df(spark, hot=True)
    skewed_df = uniform_df.withColumn(
        "event_id",
        F.when(F.col("user_id") == "kiosk", "resent").otherwise(F.col("event_id")),
    )
    sizes = [
        max_shuffle_partition_bytes(merge_events(df, df).agg(F.max("page")))
        for df in (uniform_df, skewed_df)
    ]
    assert sizes[1] < sizes[0]


@pytest.mark.usefixtures("many_partitions")
def test_ranking_distributes_large_group_across_partitions(spark):
    df = spark.range(NUM_ROWS).select(
        F.md5(F.col("id").cast("string")).alias("user_id"),
        F.lit("only").alias("model"),
        (F.col("id") % 50 == 0).cast("int").alias("churned"),
        F.rand(1).alias("probability"),
    )
    users_df = df.select("user_id", "churned")
    scores_df = df.drop("user_id")
    assert (
        max_shuffle_partition_bytes(assign_folds(users_df))
        < max_shuffle_partition_bytes(users_df.repartition(1)) / 2
    )
    assert (
        max_shuffle_partition_bytes(roc_auc(scores_df, ["model"]))
        < max_shuffle_partition_bytes(scores_df.repartition(1)) / 2
    )


@pytest.mark.usefixtures("many_partitions")
def test_skew_safe_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "md5(string(id)) AS user_id", "if(id < 10, id, -1) AS key"
    )
    lookup_df = spark.range(-1, 5).selectExpr("id AS key", "string(id) AS name")
    joined_df = skew_safe_left_join(skewed_df, lookup_df, "key", spread_by="user_id")
    assert (
        max_shuffle_partition_bytes(joined_df)
        < max_shuffle_partition_bytes(skewed_df.join(lookup_df, "key", "left")) / 4
    )
    assert joined_df.selectExpr("count(*)", "count_if(name = string(key))").first() == (
        NUM_ROWS,
        NUM_ROWS - 5,
    )


def test_scoring_prunes_columns_calls_python_once_and_limits_before_shuffle(
    spark, messy_dir
):
    plan = get_executed_plan(scoring.top_risk_users(spark, messy_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert not re.search(
        "drop_date|SinglePartition|NestedLoop|Cartesian|BatchEvalPython", plan
    )
    assert "Python" not in get_executed_plan(
        tables.features(spark, messy_dir, tables.HISTORY_END)
    )


@pytest.mark.usefixtures("many_partitions")
def test_features_and_risk_tier_migration_scan_events_once(spark, messy_dir):
    for df in tables.features(
        spark, messy_dir, tables.HISTORY_END
    ), scoring.risk_tier_migration(spark, messy_dir):
        assert (
            len(
                re.findall(
                    r"FileScan parquet \[[^]]*(?:page|event_id)", get_executed_plan(df)
                )
            )
            == 1
        )


def test_rescoring_returns_same_rows_with_and_without_broadcast(
    spark, messy_dir, monkeypatch
):
    broadcast_result_df = scoring.rescore_new_activity(spark, messy_dir)
    monkeypatch.setattr("ebbtide.operators.frames.BROADCAST_BYTES", 0)
    assert_same_rows(
        scoring.rescore_new_activity(spark, messy_dir), broadcast_result_df
    )


@pytest.mark.usefixtures("many_partitions")
def test_key_set_lookup_does_not_shuffle_stored_keys(spark, tmp_path):
    def make_keys_df(start, end):
        return spark.range(start, end).selectExpr("binary(string(id)) AS key")

    def measure_and_stage(df):
        shuffle_sizes.append(max_shuffle_partition_bytes(df))
        return stage(df)

    shuffle_sizes = []
    key_dirs = KeySet(spark, str(tmp_path), "key", 3, []).with_keys(
        make_keys_df(0, NUM_ROWS // 2)
    )
    key_dirs = KeySet(spark, str(tmp_path), "key", 3, key_dirs).with_keys(
        make_keys_df(NUM_ROWS // 2, NUM_ROWS)
    )
    unseen_df = KeySet(spark, str(tmp_path), "key", 3, key_dirs).unseen(
        make_keys_df(NUM_ROWS - 90, NUM_ROWS + 10), measure_and_stage
    )
    assert unseen_df.count() == 10 and max(shuffle_sizes) < 5000


def test_workspace_cleans_up_staged_tables_on_failure(spark):
    with pytest.raises(RuntimeError), Workspace(spark, "test") as workspace:
        (staged_file,) = (
            Path(urlparse(uri).path)
            for uri in workspace.stage(spark.range(0, 5, 1, 1)).inputFiles()
        )
        assert staged_file.exists()
        raise RuntimeError
    assert (
        not staged_file.parent.parent.exists()
        and staged_file.parent.parent.parent.exists()
    )


def test_row_blocks_tree_aggregate_and_survive_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr("ebbtide.operators.blocks._MERGE_FAN_IN", 3)
    monkeypatch.setattr("ebbtide.operators.blocks._MAX_PARTITION_ROWS", 100)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))

    def compute_power_sums(blocks):
        return blocks.aggregate(
            [0, 1], lambda power, block: (block**power).sum(), operator.add
        )

    with (
        session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "30"),
        RowBlocks(
            spark.range(1000),
            1000,
            lambda batch: np.array(batch["id"]),
            min_partition_rows=500,
        ) as blocks,
    ):
        assert blocks.partitions == 10
        assert compute_power_sums(blocks) == [1000, 499_500]
        blocks.update(lambda block: block + 1)
        assert compute_power_sums(blocks) == [1000, 500_500]
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert compute_power_sums(blocks) == [1000, 500_500]
    assert set(checkpoint_dir.glob("rdd-*")) == initial_checkpoints


def test_row_blocks_split_small_table_across_partitions(spark):
    with RowBlocks(spark.range(100), 100, len, min_partition_rows=10**6) as blocks:
        assert blocks.aggregate([None], lambda _, size: size, max)[0] < 60


def test_checkpoint_root_has_no_local_fallback_on_cluster():
    cluster_session = MagicMock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_root(cluster_session)
    cluster_session.conf.get.return_value = "hdfs:///shared/"
    assert ensure_checkpoint_root(cluster_session) == "hdfs:///shared"


def test_collect_at_most_raises_above_row_limit(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
