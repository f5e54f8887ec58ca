"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.frames import skew_safe_left_join
from ebbtide.runtime import materialize, ship_package

EDGES_PER_CHUNK = 1 << 20


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node ID in its ``component``.

    Uses randomized graph contraction. In each iteration, tasks compute local components per chunk of edges, and
    each node is assigned to the leader with the lowest random priority across all tasks. This removes a constant
    fraction of the nodes per iteration, even on a long chain (Bögeholz, Brand and Todor, 2020), and nearly all
    of them when neighbouring edges are stored close together.
    """
    spark = edges.sparkSession
    ship_package(spark)
    node_type = edges.schema["a"].dataType.simpleString()
    star_schema = f"node {node_type}, leader {node_type}, priority long"

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_to_stars, _rebatch(batches, edges_per_chunk))

    membership = None
    for iteration in count():
        priorities = (
            F.xxhash64(F.lit(iteration), endpoint).alias(f"{endpoint}_priority")
            for endpoint in ("a", "b")
        )
        stars = materialize(
            edges.select("a", "b", *priorities).mapInArrow(
                contract_partition, star_schema
            )
        )
        parents = materialize(
            stars.groupBy("node").agg(F.min_by("leader", "priority").alias("parent"))
        )
        membership = (
            parents
            if membership is None
            else materialize(_advance_to_grandparents(membership, parents))
        )
        links = (
            stars.join(parents, "node")
            .select(F.col("parent").alias("a"), "leader")
            .distinct()
        )
        contracted = links.join(parents.toDF("leader", "b"), "leader").select("a", "b")
        edges = materialize(contracted.filter(F.col("a") != F.col("b")))
        if edges.isEmpty():
            break

    component_ids = membership.groupBy("parent").agg(F.min("node").alias("component"))
    return skew_safe_left_join(
        membership, component_ids, "parent", spread_by="node"
    ).select("node", "component")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in ``range(num_nodes)`` to the smallest node in its component, given one task's edges."""
    leader = np.arange(num_nodes)
    while not np.array_equal(src, dst):
        np.minimum.at(leader, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
        src, dst = leader[src], leader[dst]
    return leader


def _advance_to_grandparents(membership: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each node's parent with its grandparent, if it has one (pointer jumping)."""
    joined = skew_safe_left_join(
        membership, parents.toDF("parent", "next"), "parent", spread_by="node"
    )
    return joined.select("node", F.coalesce("next", "parent").alias("parent"))


def _rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for offset in range(0, len(batch), target_rows):
            pending.append(batch.slice(offset, target_rows))
            if sum(map(len, pending)) >= target_rows:
                yield pa.concat_batches(pending)
                pending = []
    if pending:
        yield pa.concat_batches(pending)


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in the batch to the lowest-priority node in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    priorities = np.empty(len(endpoints.dictionary), np.int64)
    priorities[endpoints.indices.to_numpy()] = np.concatenate(
        [edges["a_priority"], edges["b_priority"]]
    )
    by_priority = priorities.argsort()
    src, dst = by_priority.argsort()[endpoints.indices.to_numpy()].reshape(2, -1)
    leader = local_connected_components(src, dst, len(by_priority))
    nodes = endpoints.dictionary.take(by_priority)
    return pa.record_batch(
        {
            "node": nodes,
            "leader": nodes.take(leader),
            "priority": priorities[by_priority][leader],
        }
    )
