"""Iterative aggregation over cached rows, as used by tree boosting and k-means.

This is the only module that uses RDDs. A fit makes hundreds of short passes, and planning a DataFrame
query for each would cost more than the pass itself.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Generic, NamedTuple, TypeVar

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ebbtide.runtime import ensure_checkpoint_root, ship_package
from ebbtide.sources.files import remove_checkpoint

# B: block, Q: query, M: mergeable aggregate, A: finalized result, N: state carried to the next pass.
B = TypeVar("B")
Q = TypeVar("Q")
M = TypeVar("M")
A = TypeVar("A")
N = TypeVar("N")

_MIN_PARTITIONS = 2
_MAX_PARTITION_ROWS = 1 << 20
_MERGE_FAN_IN = 32
_MAX_COLLECTED_BYTES = 32 << 20


class RowBlocks(Generic[B]):
    """The rows of a DataFrame, packed into NumPy blocks that stay cached on the executors.

    Blocks are checkpointed to shared storage, so losing an executor only requires rereading its partitions.
    There are always multiple partitions, spread over as many cores as possible while keeping ``min_partition_rows``
    in each; below that, merging partial results costs more than computing them. Partitions are capped at about a
    million rows.
    """

    def __init__(
        self,
        df: DataFrame,
        rows: int,
        pack_fn: Callable[[pa.RecordBatch], B],
        min_partition_rows: int,
    ):
        self._spark = df.sparkSession
        self._cores = self._spark.sparkContext.defaultParallelism
        target_partitions = self._cores // math.ceil(
            self._cores / max(1, rows // min_partition_rows)
        )
        self.partitions = max(
            _MIN_PARTITIONS, target_partitions, math.ceil(rows / _MAX_PARTITION_ROWS)
        )
        ensure_checkpoint_root(self._spark)
        ship_package(self._spark)

        def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch({"block": [pickle.dumps(pack_fn(batch))]})
                for batch in batches
                if len(batch)
            )

        packed = df.repartition(self.partitions).mapInArrow(
            pack_batches, "block binary"
        )
        self._versions: list[RDD] = []
        self._keep(packed.rdd.map(lambda row: pickle.loads(row.block)))

    def __enter__(self) -> RowBlocks[B]:
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def update(self, update_fn: Callable[[B], B]) -> None:
        """Replace every block with ``update_fn(block)``, evaluated lazily during the next pass."""
        self._keep(self._versions[-1].map(update_fn))

    def aggregate(
        self,
        queries: Sequence[Q],
        map_fn: Callable[[Q, B], M],
        merge_fn: Callable[[M, M], M],
        partial_bytes: int = 0,
    ) -> list[M]:
        """Evaluate all ``queries`` on every block in one pass and return the merged aggregate for each.

        Partial aggregates are tree-reduced on the executors with bounded fan-in until they are small enough to
        collect. Set ``partial_bytes`` to their size per partition when it is significant.
        """
        num_queries = len(queries)
        num_groups = self.partitions
        totals = self._measure(queries, map_fn, merge_fn)
        while num_groups > 1 and (
            num_groups > _MERGE_FAN_IN
            or num_groups * partial_bytes > _MAX_COLLECTED_BYTES
        ):
            totals, num_groups = self._merge_groups(
                totals, num_groups, num_queries, merge_fn
            )

        merged: dict[int, M] = {}
        for (query_index, _), total in sorted(
            totals.collect(), key=lambda item: item[0]
        ):
            merged[query_index] = (
                merge_fn(merged[query_index], total) if query_index in merged else total
            )
        if num_groups < self.partitions:
            totals.cleanShuffleDependencies()
        self._release(keep=1)
        return [merged[query_index] for query_index in range(num_queries)]

    def _measure(
        self,
        queries: Sequence[Q],
        map_fn: Callable[[Q, B], M],
        merge_fn: Callable[[M, M], M],
    ) -> RDD:
        """Compute one partial aggregate per (query index, partition), sharding the queries across any spare cores."""
        current_rdd = self._versions[-1]
        num_partitions = self.partitions
        num_shards = max(1, min(len(queries), self._cores // num_partitions))

        def aggregate_partition(
            task_index: int, blocks: Iterable[B]
        ) -> Iterator[tuple[tuple[int, int], M]]:
            shard, partition = divmod(task_index, num_partitions)
            totals: dict[int, M] = {}
            for block in blocks:
                for query_index in range(shard, len(queries), num_shards):
                    partial = map_fn(queries[query_index], block)
                    totals[query_index] = (
                        merge_fn(totals[query_index], partial)
                        if query_index in totals
                        else partial
                    )
            return (
                ((query_index, partition), total)
                for query_index, total in totals.items()
            )

        if num_shards not in self._by_lanes:
            # Materialize first, or tasks reading the same partition would race to cache it.
            current_rdd.count()
            self._by_lanes[num_shards] = current_rdd.context.union(
                [current_rdd] * num_shards
            )
        return self._by_lanes[num_shards].mapPartitionsWithIndex(aggregate_partition)

    def _merge_groups(
        self, totals: RDD, num_groups: int, count: int, merge_fn: Callable[[M, M], M]
    ) -> tuple[RDD, int]:
        """Run one tree-reduce step for each of ``count`` queries; return the merged RDD and the new group count."""
        num_groups = math.ceil(num_groups / _MERGE_FAN_IN)
        regrouped = totals.map(
            lambda item: ((item[0][0], item[0][1] // _MERGE_FAN_IN), item[1])
        )
        num_tasks = min(num_groups * count, max(self._cores, self.partitions))
        return (
            regrouped.reduceByKey(
                merge_fn, num_tasks, partitionFunc=lambda key: key[1] * count + key[0]
            ),
            num_groups,
        )

    def _keep(self, blocks: RDD) -> None:
        blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
        self._versions.append(blocks)
        self._by_lanes = {1: blocks}

    def _release(self, keep: int) -> None:
        """Unpersist all but the latest ``keep`` versions of the blocks and delete their checkpoints."""
        while len(self._versions) > keep:
            blocks = self._versions.pop(0).unpersist()
            if blocks.isCheckpointed():
                remove_checkpoint(self._spark, blocks)


class MultiPassAggregation(Generic[B, Q, M]):
    """A short series of stateful passes over ``blocks`` for the same integer keys, such as one pass per tree level.

    Each key's merged aggregate is finalized into a small result and a state that is passed to its next finalizer.
    This runs on the executors and the state stays cached there, so the driver receives only the results. Lost state
    is recomputed from earlier passes, so the series must be short and the blocks must not be updated during it.
    ``on_driver`` saves one shuffle per pass when the combined aggregates are small.
    """

    def __init__(
        self,
        blocks: RowBlocks[B],
        map_fn: Callable[[Q, B], M],
        merge_fn: Callable[[M, M], M],
        on_driver: bool,
    ):
        self._blocks = blocks
        self._measure = map_fn
        self._merge = merge_fn
        self._on_driver = on_driver
        self._notes: dict = {}
        self._passes: list[RDD] = []

    def __enter__(self) -> MultiPassAggregation[B, Q, M]:
        return self

    def __exit__(self, *_) -> None:
        for pass_rdd in self._passes:
            pass_rdd.unpersist()
        if self._passes:
            self._passes[-1].cleanShuffleDependencies()

    def ask(
        self,
        queries: Mapping[int, Q],
        finalizers: Mapping[int, Callable[[M, N | None], tuple[A, N]]],
        partial_bytes: int = 0,
    ) -> dict[int, A]:
        """Run one pass and return the result for each key. Partial aggregates may be merged in any order."""
        if not self._on_driver:
            return self._ask_in_tasks(queries, finalizers)
        totals = self._blocks.aggregate(
            list(queries.values()), self._measure, self._merge, partial_bytes
        )
        results, prev_states, self._notes = {}, self._notes, {}
        for key, total in zip(queries, totals):
            results[key], self._notes[key] = finalizers[key](
                total, prev_states.get(key)
            )
        return results

    def _ask_in_tasks(
        self, queries: Mapping[int, Q], finalizers: Mapping[int, Callable]
    ) -> dict:
        blocks, keys = self._blocks, list(queries)
        partials = blocks._measure(list(queries.values()), self._measure, self._merge)
        num_groups = blocks.partitions
        while num_groups > _MERGE_FAN_IN:
            partials, num_groups = blocks._merge_groups(
                partials, num_groups, len(keys), self._merge
            )
        # Co-partition the totals with the previous pass to avoid shuffling its state.
        num_tasks = (
            self._passes[0].getNumPartitions()
            if self._passes
            else min(len(keys), blocks._cores)
        )
        totals = partials.map(lambda item: (keys[item[0][0]], item[1])).reduceByKey(
            self._merge, num_tasks, int
        )

        def finalize_partition(
            items: Iterable[tuple],
        ) -> Iterator[tuple[int, _PassResult]]:
            aggregates, prev_states = {}, {}
            for key, item in items:
                if isinstance(item, _PassResult):
                    prev_states[key] = item.note
                else:
                    aggregates[key] = item
            for key, total in aggregates.items():
                yield key, _PassResult(*finalizers[key](total, prev_states.get(key)))

        totals_and_state = totals.union(self._passes[-1]) if self._passes else totals
        pass_rdd = totals_and_state.mapPartitions(
            finalize_partition, preservesPartitioning=True
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self._passes.append(pass_rdd)
        results = pass_rdd.mapValues(lambda result: result.answer).collectAsMap()
        blocks._release(keep=1)
        return results


class _PassResult(NamedTuple):
    answer: object
    note: object
