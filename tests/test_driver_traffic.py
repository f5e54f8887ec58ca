"""Large training jobs keep their histograms on the executors."""

import operator
import pickle

import numpy as np
from ebbtide.operators import blocks


def test_aggregation_state_survives_cache_eviction_between_passes(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_MERGE_FAN_IN", 2)
    monkeypatch.setattr(blocks, "_MAX_PARTITION_ROWS", 20)

    def accumulate(total, previous_total):
        return (total + (previous_total or 0),) * 2

    finalizers = dict.fromkeys([0, 1], accumulate)
    with (
        blocks.RowBlocks(
            spark.range(100),
            100,
            lambda batch: np.array(batch["id"]),
            min_partition_rows=50,
        ) as row_blocks,
        blocks.MultiPassAggregation(
            row_blocks,
            lambda power, block: (block**power).sum(),
            operator.add,
            on_driver=False,
        ) as aggregation,
    ):
        assert aggregation.ask({0: 0, 1: 1}, finalizers) == {0: 100, 1: 4950}
        assert aggregation.ask({1: 0}, finalizers) == {1: 5050}
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        assert aggregation.ask({1: 1}, finalizers) == {1: 10_000}
