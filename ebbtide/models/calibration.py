"""Exact isotonic regression of observed churn on predicted probability, for multiple models at once.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order. The distinct probabilities
are therefore range-partitioned and pooled in parallel, then one task per model merges the partial results. A
partition of n rows yields at most about n^(2/3) pools, because their rates are distinct fractions; in practice it
yields far fewer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL
from ebbtide.operators.frames import fits_broadcast
from ebbtide.runtime import materialize, ship_package

# Number of equal-width probability bins used as the equi-join key between rows and calibration segments.
_CELLS = 1024


def fit_calibration(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the non-decreasing mapping that minimizes squared error against the label, per group of ``keys``.

    Each output row is a linear segment from (``start``, ``start_value``) up to (``end``, ``end_value``). A mapping's
    segments cover the real line and are constant at both ends. Rows with a null probability are skipped.
    """
    ship_package(predictions.sparkSession)
    pools = (
        predictions.filter(F.isnotnull("probability"))
        .groupBy(*keys, F.col("probability").alias("low"))
        .agg(
            F.max("probability").alias("high"),
            F.sum(LABEL).alias("churners"),
            F.count("*").alias("rows"),
        )
    )
    partitioned = materialize(
        pools.repartitionByRange(*keys, "low").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partial_pools = (
        partitioned.groupBy(*keys, "slice")
        .applyInArrow(_pool_adjacent_violators, partitioned.schema)
        .drop("slice")
    )
    merged_pools = partial_pools.groupBy(*keys).applyInArrow(
        _pool_adjacent_violators, pools.schema
    )

    def build_segment(start: Column, end: Column, end_value: Column) -> Column:
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            rate.alias("start_value"),
            end_value.alias("end_value"),
        )

    window = Window.partitionBy(*keys).orderBy("low")
    rate = F.col("churners") / F.col("rows")
    boundary_cols = {
        "low": F.when(F.row_number().over(window) == 1, -math.inf).otherwise(
            F.col("low")
        ),
        "next_low": F.lead("low", default=math.inf).over(window),
        "next_rate": F.coalesce(F.lead(rate).over(window), rate),
    }
    flat_segment = build_segment(F.col("low"), F.col("high"), rate)
    sloped_segment = build_segment(F.col("high"), F.col("next_low"), F.col("next_rate"))
    segments = merged_pools.withColumns(boundary_cols).select(
        *keys, F.inline(F.array(flat_segment, sloped_segment))
    )
    return segments.filter(F.col("start") < F.col("end"))


def apply_calibration(
    predictions: DataFrame, mappings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability``, dropping rows with a null probability or no matching mapping."""
    probability = F.col("probability")
    start = F.col("start")
    end = F.col("end")
    start_value = F.col("start_value")
    end_value = F.col("end_value")

    def to_bin(value: Column) -> Column:
        return F.floor(F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)) * _CELLS)

    segments = mappings.withColumn(
        "_cell", F.explode(F.sequence(to_bin(start), to_bin(end)))
    )
    segments = F.broadcast(segments) if fits_broadcast(segments) else segments
    joined = predictions.withColumn("_cell", to_bin(probability)).join(
        segments, [*keys, "_cell"]
    )
    fraction = F.when(
        end_value > start_value, (probability - start) / (end - start)
    ).otherwise(0.0)
    calibrated = F.least(
        start_value + (end_value - start_value) * fraction, end_value
    ).alias("calibrated_probability")
    return joined.filter((start <= probability) & (probability < end)).select(
        *predictions.columns, calibrated
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until churn rates strictly increase. Integer cross-multiplication keeps this exact."""
    pools = pools.sort_by("low")
    merged: list[tuple[int, int, int]] = []
    for start, (churners, rows) in enumerate(
        zip(pools["churners"].to_pylist(), pools["rows"].to_pylist())
    ):
        while merged and merged[-1][1] * rows >= churners * merged[-1][2]:
            start, prev_churners, prev_rows = merged.pop()
            churners = churners + prev_churners
            rows = rows + prev_rows
        merged.append((start, churners, rows))
    starts, churners, rows = map(list, zip(*merged))
    upper_bounds = pools["high"].take(
        [start - 1 for start in [*starts[1:], len(pools)]]
    )
    columns = {name: pools[name].take(starts) for name in pools.column_names}
    return pa.table(
        columns | {"high": upper_bounds, "churners": churners, "rows": rows}
    )
