"""Feature standardization using the mean and population standard deviation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.sql import identifier, literal
from ebbtide.operators.features import build_input_array


@dataclass(frozen=True)
class ScalerStats:
    """Per-input means (``centres``) and standard deviations (``spreads``), fitted on ``users`` rows.

    A standard deviation of 0 indicates a constant input.
    """

    inputs: Sequence[str]
    centres: Sequence[float]
    spreads: Sequence[float]
    users: int = 0

    def expressions(self) -> list[str]:
        """Return SQL expressions that standardize the inputs. Constant inputs are only centred."""
        return [
            f"({identifier(name)} - {literal(mean)}) / {literal(stddev or 1.0)}"
            for name, mean, stddev in zip(self.inputs, self.centres, self.spreads)
        ]

    def standardize(self, point: Sequence[float]) -> list[float]:
        """Convert a point to z-scores. Constant inputs carry no information and map to 0."""
        return [
            (value - mean) / stddev if stddev else 0.0
            for value, mean, stddev in zip(point, self.centres, self.spreads)
        ]

    def restore(self, point: Sequence[float]) -> list[float]:
        """Convert a standardized point back to the original scale."""
        return [
            value * stddev + mean
            for value, mean, stddev in zip(point, self.centres, self.spreads)
        ]


def fit_scaler_stats(users: DataFrame, input_cols: Sequence[str]) -> ScalerStats:
    """Compute scaling statistics for all inputs in one pass. Return an identity scaler if ``users`` is empty."""
    stats = (
        users.select(
            F.posexplode(build_input_array(input_cols)).alias("input", "value")
        )
        .groupBy("input")
        .agg(
            F.count("*").alias("users"),
            F.avg("value").alias("mean"),
            F.stddev_pop("value").alias("deviation"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count_if(F.isnull("value")).alias("missing"),
        )
        .collect()
    )
    means = [0.0] * len(input_cols)
    stddevs = [1.0] * len(input_cols)
    for row in stats:
        if row.missing or not math.isfinite(row.deviation):
            raise ValueError(
                f"Input {input_cols[row.input]} has missing or infinite values"
            )
        # Compare min and max to detect constant inputs, since summation can introduce rounding error.
        is_constant = row.low == row.high
        means[row.input], stddevs[row.input] = (
            (row.low, 0.0) if is_constant else (row.mean, row.deviation)
        )
    return ScalerStats(list(input_cols), means, stddevs, stats[0].users if stats else 0)
