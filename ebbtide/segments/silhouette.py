"""Estimate segment silhouette scores without computing all pairwise distances."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import SEED, USER
from ebbtide.functions.arithmetic import safe_divide
from ebbtide.runtime import collect_at_most, ship_package
from ebbtide.segments.kmeans import assign_segments
from ebbtide.segments.points import Point, UserPoints

TOLERANCE = 0.05
_STANDARD_ERRORS = 3
_USERS_PER_CHUNK = 16


class _SegmentSample(NamedTuple):
    """A sample of a segment's users, with a correction for sampling error in their mean distance to its centre."""

    segment_id: int
    size: int
    members: np.ndarray
    correction: float

    def mean_distances(self, users: np.ndarray) -> np.ndarray:
        # Append squared norms and ones so that a single matrix product gives all squared distances.
        left = np.column_stack(
            [-2 * users, (users**2).sum(axis=1), np.ones(len(users))]
        )
        right = np.vstack(
            [self.members.T, np.ones(len(self.members)), (self.members**2).sum(axis=1)]
        )
        means = np.empty(len(users))
        for start in range(0, len(users), _USERS_PER_CHUNK):
            sq_dist = left[start : start + _USERS_PER_CHUNK] @ right
            means[start : start + _USERS_PER_CHUNK] = np.sqrt(
                np.abs(sq_dist, out=sq_dist), out=sq_dist
            ).mean(axis=1)
        return np.maximum(means + self.correction, 0.0)


def estimate_silhouettes(
    points: UserPoints,
    centres: Mapping[int, Point],
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact size and estimated mean Euclidean silhouette of each non-empty segment.

    Every user is compared with a random sample of each segment. The difference between the exact and sampled
    mean distance to the segment's centre is added as a correction. The remaining error is bounded by the
    user's own distance to that centre, so including or omitting extreme outliers cannot distort the estimate.
    A sample of n users therefore has a standard error of at most about 1 / sqrt(n), and n is chosen so that
    three standard errors are within ``tolerance``. Segments with at most n users are measured exactly.
    """
    if not 0.001 <= tolerance <= 0.3:
        raise ValueError(f"The tolerance must be from 0.001 to 0.3, not {tolerance}")
    sample_size = math.ceil((_STANDARD_ERRORS / tolerance) ** 2)
    spark = points.users.sparkSession
    assignments = assign_segments(points, centres)
    ship_package(spark)
    samples = spark.sparkContext.broadcast(
        _sample_segments(assignments, points.axes, sample_size, seed)
    )

    @F.arrow_udf("within double, between double")
    def mean_distances(segment_ids: pa.Array, *axes: pa.Array) -> pa.Array:
        users = np.column_stack([axis.to_numpy() for axis in axes])
        within, between = np.full(len(users), np.nan), np.full(len(users), np.nan)
        for sample in samples.value:
            distances = sample.mean_distances(users)
            in_segment = segment_ids.to_numpy() == sample.segment_id
            between = np.where(in_segment, between, np.fmin(between, distances))
            if sample.size > 1:
                within = np.where(
                    in_segment, distances * sample.size / (sample.size - 1), within
                )
        columns = [
            pa.array(values, mask=np.isnan(values)) for values in (within, between)
        ]
        return pa.StructArray.from_arrays(columns, ["within", "between"])

    return (
        assignments.select(
            "segment_id", mean_distances("segment_id", *points.axes).alias("distances")
        )
        .select("segment_id", "distances.*")
        .groupBy("segment_id")
        .agg(F.count("*").alias("size"), _mean_silhouette())
    )


def _sample_segments(
    assignments: DataFrame, axes: Sequence[str], sample_size: int, seed: int
) -> list[_SegmentSample]:
    """Sample about ``sample_size`` users per segment, hashing the user id to avoid a distributed sort."""
    segments = sorted(
        assignments.groupBy("segment_id").agg(F.count("*"), F.avg("distance")).collect()
    )
    fraction = F.coalesce(
        *(
            F.when(F.col("segment_id") == segment_id, sample_size / size)
            for segment_id, size, _ in segments
        ),
        F.lit(0.0),
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), USER), 11) / 2.0**53
    sampled_users = assignments.filter(uniform_hash < fraction).select(
        "segment_id", "distance", *axes
    )
    rows = sorted(
        collect_at_most(sampled_users, 2 * sample_size * len(segments), "panel members")
    )
    samples = []
    for segment_id, size, mean_distance in segments:
        members = np.array([row[1:] for row in rows if row.segment_id == segment_id])
        samples.append(
            _SegmentSample(
                segment_id, size, members[:, 1:], mean_distance - members[:, 0].mean()
            )
        )
    return samples


def _mean_silhouette() -> Column:
    """Compute the mean silhouette from the ``within`` and ``between`` distances.

    ``within`` is null for a single-user segment, which scores 0. ``between`` is null if there is no other segment.
    """
    within = F.col("within")
    between = F.col("between")
    silhouette = safe_divide(between - within, F.greatest(within, between))
    return F.avg(F.when(between.isNotNull(), silhouette)).alias("silhouette")
