"""Select the number of segments with a k-means parameter sweep."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.frames import create_local_dataframe
from ebbtide.segments.kmeans import best_centres, point_blocks
from ebbtide.segments.lloyd import PointBlock
from ebbtide.segments.points import UserPoints

_SWEEP_SCHEMA = "k int, cluster int, centre array<double>, size bigint, within_ss double, silhouette double"


class _ClusterStats(NamedTuple):
    centres: np.ndarray
    sizes: np.ndarray
    within_ss: np.ndarray
    means: np.ndarray


def sweep_segment_counts(
    points: UserPoints, k_values: Sequence[int], **kmeans_settings
) -> DataFrame:
    """Return the centre, size, within-cluster sum of squares and mean silhouette per ``k`` and ``cluster``.

    Any ``k`` above the number of distinct points is skipped. The silhouette uses squared distances, so it can
    be computed exactly in two extra passes over the users: the mean squared distance to a cluster's users is
    the squared distance to their mean plus their variance.
    """
    if min(k_values) < 2:
        raise ValueError("A silhouette needs at least two segments")
    rows_per_k = []
    if points.scale.users:
        with point_blocks(points) as blocks:
            centres_by_k = best_centres(blocks, k_values, **kmeans_settings)
            valid_centres = [
                np.array(centres)
                for k, centres in centres_by_k.items()
                if len(centres) == k
            ]
            clusters = list(
                map(
                    _to_cluster_stats,
                    valid_centres,
                    blocks.aggregate(
                        valid_centres, _compute_cluster_sums, operator.add
                    ),
                )
            )
            rows_per_k = map(
                _to_sweep_rows,
                clusters,
                blocks.aggregate(clusters, _compute_silhouette_sums, operator.add),
            )
    return create_local_dataframe(
        points.users.sparkSession,
        (row for rows in rows_per_k for row in rows),
        _SWEEP_SCHEMA,
    )


def select_best_segment_count(sweep: DataFrame) -> int | None:
    """Return the ``k`` with the highest mean silhouette over all users, breaking ties by smallest ``k``."""
    weighted_mean = F.sum(F.col("silhouette") * F.col("size")) / F.sum("size")
    best = (
        sweep.groupBy("k")
        .agg(weighted_mean.alias("silhouette"))
        .orderBy(F.desc("silhouette"), "k")
        .first()
    )
    return best.k if best else None


def _compute_cluster_sums(centres: np.ndarray, block: PointBlock) -> np.ndarray:
    labels, squared_distances = block.nearest(centres)
    weights = (None, squared_distances, *block.axes)
    return np.array([np.bincount(labels, values, len(centres)) for values in weights])


def _to_cluster_stats(centres: np.ndarray, sums: np.ndarray) -> _ClusterStats:
    return _ClusterStats(
        centres, sizes=sums[0], within_ss=sums[1], means=(sums[2:] / sums[0]).T
    )


def _compute_silhouette_sums(clusters: _ClusterStats, block: PointBlock) -> np.ndarray:
    labels, _ = block.nearest(clusters.centres)
    user_indices = np.arange(len(labels))
    cluster_sizes = clusters.sizes[labels]
    variances = clusters.within_ss / clusters.sizes - (
        (clusters.means - clusters.centres) ** 2
    ).sum(axis=1)
    distances = (
        np.array([block.squared_distances(mean) for mean in clusters.means])
        + variances[:, None]
    )

    within = (
        distances[labels, user_indices].clip(min=0)
        * cluster_sizes
        / np.maximum(cluster_sizes - 1, 1)
    )
    distances[labels, user_indices] = np.inf
    between = distances.min(axis=0)
    silhouettes = np.where(
        cluster_sizes > 1, (between - within) / np.maximum(within, between), 0.0
    )
    return np.bincount(labels, silhouettes, len(clusters.centres))


def _to_sweep_rows(clusters: _ClusterStats, silhouette_sums: np.ndarray) -> list[tuple]:
    stats = zip(
        clusters.centres.tolist(), clusters.sizes, clusters.within_ss, silhouette_sums
    )
    return [
        (
            len(clusters.centres),
            cluster,
            centre,
            int(size),
            float(within_ss),
            float(silhouette_sum / size),
        )
        for cluster, (centre, size, within_ss, silhouette_sum) in enumerate(stats)
    ]
