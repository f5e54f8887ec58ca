"""Behavioural segmentation queries and cluster quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import LABEL, SEGMENT_INPUTS, USER
from ebbtide.jobs.segment import build_segment_table
from ebbtide.operators.scoring import aggregate_risk_by_segment, score_users
from ebbtide.plans.tables import (
    HISTORY_END,
    features,
    load_user_points,
    write_features,
    table,
)
from ebbtide.runtime import materialize, make_scratch_path
from ebbtide.segments import density, kmeans, silhouette, sweep
from ebbtide.segments.points import Point, UserPoints, user_points
from ebbtide.sources.models import load_model

log = logging.getLogger(__name__)


def standardize_segment_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each user's segmentation features using statistics computed over all users."""
    points = load_user_points(spark, data_dir)
    return points.users.select(USER, *points.axes)


def segment_users(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Write the segment table and return each user's k-means segment."""
    features_path = write_features(spark, data_dir, as_of)
    segments_path = make_scratch_path(spark, "segments")
    result = build_segment_table(spark, features_path, segments_path)
    return result.table.select(USER, *SEGMENT_INPUTS, LABEL, "cluster")


def segment_profiles(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Compute the size, churn rate and feature means of each k-means segment."""
    users = materialize(
        features(spark, data_dir, as_of).select(USER, LABEL, *SEGMENT_INPUTS)
    )
    return kmeans.segment_profiles(kmeans.segment_users(users))


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's nearest predefined centre and the standardized distance to it."""
    points = load_user_points(spark, data_dir)
    return kmeans.assign_segments(
        points, _load_initial_centres(points, data_dir)
    ).select(USER, "segment_id", "distance")


def refine_segments(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Refit the predefined centres to current users, preserving IDs so segments stay comparable over time."""
    points = load_user_points(spark, data_dir)
    return kmeans.describe_centres(
        points,
        kmeans.refine_centres(
            points, _load_initial_centres(points, data_dir), iterations
        ),
    )


def segment_count_sweep(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 9)
) -> DataFrame:
    """Compute per-cluster compactness and silhouette for each k in ``counts``, to validate the choice of k=5."""
    cluster_metrics = sweep.sweep_segment_counts(
        load_user_points(spark, data_dir), counts
    )
    log.info(
        "The mean silhouette is highest for %s segments",
        sweep.select_best_segment_count(cluster_metrics),
    )
    return cluster_metrics


def segment_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = silhouette.TOLERANCE
) -> DataFrame:
    """Estimate the mean Euclidean silhouette of each predefined segment, to measure cluster separation."""
    points = load_user_points(spark, data_dir)
    return silhouette.estimate_silhouettes(
        points, _load_initial_centres(points, data_dir), tolerance
    )


def density_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based segments of arbitrary shape and outlier users, as a cross-check on k-means."""
    return density.compute_density_segments(load_user_points(spark, data_dir))


def segment_risk_mix(
    spark: SparkSession, data_dir: str, as_of: datetime = HISTORY_END
) -> DataFrame:
    """Aggregate churn risk and revenue by predefined segment and risk tier."""
    points = user_points(materialize(features(spark, data_dir, as_of)))
    segmented_users = kmeans.assign_segments(
        points, _load_initial_centres(points, data_dir)
    )
    return aggregate_risk_by_segment(
        score_users(segmented_users, load_model(spark, data_dir)), "segment_id"
    )


def _load_initial_centres(points: UserPoints, data_dir: str) -> dict[int, Point]:
    return kmeans.given_centres(
        points, table(points.users.sparkSession, data_dir, "segment_centres")
    )
