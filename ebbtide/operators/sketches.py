"""Single-pass estimates from mergeable sketches, for tables where exact results require a large shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import LABEL, USER
from ebbtide.functions.sql import array_of, literal
from ebbtide.operators.features import unpivot_features
from ebbtide.operators.metrics import area_under_curve

# Table-wide sketches are first merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 256


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 30), precision_bits: int = 14
) -> DataFrame:
    """Return each event date's row count and estimated distinct users over the trailing windows ending on it.

    One theta sketch is built per day, and each window is a union of daily sketches. A union retains the smallest
    hashes overall, so estimates are unaffected by row order or duplicates. They are exact up to
    ``2 ** precision_bits`` users; above that, the standard error is 0.8% at the default precision.
    """
    daily_sketches = (
        events.filter(F.isnotnull(USER) & F.isnotnull("event_timestamp")).groupBy(
            F.col("event_timestamp").cast("date").alias("day")
        )
        # Hash the ids first because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(F.xxhash64(USER), precision_bits).alias("users"),
        )
    )
    age = F.col("age")

    def estimate_users(days: int) -> Column:
        union = F.theta_union_agg(F.when(age < days, F.col("users")), precision_bits)
        return F.theta_sketch_estimate(union).alias(f"users_{days}d")

    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("event_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("rows"))).alias("event_rows"),
            *map(estimate_users, window_days),
        )
        .filter(F.isnotnull("event_rows"))
    )


def find_heavy_hitters(
    events: DataFrame,
    fields: Sequence[str] = (USER, "page"),
    min_share: float = 0.005,
    slack: float = 0.001,
) -> DataFrame:
    """Find values that occur in at least ``min_share`` of a field's non-null rows, with estimated row counts.

    ``slack`` is the error tolerance: no value below ``min_share - slack`` is reported, and count errors are below
    ``slack / 2`` times the row count. Both bounds are deterministic guarantees of the frequent-items sketch.
    """
    if not 0 < slack < min_share:
        raise ValueError("Expected a slack above 0 and below the share")
    max_items_tracked = F.lit(math.ceil(8 / slack))
    top_k = F.lit(math.ceil(1 / (min_share - slack)))
    sketches = (
        events.unpivot([], list(fields), "field", "value")
        .filter(F.isnotnull("value"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("field")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
        )
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    return (
        sketches.select(
            "field", "rows", F.inline(frequent_items).alias("value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= F.col("rows") * (min_share - slack / 2))
        .drop("rows")
    )


def estimate_feature_percentiles(
    features: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 of every model input. Results are observed values, never interpolated."""
    levels = array_of(literal(pct / 100) for pct in range(1, 100))
    percentiles = F.percentile_approx("value", levels, math.ceil(1 / rank_error))
    return (
        unpivot_features(features)
        .groupBy("feature")
        .agg(percentiles.alias("values"))
        .select("feature", F.posexplode("values").alias("pct", "value"))
        .withColumn("pct", F.col("pct") + 1)
    )


def estimate_roc_auc(
    predictions: DataFrame, keys: Sequence[str], tolerance: float = 0.004
) -> DataFrame:
    """Estimate ROC AUC to within ``tolerance`` and compute exact class counts in one pass.

    Each class is approximated by evenly spaced quantiles of its probabilities. Quantile error is bounded
    in rank rather than value, so the bound holds even for tightly clustered probabilities.
    """
    num_quantiles = math.ceil(2 / tolerance)
    midpoints = array_of(
        literal((i + 0.5) / num_quantiles) for i in range(num_quantiles)
    )
    churned = F.col(LABEL) == 1
    quantile_counts = (
        predictions.filter(F.isnotnull("probability"))
        .groupBy(*keys, LABEL)
        .agg(
            F.count("*").alias("class_size"),
            F.percentile_approx("probability", midpoints, 4 * num_quantiles).alias(
                "quantiles"
            ),
        )
        .select(*keys, LABEL, "class_size", F.explode("quantiles").alias("probability"))
        .repartition(*keys)
        .groupBy(*keys, "probability")
        .agg(
            F.count_if(churned).alias("positives"),
            F.count_if(~churned).alias("negatives"),
            F.max(F.when(churned, F.col("class_size"))).alias("all_positives"),
            F.max(F.when(~churned, F.col("class_size"))).alias("all_negatives"),
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("probability")
    return (
        quantile_counts.withColumn(
            "negatives_so_far", F.sum("negatives").over(cumulative_window)
        )
        .groupBy(*keys)
        .agg(
            F.zeroifnull(F.max("all_positives")).alias("positives"),
            F.zeroifnull(F.max("all_negatives")).alias("negatives"),
            area_under_curve().alias("roc_auc"),
        )
    )
