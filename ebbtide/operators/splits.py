"""Deterministic holdout sets and cross-validation folds with exact stratification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.defaults import FOLDS, HOLDOUT, HOLDOUT_FRACTION, LABEL, SEED, USER

# Users are ranked in 16 ** 4 buckets per class, by the leading hexadecimal digits of their hash.
_BUCKET_DIGITS = 4


def assign_folds(
    users: DataFrame,
    num_folds: int = FOLDS,
    holdout_fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``fold``: ``HOLDOUT`` for ``holdout_fraction`` of each class, and 0 to ``num_folds`` - 1 for the rest.

    Each class is ordered by a seeded hash of the user id and folds are assigned round-robin, so sizes are
    exact and the result does not depend on partitioning. A user's rank in the class is the total size of all
    preceding hash buckets plus their rank within their bucket, so no task sorts a whole class.

    ``users`` is read twice; pass a stored or materialized table.
    """
    if num_folds < 1 or not 0 <= holdout_fraction < 1:
        raise ValueError(
            "Expected at least one fold and a holdout fraction from 0 to below 1"
        )
    is_binary = F.col(LABEL).isin(0, 1)
    label = F.when(is_binary, F.col(LABEL)).otherwise(
        F.raise_error(f"{LABEL} must be 0 or 1")
    )
    user_hash = F.md5(F.concat(F.lit(f"{seed}:"), F.col(USER).cast("string")))
    hashed = users.withColumns(
        {
            "_class": label,
            "_draw": user_hash,
            "_bucket": user_hash.substr(1, _BUCKET_DIGITS),
        }
    )

    class_window = Window.partitionBy("_class")
    bucket_offsets = (
        hashed.groupBy("_class", "_bucket")
        .count()
        .select(
            "_class",
            "_bucket",
            (
                F.sum("count").over(class_window.orderBy("_bucket")) - F.col("count")
            ).alias("_earlier"),
            F.floor(F.sum("count").over(class_window) * holdout_fraction + 0.5).alias(
                "_held_out"
            ),
        )
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_class", "_bucket").orderBy("_draw", USER)
    )
    cv_index = F.col("_earlier") + rank_in_bucket - 1 - F.col("_held_out")
    fold = (
        F.when(F.col("_place") < 0, HOLDOUT)
        .otherwise(F.col("_place") % num_folds)
        .cast("int")
    )
    indexed = hashed.join(
        F.broadcast(bucket_offsets), ["_class", "_bucket"]
    ).withColumn("_place", cv_index)
    return indexed.select(*users.drop("fold").columns, fold.alias("fold"))


def is_holdout() -> Column:
    return F.col("fold") == HOLDOUT
