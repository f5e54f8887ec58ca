"""Helpers for joining computed flags and statistics back to their source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.columns import columns_except, alias_columns
from ebbtide.operators.frames import fits_broadcast, skew_safe_left_join


def left_join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: dict[str, Column] | list[str],
    spread_by: str,
) -> DataFrame:
    """Left-join a staged ``lookup`` table with one row per key, using null-safe equality.

    ``keys`` lists the join key columns of ``lookup``, or maps them to expressions over ``df``. The other lookup
    columns replace columns of the same name in ``df``. A lookup whose measured size is small is broadcast to avoid
    shuffling wide rows. Otherwise the join is salted by ``spread_by`` so that a hot key cannot overload one task.
    If that column is part of the join key, salting would cost a second scan without reducing skew, so a regular
    join is used and adaptive query execution splits the hot keys.
    """
    keys = keys if isinstance(keys, dict) else {name: F.col(name) for name in keys}
    value_cols = [name for name in lookup.columns if name not in keys]
    left = df.select(
        F.struct(*columns_except(df, value_cols)).alias("row"),
        F.struct(*alias_columns(keys)).alias("key"),
        F.col(spread_by).alias("spread"),
    )
    right = lookup.select(
        F.struct(*keys).alias("key"), F.struct(*value_cols).alias("found")
    )
    if fits_broadcast(lookup):
        joined = left.join(F.broadcast(right), "key", "left")
    elif spread_by in keys:
        joined = left.join(right, "key", "left")
    else:
        joined = skew_safe_left_join(left, right, "key", "spread")
    return joined.select("row.*", "found.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is small. Otherwise rely on Spark to split hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df
