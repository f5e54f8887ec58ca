"""DataFrame utilities shared across operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.runtime import materialize

BROADCAST_BYTES = 32 << 20
# A task can sort this many narrow rows in a few hundred megabytes of memory.
_TASK_ROWS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_row_count(
    df: DataFrame, rows: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with ``rows`` to keep the rows per task bounded.

    Spark coalesces shuffle partitions by compressed size, down to one per core. Coalescing is allowed only when
    that minimum is enough for the row count.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(rows / _TASK_ROWS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(required_partitions, shuffle_partitions), *keys)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies this rank filter before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys have no match in ``other``, using null-safe equality."""
    other_keys = other.select([F.col(key).alias(f"_taken_{key}") for key in keys])
    return df.join(
        other_keys,
        [F.col(key).eqNullSafe(F.col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its JSON size rather than compressed file size."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns) + 48
    return df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0] <= BROADCAST_BYTES


def skew_safe_left_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, num_salts: int = 1024
) -> DataFrame:
    """Left-join ``lookup`` to ``rows``, salting the join key to handle skew.

    Each key's rows are distributed over up to ``num_salts`` tasks by a hash of ``spread_by``. Lookup rows are
    replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as model parameters. Reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_missing_rows(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Return a row for each of ``values``, with nulls in the other columns for values missing from ``df``."""
    expected = create_local_dataframe(
        df.sparkSession, [(value,) for value in values], f"{column} string"
    )
    return expected.join(df, column, "left")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Column, measures: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<measure>_so_far`` and the group total ``<measure>_total`` per ``keys``.

    A window over the keys alone would sort an entire group in one task. Instead, rows are range-partitioned into
    evenly sized slices that are summed independently, and only the slice totals are accumulated per group. The
    slices are materialized because their sampled range boundaries must be the same for both steps.

    Keys must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            *(
                F.zeroifnull(F.sum(name).over(preceding_slices)).alias(f"{name}_so_far")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(slice_window)
        for name in measures
    }
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )
