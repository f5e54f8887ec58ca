"""A large, append-only key set for deduplicating new rows without shuffling the stored keys."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class KeySet:
    """A set of binary keys, stored as Parquet bucketed by ``key`` in ``folders`` under ``path``.

    Spark keeps bucketing metadata only in its catalog, so the folders are registered as an external table for
    the duration of each read or write. The caller tracks the folder list, and so controls when new keys are committed.
    """

    spark: SparkSession
    path: str
    key: str
    buckets: int
    folders: Sequence[str]

    def unseen(
        self,
        df: DataFrame,
        materialize: Callable[[DataFrame], DataFrame],
        are_distinct: bool = False,
    ) -> DataFrame:
        """Materialize and return the distinct rows of ``df`` whose key is not in the set.

        Set ``are_distinct`` to avoid a shuffle if ``df`` is already deduplicated.
        """
        # Materializing drops any existing partitioning that Spark could prefer over the table's bucketing.
        candidates = materialize(df if are_distinct else df.distinct())
        if not self.folders:
            return candidates
        with self._catalog_entry() as table:
            table_spec = f"({self.key} binary) USING parquet CLUSTERED BY ({self.key}) INTO {self.buckets} BUCKETS"
            location = f"{self.path}/{{{','.join(self.folders)}}}"
            self.spark.sql(
                f"CREATE TABLE {table} {table_spec} LOCATION :location",
                {"location": location},
            )
            return materialize(
                candidates.join(self.spark.table(table), self.key, "left_anti")
            )

    def with_keys(self, df: DataFrame) -> list[str]:
        """Write the keys of ``df`` to a new folder and return the extended folder list."""
        folder = uuid.uuid4().hex
        writer = (
            df.select(self.key)
            .repartition(self.buckets, self.key)
            .write.bucketBy(self.buckets, self.key)
        )
        with self._catalog_entry() as table:
            writer.saveAsTable(table, "parquet", path=f"{self.path}/{folder}")
        return [*self.folders, folder]

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        table = f"ebbtide_keys_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
