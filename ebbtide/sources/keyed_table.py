"""Crash-safe upserts on plain Parquet."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.operators.frames import deduplicate_by_key, union_all, anti_join
from ebbtide.runtime import collect_at_most
from ebbtide.sources.files import Folder, CommitLog

_COMMIT_LOG_DIR = "_versions"
_DATED = "dated"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Exceeds the number of days from year 1 to year 9999.
_MAX_DATES = 4_000_000


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a base snapshot plus deltas.

    An upsert writes only the changed rows to a new folder, then records that folder in the commit log.
    Data files are immutable, so an interrupted writer loses no data and readers always see a consistent
    version. Once ``max_changes`` deltas have accumulated, the next upsert compacts them into a new snapshot.

    ``notes`` are metadata stored in the same commit as the rows, which lets a job record atomically
    which input it has applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_changes: int = 8,
    ):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._max_changes = max_changes
        self._journal = CommitLog(spark, f"{path}/{_COMMIT_LOG_DIR}")

    def exists(self) -> bool:
        return bool(self._journal.latest())

    def notes(self) -> dict:
        return self._journal.latest().get("notes", {})

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame remains valid after later writes."""
        version = self._journal.latest()
        if not version:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(version["schema"])
        if "date_column" in version:
            return self._read_dates(version["folders"], schema)
        snapshot, *deltas = (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{folder}")
            .select(schema.names)
            for folder in version["folders"]
        )
        if not deltas:
            return snapshot
        changes = union_all(
            rows.withColumn("_change", F.lit(n)) for n, rows in enumerate(deltas)
        )
        latest_changes = (
            deduplicate_by_key(changes, version["keys"], [F.desc("_change")])
            if deltas[1:]
            else changes
        )
        return anti_join(snapshot, changes, version["keys"]).unionByName(
            latest_changes.drop("_change")
        )

    def replace(self, rows: DataFrame, **notes) -> None:
        self._commit(rows, [], notes)

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Insert or replace ``rows``, which must have unique keys."""
        folders = self._journal.latest().get("folders", [])
        if len(folders) > self._max_changes:
            self.replace(
                anti_join(self.read(), rows, self._keys).unionByName(rows), **notes
            )
        else:
            self._commit(rows, folders, notes)

    def unused_folders(self) -> list[str]:
        """List folders not in the current version. A retention job may delete them while no writer is running."""
        in_use = set(self._journal.latest().get("folders", []))
        folder = Folder(self.spark, self.path)
        names = folder.names("rows-*") + folder.names(f"{_DATED}/*/*=*")
        return [f"{self.path}/{name}" for name in names if name not in in_use]

    def _read_dates(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.path}/{_DATED}"
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _commit(
        self, rows: DataFrame, retained_folders: list[str], notes: dict
    ) -> None:
        self._require_writable()
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        self._record(rows.schema, [*retained_folders, folder], notes)

    def _require_writable(self) -> None:
        if not self._keys:
            raise ValueError("A keyed table needs its key columns to be written")
        if Folder(self.spark, self.path).has("{*.parquet,*.csv,*=*}"):
            raise FileExistsError(
                f"{self.path} holds a plain table, which a keyed table would hide"
            )

    def _record(
        self, schema: StructType, folders: list[str], notes: dict, **layout: str
    ) -> None:
        version = {
            "keys": self._keys,
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": self.notes() | notes,
        }
        self._journal.record(version | layout)


class DatePartitionedTable(KeyedTable):
    """A copy-on-write keyed table for data too large to merge on read. The commit log lists one folder per date.

    An upsert rewrites only the date partitions that receive a row or contain a replaced one.
    Reading through any ``KeyedTable`` is a plain scan with partition pruning on the date column.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], date_column: str
    ):
        super().__init__(spark, path, keys)
        self._date_column = date_column

    def upsert(self, rows: DataFrame, **notes) -> None:
        """Insert or replace ``rows``, which must have unique keys. The input is evaluated three times."""
        if not self.exists():
            return self.replace(rows, **notes)
        target = self.read()
        source_keys = rows.select(self._keys)
        matched = target.join(
            source_keys,
            [target[key].eqNullSafe(source_keys[key]) for key in self._keys],
            "left_semi",
        )
        dates = (
            matched.select(self._date_column)
            .union(rows.select(self._date_column))
            .distinct()
        )
        affected_partitions = {
            f"{self._date_column}={day or _NULL_PARTITION}"
            for (day,) in collect_at_most(
                dates.select(dates[0].cast("string")), _MAX_DATES, "dates"
            )
        }
        folders = self._journal.latest()["folders"]
        stale_folders = [
            folder
            for folder in folders
            if folder.rpartition("/")[2] in affected_partitions
        ]
        unchanged_rows = anti_join(
            self._read_dates(stale_folders, target.schema), rows, self._keys
        )
        self._commit(
            unchanged_rows.unionByName(rows),
            sorted(set(folders) - set(stale_folders)),
            notes,
        )

    def _commit(
        self, rows: DataFrame, retained_folders: list[str], notes: dict
    ) -> None:
        self._require_writable()
        version = f"{_DATED}/version=v{uuid.uuid4().hex}"
        rows.hint("rebalance", self._date_column).write.parquet(
            f"{self.path}/{version}", partitionBy=self._date_column
        )
        new_folders = Folder(self.spark, self.path).names(
            f"{version}/{self._date_column}=*"
        )
        self._record(
            rows.schema,
            retained_folders + new_folders,
            notes,
            date_column=self._date_column,
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table stored as either plain Parquet or a keyed table."""
    keyed_table = KeyedTable(spark, path)
    return keyed_table.read() if keyed_table.exists() else spark.read.parquet(path)
