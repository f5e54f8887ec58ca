"""File listing, partitioned writes and metadata files on any Hadoop-compatible file system (HDFS, S3, local)."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from urllib.parse import unquote

from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


class Folder:
    """A folder accessed using the session's Hadoop configuration. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute(self) -> str:
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._files.globStatus(self._at(pattern)))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may span several directory levels."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists."""
        destination = self._at(target)
        if self._files.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._files.mkdirs(destination.getParent())
        if not self._files.rename(self._at(source), destination):
            raise OSError(f"Could not move {source} to {target} in {self.path}")


def literal_path(uri: str) -> str:
    """Decode a file URI reported by Spark and escape its glob characters so it can be passed to a reader."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def create_overwrite_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that overwrites an entire partitioned table, regardless of the session's overwrite mode.

    Rebalancing coalesces small partitions and splits large ones across tasks, so neither small files nor a
    skewed date slow down the write.
    """
    rebalanced = df.hint("rebalance", *partition_by)
    return (
        rebalanced.write.partitionBy(*partition_by)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )


def remove_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the RDD's checkpoint files."""
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(rdd.getCheckpointFile())
    checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        checkpoint_path, True
    )


class CommitLog:
    """A single-writer log of job progress, stored as numbered JSON files. The latest holds the current state.

    A job writes its data before its log entry, so partial output from an interrupted run
    is never treated as committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> dict:
        """Return the latest committed state, or an empty dict if there is none."""
        entry_count = self._entries()
        return (
            json.loads(self._folder.read(self._name(entry_count - 1)))
            if entry_count
            else {}
        )

    def record(self, state: dict) -> None:
        self._folder.write(self._name(self._entries()), json.dumps(state).encode())

    def _entries(self) -> int:
        """Count entries by binary search, because a long-running stream writes too many to list on every batch."""

        def is_missing(index: int) -> bool:
            return not self._folder.exists(self._name(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    @staticmethod
    def _name(index: int) -> str:
        return f"{index:010d}.json"
