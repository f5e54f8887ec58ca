"""Spark runtime utilities: shared scratch storage, package distribution to executors and bounded collects."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from ebbtide.sources.files import Folder

T = TypeVar("T")
R = TypeVar("R")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.RLock()
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that the session names in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may go without a checkpoint folder; it then gets a temporary one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not shared_dir and not is_local(spark):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="ebbtide-"))
    return (shared_dir or sc.getCheckpointDir()).rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path on shared storage."""
    return f"{ensure_checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to shared storage so that it is computed once and survives executor loss."""
    ensure_checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is smaller than a checkpoint and supports column pruning."""
    return _write_and_reread(frame, make_scratch_path(frame.sparkSession, "staged"))


class Workspace:
    """Context manager that provides a new scratch directory for a job's intermediate tables and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._root = make_scratch_path(spark, prefix)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        root = self._spark._jvm.org.apache.hadoop.fs.Path(self._root)
        root.getFileSystem(
            self._spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(root, True)

    def new_folder(self) -> str:
        return f"{self._root}/{uuid.uuid4().hex[:12]}"

    def stage(self, frame: DataFrame) -> DataFrame:
        return _write_and_reread(frame, self.new_folder())


def _write_and_reread(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, eagerly cleaning up the shuffle files it no longer needs."""
    spark = frame.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP, "true"):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``frame`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def run_in_parallel(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, source in _iter_python_files(
                resources.files(__package__), __package__
            ):
                zip_file.writestr(name, source)
        folder = Folder(spark, make_scratch_path(spark, "code"))
        folder.write("ebbtide-tasks.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.path}/ebbtide-tasks.zip")
        _contexts_with_package.add(sc)


def _iter_python_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_python_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
