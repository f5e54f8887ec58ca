"""Run streaming queries and upsert their micro-batches into keyed tables exactly once.

These streams set no watermark because events can arrive weeks late and must still be processed. State
therefore grows with the event history, so it is stored in RocksDB rather than on the executor heap.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbtide.runtime import is_local
from ebbtide.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_PROGRESS_INTERVAL_SECONDS = 10
_MAX_PROGRESS_REPORTS = 1000


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None = None,
) -> list[dict]:
    """Process all available input and stop, or keep running if given a trigger ``interval`` such as "1 minute".

    Restarting with the same checkpoint resumes after the last completed batch. Logs each batch with its
    observed metrics and returns the most recent progress reports.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # State partitions are fixed for the life of a stream and cannot be coalesced, so base their number on the core count.
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores if is_local(spark) else max(num_cores, _MIN_CLUSTER_PARTITIONS)
    )
    with _with_default_config(
        spark,
        _ROCKSDB_STATE_CONFIG | {"spark.sql.shuffle.partitions": str(num_partitions)},
    ):
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
    try:
        return list(deque(_poll_batch_progress(query), maxlen=_MAX_PROGRESS_REPORTS))
    finally:
        query.stop()


def upsert_each_batch(
    stream: DataFrame,
    table_path: str,
    keys: Sequence[str],
    build_updates: Callable[
        [DataFrame, KeyedTable], DataFrame
    ] = lambda batch, _: batch,
) -> DataStreamWriter:
    """Return a writer that upserts ``build_updates(batch, table)`` into the keyed table at ``table_path``.

    Writes are idempotent: the batch ID is committed together with its rows, so a batch that Spark replays
    after a restart is not applied twice.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(batch.sparkSession, table_path, keys)
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        last_commit = {"stream": query_id, "batch": -1} | table.notes()
        if last_commit["stream"] != query_id:
            raise ValueError(
                f"The table at {table_path} is kept by a stream with another checkpoint"
            )
        if batch_id <= last_commit["batch"]:
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch.write.format("noop").mode("append").save()
            return
        batch.persist()
        try:
            table.upsert(build_updates(batch, table), stream=query_id, batch=batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.outputMode("update").foreachBatch(upsert_batch)


def _poll_batch_progress(query: StreamingQuery) -> Iterator[dict]:
    """Poll the query until it terminates, logging and yielding each batch's ID and observed metrics."""
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_PROGRESS_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                report = {"batch": progress.batchId}
                for metrics in progress.observedMetrics.values():
                    report |= metrics.asDict()
                log.info("Finished %s", report)
                yield report


@contextmanager
def _with_default_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A stream copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
