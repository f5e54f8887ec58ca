"""Corpus-wide count aggregation for operators that process blocks of text in NumPy.

Shuffling one row per n-gram costs many times the corpus size, and frequent n-grams would cause severe skew.
Instead, texts are stored once as compressed blocks. Each block sends its distinct keys, as packed arrays, to their
hash buckets and receives the global totals. Even a hot key costs only one entry per block.

With very many blocks, those arrays would shrink to single keys, and even one entry per block would overload a
task. Fan-out is therefore capped at ``MAX_FAN_OUT``: above that, groups of blocks send to relays, which
pre-aggregate the counts and forward them. Each task then handles about one block of data, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbtide.llm.columns import document_key, alias_columns, string_or_empty
from ebbtide.operators.frames import union_all
from ebbtide.runtime import ship_package

BLOCK_BYTES = 4 << 20
MAX_FAN_OUT = 1 << 15
_ROW_OVERHEAD_BYTES = 64

_REQUEST_SCHEMA = "bucket long, keys binary, counts binary, block long"
_RESPONSE_SCHEMA = "block long, bucket long, totals binary, n_keys long, n_counted long"

Stage = Callable[[DataFrame], DataFrame]
# Maps a block to its distinct, uniformly hashed 64-bit keys in ascending order, and the count for each key.
KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TextBlocks:
    """Staged blocks of whole documents, each a batch of ``doc_id``, ``text_hash``, ``text`` and any extra columns."""

    frame: DataFrame
    count: int

    @classmethod
    def store(
        cls,
        docs: DataFrame,
        stage: Stage,
        block_bytes: int = BLOCK_BYTES,
        prepare: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
        **extra_columns: Column,
    ) -> TextBlocks:
        """Stage ``docs`` as blocks without a shuffle. A block exceeds ``block_bytes`` by at most one document.

        ``prepare`` can preprocess each batch once, so that later passes do not have to repeat the work.
        """
        ship_package(docs.sparkSession)

        def serialize_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _split_into_blocks(batches, block_bytes):
                yield pa.record_batch(
                    {"texts": pa.array([_compress(prepare(block))], pa.binary())}
                )

        texts = docs.select(
            *alias_columns(
                document_key() | {"text": string_or_empty("text")} | extra_columns
            )
        )
        df = stage(
            texts.mapInArrow(serialize_blocks, "texts binary").withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        return cls(df, df.count())

    @property
    def relays(self) -> int:
        """The number of block groups. With a single group, the relay step is skipped."""
        return max(math.ceil(self.count / MAX_FAN_OUT), 1)

    @property
    def fan_out(self) -> int:
        """The number of buckets a block is partitioned into. A relay splits its bucket into ``relays`` sub-buckets."""
        return math.ceil(self.count / self.relays)

    def by_relay(self, bucketed_df: DataFrame) -> GroupedData:
        """Group rows by a ``relay`` ID derived from their ``bucket`` and the group of their source ``block``."""
        block_group = F.pmod(F.xxhash64("block"), F.lit(self.relays))
        return bucketed_df.withColumn(
            "relay", F.col("bucket") * self.relays + block_group
        ).groupBy("relay")

    def totals(self, count_keys: KeyCounter, stage: Stage) -> DataFrame:
        """Compute and stage the corpus-wide ``totals`` of each block's keys, one row per ``block`` and ``bucket``.

        Over all rows, ``n_keys`` sums to the number of keys with a positive total and ``n_counted`` to the grand total.
        """
        n_buckets = self.fan_out
        n_sub_buckets = self.fan_out * self.relays

        def emit_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, texts in zip(batch["block"], batch["texts"]):
                    yield _build_requests(
                        block_id, *count_keys(_decompress(texts)), n_buckets
                    )

        def combine_requests(asked: pa.Table) -> pa.Table:
            distinct_keys, _, sums = _sum_counts_by_key(asked)
            return pa.table(
                _build_requests(asked["relay"][0], distinct_keys, sums, n_sub_buckets)
            )

        requests = self.frame.mapInArrow(emit_requests, _REQUEST_SCHEMA)
        if self.relays == 1:
            return stage(
                requests.groupBy("bucket").applyInArrow(
                    _aggregate_requests, _RESPONSE_SCHEMA
                )
            )
        combined = self.by_relay(requests).applyInArrow(
            combine_requests, _REQUEST_SCHEMA
        )
        responses = stage(
            combined.groupBy("bucket").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
        ).groupBy("block")
        return stage(
            self.by_relay(requests)
            .cogroup(responses)
            .applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *responses: DataFrame
    ) -> DataFrame:
        """Call ``func(block_id, batch, *payloads)`` once per block.

        Each of ``responses`` has three columns: block ID, sort key and bytes. A block's bytes are concatenated in
        sort key order, giving one payload per DataFrame.
        """
        tagged_dfs = (
            response.toDF("block", "order", "bytes").withColumn("reply", F.lit(i))
            for i, response in enumerate(responses)
        )
        response_ids = range(len(responses))

        def process_block(block: pa.Table, received: pa.Table) -> pa.Table:
            received = received.sort_by("order")
            payloads = (
                unpack(received.filter(pc.field("reply") == i)["bytes"], np.uint8)
                for i in response_ids
            )
            return func(
                block["block"][0].as_py(), _decompress(block["texts"][0]), *payloads
            )

        return (
            self.frame.groupBy("block")
            .cogroup(union_all(tagged_dfs).groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def apply_with_totals(
        self, func: Callable[..., pa.Table], schema: str, *totals: DataFrame
    ) -> DataFrame:
        """Like ``apply``, but pass each of ``totals`` as an int64 array aligned with the block's counted keys."""

        def call_with_totals(
            block_id: int, batch: pa.RecordBatch, *payloads: np.ndarray
        ) -> pa.Table:
            return func(
                block_id, batch, *(payload.view(np.int64) for payload in payloads)
            )

        return self.apply(
            call_with_totals,
            schema,
            *(df.select("block", "bucket", "totals") for df in totals),
        )


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width buckets, preserving key order."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int64
    )


def partition_arrays(
    partition_ids: np.ndarray, name: str, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct partition ID, with that partition's slice of each array packed as bytes."""
    sort_idx = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(partition_ids[sort_idx]))
    bounds = np.append(starts, len(partition_ids))
    packed = {
        column: pack_slices(values[sort_idx], bounds)
        for column, values in arrays.items()
    }
    return pa.record_batch(
        {name: pa.array(partition_ids[sort_idx[starts]], pa.int64()), **packed}
    )


def pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the array slices between consecutive ``bounds`` as binary values."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def unpack(column: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Concatenate all values of a binary column into one array of ``dtype``."""
    return bytes_and_bounds(column.combine_chunks())[0].view(dtype)


def bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and its start offsets followed by the end offset."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, for consecutive groups of the given ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _build_requests(
    sender_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, buckets: int
) -> pa.RecordBatch:
    requests = partition_arrays(
        assign_buckets(keys, buckets),
        "bucket",
        keys=keys,
        counts=counts.astype(np.int64),
    )
    return requests.append_column("block", pa.repeat(sender_id, len(requests)))


def _sum_counts_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested keys, the inverse index of each requested key, and the summed count per key."""
    keys, inverse = np.unique(unpack(asked["keys"], np.uint64), return_inverse=True)
    return (
        keys,
        inverse,
        np.bincount(inverse, unpack(asked["counts"], np.int64), len(keys)).astype(
            np.int64
        ),
    )


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    _, inverse, totals = _sum_counts_by_key(asked)
    return _build_responses(
        asked, totals[inverse], np.count_nonzero(totals), totals.sum()
    )


def _relay_responses(asked: pa.Table, answered: pa.Table) -> pa.Table:
    totals = unpack(answered.sort_by("bucket")["totals"], np.int64)
    stats = (pc.sum(answered[name]).as_py() for name in ("n_keys", "n_counted"))
    return _build_responses(asked, totals[_sum_counts_by_key(asked)[1]], *stats)


def _build_responses(
    asked: pa.Table, totals: np.ndarray, n_keys: int, n_counted: int
) -> pa.Table:
    bounds = np.append(
        0, np.cumsum(pc.binary_length(asked["keys"]).to_numpy()) // totals.itemsize
    )
    is_first_row = (np.arange(len(asked)) == 0).astype(np.int64)
    stats = {"n_keys": is_first_row * n_keys, "n_counted": is_first_row * n_counted}
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "totals": pack_slices(totals, bounds),
            **stats,
        }
    )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    bytes_seen, current_block = 0, 0
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        block_ids = (bytes_seen + np.cumsum(sizes) - sizes) // block_bytes
        bytes_seen += int(sizes.sum())
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(block_ids)), len(batch)]
        ):
            if block_ids[start] != current_block and pending:
                yield pa.concat_batches(pending)
                pending = []
            current_block = block_ids[start]
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(texts: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        texts.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
