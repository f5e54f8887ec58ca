"""Streaming deduplication that handles skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PRE_DEDUP_MAX_BYTES = 32 << 20


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row for each combination of ``keys`` (all columns by default) across all micro-batches.

    Streaming ``dropDuplicates`` has no map-side step and would send every duplicate of a hot key to one
    task. Rows are therefore deduplicated in chunks before the shuffle, which also reduces state store lookups.
    """
    keys = list(keys or stream.columns)

    def deduplicate_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        for batch in batches:
            buffer, buffered_bytes = [batch], batch.nbytes
            while (
                buffered_bytes < _PRE_DEDUP_MAX_BYTES
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_bytes += batch.nbytes
            chunk = pa.Table.from_batches(buffer)
            indexed_keys = chunk.select(keys).append_column(
                "_row", pa.array(np.arange(len(chunk)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from chunk.take(first_indices["_row_min"].to_numpy()).to_batches()

    return stream.mapInArrow(deduplicate_chunks, stream.schema).dropDuplicates(keys)
