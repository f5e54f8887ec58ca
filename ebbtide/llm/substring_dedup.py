"""Exact substring deduplication (Lee et al., 2022) using a sparse suffix array.

Sorting every suffix of a corpus would require shuffling it many times. Instead, each window of ``length`` bytes is
assigned an anchor (minimizer): the position of its half-length substring with the smallest hash. Equal windows have
the same anchor text at the same offset, so only suffixes at anchors whose text occurs more than once need sorting.
They are sorted forwards and backwards: two windows are equal if and only if their common prefixes are long enough
in both directions. The sort is partitioned across the cluster by anchor text.

A *segment* is an anchor together with the consecutive windows that share it. Each block first deduplicates its own
segments locally, so a passage with a million copies is shuffled only once per block. An anchor text that is too
frequent for one task (a hot key) is split by keying each of its windows individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from ebbtide.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    assign_buckets,
    bytes_and_bounds,
    positions_within_groups,
    partition_arrays,
    pack_slices,
    run_start_mask,
    unpack,
)
from ebbtide.llm.suffix_sort import sort_suffixes
from ebbtide.llm.tokens import mix64
from ebbtide.runtime import Workspace, stage

# ``anchor`` is a byte offset in the block. A segment's windows start ``nearest`` to ``farthest`` bytes before it.
_SEGMENT_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("block", "i8"),
        ("anchor", "i4"),
        ("nearest", "i2"),
        ("farthest", "i2"),
    ]
)
_CUT_DTYPE = np.dtype([("block", "i8"), ("start", "i4"), ("end", "i4")])
_SHUFFLE_SCHEMA = (
    "bucket long, segments binary, contexts binary, cuts binary, block long"
)

_ROLLING_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 15
_SEGMENT_BYTES_PER_CHUNK = 8 << 20


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Substring deduplication settings. Only ``length`` affects the result; the others control partitioning."""

    length: int = 100
    max_anchor_group: int = 100_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 2 <= self.length <= 10_000:
            raise ValueError("length must be from 2 to 10,000 bytes")

    @property
    def anchor_length(self) -> int:
        return self.length // 2

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.anchor_length

    @property
    def segments_at_once(self) -> int:
        return _SEGMENT_BYTES_PER_CHUNK // (
            self.reach + self.length + _SEGMENT_DTYPE.itemsize
        )


def deduplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte of the UTF-8 texts that is covered by a ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may
    overlap, never span documents, and are matched against the original input. Null ids sort last, and rows with the
    same id keep their stored order, so one of several duplicate rows retains its text. Null texts are treated as
    empty, and texts shorter than ``length`` are unchanged.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, exclusive
    ``end``) and the ``kept`` bytes. A cut may split a multi-byte character; apply ``make_valid_utf8`` if valid text
    is needed.
    """
    blocks = TextBlocks.store(docs, stage, repeats.block_bytes)
    n_final_buckets = blocks.fan_out * blocks.relays

    def count_anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys = [
            segments["key"].copy()
            for segments in _iter_segments(*bytes_and_bounds(batch["text"]), repeats)
        ]
        return np.unique(
            np.concatenate([np.empty(0, np.uint64), *keys]), return_counts=True
        )

    def partial_deduplicate(table: pa.Table) -> pa.Table:
        return _build_shuffle_table(
            *_sort_bucket(repeats, table), n_final_buckets, table["relay"][0].as_py()
        )

    def finalise_cuts(table: pa.Table) -> pa.Table:
        *_, bucket_cuts = _sort_bucket(repeats, table)
        return pa.table(
            partition_arrays(bucket_cuts["block"], "block", cuts=bucket_cuts)
        )

    with Workspace(docs.sparkSession, "repeats") as workspace:
        counts = blocks.totals(count_anchors, workspace.stage)
        bucketed = blocks.apply_with_totals(
            partial(_partition_block, repeats, blocks.fan_out), _SHUFFLE_SCHEMA, counts
        )
        if blocks.relays > 1:
            bucketed = blocks.by_relay(bucketed).applyInArrow(
                partial_deduplicate, _SHUFFLE_SCHEMA
            )
        cuts = stage(
            bucketed.groupBy("bucket").applyInArrow(
                finalise_cuts, "block long, cuts binary"
            )
        )
    schema = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"
    return blocks.apply(_apply_cuts, schema, cuts.selectExpr("block", "0", "cuts"))


def _iter_segments(
    data: np.ndarray, bounds: np.ndarray, repeats: SubstringDedupConfig
) -> Iterator[np.ndarray]:
    """Yield a block's segments in order, processing windows in chunks small enough to fit in the CPU cache."""
    sizes = np.diff(bounds)
    n_windows = np.maximum(sizes - repeats.length + 1, 0)
    is_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([n_windows, sizes - n_windows]).ravel(),
    )
    for offset in range(0, len(data) - repeats.length + 1, _WINDOWS_PER_CHUNK):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_PER_CHUNK + repeats.length - 1],
            repeats.anchor_length,
        )
        # Pack the position into the low bits so that ties for the minimum hash resolve to the leftmost one.
        minimizers = hashes & ~np.uint64(0xFFFF) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered = 1
        while covered <= repeats.reach:
            step = min(covered, repeats.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        starts = np.flatnonzero(is_start[offset : offset + len(minimizers)])
        anchors = minimizers[starts].astype(np.uint16)
        run_starts = np.flatnonzero(run_start_mask(anchors))
        anchors = anchors[run_starts].astype(np.int64)
        segments = np.zeros(len(run_starts), _SEGMENT_DTYPE)
        segments["key"], segments["anchor"] = mix64(hashes[anchors]), offset + anchors
        segments["farthest"] = anchors - starts[run_starts]
        segments["nearest"] = (
            segments["farthest"] - np.diff(run_starts, append=len(starts)) + 1
        )
        yield segments


@cache
def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.full(2 * _WINDOWS_PER_CHUNK, base, np.uint64))


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling hash of every ``width``-byte substring.

    The hashes only select anchors and buckets, so collisions affect performance but not correctness.
    """
    prefixes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(_ROLLING_BASE)[1 : len(data) + 1], out=prefixes[1:])
    return (prefixes[width:] - prefixes[:-width]) * _powers(
        pow(_ROLLING_BASE, -1, 1 << 64)
    )[: len(data) - width + 1]


class _Block:
    """A block's bytes and the cuts (byte ranges to remove) found so far by local deduplication."""

    def __init__(self, data: np.ndarray, repeats: SubstringDedupConfig):
        self._repeats = repeats
        padded = np.pad(data, (repeats.reach, repeats.length))
        self._around = sliding_window_view(padded, repeats.reach + repeats.length)
        self.cuts = [np.empty(0, _CUT_DTYPE)]

    def contexts(self, segments: np.ndarray) -> np.ndarray:
        """Return the bytes around each anchor, zeroed outside the segment's windows."""
        offsets = np.arange(-self._repeats.reach, self._repeats.length, dtype=np.int16)
        in_segment = (offsets >= -segments["farthest"][:, None]) & (
            offsets < self._repeats.length - segments["nearest"][:, None]
        )
        return self._around[segments["anchor"]] * in_segment

    def settle(self, segments: np.ndarray) -> np.ndarray:
        """Record cuts for local duplicates and return the segments that may still contain a first occurrence."""
        segments = _sort_by_key_and_position(segments)
        unresolved = [np.empty(0, _SEGMENT_DTYPE)]
        for start in range(0, len(segments), self._repeats.segments_at_once):
            chunk = segments[start : start + self._repeats.segments_at_once]
            cuts, fully_duplicated = _find_cuts(
                chunk, self.contexts(chunk), self._repeats
            )
            self.cuts.append(_merge_overlapping_cuts(cuts))
            unresolved.append(chunk[~fully_duplicated])
        return np.concatenate(unresolved)

    def single_windows(self, segments: np.ndarray) -> np.ndarray:
        """Explode segments into one segment per window, keyed by the hash of the full window."""
        sizes = (segments["farthest"] - segments["nearest"] + 1).astype(np.int64)
        windows = np.repeat(segments, sizes)
        windows["anchor"] -= windows["nearest"] + positions_within_groups(sizes).astype(
            np.int32
        )
        windows["nearest"] = windows["farthest"] = 0
        hashes = np.zeros(len(windows), np.uint64)
        anchors = windows["anchor"].astype(np.int64)
        for offset in range(self._repeats.length):
            hashes = (
                hashes * np.uint64(_ROLLING_BASE)
                + self._around[anchors, self._repeats.reach + offset]
            )
        windows["key"] = mix64(hashes)
        return windows


def _partition_block(
    repeats: SubstringDedupConfig,
    buckets: int,
    block_id: int,
    batch: pa.RecordBatch,
    totals: np.ndarray,
) -> pa.Table:
    """Deduplicate a block locally and partition its unresolved segments into shuffle buckets."""
    data, bounds = bytes_and_bounds(batch["text"])
    segments = np.concatenate(
        [np.empty(0, _SEGMENT_DTYPE), *_iter_segments(data, bounds, repeats)]
    )
    doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    segments["doc_id"], segments["block"] = (
        doc_ids[np.searchsorted(bounds, segments["anchor"], "right") - 1],
        block_id,
    )
    occurrences = totals[np.unique(segments["key"], return_inverse=True)[1]]

    block = _Block(data, repeats)
    is_hot_key = occurrences > repeats.max_anchor_group
    regular_segments = block.settle(segments[(occurrences > 1) & ~is_hot_key])
    split_segments = block.settle(
        block.single_windows(block.settle(segments[is_hot_key]))
    )
    segments = np.concatenate([regular_segments, split_segments])
    return _build_shuffle_table(
        segments,
        block.contexts(segments),
        _merge_overlapping_cuts(np.concatenate(block.cuts)),
        buckets,
        block_id,
    )


def _build_shuffle_table(
    segments: np.ndarray,
    contexts: np.ndarray,
    cuts: np.ndarray,
    buckets: int,
    source_id: int,
) -> pa.Table:
    """Bucket unresolved segments by key, passing through the cuts found so far as separate rows."""
    packed_contexts = contexts.view(f"V{contexts.shape[1]}").ravel()
    segment_rows = partition_arrays(
        assign_buckets(segments["key"], buckets),
        "bucket",
        segments=segments,
        contexts=packed_contexts,
    )
    cut_rows = partition_arrays(
        assign_buckets(mix64(cuts["block"].astype(np.uint64)), buckets),
        "bucket",
        cuts=cuts,
    )
    table = pa.concat_tables(
        [pa.table(segment_rows), pa.table(cut_rows)], promote_options="default"
    )
    return table.append_column("block", pa.repeat(source_id, len(table)))


def _sort_bucket(
    repeats: SubstringDedupConfig, table: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate a bucket and return the unresolved segments, their contexts and all cuts.

    Segments are suffix-sorted in chunks, and a key is never split across chunks.
    """
    segments = unpack(table["segments"].drop_null(), _SEGMENT_DTYPE)
    contexts = unpack(table["contexts"].drop_null(), np.uint8).reshape(
        -1, repeats.reach + repeats.length
    )
    order = _argsort_by_key_and_position(segments)
    fully_duplicated = np.zeros(len(segments), bool)
    group_starts = np.flatnonzero(run_start_mask(segments["key"][order]))
    all_cuts = [unpack(table["cuts"].drop_null(), _CUT_DTYPE)]
    for start, end in pairwise(
        [
            *group_starts[run_start_mask(group_starts // repeats.segments_at_once)],
            len(order),
        ]
    ):
        indices = order[start:end]
        cuts, fully_duplicated[indices] = _find_cuts(
            segments[indices], contexts[indices], repeats
        )
        all_cuts.append(cuts)
    return (
        segments[~fully_duplicated],
        contexts[~fully_duplicated],
        np.concatenate(all_cuts),
    )


def _argsort_by_key_and_position(segments: np.ndarray) -> np.ndarray:
    return np.lexsort(
        [segments[field] for field in ("anchor", "block", "doc_id", "key")]
    )


def _sort_by_key_and_position(segments: np.ndarray) -> np.ndarray:
    return segments[_argsort_by_key_and_position(segments)]


def _find_cuts(
    segments: np.ndarray, contexts: np.ndarray, repeats: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cuts covering duplicate windows and a mask of the segments whose windows are all duplicates.

    ``segments`` must be sorted by key and position.
    """
    is_singleton = (
        run_start_mask(segments["key"]) & run_start_mask(segments["key"][::-1])[::-1]
    )
    fully_duplicated = np.zeros(len(segments), bool)
    segments, contexts = segments[~is_singleton], contexts[~is_singleton]
    keys, nearest, farthest = (
        segments[field].copy() for field in ("key", "nearest", "farthest")
    )
    forward_lcp = _LcpIndex(contexts[:, repeats.reach :], keys)
    backward_lcp = _LcpIndex(contexts[:, repeats.reach - 1 :: -1], keys)

    is_duplicate = np.zeros((repeats.reach + 1, len(segments)), bool)
    for offset in range(repeats.reach + 1):
        indices = np.flatnonzero((nearest <= offset) & (offset <= farthest))
        class_ids = forward_lcp.classes(repeats.length - offset, indices) * len(
            segments
        ) + backward_lcp.classes(offset, indices)
        order = np.argsort(class_ids, kind="stable")
        is_duplicate[offset, indices[order]] = ~run_start_mask(class_ids[order])

    # Every window in a segment contains its anchor, so the duplicate windows form one contiguous span.
    n_duplicates = is_duplicate.sum(axis=0)
    cuts = np.empty(len(segments), _CUT_DTYPE)
    cuts["block"] = segments["block"]
    cuts["start"] = (
        segments["anchor"] - repeats.reach + is_duplicate[::-1].argmax(axis=0)
    )
    cuts["end"] = segments["anchor"] + repeats.length - is_duplicate.argmax(axis=0)
    fully_duplicated[~is_singleton] = n_duplicates == farthest - nearest + 1
    return cuts[n_duplicates > 0], fully_duplicated


class _LcpIndex:
    """Suffix ranks and a longest common prefix (LCP) array for grouping suffixes by a prefix of any length."""

    def __init__(self, suffixes: np.ndarray, groups: np.ndarray):
        order, self._common = sort_suffixes(np.ascontiguousarray(suffixes), groups)
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))

    def classes(self, length: int, indices: np.ndarray) -> np.ndarray:
        return np.cumsum(self._common < length)[self._rank[indices]]


def _merge_overlapping_cuts(cuts: np.ndarray) -> np.ndarray:
    """Merge overlapping cuts within a block. Adjacent cuts stay separate, as they may be in different documents."""
    cuts = cuts[np.argsort(cuts["start"])]
    running_max_end = np.maximum.accumulate(cuts["end"])
    is_span_start = np.ones(len(cuts), bool)
    is_span_start[1:] = cuts["start"][1:] >= running_max_end[:-1]
    merged = cuts[is_span_start]
    merged["end"] = running_max_end[np.roll(is_span_start, -1)]
    return merged


def _apply_cuts(_: int, batch: pa.RecordBatch, packed: np.ndarray) -> pa.Table:
    data, bounds = bytes_and_bounds(batch["text"])
    cuts = _merge_overlapping_cuts(packed.view(_CUT_DTYPE))
    doc_indices = np.searchsorted(bounds, cuts["start"], "right") - 1
    is_span_start = run_start_mask(doc_indices) | (
        cuts["start"] != np.roll(cuts["end"], 1)
    )
    doc_indices = doc_indices[is_span_start]
    starts = cuts["start"][is_span_start]
    ends = cuts["end"][np.roll(is_span_start, -1)]

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    span_offsets = np.searchsorted(doc_indices, np.arange(len(bounds)))
    cumulative_removed = np.concatenate([[0], np.cumsum(ends - starts)])[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - bounds[doc_indices], ends - bounds[doc_indices]], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": pack_slices(kept_bytes, bounds - cumulative_removed),
        }
    )
