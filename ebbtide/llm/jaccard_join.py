"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Compute corpus-wide shingle frequencies and generate prefix signatures for each document (see ``prefixes``).
   Most prefixes contain only shingles unique to their document, so most documents are filtered out here.
2. Deduplicate documents with identical shingle sets into a single node.
3. Select a pivot node for each signature, and group the nodes of all signatures with the same pivot into a cell.
   Each set is then shuffled once for each of its few pivots rather than once per candidate pair.
4. Compare the members of large cells with their pivot first, which resolves most near-duplicate pairs.
5. Verify the remaining pairs by matrix multiplication. Large cells are split into slices, and each pair of slices
   forms a tile. Tiles emit link counts and a spanning forest rather than individual pairs.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ebbtide.llm.blocks import (
    BLOCK_BYTES,
    TextBlocks,
    positions_within_groups,
    run_start_mask,
)
from ebbtide.llm.columns import document_key, unique_column_name
from ebbtide.llm.joins import left_join_lookup
from ebbtide.llm.prefixes import CLASS_LIMITS, prefix_signatures, max_missing_tokens
from ebbtide.llm.tokens import extend_hashes, hash_words
from ebbtide.operators.components import (
    connected_components,
    local_connected_components,
)
from ebbtide.runtime import Workspace, stage

# Minimum weight of a set, in shingles, when sizing slices. This bounds the row count of a tile's matrix.
_MIN_WEIGHT = 512
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Join configuration. Only ``width`` and ``threshold`` affect the result; the rest control partitioning."""

    width: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = CLASS_LIMITS
    slice_shingles: int = 1 << 18
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.share <= 1:
            raise ValueError("width must be positive and threshold in (0, 1]")

    @property
    def share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def links(self, shared, size, other_size):
        """Check whether two sets meet the threshold, using integer arithmetic. Accepts arrays or Spark columns."""
        return (
            shared * self.share.denominator
            >= (size + other_size - shared) * self.share.numerator
        )

    def is_close(self, shared, size, pivot_size):
        """Check whether a set is close enough to a pivot to guarantee a link with every other such set.

        In the worst case two sets differ from the pivot in different shingles, so each gets half the tolerance.
        """
        n_missing = pivot_size - shared
        n_extra = size - shared
        return (pivot_size - 2 * n_missing) * self.share.denominator >= (
            pivot_size + 2 * n_extra
        ) * self.share.numerator


def similarity_groups(
    docs: DataFrame, join: JaccardJoin = JaccardJoin(), count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and optionally ``n_links`` for each row.

    Each text is represented by its distinct shingles of ``width`` words, ASCII-lowercased; a shorter text is a single
    shingle. Rows are linked if their similarity is at least the threshold. ``component_id`` is the minimum id in the
    connected component, and ``n_links`` counts directly linked rows. Null texts and texts without words have no
    links. Duplicate rows link to each other. Rows with a null id link normally but never supply the component id.

    Large near-duplicate groups take linear time to the extent that the pivot resolves them: sets linked to the pivot
    are grouped without pairwise comparison. When counting links, comparisons are skipped only for sets close enough
    to the pivot to guarantee that they all link to each other.
    """
    with Workspace(docs.sparkSession, "jaccard") as work:
        return stage(
            _assign_components(docs, join, count_links, work).drop("component")
        )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each ``similarity_groups`` component, unchanged.

    Texts without words belong to no component and are all kept. Identical rows with words are deduplicated.
    """
    key_cols = document_key()
    is_first_col = unique_column_name(docs, "is_first")
    with Workspace(docs.sparkSession, "jaccard") as work:
        component_rows = _assign_components(docs, join, False, work).filter(
            F.col("component").isNotNull()
        )
        component_rows = work.stage(
            component_rows.groupBy("component", *key_cols).count()
        )
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *key_cols)
        representatives = work.stage(
            component_rows.groupBy("component").agg(F.min(sort_key).alias("first"))
        )
        flags = left_join_lookup(
            component_rows, representatives, ["component"], spread_by="doc_id"
        ).withColumn(is_first_col, sort_key == F.col("first"))
        duplicates = stage(
            flags.filter(~F.col(is_first_col) | (F.col("count") > 1)).select(
                *key_cols, is_first_col
            )
        )
    flagged_docs = left_join_lookup(docs, duplicates, key_cols, spread_by="doc_id")
    deduplicated = flagged_docs.filter(F.col(is_first_col).isNull())
    if not duplicates.filter(is_first_col).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter(is_first_col).dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.drop(is_first_col)


def _assign_components(
    docs: DataFrame, join: JaccardJoin, count_links: bool, work: Workspace
) -> DataFrame:
    doc_signatures = _compute_signatures(docs, join, work)
    payload_aggs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("shingles", "signatures", "oddity")
    )
    sets = work.stage(
        doc_signatures.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("least_id"),
            *payload_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _assign_cells(sets, work)
    if (compared := _compare_with_pivots(members, sets, join, work)) is None:
        verified = work.stage(_verify_cells(members, sets, join, work))
    else:
        members, pivot_edges = (_resolve_cliques if count_links else _resolve_stars)(
            members, compared, join, work
        )
        verified = work.stage(_verify_cells(members, sets, join, work)).unionByName(
            pivot_edges
        )

    edges = verified.select("node", "leader").toDF("a", "b").filter("a != b")
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = work.stage(
        sets.join(connected_components(edges), "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "digest",
            "least_id",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_ids = work.stage(
        nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    nodes = work.stage(
        left_join_lookup(nodes, component_ids, ["component"], spread_by="digest").drop(
            "least_id"
        )
    )
    doc_digests = doc_signatures.select("doc_id", "text_hash", "n_shingles", "digest")
    return left_join_lookup(doc_digests, nodes, ["digest"], spread_by="doc_id").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        "component",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def _compute_signatures(
    docs: DataFrame, join: JaccardJoin, work: Workspace
) -> DataFrame:
    """Return each row's shingle count, plus a ``digest`` for rows that could have a match.

    Shingles and signatures are stored only on the first row with each digest in a block.
    """

    def count_document_frequencies(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        unique_hashes, shingle_ids, _ = _shingle_sets(batch["text"], join.width)
        return unique_hashes, np.bincount(shingle_ids, minlength=len(unique_hashes))

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, "
    schema += "shingles array<long>, signatures array<long>, oddity double"
    with Workspace(docs.sparkSession, "shingles") as shingle_work:
        blocks = TextBlocks.store(docs, shingle_work.stage, join.block_bytes)
        frequencies = blocks.totals(count_document_frequencies, shingle_work.stage)
        return work.stage(
            blocks.apply_with_totals(
                partial(_compute_block_signatures, join), schema, frequencies
            )
        )


def _shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes, each text's set as sorted indices into them, and the set sizes."""
    words, lengths = hash_words(pc.ascii_lower(texts))
    positions = positions_within_groups(lengths)
    remaining = np.repeat(lengths, lengths) - positions
    starts = np.flatnonzero((remaining >= width) | (positions == 0))
    hashes = words[starts]
    remaining = remaining[starts]
    for offset in range(1, width):
        hashes = np.where(
            remaining > offset,
            extend_hashes(hashes, words.take(starts + offset, mode="clip")),
            hashes,
        )
    unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
    packed_pairs = np.sort(
        np.repeat(np.arange(len(texts)), lengths)[starts] << 32 | shingle_ids
    )
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return (
        unique_hashes,
        packed_pairs & 0xFFFFFFFF,
        np.bincount(packed_pairs >> 32, minlength=len(texts)),
    )


def _compute_block_signatures(
    join: JaccardJoin, _: int, batch: pa.RecordBatch, totals: np.ndarray
) -> pa.Table:
    unique_hashes, shingle_ids, sizes = _shingle_sets(batch["text"], join.width)
    hashes = unique_hashes.view(np.int64)[shingle_ids]
    frequencies = totals[shingle_ids]
    ends = np.cumsum(sizes)
    n_singletons = np.bincount(
        np.repeat(np.arange(len(batch)), sizes)[frequencies == 1], minlength=len(batch)
    )

    digests, shingles, signatures, rarity_scores = (
        [None] * len(batch) for _ in range(4)
    )
    seen = set()
    for row in np.flatnonzero(
        (sizes > 0) & (n_singletons <= max_missing_tokens(sizes, join.share))
    ):
        span = slice(ends[row] - sizes[row], ends[row])
        digests[row] = xxh3_128_digest(hashes[span].tobytes())
        if digests[row] not in seen:
            seen.add(digests[row])
            shingles[row], rarity_scores[row] = hashes[span], np.mean(
                1 / frequencies[span]
            )
            signatures[row] = prefix_signatures(
                hashes[span], frequencies[span], join.share, join.class_limits
            )
    return pa.table(
        {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(shingles, pa.list_(pa.int64())),
            "signatures": pa.array(signatures, pa.list_(pa.int64())),
            "oddity": pa.array(rarity_scores, pa.float64()),
        }
    )


def _assign_cells(sets: DataFrame, work: Workspace) -> DataFrame:
    """Return one row per (``node``, ``cell``) membership, with the node's full list of ``cells``.

    The pivot is the set with the fewest rare shingles, which among near-duplicates is the closest to all others.
    Pivot selection uses partial aggregation before the shuffle. Its result is staged so that Spark can split skewed
    signatures in the join; salting would add two shuffles for the many signatures with only two or three nodes.
    """
    postings = sets.select(
        "node", "n_shingles", "oddity", F.explode("signatures").alias("signature")
    )
    pivot = F.min(F.struct("oddity", "node"))["node"]
    signature_pivots = postings.groupBy("signature").agg(
        pivot.alias("cell"), F.count("*").alias("nodes")
    )
    assignments = postings.join(
        work.stage(signature_pivots.filter("nodes > 1").drop("nodes")), "signature"
    )
    node_cells = assignments.groupBy("node", "n_shingles").agg(
        F.collect_set("cell").alias("cells")
    )
    return work.stage(
        node_cells.select(
            "*", F.explode("cells").alias("cell"), F.lit(False).alias("settled")
        )
    )


def _weight() -> Column:
    return F.greatest("n_shingles", F.lit(_MIN_WEIGHT))


def _compare_with_pivots(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, work: Workspace
) -> DataFrame | None:
    """Return members of multi-slice cells with their pivot overlap (``shared``), or None if no such cell exists."""
    large_cells = (
        members.groupBy("cell")
        .agg(F.sum(_weight()).alias("weight"))
        .filter(F.col("weight") > join.slice_shingles)
    )
    pivots = sets.select(F.col("node").alias("cell"), F.col("shingles").alias("pivot"))
    pivots = work.stage(pivots.join(large_cells, "cell"))
    if pivots.isEmpty():
        return None
    large_cell_members = members.join(pivots, "cell", "semi").join(
        sets.select("node", "copies", "shingles"), "node"
    )
    size_cols = {
        "shared": F.size(F.array_intersect("shingles", "pivot")),
        "n_pivot": F.size("pivot"),
    }
    compared = left_join_lookup(large_cell_members, pivots, ["cell"], spread_by="node")
    return compared.withColumns(
        {name: size.cast("long") for name, size in size_cols.items()}
    )


def _resolve_stars(
    members: DataFrame, compared: DataFrame, join: JaccardJoin, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Mark members linked to their pivot as ``settled``. Also return those edges, without link counts."""
    linked = compared.filter(
        join.links(F.col("shared"), F.col("n_shingles"), F.col("n_pivot"))
    )
    flags = linked.select("cell", "node", F.lit(True).alias("settled"))
    members = work.stage(
        members.drop("settled")
        .join(flags, ["cell", "node"], "left")
        .fillna({"settled": False})
    )
    return members, members.filter("settled").selectExpr(
        "node", "cell AS leader", "0L AS links"
    )


def _resolve_cliques(
    members: DataFrame, compared: DataFrame, join: JaccardJoin, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Mark each cell's most common clique as ``settled``. Also return the edges and link counts within cliques.

    Sets close to the same pivot all link to each other, forming a clique. A set close to several pivots is assigned
    to the one with the highest cell weight. The clique is added to ``cells`` with a negative id that sorts before
    all real cells, so tiles do not double-count its links.
    """
    close_members = compared.filter(
        join.is_close(F.col("shared"), F.col("n_shingles"), F.col("n_pivot"))
    )
    max_weight_cell = F.max(F.struct("weight", "cell"))["cell"]
    cliques = work.stage(
        close_members.groupBy("node", "copies").agg(max_weight_cell.alias("leader"))
    )
    clique_sizes = work.stage(
        cliques.groupBy("leader").agg(F.sum("copies").alias("n_rows"))
    )
    with_sizes = left_join_lookup(cliques, clique_sizes, ["leader"], spread_by="node")

    with_cliques = members.join(cliques.drop("copies"), "node", "left")
    clique_counts = (
        with_cliques.filter(F.col("leader").isNotNull())
        .groupBy("cell", "leader")
        .count()
    )
    top_cliques = work.stage(
        clique_counts.groupBy("cell").agg(
            F.max(F.struct("count", "leader"))["leader"].alias("commonest")
        )
    )
    flagged = left_join_lookup(
        with_cliques, top_cliques, ["cell"], spread_by="node"
    ).withColumns(
        {
            "settled": F.coalesce(F.col("leader") == F.col("commonest"), F.lit(False)),
            "cells": F.array_compact(F.array_append("cells", -1 - F.col("leader"))),
        }
    )
    return work.stage(flagged.select(members.columns)), with_sizes.selectExpr(
        "node", "leader", "n_rows - copies AS links"
    )


def _verify_cells(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, work: Workspace
) -> DataFrame:
    """Return each linked ``node`` per tile, with its local component's ``leader`` and its ``links`` in that tile.

    A cell's first slices hold its unresolved members and the rest hold the ``settled`` ones. Every tile includes at
    least one unresolved slice.
    """

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _weight()).otherwise(0)) / join.slice_shingles
        )

    settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    slice_counts = work.stage(
        members.groupBy("cell").agg(
            count_slices(~settled).alias("n_open"),
            count_slices(settled).alias("n_settled"),
        )
    )
    node_hash = F.xxhash64("node")
    tiled = (
        left_join_lookup(members, slice_counts, ["cell"], spread_by="node")
        .filter(n_open > 0)
        .join(sets.select("node", "copies", "shingles"), "node")
        .withColumn(
            "slice",
            F.when(settled, n_open + F.pmod(node_hash, n_settled)).otherwise(
                F.pmod(node_hash, n_open)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), n_open + F.when(settled, 0).otherwise(n_settled) - 1
                )
            ),
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .select(*_Member._fields)
    )
    partitioned = tiled.repartition("cell", "low", "high").sortWithinPartitions(
        "cell", "low", "high"
    )
    return partitioned.mapInArrow(
        partial(_verify_tiles, join), "node long, leader long, links long"
    )


class _Member(NamedTuple):
    cell: int
    low: int
    high: int
    slice: int
    node: int
    copies: int
    cells: np.ndarray
    shingles: np.ndarray


def _verify_tiles(
    join: JaccardJoin, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _Member(*row)
        for batch in batches
        for row in zip(*(column.to_numpy(False) for column in batch.columns))
    )
    tile_results = (
        _verify_tile(join, list(tile))
        for _, tile in groupby(members, key=lambda member: member[:3])
    )
    for _, chunk in groupby(enumerate(tile_results), key=lambda item: item[0] // 1000):
        yield pa.record_batch(
            list(np.hstack([result for _, result in chunk])),
            names=["node", "leader", "links"],
        )


def _verify_tile(join: JaccardJoin, tile: list[_Member]) -> np.ndarray:
    cell, low, high = tile[0][:3]
    nodes, copies, slices, sizes = np.array(
        [(m.node, m.copies, m.slice, len(m.shingles)) for m in tile]
    ).T
    left = np.flatnonzero(slices == low)
    right = np.flatnonzero(slices == high)

    is_linked = join.links(
        _intersection_sizes([m.shingles for m in tile], left, right),
        sizes[left, None],
        sizes[None, right],
    )
    rows, columns = np.nonzero(np.triu(is_linked, 1) if low == high else is_linked)
    src, dst = left[rows], right[columns]
    # Count a pair that appears in several cells only in the cell with the lowest id.
    is_first_cell = (
        _intersection_sizes([m.cells[m.cells < cell] for m in tile], left, right)[
            rows, columns
        ]
        == 0
    )
    link_counts = np.bincount(
        src, copies[dst] * is_first_cell, len(tile)
    ) + np.bincount(dst, copies[src] * is_first_cell, len(tile))
    result = np.stack(
        [
            nodes,
            nodes[local_connected_components(src, dst, len(tile))],
            link_counts.astype(np.int64),
        ]
    )
    return result[:, np.bincount(np.concatenate([src, dst]), minlength=len(tile)) > 0]


def _intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between the ``left`` and ``right`` sets in bounded memory."""
    _, token_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets])[
        is_shared[token_ids]
    ]
    columns = (np.cumsum(is_shared) - 1)[token_ids[is_shared[token_ids]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(is_shared.sum())
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= columns) & (columns < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
