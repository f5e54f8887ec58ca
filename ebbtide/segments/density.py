"""Exact density-based segmentation (DBSCAN; Ester, Kriegel, Sander and Xu, 1996) using grid-based spatial joins.

The feature space is divided into cells small enough that all users in a cell are neighbours. A cell with enough
users to make each a core user is collapsed into one *dense site* (``is_crowd``); every other user is a *singleton
site*. Pairs are generated between sites rather than users, which handles skew such as a third of all users having
the same coordinates. A site's id is its minimum user id.

Sites are joined by tile, and dense tiles are subdivided, so the number of candidate pairs scales with the number
of nearby pairs. Singleton pairs are never materialized: each step counts them or reduces them to a spanning
forest on the fly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.defaults import USER
from ebbtide.functions.sql import literal, sum_of
from ebbtide.operators.components import connected_components
from ebbtide.operators.frames import skew_safe_left_join
from ebbtide.runtime import materialize
from ebbtide.segments.points import UserPoints

# Tile widths, in cells per axis. Narrower tiles need fewer comparisons but replicate more rows, so a tile is
# halved only while its subtiles would hold more than a few sites on average.
_TILE_WIDTHS = (8, 4, 2)
_SITES_PER_TILE = 16
# Relative safety margin on the radius, to absorb rounding errors in cell and tile indices.
_MARGIN = 1e-9
# Target number of distinct points per shard, so no single task processes all of a large dense site.
POINTS_PER_SHARD = 20_000


def default_radius(user_count: int) -> float:
    """Return a radius that shrinks as the user count grows, keeping neighbourhood sizes similar."""
    return 1.5 / max(user_count, 1) ** 0.25


def compute_density_segments(
    points: UserPoints, radius: float | None = None, min_neighbours: int = 10
) -> DataFrame:
    """Return each user's DBSCAN ``role`` (core, border or noise) and ``segment``.

    A core user has at least ``min_neighbours`` users within ``radius``, themselves included. Each connected
    component of core users forms a segment, identified by its minimum core user id. A border user is assigned
    the minimum segment id among their core neighbours. Noise users have a null segment.
    """
    grid = _Grid(
        len(points.axes),
        default_radius(points.scale.users) if radius is None else radius,
    )
    user_points = points.users.select(USER, F.array(*points.axes).alias("point"))
    members, sites = _find_sites(user_points, grid, min_neighbours)
    shard_id = F.pmod(F.xxhash64("point"), "shares").alias("share")
    dense_points = (
        members.filter("is_crowd")
        .groupBy("site", shard_id, "point")
        .agg(F.count("*").alias("users"))
    )
    singletons = sites.filter(~F.col("is_crowd"))
    dense_pairs = materialize(_find_nearby_pairs(sites, sites.filter("is_crowd"), grid))
    dense_neighbours = materialize(
        _count_dense_site_neighbours(dense_pairs, dense_points, grid)
    )

    def find_singleton_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
        return _find_nearby_pairs(left, right, grid).select(
            "site", "other", F.lit(1).alias("users")
        )

    neighbour_counts = (
        find_singleton_pairs(singletons, singletons)
        .union(dense_neighbours)
        .groupBy("site")
        .agg(F.sum("users").alias("users"))
    )
    core_sites = materialize(
        neighbour_counts.filter(F.col("users") >= min_neighbours).select("site")
    )
    core_singletons = materialize(singletons.join(core_sites, "site", "left_semi"))
    edges = find_singleton_pairs(core_singletons, core_singletons).filter(
        F.col("site") <= F.col("other")
    )
    edges = (
        edges.union(dense_neighbours.join(core_sites, "site", "left_semi"))
        .select("site", "other")
        .toDF("a", "b")
    )
    segments = materialize(connected_components(edges).toDF("site", "segment"))
    segments = _merge_adjacent_segments(segments, dense_pairs, dense_points, grid)

    border_sites = (
        find_singleton_pairs(
            singletons.join(core_sites, "site", "left_anti"), core_singletons
        )
        .union(dense_neighbours.join(core_sites, "site", "left_anti"))
        .join(segments.withColumnRenamed("site", "other"), "other")
        .groupBy("site")
        .agg(F.min("segment").alias("segment"))
    )
    roles = segments.withColumn("role", F.lit("core")).unionByName(
        border_sites.withColumn("role", F.lit("border"))
    )
    return (
        skew_safe_left_join(members, roles, "site", USER)
        .select(USER, "role", "segment")
        .fillna({"role": "noise"})
    )


class _BoundingBox(NamedTuple):
    """SQL templates for a box's bounds, with ``{0}`` for the axis. A point is a box with equal bounds."""

    low: str
    high: str


_BOX = _BoundingBox("low[{0}]", "high[{0}]")
_FLAT_BOX = _BoundingBox("low_{0}", "high_{0}")
_OTHER_BOX = _BoundingBox("other_low[{0}]", "other_high[{0}]")
_ANCHOR = _BoundingBox("anchor[{0}]", "anchor[{0}]")
_POINT = _BoundingBox("point[{0}]", "point[{0}]")
_OTHER_POINT = _BoundingBox("other_point[{0}]", "other_point[{0}]")


@dataclass(frozen=True)
class _Grid:
    dimensions: int
    radius: float

    def __post_init__(self):
        if not self.radius > 0:
            raise ValueError(f"The radius must be positive, not {self.radius}")

    @property
    def _side(self) -> float:
        return self.radius / math.sqrt(self.dimensions) * (1 - _MARGIN)

    def cell(self, point: Column) -> Column:
        return F.array(
            *(F.floor(point[axis] / self._side) for axis in range(self.dimensions))
        )

    def tile(self, coordinate: str, width: str) -> str:
        """Return a SQL expression for a coordinate's tile index, with tiles ``width`` cells wide."""
        return f"floor(floor(({coordinate}) / {literal(self._side)}) / {width})"

    def tiles_in_reach(self, axis: int, width: str) -> tuple[str, str]:
        """Return SQL expressions for the first and last tile on ``axis`` that can hold a box's neighbours."""
        padded_radius = literal(self.radius * (1 + _MARGIN))
        return self.tile(f"low_{axis} - {padded_radius}", width), self.tile(
            f"high_{axis} + {padded_radius}", width
        )

    def tile_box(self) -> _BoundingBox:
        side = f"width * {literal(self._side)}"
        padding = literal(self.radius * 1e-6)
        return _BoundingBox(
            f"(tile_{{0}} * {side} - {padding})",
            f"((tile_{{0}} + 1) * {side} + {padding})",
        )

    def are_near(self, box: _BoundingBox, other: _BoundingBox) -> Column:
        """Return a predicate that is true when two boxes are within the radius of each other."""
        squared_gap = (
            f"pow(greatest({box.low} - {other.high}, {other.low} - {box.high}, 0), 2)"
        )
        return (
            F.sqrt(F.expr(sum_of(map(squared_gap.format, range(self.dimensions)))))
            <= self.radius
        )


def _find_sites(
    user_points: DataFrame, grid: _Grid, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the user-to-site assignments, and the sites with their bounding box and one ``anchor`` point."""
    point = F.col("point")
    axes = range(grid.dimensions)
    user_cells = user_points.withColumn("cell", grid.cell(point))
    dense_cells = (
        user_cells.groupBy("cell")
        .agg(
            F.min(USER).alias("crowd"),
            F.count("*").alias("size"),
            F.ceil(F.count_distinct("point") / POINTS_PER_SHARD).alias("shares"),
            F.array(*(F.min(point[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(point[axis]) for axis in axes)).alias("high"),
        )
        .filter(F.col("size") >= min_neighbours)
    )
    members = materialize(
        skew_safe_left_join(user_cells, dense_cells, "cell", USER).select(
            USER,
            "point",
            F.coalesce("crowd", USER).alias("site"),
            F.isnotnull("crowd").alias("is_crowd"),
            "shares",
            F.coalesce("low", "point").alias("low"),
            F.coalesce("high", "point").alias("high"),
        )
    )
    sites = (
        members.filter(F.col(USER) == F.col("site"))
        .withColumnRenamed("point", "anchor")
        .drop(USER)
    )
    return members, sites


def _find_nearby_pairs(left: DataFrame, right: DataFrame, grid: _Grid) -> DataFrame:
    """Pair each left ``site`` with every right site (``other``) whose bounding box is within the radius of its own.

    Self-pairs are included. Paired singletons are always neighbours; dense sites still need a point-level check.
    """
    geometry_cols = (
        "is_crowd",
        "anchor",
        "shares",
        "low",
        "high",
        "other_shares",
        "other_low",
        "other_high",
    )
    within_radius = grid.are_near(
        _FLAT_BOX, _BoundingBox("other_low_{0}", "other_high_{0}")
    )
    return (
        _generate_candidate_pairs(left, right, grid)
        .filter(within_radius)
        .select("site", "other", *geometry_cols)
    )


def _generate_candidate_pairs(
    left: DataFrame, right: DataFrame, grid: _Grid
) -> DataFrame:
    """Join sites by tile: each right site has one tile, and each left site is replicated to all within the radius.

    A *region* is a tile of the maximum width. Its count of right sites determines the tile width used inside it.
    """
    axes = range(grid.dimensions)
    max_width = _TILE_WIDTHS[0]
    region_cols, tile_cols = (
        [f"{name}_{axis}" for axis in axes] for name in ("region", "tile")
    )
    # Flatten the bounds: a join compares scalar columns several times faster than array elements.
    bound_exprs = [
        f"{bound}[{axis}] AS {bound}_{axis}"
        for bound in ("low", "high")
        for axis in axes
    ]

    def build_tile_exprs(names: list[str], width: str) -> list[str]:
        return [
            f"{grid.tile(f'low_{axis}', width)} AS {name}"
            for axis, name in enumerate(names)
        ]

    def is_sparse_enough(width: int) -> Column:
        return (
            F.col("count") <= _SITES_PER_TILE * (max_width / width) ** grid.dimensions
        )

    right, left = right.selectExpr("*", *bound_exprs), left.selectExpr(
        "*", *bound_exprs
    )
    right_aliases = [
        f"{name} AS {'other' if name == 'site' else f'other_{name}'}"
        for name in right.columns
    ]
    right = right.selectExpr("*", *build_tile_exprs(region_cols, str(max_width)))
    width = F.coalesce(
        *(F.when(is_sparse_enough(width), width) for width in _TILE_WIDTHS[:-1]),
        F.lit(_TILE_WIDTHS[-1]),
    )
    widths = materialize(
        right.groupBy(region_cols).count().select(*region_cols, width.alias("width"))
    )
    right = right.join(widths, region_cols).selectExpr(
        "width", *build_tile_exprs(tile_cols, "width"), *right_aliases
    )

    for axis, region in enumerate(region_cols):
        first, last = grid.tiles_in_reach(axis, str(max_width))
        left = left.selectExpr("*", f"explode(sequence({first}, {last})) AS {region}")
    left = left.join(widths, region_cols)
    for axis, (region, tile) in enumerate(zip(region_cols, tile_cols)):
        (first, last), num_tiles = (
            grid.tiles_in_reach(axis, "width"),
            f"({max_width} div width)",
        )
        tile_range = f"greatest({first}, {region} * {num_tiles}), least({last}, ({region} + 1) * {num_tiles} - 1)"
        left = left.selectExpr("*", f"explode(sequence({tile_range})) AS {tile}")
    return left.filter(grid.are_near(_FLAT_BOX, grid.tile_box())).join(
        right, ["width", *tile_cols]
    )


def _count_dense_site_neighbours(
    dense_pairs: DataFrame, dense_points: DataFrame, grid: _Grid
) -> DataFrame:
    """Count the ``users`` of each dense site (``other``) within the radius of a site's anchor, omitting zero counts."""
    return (
        dense_pairs.filter(grid.are_near(_ANCHOR, _OTHER_BOX))
        .withColumn("share", _explode_shard_ids("other_shares"))
        .join(dense_points.withColumnRenamed("site", "other"), ["other", "share"])
        .filter(grid.are_near(_ANCHOR, _POINT))
        .groupBy("site", "other")
        .agg(F.sum("users").alias("users"))
    )


def _explode_shard_ids(shard_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(shard_count_col) - 1))


def _merge_adjacent_segments(
    segments: DataFrame, pairs: DataFrame, dense_points: DataFrame, grid: _Grid
) -> DataFrame:
    """Merge segments whose dense sites are connected through non-anchor points.

    Only nearby dense sites in different segments are compared, using only the points within the radius of the
    other site's bounding box. The join is distributed by pair of shards, one from each site.
    """
    other_segments = segments.toDF("other", "other_segment")
    candidates = materialize(
        pairs.filter(F.col("is_crowd") & (F.col("site") < F.col("other")))
        .join(segments, "site")
        .join(other_segments, "other")
        .filter(F.col("segment") != F.col("other_segment"))
    )
    if candidates.isEmpty():
        return segments
    site_points = (
        candidates.withColumn("share", _explode_shard_ids("shares"))
        .join(dense_points, ["site", "share"])
        .filter(grid.are_near(_POINT, _OTHER_BOX))
        .select(
            "site",
            "other",
            "point",
            "share",
            _explode_shard_ids("other_shares").alias("other_share"),
        )
    )
    other_points = (
        candidates.withColumn("other_share", _explode_shard_ids("other_shares"))
        .join(
            dense_points.toDF("other", "other_share", "other_point", "users"),
            ["other", "other_share"],
        )
        .filter(grid.are_near(_OTHER_POINT, _BOX))
        .withColumn("share", _explode_shard_ids("shares"))
    )
    key_conditions = [
        F.col(f"far.{key}") == F.col(f"near.{key}")
        for key in ("site", "other", "share", "other_share")
    ]
    edges = (
        other_points.alias("far")
        .join(
            site_points.alias("near"),
            [*key_conditions, grid.are_near(_POINT, _OTHER_POINT)],
            "left_semi",
        )
        .select(F.col("segment").alias("a"), F.col("other_segment").alias("b"))
        .distinct()
    )
    relabelled = skew_safe_left_join(
        segments,
        connected_components(edges).toDF("segment", "merged"),
        "segment",
        spread_by="site",
    )
    return relabelled.select("site", F.coalesce("merged", "segment").alias("segment"))
