"""Spatial join: find intersecting geometries in two tables and compute their intersection area.

Geometries are split into narrow strips, strips are indexed by the grid cells they cover, and an
equi-join on the cell produces candidate pairs for the exact test. A large geometry is spread over
many cells, each with only its local edges, so a ZIP area that contains a third of all parcels is
neither a hot key nor copied in full for each parcel.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
)

from parcelwatt.functions import geometry
from parcelwatt.functions.geometry import BOUNDS
from parcelwatt.functions.grid import LEVEL_STEP, Grid
from parcelwatt.operators.joins import materialize_lookup, salted_join, union_all
from parcelwatt.session import map_concurrently
from parcelwatt.storage.checkpoints import materialize_with_metrics

DEFAULT_GRID = Grid()
MAX_BROADCAST_BYTES = 64 << 20
# Size of a strip in a join, excluding its edges: IDs, bounds and cell.
_STRIP_OVERHEAD_BYTES = 160
# Minimum cell size (about 400 m) and maximum cells across a geometry for ``filter_nearby``.
_NEAR_CELL = 2.0**-8
_NEAR_SPAN = 64
_CELL = ["venue", "grid_x", "grid_y"]


class _JoinSide(NamedTuple):
    """One side of the join, split into strips, with the grid levels it occupies."""

    strips: DataFrame
    levels: list[int]
    n_bytes: float


class _JoinLevel(NamedTuple):
    """A grid level to join on, each side's participating levels, and the side that owns it (``host``)."""

    level: int
    a: list[int]
    b: list[int]
    host: str


def overlap_join(
    left: DataFrame, right: DataFrame, grid: Grid = DEFAULT_GRID
) -> DataFrame:
    """Return one row per pair of geometries that intersect in at least one point.

    Each table has WKB in ``geom``; its other columns identify a geometry and must not occur in the
    other table. The result has these columns, the pair's ``common_area`` and the ``left_area`` of
    the whole left geometry. Unparseable geometries never match.
    """
    return overlap_join_with_areas(left, right, grid)[0]


def overlap_join_with_areas(
    left: DataFrame, right: DataFrame, grid: Grid = DEFAULT_GRID
) -> tuple[DataFrame, DataFrame]:
    """Return the ``overlap_join`` result and the ``left_area`` of every left geometry.

    The areas include unmatched geometries and do not require decoding the WKB again.
    """
    a, b = map_concurrently(
        left.sparkSession, lambda df: _split_into_strips(df, grid), (left, right)
    )
    join_levels = _plan_join_levels(a.levels, b.levels)
    a_cells = _explode_to_cells(a, "a", join_levels, grid)
    b_cells = _explode_to_cells(b, "b", join_levels, grid)
    if min(a.n_bytes, b.n_bytes) * len(join_levels) > MAX_BROADCAST_BYTES:
        joined = salted_join(
            *_prune_unmatched_cells(a_cells, b_cells, join_levels), _CELL
        )
    elif a.n_bytes < b.n_bytes:
        joined = broadcast(a_cells).join(b_cells, _CELL)
    else:
        joined = a_cells.join(broadcast(b_cells), _CELL)

    # Strips can share several cells in a grid column; deduplicate pairs by keeping only the lowest.
    candidates = joined.filter(
        """grid_y = greatest(a_lowest, b_lowest)
        AND a.xmin <= b.xmax AND b.xmin <= a.xmax AND a.ymin <= b.ymax AND b.ymin <= a.ymax"""
    )
    pairs = (
        candidates.withColumn("_pair", geometry.compare_strips(col("a"), col("b")))
        .filter("_pair.meet OR _pair.area > 0")
        .selectExpr("a_ids.*", "b_ids.*", "a.area AS _left_area", "_pair")
        .groupBy(*left.drop("geom").columns, *right.drop("geom").columns)
        .agg(
            expr("bool_or(_pair.meet) AS _meet"),
            expr("greatest(sum(_pair.area), 0D) AS common_area"),
            expr("max(_left_area) AS left_area"),
        )
        .filter("_meet")
        .drop("_meet")
    )
    return pairs, a.strips.selectExpr("ids.*", "strip.area AS left_area").distinct()


def with_measures(df: DataFrame, *fields: str) -> DataFrame:
    """Add the given ``geometry.measure_geometry`` fields (default: all) for the ``geom`` column."""
    measured = df.withColumn("_measures", geometry.measure_geometry("geom"))
    return measured.select(
        *df.columns, *[f"_measures.{field}" for field in fields or "*"]
    )


def filter_parseable_geometries(df: DataFrame) -> DataFrame:
    """Return the rows whose ``geom`` can be parsed as a geometry."""
    return (
        with_measures(df, "geom_type").filter("geom_type IS NOT NULL").drop("geom_type")
    )


def filter_nearby(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep rows whose bounding box intersects one in ``reference_df``, plus nearby false positives.

    Prefilters a large table to the vicinity of a small reference set in one scan. Only the grid
    cells covered by the reference set are looked up.
    """
    extent = "greatest(xmax - xmin, ymax - ymin)"
    bboxes = with_measures(reference_df.select("geom"), *BOUNDS).drop("geom").dropna()
    bboxes, metrics = materialize_with_metrics(bboxes, extent=expr(f"max({extent})"))
    cell_size = 2.0 ** math.ceil(
        math.log2(max(_NEAR_CELL, (metrics["extent"] or 0) / _NEAR_SPAN))
    )
    xmin, ymin, xmax, ymax = (f"floor({bound} / {cell_size!r}D)" for bound in BOUNDS)
    # A geometry smaller than a cell is looked up by its lower-left corner, which can be one cell off.
    covered_cells = bboxes.selectExpr(
        "*", f"explode(sequence({xmin} - 1, {xmax})) AS _x"
    ).selectExpr(
        "_x", f"explode(sequence({ymin} - 1, {ymax})) AS _y", "true AS _covered"
    )
    return (
        with_measures(df, *BOUNDS)
        .selectExpr("*", f"{xmin} AS _x", f"{ymin} AS _y")
        .join(materialize_lookup(covered_cells.distinct()), ["_x", "_y"], "left")
        .filter(f"_covered OR {extent} >= {cell_size!r}D")
        .select(df.columns)
    )


def to_envelopes(df: DataFrame) -> DataFrame:
    """Replace each geometry with the axis-aligned bounding box of all its parts."""
    with_bounds = with_measures(df, *BOUNDS)
    return with_bounds.withColumn("geom", geometry.rectangle(*BOUNDS)).drop(*BOUNDS)


def _split_into_strips(df: DataFrame, grid: Grid) -> _JoinSide:
    ids = struct(*df.drop("geom").columns).alias("ids")
    cell_size = f"pow(2, {grid.exponent} + {LEVEL_STEP} * strip.level)"
    n_cells = f"floor(strip.ymax / {cell_size}) - floor(strip.ymin / {cell_size}) + 1"
    strips, metrics = materialize_with_metrics(
        df.select(ids, explode(geometry.strips("geom", grid)).alias("strip")),
        levels=collect_set("strip.level"),
        n_bytes=expr(
            f"sum((length(strip.edges) + {_STRIP_OVERHEAD_BYTES}) * ({n_cells}))"
        ),
    )
    return _JoinSide(strips, sorted(metrics["levels"]) or [0], metrics["n_bytes"] or 0)


def _plan_join_levels(a_levels: list[int], b_levels: list[int]) -> list[_JoinLevel]:
    """Plan the join so that each pair is matched at the grid level of its larger geometry.

    Each side owns separate join levels. Otherwise small geometries from both sides would land in
    the same coarse cell and effectively be cross joined.
    """
    owned_by_a = [
        _JoinLevel(n, [n], [m for m in b_levels if m <= n], "a") for n in a_levels
    ]
    owned_by_b = [
        _JoinLevel(n, [m for m in a_levels if m < n], [n], "b") for n in b_levels
    ]
    return [spec for spec in owned_by_a + owned_by_b if spec.a and spec.b]


def _explode_to_cells(
    side: _JoinSide, side_name: str, join_levels: list[_JoinLevel], grid: Grid
) -> DataFrame:
    """Explode each strip to one row per covered grid cell at every join level it participates in."""
    level_structs = [
        f"""struct({i} AS venue, {grid.cell_size(spec.level)!r}D AS cell,
                   strip.level IN ({", ".join(map(str, getattr(spec, side_name)))}) AS takes_part)"""
        for i, spec in enumerate(join_levels)
    ]
    return (
        side.strips.selectExpr("*", f"inline(array({', '.join(level_structs)}))")
        .filter("takes_part")
        .selectExpr(
            f"ids AS {side_name}_ids",
            f"strip AS {side_name}",
            f"floor(strip.ymin / cell) AS {side_name}_lowest",
            "venue",
            "floor(strip.xmin / cell) AS grid_x",
            "explode(sequence(floor(strip.ymin / cell), floor(strip.ymax / cell))) AS grid_y",
        )
    )


def _prune_unmatched_cells(
    a_cells: DataFrame, b_cells: DataFrame, join_levels: list[_JoinLevel]
) -> list[DataFrame]:
    """Before the shuffle, drop rows in coarse cells where the level's owning side has no strips.

    A single long parcel then replicates only nearby geometries to its level, not the whole other side.
    """
    sides = {"a": a_cells, "b": b_cells}
    coarse_levels = {
        i: spec
        for i, spec in enumerate(join_levels)
        if min(spec.a + spec.b) < spec.level
    }
    if not coarse_levels:
        return list(sides.values())
    owned_ids = {
        name: [i for i, spec in coarse_levels.items() if spec.host == name]
        for name in sides
    }
    occupied = union_all(
        cells.filter(col("venue").isin(owned_ids[name])).select(_CELL)
        for name, cells in sides.items()
    )
    occupied = materialize_lookup(
        occupied.distinct().withColumn("_occupied", lit(True))
    )
    can_match = col("_occupied") | ~col("venue").isin(list(coarse_levels))
    return [
        cells.join(occupied, _CELL, "left").filter(can_match).drop("_occupied")
        for cells in sides.values()
    ]
