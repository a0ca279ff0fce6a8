"""Vectorized planar geometry: areas, vertical strip decomposition and strip intersection.

Within an x range, both polygon intersection area and point-in-polygon tests depend only on the
edges in that range. A large geometry can therefore be split into vertical strips that keep their
original edges. No edge is clipped, so intersection tests stay exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from parcelwatt.functions.wkb import OPEN_PATH, Shapes

# Number of edge pairs compared per batch. This bounds task memory regardless of geometry size.
_PAIRS_AT_ONCE = 1 << 15
_SPLITTER = 2.0**27 + 1


class Edges(NamedTuple):
    """Edges as (x0, y0, x1, y1) rows, sorted by ``owner``, the index of their geometry or strip."""

    owner: np.ndarray
    ends: np.ndarray


def bounds(
    owner: np.ndarray, low: np.ndarray, high: np.ndarray, n_owners: int
) -> np.ndarray:
    """Return (xmin, ymin, xmax, ymax) per owner from corners sorted by owner, or NaN if it has none."""
    boxes = np.full((n_owners, 4), np.nan)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    boxes[owner[starts], :2] = np.minimum.reduceat(low, starts)
    boxes[owner[starts], 2:] = np.maximum.reduceat(high, starts)
    return boxes


def shape_bounds(shapes: Shapes) -> np.ndarray:
    owner = np.repeat(shapes.path_shape, shapes.path_size)
    return bounds(owner, shapes.points, shapes.points, len(shapes.kind))


def extract_edges_and_areas(shapes: Shapes) -> tuple[Edges, np.ndarray]:
    """Return the edges, oriented with the interior on their left, and the area of each geometry.

    A point is represented as a single zero-length edge.
    """
    path_idx = np.repeat(np.arange(len(shapes.path_size)), shapes.path_size)
    last_idx = np.cumsum(shapes.path_size) - 1
    first_idx = last_idx - shapes.path_size + 1
    next_idx = np.arange(1, len(path_idx) + 1)
    next_idx[last_idx] = np.where(shapes.path_role == OPEN_PATH, last_idx, first_idx)
    start = shapes.points
    end = shapes.points[next_idx]

    # Buildings are tiny relative to their longitude, so use each ring's first vertex as the origin for precision.
    origin = start[first_idx][path_idx]
    signed_area = (
        np.bincount(
            path_idx, _cross(*(start - origin).T, *(end - origin).T), len(first_idx)
        )
        / 2
    )
    area = np.bincount(
        shapes.path_shape, np.abs(signed_area) * shapes.path_role, len(shapes.kind)
    )

    is_reversed = (signed_area * shapes.path_role < 0)[path_idx, None]
    endpoints = np.where(is_reversed, np.hstack([end, start]), np.hstack([start, end]))
    keep_mask = (start != end).any(axis=1)
    keep_mask[first_idx] = True
    return Edges(
        shapes.path_shape[path_idx][keep_mask], endpoints[keep_mask]
    ), area.astype(np.float64)


def cut_into_strips(
    edges: Edges, width: np.ndarray
) -> tuple[Edges, np.ndarray, np.ndarray]:
    """Split each geometry at multiples of its ``width``, which must be a power of two.

    A strip includes every edge that intersects it, even if only at its boundary. Returns the edges
    grouped by strip, each strip's geometry index, and the bounds of the geometry within each strip.
    """
    step = width[edges.owner]
    x_low, x_high = _x_range(edges.ends)
    first_column = np.ceil(x_low / step) - 1
    edge_idx, offset = _expand_counts(
        (np.floor(x_high / step) - first_column).astype(np.int64) + 1
    )
    column = first_column[edge_idx] + offset
    order = np.lexsort((column, edges.owner[edge_idx]))
    edge_idx, column = edge_idx[order], column[order]
    shape_idx = edges.owner[edge_idx]
    is_start = (np.diff(shape_idx, prepend=-1) != 0) | (np.diff(column, prepend=0) != 0)
    strip_idx = np.cumsum(is_start) - 1

    endpoints = edges.ends[edge_idx]
    x0, y0, x1, y1 = endpoints.T
    left = np.maximum(x_low[edge_idx], column * step[edge_idx])
    right = np.minimum(x_high[edge_idx], (column + 1) * step[edge_idx])
    dx = np.where(x0 == x1, 1, x1 - x0)
    y_left = y0 + (y1 - y0) * ((left - x0) / dx)
    y_right = np.where(x0 == x1, y1, y0 + (y1 - y0) * ((right - x0) / dx))
    tolerance = 8 * np.spacing(np.abs(y0) + np.abs(y1))
    low = np.column_stack([left, np.minimum(y_left, y_right) - tolerance])
    high = np.column_stack([right, np.maximum(y_left, y_right) + tolerance])
    return (
        Edges(strip_idx, endpoints),
        shape_idx[is_start],
        bounds(strip_idx, low, high, int(is_start.sum())),
    )


def compute_overlap(
    a: Edges,
    a_solid: np.ndarray,
    b: Edges,
    b_solid: np.ndarray,
    lo: np.ndarray,
    hi: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each strip pair proves that its geometries intersect, and its overlap area.

    Only the x range from ``lo`` to ``hi`` is considered. Geometries intersect if two edges touch, or
    if a vertex of one lies below an odd number of edges of the other (ray casting) and that other
    is solid, meaning not a point or line. Strips through the middle of nested geometries pass
    neither test but still have a positive overlap area.
    """
    a = _filter_by_x_range(a, lo, hi)
    b = _filter_by_x_range(b, lo, hi)
    intersects = np.zeros(len(lo), bool)
    area = np.zeros(len(lo))
    a_crossings = np.zeros(len(a.owner), int)
    b_crossings = np.zeros(len(b.owner), int)
    for i, j in _x_overlap_pairs(a, b, len(lo)):
        pair_idx = a.owner[i]
        e = a.ends[i].T
        f = b.ends[j].T
        e0_side, e1_side, f0_side, f1_side = *_sides(e, f), *_sides(f, e)
        intersects[
            pair_idx[
                (e0_side * e1_side <= 0)
                & (f0_side * f1_side <= 0)
                & _overlaps_in_y(e, f)
            ]
        ] = True
        np.add.at(a_crossings, i[_crosses_upward_ray(f, e[0], e0_side)], 1)
        np.add.at(b_crossings, j[_crosses_upward_ray(e, f[0], f0_side)], 1)
        np.add.at(area, pair_idx, _area_term(e, f, lo[pair_idx], hi[pair_idx]))
    for (owner, endpoints), crossings, other_solid in (
        (a, a_crossings, b_solid),
        (b, b_crossings, a_solid),
    ):
        in_range = (lo[owner] <= endpoints[:, 0]) & (endpoints[:, 0] <= hi[owner])
        intersects[owner[in_range & other_solid[owner] & (crossings % 2 == 1)]] = True
    return intersects, np.where(a_solid & b_solid, area, 0)


def _cross(ux, uy, vx, vy):
    return ux * vy - uy * vx


def _x_range(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(endpoints[:, 0], endpoints[:, 2]), np.maximum(
        endpoints[:, 0], endpoints[:, 2]
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and zero-based position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )


def _filter_by_x_range(edges: Edges, lo: np.ndarray, hi: np.ndarray) -> Edges:
    x_low, x_high = _x_range(edges.ends)
    in_range = (x_low <= hi[edges.owner]) & (x_high >= lo[edges.owner])
    return Edges(edges.owner[in_range], edges.ends[in_range])


def _x_overlap_pairs(
    a: Edges, b: Edges, n_owners: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for edges of ``a`` and ``b`` that share an owner and overlap in x."""
    b_sizes = np.bincount(b.owner, minlength=n_owners)
    b_starts = np.cumsum(b_sizes) - b_sizes
    n_candidates = b_sizes[a.owner]
    (a_low, a_high), (b_low, b_high) = _x_range(a.ends), _x_range(b.ends)
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(n_candidates) // _PAIRS_AT_ONCE)) + 1
    )
    for batch in np.split(np.arange(len(n_candidates)), split_points):
        index, offset = _expand_counts(n_candidates[batch])
        i = batch[index]
        j = b_starts[a.owner[i]] + offset
        overlaps = (a_low[i] <= b_high[j]) & (b_low[j] <= a_high[i])
        yield i[overlaps], j[overlaps]


def _sides(edge: np.ndarray, line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the side of ``line`` that each endpoint of ``edge`` is on: 1 left, -1 right, 0 collinear."""
    x = line[0]
    y = line[1]
    dx = line[2] - line[0]
    dy = line[3] - line[1]
    return _cross_sign(dx, dy, edge[0] - x, edge[1] - y), _cross_sign(
        dx, dy, edge[2] - x, edge[3] - y
    )


def _cross_sign(
    ux: np.ndarray, uy: np.ndarray, vx: np.ndarray, vy: np.ndarray
) -> np.ndarray:
    """Return the exact sign of the cross product.

    Rounding never reorders the two products but can make them equal, so rounding errors break ties.
    """
    cross = _cross(ux, uy, vx, vy)
    tie_idx = np.flatnonzero(cross == 0)
    cross[tie_idx] = _product_error(ux[tie_idx], vy[tie_idx]) - _product_error(
        uy[tie_idx], vx[tie_idx]
    )
    return np.sign(cross)


def _product_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the rounding error of ``a * b`` by splitting each operand into high and low bits (Dekker, 1971)."""
    a_high, b_high = (x * _SPLITTER - (x * _SPLITTER - x) for x in (a, b))
    a_low, b_low = a - a_high, b - b_high
    return a_high * b_high - a * b + a_high * b_low + a_low * b_high + a_low * b_low


def _overlaps_in_y(e: np.ndarray, f: np.ndarray) -> np.ndarray:
    e_not_above = np.minimum(e[1], e[3]) <= np.maximum(f[1], f[3])
    return e_not_above & (np.minimum(f[1], f[3]) <= np.maximum(e[1], e[3]))


def _crosses_upward_ray(
    edge: np.ndarray, x: np.ndarray, side: np.ndarray
) -> np.ndarray:
    """Return whether ``edge`` crosses the upward ray from a point. Only its left endpoint is inclusive."""
    direction = (edge[0] <= x).astype(int) - (edge[2] <= x)
    return direction * side < 0


def _area_term(
    e: np.ndarray, f: np.ndarray, lo: np.ndarray, hi: np.ndarray
) -> np.ndarray:
    """Return half the signed area between two edges, positive if their x directions are opposite.

    On a vertical line, intervals [a, b] and [c, d] overlap by (|b-c| + |a-d| - |a-c| - |b-d|) / 2.
    These terms integrate that expression over x, so they sum to the intersection area.
    """
    left = np.maximum(lo, np.maximum(np.minimum(e[0], e[2]), np.minimum(f[0], f[2])))
    right = np.minimum(hi, np.minimum(np.maximum(e[0], e[2]), np.maximum(f[0], f[2])))
    terms = np.zeros(len(left))
    overlaps = right > left
    e, f, left, right = e[:, overlaps], f[:, overlaps], left[overlaps], right[overlaps]
    e_dx, f_dx = e[2] - e[0], f[2] - f[0]
    e_slope = (e[3] - e[1]) / e_dx
    f_slope = (f[3] - f[1]) / f_dx
    dy_left, dy_right = (
        e[1] - f[1] + e_slope * (x - e[0]) - f_slope * (x - f[0]) for x in (left, right)
    )
    gaps = np.abs(dy_left) + np.abs(dy_right)
    # Edges that cross enclose two triangles instead of a trapezoid.
    np.divide(dy_left**2 + dy_right**2, gaps, out=gaps, where=dy_left * dy_right < 0)
    terms[overlaps] = -np.sign(e_dx) * np.sign(f_dx) * (right - left) * gaps / 4
    return terms
