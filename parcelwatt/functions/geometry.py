"""Geometry column functions, implemented as Arrow UDFs because Spark has no built-in planar measures."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, greatest, least, lit

from parcelwatt.functions import grid, planar, wkb
from parcelwatt.functions.grid import Grid

# Pickle the UDF modules by value so that executors do not need the package installed.
for _module in (sys.modules[__name__], grid, planar, wkb):
    cloudpickle.register_pickle_by_value(_module)

BOUNDS = ("xmin", "ymin", "xmax", "ymax")

_BOUNDS_TYPE = "xmin double, ymin double, xmax double, ymax double"
_EDGE_BYTES = 32


def measure_geometry(geom: Column | str) -> Column:
    """Return the ``geom_type``, ``n_points``, ``n_holes``, bounds and planar ``area`` of a WKB geometry.

    All fields are null if the geometry cannot be parsed.
    """
    schema = f"geom_type string, n_points int, n_holes int, {_BOUNDS_TYPE}, area double"
    return _nondeterministic_udf(_measure_batch, schema)(geom)


def polygons_to_wkb(polygons: Column, is_multi: Column) -> Column:
    """Encode coordinates nested by polygon, ring and point as a WKB Polygon, or MultiPolygon if ``is_multi``."""
    return arrow_udf(wkb.encode_polygons, "binary")(polygons, is_multi)


def rectangle(xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """Return an axis-aligned rectangle as WKB, or null if any bound is null."""
    corners = [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax), (xmin, ymin)]
    ring = array(*[array(x, y) for x, y in corners]).cast("array<array<double>>")
    return polygons_to_wkb(array(array(ring)), lit(False))


def strips(geom: Column | str, spatial_grid: Grid) -> Column:
    """Split a geometry into vertical strips, each within one column of the grid level for its size.

    Each strip holds that ``level``, its own bounds, the full geometry's ``area`` and its packed ``edges``.
    A geometry that cannot be parsed produces no strips.
    """
    schema = f"level int, {_BOUNDS_TYPE}, area double, edges binary"
    return arrow_udf(
        lambda batch: _strips_batch(batch, spatial_grid), f"array<struct<{schema}>>"
    )(geom)


def compare_strips(a: Column, b: Column) -> Column:
    """Return whether two strips prove that their geometries intersect (``meet``), and their overlap ``area``."""
    lo = greatest(a["xmin"], b["xmin"])
    hi = least(a["xmax"], b["xmax"])
    compare_udf = _nondeterministic_udf(_compare_batch, "meet boolean, area double")
    return compare_udf(a["edges"], a["area"] > 0, b["edges"], b["area"] > 0, lo, hi)


def _nondeterministic_udf(batch_function, result_type: str):
    """Create an Arrow UDF marked nondeterministic, so Spark does not inline it into filters and run it twice."""
    return arrow_udf(batch_function, result_type).asNondeterministic()


def _measure_batch(geom: pa.Array) -> pa.Array:
    shapes = wkb.decode(geom)
    is_unreadable = shapes.kind == wkb.UNREADABLE
    type_names = pa.array(
        [wkb.KIND_NAMES.get(kind) for kind in range(max(wkb.KIND_NAMES) + 1)]
    )

    def sum_by_shape(path_counts: np.ndarray) -> pa.Array:
        totals = np.bincount(shapes.path_shape, path_counts, len(geom))
        return pa.array(totals.astype(np.int32), mask=is_unreadable)

    return pa.StructArray.from_arrays(
        [
            type_names.take(shapes.kind),
            sum_by_shape(shapes.path_size),
            sum_by_shape(shapes.path_role == wkb.HOLE),
            *[
                pa.array(bound, mask=np.isnan(bound))
                for bound in planar.shape_bounds(shapes).T
            ],
            pa.array(planar.extract_edges_and_areas(shapes)[1], mask=is_unreadable),
        ],
        ["geom_type", "n_points", "n_holes", *BOUNDS, "area"],
    )


def _strips_batch(geom: pa.Array, spatial_grid: Grid) -> pa.Array:
    shapes = wkb.decode(geom)
    edges, area = planar.extract_edges_and_areas(shapes)
    xmin, ymin, xmax, ymax = np.nan_to_num(planar.shape_bounds(shapes)).T
    level = spatial_grid.level_for(np.maximum(xmax - xmin, ymax - ymin))
    total_x_extent = np.bincount(
        edges.owner, np.abs(edges.ends[:, 2] - edges.ends[:, 0]), len(geom)
    )
    width = spatial_grid.strip_width(
        level, np.bincount(edges.owner, minlength=len(geom)), total_x_extent
    )
    strip_edges, shape_idx, boxes = planar.cut_into_strips(edges, width)
    strip_structs = pa.StructArray.from_arrays(
        [
            level[shape_idx],
            *boxes.T,
            area[shape_idx],
            _pack_edges(strip_edges, len(shape_idx)),
        ],
        ["level", *BOUNDS, "area", "edges"],
    )
    return pa.ListArray.from_arrays(_offsets(shape_idx, len(geom)), strip_structs)


def _compare_batch(
    a: pa.Array,
    a_solid: pa.Array,
    b: pa.Array,
    b_solid: pa.Array,
    lo: pa.Array,
    hi: pa.Array,
) -> pa.Array:
    intersects, area = planar.compute_overlap(
        _unpack_edges(a),
        np.asarray(a_solid),
        _unpack_edges(b),
        np.asarray(b_solid),
        *map(np.asarray, (lo, hi)),
    )
    return pa.StructArray.from_arrays([intersects, area], ["meet", "area"])


def _offsets(owner: np.ndarray, n_owners: int) -> np.ndarray:
    return np.searchsorted(owner, np.arange(n_owners + 1))


def _pack_edges(edges: planar.Edges, n_owners: int) -> pa.Array:
    offsets = _offsets(edges.owner, n_owners) * _EDGE_BYTES
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(edges.ends.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), n_owners, buffers).cast(pa.binary())


def _unpack_edges(packed: pa.Array) -> planar.Edges:
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64)[packed.offset :][: len(packed) + 1]
    endpoints = np.frombuffer(data[offsets[0] : offsets[-1]]).reshape(-1, 4)
    return planar.Edges(
        np.repeat(np.arange(len(packed)), np.diff(offsets) // _EDGE_BYTES), endpoints
    )
