"""Slow reference implementation of planar geometry using exact rational arithmetic.

Its algorithms differ from the library's: intersection areas come from clipping rings against
triangles, and point-in-polygon tests use horizontal ray casting.
"""

import io
import struct
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import pairwise

WKB_GEOMETRY_TYPES = {1: "Point", 2: "LineString", 3: "Polygon", 6: "MultiPolygon"}


def _pack_header(type_code: int, order: str) -> bytes:
    return struct.pack(f"{order}BI", order == "<", type_code)


def _pack_points(points, order: str) -> bytes:
    packed_points = (struct.pack(f"{order}dd", *p) for p in points)
    return struct.pack(f"{order}I", len(points)) + b"".join(packed_points)


def point(x, y, order="<") -> bytes:
    return _pack_header(1, order) + struct.pack(f"{order}dd", x, y)


def line(*points, order="<") -> bytes:
    return _pack_header(2, order) + _pack_points(points, order)


def polygon(*rings, order="<") -> bytes:
    packed_rings = (_pack_points([*ring, ring[0]], order) for ring in rings)
    return (
        _pack_header(3, order)
        + struct.pack(f"{order}I", len(rings))
        + b"".join(packed_rings)
    )


def multi_polygon(*polygons: bytes, order="<") -> bytes:
    return (
        _pack_header(6, order)
        + struct.pack(f"{order}I", len(polygons))
        + b"".join(polygons)
    )


def box_corners(xmin, ymin, xmax, ymax) -> list[tuple]:
    return [(xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax)]


def box(xmin, ymin, xmax, ymax) -> bytes:
    return polygon(box_corners(xmin, ymin, xmax, ymax))


@dataclass
class Shape:
    """A geometry whose ``paths`` are (points, sign) pairs: 1 for an exterior ring, -1 for a hole, 0 otherwise."""

    kind: str
    paths: list[tuple[list, int]]

    @cached_property
    def points(self) -> list:
        return [p for path, _ in self.paths for p in path]

    @cached_property
    def bounds(self) -> tuple:
        xs, ys = zip(*self.points, strict=True)
        return tuple(map(float, (min(xs), min(ys), max(xs), max(ys))))

    @cached_property
    def edges(self) -> list:
        segments = [edge for path, _ in self.paths for edge in pairwise(path)]
        return [(p, q, _segment_bounds(p, q)) for p, q in segments or [self.points * 2]]

    @cached_property
    def area(self) -> Fraction:
        return sum(
            (sign * abs(_signed_area(path)) for path, sign in self.paths), Fraction()
        )


@cache
def parse(blob: bytes | None) -> Shape | None:
    stream = io.BytesIO(blob or b"")

    def unpack(fmt: str):
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_geometry():
        order = "><"[unpack("B")[0]]
        geom_type = WKB_GEOMETRY_TYPES[unpack(f"{order}I")[0]]

        def read_count_range():
            return range(unpack(f"{order}I")[0])

        def read_point():
            return tuple(map(Fraction, unpack(f"{order}dd")))

        if geom_type == "Point":
            return geom_type, [([read_point()], 0)]
        if geom_type == "LineString":
            return geom_type, [([read_point() for _ in read_count_range()], 0)]
        if geom_type == "Polygon":
            return geom_type, [
                ([read_point() for _ in read_count_range()], -1 if n else 1)
                for n in read_count_range()
            ]
        return geom_type, [
            path for _ in read_count_range() for path in read_geometry()[1]
        ]

    try:
        return Shape(*read_geometry())
    except (struct.error, LookupError):
        return None


def meet(a: Shape, b: Shape) -> bool:
    if not _boxes_intersect(a.bounds, b.bounds):
        return False
    for p, q, pq_bounds in a.edges:
        if any(
            _boxes_intersect(pq_bounds, rs_bounds) and _segments_intersect(p, q, r, s)
            for r, s, rs_bounds in b.edges
        ):
            return True
    return any(
        _point_in_polygon(path[0], y)
        for x, y in ((a, b), (b, a))
        for path, _ in x.paths
    )


def common_area(a: Shape, b: Shape) -> Fraction:
    total = Fraction()
    for fan, fan_sign in a.paths:
        fan_sign *= _sign(_signed_area(fan))
        for second, third in pairwise(fan[1:-1]):
            orientation = _sign(_cross_product(fan[0], second, third))
            if not orientation * fan_sign:
                continue
            triangle = [fan[0], second, third, fan[0]][::orientation]
            for ring, sign in b.paths:
                total += (
                    fan_sign
                    * orientation
                    * sign
                    * abs(_signed_area(_clip_to_triangle(ring, triangle)))
                )
    return total


def _sign(value) -> int:
    return (value > 0) - (value < 0)


def _cross_product(p, q, r):
    return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])


def _signed_area(ring) -> Fraction:
    return (
        sum((_cross_product(ring[0], p, q) for p, q in pairwise(ring)), Fraction()) / 2
    )


def _segment_bounds(p, q) -> tuple:
    return tuple(
        map(float, (min(p[0], q[0]), min(p[1], q[1]), max(p[0], q[0]), max(p[1], q[1])))
    )


def _boxes_intersect(a, b) -> bool:
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def _segments_intersect(p, q, r, s) -> bool:
    return (
        _cross_product(p, q, r) * _cross_product(p, q, s) <= 0
        and _cross_product(r, s, p) * _cross_product(r, s, q) <= 0
    )


def _point_in_polygon(position, shape: Shape) -> bool:
    x, y = position
    crossings = sum(
        x < p[0] + (y - p[1]) * (q[0] - p[0]) / (q[1] - p[1])
        for p, q, (_, ymin, _, ymax) in shape.edges
        if ymin <= float(y) < ymax
    )
    return "Polygon" in shape.kind and crossings % 2 == 1


def _clip_to_triangle(ring, triangle) -> list:
    for start, end in pairwise(triangle):
        sides = [_cross_product(start, end, p) for p in ring]
        clipped = []
        for (p, q), (p_side, q_side) in zip(
            pairwise(ring), pairwise(sides), strict=True
        ):
            if p_side >= 0:
                clipped.append(p)
            if p_side * q_side < 0:
                t = p_side / (p_side - q_side)
                clipped.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
        ring = clipped + clipped[:1]
    return ring
