"""Tests for the geometry functions and the spatial join, using edge cases and random geometries."""

import json
import math
import random
import struct

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from parcelwatt.functions.grid import Grid
from parcelwatt.operators import footprints, spatial
from parcelwatt.storage.geoparquet import (
    to_arrow_uri,
    read_geoparquet,
    write_geoparquet,
)
from tests import exact_geometry as exact
from tests.exact_geometry import (
    box,
    box_corners,
    line,
    multi_polygon,
    parse,
    point,
    polygon,
)
from tests.support import assert_same_rows, final_plan, make_df, tuples

POLYGON_WITH_HOLE = polygon(
    box_corners(0, 0, 10, 10)[::-1], box_corners(4, 4, 6, 6)[::-1], order=">"
)
UNREADABLE = [
    None,
    b"",
    box(0, 0, 1, 1)[:-1],
    b"\x02" + box(0, 0, 1, 1)[1:],
    struct.pack("<BII", 1, 4, 0),
    struct.pack("<BII", 1, 3, 2**32 - 1),
    multi_polygon(point(0, 0)),
    point(math.nan, 0),
]


def make_shapes_df(spark, id_column, geoms):
    return make_df(spark, f"{id_column} int, geom binary", list(enumerate(geoms)))


def test_geometry_measures(spark):
    mixed_byte_orders = multi_polygon(POLYGON_WITH_HOLE, box(20, -5, 21, 0))
    geoms = [
        mixed_byte_orders,
        line((0, 3), (2, 1), (5, 5)),
        point(1, 2, ">"),
        polygon(),
    ]
    measures = spatial.with_measures(
        make_shapes_df(spark, "n", geoms + UNREADABLE)
    ).orderBy("n")
    assert [row[2:] for row in measures.collect()] == [
        ("MultiPolygon", 15, 1, 0, -5, 21, 10, 101),
        ("LineString", 3, 0, 0, 1, 5, 5, 0),
        ("Point", 1, 0, 1, 2, 1, 2, 0),
        ("Polygon", 0, 0, None, None, None, None, 0),
        *[(None,) * 8] * len(UNREADABLE),
    ]


def test_geoparquet_round_trips_with_footer_metadata(spark, tmp_path):
    shapes = make_shapes_df(spark, "n", [POLYGON_WITH_HOLE, None, point(1, 2)])
    path = tmp_path / "new folder"
    write_geoparquet(
        shapes.toDF("n", "geometry").repartition(5), str(path), ["geometry"]
    )
    assert tuples(read_geoparquet(spark, str(path)), "n", "geom") == tuples(shapes)
    footers = {pq.read_metadata(part).metadata[b"geo"] for part in path.rglob("part-*")}
    assert [
        json.loads(footer)["columns"]["geometry"]["encoding"] for footer in footers
    ] == ["WKB"]


def test_geoparquet_overwrites_existing_and_partial_output(spark, tmp_path):
    shapes = make_shapes_df(spark, "n", [POLYGON_WITH_HOLE, point(1, 2)])
    path = str(tmp_path)
    write_geoparquet(shapes, path)
    with pytest.raises(Exception, match="stopped"):
        write_geoparquet(
            shapes.repartition(2).selectExpr(
                "IF(n = 1, raise_error('stopped'), 7) AS n", "geom"
            ),
            path,
        )
    assert tuples(read_geoparquet(spark, path)) == tuples(shapes)
    write_geoparquet(shapes.filter("false"), path)
    assert (
        read_geoparquet(spark, path).dtypes == shapes.dtypes
        and read_geoparquet(spark, path).isEmpty()
    )


def test_hadoop_uris_are_converted_or_rejected():
    assert to_arrow_uri("s3a://bucket/maps") == "s3://bucket/maps"
    with pytest.raises(ValueError, match="cannot be written"):
        to_arrow_uri("wasb://bucket/maps")


def test_oversized_parcel_adds_only_nearby_rows_to_shuffle(spark, monkeypatch):
    houses = [
        box(x + 0.2, y + 0.2, x + 0.8, y + 0.8)
        for x in range(0, 160, 8)
        for y in range(0, 160, 8)
    ]
    shuffled_row_counts = []
    original_join = spatial.salted_join

    def counting_join(left, right, keys):
        shuffled_row_counts.append(left.count())
        return original_join(left, right, keys)

    monkeypatch.setattr(spatial, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(spatial, "salted_join", counting_join)
    parcels = make_shapes_df(spark, "j", [box(8, 8, 8.9, 8.9), box(0, 0, 40.5, 0.5)])
    assert (
        spatial.overlap_join(
            make_shapes_df(spark, "i", houses), parcels, Grid.of_size(1)
        ).count()
        == 7
    )
    # The long parcel covers three cells of the coarser grid, with four houses each.
    assert shuffled_row_counts == [len(houses) + 12]


def test_overlap_join_includes_boundaries_and_excludes_holes(spark):
    expected = {
        box(3, 3, 7, 7): 12.0,
        box(-9, -9, 19, 19): 96.0,
        box(10, 10, 11, 11): 0.0,
        box(4, 4, 6, 6): 0.0,
        point(4, 5): 0.0,
        point(1, 1): 0.0,
        line((-1, 1), (1, -1)): 0.0,
        box(4.5, 4.5, 5.5, 5.5): None,
        point(5, 5): None,
        line(*box_corners(-1, -1, 11, 11), (-1, -1)): None,
        polygon([(-2, 1), (1, -2), (-2, -2)]): None,
    }
    candidates = make_shapes_df(spark, "a", [*expected, *UNREADABLE])
    joined = spatial.overlap_join(
        candidates, make_shapes_df(spark, "b", [POLYGON_WITH_HOLE])
    )
    assert_same_rows(
        tuples(joined, "a", "common_area"),
        [(n, area) for n, area in enumerate(expected.values()) if area is not None],
    )


def test_near_miss_within_rounding_error_does_not_intersect(spark):
    epsilon = 2.0**-30
    edge = make_shapes_df(spark, "b", [line((0, 0), (1 + epsilon, 1 + 2 * epsilon))])
    near_miss = point(1, 1 + epsilon)
    midpoint = point((1 + epsilon) / 2, (1 + 2 * epsilon) / 2)
    assert tuples(
        spatial.overlap_join(make_shapes_df(spark, "a", [near_miss, midpoint]), edge),
        "a",
    ) == [(1,)]


@pytest.mark.parametrize("geoms", [[], UNREADABLE])
def test_overlap_join_returns_no_rows_for_empty_or_invalid_input(spark, geoms):
    sides = make_shapes_df(spark, "a", geoms), make_shapes_df(
        spark, "b", [POLYGON_WITH_HOLE]
    )
    assert (
        spatial.overlap_join(*sides).count()
        == spatial.overlap_join(*sides[::-1]).count()
        == 0
    )


def random_shape(rng: random.Random, size: int) -> bytes:
    """Generate a WKB geometry with integer coordinates, so that geometries often touch or share an edge."""
    x = rng.randint(-12, 12)
    y = rng.randint(-12, 12)
    shear = rng.randint(-1, 1)

    def transform(points):
        return [(x + size * (u + shear * v), y + size * v) for u, v in points][
            :: rng.choice((1, -1))
        ]

    kind = rng.randrange(7)
    if kind == 0:
        return point(x, y)
    if kind == 1:
        return line(*transform([(0, 0), (2, 1), (-1, 3)]))
    if kind == 2:
        return polygon(
            transform(box_corners(-2, -2, 2, 2)), transform(box_corners(-1, -1, 1, 1))
        )
    if kind == 3:
        return multi_polygon(
            polygon(transform(box_corners(0, 0, 1, 1))),
            polygon(transform(box_corners(3, 2, 4, 4))),
        )
    if kind == 4:
        zigzag_vertices = [(n / 16, 1 + n % 2) for n in range(64, -1, -1)]
        return polygon(transform([(0, 0), (4, 0), *zigzag_vertices]), order=">")
    return polygon(transform([(0, 0), (3, 0), (3, 1), (1, 1), (1, 3), (0, 3)]))


@pytest.fixture(scope="module")
def random_map():
    rng = random.Random(5)
    left, right = (
        [random_shape(rng, size) for size in [1] * 30 + [4, 4, 9, 70]] for _ in "ab"
    )
    expected = [
        (i, j, float(exact.common_area(a, b)), float(a.area))
        for i, a in enumerate(map(parse, left))
        for j, b in enumerate(map(parse, right))
        if exact.meet(a, b)
    ]
    return left, right, expected


@pytest.mark.parametrize(
    ("cell_size", "shuffled"), [(0.001, False), (0.25, True), (64, False)]
)
def test_grid_join_matches_brute_force(
    spark, monkeypatch, random_map, cell_size, shuffled
):
    left, right, expected = random_map
    if shuffled:
        monkeypatch.setattr(spatial, "MAX_BROADCAST_BYTES", 0)
    sides = make_shapes_df(spark, "i", left), make_shapes_df(spark, "j", right)
    joined = spatial.overlap_join(*sides, Grid.of_size(cell_size))
    assert_same_rows(joined.collect(), expected)
    assert ("SortMergeJoin" in final_plan(joined)) == shuffled


def test_links_homes_by_share_by_size_and_with_fallback(spark):
    parcels = [(n, n, box(10 * n, 0, 10 * n + 10, 10)) for n in range(4)]
    buildings = {
        1: box(7, 2, 12, 4),
        2: box(1, 1, 2, 2),
        3: box(27, 2, 32, 4),
        4: point(15, 5),
        5: box(40, 2, 42, 4),
    }
    pairs = footprints.overlaps(
        make_df(
            spark,
            "footprints",
            [(n, "way", [("building", None)], geom) for n, geom in buildings.items()],
        ),
        make_df(
            spark,
            "parcels",
            [*parcels, (9, 0, parcels[0][2]), (8, None, parcels[1][2])],
        ),
    )
    homes = make_df(spark, "prop_id bigint", [(0,), (1,), (3,)])
    columns = "prop_id", "osmid", footprints.OVERLAP_SHARE_COLUMN
    # Overlap share ranks the shed (2) above the house (1) and assigns building 3 to a parcel that is not a home.
    assert tuples(footprints.link_homes(pairs, homes), *columns) == [
        (0, 2, 1.0),
        (3, 5, 0.0),
    ]
    assert tuples(footprints.link_homes_by_size(pairs, homes), *columns) == [
        (0, 1, 0.6),
        (3, 5, 0.0),
    ]
    assert tuples(footprints.link_homes_with_fallback(pairs, homes), *columns) == [
        (0, 2, 1.0),
        (1, 1, 0.4),
        (3, 3, 0.4),
    ]
