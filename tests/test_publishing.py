"""Test GeoParquet output and spatially filtered jobs against a brute-force reference."""

import json
import math
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from parcelwatt.defaults import STUDY_ZIPS
from parcelwatt.plans import maps, publishing, report
from parcelwatt.plans.matching_sql import ASSIGN_ARCHETYPES
from parcelwatt.storage.geoparquet import latest_version_path, read_geoparquet
from tests.exact_geometry import box, meet, parse
from tests.support import assert_same_rows, tuples
from tests.world import InMemoryDataset


def total_bounds(shapes) -> tuple:
    xmin, ymin, xmax, ymax = zip(*(shape.bounds for shape in shapes), strict=True)
    return min(xmin), min(ymin), max(xmax), max(ymax)


def test_layers_are_readable_after_republishing(spark, world, tmp_path):
    expected = []
    for code, zone in world.zones.items():
        parcels = filter(None, (parse(parcel[3]) for parcel in world.parcels))
        for name, features in (
            ("zones", [zone]),
            ("parcels", parcels),
            ("footprints", world.buildings.values()),
        ):
            shapes = [shape for shape in features if shape is zone or meet(shape, zone)]
            counts = (
                len(shapes),
                sum(len(s.points) for s in shapes),
                sum(sign < 0 for s in shapes for _, sign in s.paths),
            )
            metadata = (
                (",".join(sorted({s.kind for s in shapes})), *total_bounds(shapes))
                if shapes
                else (None,) * 5
            )
            expected.append((code, name, *counts, *metadata))
    single_zip_df = publishing.publish_map_layers(
        spark, world.folder, str(tmp_path), zips=STUDY_ZIPS[1]
    )
    assert_same_rows(
        single_zip_df.collect(), [row for row in expected if row[0] == STUDY_ZIPS[1]]
    )
    assert_same_rows(
        publishing.publish_map_layers(spark, world.folder, str(tmp_path)).collect(),
        expected,
    )
    for layer in ("zones", "parcels", "footprints"):
        files = list(
            Path(latest_version_path(spark, f"{tmp_path}/{layer}.geoparquet")).glob(
                "*.parquet"
            )
        )
        assert {
            json.loads(pq.read_metadata(file).metadata[b"geo"])["primary_column"]
            for file in files
        } == {"geom"}


@pytest.mark.parametrize("as_rectangle", [False, True])
def test_zones_are_matched_independently(spark, world, tmp_path, as_rectangle):
    zips, rectangle, zones = (
        STUDY_ZIPS,
        None,
        {code: world.zones[code] for code in STUDY_ZIPS if code in world.zones},
    )
    if as_rectangle:
        rectangle = next((zone.bounds for zone in zones.values()), (0, 0, 1, 1))
        zips, zones = STUDY_ZIPS[:1], {STUDY_ZIPS[0]: parse(box(*rectangle))}
    expected, n_parts = [], 0
    for code, zone in zones.items():
        subset = InMemoryDataset(world.folder)
        subset.buildings = {
            key: shape for key, shape in subset.buildings.items() if meet(shape, zone)
        }
        subset.pieces = [
            (prop_id, part) for prop_id, part in subset.pieces if meet(part, zone)
        ]
        subset.homes &= subset.ids(f"roll_properties WHERE situs_zip IN {list(zips)}")
        candidate_counts, part_counts = Counter(
            pair[0] for pair in subset.on_homes
        ), Counter(prop_id for prop_id, _ in subset.pieces)
        expected += [(code, *link, candidate_counts[link[0]]) for link in subset.links]
        n_parts += sum(part_counts[link[0]] for link in subset.links)
    result = publishing.zip_map_study(
        spark, world.folder, str(tmp_path), zips=zips, rectangle=rectangle
    )
    assert_same_rows(result.collect(), expected)
    assert (
        read_geoparquet(spark, f"{tmp_path}/zone_links.geoparquet").count() == n_parts
    )


def test_single_zip_links_are_subset_of_all_links(spark, world):
    zone = world.zones.get(STUDY_ZIPS[1])
    zone_prop_ids = {
        prop_id for prop_id, part in world.pieces if zone and meet(part, zone)
    }
    links_df = maps.match_footprints(spark, world.folder, zips=STUDY_ZIPS[1])
    assert_same_rows(
        links_df.collect(), [link for link in world.links if link[0] in zone_prop_ids]
    )


def test_single_zip_report_preserves_link_count(spark, world):
    situs_zips = dict(
        world.sql(
            "SELECT prop_id, first(situs_zip ORDER BY rec_no) FROM roll_properties GROUP BY 1"
        )
    )
    n_links = sum(situs_zips[link[0]] == STUDY_ZIPS[1] for link in world.links)
    result = report.load_study_report(spark, world.folder, zips=STUDY_ZIPS[1])
    assert tuples(result, "n_with_footprint") == [(n_links,)] * (
        STUDY_ZIPS[1] in world.all_zones
    )


def test_exported_links(spark, world):
    assert_same_rows(
        publishing.export_footprint_links(spark, world.folder).collect(), world.links
    )


def test_load_density(spark, world, tmp_path):
    parcel_parts = defaultdict(list)
    profiles = defaultdict(dict)
    cells = defaultdict(list)
    for prop_id, part in world.pieces:
        parcel_parts[prop_id].append(part)
    for bldg_id, ts, kwh in world.sql(
        "SELECT bldg_id, ts, kwh FROM load_profiles WHERE kwh IS NOT NULL"
    ):
        profiles[bldg_id][ts] = kwh
    for prop_id, bldg_id in world.sql(
        f"SELECT prop_id, selected_bldg_id FROM ({ASSIGN_ARCHETYPES})"
    ):
        if parcel_parts[prop_id]:
            xmin, ymin, xmax, ymax = total_bounds(parcel_parts[prop_id])
            cells[
                math.floor((xmin + xmax) * 256), math.floor((ymin + ymax) * 256)
            ].append(profiles[bldg_id])
    expected = []
    for cell, homes in cells.items():
        load = Counter()
        for readings in homes:
            load.update(readings)
        neg_peak_kwh, peak_ts = min(
            ((-round(kwh, 6), ts) for ts, kwh in load.items()), default=(None, None)
        )
        load_stats = (load.total(), -neg_peak_kwh, peak_ts) if load else (None,) * 3
        expected.append((*cell, len(homes), sum(map(bool, homes)), *load_stats))
    assert_same_rows(
        publishing.map_load_density(spark, world.folder, str(tmp_path)).collect(),
        expected,
    )
    for x, y, geom in tuples(
        read_geoparquet(spark, f"{tmp_path}/load_density.geoparquet"),
        "cell_x",
        "cell_y",
        "geom",
    ):
        assert geom == box(x / 512, y / 512, (x + 1) / 512, (y + 1) / 512)
