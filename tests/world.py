"""In-memory spatial tables with a brute-force footprint-to-parcel join using exact arithmetic."""

from collections import defaultdict
from functools import cached_property
from itertools import compress

import numpy as np

from tests.exact_geometry import common_area, meet, parse
from tests.support import query_duckdb


class InMemoryDataset:
    """A folder's tables loaded as Python objects. Each pair is (prop_id, element_type, osmid, share)."""

    def __init__(self, folder):
        self.folder = folder
        self.all_zones = dict(self.sql("SELECT zip, geom FROM zip_zones"))
        self.zones = {
            zip_code: parse(geom)
            for zip_code, geom in self.all_zones.items()
            if parse(geom)
        }
        self.parcels = self.sql(
            "SELECT DISTINCT objectid, prop_id, situs_zip, geom FROM parcels"
        )
        self.buildings = {
            (element_type, osmid): parse(geom)
            for element_type, osmid, tags, geom in self.sql(
                "SELECT element_type, osmid, tags, geom FROM footprints"
            )
            if parse(geom) and any(tag and tag["k"] == "building" for tag in tags or [])
        }
        self.pieces = [
            (prop_id, parse(geom))
            for prop_id, geom in {
                (prop_id, geom) for _, prop_id, _, geom in self.parcels
            }
            if prop_id is not None and parse(geom)
        ]
        self.on_roll = self.ids("roll_properties")
        self.homes = self.on_roll & self.ids(
            "roll_improvements WHERE imprv_type_desc = '1 FAM DWELLING'"
        )

    def sql(self, query):
        return query_duckdb(self.folder, query)

    def ids(self, source):
        return {prop_id for (prop_id,) in self.sql(f"SELECT prop_id FROM {source}")}

    @cached_property
    def pairs(self):
        intersection_areas = defaultdict(int)
        bboxes = np.array(
            [parcel_geom.bounds for _, parcel_geom in self.pieces]
        ).reshape(-1, 4)
        for key, building in self.buildings.items():
            bbox_overlaps = (bboxes[:, :2] <= building.bounds[2:]) & (
                bboxes[:, 2:] >= building.bounds[:2]
            )
            for prop_id, parcel_geom in compress(
                self.pieces, bbox_overlaps.all(axis=1)
            ):
                if meet(building, parcel_geom):
                    intersection_areas[prop_id, key] += common_area(
                        building, parcel_geom
                    )
        building_areas = {
            key: building.area for key, building in self.buildings.items()
        }
        return [
            (
                prop_id,
                *key,
                (
                    float(round(area / building_areas[key], 9))
                    if building_areas[key]
                    else None
                ),
            )
            for (prop_id, key), area in intersection_areas.items()
        ]

    @cached_property
    def ranked(self):
        valid_pairs = [pair for pair in self.pairs if pair[3] is not None]
        return sorted(
            valid_pairs, key=lambda pair: (-pair[3], pair[0], pair[2], pair[1])
        )

    @cached_property
    def best_parcels(self):
        return deduplicate_by_key(self.ranked, lambda pair: pair[1:3])

    @cached_property
    def on_homes(self):
        return [pair for pair in self.best_parcels if pair[0] in self.homes]

    @cached_property
    def links(self):
        return deduplicate_by_key(self.on_homes, lambda pair: pair[0])

    @cached_property
    def largest_links(self):
        def area_sort_key(pair):
            return -round(self.buildings[pair[1:3]].area, 13), pair[2], pair[1]

        return deduplicate_by_key(
            sorted(self.on_homes, key=area_sort_key), lambda pair: pair[0]
        )


def deduplicate_by_key(rows, key):
    first_row_by_key = {}
    for row in rows:
        first_row_by_key.setdefault(key(row), row)
    return list(first_row_by_key.values())
