"""Test the map jobs against a brute-force reference that compares all geometry pairs in exact arithmetic."""

import math
from collections import Counter, defaultdict

from parcelwatt.plans import maps, report, upserts
from parcelwatt.plans.homes_sql import SINGLE_FAMILY_SUMMARY
from parcelwatt.plans.ingest_sql import PAGE_FEATURES
from parcelwatt.plans.load_sql import COMPARISON_WITH_BASELINE
from parcelwatt.plans.matching_sql import ASSIGN_ARCHETYPES
from parcelwatt.storage.parquet import read_table
from tests.exact_geometry import box, common_area, meet, parse
from tests.support import assert_same_rows, tuples


def geometry_bounds(geom):
    return parse(geom).bounds if parse(geom) else (None,) * 4


def test_geometry_measures(spark, world, tmp_path):
    features = world.sql(
        """SELECT 'zip_zones', zip, geom FROM zip_zones
        UNION SELECT 'parcels', objectid::TEXT, geom FROM parcels
        UNION SELECT 'footprints', element_type || '/' || osmid, geom FROM footprints"""
    )

    def compute_measures(shape):
        if shape is None:
            return (None,) * 8
        n_holes = sum(sign < 0 for _, sign in shape.paths)
        return (
            shape.kind,
            len(shape.points),
            n_holes,
            *shape.bounds,
            float(shape.area * 10**8),
        )

    result = maps.geometry_measures(spark, world.folder, str(tmp_path))
    assert_same_rows(
        result.withColumn("area", result.area * 1e8).collect(),
        [(table, key, *compute_measures(parse(geom))) for table, key, geom in features],
    )
    stored_df = read_table(spark, tmp_path, "shapes").filter("status = 'readable'")
    assert_same_rows(
        tuples(stored_df, "table_name", "feature_key", "geom"),
        [f for f in features if parse(f[2])],
    )


def test_county_zones(spark, world):
    rows_by_file = defaultdict(list)
    for file_name, line in world.sql(
        "SELECT file_name, line_text FROM landing_lines WHERE feed = 'ZONE_COUNTY' ORDER BY line_no"
    ):
        rows_by_file[file_name].append(line.split("|"))
    records = [
        dict(zip(header, row, strict=False))
        for header, *rows in rows_by_file.values()
        for row in rows
    ]
    county_zips = {
        record["GEOID_ZCTA5_20"].zfill(5)
        for record in records
        if record.get("NAMELSAD_COUNTY_20") == "Larkmoor County"
        and record["GEOID_ZCTA5_20"]
    }
    expected_zips = sorted(county_zips & world.all_zones.keys())
    assert_same_rows(
        maps.county_zones(spark, world.folder).collect(),
        [
            (code, rank, *geometry_bounds(world.all_zones[code]))
            for rank, code in enumerate(expected_zips, 1)
        ],
    )


def test_zone_parcels(spark, world, tmp_path):
    expected = [
        (code, *parcel)
        for code, zone in world.zones.items()
        for parcel in world.parcels
        if parse(parcel[3]) and meet(parse(parcel[3]), zone)
    ]
    result = maps.zone_parcels(spark, world.folder, str(tmp_path))
    assert_same_rows(result.collect(), [row[:4] for row in expected])
    stored_df = read_table(spark, tmp_path, "zone_parcels")
    assert_same_rows(tuples(stored_df, *result.columns, "geom"), expected)


def test_zone_footprints(spark, world):
    def serialize_members(members):
        return None if members is None else str(members).replace("None", "null")

    attributes_by_footprint = {
        (element_type, osmid): (
            next(tag["v"] for tag in tags if tag and tag["k"] == "building"),
            serialize_members(nodes),
            serialize_members(ways),
        )
        for element_type, osmid, tags, nodes, ways in world.sql(
            "SELECT element_type, osmid, tags, nodes, ways FROM footprints"
        )
        if (element_type, osmid) in world.buildings
    }
    assert_same_rows(
        maps.zone_footprints(spark, world.folder).collect(),
        [
            (code, *key, *attributes_by_footprint[key])
            for code, zone in world.zones.items()
            for key, building in world.buildings.items()
            if meet(building, zone)
        ],
    )


def test_parcels_in_zone_envelope(spark, world):
    assert_same_rows(
        maps.parcels_in_zone_envelope(spark, world.folder).collect(),
        [
            (code, objectid, prop_id)
            for code, zone in world.zones.items()
            for objectid, prop_id, _, geom in world.parcels
            if parse(geom) and meet(parse(geom), parse(box(*zone.bounds)))
        ],
    )


def test_situs_zip_check(spark, world):
    situs_zips = world.sql(
        "SELECT prop_id, first(situs_zip ORDER BY rec_no) FROM roll_properties GROUP BY prop_id"
    )
    expected = []
    for prop_id, situs_zip in situs_zips:
        parts = [part for part_prop_id, part in world.pieces if part_prop_id == prop_id]
        area = sum(part.area for part in parts)
        if not area:
            continue
        neg_share, code = min(
            (
                -round(
                    sum(common_area(p, zone) for p in parts if meet(p, zone)) / area, 9
                ),
                code,
            )
            for code, zone in world.zones.items()
        )
        if not neg_share:
            expected.append((prop_id, situs_zip, None, None, "off_map"))
            continue
        status = (
            "missing"
            if situs_zip is None
            else "agrees" if situs_zip[:5] == code else "differs"
        )
        expected.append((prop_id, situs_zip, code, float(-neg_share), status))
    assert_same_rows(maps.situs_zip_check(spark, world.folder).collect(), expected)


def test_footprint_parcel_overlaps(spark, world):
    assert_same_rows(
        maps.footprint_parcel_overlaps(spark, world.folder).collect(),
        [
            (element_type, osmid, prop_id, share)
            for prop_id, element_type, osmid, share in world.pairs
        ],
        tolerance=0,
    )


def test_match_footprints(spark, world, tmp_path):
    assert_same_rows(
        maps.match_footprints(spark, world.folder, str(tmp_path)).collect(), world.links
    )
    for link in read_table(spark, tmp_path, "footprint_links").collect():
        building = world.buildings[link.element_type, link.osmid]
        assert parse(link.footprint_geom) is building
        assert meet(parse(link.parcel_geom), building)


def test_match_diagnostics(spark, world):
    stages = {
        "overlaps": world.pairs,
        "best_parcel": world.best_parcels,
        "single_family": world.on_homes,
        "matched": world.links,
    }
    input_counts = len(world.buildings), len({prop_id for prop_id, _ in world.pieces})
    assert_same_rows(
        maps.match_diagnostics(spark, world.folder).collect(),
        [
            (
                name,
                *input_counts,
                len(pairs),
                len(pairs) - len({pair[1:3] for pair in pairs}),
                len(pairs) - len({pair[0] for pair in pairs}),
            )
            for name, pairs in stages.items()
        ],
    )


def test_match_largest_footprint(spark, world):
    candidate_counts = Counter(pair[0] for pair in world.on_homes)
    assert_same_rows(
        maps.match_largest_footprint(spark, world.folder).collect(),
        [
            (*link, candidate_counts[link[0]], link in world.links)
            for link in world.largest_links
        ],
    )


def test_footprint_area_check(spark, world):
    first_floor_areas = dict(
        world.sql(f"SELECT prop_id, floor_area_1st FROM ({SINGLE_FAMILY_SUMMARY})")
    )
    expected = []
    for prop_id, element_type, osmid, _ in world.largest_links:
        shape = world.buildings[element_type, osmid]
        floor_area = first_floor_areas[prop_id]
        latitude = (shape.bounds[1] + shape.bounds[3]) / 2
        sqft = float(shape.area) * 365223**2 * math.cos(math.radians(latitude))
        ratio = sqft / floor_area if (floor_area or 0) > 0 else None
        expected.append((prop_id, element_type, osmid, sqft, floor_area, ratio))
    assert_same_rows(maps.footprint_area_check(spark, world.folder).collect(), expected)


def test_unrecorded_buildings(spark, world):
    best_matches = {
        pair[1:3]: (pair[0], pair[3]) for pair in world.best_parcels if pair[3] > 0
    }
    improved_prop_ids = world.ids("roll_improvements")
    expected = []
    for key, building in world.buildings.items():
        if "Polygon" not in building.kind:
            continue
        if key not in best_matches:
            expected.append((*key, "no_parcel", None, None))
        elif best_matches[key][0] not in world.on_roll:
            expected.append((*key, "not_on_roll", *best_matches[key]))
        elif best_matches[key][0] not in improved_prop_ids:
            expected.append((*key, "vacant_on_roll", *best_matches[key]))
    assert_same_rows(maps.unrecorded_buildings(spark, world.folder).collect(), expected)


def test_match_footprints_with_fallback(spark, world):
    matched_keys, expected = set(), []
    for pair in world.ranked:
        if (
            pair[3] > 0
            and pair[0] in world.homes
            and not matched_keys & {pair[0], pair[1:3]}
        ):
            matched_keys |= {pair[0], pair[1:3]}
            expected.append(pair)
    assert_same_rows(
        maps.match_footprints_with_fallback(spark, world.folder).collect(), expected
    )


def test_overlap_clusters(spark, world):
    cluster_by_node = {}
    for prop_id, element_type, osmid, share in world.ranked:
        if share > 0:
            building = (element_type, osmid)
            merged = cluster_by_node.get(prop_id, {prop_id}) | cluster_by_node.get(
                building, {building}
            )
            cluster_by_node.update(dict.fromkeys(merged, merged))
    expected = []
    for node, members in cluster_by_node.items():
        if isinstance(node, int):
            parcels = [member for member in members if isinstance(member, int)]
            expected.append(
                (node, min(parcels), len(parcels), len(members) - len(parcels))
            )
    assert_same_rows(maps.overlap_clusters(spark, world.folder).collect(), expected)


def test_merge_parcel_pages(spark, world):
    merged = {
        objectid: (objectid, *values, *geometry_bounds(geom), "kept")
        for objectid, *values, geom in world.sql(
            "SELECT objectid, prop_id, situs_zip, situs_address, geom FROM parcels"
        )
    }
    existing_ids = set(merged)
    for change in world.sql(
        f"""SELECT objectid, prop_id, situs_zip, situs_address, xmin, ymin, xmax, ymax
        FROM ({PAGE_FEATURES}) WHERE objectid IS NOT NULL
        ORDER BY delivered_at, file_name, feature_no"""
    ):
        merged[change[0]] = (
            *change,
            "updated" if change[0] in existing_ids else "inserted",
        )
    assert_same_rows(
        upserts.merge_parcel_pages(spark, world.folder).collect(), merged.values()
    )


def test_load_study_report(spark, world):
    linked_prop_ids = [link[0] for link in world.links]
    expected = world.sql(
        f"""SELECT zip, count(h.prop_id), count(*) FILTER (h.prop_id IN {linked_prop_ids}),
               count(n_candidates), count(selected_bldg_id), coalesce(n_periods, 0), metered, model
        FROM zip_zones
        LEFT JOIN (SELECT zip, count(*) AS n_periods, sum(baseline_kwh) AS metered,
                          sum(model_kwh) AS model
                   FROM ({COMPARISON_WITH_BASELINE}) WHERE baseline_kwh + model_kwh IS NOT NULL
                   GROUP BY zip) USING (zip)
        LEFT JOIN ({SINGLE_FAMILY_SUMMARY}) h ON situs_zip = zip
        LEFT JOIN (SELECT * EXCLUDE (zip) FROM ({ASSIGN_ARCHETYPES})) a ON a.prop_id = h.prop_id
        GROUP BY ALL"""
    )
    assert_same_rows(report.load_study_report(spark, world.folder).collect(), expected)
