"""Geospatial jobs for ZIP areas, land parcels and building footprints.

``area`` accepts ``zips`` or ``rectangle``, as in ``MapArea``. It filters a job's full result to
the selected ZIP areas, or to the homes whose parcels intersect them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from parcelwatt.defaults import COUNTY, ENCODING
from parcelwatt.functions.geometry import BOUNDS
from parcelwatt.functions.text import format_array
from parcelwatt.operators import footprints as matching
from parcelwatt.operators import spatial, zones
from parcelwatt.operators.footprints import LINK_COLUMNS, OVERLAP_SHARE_COLUMN
from parcelwatt.operators.profiling import union_with_labels
from parcelwatt.operators.ranking import number_rows
from parcelwatt.plans.homes import single_family_summary
from parcelwatt.sources.catalog import read_inputs
from parcelwatt.sources.delimited import parse_zone_counties
from parcelwatt.sources.landing import read_lines
from parcelwatt.sources.map_area import MapArea
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.parquet import (
    read_table,
    read_tables,
    write_clustered,
    write_table,
)

# SQL expression that identifies a feature in reports, for each spatial table.
FEATURE_KEYS = {
    "zip_zones": "zip",
    "parcels": "string(objectid)",
    "footprints": "concat(element_type, '/', string(osmid))",
}
_MATCH_INPUTS = ("footprints", "parcels", "roll_properties", "roll_improvements")


def county_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    county: str = COUNTY,
    encoding: str = ENCODING,
) -> DataFrame:
    """Write the ZIP areas of one county, as listed in the zone-to-county file.

    Returns one row per ZIP area at least partly in the county, ranked by ZIP, with its bounding box.
    """
    zone_counties = parse_zone_counties(
        read_lines(spark, data_dir, "ZONE_COUNTY", encoding=encoding)
    )
    filtered_zones = zones.filter_zones_by_county(
        read_table(spark, data_dir, "zip_zones"), zone_counties, county
    )
    zones_with_bounds = spatial.with_measures(
        number_rows(filtered_zones, [], ["zip"], "sort_pos"), *BOUNDS
    )
    output_df = write_table(
        zones_with_bounds, resolve_output_folder(spark, output_dir), "county_zones"
    )
    return output_df.select("zip", "sort_pos", *BOUNDS)


def geometry_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure every geometry in the spatial tables and write it, unchanged, with its bounding box.

    Unparseable geometries are written to the ``status=unreadable`` partition.
    """
    geometries = union_with_labels(
        {
            name: df.selectExpr(f"{FEATURE_KEYS[name]} AS feature_key", "geom")
            for name, df in read_tables(spark, data_dir, FEATURE_KEYS).items()
        }
    )
    measures = spatial.with_measures(geometries.distinct()).withColumn(
        "status", expr("IF(geom_type IS NULL, 'unreadable', 'readable')")
    )
    output_df = write_table(
        measures, resolve_output_folder(spark, output_dir), "shapes", ["status"]
    )
    return output_df.drop("geom", "status")


def zone_parcels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **area
) -> DataFrame:
    """Write the land parcels of every ZIP area, clustered by ZIP.

    Returns one row per intersecting area and parcel feature, so a parcel on a boundary appears in
    both areas. The parcel's address is not used in the join.
    """
    parcels_by_zone = MapArea(spark, data_dir, **area).parcels_by_zone()
    output_df = write_clustered(
        parcels_by_zone, resolve_output_folder(spark, output_dir), "zone_parcels", "zip"
    )
    return output_df.select("zip", "objectid", "prop_id", "situs_zip")


def zone_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **area
) -> DataFrame:
    """Write the building footprints of every ZIP area, clustered by ZIP.

    A building is any feature with a ``building`` tag, including point geometries. It is assigned to
    every area that it intersects.
    """
    buildings_by_zone = MapArea(spark, data_dir, **area).buildings_by_zone()
    output_df = write_clustered(
        buildings_by_zone,
        resolve_output_folder(spark, output_dir),
        "zone_footprints",
        "zip",
    )
    return output_df.select(
        "zip",
        "element_type",
        "osmid",
        "building",
        format_array("nodes").alias("nodes_text"),
        format_array("ways").alias("ways_text"),
    )


def parcels_in_zone_envelope(spark: SparkSession, data_dir: str, **area) -> DataFrame:
    """Select the parcels that intersect each ZIP area's bounding box.

    This matches a map service's bounding box query: all of ``zone_parcels``, plus the parcels that
    intersect the box but not the area itself.
    """
    map_area = MapArea(spark, data_dir, **area)
    return zones.get_zone_membership(
        map_area.nearby("parcels"),
        ["objectid", "prop_id"],
        spatial.to_envelopes(map_area.zones),
    )


def situs_zip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each property's ZIP from its geometry, to fill missing address ZIPs and flag wrong ones.

    The derived ZIP is the area with the largest overlap with the property's land. Returns one row
    per property that overlaps a ZIP area.
    """
    return zones.check_address_zips(
        *read_inputs(spark, data_dir, "roll_properties", "parcels", "zip_zones")
    )


def footprint_parcel_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all intersecting building-parcel pairs and the share of the building inside the parcel.

    These pairs are the input to all footprint matching. The share is 0 if the geometries only touch,
    and null for a building with a point or line geometry.
    """
    pairs = matching.overlaps(*read_inputs(spark, data_dir, "footprints", "parcels"))
    return pairs.select("element_type", "osmid", "prop_id", OVERLAP_SHARE_COLUMN)


def match_footprints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **area
) -> DataFrame:
    """Link homes to footprints one-to-one by overlap, and write the links with both geometries.

    Each building is assigned to the parcel it overlaps most; each home then keeps the building with
    the highest overlap share. Nothing is written unless the links are one-to-one.
    """
    links = matching.link_homes_with_geometries(
        *MapArea(spark, data_dir, **area).match_inputs()
    )
    output_df = write_table(
        links, resolve_output_folder(spark, output_dir), "footprint_links"
    )
    return output_df.select(LINK_COLUMNS)


def match_largest_footprint(spark: SparkSession, data_dir: str, **area) -> DataFrame:
    """Link each home to its largest building, so that an outbuilding is not selected over the house.

    Links the same homes as ``match_footprints``; ``same_as_default`` flags where the two agree.
    """
    footprints, parcels, homes = MapArea(spark, data_dir, **area).match_inputs()
    return matching.link_homes_by_size(matching.overlaps(footprints, parcels), homes)


def match_footprints_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link homes to footprints one-to-one, letting a building fall back to its next-best parcel.

    Overlapping pairs are matched greedily by descending share, provided both sides are unmatched.
    This recovers homes where a whole street's footprints are offset from their parcels.
    """
    footprints, parcels, *roll_tables = read_inputs(spark, data_dir, *_MATCH_INPUTS)
    pairs = matching.overlaps(footprints, parcels)
    return matching.link_homes_with_fallback(pairs, matching.get_home_ids(*roll_tables))


def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input sizes, pair counts and multiple matches after each step of footprint matching.

    Returns one row per step. A surplus is the number of pairs in excess of one per building or per
    parcel, and is 0 after the final step.
    """
    footprints, parcels, *roll_tables = read_inputs(spark, data_dir, *_MATCH_INPUTS)
    return matching.compute_link_diagnostics(
        footprints, parcels, matching.get_home_ids(*roll_tables)
    )


def footprint_area_check(spark: SparkSession, data_dir: str, **area) -> DataFrame:
    """Compare each home's recorded ground floor area with the area of its largest footprint.

    A ratio far from 1 suggests an incorrect link, an unrecorded extension or an inaccurate footprint.
    """
    links = match_largest_footprint(spark, data_dir, **area).select(
        "prop_id", "element_type", "osmid"
    )
    links_with_area = matching.with_square_feet(
        links, read_table(spark, data_dir, "footprints")
    )
    ground_floor_areas = single_family_summary(spark, data_dir).select(
        "prop_id", "floor_area_1st"
    )
    return links_with_area.join(ground_floor_areas, "prop_id", "left").withColumn(
        "area_ratio",
        expr("footprint_sqft / IF(floor_area_1st > 0, floor_area_1st, NULL)"),
    )


def unrecorded_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find footprints that have no building recorded in the appraisal roll.

    ``reason`` indicates whether the building is on no parcel, on a parcel missing from the roll, or
    on a parcel listed as vacant.
    """
    footprints, parcels, *roll_tables = read_inputs(spark, data_dir, *_MATCH_INPUTS)
    return matching.find_unrecorded_buildings(
        footprints, matching.overlaps(footprints, parcels), *roll_tables
    )


def overlap_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster parcels connected by shared buildings, to review ambiguous or misaligned areas.

    Returns one row per parcel that a building overlaps, with its cluster's minimum ``prop_id`` and
    size. Large clusters indicate where the parcel and footprint layers disagree.
    """
    return matching.cluster_parcels(footprint_parcel_overlaps(spark, data_dir))
