"""Spatial joins of parcels and buildings to ZIP code zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    sort_array,
    struct,
    when,
)

from parcelwatt.operators.footprints import SHARE_DECIMALS, get_parcel_geometries
from parcelwatt.operators.roll import first_records
from parcelwatt.operators.spatial import (
    overlap_join,
    overlap_join_with_areas,
    with_measures,
)
from parcelwatt.session import on_all_cores


def filter_zones_by_county(
    zones: DataFrame, zone_counties: DataFrame, county: str
) -> DataFrame:
    """Return the zones that lie at least partly in ``county``."""
    county_zips = zone_counties.filter(col("county") == county).select("zip").distinct()
    return zones.join(county_zips, "zip", "left_semi")


def get_zone_membership(
    features: DataFrame, keys: Sequence[str], zones: DataFrame
) -> DataFrame:
    """Return ``zip`` and ``keys`` for each intersecting zone and feature; border features match both zones."""
    geometries = features.select(*keys, "geom").distinct()
    return overlap_join(geometries, _get_zone_geometries(zones)).select("zip", *keys)


def join_features_to_zones(
    features: DataFrame, keys: Sequence[str], zones: DataFrame
) -> DataFrame:
    """Return each zone's features with all their columns. Geometries are not clipped to the zone."""
    membership = get_zone_membership(features, keys, zones)
    return membership.join(features.dropDuplicates(list(keys)), list(keys)).select(
        "zip", *features.columns
    )


def assign_primary_zones(parcels: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each property with a positive parcel area to the zone with the largest overlap, if any."""
    overlaps, parcel_parts = overlap_join_with_areas(
        get_parcel_geometries(parcels), _get_zone_geometries(zones)
    )
    property_areas = (
        parcel_parts.groupBy("prop_id")
        .agg(F.sum("left_area").alias("area"))
        .filter("area > 0")
    )
    overlap_by_zone = overlaps.groupBy("prop_id", "zip").agg(
        F.sum("common_area").alias("common_area")
    )
    candidates = property_areas.join(overlap_by_zone, "prop_id", "left")
    share = F.round(col("common_area") / col("area"), SHARE_DECIMALS)
    sort_key = when(share > 0, struct(-share, "zip", share.alias("share")))
    return (
        candidates.groupBy("prop_id")
        .agg(F.min(sort_key).alias("main"))
        .selectExpr("prop_id", "main.zip AS map_zip", "main.share AS map_share")
    )


def check_address_zips(
    properties: DataFrame, parcels: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compare each mapped property's address ZIP to its primary zone and record the result in ``verdict``."""
    verdict_expr = """CASE WHEN map_zip IS NULL THEN 'off_map'
                      WHEN situs_zip IS NULL THEN 'missing'
                      WHEN left(situs_zip, 5) = map_zip THEN 'agrees'
                      ELSE 'differs' END"""
    return (
        first_records(properties)
        .join(assign_primary_zones(parcels, zones), "prop_id")
        .selectExpr(
            "prop_id", "situs_zip", "map_zip", "map_share", f"{verdict_expr} AS verdict"
        )
    )


def summarize_layers(features: DataFrame, layers: DataFrame) -> DataFrame:
    """Aggregate counts, geometry types and bounds of ``features`` per ``zip`` and ``layer_name`` in ``layers``."""
    layer_stats = (
        with_measures(features)
        .groupBy(layers.columns)
        .agg(
            count("*").alias("n_features"),
            F.sum("n_points").alias("n_points"),
            F.sum("n_holes").alias("n_holes"),
            array_join(sort_array(collect_set("geom_type")), ",").alias("geom_types"),
            *(F.min(bound).alias(bound) for bound in ("xmin", "ymin")),
            *(F.max(bound).alias(bound) for bound in ("xmax", "ymax")),
        )
    )
    return layers.join(layer_stats, layers.columns, "left").fillna(
        0, ["n_features", "n_points", "n_holes"]
    )


def _get_zone_geometries(zones: DataFrame) -> DataFrame:
    return on_all_cores(zones.select("zip", "geom"), "zip")
