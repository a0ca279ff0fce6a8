"""Match building footprints to land parcels and homes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct, try_divide

from parcelwatt.defaults import SINGLE_FAMILY
from parcelwatt.operators.graph import connected_components, greedy_matching
from parcelwatt.operators.joins import (
    get_common_keys,
    join_lookup,
    filter_by_keys,
    union_all,
)
from parcelwatt.operators.ranking import top_n_per_key
from parcelwatt.operators.roll import filter_building_type
from parcelwatt.operators.spatial import (
    filter_nearby,
    overlap_join,
    filter_parseable_geometries,
    with_measures,
)
from parcelwatt.operators.validation import require_unique
from parcelwatt.session import run_concurrently
from parcelwatt.storage.checkpoints import materialize

# An osmid is not unique across element types, so features need a composite key.
BUILDING_KEY = ["osmid", "element_type"]
OVERLAP_SHARE_COLUMN = "pct_bldg_in_parcel"
LINK_COLUMNS = ["prop_id", "element_type", "osmid", OVERLAP_SHARE_COLUMN]

# Round shares and areas before ranking so that floating-point noise cannot break ties.
SHARE_DECIMALS = 9
AREA_DECIMALS = 13
FEET_PER_DEGREE = 365223


def filter_tagged_buildings(footprints: DataFrame) -> DataFrame:
    """Filter to map features with a ``building`` tag and add its value as the ``building`` column."""
    return footprints.filter("array_contains(tags.k, 'building')").withColumn(
        "building", expr("get(tags.v, int(array_position(tags.k, 'building')) - 1)")
    )


def get_building_geometries(footprints: DataFrame) -> DataFrame:
    return filter_tagged_buildings(footprints).select(*BUILDING_KEY, "geom").distinct()


def get_parcel_geometries(parcels: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate geometries per property and ``keys``, keeping the lowest ``objectid`` for each."""
    return (
        parcels.filter("prop_id IS NOT NULL")
        .groupBy(*keys, "prop_id", "geom")
        .agg(F.min("objectid").alias("objectid"))
    )


def get_nearby_geometries(
    footprints: DataFrame, parcels: DataFrame, homes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the buildings near the parcels of ``homes``, and all parcels near those buildings.

    Only these geometries can affect how the homes are linked.
    """
    buildings = materialize(
        filter_nearby(
            filter_tagged_buildings(footprints).drop("building"),
            filter_by_keys(parcels, homes),
        )
    )
    return buildings, materialize(
        filter_nearby(parcels.select("objectid", "prop_id", "geom"), buildings)
    )


def get_home_ids(properties: DataFrame, improvements: DataFrame) -> DataFrame:
    """Return the IDs of properties on the appraisal roll that have a single-family house."""
    return get_common_keys(
        properties, filter_building_type(improvements, SINGLE_FAMILY), "prop_id"
    )


def overlaps(footprints: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return all intersecting building-parcel pairs, with the share of the building inside the parcel.

    The share is 0 if they only touch and null for a zero-area building. ``building_area`` is the area
    of the whole footprint, and ``objectid`` identifies the parcel part with the largest overlap.
    """
    return _aggregate_overlap_shares(
        overlap_join(
            get_building_geometries(footprints), get_parcel_geometries(parcels)
        )
    )


def _aggregate_overlap_shares(part_overlaps: DataFrame, *keys: str) -> DataFrame:
    share = try_divide(F.sum("common_area"), F.max("left_area"))
    return part_overlaps.groupBy(*keys, *BUILDING_KEY, "prop_id").agg(
        F.round(share, SHARE_DECIMALS).alias(OVERLAP_SHARE_COLUMN),
        F.max("left_area").alias("building_area"),
        expr("min(struct(-common_area, objectid)).objectid AS objectid"),
    )


def best_parcels(pairs: DataFrame, *keys: str) -> DataFrame:
    """Select the parcel with the highest overlap share per building and ``keys``, skipping zero-area buildings."""
    return top_n_per_key(
        pairs.dropna(subset=OVERLAP_SHARE_COLUMN),
        [*keys, *BUILDING_KEY],
        [desc(OVERLAP_SHARE_COLUMN), "prop_id"],
    )


def select_best_buildings(pairs: DataFrame) -> DataFrame:
    """Select the building with the highest overlap share for each parcel."""
    return top_n_per_key(
        pairs, ["prop_id"], [desc(OVERLAP_SHARE_COLUMN), *BUILDING_KEY]
    )


def link_homes(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Link homes to buildings one-to-one. A building whose best parcel is not a home stays unmatched."""
    return select_best_buildings(best_parcels(pairs)).join(
        homes, "prop_id", "left_semi"
    )


def link_homes_by_zone(
    buildings: DataFrame, parcels: DataFrame, homes: DataFrame
) -> DataFrame:
    """Link like ``link_homes`` within each ``zip``, for features already assigned to zones.

    ``n_buildings`` is the number of candidate buildings for the parcel.
    """
    parcel_parts = get_parcel_geometries(parcels, "zip").withColumnRenamed(
        "zip", "parcel_zip"
    )
    part_overlaps = overlap_join(
        buildings.select("zip", *BUILDING_KEY, "geom"), parcel_parts
    ).filter("zip = parcel_zip")
    best_match = F.min(
        struct(-col(OVERLAP_SHARE_COLUMN), *BUILDING_KEY, OVERLAP_SHARE_COLUMN)
    )
    links = (
        best_parcels(_aggregate_overlap_shares(part_overlaps, "zip"), "zip")
        .groupBy("zip", "prop_id")
        .agg(
            *(best_match[column].alias(column) for column in LINK_COLUMNS[1:]),
            count("*").alias("n_buildings"),
        )
    )
    return filter_by_keys(links, homes)


def link_homes_by_size(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Link like ``link_homes``, but select each parcel's largest building to avoid matching outbuildings."""
    by_size = struct(
        -F.round("building_area", AREA_DECIMALS), *BUILDING_KEY, OVERLAP_SHARE_COLUMN
    )
    by_share = struct(-col(OVERLAP_SHARE_COLUMN), *BUILDING_KEY)
    links = (
        best_parcels(pairs)
        .groupBy("prop_id")
        .agg(
            F.min(by_size).alias("largest"),
            F.min(by_share).alias("usual"),
            count("*").alias("n_buildings"),
        )
    )
    return links.join(homes, "prop_id", "left_semi").selectExpr(
        "prop_id",
        "largest.element_type",
        "largest.osmid",
        f"largest.{OVERLAP_SHARE_COLUMN}",
        "n_buildings",
        " AND ".join(f"largest.{key} = usual.{key}" for key in BUILDING_KEY)
        + " AS same_as_default",
    )


def link_homes_with_fallback(pairs: DataFrame, homes: DataFrame) -> DataFrame:
    """Link homes to buildings one-to-one by greedy matching in descending order of overlap share.

    A building whose best parcel is already matched falls back to its next best.
    """
    eligible = filter_by_keys(
        pairs.filter(col(OVERLAP_SHARE_COLUMN) > 0).select(LINK_COLUMNS), homes
    )
    order = [desc(OVERLAP_SHARE_COLUMN), "prop_id", *BUILDING_KEY]
    return greedy_matching(eligible, ["prop_id"], BUILDING_KEY, order)


def link_homes_with_geometries(
    footprints: DataFrame, parcels: DataFrame, homes: DataFrame
) -> DataFrame:
    """Return the ``link_homes`` links with ``footprint_geom`` and ``parcel_geom`` added.

    For a multipart parcel, ``parcel_geom`` is the part (``objectid``) that overlaps the building most.
    Geometries are joined last so that they are not shuffled during linking or the one-to-one check.
    """
    parcel_parts = parcels.selectExpr("objectid", "geom AS parcel_geom")
    buildings = footprints.selectExpr(*BUILDING_KEY, "geom AS footprint_geom")
    links = link_homes(overlaps(footprints, parcels), homes).select(
        *LINK_COLUMNS, "objectid"
    )
    return (
        require_unique(links, ["prop_id"], BUILDING_KEY)
        .join(parcel_parts.dropDuplicates(["objectid"]), "objectid", "left")
        .join(buildings.dropDuplicates(BUILDING_KEY), BUILDING_KEY, "left")
        .select(*LINK_COLUMNS, "objectid", "parcel_geom", "footprint_geom")
    )


def with_square_feet(links: DataFrame, footprints: DataFrame) -> DataFrame:
    """Add ``footprint_sqft``, the building area in square feet, corrected for the latitude of its midpoint."""
    geometries = links.join(get_building_geometries(footprints), BUILDING_KEY)
    square_feet_sql = (
        f"area * pow({FEET_PER_DEGREE}, 2) * cos(radians((ymin + ymax) / 2))"
    )
    measured = with_measures(geometries, "area", "ymin", "ymax")
    return measured.selectExpr(*links.columns, f"{square_feet_sql} AS footprint_sqft")


def compute_link_diagnostics(
    footprints: DataFrame, parcels: DataFrame, homes: DataFrame
) -> DataFrame:
    """Count the remaining pairs and the duplicate building and parcel keys after each ``link_homes`` step."""
    n_buildings, n_parcels, pairs = run_concurrently(
        parcels.sparkSession,
        lambda: _count_parseable(filter_tagged_buildings(footprints), BUILDING_KEY),
        lambda: _count_parseable(parcels, ["prop_id"]),
        lambda: materialize(overlaps(footprints, parcels).select(LINK_COLUMNS)),
    )
    best_pairs = best_parcels(pairs)
    home_pairs = materialize(filter_by_keys(best_pairs, homes))
    stages = {
        "overlaps": pairs,
        "best_parcel": best_pairs,
        "single_family": home_pairs,
        "matched": select_best_buildings(home_pairs),
    }
    return union_all(
        stage.selectExpr(
            f"'{name}' AS stage_name",
            f"{n_buildings}L AS input_buildings",
            f"{n_parcels}L AS input_parcels",
            "count(*) AS n_pairs",
            "count(*) - count(DISTINCT osmid, element_type) AS surplus_by_building",
            "count(*) - count(DISTINCT prop_id) AS surplus_by_parcel",
        )
        for name, stage in stages.items()
    )


def _count_parseable(geometries: DataFrame, keys: list[str]) -> int:
    return (
        filter_parseable_geometries(geometries.select(*keys, "geom"))
        .select(keys)
        .dropna()
        .distinct()
        .count()
    )


def find_unrecorded_buildings(
    footprints: DataFrame,
    pairs: DataFrame,
    properties: DataFrame,
    improvements: DataFrame,
) -> DataFrame:
    """Find polygon buildings with no parcel, or whose parcel is missing or vacant on the appraisal roll."""
    polygon_buildings = with_measures(
        filter_tagged_buildings(footprints), "geom_type"
    ).filter("geom_type IN ('Polygon', 'MultiPolygon')")
    best_pairs = best_parcels(pairs.filter(col(OVERLAP_SHARE_COLUMN) > 0)).select(
        LINK_COLUMNS
    )
    source_flags = [
        properties.selectExpr("prop_id", "true AS on_roll"),
        improvements.selectExpr("prop_id", "true AS built_on"),
    ]
    roll_status = (
        union_all(source_flags)
        .groupBy("prop_id")
        .agg(F.max("on_roll").alias("on_roll"), F.max("built_on").alias("built_on"))
    )
    reason = """CASE WHEN prop_id IS NULL THEN 'no_parcel'
                     WHEN on_roll IS NULL THEN 'not_on_roll'
                     WHEN built_on IS NULL THEN 'vacant_on_roll' END"""
    return (
        polygon_buildings.select(BUILDING_KEY)
        .distinct()
        .join(join_lookup(best_pairs, roll_status, "prop_id"), BUILDING_KEY, "left")
        .selectExpr(
            "element_type",
            "osmid",
            f"{reason} AS reason",
            "prop_id",
            OVERLAP_SHARE_COLUMN,
        )
        .filter("reason IS NOT NULL")
    )


def cluster_parcels(pairs: DataFrame) -> DataFrame:
    """Cluster parcels transitively connected by shared buildings, using the lowest ``prop_id`` as cluster ID."""
    links = materialize(
        pairs.filter(col(OVERLAP_SHARE_COLUMN) > 0).select("prop_id", *BUILDING_KEY)
    )
    # Connect each building's parcels to the one with the lowest ID to avoid generating all pairs.
    anchors = links.groupBy(BUILDING_KEY).agg(F.min("prop_id").alias("anchor"))
    edges = materialize(
        join_lookup(links, anchors, BUILDING_KEY).select("prop_id", "anchor")
    )
    roots = connected_components(edges).withColumnRenamed("node", "prop_id")
    members = materialize(
        edges.groupBy("prop_id")
        .agg(expr("count_if(prop_id = anchor) AS n_anchored"))
        .join(roots, "prop_id", "left")
        .selectExpr("prop_id", "coalesce(root, prop_id) AS cluster_id", "n_anchored")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("n_parcels"), F.sum("n_anchored").alias("n_buildings")
    )
    clustered = join_lookup(members, cluster_sizes, "cluster_id")
    return clustered.select("prop_id", "cluster_id", "n_parcels", "n_buildings")
