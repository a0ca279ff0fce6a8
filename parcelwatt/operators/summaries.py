"""Denormalize the appraisal roll to one row per building or one row per single-family home."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr

from parcelwatt.defaults import SINGLE_FAMILY
from parcelwatt.functions.text import literal
from parcelwatt.operators.filters import (
    Labels,
    normalize_labels,
    select_existing_columns,
)
from parcelwatt.operators.joins import (
    materialize_lookup,
    join_lookup,
    filter_by_keys,
    union_all,
)
from parcelwatt.operators.ranking import top_n_per_key
from parcelwatt.operators.roll import Roll, RollTables, filter_zip, first_records
from parcelwatt.storage.checkpoints import materialize

# Detail type codes: floors 1-5, all additional floors combined, and HVAC.
NUMBERED_FLOORS = ("1ST", "2ND", "3RD", "4TH", "5TH")
FLOOR_CODES = (*NUMBERED_FLOORS, "ADDL")
HVAC_CODE = "095"
FLOOR_AREAS = {code: f"floor_area_{code.lower()}" for code in FLOOR_CODES}

# Source attribute names mapped to output column names.
BUILDING_ATTRIBUTES = {
    "Foundation": "foundation",
    "Grade Factor": "grade_factor",
    "Roof Covering": "roof_covering",
    "Roof Style": "roof_style",
    "Shape Factor": "shape_factor",
    "Ceiling Factor": "ceiling_factor",
}
FLOOR_ATTRIBUTE = {"Floor Factor": "floor_factor"}
ATTRIBUTE_OWNER = ("imprv_det_id", "imprv_id", "prop_id", "prop_val_yr")

# Home summary columns: address and structure (base), then land, values and exemptions (extended).
BASE_COLUMNS = (
    "prop_id",
    "imprv_id",
    "prop_val_yr",
    "situs_num",
    "situs_street_prefx",
    "situs_street",
    "situs_street_suffix",
    "situs_unit",
    "situs_city",
    "situs_zip",
    "appraised_val",
    "hvac_area",
    *FLOOR_AREAS.values(),
    "num_floors",
    "highest_floor",
    "main_area",
    "yr_built",
    *BUILDING_ATTRIBUTES.values(),
)
EXTENDED_COLUMNS = (
    "land_acres",
    "imprv_val",
    "imprv_state_cd",
    "abs_subdv_cd",
    "hood_cd",
    "block",
    "land_hstd_val",
    "land_non_hstd_val",
    "imprv_hstd_val",
    "imprv_non_hstd_val",
    "market_value",
    "ten_percent_cap",
    "assessed_val",
    "imprv_homesite",
    "imprv_homesite_pct",
    "en_exempt",
    "pc_exempt",
    "so_exempt",
    "eco_exempt",
)
_DETAIL_KEYS = ("imprv_det_id", "imprv_id", "prop_id", "imprv_det_area")
_IMPROVEMENT_COLUMNS = (
    "imprv_id",
    "prop_id",
    "imprv_val",
    "imprv_state_cd",
    "imprv_homesite",
    "imprv_homesite_pct",
)


def floor_summary(details: DataFrame) -> DataFrame:
    """Return areas, floor count and year built for each building with floor or HVAC records.

    Areas for the same floor are summed. The year built is the minimum across records, so a single
    unknown year (0) makes the building's year unknown.
    """
    area_columns = {HVAC_CODE: "hvac_area", **FLOOR_AREAS}
    sum_exprs = [
        f"coalesce(sum(IF(imprv_det_type_cd = '{code}', imprv_det_area, 0)), 0) AS {column}"
        for code, column in area_columns.items()
    ]
    per_building = (
        details.filter(col("imprv_det_type_cd").isin(*area_columns))
        .groupBy("imprv_id")
        .agg(*map(expr, sum_exprs), F.min("yr_built").alias("yr_built"))
    )
    floor_columns = FLOOR_AREAS.values()
    highest_floor_cases = " ".join(
        f"WHEN {FLOOR_AREAS[c]} != 0 THEN '{c}'" for c in reversed(FLOOR_CODES)
    )
    return per_building.selectExpr(
        "imprv_id",
        *area_columns.values(),
        " + ".join(f"int({column} > 0)" for column in floor_columns) + " AS num_floors",
        f"CASE {highest_floor_cases} END AS highest_floor",
        " + ".join(floor_columns) + " AS main_area",
        "yr_built",
    )


def pivot_detail_attributes(
    roll: Roll, attribute_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot the attributes in ``attribute_columns`` to one row per detail.

    The roll lists every possible value when the true one is unknown, so an attribute that occurs
    more than once is treated as null, even if the values match.
    """
    # Map names to integers once per row to avoid a string comparison in every aggregate.
    index_cases = " ".join(
        f"WHEN {literal(name)} THEN {n}" for n, name in enumerate(attribute_columns)
    )
    pivot_exprs = [
        f"IF(sum(int(n = {n})) = 1, max(imprv_attr_cd) FILTER (WHERE n = {n}), NULL) AS {column}"
        for n, column in enumerate(attribute_columns.values())
    ]
    pivoted = (
        roll.sources.attributes.filter(col("imprv_attr_desc").isin(*attribute_columns))
        .selectExpr(
            *ATTRIBUTE_OWNER,
            "imprv_attr_cd",
            f"CASE imprv_attr_desc {index_cases} END AS n",
        )
        .groupBy(*ATTRIBUTE_OWNER)
        .agg(*map(expr, pivot_exprs))
    )
    return (
        roll.of_buildings(roll.of_properties(pivoted))
        .groupBy("imprv_det_id")
        .agg(
            *[
                expr(f"max({column}) AS {column}")
                for column in attribute_columns.values()
            ]
        )
    )


def enrich_details(roll: Roll) -> DataFrame:
    """Return pivoted attributes per detail, with its building ID, property ID and area if available."""
    details = roll.details.select(*_DETAIL_KEYS).dropDuplicates(["imprv_det_id"])
    attribute_columns = {**FLOOR_ATTRIBUTE, **BUILDING_ATTRIBUTES}
    enriched = pivot_detail_attributes(roll, attribute_columns).join(
        details, "imprv_det_id", "left"
    )
    return enriched.select(*_DETAIL_KEYS, *attribute_columns.values())


def summarize_attributes(
    roll: Roll, attribute_columns: Mapping[str, str] = BUILDING_ATTRIBUTES
) -> DataFrame:
    """Return one row per building, taking each attribute from the lowest floor where it is non-null.

    If a floor has multiple records, only the one with the largest area is used.
    """
    return roll.of_buildings(_aggregate_building_attributes(roll, attribute_columns))


def _aggregate_building_attributes(
    roll: Roll, attribute_columns: Mapping[str, str]
) -> DataFrame:
    details = roll.of_properties(roll.sources.details.select(*_DETAIL_KEYS))
    floors = (
        pivot_detail_attributes(roll, {**FLOOR_ATTRIBUTE, **attribute_columns})
        .filter(col("floor_factor").isin(*NUMBERED_FLOORS))
        .join(details.dropDuplicates(["imprv_det_id"]), "imprv_det_id")
    )
    largest_per_floor = top_n_per_key(
        floors,
        ["imprv_id", "prop_id", "floor_factor"],
        [desc_nulls_last("imprv_det_area"), "imprv_det_id"],
    )
    floor_order = (
        "struct(floor_factor, imprv_det_area IS NULL, -imprv_det_area, imprv_det_id)"
    )
    agg_exprs = [
        f"min_by({c}, IF({c} IS NULL, NULL, {floor_order})) AS {c}"
        for c in attribute_columns.values()
    ]
    return largest_per_floor.groupBy("imprv_id").agg(*map(expr, agg_exprs))


def home_summary(roll: Roll, extended: bool = True) -> DataFrame:
    """Return one row per single-family property, using its house with the largest floor area.

    ``roll`` may be a full catalog or an existing selection. If ``extended`` is false, only
    ``BASE_COLUMNS`` are returned.
    """
    homes = roll.select(building_types=SINGLE_FAMILY)
    # The joins below already enforce the rest of the selection, so its other semi joins are skipped.
    houses = (
        select_existing_columns(homes.sources.improvements, _IMPROVEMENT_COLUMNS)
        .dropDuplicates(["imprv_id"])
        .join(
            floor_summary(homes.of_properties(homes.sources.details)),
            "imprv_id",
            "left",
        )
        .join(
            _aggregate_building_attributes(homes, BUILDING_ATTRIBUTES),
            "imprv_id",
            "left",
        )
    )
    largest_houses = top_n_per_key(
        houses, ["prop_id"], [desc_nulls_last("main_area"), "imprv_id"]
    )
    properties = first_records(homes.sources.properties).drop("imprv_state_cd")
    columns = BASE_COLUMNS + EXTENDED_COLUMNS if extended else BASE_COLUMNS
    return select_existing_columns(properties.join(largest_houses, "prop_id"), columns)


def summarize_homes_in_zips(roll: Roll, zips: Labels) -> DataFrame:
    """Return ``home_summary(roll)`` filtered to ``zips``, without summarizing the full roll.

    Unlike selecting the ZIPs first, this matches the full summary: records filed under a property
    in another ZIP are still included, and each property keeps the ZIP of its first record.
    """
    if not normalize_labels(zips, "zips"):
        return home_summary(roll)
    property_ids = materialize_lookup(
        filter_zip(roll.sources.properties, zips).select("prop_id").distinct()
    )
    return filter_zip(summarize_homes_for_properties(roll, property_ids), zips)


def summarize_homes_for_properties(roll: Roll, property_ids: DataFrame) -> DataFrame:
    """Return ``home_summary(roll)`` filtered to the ``property_ids`` lookup table.

    All four tables are filtered before ranking. Other properties are retained only if records of the
    requested buildings are filed under them, since they determine whether those records are included.
    """

    def build_id_lookup(key: str, *tables: DataFrame) -> DataFrame:
        return materialize_lookup(
            union_all(table.select(key) for table in tables).distinct()
        )

    properties, improvements, details, attributes = roll.sources
    details = materialize(
        filter_by_keys(
            details,
            build_id_lookup("imprv_id", filter_by_keys(improvements, property_ids)),
        )
    )
    attributes = materialize(
        filter_by_keys(attributes, build_id_lookup("imprv_det_id", details))
    )
    related_ids = build_id_lookup(
        "prop_id",
        property_ids,
        details,
        attributes,
        filter_by_keys(improvements, build_id_lookup("imprv_id", attributes)),
    )
    filtered_tables = RollTables(
        filter_by_keys(properties, related_ids),
        filter_by_keys(improvements, related_ids),
        details,
        attributes,
    )
    return filter_by_keys(
        home_summary(replace(roll, sources=filtered_tables)), property_ids
    )


def build_full_hierarchy(roll: Roll) -> DataFrame:
    """Join buildings of all types to properties, keeping unmatched rows from both sides."""
    improvements = roll.improvements.selectExpr(
        "imprv_id", "prop_id", "imprv_type_desc", "imprv_state_cd AS building_state_cd"
    )
    buildings = (
        improvements.dropDuplicates(["imprv_id"])
        .join(floor_summary(roll.details), "imprv_id", "full")
        .join(
            summarize_attributes(roll, {"Foundation": "foundation"}), "imprv_id", "full"
        )
    )
    properties = first_records(roll.properties).selectExpr(
        "prop_id",
        "true AS has_property",
        "situs_zip",
        "imprv_state_cd AS property_state_cd",
    )
    # Spark cannot split skewed partitions in a full outer join, so union in vacant properties separately.
    vacant_properties = properties.join(
        improvements.select("prop_id").distinct(), "prop_id", "left_anti"
    )
    return union_all(
        [join_lookup(buildings, properties, "prop_id"), vacant_properties]
    ).selectExpr(
        "prop_id",
        "imprv_id",
        "has_property IS NOT NULL AS has_property",
        "situs_zip",
        "property_state_cd",
        "imprv_type_desc",
        "building_state_cd",
        "main_area",
        "yr_built",
        "foundation",
    )
