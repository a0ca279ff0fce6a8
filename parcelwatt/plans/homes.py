"""Jobs that filter and summarize the appraisal roll."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    element_at,
    lit,
)

from parcelwatt.defaults import SINGLE_FAMILY, STUDY_ZIPS
from parcelwatt.operators import summaries
from parcelwatt.operators.filters import Labels, lookup_by_key, tag_matches
from parcelwatt.operators.profiling import union_with_labels
from parcelwatt.operators.ranking import number_rows
from parcelwatt.operators.roll import count_records_per_property
from parcelwatt.operators.validation import require_unique
from parcelwatt.sources.catalog import (
    ROLL_TABLES,
    open_catalog,
    read_roll_table,
    write_catalog,
)
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.parquet import write_table

HOME_FILTERS = {
    "on_street": "situs_street_suffix = 'ST'",
    "typical_1990s": (
        "yr_built BETWEEN 1990 AND 1999 AND num_floors = 1 AND main_area BETWEEN 1500 AND 1999"
    ),
    "new": "yr_built > 2020",
    "oversized": "main_area >= 6000",
}


def cascade_select(
    spark: SparkSession,
    data_dir: str,
    *,
    zips: Labels = STUDY_ZIPS,
    building_types: Labels = SINGLE_FAMILY,
) -> DataFrame:
    """Filter the roll by ZIP and building type, and count the remaining records per property.

    Returns one row per selected property. See ``Roll.select`` for the filtering rules and for
    access to the four filtered tables.
    """
    return count_records_per_property(
        open_catalog(spark, data_dir).select(zips, building_types)
    )


def store_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zips: Labels = None,
    building_types: Labels = SINGLE_FAMILY,
) -> DataFrame:
    """Write a selection as a separate catalog, and return row and property counts per table."""
    selection = open_catalog(spark, data_dir).select(zips, building_types)
    catalog = write_catalog(
        selection, f"{resolve_output_folder(spark, output_dir)}/selection"
    )
    return union_with_labels(
        {
            name: table.selectExpr(
                "count(*) AS n_rows", "count(DISTINCT prop_id) AS n_properties"
            )
            for name, table in zip(ROLL_TABLES, catalog.tables, strict=True)
        }
    )


def building_floor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each building's floor areas, floor count, highest floor and year built.

    Returns one row per building of any type that has a floor or HVAC record.
    """
    return summaries.floor_summary(read_roll_table(spark, data_dir, "roll_details"))


def detail_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot attributes to one row per floor or feature, for tracing building attributes to their source."""
    return summaries.enrich_details(open_catalog(spark, data_dir))


def building_attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's foundation, roof and grade attributes, ignoring ambiguous entries.

    Attributes are recorded per floor. Each is taken from the lowest floor where it is non-null.
    """
    return summaries.summarize_attributes(open_catalog(spark, data_dir))


def single_family_summary(
    spark: SparkSession, data_dir: str, *, extended: bool = True
) -> DataFrame:
    """Denormalize the roll to one wide row per single-family property.

    This is the homes table used by downstream jobs. For a property with multiple houses, the
    largest is used; for one with multiple owners, the first record is used.
    """
    return summaries.home_summary(open_catalog(spark, data_dir), extended)


def zip_home_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zips: Labels = STUDY_ZIPS,
) -> DataFrame:
    """Write the home summary for ``zips`` after validating that ``prop_id`` is unique.

    The ZIP filter is applied first, so records filed under properties in other ZIPs are not
    summarized and do not affect the result.
    """
    selection = open_catalog(spark, data_dir).select(zips, SINGLE_FAMILY)
    homes = require_unique(
        summaries.home_summary(selection, extended=False), ["prop_id"]
    )
    return write_table(homes, resolve_output_folder(spark, output_dir), "home_summary")


def building_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all properties and buildings, keeping unmatched rows from both sides.

    Returns one row per building, plus one with a null ``imprv_id`` per vacant property. Use it to
    see what the home summary excludes.
    """
    return summaries.build_full_hierarchy(open_catalog(spark, data_dir))


def filter_homes(
    spark: SparkSession,
    data_dir: str,
    *,
    conditions: Mapping[str, Column | str] = HOME_FILTERS,
) -> DataFrame:
    """Return the homes that match each named condition.

    A home appears once per matching condition. Conditions are SQL strings or Column expressions
    evaluated against the home summary.
    """
    return tag_matches(
        single_family_summary(spark, data_dir), conditions, "filter_name"
    ).select(
        "filter_name", "prop_id", "situs_zip", "situs_street", "yr_built", "main_area"
    )


def homes_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each home a global row number for pagination, ordered by ZIP and descending floor area.

    Use ``page``, ``get_first_rows`` or ``get_nth_row`` in ``operators.filters`` to fetch rows.
    """
    homes = single_family_summary(spark, data_dir).select(
        "prop_id", "situs_zip", "main_area"
    )
    order_by = [asc_nulls_last("situs_zip"), desc_nulls_last("main_area"), "prop_id"]
    return number_rows(homes, [], order_by, "sort_pos").select(
        "sort_pos", *homes.columns
    )


def lookup_property_details(
    spark: SparkSession, data_dir: str, *, top: int = 100
) -> DataFrame:
    """Return all floor and feature records for the ``top`` properties by appraised value.

    The ID filter is pushed down to the details scan by ``operators.filters.lookup_by_key``, which
    works for any list of IDs.
    """
    top_properties = (
        read_roll_table(spark, data_dir, "roll_properties")
        .filter("appraised_val IS NOT NULL")
        .groupBy("prop_id")
        .agg(F.max("appraised_val").alias("appraised_val"))
        .orderBy(desc("appraised_val"), "prop_id")
        .take(top)
    )
    property_ids = [row.prop_id for row in top_properties]
    appraised_values = lit([row.appraised_val for row in top_properties]).cast(
        "array<bigint>"
    )
    rank = array_position(lit(property_ids).cast("array<bigint>"), col("prop_id")).cast(
        "int"
    )
    return lookup_by_key(
        read_roll_table(spark, data_dir, "roll_details"), "prop_id", property_ids
    ).select(
        rank.alias("value_rank"),
        "prop_id",
        element_at(appraised_values, rank).alias("appraised_val"),
        "imprv_id",
        "imprv_det_id",
        "imprv_det_type_cd",
        "yr_built",
        "imprv_det_area",
    )
