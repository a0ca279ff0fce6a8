"""The appraisal roll: properties, buildings, building details and their attributes."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from parcelwatt.operators.filters import Labels, filter_labels
from parcelwatt.operators.joins import (
    materialize_lookup,
    get_common_keys,
    filter_by_keys,
    union_all,
)
from parcelwatt.operators.ranking import top_n_per_key


class RollTables(NamedTuple):
    """The four roll tables. In improvements and details, rows that share an ID are duplicates."""

    properties: DataFrame
    improvements: DataFrame
    details: DataFrame
    attributes: DataFrame


@dataclass(frozen=True)
class Roll:
    """A full appraisal roll or a filtered subset of one.

    A subset is stored as sets of property and building IDs, separate from the ``sources`` they
    filter. Chained selections therefore cost one pair of semi joins per table, and a summary can
    reduce a large table before applying them.
    """

    sources: RollTables
    property_ids: DataFrame | None = None
    building_ids: DataFrame | None = None

    def select(self, zips: Labels = None, building_types: Labels = None) -> Self:
        """Filter to the properties in ``zips`` that have a building of one of ``building_types``.

        A child record is kept if its property is kept and, independently, its building has one of
        the types. Properties with no building are dropped even when no filters are given.
        """
        sources = self.sources._replace(
            properties=filter_zip(self.sources.properties, zips),
            improvements=filter_building_type(
                self.sources.improvements, building_types
            ),
        )
        return type(self)(
            sources,
            property_ids=materialize_lookup(
                get_common_keys(sources.properties, sources.improvements, "prop_id")
            ),
            building_ids=self.of_properties(sources.improvements)
            .select("imprv_id")
            .distinct(),
        )

    def of_properties(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected ``prop_id`` values."""
        return (
            df if self.property_ids is None else filter_by_keys(df, self.property_ids)
        )

    def of_buildings(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected ``imprv_id`` values."""
        return (
            df if self.building_ids is None else filter_by_keys(df, self.building_ids)
        )

    @property
    def properties(self) -> DataFrame:
        return self.of_properties(self.sources.properties)

    @property
    def improvements(self) -> DataFrame:
        return self.of_properties(self.sources.improvements)

    @property
    def details(self) -> DataFrame:
        return self.of_buildings(self.of_properties(self.sources.details))

    @property
    def attributes(self) -> DataFrame:
        return self.of_buildings(self.of_properties(self.sources.attributes))

    @property
    def tables(self) -> RollTables:
        return RollTables(
            self.properties, self.improvements, self.details, self.attributes
        )


def filter_zip(properties: DataFrame, zips: Labels) -> DataFrame:
    return filter_labels(properties, "situs_zip", zips)


def filter_building_type(improvements: DataFrame, building_types: Labels) -> DataFrame:
    return filter_labels(improvements, "imprv_type_desc", building_types)


def first_records(properties: DataFrame) -> DataFrame:
    """Deduplicate properties, which have one row per owner, keeping the first row in export order.

    A freshly ingested table has no ``rec_no``, in which case the choice is arbitrary but deterministic.
    """
    sort_key = (
        "rec_no" if "rec_no" in properties.columns else xxhash64(*properties.columns)
    )
    return top_n_per_key(properties, ["prop_id"], [sort_key])


def count_records_per_property(roll: Roll) -> DataFrame:
    """Count each property's rows in each table and sum the area of its details."""
    count_inputs = [
        roll.properties.selectExpr("prop_id", "1 AS property_rows"),
        roll.improvements.selectExpr("prop_id", "1 AS improvement_rows"),
        roll.details.selectExpr(
            "prop_id", "1 AS detail_rows", "imprv_det_area AS detail_area"
        ),
        roll.attributes.selectExpr("prop_id", "1 AS attribute_rows"),
    ]
    sum_cols = [
        "property_rows",
        "improvement_rows",
        "detail_rows",
        "attribute_rows",
        "detail_area",
    ]
    return (
        union_all(count_inputs)
        .groupBy("prop_id")
        .agg(*[expr(f"coalesce(sum({column}), 0) AS {column}") for column in sum_cols])
    )
