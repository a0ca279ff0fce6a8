"""A job's area of interest: the full map, selected ZIP zones, or a bounding box."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelwatt.functions import geometry
from parcelwatt.functions.geometry import BOUNDS
from parcelwatt.operators.filters import Labels, normalize_labels, filter_labels
from parcelwatt.operators.footprints import (
    BUILDING_KEY,
    get_home_ids,
    get_nearby_geometries,
    filter_tagged_buildings,
)
from parcelwatt.operators.joins import materialize_lookup, filter_by_keys
from parcelwatt.operators.spatial import filter_nearby
from parcelwatt.operators.zones import join_features_to_zones, get_zone_membership
from parcelwatt.session import run_concurrently
from parcelwatt.sources.catalog import read_roll_tables
from parcelwatt.storage.parquet import read_table

Rectangle = tuple[float, float, float, float]


@dataclass(frozen=True)
class MapArea:
    """The spatial tables in ``data_dir``, optionally restricted to the zones in ``zips``.

    A ``rectangle`` (xmin, ymin, xmax, ymax) overrides the geometry of the single given ZIP. If no
    ZIP is given, it defines a zone named 'rectangle'.
    """

    spark: SparkSession
    data_dir: str
    zips: Labels = None
    rectangle: Rectangle | None = None

    def __post_init__(self):
        if self.rectangle is not None:
            xmin, ymin, xmax, ymax = self.rectangle
            if len(normalize_labels(self.zips, "zips")) > 1 or not (
                xmin < xmax and ymin < ymax
            ):
                raise ValueError(
                    "A rectangle is (xmin, ymin, xmax, ymax) and stands for at most one ZIP"
                )

    @property
    def is_limited(self) -> bool:
        return bool(normalize_labels(self.zips, "zips")) or self.rectangle is not None

    @cached_property
    def zones(self) -> DataFrame:
        """The ``zip`` and ``geom`` of the selected zones."""
        if self.rectangle is None:
            return filter_labels(self._table("zip_zones"), "zip", self.zips)
        (zone_name,) = normalize_labels(self.zips, "zips") or ["rectangle"]
        bounds = {
            bound: lit(float(value))
            for bound, value in zip(BOUNDS, self.rectangle, strict=True)
        }
        bounds_df = self.spark.range(1, numPartitions=1).withColumns(bounds)
        return bounds_df.select(
            lit(zone_name).alias("zip"), geometry.rectangle(*BOUNDS).alias("geom")
        )

    def nearby(self, name: str) -> DataFrame:
        """Read a spatial table, keeping rows near the bounding box of any selected zone."""
        return (
            filter_nearby(self._table(name), self.zones)
            if self.is_limited
            else self._table(name)
        )

    def parcels_by_zone(self) -> DataFrame:
        return join_features_to_zones(self.nearby("parcels"), ["objectid"], self.zones)

    def buildings_by_zone(self) -> DataFrame:
        return join_features_to_zones(
            filter_tagged_buildings(self.nearby("footprints")), BUILDING_KEY, self.zones
        )

    def match_inputs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return footprints, parcels and the IDs of homes whose parcels intersect a selected zone.

        Enough geometries outside the zones are included for these homes to match as they would on the full map.
        """
        footprints_df, parcels_df, roll_dfs = run_concurrently(
            self.spark,
            lambda: self._table("footprints"),
            lambda: self._table("parcels"),
            lambda: read_roll_tables(
                self.spark, self.data_dir, ["roll_properties", "roll_improvements"]
            ),
        )
        if not self.is_limited:
            return footprints_df, parcels_df, get_home_ids(*roll_dfs)
        in_zone_df = get_zone_membership(
            self.nearby("parcels"), ["prop_id", "objectid"], self.zones
        )
        in_zone_df = materialize_lookup(in_zone_df.select("prop_id").distinct())
        home_ids_df = materialize_lookup(
            get_home_ids(*(filter_by_keys(df, in_zone_df) for df in roll_dfs))
        )
        return (
            *get_nearby_geometries(footprints_df, parcels_df, home_ids_df),
            home_ids_df,
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)
