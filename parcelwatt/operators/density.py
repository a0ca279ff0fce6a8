"""Aggregate modelled load on a square longitude/latitude grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, floor

from parcelwatt.functions.geometry import BOUNDS, rectangle
from parcelwatt.operators.profiles import PEAK_DECIMALS
from parcelwatt.operators.spatial import with_measures
from parcelwatt.operators.weighted_sums import compute_weighted_peaks
from parcelwatt.storage.checkpoints import materialize_counted

CELLS_PER_DEGREE = 512


def assign_property_cells(
    parcels: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Assign each property to the grid cell (``cell_x``, ``cell_y``) containing its bounding box centre.

    The bounding box covers all of the property's parseable geometries.
    """
    if cells_per_degree <= 0:
        raise ValueError("The number of cells per degree must be positive")
    bounding_boxes = (
        with_measures(parcels.select("prop_id", "geom").dropna(), *BOUNDS)
        .drop("geom")
        .dropna()
    )
    midpoints = {axis: (F.min(f"{axis}min") + F.max(f"{axis}max")) / 2 for axis in "xy"}
    cell_columns = (
        floor(midpoint * cells_per_degree).alias(f"cell_{axis}")
        for axis, midpoint in midpoints.items()
    )
    return bounding_boxes.groupBy("prop_id").agg(*cell_columns)


def aggregate_cell_loads(homes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the home count, modelled home count, total load and peak load for each grid cell.

    A home is modelled if its archetype has readings. The load at each timestamp is the sum of the
    available readings. Ties for the peak are broken by earliest timestamp.
    """
    readings = profiles.filter("kwh IS NOT NULL")
    home_counts = (
        homes.groupBy("cell_x", "cell_y", col("selected_bldg_id").alias("bldg_id"))
        .agg(count("*").alias("homes"))
        .withColumn("cell", concat_ws(",", "cell_x", "cell_y"))
    )
    modelled = home_counts.join(
        readings.select("bldg_id").distinct(), "bldg_id", "left_semi"
    )
    weights, n_weights = materialize_counted(
        modelled.select("cell", "bldg_id", "homes")
    )
    loads = compute_weighted_peaks(
        weights, n_weights, readings, PEAK_DECIMALS
    ).selectExpr(
        "cell",
        "total_kwh AS annual_kwh",
        f"round(peak_kwh, {PEAK_DECIMALS}) AS peak_kwh",
        "peak_ts",
    )
    return (
        home_counts.groupBy("cell", "cell_x", "cell_y")
        .agg(F.sum("homes").alias("n_homes"))
        .join(
            weights.groupBy("cell").agg(F.sum("homes").alias("n_modelled")),
            "cell",
            "left",
        )
        .join(loads, "cell", "left")
        .fillna(0, ["n_modelled"])
        .drop("cell")
    )


def with_cell_geometry(
    cells: DataFrame, cells_per_degree: float = CELLS_PER_DEGREE
) -> DataFrame:
    """Add each cell's square polygon as ``geom``."""
    bounds = {
        bound: (col(f"cell_{bound[0]}") + int(bound.endswith("max"))) / cells_per_degree
        for bound in BOUNDS
    }
    return (
        cells.withColumns(bounds).withColumn("geom", rectangle(*BOUNDS)).drop(*BOUNDS)
    )
