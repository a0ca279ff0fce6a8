"""The end-to-end study pipeline as a single restartable job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from parcelwatt.operators import comparison, footprints
from parcelwatt.operators.filters import normalize_labels, filter_labels
from parcelwatt.session import run_concurrently
from parcelwatt.sources.catalog import ROLL_TABLES
from parcelwatt.sources.schemas import require_columns
from parcelwatt.sources.simulations import read_profiles
from parcelwatt.storage.folders import (
    claim_folder,
    resolve_output_folder,
    fingerprint_paths,
)
from parcelwatt.storage.parquet import read_tables, read_or_build_table, table_path
from parcelwatt.study import Study

_INPUTS = ("meter_readings", "parcels", "footprints", "zip_zones")


def load_study_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Run the study from roll and geospatial inputs to load comparison, and write a report per ZIP area.

    Each stage is written to ``output_dir`` and read back by the next. A restart reuses completed
    stages and rebuilds a partially written one. A folder created with different settings, or whose
    inputs have since changed, is rejected. With ``zips``, only geometries near homes in those ZIPs are joined.
    """
    study = Study(spark, data_dir, **settings)
    folder = resolve_output_folder(spark, output_dir)
    tables = read_tables(spark, data_dir, _INPUTS)
    tables |= dict(zip(ROLL_TABLES, study.roll.tables, strict=True))
    tables |= {
        "archetypes": study.archetypes,
        "load_profiles": read_profiles(spark, data_dir, []),
    }
    require_columns(tables)
    input_paths = [
        *(table_path(data_dir, name) for name in tables),
        f"{data_dir}/profile_files",
        f"{data_dir}/supplements",
    ]
    claim_folder(
        spark, folder, study.fingerprint ^ fingerprint_paths(spark, *input_paths)
    )

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return read_or_build_table(spark, folder, name, build)

    homes = run_stage("home_summary", lambda: study.homes)

    def link_footprints() -> DataFrame:
        geometries = (tables["footprints"], tables["parcels"])
        prop_ids = homes.select("prop_id")
        if normalize_labels(study.zips, "zips"):
            geometries = footprints.get_nearby_geometries(*geometries, prop_ids)
        return footprints.link_homes_with_geometries(*geometries, prop_ids)

    def estimate_load() -> tuple[DataFrame, DataFrame]:
        assignment = run_stage("assignment", lambda: study.assignment_of(homes))

        def compare_loads() -> DataFrame:
            return comparison.compare(study.metered, study.model_of(assignment))

        return assignment, run_stage("load_comparison", compare_loads)

    # The estimate does not depend on the footprint links, so the two branches run concurrently.
    links, (assignment, loads) = run_concurrently(
        spark, lambda: run_stage("footprint_links", link_footprints), estimate_load
    )
    zones = filter_labels(tables["zip_zones"], "zip", study.zips)
    return run_stage(
        "study_report", lambda: _build_report(zones, homes, links, assignment, loads)
    )


def _build_report(
    zones: DataFrame,
    homes: DataFrame,
    links: DataFrame,
    assignment: DataFrame,
    loads: DataFrame,
) -> DataFrame:
    counts = (
        homes.selectExpr("prop_id", "situs_zip AS zip")
        .join(links.select("prop_id", "osmid"), "prop_id", "left")
        .join(
            assignment.select("prop_id", "n_candidates", "selected_bldg_id"),
            "prop_id",
            "left",
        )
        .groupBy("zip")
        .agg(
            count("*").alias("n_homes"),
            count("osmid").alias("n_with_footprint"),
            count("n_candidates").alias("n_dated"),
            count("selected_bldg_id").alias("n_assigned"),
        )
    )
    return (
        zones.select("zip")
        .join(counts, "zip", "left")
        .join(comparison.compute_energy_totals(loads), "zip", "left")
        .fillna(
            0, ["n_homes", "n_with_footprint", "n_dated", "n_assigned", "n_periods"]
        )
    )
