"""Incremental refresh of the stored catalog and load estimate from roll supplements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from parcelwatt.defaults import ENCODING, ROLL_YEAR
from parcelwatt.operators import estimates
from parcelwatt.operators.joins import materialize_lookup, filter_by_keys
from parcelwatt.operators.summaries import home_summary, summarize_homes_for_properties
from parcelwatt.operators.supplements import find_affected_properties
from parcelwatt.sources.catalog import (
    get_catalog_version,
    open_catalog,
    read_supplements,
    update_catalog,
)
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import claim_folder, resolve_output_folder
from parcelwatt.storage.merge_table import MergeTable
from parcelwatt.storage.parquet import read_or_build_table
from parcelwatt.study import Study

# Columns compared to detect whether a supplement changed a home.
COMPARED_COLUMNS = (
    "imprv_id",
    "situs_zip",
    "appraised_val",
    "num_floors",
    "main_area",
    "yr_built",
    "foundation",
    "roof_covering",
)


def update_roll_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries_dir: str | None = None,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Apply delivered supplements to all four roll tables at once, and return each home's change status.

    ``output_dir`` becomes a catalog that any roll job can use as input. Deliveries are read from
    ``deliveries_dir``, which defaults to ``data_dir``; each is a full snapshot of the properties it covers.
    The ``outcome`` is 'added', 'removed', 'changed' or 'same' relative to the roll in ``data_dir``.
    """
    certified = open_catalog(spark, data_dir, year)
    updated = update_catalog(
        certified,
        deliveries_dir or data_dir,
        resolve_output_folder(spark, output_dir),
        year,
        encoding,
    )
    old_homes, new_homes = (
        home_summary(roll, extended=False).select(
            "prop_id", struct(*COMPARED_COLUMNS).alias(name)
        )
        for name, roll in (("old", certified), ("new", updated))
    )
    outcome_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                      WHEN old = new THEN 'same' ELSE 'changed' END AS outcome"""
    return old_homes.join(new_homes, "prop_id", "full").selectExpr(
        "prop_id", outcome_expr, "new.*"
    )


class _EstimateMergeTable(MergeTable):
    def merge(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``fold`` to all rows; it is only a filter, so it is cheaper than joining to isolate changed ZIPs."""
        return self.fold(stored.unionByName(changes))


def open_estimate_table(spark: SparkSession, folder: str) -> MergeTable:
    """Open the table holding the assignment and load series; use ``operators.estimates`` to extract each."""
    return _EstimateMergeTable(
        spark,
        f"{folder}/estimate",
        ["zip"],
        estimates.last_revisions,
        "hash(left(zip, 3))",
    )


def refresh_load_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries_dir: str | None = None,
    encoding: str = ENCODING,
    **settings,
) -> DataFrame:
    """Incrementally refresh the stored assignment and load estimate from supplements, and report the changes.

    Only homes that the supplements can affect are rematched, and the series is recomputed only for
    ZIPs whose homes changed. One row per ZIP compares the current estimate with the baseline from the
    roll in ``data_dir``. ``settings`` are the fields of ``Study``.
    """
    study = Study(spark, data_dir, **settings)
    folder = resolve_output_folder(spark, output_dir)
    claim_folder(spark, folder, study.fingerprint)
    base_homes = read_or_build_table(
        spark,
        folder,
        "starting_assignment",
        lambda: estimates.filter_contributing_homes(study.assignment),
    )
    base_series = read_or_build_table(
        spark,
        folder,
        "starting_load",
        lambda: study.model_of(base_homes).drop("is_last"),
    )
    estimate = open_estimate_table(spark, folder)
    estimate.create(
        estimates.build_revision(
            0, base_homes.select("zip").distinct(), base_homes, base_series
        )
    )

    catalog_dir = f"{folder}/catalog"
    updated = update_catalog(
        study.roll, deliveries_dir or data_dir, catalog_dir, study.roll_year, encoding
    )
    catalog_version = get_catalog_version(spark, catalog_dir)
    if estimate.version() < catalog_version:
        affected_ids = find_affected_properties(
            study.roll.tables, read_supplements(spark, catalog_dir)
        )
        rematched = materialize(
            estimates.filter_contributing_homes(
                study.assignment_of(
                    summarize_homes_for_properties(updated, affected_ids)
                )
            )
        )
        stored_homes = estimates.extract_homes(estimate.read())
        change_counts = estimates.count_home_changes(
            filter_by_keys(stored_homes, affected_ids), rematched
        )
        changed_zips = materialize_lookup(
            change_counts.filter("refreshed").select("zip")
        )
        new_homes = materialize(
            filter_by_keys(
                stored_homes.join(affected_ids, "prop_id", "left_anti").unionByName(
                    rematched
                ),
                changed_zips,
            )
        )
        new_series = study.model_of(new_homes).drop("is_last")
        estimate.upsert(
            estimates.build_revision(
                catalog_version, changed_zips, new_homes, new_series
            ),
            catalog_version,
        )
    return estimates.build_change_report(base_homes, base_series, estimate.read())
