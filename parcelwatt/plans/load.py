"""Jobs that analyze modelled and metered electricity load.

``settings`` are the fields of ``Study``; ``zips`` limits a job to the given ZIP codes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from parcelwatt.defaults import ENCODING, STUDY_ZIPS
from parcelwatt.operators import comparison, meters, profiles
from parcelwatt.operators.archetypes import homes_per_archetype
from parcelwatt.operators.filters import normalize_labels, filter_labels
from parcelwatt.operators.resampling import resample_mean, resample_sum
from parcelwatt.sources.landing import read_lines
from parcelwatt.sources.meter_files import parse_meter_groups
from parcelwatt.sources.simulations import (
    profile_file_name,
    list_profile_ids,
    read_profiles,
)
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.ledger import LedgerTable
from parcelwatt.storage.parquet import table_path, write_table
from parcelwatt.study import Study

PROFILES_PER_LOAD = 100_000
LOAD_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def stage_profile_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Write a manifest of the load profiles the assignment requires, stage them, and report on each.

    Only files of assigned archetypes that are not yet staged are read. A profile missing from the
    source has 0 readings, and is staged by a later run once it arrives.
    """
    study = Study(spark, data_dir, **settings)
    folder = resolve_output_folder(spark, output_dir)
    required_profiles = homes_per_archetype(study.assignment).select(
        "bldg_id", profile_file_name("bldg_id").alias("file_name"), "n_homes"
    )
    manifest = write_table(required_profiles, folder, "profile_manifest")
    staging_table = LedgerTable(spark, table_path(folder, "load_profiles"))
    staging_table.load(
        manifest.select("bldg_id").join(
            list_profile_ids(spark, data_dir), "bldg_id", "left_semi"
        ),
        lambda bldg_ids: read_profiles(spark, data_dir, bldg_ids).select(
            "bldg_id", "ts", "kwh"
        ),
        PROFILES_PER_LOAD,
    )
    profile_stats = (
        staging_table.read()
        .groupBy("bldg_id")
        .agg(count("*").alias("n_readings"), F.sum("kwh").alias("total_kwh"))
    )
    return manifest.join(profile_stats, "bldg_id", "left").fillna({"n_readings": 0})


def profile_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    bldg_ids: Sequence[int] | None = None,
    top: int = 10,
    **settings,
) -> DataFrame:
    """Pivot load profiles into columns for ``bldg_ids``, or else for the ``top`` most assigned archetypes.

    ``operators.profiles.get_column_archetypes`` maps the result's columns to their archetypes.
    """
    study = Study(spark, data_dir, **settings)
    if bldg_ids is not None:
        return profiles.pivot_profiles(study.profiles, bldg_ids)
    ranked = homes_per_archetype(study.assignment).orderBy(desc("n_homes"), "bldg_id")
    top_bldg_ids = [row.bldg_id for row in ranked.take(top)]
    return profiles.pivot_profiles(study.profiles, top_bldg_ids, n_columns=top)


def seasonal_load_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical simulated daily profile per vintage, month and day type.

    One row per hour of each profile, with the mean load per dwelling and per 1,000 square feet.
    """
    study = Study(spark, data_dir)
    return profiles.compute_typical_day_profiles(study.profiles, study.archetypes)


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the simulated load per vintage and month.

    The 5th, 50th and 95th percentiles have a relative rank error of at most 0.001.
    """
    study = Study(spark, data_dir)
    return profiles.compute_load_quantiles(
        study.profiles, study.archetypes, LOAD_QUANTILES
    )


def meter_year_pivot(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Pivot each ZIP's metered load by year onto a common calendar, with the mean across years.

    One row per ZIP and minute of the year, dated in the leap year 1904 to include 29 February. Readings
    are summed across all meter groups of a ZIP, duplicates included.
    """
    return Study(spark, data_dir, **settings).metered.drop("time_of_year")


def zone_peak_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute each ZIP's yearly peak, its load factor and its load at the system peak.

    System load is the sum over all ZIPs. The load factor is the mean load divided by the peak. Ties
    between peaks are broken by the earliest timestamp.
    """
    return meters.compute_yearly_peaks(
        meters.aggregate_zone_loads(Study(spark, data_dir, **settings).readings)
    )


def load_duration_curve(
    spark: SparkSession, data_dir: str, *, step: int = 5, **settings
) -> DataFrame:
    """Compute the metered load that each ZIP reaches or exceeds for a given percentage of the time.

    One row per ZIP and ``step`` percent, over all years. Values are observed loads and are not
    interpolated.
    """
    loads = meters.aggregate_zone_loads(Study(spark, data_dir, **settings).readings)
    return meters.compute_duration_curve(loads, step)


def zone_model_load(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate each ZIP's load from its homes' profiles, with and without oversized homes.

    One row per ZIP and simulated timestamp. A total is null unless all its homes have a reading;
    ``n_covered`` counts those that do.
    """
    return Study(spark, data_dir, **settings).model.drop("is_last")


def peak_load_shares(
    spark: SparkSession, data_dir: str, *, by: str = "vintage", **settings
) -> DataFrame:
    """Break down each ZIP's modelled peak by group of homes, to show where retrofits would relieve the grid.

    One row per ZIP and value of ``by``, which is any other column of the assigned homes, such as
    ``area_bin`` or ``roof_material``. The ``peak_share`` values of a ZIP sum to 1.
    """
    study = Study(spark, data_dir, **settings)
    return profiles.compute_peak_shares(
        study.assignment, study.profiles_for(study.assignment), by
    )


def zone_load_comparison(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Join each ZIP's modelled load to its metered load for every year, by interval.

    This is the study's main result. It has the same rows as ``meter_year_pivot``; the modelled load
    is null where the model has no value, such as on 29 February.
    """
    return Study(spark, data_dir, **settings).comparison.drop("baseline_kwh")


def daily_load_comparison(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compare metered and modelled electricity per ZIP as daily totals.

    One row for every day in a ZIP's date range. Days without values are filled with 0.
    """
    return _compute_period_totals(
        zone_load_comparison(spark, data_dir, **settings), "day", "load_date"
    )


def monthly_load_comparison(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Compare metered and modelled electricity per ZIP as monthly totals.

    Months are labelled by their last day. Months without values are filled with 0.
    """
    return _compute_period_totals(
        zone_load_comparison(spark, data_dir, **settings), "month", "month_end"
    )


def _compute_period_totals(
    series: DataFrame, grain: str, period_column: str
) -> DataFrame:
    totals = resample_sum(series, ["zip"], series.drop("zip", "ts").columns, [grain])
    return totals.drop("grain").withColumnRenamed("period_end", period_column)


def two_zone_comparison(
    spark: SparkSession, data_dir: str, *, zips: Sequence[str] = STUDY_ZIPS, **settings
) -> DataFrame:
    """Compare the baseline metered load and the modelled load of two ZIPs, at the first ZIP's timestamps.

    The baseline load is the mean over the ``baseline_years``.
    """
    if len(normalize_labels(zips, "zips")) != 2 or zips[0] == zips[1]:
        raise ValueError(f"Give two different ZIP codes, not {zips!r}")
    study = Study(spark, data_dir, zips=zips, **settings)
    return comparison.pivot_by_zip(study.comparison, zips)


def two_zone_period_means(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Resample the output of ``two_zone_comparison`` to daily and monthly means.

    ``grain`` is 'day' or 'month'. Both average the original rows, and a period without values is
    null.
    """
    series = two_zone_comparison(spark, data_dir, **settings)
    return resample_mean(series, [], series.drop("ts").columns, ["day", "month"])


def model_error_metrics(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Evaluate the modelled load against the baseline metered load in each ZIP.

    Uses only timestamps that have both values. Reports MAE, RMSE, correlation, and the bias
    (``nmbe``) and RMSE (``cv_rmse``) normalized by the metered mean.
    """
    return comparison.compute_error_metrics(
        Study(spark, data_dir, **settings).comparison
    )


def homes_versus_meters(
    spark: SparkSession,
    data_dir: str,
    *,
    rate_class: str = "RES",
    encoding: str = ENCODING,
    **settings,
) -> DataFrame:
    """Compare each ZIP's modelled home count with the utility's meter count.

    The model overestimates load in a ZIP with more homes than meters, regardless of profile accuracy.
    """
    study = Study(spark, data_dir, **settings)
    meter_groups = parse_meter_groups(
        read_lines(spark, data_dir, "METER_GROUPS", encoding=encoding), rate_class
    )
    return meters.compare_home_and_meter_counts(
        study.keyed_homes, filter_labels(meter_groups, "zip", study.zips)
    )
