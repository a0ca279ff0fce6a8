"""Estimation, model training and prediction jobs. ``settings`` are the fields of ``Study``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from parcelwatt.defaults import HOLDOUT_YEAR
from parcelwatt.models import (
    annual_energy,
    calibration,
    draws,
    forecast,
    foundation,
    load_shapes,
    profile_mix,
    raking,
)
from parcelwatt.models.splits import training_rows, with_split
from parcelwatt.operators.meters import year_column
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.parquet import write_table
from parcelwatt.study import Study

ENERGY_QUANTILES = {"p10_kwh": 0.1, "p50_kwh": 0.5, "p90_kwh": 0.9}


def expected_zone_energy(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Compute the mean and standard deviation of each ZIP's annual energy over all possible archetype draws.

    The result does not depend on a seed. Candidates without a profile are excluded, and homes with
    no remaining candidates are counted in ``n_left_out``.
    """
    study = Study(spark, data_dir, **settings)
    return draws.expected_energy(
        study.matches, draws.usable_candidates(study.pool, study.profiles, study.rules)
    )


def draw_uncertainty_bands(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Estimate uncertainty bands for each ZIP's annual energy under repeated archetype sampling.

    One row per ZIP, with the 10th, 50th and 90th percentiles. A metered total inside the band is
    within the model's sampling error.
    """
    study = Study(spark, data_dir, **settings)
    candidates = draws.usable_candidates(study.pool, study.profiles, study.rules)
    return draws.energy_quantiles(
        study.matches, candidates, ENERGY_QUANTILES, study.seed
    )


def rake_archetype_weights(
    spark: SparkSession, data_dir: str, *, sweeps: int = raking.N_ITERATIONS, **settings
) -> DataFrame:
    """Rake the archetype pool to each ZIP's vintage and size marginals, instead of sampling per home.

    One row per ZIP, vintage and size. ``cell_weight`` is the number of the ZIP's homes that the
    cell's archetypes represent.
    """
    study = Study(spark, data_dir, **settings)
    return raking.rake(study.keyed_homes, study.pool, sweeps, study.rules)


def calibrate_zone_load(
    spark: SparkSession, data_dir: str, *, holdout_year: int = HOLDOUT_YEAR, **settings
) -> DataFrame:
    """Fit a linear calibration from modelled to metered load, and evaluate it on a holdout year.

    One row per ZIP, with the coefficients and the ``holdout_year`` RMSE before and after calibration.
    """
    study = Study(spark, data_dir, **settings)
    if holdout_year in study.baseline_years or holdout_year not in study.years:
        raise ValueError(
            f"{holdout_year} must be one of the years, but not a baseline year"
        )
    return calibration.calibrate(study.comparison, year_column(holdout_year))


def fit_archetype_mix(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Fit the mix of vintage profiles that best explains each ZIP's load, from meter readings alone.

    One row per ZIP and vintage. Weights are non-negative and can be interpreted as home counts, for
    comparison with ``vintage_mix``.
    """
    study = Study(spark, data_dir, **settings)
    return profile_mix.fit_mix(study.readings, study.pool, study.profiles)


def forecast_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Fit a seasonal model per meter group on data before ``year``, save it, and forecast that year.

    One row per group and day of ``year`` with readings, with actual and predicted load. Daily load is
    the mean reading, so gaps caused by an outage do not lower it.
    """
    readings = Study(spark, data_dir).readings
    start, end = (lit(f"{y:04d}-01-01").cast("timestamp_ntz") for y in (year, year + 1))
    history = forecast.daily_loads(readings.filter(col("ts") < start))
    model = write_table(
        forecast.fit(history),
        resolve_output_folder(spark, output_dir),
        "forecast_model",
    )
    actuals = forecast.daily_loads(
        readings.filter((col("ts") >= start) & (col("ts") < end))
    )
    return forecast.predict(model, actuals.withColumnRenamed("kwh", "actual_kwh"))


def impute_foundation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each home's foundation type from its other features, and save the model.

    A home with no foundation type cannot match in tiers 1 or 3. Every fifth labelled home is held out
    in the 'test' split.
    """
    homes = materialize(
        with_split(
            Study(spark, data_dir).keyed_homes, "prop_id", "foundation_type"
        ).select("prop_id", "split_name", "foundation_type", *foundation.INPUT_COLUMNS)
    )
    model = foundation.fit(training_rows(homes))
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, output_dir)}/foundation_model"
    )
    return foundation.predict(model, homes).select(
        "prop_id", "split_name", "foundation_type", "predicted_type", "slab_probability"
    )


def archetype_energy_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each archetype's annual electricity use from its inputs, and save the model.

    This imputes values for archetypes with no simulation result. Every fifth labelled archetype is
    held out in the 'test' split.
    """
    archetypes = with_split(
        Study(spark, data_dir).archetypes, "bldg_id", annual_energy.LABEL_COLUMN
    )
    model = annual_energy.fit(training_rows(archetypes))
    model.write().overwrite().save(
        f"{resolve_output_folder(spark, output_dir)}/energy_model"
    )
    return annual_energy.predict(model, archetypes).select(
        "bldg_id", "split_name", annual_energy.LABEL_COLUMN, "predicted_kwh"
    )


def cluster_load_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 4
) -> DataFrame:
    """Group the archetypes into ``k`` clusters by daily load shape, and write the centroids.

    A load shape is the share of energy used in each hour of the day, so it is independent of scale.
    One row per archetype, with its distance from its centroid.
    """
    clustered = load_shapes.cluster_shapes(
        load_shapes.daily_shapes(Study(spark, data_dir).profiles), k
    )
    centroids = clustered.groupBy("cluster_no", "centre").agg(
        count("*").alias("n_archetypes")
    )
    write_table(
        centroids, resolve_output_folder(spark, output_dir), "load_shape_centres"
    )
    return clustered.select("bldg_id", "total_kwh", "cluster_no", "distance")
