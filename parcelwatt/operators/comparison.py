"""Compare modelled and metered load, aligned to a common calendar."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, min_by, when

from parcelwatt.functions.clock import time_of_year
from parcelwatt.operators.profiles import MODEL_COLUMNS, drop_last_reading

BOTH_NOT_NULL = "model_kwh IS NOT NULL AND baseline_kwh IS NOT NULL"


def compare(metered: DataFrame, modelled: DataFrame) -> DataFrame:
    """Left join modelled load onto metered load pivoted by year, dropping model-only timestamps."""
    aligned = (
        drop_last_reading(modelled)
        .groupBy("zip", time_of_year("ts").alias("time_of_year"))
        .agg(*[min_by(column, "ts").alias(column) for column in MODEL_COLUMNS])
    )
    return metered.join(aligned, ["zip", "time_of_year"], "left").drop("time_of_year")


def pivot_by_zip(comparison: DataFrame, zips: Sequence[str]) -> DataFrame:
    """Pivot ``zips`` into ``metered_<zip>`` and ``model_<zip>`` columns at the first ZIP's timestamps."""
    columns = [
        F.max(when(col("zip") == zip_code, col(source_column))).alias(
            f"{prefix}_{zip_code}"
        )
        for zip_code in zips
        for prefix, source_column in (
            ("metered", "baseline_kwh"),
            ("model", "model_kwh"),
        )
    ]
    return (
        comparison.filter(col("zip").isin(*zips))
        .groupBy("ts")
        .agg(*columns, bool_or(col("zip") == zips[0]).alias("in_first"))
        .filter("in_first")
        .drop("in_first")
    )


def compute_energy_totals(comparison: DataFrame) -> DataFrame:
    """Sum each ZIP's metered baseline and modelled energy over timestamps where both are non-null."""
    return (
        comparison.filter(BOTH_NOT_NULL)
        .groupBy("zip")
        .agg(
            count("*").alias("n_periods"),
            F.sum("baseline_kwh").alias("metered_kwh"),
            F.sum("model_kwh").alias("model_kwh"),
        )
    )


def compute_error_metrics(comparison: DataFrame) -> DataFrame:
    """Compute each ZIP's model error against the metered baseline. Positive bias means overestimation."""
    pairs = comparison.filter(BOTH_NOT_NULL).selectExpr(
        "zip", "model_kwh AS m", "baseline_kwh AS o"
    )
    rmse = "sqrt(avg((m - o) * (m - o)))"
    pearson = "try_divide(covar_pop(m, o), stddev_pop(m) * stddev_pop(o))"
    return pairs.groupBy("zip").agg(
        count("*").alias("n_periods"),
        expr("avg(abs(m - o)) AS mae"),
        expr(f"{rmse} AS rmse"),
        expr("try_divide(avg(m - o), avg(o)) AS nmbe"),
        expr(f"try_divide({rmse}, avg(o)) AS cv_rmse"),
        expr(
            f"IF(min(m) < max(m) AND min(o) < max(o), {pearson}, NULL) AS correlation"
        ),
    )
