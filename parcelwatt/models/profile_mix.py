"""Non-negative least squares fit of mean vintage profiles to each ZIP's metered load.

Spark aggregates each ZIP's time series into normal equations, with one value per pair of vintages.
Only that small system is solved in Python, so no task holds a full series in memory.
"""

import sys
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, collect_set, count, expr

from parcelwatt.functions.text import literal
from parcelwatt.operators.joins import broadcast_if_small
from parcelwatt.session import on_all_cores
from parcelwatt.storage.checkpoints import materialize_with_metrics

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_mix(readings: DataFrame, pool: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fit a ``mix_weight`` per ZIP and vintage, and report the ``rmse`` over ``n_periods`` timestamps.

    A timestamp is used only if the ZIP has a reading and every vintage has a simulated value.
    """
    vintage_means, metrics = materialize_with_metrics(
        profiles.filter("kwh IS NOT NULL")
        .join(pool.select("bldg_id", "in_vintage").dropna(), "bldg_id")
        .groupBy("ts", "in_vintage")
        .agg(avg("kwh").alias("kwh")),
        vintages=collect_set("in_vintage"),
        n_rows=count("*"),
    )
    vintages = [literal(vintage) for vintage in sorted(metrics["vintages"])]
    pivot_sql = ", ".join(
        f"max(IF(in_vintage = {vintage}, kwh, NULL))" for vintage in vintages
    )
    features = (
        vintage_means.groupBy("ts")
        .agg(
            expr(f"CAST(array({pivot_sql}) AS array<double>) AS x"),
            count("*").alias("n"),
        )
        .filter(col("n") == len(vintages))
    )
    features = broadcast_if_small(features, metrics["n_rows"])
    loads = (
        readings.filter("zip IS NOT NULL AND kwh IS NOT NULL")
        .join(features, "ts", "left_semi")
        .groupBy("zip", "ts")
        .agg(F.sum("kwh").alias("kwh"))
    )
    series = [*[f"x[{i}]" for i in range(len(vintages))], "kwh"]
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(series, 2)
    )
    solve_udf = arrow_udf(_solve_batch, "weights array<double>, squared_error double")
    return (
        loads.join(features, "ts")
        .groupBy("zip")
        .agg(count("*").alias("n_periods"), expr(f"array({products}) AS products"))
        .transform(on_all_cores, "zip")
        .withColumn("fit", solve_udf("products"))
        .selectExpr(
            "*", f"posexplode(CAST(array({', '.join(vintages)}) AS array<string>))"
        )
        .selectExpr(
            "zip",
            "col AS in_vintage",
            "n_periods",
            "fit.weights[pos] AS mix_weight",
            "sqrt(fit.squared_error / n_periods) AS rmse",
        )
    )


def _solve_batch(products: pa.Array) -> pa.Array:
    """Solve one system per row, given the upper triangle of the Gram matrix of profiles and load."""
    fits = []
    for upper_triangle in products.to_numpy(zero_copy_only=False):
        size = int(np.sqrt(2 * len(upper_triangle)))
        gram = np.zeros((size, size))
        gram[np.triu_indices(size)] = gram.T[np.triu_indices(size)] = upper_triangle
        weights = non_negative_least_squares(gram[:-1, :-1], gram[:-1, -1])
        residual_coeffs = np.append(weights, -1)
        fits.append((weights, max(0.0, residual_coeffs @ gram @ residual_coeffs)))
    fields = [("weights", pa.list_(pa.float64())), ("squared_error", pa.float64())]
    return pa.array(fits, pa.struct(fields))


def non_negative_least_squares(
    gram: np.ndarray, moments: np.ndarray, steps_per_weight: int = 10
) -> np.ndarray:
    """Solve NNLS from the normal equations using the active-set method of Lawson and Hanson (1974).

    Raises ArithmeticError if it does not converge within ``steps_per_weight`` iterations per weight.
    """
    weights = np.zeros(len(moments))
    tolerance = 1e-12 * np.abs(moments).max(initial=0)
    for _ in range(steps_per_weight * len(moments) + 1):
        neg_gradient = np.where(weights > 0, 0, moments - gram @ weights)
        if neg_gradient.max(initial=0) <= tolerance:
            return weights
        previous_weights, is_free = weights, weights > 0
        is_free[neg_gradient.argmax()] = True
        while True:
            trial = np.zeros(len(moments))
            trial[is_free] = np.linalg.lstsq(
                gram[np.ix_(is_free, is_free)], moments[is_free]
            )[0]
            negative_indices = np.flatnonzero(trial < 0)
            if not len(negative_indices):
                break
            # Step towards the trial solution until the first weight reaches zero, then fix it at zero.
            step_sizes = weights[negative_indices] / (
                weights[negative_indices] - trial[negative_indices]
            )
            weights = np.maximum(0, weights + step_sizes.min() * (trial - weights))
            is_free[negative_indices[step_sizes.argmin()]] = False
        # The remaining improvement can be below solver precision, leaving the weights unchanged.
        if np.array_equal(trial, previous_weights):
            return trial
        weights = trial
    raise ArithmeticError("Non-negative least squares did not converge")
