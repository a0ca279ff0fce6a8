"""Per-ZIP linear calibration of modelled load against metered load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def calibrate(comparison: DataFrame, holdout_column: str) -> DataFrame:
    """Regress ``baseline_kwh`` on ``model_kwh`` by least squares and evaluate on a holdout year.

    The test error is derived from the moments of the test rows, so fitting and evaluation share one
    aggregation. ZIPs with a constant modelled load cannot be fitted and are dropped.
    """
    samples = comparison.filter("model_kwh IS NOT NULL").selectExpr(
        "zip",
        "baseline_kwh AS y",
        "IF(baseline_kwh IS NULL, NULL, model_kwh) AS x",
        f"{holdout_column} AS test_y",
        f"IF({holdout_column} IS NULL, NULL, model_kwh) AS test_x",
    )
    agg_exprs = {
        "has_line": "min(x) < max(x)",
        "n_train": "count(x)",
        "intercept": "regr_intercept(y, x)",
        "slope": "regr_slope(y, x)",
        "n_test": "count(test_x)",
        "rmse_raw": "sqrt(avg(pow(test_x - test_y, 2)))",
        "mean_x": "avg(test_x)",
        "mean_y": "avg(test_y)",
        "var_x": "var_pop(test_x)",
        "var_y": "var_pop(test_y)",
        "cov": "covar_pop(test_x, test_y)",
    }
    bias = "intercept + slope * mean_x - mean_y"
    residual_variance = "abs(slope * slope * var_x - 2 * slope * cov + var_y)"
    return (
        samples.groupBy("zip")
        .agg(*[expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()])
        .filter("has_line")
        .selectExpr(
            "zip",
            "n_train",
            "intercept",
            "slope",
            "n_test",
            "rmse_raw",
            f"sqrt({residual_variance} + pow({bias}, 2)) AS rmse_calibrated",
        )
    )
