"""Seasonal forecast of each meter group's daily load.

The forecast is the group's mean daily load for the month, multiplied by a weekend or workday factor
and by the growth since the mean training year. Two years of data cannot separate growth from weather,
so the fitted growth applies only from the third year, with more weight for each additional year.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, to_date

# Cap the effects so that a spike or a near-zero mean cannot produce extreme factors.
MAX_DAY_EFFECT = 0.5
MAX_YEARLY_GROWTH = 0.1

_IS_WEEKEND = "weekday(load_date) >= 5"


def daily_loads(readings: DataFrame) -> DataFrame:
    """Return the mean reading per group and date as ``kwh``."""
    return (
        readings.filter("ts IS NOT NULL AND kwh IS NOT NULL")
        .groupBy("spid", to_date("ts").alias("load_date"))
        .agg(avg("kwh").alias("kwh"))
    )


def fit(loads: DataFrame) -> DataFrame:
    """Fit one row per group: means in ``months``, an ``overall_kwh`` for unseen months, and the effects."""
    overall_mean = "(sum(kwh) / sum(days))"

    def relative_effect_sql(delta: str, bound: float) -> str:
        return f"least(greatest(coalesce(try_divide({delta}, {overall_mean}), 0), -{bound}), {bound})"

    weekend_delta = f"try_divide(sum(weekend_kwh), sum(weekend_days)) - {overall_mean}"
    workday_delta = (
        f"try_divide(sum(kwh - weekend_kwh), sum(days - weekend_days)) - {overall_mean}"
    )
    growth = "try_divide(sum(sxy), sum(sxx)) * greatest(0, 1 - 2 / max(years))"
    return (
        loads.selectExpr("*", "month(load_date) AS month_no", "year(load_date) AS year")
        .groupBy("spid", "month_no")
        .agg(
            expr("struct(avg(kwh) AS kwh, avg(year) AS year) AS mean"),
            expr("sum(kwh) AS kwh"),
            expr("count(*) AS days"),
            expr(f"sum(IF({_IS_WEEKEND}, kwh, 0)) AS weekend_kwh"),
            expr(f"count_if({_IS_WEEKEND}) AS weekend_days"),
            expr("regr_sxy(kwh, year) AS sxy"),
            expr("regr_sxx(kwh, year) AS sxx"),
            expr("max(year) - min(year) + 1 AS years"),
        )
        .groupBy("spid")
        .agg(
            expr("map_from_entries(collect_list(struct(month_no, mean))) AS months"),
            expr(f"{overall_mean} AS overall_kwh"),
            expr(
                f"{relative_effect_sql(weekend_delta, MAX_DAY_EFFECT)} AS weekend_effect"
            ),
            expr(
                f"{relative_effect_sql(workday_delta, MAX_DAY_EFFECT)} AS workday_effect"
            ),
            expr(f"{relative_effect_sql(growth, MAX_YEARLY_GROWTH)} AS yearly_growth"),
        )
    )


def predict(model: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``predicted_kwh`` to each ``spid`` and ``load_date`` row, dropping groups without a model."""
    forecast_expr = f"""coalesce(mean.kwh * (1 + yearly_growth * (year(load_date) - mean.year)), overall_kwh)
        * (1 + IF({_IS_WEEKEND}, weekend_effect, workday_effect))"""
    return (
        days.join(model, "spid")
        .withColumn("mean", expr("months[month(load_date)]"))
        .selectExpr(*days.columns, f"{forecast_expr} AS predicted_kwh")
    )
