"""Resample time series to daily or monthly sums and means, filling in missing periods."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lead

from parcelwatt.functions.text import quoted


class _Grain(NamedTuple):
    """SQL expressions for the period index of ``ts`` and the last day of period ``n``."""

    number: str
    last_day: str


_GRAINS = {
    "day": _Grain("unix_date(to_date(ts))", "date_from_unix_date(n)"),
    "month": _Grain(
        "year(ts) * 12 + month(ts) - 1",
        "last_day(make_date(int(n DIV 12), n % 12 + 1, 1))",
    ),
}


def resample_sum(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Sum ``value_cols`` per key, ``grain`` and ``period_end``. Empty periods are 0."""
    totals = _resample(df, keys, value_cols, grains, F.sum)
    return totals.withColumns(
        {c: expr(f"coalesce({quoted(c)}, 0)") for c in value_cols}
    )


def resample_mean(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Average ``value_cols`` per key, ``grain`` and ``period_end``. Empty periods are null."""
    return _resample(df, keys, value_cols, grains, avg)


def _resample(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    grains: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Aggregate and fill gaps in a single scan: each period also emits the empty ones after it."""
    unknown_grains = set(grains) - set(_GRAINS)
    if unknown_grains:
        raise ValueError(
            f"Unknown grain {sorted(unknown_grains)}; choose from {list(_GRAINS)}"
        )
    stack_args = ", ".join(f"'{grain}', {_GRAINS[grain].number}" for grain in grains)
    period_end_cases = " ".join(
        f"WHEN '{grain}' THEN {_GRAINS[grain].last_day}" for grain in grains
    )
    next_period = lead("period").over(
        Window.partitionBy(*keys, "grain").orderBy("period")
    )
    return (
        df.selectExpr("*", f"stack({len(grains)}, {stack_args}) AS (grain, period)")
        .filter("ts IS NOT NULL")
        .groupBy(*keys, "grain", "period")
        .agg(*[agg_func(quoted(c)).alias(c) for c in value_cols])
        .withColumn("following", next_period)
        .selectExpr(
            "*", "explode(sequence(period, coalesce(following - 1, period))) AS n"
        )
        .selectExpr(
            *keys,
            "grain",
            f"CASE grain {period_end_cases} END AS period_end",
            *[f"IF(n = period, {quoted(c)}, NULL) AS {quoted(c)}" for c in value_cols],
        )
    )
