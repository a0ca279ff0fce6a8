"""Validate and impute meter readings to produce one clean value per meter group and period.

Readings are validated against, and interpolated from, the same time of day on surrounding days, which
preserves the daily load shape. They are first deduplicated to one per period, so a window partition
holds at most one row per day regardless of how often a group reports.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, when

from parcelwatt.functions import clock
from parcelwatt.operators.meters import READING_HOURS

SPIKE_FACTOR = 3.0
MAX_GAP_DAYS = 7

_PERIOD_MINUTES = READING_HOURS * 60
_PERIODS_PER_DAY = 24 // READING_HOURS
_TIME_OF_DAY_WINDOW = "OVER (PARTITION BY spid, time_of_day ORDER BY period)"


def repair_readings(
    readings: DataFrame,
    spike_factor: float = SPIKE_FACTOR,
    max_gap_days: int = MAX_GAP_DAYS,
) -> DataFrame:
    """Deduplicate readings, flag faults and interpolate short gaps.

    Returns ``spid``, ``zip``, ``ts``, ``kwh``, the original ``raw_kwh`` and its ``fault`` per group and period.

    Each reading is assigned to the nearest period end. The latest received is kept, with ties going to
    the larger value. Its fault is 'not_positive' if it is zero or negative, or 'spike' if it exceeds
    ``spike_factor`` times the nearest positive values on both sides. Valid values are unchanged.

    Gaps of up to ``max_gap_days`` days between two valid values are interpolated, and periods with no
    reading get a row with the fault 'missing'. Longer gaps get no new rows, and their faulty values
    become null. A missing ZIP is forward-filled from earlier days, or else backfilled from later ones.
    """
    if spike_factor <= 1 or max_gap_days < 0:
        raise ValueError(
            "The spike factor must exceed 1, and the longest gap cannot be negative"
        )
    valid_reading = "IF(fault IS NULL, struct(period, raw_kwh AS kwh), NULL)"
    with_neighbours = _flag_faults(
        _get_latest_per_period(readings), spike_factor
    ).withColumns(
        {
            "before": F.expr(f"coalesce({valid_reading}, {_lag_sql(valid_reading)})"),
            "after": F.expr(_lead_sql(valid_reading)),
            "next_period": F.expr(_lead_sql("period")),
            "zip": F.expr(f"coalesce(zip, {_lag_sql('zip')}, {_lead_sql('zip')})"),
        }
    )
    is_short_gap = (
        f"after.period - before.period <= {(max_gap_days + 1) * _PERIODS_PER_DAY}"
    )
    output_periods = f"sequence(period, IF({is_short_gap}, next_period - 1, period), {_PERIODS_PER_DAY})"
    interpolated = "before.kwh + (after.kwh - before.kwh) * (shown - before.period) / (after.period - before.period)"
    return with_neighbours.withColumn("shown", explode(F.expr(output_periods))).select(
        "spid",
        "zip",
        clock.from_epoch_minutes(f"(shown * {_PERIOD_MINUTES})").alias("ts"),
        F.expr(
            f"CASE WHEN shown = before.period THEN before.kwh WHEN {is_short_gap} THEN {interpolated} END AS kwh"
        ),
        F.expr("IF(shown = period, raw_kwh, NULL) AS raw_kwh"),
        F.expr("IF(shown = period, fault, 'missing') AS fault"),
    )


def _get_latest_per_period(readings: DataFrame) -> DataFrame:
    period = floor(clock.to_epoch_minutes("ts") / _PERIOD_MINUTES + 0.5).alias("period")
    return (
        readings.filter("ts IS NOT NULL AND kwh IS NOT NULL")
        .groupBy("spid", period)
        .agg(
            F.expr("max(struct(received_at, kwh)).kwh AS raw_kwh"),
            F.max("zip").alias("zip"),
        )
        .withColumn("time_of_day", pmod("period", lit(_PERIODS_PER_DAY)))
    )


def _flag_faults(readings: DataFrame, spike_factor: float) -> DataFrame:
    positive_kwh = "IF(raw_kwh > 0, raw_kwh, NULL)"
    baseline = F.expr(f"greatest({_lag_sql(positive_kwh)}, {_lead_sql(positive_kwh)})")
    kwh = col("raw_kwh")
    return readings.withColumn(
        "fault",
        when(kwh <= 0, "not_positive").when(kwh > spike_factor * baseline, "spike"),
    )


def _lag_sql(expr: str) -> str:
    """Build SQL for the most recent non-null ``expr`` at the same time of day on an earlier day."""
    return f"lag({expr}) IGNORE NULLS {_TIME_OF_DAY_WINDOW}"


def _lead_sql(expr: str) -> str:
    return f"lead({expr}) IGNORE NULLS {_TIME_OF_DAY_WINDOW}"
