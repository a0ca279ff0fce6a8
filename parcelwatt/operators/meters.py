"""Metered load: yearly pivots, peaks, duration curves, data quality and contiguous runs.

Readings are aggregated by ZIP and minute, or by group and time slot, before any window function is
applied. Window partition size is therefore bounded by the number of time periods, regardless of how
many readings a ZIP or meter group has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    rint,
    row_number,
    to_date,
    when,
)

from parcelwatt import defaults
from parcelwatt.functions import clock
from parcelwatt.operators.joins import union_all
from parcelwatt.operators.ranking import top_n_per_key
from parcelwatt.session import repartition_by_row_count

READING_HOURS = 4
OUTAGE_HOURS = 6
LATE_HOURS = 48
IS_LATE = f"received_at > ts + INTERVAL {LATE_HOURS} HOURS"


def year_column(year: int) -> str:
    return f"kwh_{year}"


def pivot_by_year(
    readings: DataFrame,
    years: Sequence[int] = defaults.METER_YEARS,
    baseline_years: Sequence[int] = defaults.BASELINE_YEARS,
) -> DataFrame:
    """Pivot each ZIP's load to one column per year, aligned on a common calendar.

    ``baseline_kwh`` is the mean of the non-null ``baseline_years`` values at that time.
    ``time_of_year`` is ``ts`` as a number; joining on it and ``zip`` reuses the pivot's partitioning.
    """
    years = sorted({*years, *baseline_years})
    # Only a plain timestamp range is pushed down to the scan; the years may not be consecutive.
    range_filter = f"ts >= TIMESTAMP_NTZ '{years[0]:04d}-01-01' AND ts < TIMESTAMP_NTZ '{years[-1] + 1:04d}-01-01'"
    pivoted = (
        readings.filter(
            col("zip").isNotNull() & expr(range_filter) & F.year("ts").isin(years)
        )
        .groupBy("zip", clock.time_of_year("ts").alias("time_of_year"))
        .agg(
            *[
                expr(f"sum(IF(year(ts) = {y}, kwh, NULL)) AS {year_column(y)}")
                for y in years
            ]
        )
    )
    return pivoted.select(
        "zip",
        "time_of_year",
        clock.from_time_of_year("time_of_year").alias("ts"),
        *map(year_column, years),
        row_mean([year_column(year) for year in baseline_years]).alias("baseline_kwh"),
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null columns, or null if all are null."""
    sum_expr = " + ".join(f"coalesce({column}, 0)" for column in columns)
    count_expr = " + ".join(f"int({column} IS NOT NULL)" for column in columns)
    return expr(f"try_divide({sum_expr}, {count_expr})")


def _rounded_sum(column: str) -> Column:
    """Sum and round to six decimals, so floating-point summation order cannot break a tie."""
    return rint(F.sum(column) * 1e6) / 1e6


def aggregate_zone_loads(readings: DataFrame) -> DataFrame:
    """Sum ``kwh`` per ZIP for each ``minute`` that has readings (see ``to_epoch_minutes``).

    The output has nearly as many rows as the input, so map-side aggregation would only waste memory.
    Partitioning by ZIP and week spreads out large ZIPs and lets later aggregations combine map-side.
    """
    valid_readings = (
        readings.filter("zip IS NOT NULL AND ts IS NOT NULL AND kwh IS NOT NULL")
        .select("zip", clock.to_epoch_minutes("ts").alias("minute"), "kwh")
        .withColumn("week", expr("minute DIV (7 * 1440)"))
    )
    return (
        repartition_by_row_count(valid_readings, readings.count(), "zip", "week")
        .groupBy("zip", "week", "minute")
        .agg(_rounded_sum("kwh").alias("kwh"))
        .drop("week")
    )


def compute_yearly_peaks(loads: DataFrame) -> DataFrame:
    """Compute each ZIP's yearly peak, load factor and coincident load at the system peak."""
    earliest_peak = expr("min(struct(-kwh, minute)).minute")
    # A non-nullable join key avoids an inferred null filter, so both uses of loads share one shuffle.
    year_expr = "coalesce(year(date_from_unix_date(int(floor(minute / 1440)))), 0)"
    loads = loads.withColumn("reading_year", expr(year_expr))
    system_peaks = (
        loads.groupBy("reading_year", "minute")
        .agg(_rounded_sum("kwh").alias("kwh"))
        .groupBy("reading_year")
        .agg(earliest_peak.alias("system_peak"))
    )
    return (
        loads.join(broadcast(system_peaks), "reading_year")
        .groupBy("zip", "reading_year")
        .agg(
            F.max("kwh").alias("peak_kwh"),
            earliest_peak.alias("peak_ts"),
            expr("avg(kwh) / IF(max(kwh) > 0, max(kwh), NULL) AS load_factor"),
            F.max("system_peak").alias("system_peak_ts"),
            expr("max(IF(minute = system_peak, kwh, NULL)) AS coincident_kwh"),
        )
        .withColumns(
            {c: clock.from_epoch_minutes(c) for c in ("peak_ts", "system_peak_ts")}
        )
    )


def compute_duration_curve(loads: DataFrame, step: int = 5) -> DataFrame:
    """Compute the load each ZIP meets or exceeds for 0, ``step``, ... 100 percent of its periods."""
    rank_window = Window.partitionBy("zip").orderBy(desc("kwh"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = loads.withColumns(
        {
            "place": row_number().over(rank_window),
            "n_periods": count("*").over(full_window),
        }
    )
    # Each ranked row covers the percentages p where place - 1 < p * n_periods / 100 <= place.
    step_ranges = ranked.withColumns(
        {
            "first": expr(
                f"IF(place = 1, 0, (place - 1) * 100L DIV ({step} * n_periods) + 1)"
            ),
            "last": expr(f"place * 100L DIV ({step} * n_periods)"),
        }
    )
    return step_ranges.filter("first <= last").selectExpr(
        "zip",
        f"explode(sequence(int(first * {step}), int(last * {step}), {step})) AS pct_of_time",
        "n_periods",
        "kwh",
    )


def build_quality_report(readings: DataFrame) -> DataFrame:
    """Count incomplete, negative, late, duplicate and missing readings per meter group.

    Distinct timestamps and filled slots are counted exactly using 64-slot bitmaps. This shrinks a
    regular series 64-fold before the first shuffle, whereas ``count(DISTINCT ts)`` would shuffle
    every row.
    """
    slotted = readings.select(
        "*",
        clock.slot_number("ts", READING_HOURS).alias("slot"),
        clock.micros_into_slot("ts", READING_HOURS).alias("offset"),
    ).selectExpr(
        "*", "shiftright(slot, 6) AS word", "shiftleft(1L, int(slot & 63)) AS bit"
    )
    count_conditions = {
        "n_rows": "true",
        "n_incomplete": "zip IS NULL OR ts IS NULL OR kwh IS NULL",
        "n_negative": "kwh < 0",
        "n_late": IS_LATE,
    }
    rollup_aggs = [
        *[F.sum(name).alias(name) for name in (*count_conditions, "n_surplus")],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]
    return (
        slotted.groupBy("spid", "word", "offset")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ],
            expr("count(ts) - coalesce(bit_count(bit_or(bit)), 0) AS n_surplus"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            expr("bit_or(IF(kwh IS NULL, 0L, bit)) AS filled"),
        )
        .groupBy("spid", "word")
        .agg(
            *rollup_aggs,
            F.min("first_slot").alias("first_slot"),
            F.max("last_slot").alias("last_slot"),
            expr("bit_count(bit_or(filled)) AS n_filled"),
        )
        .groupBy("spid")
        .agg(
            *rollup_aggs,
            expr(
                "coalesce(max(last_slot) - min(first_slot) + 1 - sum(n_filled), 0) AS n_empty_slots"
            ),
        )
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Compute the reading count, late reading count and total energy per ZIP and date."""
    return readings.groupBy("zip", to_date("ts").alias("load_date")).agg(
        count("*").alias("n_readings"),
        expr(f"count_if({IS_LATE}) AS n_late"),
        expr("coalesce(sum(kwh), 0) AS kwh"),
    )


def latest_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate to the last received reading per group and timestamp; larger values break ties."""
    order_by = [desc_nulls_last(column) for column in ("received_at", "kwh", "zip")]
    return top_n_per_key(readings, ["ts", "spid"], order_by)


def runs(readings: DataFrame) -> DataFrame:
    """Sessionize each meter group's readings into runs, split at gaps over ``OUTAGE_HOURS``."""
    # Gaps within a slot are too short to be outages, so each slot can be pre-aggregated as one run.
    slots = (
        readings.filter("ts IS NOT NULL AND kwh IS NOT NULL")
        .groupBy("spid", clock.slot_number("ts", OUTAGE_HOURS).alias("slot"))
        .agg(
            F.min("ts").alias("run_start"),
            F.max("ts").alias("run_end"),
            count("*").alias("n_readings"),
            F.sum("kwh").alias("kwh"),
        )
    )
    return join_runs(slots)


def join_runs(stretches: DataFrame) -> DataFrame:
    """Merge runs that overlap or are at most ``OUTAGE_HOURS`` apart, and measure remaining gaps."""
    window = Window.partitionBy("spid").orderBy("run_start")
    max_prev_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_outage = expr(f"run_start > reached + INTERVAL {OUTAGE_HOURS} HOURS")
    return (
        stretches.withColumn("reached", max_prev_end)
        .withColumn(
            "gap", when(is_outage, expr("(run_start - reached) DIV INTERVAL 1 SECOND"))
        )
        .withColumn("run_no", count("gap").over(window))
        .groupBy("spid", "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("kwh").alias("kwh"),
            F.max("gap").alias("gap_seconds"),
        )
        .drop("run_no")
    )


def compare_home_and_meter_counts(
    homes: DataFrame, meter_groups: DataFrame
) -> DataFrame:
    """Compare each ZIP's home count with its meter group and meter counts."""
    count_inputs = [
        homes.filter("zip IS NOT NULL").selectExpr("zip", "true AS is_home"),
        meter_groups.selectExpr("zip", "false AS is_home", "n_meters"),
    ]
    return (
        union_all(count_inputs)
        .groupBy("zip")
        .agg(
            expr("count_if(is_home) AS n_homes"),
            expr("count_if(NOT is_home) AS n_groups"),
            expr("coalesce(sum(n_meters), 0) AS n_meters"),
        )
        .withColumn("surplus_homes", expr("n_homes - n_meters"))
    )
