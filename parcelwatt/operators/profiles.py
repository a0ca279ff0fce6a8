"""Simulated load profiles in long format: one row per ``bldg_id`` and ``ts``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    day,
    expr,
    hour,
    lit,
    month,
    percentile_approx,
    weekday,
    when,
)

from parcelwatt.functions.vocabulary import OVERSIZED
from parcelwatt.operators.filters import lookup_by_key
from parcelwatt.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    join_lookup,
    filter_by_keys,
)
from parcelwatt.operators.weighted_sums import (
    compute_weighted_peaks,
    compute_weighted_sums,
)
from parcelwatt.storage.checkpoints import materialize, materialize_counted

MODEL_COLUMNS = ("model_kwh", "clean_kwh")
# Round loads before selecting the peak, so floating-point summation order cannot break a tie.
PEAK_DECIMALS = 6
# The relative rank error of percentile_approx is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000


def estimate_zone_load(assignment: DataFrame, profiles: DataFrame) -> DataFrame:
    """Estimate each ZIP's load per timestamp by summing the profiles assigned to its homes.

    ``clean_kwh`` excludes oversized homes, whose archetypes match poorly. A total is null unless
    every home in it has a reading, so missing data is never mistaken for low demand. ``is_last``
    flags the ZIP's latest timestamp; a ZIP has one row per timestamp regardless of its home count.
    """
    weights, n_weights = materialize_counted(
        assignment.dropna(subset=["zip", "selected_bldg_id"])
        .groupBy("zip", col("selected_bldg_id").alias("bldg_id"))
        .agg(
            count("*").alias("homes"),
            count_if(col("area_bin") != OVERSIZED).alias("clean"),
        )
    )
    home_counts = weights.groupBy("zip").agg(
        F.sum("homes").alias("n_homes"), F.sum("clean").alias("n_clean")
    )
    sums = compute_weighted_sums(weights, n_weights, profiles)
    return sums.join(broadcast_if_small(home_counts, n_weights), "zip").selectExpr(
        "zip",
        "ts",
        "n_homes",
        "homes_covered AS n_covered",
        "IF(homes_covered = n_homes, homes_kwh, NULL) AS model_kwh",
        "IF(n_clean > 0 AND clean_covered = n_clean, clean_kwh, NULL) AS clean_kwh",
        "ts = max(ts) OVER (PARTITION BY zip) AS is_last",
    )


def drop_last_reading(model: DataFrame) -> DataFrame:
    """Drop each ZIP's latest timestamp. Timestamps are period-ending, so it falls in the next year."""
    return model.filter("NOT is_last")


def daily_model(model: DataFrame) -> DataFrame:
    """Sum modelled energy per ZIP, ``month_no`` and ``day_no``, excluding days with null loads."""
    return (
        drop_last_reading(model)
        .groupBy("zip", month("ts").alias("month_no"), day("ts").alias("day_no"))
        .agg(expr("IF(count(model_kwh) = count(*), sum(model_kwh), NULL) AS model_kwh"))
        .filter("model_kwh IS NOT NULL")
    )


def compute_peak_shares(
    assignment: DataFrame, profiles: DataFrame, group_col: str
) -> DataFrame:
    """Break down each ZIP's peak load, which occurs at ``peak_ts``, by ``group_col``.

    The load is the sum of the available readings, and ties go to the earliest peak. ``n_covered``
    of the ``n_homes`` have a reading at that time. ZIPs with no readings are omitted.
    """
    readings = profiles.filter("kwh IS NOT NULL").select("bldg_id", "ts", "kwh")
    home_counts = materialize(
        assignment.dropna(subset=["zip", "selected_bldg_id"])
        .groupBy("zip", group_col, col("selected_bldg_id").alias("bldg_id"))
        .agg(count("*").alias("homes"))
    )
    weights, n_weights = materialize_counted(
        home_counts.groupBy("zip", "bldg_id").agg(F.sum("homes").alias("homes"))
    )
    peaks = compute_weighted_peaks(weights, n_weights, readings, PEAK_DECIMALS)
    peaks = materialize(
        peaks.selectExpr("zip", "peak_ts AS ts", "peak_kwh AS zone_kwh")
    )
    # There are few distinct peak timestamps, and only their readings need to be shuffled again.
    peak_readings = filter_by_keys(
        readings, materialize_lookup(peaks.select("ts").distinct())
    )
    return (
        join_lookup(
            join_lookup(home_counts, peaks, "zip", "inner"),
            peak_readings,
            ["bldg_id", "ts"],
        )
        .groupBy("zip", group_col, col("ts").alias("peak_ts"))
        .agg(
            F.sum("homes").alias("n_homes"),
            expr("sum(IF(kwh IS NULL, 0, homes)) AS n_covered"),
            expr("sum(homes * kwh) AS kwh_at_peak"),
            expr("try_divide(sum(homes * kwh), max(zone_kwh)) AS peak_share"),
        )
    )


def compute_annual_energy(profiles: DataFrame) -> DataFrame:
    """Compute total ``energy`` for each archetype that has at least one reading."""
    return profiles.groupBy("bldg_id").agg(F.sum("kwh").alias("energy")).dropna()


def pivot_profiles(
    profiles: DataFrame, bldg_ids: Sequence[int], n_columns: int | None = None
) -> DataFrame:
    """Pivot to one row per timestamp, with columns ``kwh_1``, ``kwh_2``, ... in ``bldg_ids`` order.

    Each column's metadata holds its ``bldg_id``. The result is padded with null columns up to
    ``n_columns``.
    """
    padded_ids = [*bldg_ids, *[None] * ((n_columns or 0) - len(bldg_ids))]
    columns = [
        F.max(when(col("bldg_id") == lit(bldg_id), col("kwh"))).alias(
            f"kwh_{position}", metadata={} if bldg_id is None else {"bldg_id": bldg_id}
        )
        for position, bldg_id in enumerate(padded_ids, 1)
    ]
    readings = lookup_by_key(profiles, "bldg_id", bldg_ids)
    return readings.groupBy("ts").agg(*columns) if columns else readings.select("ts")


def get_column_archetypes(pivoted: DataFrame) -> dict[str, int]:
    """Map each profile column from ``pivot_profiles`` to its archetype's ``bldg_id``."""
    return {
        f.name: f.metadata["bldg_id"] for f in pivoted.schema if "bldg_id" in f.metadata
    }


def compute_typical_day_profiles(
    profiles: DataFrame, archetypes: DataFrame
) -> DataFrame:
    """Compute mean load per dwelling and per floor area by vintage, month, day type and hour."""
    per_archetype = (
        profiles.filter("kwh IS NOT NULL")
        .groupBy(
            "bldg_id",
            month("ts").alias("month_no"),
            (weekday("ts") >= 5).alias("is_weekend"),
            hour("ts").alias("hour_no"),
        )
        .agg(count("*").alias("n"), F.sum("kwh").alias("kwh"))
    )
    return (
        per_archetype.join(archetypes.filter("in_vintage IS NOT NULL"), "bldg_id")
        .groupBy("in_vintage", "month_no", "is_weekend", "hour_no")
        .agg(
            count("*").alias("n_archetypes"),
            F.sum("n").alias("n_readings"),
            expr("sum(kwh) / sum(n) AS mean_kwh"),
            expr(
                "1000 * sum(kwh) FILTER (WHERE in_sqft > 0)"
                " / sum(n * in_sqft) FILTER (WHERE in_sqft > 0) AS kwh_per_1000_sqft"
            ),
        )
    )


def compute_load_quantiles(
    profiles: DataFrame, archetypes: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Compute approximate load quantiles per vintage and month using mergeable sketches."""
    quantiles = percentile_approx("kwh", list(levels.values()), QUANTILE_ACCURACY)
    return (
        profiles.filter("kwh IS NOT NULL")
        .join(archetypes.select("bldg_id", "in_vintage").dropna(), "bldg_id")
        .groupBy("in_vintage", month("ts").alias("month_no"))
        .agg(
            count("*").alias("n_readings"),
            *[quantiles[i].alias(name) for i, name in enumerate(levels)],
        )
    )
