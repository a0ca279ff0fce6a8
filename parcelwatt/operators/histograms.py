"""Histograms as DataFrames. Bins include their lower bound, and the last bin also includes its upper bound."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from parcelwatt.operators.joins import materialize_lookup
from parcelwatt.storage.checkpoints import materialize


def compute_fixed_width_histogram(
    df: DataFrame, keys: Sequence[str], width: int, n_bins: int
) -> DataFrame:
    """Compute a histogram of ``value`` per key, with ``n_bins`` bins of size ``width`` starting at 0.

    Null and out-of-range values are not counted, but their key still gets a full set of bins.
    """
    bin_no_sql = f"least(floor(value / {width}), {n_bins - 1})"
    binned = df.selectExpr(
        *keys,
        f"{n_bins} AS n_bins",
        f"IF(value BETWEEN 0 AND {width * n_bins}, int({bin_no_sql}), -1) AS bin_no",
        "1L AS n",
    )
    return _fill_empty_bins(binned, keys).selectExpr(
        *keys,
        f"bin_no * {width} AS bin_lo",
        f"(bin_no + 1) * {width} AS bin_hi",
        "n_values",
    )


def compute_auto_range_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a histogram of ``value`` per key, with ``n_bins`` equal-width bins from its minimum to its maximum."""
    value_counts = materialize(
        df.filter("value IS NOT NULL")
        .groupBy(*keys, "n_bins", col("value").cast("double").alias("value"))
        .agg(count("*").alias("n"))
    )
    margin_sql = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges = value_counts.groupBy(*keys).agg(
        expr(f"min(value) - {margin_sql} AS lo"),
        expr(f"max(value) + {margin_sql} AS hi"),
    )
    binned = value_counts.join(materialize_lookup(ranges), list(keys)).withColumn(
        "bin_no",
        expr("int(least(floor((value - lo) * n_bins / (hi - lo)), n_bins - 1))"),
    )
    return _fill_empty_bins(binned, [*keys, "lo", "hi"]).selectExpr(
        *keys,
        "bin_no",
        "lo + (hi - lo) * bin_no / n_bins AS bin_lo",
        "lo + (hi - lo) * (bin_no + 1) / n_bins AS bin_hi",
        "n_values",
    )


def _fill_empty_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``n`` per key and bin, zero-filling empty bins so that each key has ``n_bins`` rows."""
    return (
        binned.groupBy(*keys, "n_bins", "bin_no")
        .agg(F.sum("n").alias("n"))
        .groupBy(*keys, "n_bins")
        .agg(expr("map_from_entries(collect_list(struct(bin_no, n))) AS filled"))
        .selectExpr("*", "explode(sequence(0, n_bins - 1)) AS bin_no")
        .selectExpr(
            *keys, "n_bins", "bin_no", "coalesce(filled[bin_no], 0) AS n_values"
        )
    )
