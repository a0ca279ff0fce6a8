"""Skew-resistant top-N, row numbers and running totals that avoid sending a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from parcelwatt.storage.checkpoints import materialize

Order = Sequence[Column | str]

POSITION = "_position"
SHIFT = "_shift"
# monotonically_increasing_id() stores the partition ID above the lower 33 bits.
_ROW_BITS = 33
_SEGMENT = ["_group", "_part"]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    n: int = 1,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in the column ``rank`` if given.

    Spark applies the limit to each input partition before the shuffle (``WindowGroupLimit``),
    so even a hot key shuffles only ``n`` rows per partition.
    """
    rank_col = rank or "_rank"
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    top_rows = ranked.filter(col(rank_col) <= n)
    return top_rows if rank else top_rows.drop(rank_col)


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Materialize ``df`` with a unique ``POSITION`` that increases, with gaps, in ``order_by`` order.

    The input partition ID breaks ties, so a frequent sort key spreads over several range partitions.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
    )
    return materialize(
        sorted_df.withColumn(POSITION, monotonically_increasing_id()).drop("_origin")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers per key, or globally if ``keys`` is empty."""
    segmented = _sort_into_segments(df, keys, order_by)
    shifts = compute_row_number_shifts(segmented, *_SEGMENT)
    # Without keys there is only one segment per partition, so the shifts are safe to broadcast.
    numbered = segmented.join(shifts if keys else broadcast(shifts), _SEGMENT)
    return numbered.select(*df.columns, (col(POSITION) + col(SHIFT)).alias(output_col))


def compute_row_number_shifts(
    segmented: DataFrame, group_col: str, part_col: str
) -> DataFrame:
    """Compute the offset (``SHIFT``) from positions to row numbers for each group and partition.

    ``segmented`` must be materialized, with consecutive ``POSITION`` values within each segment.
    """
    sizes = segmented.groupBy(group_col, part_col).agg(
        count("*").alias("n"), F.min(POSITION).alias("first")
    )
    return sizes.select(
        group_col,
        part_col,
        (_sum_preceding_parts("n", group_col, part_col) + 1 - col("first")).alias(
            SHIFT
        ),
    )


def compute_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, values: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative sums of non-null ``values`` per key, ordered by ``order_by``.

    For each value, ``<name>`` is the sum up to and including the current row and ``<name>_total``
    is the sum over all rows for the key.
    """
    segmented = _sort_into_segments(df.withColumns(dict(values)), keys, order_by)
    segment_sums = segmented.groupBy(_SEGMENT).agg(
        *[F.sum(name).alias(name) for name in values]
    )
    segment_offsets = segment_sums.select(
        *_SEGMENT,
        *[
            _sum_preceding_parts(name, *_SEGMENT).alias(f"_{name}_before")
            for name in values
        ],
        *[
            F.sum(name).over(Window.partitionBy("_group")).alias(f"{name}_total")
            for name in values
        ],
    )
    running_window = (
        Window.partitionBy(_SEGMENT)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return segmented.join(segment_offsets, _SEGMENT).select(
        *df.columns,
        *[
            (col(f"_{name}_before") + F.sum(name).over(running_window)).alias(name)
            for name in values
        ],
        *[f"{name}_total" for name in values],
    )


def _sort_into_segments(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Sort ``df`` and label segments: the rows of one group that share a range partition."""
    return with_position(
        df.withColumn("_group", struct(*keys) if keys else lit(0)), [*keys, *order_by]
    ).withColumn("_part", shiftright(POSITION, _ROW_BITS))


def _sum_preceding_parts(value_col: str, group_col: str, part_col: str) -> Column:
    """Sum ``value_col`` over a group's preceding segments (at most one per partition)."""
    window = (
        Window.partitionBy(group_col)
        .orderBy(part_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))
