"""Partition rows into balanced shards using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard.
As a result, two shards differ in size by at most the smallest group in the larger one.

The scheduler only needs a histogram of group sizes. Sizes that sum to T have fewer than sqrt(2 T)
distinct values, and the histogram is streamed. Each shard gets exactly the sizes it would get if
groups were scheduled individually; groups of equal size fill those quotas in key order.
"""

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct

from parcelwatt.llm.tables import map_batches, store
from parcelwatt.operators.joins import join_lookup
from parcelwatt.operators.ranking import number_rows

N_SHARDS = 16

_QUOTAS_SCHEMA = (
    "group_size bigint, quotas array<struct<shard: int, last_rank: bigint>>"
)


def assign_shards(
    df: DataFrame,
    group_key: Column,
    size: Column,
    sort_key: Column,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``size``, ``shard`` and ``slot``.

    Rows with the same ``group_key``, including null, share a shard. A size that is null or below 1
    counts as 1. Load ties go to the lowest shard id. Slots are numbered consecutively from 0 within
    each shard, ordered by ``sort_key``; tied rows get adjacent slots.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sized_df = store(
        df.select(
            struct("*").alias("row"),
            struct(group_key.alias("value")).alias("group"),
            greatest(size.cast("bigint"), lit(1)).alias("size"),
            sort_key.alias("order"),
        )
    )
    assigned_df = join_lookup(
        sized_df, _schedule_groups(sized_df, n_shards), "group", "inner"
    )
    numbered_df = number_rows(assigned_df, ["shard"], ["order", "group"], "slot")
    return numbered_df.select("row", "size", "shard", (col("slot") - 1).alias("slot"))


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path``, partitioned by shard.

    A shard may span multiple files. Reading them in filename order yields its rows in slot order.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.select("shard", "slot", "row").write.parquet(path, partitionBy="shard")


def distribute_groups(
    load_heap: list[tuple[int, int]], group_size: int, n_groups: int
) -> list[tuple[int, int]]:
    """Assign equal-sized groups to shards, updating the (load, shard) heap; return (shard, count) pairs.

    Assignment becomes round-robin once shard loads are within ``group_size`` of each other, so full
    rounds are assigned in bulk and the running time does not grow with ``n_groups``.
    """
    candidates = [heapq.heappop(load_heap)]
    level = candidates[0][0] // group_size
    remaining = n_groups
    while (
        load_heap
        and len(candidates) < n_groups
        and (deficit := (load_heap[0][0] // group_size - level) * len(candidates))
        <= remaining
    ):
        level = load_heap[0][0] // group_size
        remaining = remaining - deficit
        candidates.append(heapq.heappop(load_heap))
    n_rounds, n_extra = divmod(remaining, len(candidates))
    candidates.sort(key=lambda entry: (entry[0] % group_size, entry[1]))
    allocations = []
    for index, (load, shard) in enumerate(candidates):
        n_assigned = level - load // group_size + n_rounds + (index < n_extra)
        heapq.heappush(load_heap, (load + n_assigned * group_size, shard))
        if n_assigned:
            allocations.append((shard, n_assigned))
    return allocations


def _schedule_groups(sized_df: DataFrame, n_shards: int) -> DataFrame:
    """Map each ``group`` to a ``shard``. Groups of the same size fill that size's quotas in key order."""
    groups = store(sized_df.groupBy("group").agg(F.sum("size").alias("group_size")))
    histogram = (
        groups.groupBy("group_size")
        .count()
        .repartition(1)
        .sortWithinPartitions(desc("group_size"))
    )
    quotas = store(map_batches(histogram, _schedule_batches, _QUOTAS_SCHEMA, n_shards))
    ranked_df = number_rows(groups, ["group_size"], ["group"], "rank")
    return join_lookup(ranked_df, quotas, "group_size", "inner").selectExpr(
        "group", "filter(quotas, quota -> rank <= quota.last_rank)[0].shard AS shard"
    )


def _schedule_batches(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[tuple]:
    load_heap = [(0, shard) for shard in range(n_shards)]
    rows_per_chunk = max(1, 100_000 // n_shards)
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_chunk):
            sizes, counts = batch.slice(start, rows_per_chunk).to_pydict().values()
            yield sizes, [
                list(_cumulative_quotas(distribute_groups(load_heap, *entry)))
                for entry in zip(sizes, counts, strict=True)
            ]


def _cumulative_quotas(allocations: list[tuple[int, int]]) -> Iterator[dict[str, int]]:
    last_rank = 0
    for shard, n_assigned in allocations:
        last_rank += n_assigned
        yield {"shard": shard, "last_rank": last_rank}
