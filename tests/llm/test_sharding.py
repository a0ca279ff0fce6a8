import heapq
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from parcelwatt.llm.sharding import assign_shards, distribute_groups, write_shards
from tests.support import make_df, tuples

INPUT_SCHEMA = "id bigint, group string, size int, shard string"


def run_assign_shards(spark, rows, n_shards: int, n_partitions: int = 3):
    df = make_df(spark, INPUT_SCHEMA, rows).repartition(n_partitions)
    return assign_shards(df, col("group"), col("size"), col("id"), n_shards)


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=6),
    st.integers(1, 9),
    st.integers(1, 40),
)
def test_bulk_assignment_matches_sequential_assignment(loads, size, count):
    bulk_heap = sorted((load, shard) for shard, load in enumerate(loads))
    sequential_heap = list(bulk_heap)
    expected = Counter()
    for _ in range(count):
        expected[
            heapq.heapreplace(
                sequential_heap, (sequential_heap[0][0] + size, sequential_heap[0][1])
            )[1]
        ] += 1
    assert dict(distribute_groups(bulk_heap, size, count)) == expected
    assert sorted(bulk_heap) == sorted(sequential_heap)


def test_matches_greedy_reference_with_skew_ties_and_nulls(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [(n, f"g{rng.randrange(300)}", rng.randint(1, 20), "x") for n in range(600)]
    rows += (
        [(n, "hot", 3, "x") for n in range(300)]
        + [(None, None, None, None)] * 2
        + [(5, None, 0, "x")]
    )
    group_sizes = Counter()
    for _, group, size, _ in rows:
        group_sizes[group] += size or 1
    loads = [(0, shard) for shard in range(5)]
    expected = Counter()
    for size in sorted(group_sizes.values(), reverse=True):
        expected[
            heapq.heapreplace(loads, (loads[0][0] + size, loads[0][1]))[1], size
        ] += 1

    assigned_df = run_assign_shards(spark, rows, 5)
    slots_by_shard = defaultdict(list)
    for row in assigned_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert (
        Counter(
            (shard, group_sizes[group])
            for shard, group in set(tuples(assigned_df, "shard", "row.group"))
        )
        == expected
    )
    assert Counter(tuples(assigned_df, "row.*")) == Counter(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert tuples(run_assign_shards(spark, rows[::-1], 5, n_partitions=7)) == tuples(
        assigned_df
    )


def test_shards_are_written_in_slot_order(spark, like_a_cluster, tmp_path):
    write_shards(
        run_assign_shards(spark, [(n, f"g{n}", 5, "x") for n in range(90)], 3),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_fewer_rows_than_shards(spark):
    assert tuples(
        run_assign_shards(spark, [(1, "a", 2, "x"), (2, "b", 9, "x")], 16),
        "row.id",
        "shard",
    ) == [(1, 1), (2, 0)]
    assert run_assign_shards(spark, [], 16).count() == 0
