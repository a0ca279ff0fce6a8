"""Tests for the generic DataFrame operators: ranking, joins, profiling and histograms."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from parcelwatt.functions.text import format_array
from parcelwatt.operators import filters, histograms, joins, profiling, ranking
from tests.support import final_plan, make_df, tuples


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows are identical and some keys and values are null."""
    return spark.range(0, 6000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 50, 1)) AS k",
        "IF(id % 3 = 0, 5, nullif(id % 997, 2)) AS v",
    )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_row_numbers_match_window_function(skewed, like_a_cluster, keys):
    order_by = [desc_nulls_last("v"), "k"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert tuples(ranking.number_rows(skewed, keys, order_by, "n")) == tuples(expected)


def test_running_totals_match_window_function(skewed, like_a_cluster):
    value = expr("coalesce(v, 0)")
    group_window = Window.partitionBy("k")
    running_window = group_window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.select(
        "*", F.sum(value).over(running_window), F.sum(value).over(group_window)
    )
    assert tuples(
        ranking.compute_running_totals(skewed, ["k"], ["v"], {"sum": value})
    ) == tuples(expected)


def test_sort_spreads_duplicate_rows_across_partitions(skewed, like_a_cluster):
    duplicates = ranking.with_position(skewed, ["k", "v"]).filter("k = 7 AND v = 5")
    assert duplicates.select(spark_partition_id()).distinct().count() > 1


def test_top_rows_are_limited_before_the_shuffle(skewed):
    plan = final_plan(ranking.top_n_per_key(skewed, ["k"], ["v"]))
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]


def test_hot_key_is_split_when_joined_to_aggregated_lookup(
    spark, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    filtered = joins.filter_by_keys(
        df, spark.range(100).selectExpr("id % 3 AS k").distinct()
    )
    assert "skew=true" in final_plan(filtered)
    assert filtered.count() == 20_002


def test_salted_join_spreads_hot_keys_and_matches_plain_join(
    spark, skewed, like_a_cluster
):
    right = spark.range(500).selectExpr(
        "CASE WHEN id < 3 THEN 7 WHEN id < 450 THEN 8 END AS k", "id"
    )
    left = skewed.withColumn("n", monotonically_increasing_id())
    salted = joins.salted_join(left, right, ["k"], rows_per_task=50)
    assert tuples(salted) == tuples(left.join(right, "k"))
    key_partitions = salted.select("k", spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 4


def test_broadcast_respects_row_count_threshold(spark, like_a_cluster):
    for n_rows, expected in (
        (joins.MAX_BROADCAST_ROWS, True),
        (joins.MAX_BROADCAST_ROWS + 1, False),
    ):
        joined = spark.range(9).join(
            joins.broadcast_if_small(spark.range(5), n_rows), "id"
        )
        assert ("BroadcastHashJoin" in final_plan(joined)) == expected


def test_pagination_and_key_lookups(spark):
    df = spark.range(1, 10).withColumnRenamed("id", "sort_pos")
    assert tuples(filters.get_first_rows(df, 2)) == [(1,), (2,)]
    assert tuples(filters.get_nth_row(df, 6)) == [(6,)]
    assert tuples(filters.page(df, 8, 5)) == [(8,), (9,)]
    assert tuples(filters.lookup_by_key(df, "sort_pos", 3)) == [(3,)]
    assert tuples(filters.lookup_by_key(df, "sort_pos", [3, 4, 99])) == [(3,), (4,)]
    assert tuples(filters.lookup_by_key(df, "sort_pos", [])) == []


def test_formats_arrays_as_strings(spark):
    df = make_df(spark, "ids array<bigint>", [([1, None, 3],), ([],), (None,)])
    assert [text for (text,) in df.select(format_array("ids")).collect()] == [
        "[1, null, 3]",
        "[]",
        None,
    ]


def test_downcasting_is_lossless(spark):
    columns = {
        "`a.b` bigint": ([-128, 127], "tinyint"),
        "c int": ([128, None], "smallint"),
        "d double": ([-(2.0**31), 3.0], "int"),
        "e bigint": ([2**63 - 1, -(2**63)], "bigint"),
        "f double": ([2.0**63, 0.0], "float"),
        "g double": ([0.5, None], "float"),
        "h double": ([0.1, 1e300], "double"),
        "i double": ([None, None], "tinyint"),
        "j string": (["1", "2"], "string"),
    }
    df = make_df(
        spark,
        ", ".join(columns),
        zip(*[values for values, _ in columns.values()], strict=True),
    )
    downcast_df = profiling.downcast_numeric_columns(
        df, profiling.profile_numeric_columns(df)
    )
    assert [dtype for _, dtype in downcast_df.dtypes] == [
        dtype for _, dtype in columns.values()
    ]
    assert downcast_df.collect() == df.collect()


def test_constant_column_detection_ignores_nulls(spark):
    df = make_df(
        spark,
        "a int, year int, b string, c int",
        [(1, 5, "x", None), (None, 5, "X", None)],
    )
    variation = profiling.profile_variation(df, always_keep=["year"])
    assert profiling.drop_constant_columns(df, variation).columns == ["year", "b"]


def test_fixed_width_histogram_includes_upper_edge_only_in_last_bin(spark):
    rows = [("a", x) for x in (0.0, 500.0, 1500.0, 1501.0, -1.0, None)] + [("b", None)]
    histogram = histograms.compute_fixed_width_histogram(
        make_df(spark, "k string, value double", rows), ["k"], 500, 3
    )
    assert sorted(tuples(histogram, "k", "bin_lo", "n_values")) == [
        (key, lo, n) for key, n in (("a", 1), ("b", 0)) for lo in (0, 500, 1000)
    ]


def test_auto_range_histogram_expands_range_for_constant_values(spark):
    rows = [
        ("a", 2, 7),
        ("a", 2, 7),
        ("b", 2, 0),
        ("b", 2, 5),
        ("b", 2, 10),
        ("c", 2, None),
    ]
    histogram = histograms.compute_auto_range_histogram(
        make_df(spark, "k string, n_bins int, value int", rows), ["k"]
    )
    assert tuples(histogram) == [
        ("a", 0, 6.5, 7.0, 0),
        ("a", 1, 7.0, 7.5, 2),
        ("b", 0, 0.0, 5.0, 1),
        ("b", 1, 5.0, 10.0, 2),
    ]
