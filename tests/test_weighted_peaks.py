"""Tests for weighted-sum peaks and the shuffle and Arrow transfer volume needed to compute them."""

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelwatt.operators import bundles, density
from parcelwatt.operators.weighted_sums import compute_weighted_peaks
from tests.support import assert_same_rows, at, make_df, plan_metric_values

START = at("2018-01-01 04:00")
WEIGHTS_SCHEMA = "cell string, bldg_id bigint, w bigint"


@pytest.mark.parametrize("band_size", [7, 1000])
def test_weighted_peaks_match_plain_join(spark, configure, monkeypatch, band_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    monkeypatch.setattr(bundles, "_ROWS_AT_ONCE", 20)
    rng = random.Random(3)
    pairs = {(f"c{rng.randrange(20)}", rng.randrange(20)) for _ in range(45)}
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [(cell, bldg_id, bldg_id % 3) for cell, bldg_id in pairs]
    )
    nearly_equal = [
        None,
        -1.0,
        0.9999995,
        1.0,
        1.0000001,
        1.0000004,
        1.0000005,
        1.0000014,
    ]
    series = [
        (n, START + timedelta(hours=h), rng.choice(nearly_equal))
        for n in range(2, 22)
        for h in range(n, 80)
    ]
    readings = make_df(spark, "load_profiles", series)
    sums = (
        weights.join(readings, "bldg_id")
        .groupBy("cell", "ts")
        .agg(expr("sum(w * coalesce(kwh, 0)) AS kwh"))
    )
    peak = expr("min(struct(-round(kwh, 5), ts, kwh))")
    expected = sums.groupBy("cell").agg(F.sum("kwh"), peak["ts"], peak["kwh"])
    assert_same_rows(
        compute_weighted_peaks(weights, len(pairs), readings, 5, band_size).collect(),
        expected.collect(),
    )


def test_peak_ties_after_rounding_resolve_to_earliest_timestamp(spark):
    loads = [1.0000004] * 40 + [1.0000005] * 40 + [1.0000014] * 40
    readings = make_df(
        spark,
        "load_profiles",
        [(1, START + timedelta(hours=h), kwh) for h, kwh in enumerate(loads)],
    )
    peaks = compute_weighted_peaks(
        make_df(spark, WEIGHTS_SCHEMA, [("a", 1, 1)]), 1, readings, 6
    )
    assert_same_rows(
        peaks.collect(), [("a", sum(loads), START + timedelta(hours=40), 1.0000005)]
    )


def test_cell_load_aggregation_limits_shuffle_and_arrow_row_counts(spark):
    homes = spark.range(100).selectExpr(
        "id AS cell_x", "0L AS cell_y", "id AS selected_bldg_id"
    )
    series = [
        (n, START + timedelta(hours=h), float(h % 7))
        for n in range(100)
        for h in range(1000)
    ]
    cell_loads = density.aggregate_cell_loads(
        homes, make_df(spark, "load_profiles", series).coalesce(1)
    )
    assert (
        max(plan_metric_values(cell_loads, "Exchange", "shuffleRecordsWritten"))
        < len(series) / 5
    )
    assert (
        max(plan_metric_values(cell_loads, "MapInArrow", "pythonNumRowsReceived"))
        < len(series) / 5
    )
    assert {row[2:] for row in cell_loads.collect()} == {
        (1, 1, 2997.0, 6.0, START + timedelta(hours=6))
    }


def test_hot_key_is_split_into_multiple_bundles():
    n_rows = 3 * bundles.ROWS_PER_BUNDLE
    table = pa.table(
        {"key": [int(n % 100 == 0) for n in range(n_rows)], "value": range(n_rows)}
    )
    bundled = pa.Table.from_batches(
        bundles.bundle_batches(table.to_batches(1000), ["key"])
    )
    assert max(map(len, bundled["value"])) == bundles.ROWS_PER_BUNDLE
    assert bundles.unbundle(bundled, ["key"], ["value"]).sort_by("value") == table
