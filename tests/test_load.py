"""Tests for modelled and metered load series: gaps, leap days, DST transitions and outages."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr, year

from parcelwatt.operators import comparison, meters, profiles
from parcelwatt.operators.resampling import resample_mean, resample_sum
from parcelwatt.operators.weighted_sums import (
    READINGS_PER_TILE,
    Tiling,
    compute_weighted_sums,
)
from parcelwatt.plans import load, load_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    plan_metric_values,
    tuples,
)

ASSIGNMENT_SCHEMA = "zip string, area_bin string, selected_bldg_id bigint"
T1 = at("2018-03-11 02:00")
T2 = at("2018-11-04 01:00")
T3 = at("2019-01-01 00:00")


def make_readings_df(spark, *rows):
    """Create meter readings from (meter group, ZIP, timestamp, kWh) tuples, all received on 2022-01-01."""
    received_at = at("2022-01-01")
    readings = [
        (spid, zip_code, ts and at(ts), kwh, received_at)
        for spid, zip_code, ts, kwh in rows
    ]
    return make_df(spark, "meter_readings", readings)


def test_missing_reading_makes_total_null_instead_of_partial(spark):
    homes = [
        ("A", "0-499", 1),
        ("A", "0-499", 1),
        ("A", "4000+", 2),
        ("A", "0-499", None),
    ]
    homes += [
        ("B", "4000+", 2),
        ("C", "0-499", 1),
        ("C", "0-499", 9),
        ("D", "0-499", 9),
    ]
    series = [(1, T1, 1.5), (1, T2, 1.0), (2, T1, 2.0), (2, T3, None), (5, T1, 8.0)]
    model_df = profiles.estimate_zone_load(
        make_df(spark, ASSIGNMENT_SCHEMA, homes),
        make_df(spark, "load_profiles", series),
    )
    assert_same_rows(
        model_df.drop("is_last").collect(),
        [
            ("A", T1, 3, 3, 5.0, 3.0),
            ("A", T2, 3, 2, None, 2.0),
            ("A", T3, 3, 0, None, None),
            ("B", T1, 1, 1, 2.0, None),
            ("B", T3, 1, 0, None, None),
            ("C", T1, 2, 1, None, None),
            ("C", T2, 2, 1, None, None),
        ],
    )
    assert tuples(model_df.filter("is_last"), "zip", "ts") == [
        ("A", T3),
        ("B", T3),
        ("C", T2),
    ]


@pytest.mark.parametrize("band_size", [7, 40, 1000])
def test_weighted_sums_match_naive_join(spark, configure, band_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    rng = random.Random(2)
    weight_keys = {("hot", n) for n in range(30)} | {
        (f"z{rng.randrange(12)}", rng.randrange(35)) for _ in range(60)
    }
    weights_df = make_df(
        spark,
        "zip string, bldg_id bigint, w bigint",
        [(*key, len(key[0])) for key in weight_keys],
    )
    readings_df = make_df(
        spark,
        "load_profiles",
        [
            (
                bldg_id,
                T1 + timedelta(hours=hour),
                rng.choice([None, rng.random(), -1.0]),
            )
            for bldg_id in range(2, 40)
            for hour in rng.sample(range(20), 8)
        ],
    )
    grouped = weights_df.join(readings_df, "bldg_id").groupBy("zip", "ts")
    expected_df = grouped.agg(
        expr("sum(w * coalesce(kwh, 0))"), expr("sum(IF(kwh IS NULL, 0, w))")
    )
    assert_same_rows(
        compute_weighted_sums(
            weights_df, len(weight_keys), readings_df, band_size
        ).collect(),
        expected_df.collect(),
    )


def test_tiling_scales_with_key_archetype_and_reading_counts():
    assert Tiling.choose(
        1, n_keys=100, n_archetypes=400, n_readings=1000, n_cores=8
    ) == (1, 1, 8)
    assert Tiling.choose(1, 100, 400, 5000 * READINGS_PER_TILE, n_cores=2) == (
        1,
        1,
        5000,
    )
    assert Tiling.choose(400, 30_000, 480_000, 8000 * READINGS_PER_TILE, n_cores=2) == (
        5,
        80,
        100,
    )


def test_years_align_to_common_leap_year_calendar(spark):
    readings_df = make_readings_df(
        spark,
        (1, "A", "2020-02-29 13:45:30", 8.0),
        (1, "A", "2017-01-01 00:00:00", 1.0),
        (2, "A", "2017-01-01 00:00:59", 1.0),
        (1, "A", "2018-01-01 00:00:00", 4.0),
        (1, "A", "2021-03-11 02:00:00", 7.0),
        (1, "A", "2016-05-05 00:00:00", 1.0),
        (1, None, "2017-01-01 00:00:00", 1.0),
        (1, "A", None, 1.0),
    )
    model_df = make_df(
        spark,
        "zip string, ts timestamp_ntz, model_kwh double, clean_kwh double",
        [
            ("A", T1, 5.0, None),
            ("A", T1 + timedelta(seconds=1), 6.0, 6.0),
            ("A", T3, 9.0, 9.0),
        ],
    )
    model_df = model_df.withColumn("is_last", year("ts") > 2018)
    comparison_df = comparison.compare(meters.pivot_by_year(readings_df), model_df)
    assert tuples(
        comparison_df, "ts", "kwh_2017", "baseline_kwh", "model_kwh", "clean_kwh"
    ) == [
        (at("1904-01-01 00:00"), 2.0, 3.0, None, None),
        (at("1904-02-29 13:45"), None, 8.0, None, None),
        (at("1904-03-11 02:00"), None, None, 5.0, None),
    ]


def test_peak_shares_use_zone_peak_instead_of_group_peak(spark):
    homes = [
        ("A", "small", 1),
        ("A", "small", 1),
        ("A", "small", 9),
        ("A", "large", 2),
        ("A", None, 9),
    ]
    homes += [
        ("A", "large", None),
        ("B", "small", 1),
        ("C", "small", 9),
        (None, "small", 1),
    ]
    series = [
        (1, T1, 3.0),
        (1, T2, 1.0),
        (1, T3, 1.0),
        (2, T1, None),
        (2, T2, 6.0),
        (2, T3, 6.0),
    ]
    shares_df = profiles.compute_peak_shares(
        make_df(spark, ASSIGNMENT_SCHEMA, homes),
        make_df(spark, "load_profiles", series),
        "area_bin",
    )
    expected = [
        ("A", "small", T2, 3, 2, 2.0, 0.25),
        ("A", "large", T2, 1, 1, 6.0, 0.75),
        ("A", None, T2, 1, 0, None, None),
        ("B", "small", T1, 1, 1, 3.0, 1.0),
    ]
    assert_same_rows(shares_df.collect(), expected)


def test_peak_shares_avoid_sorting_all_zip_timestamp_pairs(spark, monkeypatch):
    captured_dfs = []
    original_materialize = profiles.materialize
    monkeypatch.setattr(
        profiles,
        "materialize",
        lambda df: captured_dfs.append(df.select("*")) or original_materialize(df),
    )
    homes_df = make_df(
        spark, ASSIGNMENT_SCHEMA, [(f"z{n}", "small", 1) for n in range(50)]
    )
    series_df = make_df(
        spark,
        "load_profiles",
        [(1, T1 + timedelta(hours=h), float(h % 7)) for h in range(1000)],
    )
    shares_df = profiles.compute_peak_shares(
        homes_df, series_df.coalesce(1), "area_bin"
    )
    assert (
        tuples(shares_df, "peak_ts", "kwh_at_peak")
        == [(T1 + timedelta(hours=6), 6.0)] * 50
    )
    assert (
        max(plan_metric_values(captured_dfs[-1], "MapInArrow", "pythonNumRowsReceived"))
        < 50 * 1000 / 5
    )


def test_empty_periods_have_zero_sum_and_null_mean(spark):
    rows = [
        (at("1904-01-30 23:59"), 1.0),
        (at("1904-01-30 00:00"), 3.0),
        (at("1904-03-01"), 8.0),
    ]
    series_df = make_df(spark, "ts timestamp_ntz, kwh double", rows)
    daily_kwh = dict(
        tuples(resample_sum(series_df, [], ["kwh"], ["day"]), "period_end", "kwh")
    )
    assert (len(daily_kwh), sum(daily_kwh.values()), daily_kwh[date(1904, 2, 29)]) == (
        32,
        12.0,
        0.0,
    )
    assert dict(
        tuples(resample_mean(series_df, [], ["kwh"], ["month"]), "period_end", "kwh")
    ) == {
        date(1904, 1, 31): 2.0,
        date(1904, 2, 29): None,
        date(1904, 3, 31): 8.0,
    }
    with pytest.raises(ValueError, match="week"):
        resample_mean(series_df, [], ["kwh"], ["week"])


def test_quality_report_distinguishes_misaligned_timestamps_from_duplicates(spark):
    readings_df = make_readings_df(
        spark,
        (1, "A", "1969-12-31 20:00:00", 1.0),
        (1, "A", "1969-12-31 20:00:00", -1.0),
        (1, "A", "1969-12-31 20:00:00.000001", 1.0),
        (1, "A", "1970-01-01 03:59:59", None),
        (1, None, "1970-01-20 00:00:00", 1.0),
        (2, "A", None, 1.0),
        (3, "A", "2021-12-30 00:00:00", 1.0),
    )
    assert tuples(
        meters.build_quality_report(readings_df).drop("first_ts", "last_ts")
    ) == [
        (1, 5, 2, 1, 5, 1, 114),
        (2, 1, 1, 0, 0, 0, 0),
        (3, 1, 0, 0, 0, 0, 0),
    ]


def test_yearly_peaks_break_ties_by_earliest_timestamp(spark):
    readings_df = make_readings_df(
        spark,
        (1, "A", "2020-01-01 04:00:00", 0.3),
        (1, "A", "2020-01-01 08:00:00", 0.1),
        (1, "A", "2020-01-01 08:00:09", 0.2),
        (2, "B", "2020-01-01 12:00:00", -1.0),
    )
    peak_ts_a = at("2020-01-01 04:00")
    peak_ts_b = at("2020-01-01 12:00")
    assert tuples(
        meters.compute_yearly_peaks(meters.aggregate_zone_loads(readings_df))
    ) == [
        ("A", 2020, 0.3, peak_ts_a, 1.0, peak_ts_a, 0.3),
        ("B", 2020, -1.0, peak_ts_b, None, peak_ts_a, None),
    ]


def test_duration_curve_of_a_short_series(spark):
    loads_df = make_df(
        spark, "zip string, kwh double", [("A", 1.0), ("A", 3.0), ("A", 2.0)]
    )
    curve = dict(
        tuples(meters.compute_duration_curve(loads_df, step=25), "pct_of_time", "kwh")
    )
    assert curve == {0: 3.0, 25: 3.0, 50: 2.0, 75: 1.0, 100: 1.0}


def test_correlation_is_null_for_constant_series(spark):
    comparison_df = make_df(
        spark,
        "zip string, model_kwh double, baseline_kwh double",
        [("A", 0.1, 1.0), ("A", 0.1, -1.0), ("A", None, 5.0), ("B", 1.0, None)],
    )
    metrics_df = comparison.compute_error_metrics(comparison_df)
    assert tuples(metrics_df, "zip", "n_periods", "nmbe", "correlation") == [
        ("A", 2, None, None)
    ]


def test_pivoted_profile_columns_map_to_archetype_ids(spark):
    series_df = make_df(
        spark, "load_profiles", [(1, T1, 1.0), (2, T1, 2.0), (3, T2, 3.0)]
    )
    pivoted_df = profiles.pivot_profiles(series_df, [2, 9, 1], n_columns=4)
    assert tuples(pivoted_df) == [(T1, 2.0, None, 1.0, None)]
    assert profiles.get_column_archetypes(pivoted_df) == {
        "kwh_1": 2,
        "kwh_2": 9,
        "kwh_3": 1,
    }


def test_single_zip_comparison_matches_filtered_full_result(spark, small_data):
    assert_matches_sql(
        load.zone_load_comparison(spark, small_data, zips="78733"),
        small_data,
        f"SELECT * FROM ({load_sql.ZONE_LOAD_COMPARISON}) WHERE zip = '78733'",
    )
