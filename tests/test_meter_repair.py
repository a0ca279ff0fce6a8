"""Test meter reading repair against hand-calculated results. All faulty readings are synthetic."""

import pytest

from parcelwatt.operators.meter_repair import repair_readings
from parcelwatt.plans.load import meter_year_pivot
from parcelwatt.study import Study
from tests.support import assert_same_rows, at, final_plan, make_df, store, tuples

ARRIVAL = at("2018-03-01")
LATER = at("2018-03-02")


def morning_timestamp(day: int):
    return at(f"2018-01-{day:02d} 08:00")


def make_morning_readings(kwh_by_day: dict[int, float | None]) -> list[tuple]:
    return [
        (1, "01203", morning_timestamp(day), kwh, ARRIVAL)
        for day, kwh in kwh_by_day.items()
    ]


def run_repair(spark, rows, *columns: str, **limits) -> list[tuple]:
    return tuples(
        repair_readings(make_df(spark, "meter_readings", rows), **limits), *columns
    )


def test_interpolates_faults_and_gaps_from_same_time_of_day(spark):
    noon_reading = (1, "01203", at("2018-01-02 12:00"), 900.0, ARRIVAL)
    rows = [
        *make_morning_readings({1: 10.0, 2: 500.0, 3: None, 4: -3.0, 5: 0.0, 7: 22.0}),
        noon_reading,
    ]
    assert_same_rows(
        run_repair(spark, rows, "ts", "kwh", "raw_kwh", "fault"),
        [
            (morning_timestamp(1), 10.0, 10.0, None),
            (morning_timestamp(2), 12.0, 500.0, "spike"),
            (at("2018-01-02 12:00"), 900.0, 900.0, None),
            (morning_timestamp(3), 14.0, None, "missing"),
            (morning_timestamp(4), 16.0, -3.0, "not_positive"),
            (morning_timestamp(5), 18.0, 0.0, "not_positive"),
            (morning_timestamp(6), 20.0, None, "missing"),
            (morning_timestamp(7), 22.0, 22.0, None),
        ],
    )


def test_does_not_fill_long_gaps_or_extrapolate(spark):
    rows = make_morning_readings({1: -1.0, 2: 4.0, 5: 7.0, 7: 0.0, 9: 8.0})
    kwh_by_day = {
        ts.day: kwh for ts, kwh in run_repair(spark, rows, "ts", "kwh", max_gap_days=2)
    }
    assert kwh_by_day == {1: None, 2: 4.0, 3: 5.0, 4: 6.0, 5: 7.0, 7: None, 9: 8.0}


def test_keeps_latest_delivery_per_period_and_fills_missing_zip(spark):
    rows = [
        (1, None, at("2018-01-01 07:59:58"), 9.0, ARRIVAL),
        (1, None, at("2018-01-01 08:00:03"), 5.0, LATER),
        (1, None, morning_timestamp(1), 4.0, LATER),
        (1, "01203", None, 99.0, LATER),
        (2, None, morning_timestamp(2), 70.0, ARRIVAL),
        *make_morning_readings({2: 6.0}) * 2,
    ]
    assert_same_rows(
        run_repair(spark, rows, "spid", "zip", "ts", "kwh"),
        [
            (1, "01203", morning_timestamp(1), 5.0),
            (1, "01203", morning_timestamp(2), 6.0),
            (2, None, morning_timestamp(2), 70.0),
        ],
    )


def test_repair_uses_one_scan_and_two_shuffles(spark, small_data):
    plan = final_plan(repair_readings(Study(spark, small_data).readings))
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (1, 2)


def test_study_uses_repaired_readings_when_enabled(spark, tmp_path):
    rows = [
        *make_morning_readings({1: 10.0, 2: 500.0}) * 2,
        (1, None, morning_timestamp(3), 14.0, ARRIVAL),
    ]
    data_dir = store(tmp_path, "meter_readings", rows)
    for repair, expected in ((False, [20.0, 1000.0]), (True, [10.0, 12.0, 14.0])):
        pivot_df = meter_year_pivot(spark, data_dir, zips="01203", repair_meters=repair)
        assert [row.kwh_2018 for row in pivot_df.orderBy("ts").collect()] == expected
    assert (
        Study(spark, data_dir).fingerprint
        != Study(spark, data_dir, repair_meters=True).fingerprint
    )


@pytest.mark.parametrize("limits", [{"spike_factor": 1}, {"max_gap_days": -1}])
def test_rejects_invalid_limits(spark, limits):
    with pytest.raises(ValueError):
        run_repair(spark, [], **limits)
