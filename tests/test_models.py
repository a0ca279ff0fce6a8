"""Test the accuracy of estimates and models against exact results, naive baselines and holdout data."""

from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import expr, lit

from parcelwatt.models import annual_energy, draws, forecast, foundation, load_shapes
from parcelwatt.models.profile_mix import non_negative_least_squares
from parcelwatt.plans import learning, load, quality
from parcelwatt.plans.learning_sql import CANDIDATE_ENERGIES
from parcelwatt.plans.matching_sql import ARCHETYPE_POOL, KEYED_HOMES
from parcelwatt.sources.catalog import ROLL_TABLES
from parcelwatt.storage.parquet import read_table, write_table
from parcelwatt.study import Study
from tests.support import assert_same_rows, at, query_duckdb, make_df, tuples


def copy_with_replaced_column(
    spark, source_dir, target_dir, tables, table, column, sql_expr
) -> str:
    """Copy ``tables`` to ``target_dir``, replacing ``column`` in ``table`` with ``sql_expr``."""
    for name in tables:
        df = read_table(spark, source_dir, name)
        write_table(
            df.withColumn(column, expr(sql_expr)) if name == table else df,
            target_dir,
            name,
        )
    return str(target_dir)


def test_load_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT in_vintage, month(ts), list(kwh) FROM load_profiles JOIN archetypes USING (bldg_id)
        WHERE kwh IS NOT NULL AND in_vintage IS NOT NULL GROUP BY ALL""",
    )
    readings = {(vintage, month): np.array(values) for vintage, month, values in groups}
    result = load.approx_load_quantiles(spark, data_dir).collect()
    assert len(result) == len(readings)
    for row in result:
        values = readings[row.in_vintage, row.month_no]
        assert row.n_readings == len(values)
        tolerance = 0.005 + 1 / len(values)
        for name, level in load.LOAD_QUANTILES.items():
            assert (values < row[name]).mean() <= level + tolerance
            assert (values <= row[name]).mean() >= level - tolerance


def test_cardinalities_are_within_five_percent(spark, data_dir):
    result = quality.approx_column_cardinality(spark, data_dir).collect()
    assert len(result) == sum(
        len(read_table(spark, data_dir, name).columns) for name in ROLL_TABLES
    )
    for table, column, n_rows, n_non_null, approx_distinct in result:
        [(expected_rows, expected_non_null, exact_distinct)] = query_duckdb(
            data_dir,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        )
        assert (n_rows, n_non_null) == (expected_rows, expected_non_null)
        assert abs(approx_distinct - exact_distinct) <= max(2, 0.05 * exact_distinct)
        assert (approx_distinct == 0) == (expected_non_null == 0)


def assert_bands_match_simulation(bands, candidates_by_zip):
    rng = np.random.default_rng(1)
    assert {row.zip for row in bands} == set(candidates_by_zip)
    for row in bands:
        homes = candidates_by_zip[row.zip]
        totals = sum(rng.choice(energies, 20_000) for energies in homes)
        assert row.n_homes == len(homes)
        for name, level in learning.ENERGY_QUANTILES.items():
            assert (totals < row[name] * (1 - 1e-6)).mean() <= level + 0.1
            assert (totals <= row[name] * (1 + 1e-6)).mean() >= level - 0.1


def test_uncertainty_bands_match_monte_carlo_simulation(spark, data_dir):
    candidates = query_duckdb(
        data_dir,
        f"""SELECT zip, list(energies) FROM (
            SELECT zip, list(energy) AS energies FROM ({CANDIDATE_ENERGIES})
            WHERE energy IS NOT NULL GROUP BY zip, prop_id) GROUP BY zip""",
    )
    assert_bands_match_simulation(
        learning.draw_uncertainty_bands(spark, data_dir).collect(), dict(candidates)
    )


def test_uncertainty_bands_handle_normal_skewed_and_constant_distributions(
    spark, monkeypatch
):
    groups = {1: [10.0, 12.0, 17.0], 2: [1.0, 1.0, 1.0, 90_000.0], 3: [7.0]}
    zones = {
        "normal": [1] * 5000,
        "lumpy": [1] * 400 + [2],
        "certain": [3, 3],
        "single": [1],
    }
    candidates_df = make_df(
        spark,
        "group_id int, bldg_id bigint, energy double",
        [(g, 10 * g + n, energy) for g in groups for n, energy in enumerate(groups[g])],
    )
    homes = [(code, group) for code in zones for group in zones[code]] + [
        ("normal", None)
    ]
    matched_df = make_df(
        spark,
        "prop_id bigint, zip string, group_id int",
        [(n, *h) for n, h in enumerate(homes)],
    )
    bands = draws.energy_quantiles(
        matched_df, candidates_df, learning.ENERGY_QUANTILES
    ).collect()
    assert_bands_match_simulation(
        bands, {code: [groups[g] for g in zones[code]] for code in zones}
    )
    reseeded_df = draws.energy_quantiles(
        matched_df, candidates_df, learning.ENERGY_QUANTILES, seed=1
    ).filter("zip = 'normal'")
    assert reseeded_df.first() not in bands
    monkeypatch.setattr(draws, "CANDIDATES_PER_LIST", 2)
    rerun_df = draws.energy_quantiles(
        matched_df.repartition(5), candidates_df, learning.ENERGY_QUANTILES
    )
    assert_same_rows(rerun_df.collect(), bands)


def test_forecast_is_no_worse_than_monthly_mean_baseline(spark, data_dir):
    expected = query_duckdb(
        data_dir,
        """WITH days AS (SELECT spid, ts::DATE AS d, avg(kwh) AS kwh FROM meter_readings
                         WHERE ts IS NOT NULL AND kwh IS NOT NULL GROUP BY ALL)
        SELECT t.spid, t.d, t.kwh, coalesce(avg(h.kwh) FILTER (month(h.d) = month(t.d)), avg(h.kwh))
        FROM days t JOIN days h ON h.spid = t.spid AND year(h.d) < 2021
        WHERE year(t.d) = 2021 GROUP BY t.spid, t.d, t.kwh""",
    )
    result = learning.forecast_daily_load(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in result], [row[:3] for row in expected])
    assert fmean(abs(r[2] - r[3]) for r in result) <= fmean(
        abs(r[2] - r[3]) for r in expected
    )


def test_forecast_has_no_leakage_from_holdout_year(spark, small_data, tmp_path):
    modified_dir = copy_with_replaced_column(
        spark,
        small_data,
        tmp_path,
        ["meter_readings"],
        "meter_readings",
        "kwh",
        "IF(year(ts) >= 2021, kwh * 9 + 1, kwh)",
    )
    forecasts = [
        learning.forecast_daily_load(spark, folder)
        for folder in (small_data, modified_dir)
    ]
    assert_same_rows(*[df.drop("actual_kwh").collect() for df in forecasts])


def test_forecast_damps_trend_and_falls_back_to_overall_mean(spark):
    monday_kwh = {
        "2017-01-02": 97.0,
        "2018-01-01": 99.0,
        "2019-01-07": 101.0,
        "2020-01-06": 103.0,
    }
    history_df = make_df(
        spark,
        "spid bigint, load_date date, kwh double",
        [(1, at(day), kwh) for day, kwh in monday_kwh.items()]
        + [(2, at("2020-01-06"), 0.0)],
    )
    forecast_keys = [
        (1, "2021-01-16"),
        (1, "2021-07-01"),
        (2, "2021-01-01"),
        (3, "2021-07-01"),
    ]
    future_df = make_df(
        spark,
        "spid bigint, load_date date",
        [(spid, at(day)) for spid, day in forecast_keys],
    )
    predictions_df = forecast.predict(forecast.fit(history_df), future_df)
    assert_same_rows(
        tuples(predictions_df, "spid", "predicted_kwh"),
        [(1, 102.5), (1, 100.0), (2, 0.0)],
    )


def test_foundation_model_is_comparable_to_vintage_majority_baseline(
    spark, data_dir, tmp_path
):
    vintages = dict(
        query_duckdb(data_dir, f"SELECT prop_id, vintage FROM ({KEYED_HOMES})")
    )
    result = learning.impute_foundation(spark, data_dir, str(tmp_path))
    rows = result.collect()
    assert sorted(row.prop_id for row in rows) == sorted(vintages)
    assert all(
        (row.predicted_type == "Slab") == (row.slab_probability >= 0.5) for row in rows
    )
    slab_margin = Counter()
    for row in rows:
        if row.split_name == "train":
            slab_margin[vintages[row.prop_id]] += (
                1 if row.foundation_type == "Slab" else -1
            )
    holdout_rows = [row for row in rows if row.split_name == "test"]
    baseline_accuracy = fmean(
        (slab_margin[vintages[r.prop_id]] >= 0) == (r[2] == "Slab")
        for r in holdout_rows
    )
    assert (
        fmean(r.predicted_type == r.foundation_type for r in holdout_rows)
        >= baseline_accuracy - 0.03
    )

    loaded_model = LogisticRegressionModel.load(f"{tmp_path}/foundation_model")
    predictions_df = foundation.predict(
        loaded_model, Study(spark, data_dir).keyed_homes
    )
    assert_same_rows(
        *[tuples(df, "prop_id", "slab_probability") for df in (predictions_df, result)]
    )


def test_foundation_model_has_no_test_label_leakage(spark, small_data, tmp_path):
    modified_dir = copy_with_replaced_column(
        spark,
        small_data,
        tmp_path,
        ROLL_TABLES,
        "roll_attributes",
        "imprv_attr_cd",
        "IF(prop_id % 5 = 0 AND imprv_attr_cd = 'SLAB', 'WOOD POST', imprv_attr_cd)",
    )
    results = [
        learning.impute_foundation(spark, folder)
        for folder in (small_data, modified_dir)
    ]
    assert_same_rows(
        *[tuples(result, "prop_id", "slab_probability") for result in results]
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], "Slab"), (["Ambient"] * 5, "Ambient")]
)
def test_foundation_model_handles_empty_or_single_class_training_data(
    spark, labels, expected
):
    schema = """foundation_type string, yr_built int, main_area bigint, num_floors int,
                hvac_area bigint, roof_covering string"""
    model = foundation.fit(
        make_df(spark, schema, [(x, 1950, 900, 1, 0, None) for x in labels])
    )
    unlabeled_df = make_df(spark, schema, [(None, 1950, 900, None, None, None)])
    assert foundation.predict(model, unlabeled_df).first().predicted_type == expected


def test_energy_model_is_no_worse_than_size_bin_mean_baseline(spark, data_dir):
    size_bins = dict(
        query_duckdb(data_dir, "SELECT bldg_id, in_geometry_floor_area FROM archetypes")
    )
    rows = learning.archetype_energy_model(spark, data_dir).collect()
    assert len(rows) == len(size_bins)
    assert all(np.isfinite(row.predicted_kwh) for row in rows)
    labels = defaultdict(list)
    for row in rows:
        if row.split_name == "train":
            for size_bin in {None, size_bins[row.bldg_id]}:
                labels[size_bin].append(row.out_annual_kwh)
    holdout_rows = [row for row in rows if row.split_name == "test"]
    baseline_errors = [
        fmean(labels[size_bins[r.bldg_id]] or labels[None]) - r[2] for r in holdout_rows
    ]
    assert fmean(abs(r.predicted_kwh - r[2]) for r in holdout_rows) <= fmean(
        map(abs, baseline_errors)
    )


def test_energy_model_is_robust_to_failed_simulations(spark, data_dir):
    clean_df = read_table(spark, data_dir, "archetypes").filter(
        "out_annual_kwh IS NOT NULL"
    )
    corrupted_df = clean_df.withColumn(
        "out_annual_kwh", expr("IF(bldg_id % 11 = 0, 0, out_annual_kwh)")
    )
    mae_expr = "avg(abs(predicted_kwh - out_annual_kwh))"
    clean_mae, corrupted_mae = (
        annual_energy.predict(annual_energy.fit(train_df), clean_df)
        .selectExpr(mae_expr)
        .first()[0]
        for train_df in (clean_df, corrupted_df)
    )
    assert corrupted_mae < 1.1 * clean_mae


def test_energy_model_is_reusable_and_has_no_test_label_leakage(
    spark, small_data, tmp_path
):
    modified_dir = copy_with_replaced_column(
        spark,
        small_data,
        tmp_path,
        ["archetypes"],
        "archetypes",
        "out_annual_kwh",
        "IF(bldg_id % 5 = 0, -out_annual_kwh, out_annual_kwh)",
    )
    original_df = learning.archetype_energy_model(spark, small_data)
    learning.archetype_energy_model(spark, modified_dir, str(tmp_path))
    model = PipelineModel.load(f"{tmp_path}/energy_model")
    archetypes_df = read_table(spark, small_data, "archetypes")
    predictions_df = annual_energy.predict(model, archetypes_df)
    assert_same_rows(
        *[
            tuples(df, "bldg_id", "predicted_kwh")
            for df in (predictions_df, original_df)
        ]
    )

    unseen_categories = {
        column: lit("never seen") for column in annual_energy.CATEGORICAL_COLUMNS
    }
    edge_cases_df = archetypes_df.withColumns(
        {**unseen_categories, "in_sqft": expr("IF(bldg_id % 2 = 0, 1e300, NULL)")}
    )
    assert all(
        np.isfinite(r.predicted_kwh)
        for r in annual_energy.predict(model, edge_cases_df).collect()
    )


def test_clusters_converge_and_are_no_worse_than_peak_hour_baseline(
    spark, data_dir, tmp_path
):
    hourly_kwh = defaultdict(lambda: np.zeros(24))
    for bldg_id, hour, kwh in query_duckdb(
        data_dir,
        "SELECT bldg_id, hour(ts), coalesce(sum(kwh), 0) FROM load_profiles GROUP BY ALL",
    ):
        hourly_kwh[bldg_id][hour] = kwh
    rows = sorted(
        learning.cluster_load_shapes(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row.bldg_id for row in rows] == sorted(
        b for b in hourly_kwh if hourly_kwh[b].sum() > 0
    )
    shapes = np.array([hourly_kwh[row.bldg_id] / row.total_kwh for row in rows])
    cluster_ids = np.array([row.cluster_no for row in rows])
    assert list(dict.fromkeys(cluster_ids)) == [1, 2, 3, 4]

    centroids = np.array([shapes[cluster_ids == n].mean(axis=0) for n in range(1, 5)])
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), cluster_ids - 1]
    assert assigned_distances == pytest.approx([row.distance for row in rows])
    assert (assigned_distances <= distances.min(axis=1) + 0.001).all()
    peak_bins = shapes.argmax(axis=1) // 6
    baseline_sse = sum(
        shapes[peak_bins == n].var(axis=0).sum() * sum(peak_bins == n)
        for n in set(peak_bins)
    )
    assert (assigned_distances**2).sum() <= baseline_sse + 1e-12
    stored_centroids = sorted(
        read_table(spark, tmp_path, "load_shape_centres").collect()
    )
    assert np.array([row.centre for row in stored_centroids]) == pytest.approx(
        centroids
    )


def test_clustering_separates_shapes_with_same_peak_hour(spark):
    readings = [
        (bldg_id, at(f"2018-01-01 {hour:02d}:00"), kwh)
        for bldg_id, second_peak in enumerate([1, 1, 9, 9])
        for hour, kwh in ((20, 3.0), (second_peak, 2.0), (12, None))
    ] + [(7, at("2018-01-01"), -1.0)]
    shapes_df = load_shapes.daily_shapes(make_df(spark, "load_profiles", readings))
    assignments = tuples(
        load_shapes.cluster_shapes(shapes_df), "bldg_id", "cluster_no", "distance"
    )
    assert assignments == [(0, 1, 0.0), (1, 1, 0.0), (2, 2, 0.0), (3, 2, 0.0)]


def brute_force_nnls_rmse(x: np.ndarray, y: np.ndarray) -> float:
    """Return the optimal non-negative least squares RMSE by trying every subset of columns."""
    best_rmse = np.sqrt((y**2).mean())
    for size in range(1, x.shape[1] + 1):
        for columns in combinations(range(x.shape[1]), size):
            weights = np.linalg.lstsq(x[:, columns], y)[0]
            if (weights >= 0).all():
                best_rmse = min(
                    best_rmse, np.sqrt(((x[:, columns] @ weights - y) ** 2).mean())
                )
    return best_rmse


@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 5))
@settings(deadline=None, database=None)
def test_non_negative_least_squares_finds_the_optimum(seed, n_rows, n_columns):
    rng = np.random.default_rng(seed)
    x = rng.integers(-2, 4, (n_rows, n_columns)).astype(float)
    y = rng.normal(size=n_rows)
    weights = non_negative_least_squares(x.T @ x, x.T @ y)
    assert (weights >= 0).all()
    assert np.sqrt(((x @ weights - y) ** 2).mean()) == pytest.approx(
        brute_force_nnls_rmse(x, y), abs=1e-7
    )


def test_solver_raises_on_non_convergence():
    with pytest.raises(ArithmeticError, match="converge"):
        non_negative_least_squares(np.eye(3), np.ones(3), steps_per_weight=0)


def test_archetype_mix_matches_brute_force_nnls(spark, data_dir):
    mean_kwh = defaultdict(dict)
    for ts, vintage, kwh in query_duckdb(
        data_dir,
        f"""SELECT ts, in_vintage, avg(kwh) FROM load_profiles JOIN ({ARCHETYPE_POOL}) USING (bldg_id)
        WHERE kwh IS NOT NULL AND in_vintage IS NOT NULL GROUP BY ALL""",
    ):
        mean_kwh[ts][vintage] = kwh
    vintages = sorted({vintage for values in mean_kwh.values() for vintage in values})
    series = defaultdict(list)
    for code, ts, kwh in query_duckdb(
        data_dir,
        """SELECT zip, ts, sum(kwh) FROM meter_readings
        WHERE zip IS NOT NULL AND kwh IS NOT NULL GROUP BY ALL""",
    ):
        if len(mean_kwh.get(ts, ())) == len(vintages):
            series[code].append([*[mean_kwh[ts][vintage] for vintage in vintages], kwh])

    result = sorted(learning.fit_archetype_mix(spark, data_dir).collect())
    assert [row[:2] for row in result] == [
        (c, v) for c in sorted(series) for v in vintages
    ]
    for code, periods in series.items():
        x = np.array(periods)[:, :-1]
        y = np.array(periods)[:, -1]
        rows = [row for row in result if row.zip == code]
        weights = np.array([row.mix_weight for row in rows])
        assert (weights >= 0).all()
        assert rows[0].n_periods == len(y)
        assert rows[0].rmse == pytest.approx(np.sqrt(((x @ weights - y) ** 2).mean()))
        assert rows[0].rmse == pytest.approx(brute_force_nnls_rmse(x, y))


def test_calibration_rejects_training_year_as_holdout(spark, small_data):
    with pytest.raises(ValueError, match="baseline"):
        learning.calibrate_zone_load(spark, small_data, holdout_year=2020)


@pytest.mark.parametrize("data", ["scrambled", "empty"])
@pytest.mark.parametrize(
    "job",
    [
        load.approx_load_quantiles,
        quality.approx_column_cardinality,
        learning.draw_uncertainty_bands,
        learning.fit_archetype_mix,
        learning.forecast_daily_load,
        learning.impute_foundation,
        learning.archetype_energy_model,
        learning.cluster_load_shapes,
    ],
)
def test_estimates_are_finite_on_scrambled_or_empty_tables(spark, tables, job, data):
    assert all(np.isfinite(row[-1]) for row in job(spark, tables(data)).collect())
