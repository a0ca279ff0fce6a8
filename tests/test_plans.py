"""Test physical query plans, scratch directory handling and the CLI."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest

from parcelwatt import cli, session
from parcelwatt.operators import meters, summaries
from parcelwatt.plans import homes, load, maps, matching
from parcelwatt.storage import folders
from parcelwatt.storage.parquet import read_table
from tests.support import at, query_duckdb, final_plan, make_df, tuples


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})


@pytest.mark.parametrize(
    "job",
    [
        homes.single_family_summary,
        maps.footprint_parcel_overlaps,
        maps.situs_zip_check,
        matching.candidate_count_distribution,
        matching.nearest_archetypes,
        load.daily_load_comparison,
    ],
)
def test_plan_avoids_cross_joins_row_udfs_and_single_partitions(
    spark, small_data, like_a_cluster, job
):
    plan = final_plan(job(spark, small_data))
    assert not re.findall("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


def test_summary_prunes_unused_tables_and_columns(spark, small_data):
    plan = final_plan(matching.vintage_mix(spark, small_data))
    assert "roll_attributes" not in plan
    assert "appraised_val" not in plan


def test_zip_filters_are_pushed_down(spark, small_data):
    assert "In(situs_zip, [78733,78741])" in final_plan(
        homes.cascade_select(spark, small_data)
    )
    assert "EqualTo(zip,78741)" in final_plan(
        load.meter_year_pivot(spark, small_data, zips="78741")
    )


def test_zone_peak_load_scans_readings_once(spark, small_data):
    assert final_plan(load.zone_peak_load(spark, small_data)).count("FileScan") == 1


def test_load_aggregation_bounds_partition_size_for_skewed_zip(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    readings = [
        ("A", at("1965-01-01") + timedelta(hours=4 * n), 1.0) for n in range(20_000)
    ]
    loads_df = meters.aggregate_zone_loads(
        make_df(spark, "zip string, ts timestamp_ntz, kwh double", readings)
    )
    partition_sizes = [
        n
        for _, n in loads_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2000
    assert "Aggregate" not in final_plan(loads_df).partition("Exchange")[2]


def test_comparison_scans_profiles_once_and_pushes_down_year_filter(spark, small_data):
    plan = final_plan(load.zone_load_comparison(spark, small_data))
    assert len(re.findall(r"FileScan.*load_profiles", plan)) == 1
    assert (
        "GreaterThanOrEqual(ts,2017-01-01" in plan and "LessThan(ts,2022-01-01" in plan
    )


def test_comparison_shuffles_metered_load_once(spark, small_data, like_a_cluster):
    plan = final_plan(load.zone_load_comparison(spark, small_data))
    assert plan[: plan.index("meter_readings")].count("Exchange hashpartitioning") == 1


def test_single_zip_study_filters_properties_before_ranking(
    spark, data_root, monkeypatch
):
    data_dir = str(data_root / "sf0.01")
    input_counts = []
    original_fn = summaries.first_records
    monkeypatch.setattr(
        summaries,
        "first_records",
        lambda df: input_counts.append(df.count()) or original_fn(df),
    )
    matching.home_match_keys(spark, data_dir, zips="78733")
    [(n_in_zip, n_total)] = query_duckdb(
        data_dir, "SELECT count_if(situs_zip = '78733'), count(*) FROM roll_properties"
    )
    assert n_in_zip <= input_counts[0] < 1.1 * n_in_zip < n_total / 2


def test_output_defaults_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    first_dir, second_dir = (
        folders.resolve_output_folder(spark, None) for _ in range(2)
    )
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.ensure_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_runs_job_with_parameters(spark, small_data, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "zip_home_summary",
            small_data,
            "--output-dir",
            str(tmp_path),
            "--set",
            "zips=['78733']",
        ]
    )
    assert "prop_id" in capsys.readouterr().out
    for folder, name in (
        (tmp_path, "home_summary"),
        (tmp_path / "results", "zip_home_summary"),
    ):
        assert set(tuples(read_table(spark, folder, name), "situs_zip")) == {("78733",)}
