"""Stateful jobs produce the same result after restarts, reruns and incremental loads."""

import contextlib
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from parcelwatt.plans import (
    homes,
    ingest,
    ingest_sql,
    load,
    load_sql,
    matching,
    refresh,
    report,
    streams,
    streams_sql,
    upserts,
    upserts_sql,
)
from parcelwatt.sources.simulations import ENERGY_COLUMN
from parcelwatt.storage import merge_table
from parcelwatt.storage.merge_table import MergeTable
from parcelwatt.storage.parquet import read_table, write_clustered
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    query_duckdb,
    make_df,
    store,
    tuples,
)
from tests.village import MONDAY, format_detail_line


class SimulatedFailure(Exception):
    pass


@contextlib.contextmanager
def stop_while_writing(fragment: str):
    """Inject and expect a failure on the first write to a path containing `fragment`, before its _SUCCESS marker."""
    original_write = DataFrameWriter.parquet

    def failing_write(writer, path, **options):
        if fragment not in path:
            return original_write(writer, path, **options)
        original_write(
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"),
            path,
        )
        raise SimulatedFailure(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", failing_write)
        with pytest.raises((SimulatedFailure, StreamingQueryException), match=fragment):
            yield


def link_dataset(source: str, target: Path, excluded_table: str) -> Path:
    target.mkdir()
    for table in Path(source).glob("*.parquet"):
        if table.stem != excluded_table:
            (target / table.name).symlink_to(table)
    return target


def split_deliveries(source: str, target_dir: Path, *feeds: str) -> list[str]:
    """Split the feeds' deliveries into two data directories, returned as [later deliveries, first delivery]."""
    lines = pq.read_table(
        f"{source}/landing_lines.parquet", filters=[("feed", "in", feeds)]
    )
    is_first = pc.equal(lines["delivered_at"], pc.min(lines["delivered_at"]))
    splits = {
        "later": lines.filter(pc.invert(is_first)),
        "first": lines.filter(is_first),
    }
    for name, split in splits.items():
        pq.write_table(
            split,
            link_dataset(source, target_dir / name, "landing_lines")
            / "landing_lines.parquet",
        )
    return [str(target_dir / name) for name in splits]


def part_file_mtimes(directory) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_export_load_resumes_without_data_loss_or_duplicates(
    spark, small_data, tmp_path
):
    def run_ingest():
        return ingest.ingest_export_resumable(
            spark, small_data, str(tmp_path), files_per_load=1
        )

    with stop_while_writing("roll_details.parquet/_ledger/load=2"):
        run_ingest()
    committed_mtimes = part_file_mtimes(tmp_path / "roll_details.parquet" / "load=1")
    assert_matches_sql(run_ingest(), small_data, ingest_sql.INGEST_EXPORT_RESUMABLE)
    mtimes_after_restart = part_file_mtimes(tmp_path)
    assert committed_mtimes.items() <= mtimes_after_restart.items()
    assert_matches_sql(run_ingest(), small_data, ingest_sql.INGEST_EXPORT_RESUMABLE)
    assert part_file_mtimes(tmp_path) == mtimes_after_restart
    details = read_table(spark, tmp_path, "roll_details").drop("load")
    assert_matches_sql(details, small_data, ingest_sql.DETAIL_RECORDS)


def test_single_file_loads_skip_already_ingested_files(spark, village, tmp_path):
    input_dir = link_dataset(village, tmp_path / "in put", "landing_lines")
    output_dir = tmp_path / "out"
    (input_dir / "landing" / "IMP_DET").mkdir(parents=True)

    def write_landing_file(file_no: int, content: bytes) -> None:
        (input_dir / "landing" / "IMP_DET" / f"part [{file_no}] 5%.txt").write_bytes(
            content
        )

    def run_ingest() -> list[tuple]:
        return tuples(
            ingest.ingest_export_resumable(
                spark, str(input_dir), str(output_dir), files_per_load=1
            ),
            "n_rows",
        )

    line = format_detail_line(1, 10, 100, "1ST", 1990, 900).encode()
    for file_no in range(3):
        write_landing_file(file_no, line)
    assert run_ingest() == [(1,)] * 3
    # Corrupt an ingested file so that the job fails if it rereads it.
    write_landing_file(0, b"\xff")
    write_landing_file(3, line)
    assert run_ingest() == [(1,)] * 4
    assert len(list(output_dir.glob("roll_details.parquet/load=*"))) == 4


def test_unassigned_profile_files_are_not_read(spark, village, tmp_path):
    input_dir = link_dataset(village, tmp_path / "in", "load_profiles")
    schema = f"timestamp timestamp_ntz, `{ENERGY_COLUMN}` double"
    for bldg_id in (1, 5):
        store(input_dir / "profile_files", f"{bldg_id}-0", [(MONDAY, 2)], schema)
    (input_dir / "profile_files" / "0-0.parquet").write_text("deliberately not Parquet")
    assert tuples(
        load.stage_profile_files(spark, str(input_dir)), "bldg_id", "n_readings"
    ) == [(1, 1), (3, 0), (5, 1)]
    assert tuples(
        load.zone_model_load(spark, str(input_dir)), "n_covered", "clean_kwh"
    ) == [(2, 4.0)]


def test_refresh_is_order_independent_idempotent_and_resumable(
    spark, village, tmp_path
):
    later_dir, first_dir = split_deliveries(
        village, tmp_path, "PROP", "IMP_INFO", "IMP_DET", "IMP_ATR"
    )
    output_dir = str(tmp_path / "out")
    with stop_while_writing("supplements/roll_attributes"):
        refresh.refresh_load_study(spark, village, output_dir, deliveries_dir=later_dir)
    floors = [
        tuples(homes.building_floor_summary(spark, path))
        for path in (village, f"{output_dir}/catalog")
    ]
    assert floors[0] == floors[1]
    refresh.refresh_load_study(spark, village, output_dir, deliveries_dir=later_dir)
    with stop_while_writing("estimate/changes-"):
        refresh.refresh_load_study(spark, village, output_dir, deliveries_dir=first_dir)
    result = tuples(refresh.refresh_load_study(spark, village, output_dir))
    mtimes = part_file_mtimes(output_dir)
    assert [row[1:] for row in result] == [
        (0, 1, 1, 0, 0, True, 0, 3, None, 20),
        (3, 3, 0, 0, 2, True, 3, 3, 30, 28),
    ]
    assert tuples(refresh.refresh_load_study(spark, village, output_dir)) == result
    assert part_file_mtimes(output_dir) == mtimes


def test_profile_staging_resumes(spark, small_data, tmp_path):
    with stop_while_writing("_ledger/load=1"):
        load.stage_profile_files(spark, small_data, str(tmp_path))
    result = load.stage_profile_files(spark, small_data, str(tmp_path))
    assert_matches_sql(result, small_data, load_sql.STAGE_PROFILE_FILES)


def test_archetype_pool_reuses_only_committed_output(spark, small_data, tmp_path):
    with stop_while_writing("archetypes_TX"):
        matching.archetype_pool(spark, small_data, str(tmp_path))
    uncommitted_mtimes = part_file_mtimes(tmp_path)
    pool = tuples(matching.archetype_pool(spark, small_data, str(tmp_path)))
    assert part_file_mtimes(tmp_path) != uncommitted_mtimes
    assert (
        tuples(
            matching.archetype_pool(spark, str(tmp_path / "no input"), str(tmp_path))
        )
        == pool
    )


def test_study_reuses_completed_stages(spark, data_root, small_data, tmp_path):
    with stop_while_writing("load_comparison"):
        report.load_study_report(spark, small_data, str(tmp_path))
    mtimes = part_file_mtimes(tmp_path / "assignment.parquet") | part_file_mtimes(
        tmp_path / "footprint_links.parquet"
    )
    resumed = report.load_study_report(spark, small_data, str(tmp_path))
    assert mtimes and mtimes.items() <= part_file_mtimes(tmp_path).items()
    assert_same_rows(
        resumed.collect(), report.load_study_report(spark, small_data).collect()
    )
    with pytest.raises(ValueError, match="other settings"):
        report.load_study_report(spark, small_data, str(tmp_path), seed=1)
    with pytest.raises(ValueError, match="or inputs"):
        report.load_study_report(spark, str(data_root / "sf0.01"), str(tmp_path))


def test_study_fails_fast_on_missing_columns(spark, small_data, tmp_path):
    input_dir = store(
        link_dataset(small_data, tmp_path / "in", "parcels"),
        "parcels",
        [],
        "objectid bigint",
    )
    with pytest.raises(ValueError, match="parcels.prop_id, parcels.geom"):
        report.load_study_report(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("name", "feed", "stop_at"),
    [
        ("merge_detail_supplements", "IMP_DET", "/details/changes-"),
        ("refresh_floor_summary", "IMP_DET", "/details/changes-"),
        ("property_value_history", "PROP", "changes-"),
        ("property_value_history", "PROP", "_ledger"),
        ("merge_meter_files", "METER_CSV", "snapshot-"),
    ],
)
def test_upserts_are_order_independent_idempotent_and_resumable(
    spark, small_data, tmp_path, name, feed, stop_at
):
    job = getattr(upserts, name)
    output_dir = str(tmp_path / "out")
    later_dir, first_dir = split_deliveries(small_data, tmp_path, feed)
    with stop_while_writing(stop_at):
        job(spark, later_dir, output_dir)
    for input_dir in (later_dir, first_dir):
        job(spark, input_dir, output_dir)
    mtimes = part_file_mtimes(output_dir)
    assert_matches_sql(
        job(spark, small_data, output_dir),
        small_data,
        getattr(upserts_sql, name.upper()),
    )
    assert part_file_mtimes(output_dir) == mtimes


def test_parcel_pages_can_be_merged_in_any_order(spark, small_data, tmp_path):
    later_dir, first_dir = split_deliveries(small_data, tmp_path, "PARCEL_PAGE")
    for input_dir in (later_dir, first_dir, first_dir):
        mtimes = part_file_mtimes(tmp_path / "out")
        result = upserts.merge_parcel_pages(spark, input_dir, str(tmp_path / "out"))
    assert part_file_mtimes(tmp_path / "out") == mtimes
    assert tuples(result) == tuples(upserts.merge_parcel_pages(spark, small_data))


def test_invalid_details_are_quarantined_once(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.01")
    for _ in range(2):
        upserts.merge_detail_supplements(spark, input_dir, str(tmp_path))
    expected = query_duckdb(
        input_dir,
        f"""SELECT file_name, line_no FROM ({ingest_sql.DETAIL_RECORDS})
        WHERE prop_val_yr IS DISTINCT FROM 2023 OR prop_id + imprv_id + imprv_det_id IS NULL""",
    )
    quarantine = upserts.open_quarantined_details_table(spark, str(tmp_path)).read()
    assert expected
    assert_same_rows(tuples(quarantine, "file_name", "line_no"), expected)


@pytest.mark.parametrize(
    "name",
    [
        "stream_building_upserts",
        "stream_meter_daily_totals",
        "stream_meter_latest",
        "stream_meter_runs",
        "stream_load_residuals",
    ],
)
def test_streams_resume_exactly_once(spark, small_data, tmp_path, name):
    job = getattr(streams, name)
    sql = getattr(streams_sql, name.upper())
    with stop_while_writing("changes-00000002"):
        job(spark, small_data, str(tmp_path))

    # Inject a second failure after a micro-batch is written but before Spark commits it to the checkpoint.
    original_append = MergeTable.append

    def append_and_fail(table, changes, version=None):
        original_append(table, changes, version)
        raise SimulatedFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergeTable, "append", append_and_fail)
        job(spark, small_data, str(tmp_path))
    assert_matches_sql(job(spark, small_data, str(tmp_path)), small_data, sql)


def test_late_file_merges_runs_and_updates_daily_total(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")

    def ingest_readings(part, *readings):
        rows = [
            (1, zip_code, at(f"2020-01-{ts}"), 1.0, at("2020-03-01"))
            for zip_code, ts in readings
        ]
        store(input_dir, "meter_readings", rows, part=part)
        runs = streams.stream_meter_runs(spark, str(input_dir), output_dir)
        daily_totals = streams.stream_meter_daily_totals(
            spark, str(input_dir), output_dir
        )
        return set(tuples(runs, "n_readings", "gap_seconds")), tuples(
            daily_totals, "kwh"
        )

    assert ingest_readings("a", ("A", "01 00:00"), ("A", "01 12:00")) == (
        {(1, None), (1, 43200)},
        [(2.0,)],
    )
    assert ingest_readings("b", ("A", "01 06:00"), (None, "01 18:00:01")) == (
        {(3, None), (1, 21601)},
        [(3.0,)],
    )
    assert tuples(
        read_table(spark, f"{output_dir}/daily_totals", "quarantine"), "zip"
    ) == [(None,)]


def test_stream_rejects_modified_single_file_source(spark, tmp_path):
    reading = (1, "A", at("2020-01-01"), 1.0, at("2020-01-02"))
    output_dir = str(tmp_path / "out")
    streams.stream_meter_daily_totals(
        spark, store(tmp_path, "meter_readings", [reading]), output_dir
    )
    with pytest.raises(ValueError, match="has changed"):
        streams.stream_meter_daily_totals(
            spark, store(tmp_path, "meter_readings", [reading] * 2), output_dir
        )


def test_compaction_is_deferred_and_rewrites_only_changed_partitions(
    spark, tmp_path, monkeypatch
):
    def merge_rows(df):
        return df.groupBy("id").max("v").toDF("id", "v").filter("v != 99")

    monkeypatch.setattr(merge_table, "MAX_CHANGE_SETS", 3)
    table = MergeTable(spark, str(tmp_path), ["id"], merge_rows, "id DIV 10000")
    table.create(spark.range(50_001).selectExpr("id", "-abs(bigint(hash(id))) AS v"))
    for version in (1, 2, 3):
        assert [path.name for path in tmp_path.glob("snapshot-*")] == [
            "snapshot-00000000"
        ]
        table.upsert(
            make_df(spark, "id bigint, v bigint", [(0, version), (-version, 9)])
        )
        assert tuples(table.read().filter("id = 0")) == [(0, version)]
    assert [path.name for path in tmp_path.glob("snapshot-00000003/part=*")] == [
        "part=0"
    ]
    assert table.read().count() == 50_004

    # The value 99 is a tombstone; here it deletes the only row in its partition.
    table.upsert(make_df(spark, "id bigint, v bigint", [(50_000, 99)]))
    assert table.read().count() == 50_003
    replaced_partitions = {
        tmp_path / "snapshot-00000000" / f"part={part}" for part in (0, 5)
    }
    assert set(map(Path, table.superseded())) == replaced_partitions | set(
        tmp_path.glob("changes-*")
    )


def test_clustered_output_keeps_leading_zeros(spark, tmp_path):
    df = make_df(spark, "zip string, n int", [("01203", 1), ("1203", 2)])
    write_clustered(df, str(tmp_path), "by_zip", "zip")
    assert tuples(read_table(spark, tmp_path, "by_zip").filter("zip = '01203'")) == [
        ("01203", 1)
    ]
