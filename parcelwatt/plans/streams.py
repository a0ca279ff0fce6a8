"""Streaming jobs. Each processes all available data, stops, and returns its output table.

A later run with the same ``output_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.defaults import ROLL_YEAR
from parcelwatt.operators.profiles import daily_model
from parcelwatt.sources.catalog import read_roll_table
from parcelwatt.sources.exports import IMPROVEMENTS, load_export_layouts
from parcelwatt.storage.folders import claim_folder, resolve_output_folder
from parcelwatt.storage.parquet import read_or_build_table
from parcelwatt.streaming import buildings, meters
from parcelwatt.streaming.sink import TableSink
from parcelwatt.streaming.source import stream_table
from parcelwatt.study import Study


def stream_building_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
) -> DataFrame:
    """Upsert a stream of supplement lines into the stored building table.

    Each building takes the values of its latest line, even if lines arrive out of order. Lines
    with missing ids or the wrong year are quarantined.
    """
    layouts = load_export_layouts(spark, data_dir, [IMPROVEMENTS])
    sink = buildings.buildings_sink(
        f"{resolve_output_folder(spark, output_dir)}/buildings", layouts, year
    )
    certified = read_roll_table(spark, data_dir, "roll_improvements")
    sink.table(spark).create(buildings.initial_buildings(certified))
    table = sink.catch_up(stream_table(spark, data_dir, "landing_lines", sink.folder))
    return table.selectExpr(
        *buildings.BUILDING_COLUMNS, "n_changes", "delivered_at AS changed_at"
    )


def stream_meter_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily metered energy totals per ZIP, with no cutoff for late readings.

    Duplicate readings are summed. Readings without a ZIP or timestamp are quarantined.
    """
    sink = meters.daily_totals_sink(
        f"{resolve_output_folder(spark, output_dir)}/daily_totals"
    )
    return _stream_readings_to_sink(spark, data_dir, sink)


def stream_meter_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by meter group and timestamp, keeping the most recently received.

    Redeliveries and corrections replace the earlier reading instead of adding to it.
    """
    sink = meters.latest_readings_sink(
        f"{resolve_output_folder(spark, output_dir)}/latest_readings"
    )
    return _stream_readings_to_sink(spark, data_dir, sink)


def stream_meter_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each meter group's readings into contiguous runs to detect outages.

    A gap of more than six hours starts a new run; a late reading can fill the gap and merge the runs.
    """
    sink = meters.reading_runs_sink(
        f"{resolve_output_folder(spark, output_dir)}/meter_runs"
    )
    return _stream_readings_to_sink(spark, data_dir, sink)


def stream_load_residuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    low: float = 0.5,
    high: float = 2.0,
    **settings,
) -> DataFrame:
    """Flag days when a ZIP's ratio of metered to modelled energy is below ``low`` or above ``high``.

    The daily model is written before the stream first starts and reused by later runs.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/load_residuals"
    study = Study(spark, data_dir, **settings)
    claim_folder(spark, folder, study.fingerprint)
    model = read_or_build_table(
        spark, folder, "daily_model", lambda: daily_model(study.model)
    )
    return _stream_readings_to_sink(
        spark, data_dir, meters.residuals_sink(folder, model, low, high)
    )


def _stream_readings_to_sink(
    spark: SparkSession, data_dir: str, sink: TableSink
) -> DataFrame:
    return sink.catch_up(stream_table(spark, data_dir, "meter_readings", sink.folder))
