"""Incremental upserts of supplements and revised files into stored tables.

Each job maintains a ``MergeTable`` in ``output_dir``. The first run initializes it from the input table;
every run then applies the unprocessed files in ``data_dir``, and writes nothing if there are none.
Inputs are never modified. ``encoding`` is the character encoding of the raw files.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, trunc

from parcelwatt.defaults import ENCODING, ROLL_YEAR
from parcelwatt.functions.geometry import BOUNDS
from parcelwatt.operators import supplements
from parcelwatt.operators.roll import first_records
from parcelwatt.operators.spatial import with_measures
from parcelwatt.operators.summaries import floor_summary
from parcelwatt.operators.supplements import (
    mark_as_inserted,
    mark_as_kept,
    get_latest_records,
    split_changes,
)
from parcelwatt.session import run_concurrently
from parcelwatt.sources.catalog import read_roll_table
from parcelwatt.sources.exports import (
    DETAILS,
    PROPERTIES,
    Export,
    Feed,
    load_export_layouts,
)
from parcelwatt.sources.geojson import split_pages
from parcelwatt.sources.landing import (
    FILES_PER_LOAD,
    PROVENANCE_COLUMNS,
    list_delivered_files,
    read_lines,
)
from parcelwatt.sources.meter_files import split_meter_lines
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.ledger import Ledger
from parcelwatt.storage.merge_table import (
    MergeTable,
    partition_by_id_range,
    partition_by_month,
)
from parcelwatt.storage.parquet import read_table

_PAGE_RECENCY = ("delivered_at", "file_name", "feature_no")
_FILE_RECENCY = ("delivered_at", "file_name")


def _open_upsert_table(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    recency: Sequence[str],
    partitioning: str,
) -> MergeTable:
    return MergeTable(
        spark,
        path,
        keys,
        lambda df: supplements.resolve_upserts(df, keys, recency),
        partitioning,
    )


def open_details_table(spark: SparkSession, folder: str) -> MergeTable:
    return _open_upsert_table(
        spark,
        f"{folder}/details",
        ["imprv_det_id"],
        PROVENANCE_COLUMNS,
        partition_by_id_range("imprv_det_id"),
    )


def open_parcels_table(spark: SparkSession, folder: str) -> MergeTable:
    return _open_upsert_table(
        spark,
        f"{folder}/parcels",
        ["objectid"],
        _PAGE_RECENCY,
        partition_by_id_range("objectid"),
    )


def open_meter_series_table(spark: SparkSession, folder: str) -> MergeTable:
    return _open_upsert_table(
        spark,
        f"{folder}/meter_series",
        ["spid", "ts"],
        _FILE_RECENCY,
        partition_by_month("ts"),
    )


def open_value_history_table(spark: SparkSession, folder: str) -> MergeTable:
    return MergeTable(
        spark,
        f"{folder}/value_history",
        ["prop_id"],
        supplements.value_versions,
        partition_by_id_range("prop_id"),
    )


def open_floor_summary_table(spark: SparkSession, folder: str) -> MergeTable:
    def get_latest_revisions(df: DataFrame) -> DataFrame:
        return get_latest_records(df, ["imprv_id"], ["revision"]).filter("NOT removed")

    return MergeTable(
        spark,
        f"{folder}/floor_summary",
        ["imprv_id"],
        get_latest_revisions,
        partition_by_id_range("imprv_id"),
    )


def open_quarantined_details_table(spark: SparkSession, folder: str) -> MergeTable:
    path = f"{folder}/quarantined_details"
    return MergeTable(
        spark,
        path,
        PROVENANCE_COLUMNS,
        lambda df: df.distinct(),
        partition_by_month("delivered_at"),
    )


def _apply_new_files(
    table: MergeTable,
    data_dir: str,
    feed_name: str,
    process_batch: Callable[[DataFrame], None],
    **read_options,
) -> None:
    """Call ``process_batch`` on the lines of files not yet applied to ``table``, then record them in the ledger.

    If the job stops between the two steps, the files are reapplied, which is idempotent.
    """

    def load_batch(batch_id: int, files: list[Row]) -> None:
        process_batch(
            read_lines(
                table.spark,
                data_dir,
                feed_name,
                files=[file.file_name for file in files],
                **read_options,
            )
        )

    Ledger(table.spark, table.path).work_off(
        list_delivered_files(table.spark, data_dir, feed_name),
        load_batch,
        FILES_PER_LOAD,
    )


def _split_records(
    lines: DataFrame, data_dir: str, feed: Feed, year: int
) -> tuple[DataFrame, DataFrame]:
    export = Export(lines, load_export_layouts(lines.sparkSession, data_dir, [feed]))
    return split_changes(export.parse(feed, PROVENANCE_COLUMNS), feed, year)


def _read_original_details(
    spark: SparkSession, data_dir: str, changes: DataFrame
) -> DataFrame:
    return mark_as_kept(
        read_roll_table(spark, data_dir, "roll_details").distinct(), changes
    )


def merge_detail_supplements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Upsert supplements into the stored details (floors and features), and quarantine invalid records.

    One row per detail: its latest supplement record, or the original if it has none. ``outcome`` is
    'kept', 'updated' or 'inserted'; nothing is deleted.
    """
    folder = resolve_output_folder(spark, output_dir)
    details = open_details_table(spark, folder)

    def process_batch(lines: DataFrame) -> None:
        valid, rejected = _split_records(lines, data_dir, DETAILS, year)
        changes = mark_as_inserted(valid)
        run_concurrently(
            spark,
            lambda: open_quarantined_details_table(spark, folder).append(rejected),
            lambda: details.create(_read_original_details(spark, data_dir, changes)),
        )
        details.upsert(changes)

    _apply_new_files(details, data_dir, DETAILS.name, process_batch, encoding=encoding)
    return details.read().drop(*PROVENANCE_COLUMNS)


def refresh_floor_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Update the stored floor summary from supplements, recomputing only affected buildings.

    A building is affected if a changed detail belongs or used to belong to it; it is then marked
    ``refreshed``, or removed if it has no floors left.
    """
    folder = resolve_output_folder(spark, output_dir)
    summary = open_floor_summary_table(spark, folder)
    # Keep a private copy of the details so that no other job can update them ahead of the summary.
    details = open_details_table(spark, f"{folder}/floor_summary_source")

    def process_batch(lines: DataFrame) -> None:
        changes = materialize(
            mark_as_inserted(_split_records(lines, data_dir, DETAILS, year)[0])
        )
        details.create(_read_original_details(spark, data_dir, changes))
        stored_details = details.read()
        summary.create(
            floor_summary(stored_details).selectExpr(
                "*", "false AS removed", "0 AS revision"
            )
        )

        merged_details = details.merge(stored_details, changes)
        affected_ids = materialize(
            supplements.find_affected_buildings(stored_details, merged_details, changes)
        )
        summary_changes = supplements.compute_floor_summary_changes(
            merged_details, affected_ids
        )
        # Commit the summary first, so a rerun after a failure between the commits finds the same buildings.
        summary.upsert(
            summary_changes.withColumn("revision", lit(summary.version() + 1))
        )
        details.append(changes)

    _apply_new_files(summary, data_dir, DETAILS.name, process_batch, encoding=encoding)
    return (
        summary.read()
        .withColumn("refreshed", col("revision") > 0)
        .drop("removed", "revision")
    )


def property_value_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each property's appraised value, with validity intervals.

    Version 1 comes from the certified roll, if the property is on it. A delivery creates a new version
    only if it changes the value.
    """
    history = open_value_history_table(spark, resolve_output_folder(spark, output_dir))

    def process_batch(lines: DataFrame) -> None:
        certified = first_records(read_roll_table(spark, data_dir, "roll_properties"))
        history.create(history.fold(supplements.with_null_provenance(certified)))
        history.upsert(
            history.fold(_split_records(lines, data_dir, PROPERTIES, year)[0])
        )

    _apply_new_files(
        history, data_dir, PROPERTIES.name, process_batch, encoding=encoding
    )
    return (
        history.read()
        .filter("opens_version")
        .selectExpr(
            "prop_id",
            "version_no",
            "appraised_val",
            "delivered_at AS valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )


def merge_parcel_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert newly downloaded parcel pages, with all fields and geometries, into the stored parcels.

    The latest page containing a feature overwrites its entire row, nulls included. Invalid pages are
    skipped; ``ingest_parcel_pages`` lists them.
    """
    parcels = open_parcels_table(spark, resolve_output_folder(spark, output_dir))

    def process_batch(pages: DataFrame) -> None:
        changes = mark_as_inserted(
            with_measures(split_pages(pages)[0].filter("objectid IS NOT NULL"), *BOUNDS)
        )
        originals = with_measures(
            read_table(spark, data_dir, "parcels").distinct(), *BOUNDS
        )
        parcels.create(mark_as_kept(originals, changes))
        parcels.upsert(changes)

    _apply_new_files(parcels, data_dir, "PARCEL_PAGE", process_batch, numbered=False)
    return parcels.read().select(
        "objectid", "prop_id", "situs_zip", "situs_address", *BOUNDS, "outcome"
    )


def merge_meter_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Upsert revised and new meter files into the stored series, and report per meter group and month.

    Rows with the same group and timestamp are summed within the original table or within a single
    file. The latest file containing that key then overwrites the entry.
    """
    series = open_meter_series_table(spark, resolve_output_folder(spark, output_dir))

    def sum_readings(readings: DataFrame, *provenance_columns: str) -> DataFrame:
        return readings.groupBy("spid", "ts", *provenance_columns).agg(
            F.sum("kwh").alias("kwh")
        )

    def process_batch(lines: DataFrame) -> None:
        changes = mark_as_inserted(
            sum_readings(split_meter_lines(lines)[0], *_FILE_RECENCY)
        )
        originals = sum_readings(
            read_table(spark, data_dir, "meter_readings").filter("ts IS NOT NULL")
        )
        series.create(mark_as_kept(originals, changes))
        series.upsert(changes)

    _apply_new_files(series, data_dir, "METER_CSV", process_batch, encoding=encoding)
    return (
        series.read()
        .groupBy("spid", trunc(to_date("ts"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_entries"),
            expr("count_if(outcome = 'updated') AS n_updated"),
            expr("count_if(outcome = 'inserted') AS n_inserted"),
            F.sum("kwh").alias("kwh"),
        )
    )
