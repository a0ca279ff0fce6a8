"""Jobs that ingest raw text files into typed tables.

``encoding`` is the encoding of the raw files; a decoding error fails the job. Export records are written
with their delivery, file and line number, so that ``open_catalog`` can determine which are current.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from parcelwatt.defaults import ENCODING, ROLL_YEAR
from parcelwatt.functions.geometry import BOUNDS
from parcelwatt.operators.profiling import profile_completeness, union_with_labels
from parcelwatt.operators.spatial import with_measures
from parcelwatt.operators.summaries import home_summary
from parcelwatt.operators.supplements import build_restated_roll
from parcelwatt.session import map_concurrently
from parcelwatt.sources import exports
from parcelwatt.sources.catalog import write_catalog
from parcelwatt.sources.exports import Export, Feed
from parcelwatt.sources.geojson import split_pages
from parcelwatt.sources.landing import (
    FILES_PER_LOAD,
    PROVENANCE_COLUMNS,
    list_delivered_files,
    read_lines,
)
from parcelwatt.sources.meter_files import split_meter_lines
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.ledger import LedgerTable
from parcelwatt.storage.parquet import table_path, write_table, write_tables


def ingest_properties(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest the property export, excluding its owner, agent and tax-detail fields.

    One row per non-blank line, duplicates included. The layout defines field names, positions and
    types; an empty, truncated or invalid numeric field is null and does not affect the rest of the row.
    """
    return _ingest_feed(spark, data_dir, output_dir, exports.PROPERTIES, encoding)


def ingest_improvements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest the building export, using the types defined in its layout.

    One row per non-blank line. In amounts, a minus sign inside the zero padding is dropped.
    """
    return _ingest_feed(spark, data_dir, output_dir, exports.IMPROVEMENTS, encoding)


def ingest_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest the building detail export (floors and other features).

    This feed has a fixed-width layout of 122 characters. Codes keep their leading zeros, numbers are
    truncated to integers, and malformed amounts are not repaired.
    """
    return _ingest_feed(spark, data_dir, output_dir, exports.DETAILS, encoding)


def ingest_attributes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest the building attribute export, using the types defined in its layout.

    One row per non-blank line. Codes remain strings, so 'NA' and '08' are preserved.
    """
    return _ingest_feed(spark, data_dir, output_dir, exports.ATTRIBUTES, encoding)


def _ingest_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    feed: Feed,
    encoding: str,
) -> DataFrame:
    records = Export.open(spark, data_dir, feed, encoding=encoding).parse(
        feed, PROVENANCE_COLUMNS
    )
    return write_table(
        records, resolve_output_folder(spark, output_dir), feed.table
    ).drop(*PROVENANCE_COLUMNS)


def ingest_properties_all_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest the property export with all fields, and report the completeness of each.

    One row per stored field, with its type and non-null count. Use it to decide which optional
    fields are worth keeping.
    """
    export = Export.open(
        spark, data_dir, exports.PROPERTIES, numbered=False, encoding=encoding
    )
    records = export.parse(exports.PROPERTIES, all_fields=True)
    stored_records = write_table(
        records, resolve_output_folder(spark, output_dir), "properties_all_fields"
    )
    return profile_completeness(stored_records).withColumnRenamed(
        "column_name", "field_name"
    )


def ingest_export_resumable(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_load: int = FILES_PER_LOAD,
    encoding: str = ENCODING,
) -> DataFrame:
    """Incrementally load export files into the catalog in ``output_dir``, and report counts per file.

    The job can be interrupted and rerun at any time, including after new files arrive. Files already
    loaded are skipped, and at most ``files_per_load`` files per feed are reprocessed after an interruption.
    """
    layouts = exports.load_export_layouts(spark, data_dir)
    catalog_dir = resolve_output_folder(spark, output_dir)

    def load_feed(feed: Feed) -> DataFrame:
        def parse_files(files: list[str]) -> DataFrame:
            lines = read_lines(
                spark, data_dir, feed.name, encoding=encoding, files=files
            )
            return Export(lines, layouts).parse(feed, PROVENANCE_COLUMNS)

        table = LedgerTable(spark, table_path(catalog_dir, feed.table))
        table.load(
            list_delivered_files(spark, data_dir, feed.name)
            .select("file_name")
            .distinct(),
            parse_files,
            files_per_load,
        )
        counts = (
            table.read()
            .groupBy("file_name")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("prop_id").alias("n_properties"),
                expr("count_if(prop_id IS NULL) AS n_without_id"),
            )
        )
        return table.finished_units().join(counts, "file_name", "left").fillna(0)

    reports = map_concurrently(spark, load_feed, exports.FEEDS)
    reports_by_feed = {
        feed.name: report for feed, report in zip(exports.FEEDS, reports, strict=True)
    }
    return union_with_labels(reports_by_feed, "feed").select(
        "file_name", "feed", "n_rows", "n_properties", "n_without_id"
    )


def summary_from_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Build and write a catalog and its home summary from the raw export files.

    Uses only each property's latest delivery, and only records of ``year`` with non-null IDs. The
    stored roll is not read.
    """
    folder = resolve_output_folder(spark, output_dir)
    roll = write_catalog(
        build_restated_roll(Export.open(spark, data_dir, encoding=encoding), year),
        folder,
    )
    return write_table(home_summary(roll, extended=False), folder, "home_summary")


def ingest_parcel_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the features of downloaded GeoJSON pages with WKB geometry; quarantine invalid pages.

    One row per feature and page, with its geometry type, point count and bounding box. Truncated
    pages and error responses are written to ``quarantined_pages``, so that they can be fetched again.
    """
    features, invalid_pages = split_pages(
        read_lines(spark, data_dir, "PARCEL_PAGE", numbered=False)
    )
    stored_features, _ = write_tables(
        resolve_output_folder(spark, output_dir),
        parcel_features=with_measures(features, "geom_type", "n_points", *BOUNDS),
        quarantined_pages=invalid_pages,
    )
    return stored_features.select(
        "file_name",
        "feature_no",
        "objectid",
        "prop_id",
        "situs_zip",
        "situs_address",
        "deed_acres",
        "geom_type",
        "n_points",
        *BOUNDS,
    )


def ingest_meter_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = ENCODING,
) -> DataFrame:
    """Ingest all meter CSV files into one time series table; quarantine malformed lines.

    One row per line with a valid timestamp; non-numeric values become null. All other lines, except
    blanks and headers, are written to ``quarantined_meter_lines``.
    """
    readings, invalid_lines = split_meter_lines(
        read_lines(spark, data_dir, "METER_CSV", encoding=encoding)
    )
    stored_readings, _ = write_tables(
        resolve_output_folder(spark, output_dir),
        meter_file_readings=readings,
        quarantined_meter_lines=invalid_lines,
    )
    return stored_readings.select("file_name", "spid", "ts", "reading_year", "kwh")
