"""Read and write catalogs, which store the four tables of an appraisal roll in one folder.

The tables are either resolved snapshots, such as a certified roll, or delivered records with
provenance columns, as written by the ingest jobs. A snapshot catalog can also have ``supplements``:
records appended later, in loads that each cover all four tables. Opening any kind of catalog
resolves its records into the current state of the roll.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from parcelwatt.defaults import ENCODING, ROLL_YEAR
from parcelwatt.operators.roll import Roll, RollTables
from parcelwatt.operators.supplements import (
    resolve_restatements,
    split_changes,
    apply_restatement,
)
from parcelwatt.session import map_concurrently
from parcelwatt.sources.exports import FEEDS, Export, Feed
from parcelwatt.sources.landing import PROVENANCE_COLUMNS, list_delivered_files
from parcelwatt.storage.checkpoints import materialize_as_table
from parcelwatt.storage.ledger import Ledger, LedgerTable
from parcelwatt.storage.parquet import (
    read_table,
    read_or_build_table,
    table_path,
    write_parquet,
    write_tables,
)

ROLL_TABLES = tuple(feed.table for feed in FEEDS)


def open_catalog(spark: SparkSession, folder: str, year: int = ROLL_YEAR) -> Roll:
    """Read the roll in ``folder``, resolving delivered records to each property's latest for ``year``."""
    return Roll(RollTables(*read_roll_tables(spark, folder, ROLL_TABLES, year)))


def read_roll_tables(
    spark: SparkSession, folder: str, names: Sequence[str], year: int = ROLL_YEAR
) -> list[DataFrame]:
    """Read the named catalog tables, resolved as in ``open_catalog``. Other tables need not exist."""
    supplement_loads = _ledger(spark, folder).finished_loads()

    def read_resolved_table(name: str) -> DataFrame:
        feed = FEEDS[ROLL_TABLES.index(name)]
        ledger_table = LedgerTable(spark, table_path(folder, name))
        df = (
            ledger_table.read()
            if ledger_table.exists()
            else read_table(spark, folder, name)
        )
        if set(PROVENANCE_COLUMNS) <= set(df.columns):
            df = resolve_restatements(df, feed, year)
        if supplement_loads:
            restated_df = resolve_restatements(
                _read_loads(spark, folder, name, supplement_loads), feed, year
            )
            df = apply_restatement(df, materialize_as_table(restated_df), feed)
        return df

    return map_concurrently(spark, read_resolved_table, names)


def read_roll_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_roll_tables(spark, folder, [name])[0]


def read_inputs(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named input tables concurrently, resolving roll tables as in ``open_catalog``."""

    def read_input(name: str) -> DataFrame:
        return (read_roll_table if name in ROLL_TABLES else read_table)(
            spark, folder, name
        )

    return map_concurrently(spark, read_input, names)


def write_catalog(roll: Roll, folder: str) -> Roll:
    """Write a full or filtered roll as a catalog and return a roll backed by the written tables."""
    tables = dict(zip(ROLL_TABLES, roll.tables, strict=True))
    return Roll(RollTables(*write_tables(folder, **tables)))


def update_catalog(
    certified_roll: Roll,
    deliveries_dir: str,
    folder: str,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> Roll:
    """Load new export files into the catalog in ``folder``, initializing it from ``certified_roll`` if needed.

    Updates are append-only. All new files form one load, which is committed only once all four
    tables are written. Records with missing IDs or from another year are written to ``quarantine``.
    """
    spark = certified_roll.sources.properties.sparkSession
    base_dfs = dict(zip(ROLL_TABLES, certified_roll.tables, strict=True))
    map_concurrently(
        spark,
        lambda name: read_or_build_table(spark, folder, name, lambda: base_dfs[name]),
        ROLL_TABLES,
    )

    def load_files(load_id: int, files: list[Row]) -> None:
        export = Export.open(
            spark,
            deliveries_dir,
            encoding=encoding,
            files=[file.file_name for file in files],
        )

        def write_feed(feed: Feed) -> None:
            valid_df, rejected_df = split_changes(
                export.parse(feed, PROVENANCE_COLUMNS), feed, year
            )
            write_parquet(
                rejected_df, _load_path(folder, "quarantine", feed.table, load_id)
            )
            write_parquet(
                valid_df, _load_path(folder, "supplements", feed.table, load_id)
            )

        map_concurrently(spark, write_feed, FEEDS)

    _ledger(spark, folder).work_off(
        list_delivered_files(spark, deliveries_dir, *(feed.name for feed in FEEDS)),
        load_files,
    )
    return open_catalog(spark, folder, year)


def get_catalog_version(spark: SparkSession, folder: str) -> int:
    """Return the ID of the latest committed supplement load, or 0 if there is none."""
    return max(_ledger(spark, folder).finished_loads(), default=0)


def read_supplements(spark: SparkSession, folder: str) -> RollTables:
    """Read all supplement records with their provenance columns, including superseded records."""
    load_ids = _ledger(spark, folder).finished_loads()
    return RollTables(
        *map_concurrently(
            spark, lambda name: _read_loads(spark, folder, name, load_ids), ROLL_TABLES
        )
    )


def _read_loads(
    spark: SparkSession, folder: str, name: str, load_ids: Sequence[int]
) -> DataFrame:
    return spark.read.parquet(
        *(_load_path(folder, "supplements", name, load_id) for load_id in load_ids)
    )


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, f"{folder}/supplements")


def _load_path(folder: str, subfolder: str, name: str, load_id: int) -> str:
    return f"{table_path(f'{folder}/{subfolder}', name)}/load={load_id}"
