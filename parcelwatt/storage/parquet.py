"""Read and write Parquet tables at ``<folder>/<name>.parquet``, which may be a file or a directory."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.session import map_concurrently
from parcelwatt.storage.folders import exists


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Collection[str]
) -> dict[str, DataFrame]:
    """Open several tables concurrently, since each requires a file listing and a footer read."""
    tables = map_concurrently(
        spark, lambda name: read_table(spark, folder, name), names
    )
    return dict(zip(names, tables, strict=True))


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> None:
    """Overwrite ``path`` with ``df`` and write a ``_SUCCESS`` marker on completion."""
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(path, partitionBy=list(partition_by) or None)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a table in ``folder`` and read it back."""
    path = table_path(folder, name)
    write_parquet(df, path, partition_by)
    reader = df.sparkSession.read.schema(df.schema)
    if partition_by and not reader.parquet(path).inputFiles():
        # An empty partitioned write produces no files, so readers could not infer the schema.
        write_parquet(df.filter("false"), path)
    return reader.parquet(path)


def write_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write several tables concurrently and return them in argument order."""
    spark = next(iter(tables.values())).sparkSession
    return map_concurrently(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )


def write_clustered(df: DataFrame, folder: str, name: str, key: str) -> DataFrame:
    """Write ``df`` clustered by ``key``, so that a filter on it skips nearly all row groups.

    Unlike directory partitioning, this preserves the key's type (a ZIP keeps its leading zero), packs
    infrequent keys into shared files and splits a heavily skewed key across several.
    """
    return write_table(cluster_by_key(df, key), folder, name)


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.hint("rebalance", key).sortWithinPartitions(key)


def read_or_build_table(
    spark: SparkSession, folder: str, name: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table if a previous run completed it; rebuild it if it is missing or partially written."""
    if is_complete(spark, table_path(folder, name)):
        return read_table(spark, folder, name)
    return write_table(build_fn(), folder, name)
