"""Readers for published building simulation output: archetypes and their load profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from parcelwatt.functions.text import quoted
from parcelwatt.operators.filters import filter_by_large_key_list
from parcelwatt.sources.schemas import SCHEMAS
from parcelwatt.storage.folders import exists, list_files, escape_glob_path
from parcelwatt.storage.parquet import read_table, table_path

# Published profile files are named by archetype ID. Only these two of their many columns are needed.
FILE_SUFFIX = "-0.parquet"
TIME_COLUMN = "timestamp"
ENERGY_COLUMN = "out.electricity.total.energy_consumption"


def read_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archetype table, normalizing column names such as ``in.sqft`` to ``in_sqft``.

    If the table is partitioned by ``state``, filters on ``in_state`` benefit from partition pruning.
    """
    df = read_table(spark, data_dir, "archetypes")
    df = df.toDF(*[column.replace(".", "_") for column in df.columns])
    if "state" in df.columns:
        return df.drop("in_state").withColumnRenamed("state", "in_state")
    return df


def profile_file_name(id_column: str) -> Column:
    return concat(col(id_column).cast("string"), lit(FILE_SUFFIX))


def has_profile_table(spark: SparkSession, data_dir: str) -> bool:
    return exists(spark, table_path(data_dir, "load_profiles"))


def list_profile_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ``bldg_id`` of each available profile. For raw profile files, only file names are read."""
    if has_profile_table(spark, data_dir):
        return read_profiles(spark, data_dir).select("bldg_id").distinct()
    return list_files(spark, f"{data_dir}/profile_files", f"*{FILE_SUFFIX}").select(
        _bldg_id_from_file_name()
    )


def _bldg_id_from_file_name() -> Column:
    return (
        substring_index("_metadata.file_name", "-", 1)
        .try_cast("bigint")
        .alias("bldg_id")
    )


def read_profiles(
    spark: SparkSession, data_dir: str, bldg_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``bldg_id``, ``ts`` and ``kwh`` for all or selected archetypes.

    Uses the ``load_profiles`` table if it exists, falling back to ``profile_files/``.
    """
    if not has_profile_table(spark, data_dir):
        return read_profile_files(spark, f"{data_dir}/profile_files", bldg_ids)
    df = read_table(spark, data_dir, "load_profiles")
    return df if bldg_ids is None else filter_by_large_key_list(df, "bldg_id", bldg_ids)


def read_profile_files(
    spark: SparkSession,
    folder: str,
    bldg_ids: Sequence[int] | None = None,
    energy_column: str = ENERGY_COLUMN,
) -> DataFrame:
    """Read profile files in long format, scanning only two columns and only the files for ``bldg_ids`` if given."""
    paths = [folder]
    if bldg_ids is not None:
        files_df = list_files(spark, folder, f"*{FILE_SUFFIX}").select(
            _bldg_id_from_file_name(), "_metadata.file_path"
        )
        paths = [
            escape_glob_path(uri)
            for _, uri in filter_by_large_key_list(
                files_df, "bldg_id", bldg_ids
            ).collect()
        ]
    if not paths:
        return spark.createDataFrame([], SCHEMAS["load_profiles"])
    return spark.read.parquet(*paths, pathGlobFilter=f"*{FILE_SUFFIX}").select(
        _bldg_id_from_file_name(),
        col(TIME_COLUMN).cast("timestamp_ntz").alias("ts"),
        col(quoted(energy_column)).cast("double").alias("kwh"),
    )
