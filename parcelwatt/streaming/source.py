"""Read a stored table as a streaming source."""

import math

from pyspark.sql import DataFrame, SparkSession

from parcelwatt.sources.schemas import SCHEMAS
from parcelwatt.storage.folders import (
    create_marker,
    is_folder,
    list_numbered_entries,
    fingerprint_paths,
)
from parcelwatt.storage.parquet import is_complete, table_path, write_parquet

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
MAX_ROWS_PER_REPLAY_FILE = 500_000


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    work_dir: str,
    n_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream a table with its declared schema, spreading its files over about ``n_batches`` micro-batches.

    A directory is read incrementally, so later runs pick up newly added files. A single file is
    replayed from a copy in ``work_dir`` that is split into several files. If the source file
    changes, its new rows cannot be identified, so resuming raises a ValueError.
    """
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    if not is_folder(spark, path):
        _require_unchanged_source(spark, path, work_dir)
        source_df = spark.read.schema(schema).parquet(path)
        path = table_path(work_dir, "replay")
        if not is_complete(spark, path):
            rows_per_file = min(
                MAX_ROWS_PER_REPLAY_FILE, math.ceil(source_df.count() / n_batches)
            )
            write_parquet(source_df, path, rows_per_file=rows_per_file)
    n_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    files_per_batch = min(MAX_FILES_PER_BATCH, max(1, round(n_files / n_batches)))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _require_unchanged_source(spark: SparkSession, path: str, work_dir: str) -> None:
    fingerprint = fingerprint_paths(spark, path)
    if set(list_numbered_entries(spark, work_dir, "_source-")) - {fingerprint}:
        raise ValueError(
            f"{path} has changed since {work_dir} began to read it; choose a new output folder, "
            "or deliver new rows as further files of a folder"
        )
    create_marker(spark, f"{work_dir}/_source-{fingerprint}")
