"""Read and write GeoParquet to exchange geometries with GIS tools.

GeoParquet is Parquet with WKB columns and ``geo`` metadata in each file's footer. Spark's writer cannot
add that metadata, so each task writes its file with PyArrow, which needs access to the output directory.

Each write creates a new ``version-<n>`` directory, which supersedes earlier versions once complete.
Tools that have the old files open are unaffected, and interrupted writes are never read.
"""

import json
import sys
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from parcelwatt.storage.folders import (
    create_marker,
    list_numbered_entries,
    qualify_path,
)
from parcelwatt.storage.parquet import is_complete

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop file system URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}


def latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory to open in a GIS tool: the latest complete version, or ``path`` if unversioned."""
    version_paths = [
        _version_path(path, n) for n in list_numbered_entries(spark, path, "version-")
    ]
    latest_complete = next(
        (folder for folder in reversed(version_paths) if is_complete(spark, folder)),
        None,
    )
    if version_paths and not latest_complete:
        raise FileNotFoundError(f"No complete version of a table in {path}")
    return latest_complete or path


def read_geoparquet(
    spark: SparkSession, path: str, geometry_col: str = "geometry"
) -> DataFrame:
    """Read a GeoParquet table, renaming the WKB column ``geometry_col`` to ``geom`` as operators expect."""
    return spark.read.parquet(latest_version_path(spark, path)).withColumnRenamed(
        geometry_col, "geom"
    )


def write_geoparquet(
    df: DataFrame, path: str, geometry_cols: Sequence[str] = ("geom",)
) -> DataFrame:
    """Write ``df`` as a new version that supersedes any previous or partial output, and read it back.

    ``geometry_cols`` are WKB columns in longitude and latitude; the first is the primary column. Each task
    writes a hidden temporary file and renames it by partition ID, so retries do not create duplicates.
    """
    spark = df.sparkSession
    version_path = _version_path(
        path, max(list_numbered_entries(spark, path, "version-"), default=0) + 1
    )
    output_uri = to_arrow_uri(qualify_path(spark, version_path))
    geo_metadata = {
        "version": "1.0.0",
        "primary_column": geometry_cols[0],
        "columns": {
            name: {"encoding": "WKB", "geometry_types": []} for name in geometry_cols
        },
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            _write_file(
                chain([first], batches),
                first.schema,
                output_uri,
                TaskContext.get().partitionId(),
                geo_metadata,
            )
            yield pa.record_batch({"written": [True]})

    if not df.mapInArrow(write_partition, "written boolean").count():
        _write_file([], df.limit(0).toArrow().schema, output_uri, 0, geo_metadata)
    create_marker(spark, f"{version_path}/_SUCCESS")
    return spark.read.schema(df.schema).parquet(version_path)


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI. Raise ValueError if PyArrow does not support the file system."""
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        raise ValueError(
            f"GeoParquet cannot be written to {uri}; use one of {', '.join(ARROW_SCHEMES)}"
        )
    return f"{ARROW_SCHEMES[scheme]}:{rest}"


def _version_path(path: str, version: int) -> str:
    return f"{path}/version-{version:08d}"


def _write_file(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    output_uri: str,
    partition_id: int,
    geo_metadata: dict,
) -> None:
    fs, root = FileSystem.from_uri(output_uri)
    fs.create_dir(root)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    with pq.ParquetWriter(
        temp_path,
        schema.with_metadata({"geo": json.dumps(geo_metadata)}),
        filesystem=fs,
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    fs.move(temp_path, f"{root}/part-{partition_id:05d}.parquet")
