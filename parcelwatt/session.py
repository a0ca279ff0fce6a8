"""Spark session configuration and helpers for running independent Spark actions concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance and housekeeping settings. They do not affect job results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Tables are small in local mode. Spark's defaults would leave most cores idle and spend much of the
# runtime rendering query plans, reloading classes for each session and minimizing GC pauses.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m",
}
# A hash table or a sort of this many narrow rows takes about 100 MB.
ROWS_PER_TASK = 1_000_000


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in single-process local mode."""
    return master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("parcelwatt")
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_full_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions needed to use every core."""
    return spark.sparkContext.defaultParallelism


def on_all_cores(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a DataFrame that is unique on ``key`` across all cores before an expensive per-row step.

    Spark sizes partitions by bytes and would otherwise process such a small table in a single task.
    """
    return rows.repartition(get_full_parallelism(rows.sparkSession), key)


def repartition_by_row_count(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition narrow rows by ``keys``, sizing the partition count for up to ``n_rows`` rows.

    Spark sizes tasks by compressed bytes and would otherwise assign many millions of rows to one task.
    """
    return rows.repartition(
        max(get_full_parallelism(rows.sparkSession), math.ceil(n_rows / ROWS_PER_TASK)),
        *keys,
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action concurrently for each of a few items to keep executors busy."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few independent Spark actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
