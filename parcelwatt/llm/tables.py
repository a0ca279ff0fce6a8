"""Shared helpers for building document keys, materializing results, and joining them back to documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwatt.operators.joins import join_lookup
from parcelwatt.storage.folders import resolve_output_folder

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
MAX_BROADCAST_BYTES = 8 << 20
_BYTES_PER_KEY = 100
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def doc_key() -> Column:
    """Build a non-null join key of type ``DOC_KEY_TYPE``. Rows share a key only if both id and text match."""
    key_fields = col("doc_id").cast("bigint").alias("doc_id"), xxhash64(
        text_bytes()
    ).alias("text_hash")
    # Cast to the exact type of a stored key; otherwise Spark adds an extra shuffle when joining the two.
    return struct(*key_fields).cast(DOC_KEY_TYPE).alias("doc")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc`` key and its ``text`` as bytes."""
    return docs.select(doc_key(), text_bytes().alias("text"))


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``doc`` key and all input columns, nested in a ``row`` struct to avoid name collisions."""
    return docs.select(doc_key(), struct("*").alias("row"))


def join_on_doc_key(
    docs: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``keyed_rows(docs)`` to ``lookup_df``, which must have at most one row per ``doc``."""
    return join_lookup(keyed_rows(docs), lookup_df, "doc", how)


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[..., Iterator], schema: str, *args
) -> DataFrame:
    """Run ``func(batches, *args)`` on each partition; it must yield columns in ``schema`` order."""
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func((batch for batch in batches if batch.num_rows), *args):
            yield from pa.table(list(columns), schema=output_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a new Parquet table in shared storage so it survives executor loss."""
    spark = df.sparkSession
    path = resolve_output_folder(spark, None)
    with _eager_shuffle_cleanup(spark):
        df.write.option("parquet.enable.dictionary", "false").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute count or sum metrics in the same pass. Metrics are 0 for empty input."""
    observation = Observation()
    materialized_df = store(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, {name: observation.get.get(name) or 0 for name in metrics}


def materialize_lookup(df: DataFrame, value_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup table with ``value_bytes`` of values per key, adding a broadcast hint if it is small."""
    materialized_df, metrics = materialize_with_metrics(
        df, n_bytes=F.sum(lit(value_bytes) + _BYTES_PER_KEY)
    )
    return (
        broadcast(materialized_df)
        if metrics["n_bytes"] <= MAX_BROADCAST_BYTES
        else materialized_df.hint("merge")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a query ends instead of waiting for garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)
