"""Reliable checkpoints for DataFrames that are reused or computed iteratively."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from parcelwatt.storage.folders import resolve_output_folder, ensure_scratch_root
from parcelwatt.storage.parquet import write_table


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared scratch storage so the result survives executor loss."""
    ensure_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared scratch storage. Loops must call this once per iteration.

    A checkpoint retains Spark's size estimate, which each join squares. After a dozen iterations the
    estimate has millions of digits and query planning stalls. A Parquet table reports its actual size.
    """
    return write_table(rows, resolve_output_folder(rows.sparkSession, None), "rows")
