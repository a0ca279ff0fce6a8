"""Streaming sinks for tables derived from meter readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from parcelwatt.operators import meters
from parcelwatt.storage.merge_table import partition_by_id_range, partition_by_month
from parcelwatt.streaming.sink import TableSink

_ZIP_DATE_KEY = ["zip", "load_date"]
_YEAR_PARTITION_EXPR = "year(load_date)"
_HAS_ZIP_AND_TS = "zip IS NOT NULL AND ts IS NOT NULL"


def daily_totals_sink(folder: str) -> TableSink:
    """Create a sink for reading counts and energy per ZIP and date, quarantining rows with a null ZIP or timestamp."""

    def sum_totals(totals_df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column) for column in ("n_readings", "n_late", "kwh")
        ]
        return totals_df.groupBy(_ZIP_DATE_KEY).agg(*sum_exprs)

    return TableSink(
        folder,
        _ZIP_DATE_KEY,
        _YEAR_PARTITION_EXPR,
        changes=lambda batch_df: meters.daily_totals(batch_df.filter(_HAS_ZIP_AND_TS)),
        fold=sum_totals,
        rejects=lambda batch_df: batch_df.filter(f"NOT ({_HAS_ZIP_AND_TS})"),
    )


def latest_readings_sink(folder: str) -> TableSink:
    """Create a sink that maintains the latest reading for each meter group and timestamp."""
    columns = ["spid", "ts", "zip", "kwh", "received_at"]
    return TableSink(
        folder,
        ["spid", "ts"],
        partition_by_month("ts"),
        changes=lambda batch_df: batch_df.filter("ts IS NOT NULL").select(columns),
        fold=meters.latest_readings,
    )


def reading_runs_sink(folder: str) -> TableSink:
    """Create a sink for each meter group's contiguous runs of readings. A late reading can merge two runs."""
    return TableSink(
        folder,
        ["spid"],
        partition_by_id_range("spid"),
        changes=meters.runs,
        fold=meters.join_runs,
    )


def residuals_sink(
    folder: str, daily_model_df: DataFrame, min_ratio: float, max_ratio: float
) -> TableSink:
    """Create a sink that compares metered and modelled energy per ZIP and date, flagging out-of-range ratios."""

    def aggregate_and_flag(daily_df: DataFrame) -> DataFrame:
        return (
            daily_df.groupBy(_ZIP_DATE_KEY)
            .agg(
                F.sum("metered_kwh").alias("metered_kwh"),
                F.max("model_kwh").alias("model_kwh"),
            )
            .withColumn("load_ratio", expr("metered_kwh / model_kwh"))
            .withColumn(
                "alert", ~F.round("load_ratio", 6).between(min_ratio, max_ratio)
            )
        )

    def compare_with_model(batch_df: DataFrame) -> DataFrame:
        daily_df = meters.daily_totals(
            batch_df.filter(f"{_HAS_ZIP_AND_TS} AND kwh IS NOT NULL")
        ).selectExpr(
            *_ZIP_DATE_KEY,
            "kwh AS metered_kwh",
            "month(load_date) AS month_no",
            "day(load_date) AS day_no",
        )
        return aggregate_and_flag(
            daily_df.join(
                daily_model_df.filter("model_kwh > 0"), ["zip", "month_no", "day_no"]
            )
        )

    return TableSink(
        folder,
        _ZIP_DATE_KEY,
        _YEAR_PARTITION_EXPR,
        changes=compare_with_model,
        fold=aggregate_and_flag,
    )
