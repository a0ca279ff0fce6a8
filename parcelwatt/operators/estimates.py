"""Stored load estimates, with each ZIP's homes and load series in a single table.

A revision replaces all rows for its ZIPs in one commit, which keeps the two row types consistent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from parcelwatt.operators.joins import materialize_lookup, filter_by_keys, union_all

HOME_COLUMNS = ("zip", "prop_id", "area_bin", "selected_bldg_id")


def filter_contributing_homes(assignment: DataFrame) -> DataFrame:
    """Return the homes that contribute to a ZIP's load: those with a ZIP and an assigned archetype."""
    return assignment.dropna(subset=["zip", "selected_bldg_id"]).select(*HOME_COLUMNS)


def build_revision(
    revision: int, zips: DataFrame, homes: DataFrame, series: DataFrame
) -> DataFrame:
    """Build the replacement rows for ``zips``, with a marker row per ZIP in case it has no homes left."""
    return union_all([zips, homes, series]).withColumn("revision", lit(revision))


def last_revisions(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest revision for each ZIP.

    There are far fewer ZIPs than series rows, so the series are filtered with a semi join to a small lookup.
    """
    return filter_by_keys(
        rows,
        materialize_lookup(
            rows.groupBy("zip").agg(F.max("revision").alias("revision"))
        ),
    )


def extract_homes(estimate: DataFrame) -> DataFrame:
    return estimate.filter("prop_id IS NOT NULL").select(*HOME_COLUMNS)


def extract_load_series(estimate: DataFrame) -> DataFrame:
    return estimate.filter("ts IS NOT NULL").drop(*HOME_COLUMNS[1:], "revision")


def count_home_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each ZIP's homes before and after, and how many were added, removed or rematched."""
    old_homes, new_homes = (
        homes.select(
            "zip", "prop_id", struct("area_bin", "selected_bldg_id").alias(name)
        )
        for name, homes in (("old", before), ("new", after))
    )
    return (
        old_homes.join(new_homes, ["zip", "prop_id"], "full")
        .groupBy("zip")
        .agg(
            count("old").alias("homes_before"),
            count("new").alias("homes_after"),
            expr("count_if(old IS NULL) AS n_entered"),
            expr("count_if(new IS NULL) AS n_left"),
            expr("count_if(old != new) AS n_rematched"),
        )
        .withColumn("refreshed", expr("n_entered + n_left + n_rematched > 0"))
    )


def build_change_report(
    homes: DataFrame, series: DataFrame, estimate: DataFrame
) -> DataFrame:
    """Compare ``estimate`` with the previous ``homes`` and ``series``.

    Report the changes in homes, complete periods and total energy for each ZIP.
    """
    loads = union_all(
        [
            series.selectExpr("zip", "model_kwh AS old"),
            extract_load_series(estimate).selectExpr("zip", "model_kwh AS new"),
        ]
    )
    totals = loads.groupBy("zip").agg(
        count("old").alias("periods_before"),
        count("new").alias("periods_after"),
        F.sum("old").alias("kwh_before"),
        F.sum("new").alias("kwh_after"),
    )
    home_changes = count_home_changes(homes, extract_homes(estimate))
    return home_changes.join(totals, "zip", "left").fillna(
        0, ["periods_before", "periods_after"]
    )
