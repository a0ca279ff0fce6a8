"""Tests for revisions of the stored load estimate."""

from parcelwatt.plans.refresh import open_estimate_table
from tests.support import assert_same_rows, make_df, plan_metric_values

ESTIMATES_SCHEMA = "zip string, model_kwh double, revision int"


def test_revision_replaces_series_without_shuffle(spark, tmp_path, like_a_cluster):
    unchanged, replaced, revised, added = (
        [(zip_code, float(n), revision) for n in range(100)]
        for zip_code, revision in (("A", 0), ("B", 0), ("B", 1), ("C", 1))
    )
    estimate_table = open_estimate_table(spark, str(tmp_path))
    estimate_table.create(make_df(spark, ESTIMATES_SCHEMA, unchanged + replaced))
    estimate_table.append(make_df(spark, ESTIMATES_SCHEMA, revised + added), 1)
    assert (
        sum(
            plan_metric_values(
                estimate_table.read(), "Exchange", "shuffleRecordsWritten"
            )
        )
        == 0
    )
    assert_same_rows(estimate_table.read().collect(), unchanged + revised + added)
    estimate_table.compact()
    assert_same_rows(estimate_table.read().collect(), unchanged + revised + added)
