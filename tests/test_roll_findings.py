"""Tests for the appraisal roll's referential integrity checks, which use joins only for parent lookups."""

import re

import pytest

from parcelwatt.operators.roll import Roll, RollTables
from parcelwatt.operators.validation import roll_findings
from tests.support import assert_same_rows, final_plan, make_df

DETAILS_SCHEMA = "imprv_det_id bigint, imprv_id bigint, prop_id bigint, imprv_det_type_cd string, yr_built int"


@pytest.fixture
def roll(spark) -> Roll:
    details = [
        (100, 10, 1, "1ST", 1990),
        (101, 10, 2, "095", 0),
        (101, 10, 2, "095", 0),
    ]
    details += [(102, 19, 1, "1ST", 1990), (None, None, 1, "1ST", 1990)]
    tables = RollTables(
        make_df(spark, "prop_id bigint", zip([1, 1, 2, None])),
        make_df(
            spark,
            "imprv_id bigint, prop_id bigint",
            [(10, 1), (11, 9), (11, 9), (None, None)],
        ),
        make_df(spark, DETAILS_SCHEMA, details),
        make_df(
            spark,
            "imprv_det_id bigint",
            zip([100, 101, 101, 101, 109, 109, 109, None, None]),
        ),
    )
    return Roll(tables)


def test_findings_count_source_rows_and_null_keys_never_match(roll):
    expected = [
        ("repeated_property", 1, 2),
        ("property_without_building", 2, 1),
        ("property_without_building", None, 1),
        ("building_without_property", 11, 2),
        ("building_without_property", None, 1),
        ("building_without_floor", 11, 2),
        ("building_without_floor", None, 1),
        ("detail_without_building", 102, 1),
        ("detail_without_building", None, 1),
        ("detail_on_other_property", 101, 2),
        ("detail_without_year", 101, 2),
        ("attribute_without_detail", 109, 3),
        ("attribute_without_detail", None, 2),
    ]
    assert_same_rows(roll_findings(roll).collect(), expected)


def test_only_parent_lookups_use_joins(roll, like_a_cluster):
    assert sorted(re.findall(r"Join\S* \[(\w+)#", final_plan(roll_findings(roll)))) == [
        "imprv_id",
        "prop_id",
    ]
