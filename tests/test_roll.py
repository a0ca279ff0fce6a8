"""Tests for filtering and flattening the appraisal roll, with hand-computed expected results."""

import pytest

from parcelwatt.defaults import SINGLE_FAMILY
from parcelwatt.operators import summaries
from parcelwatt.operators.roll import Roll, RollTables
from parcelwatt.operators.validation import require_unique
from tests.support import make_df, tuples


def make_roll(spark, properties=(), buildings=(), details=(), attributes=()):
    """Build a Roll, adding the valuation year to every row and a record number to each property."""

    def with_year(rows):
        return [(*row[:2], 2023, *row[2:]) for row in rows]

    numbered_properties = [(rec_no, *row) for rec_no, row in enumerate(properties)]
    return Roll(
        RollTables(
            make_df(spark, "roll_properties", with_year(numbered_properties)),
            make_df(spark, "roll_improvements", with_year(buildings)),
            make_df(spark, "roll_details", with_year(details)),
            make_df(spark, "roll_attributes", with_year(attributes)),
        )
    )


@pytest.fixture(scope="module")
def town(spark):
    return make_roll(
        spark,
        properties=[
            (1, "78701"),
            (2, "78702"),
            (2, "78701"),
            (3, "78701"),
            (4, "78701-1234"),
        ],
        buildings=[
            (10, 1, SINGLE_FAMILY),
            (10, 1, SINGLE_FAMILY),
            (11, 1, "SHOP"),
            (20, 2, SINGLE_FAMILY),
            (40, 4, SINGLE_FAMILY),
            (50, 5, SINGLE_FAMILY),
        ],
        details=[
            (100, 1, 10, "1ST", 1990, 800),
            (110, 1, 11, "1ST", 1990, 5000),
            (400, 1, 40, "1ST", 1990, 100),
            (101, 3, 10, "2ND", 1990, 300),
        ],
    )


def test_selection_without_filters_drops_unlinked_records(town):
    selected = town.select(None, [])
    assert tuples(selected.properties, "prop_id") == [(1,), (2,), (2,), (4,)]
    assert tuples(selected.improvements, "imprv_id") == [
        (10,),
        (10,),
        (11,),
        (20,),
        (40,),
    ]


def test_property_and_building_filters_apply_independently(town):
    selected = town.select("78701", SINGLE_FAMILY)
    assert tuples(selected.properties, "prop_id") == [(1,), (2,)]
    assert tuples(selected.details, "imprv_det_id") == [(100,), (400,)]
    assert selected.details.columns == town.details.columns


def test_chained_selection_matches_stepwise_selection(town):
    zip_roll = town.select(["78701"])
    chained, stepwise = (
        roll.select(building_types=SINGLE_FAMILY)
        for roll in (zip_roll, Roll(zip_roll.tables))
    )
    assert list(map(tuples, chained.tables)) == list(map(tuples, stepwise.tables))
    assert tuples(chained.details, "imprv_det_id") == [(100,)]


@pytest.mark.parametrize("zips", [78701, ["78701", 78702], {"78701": True}, 0])
def test_filters_must_be_strings(town, zips):
    with pytest.raises(ValueError, match="list of strings"):
        town.select(zips)


def test_summary_uses_the_first_record_within_the_selection(town):
    columns = "prop_id", "situs_zip", "main_area"
    assert tuples(summaries.home_summary(town), *columns) == [
        (1, "78701", 800),
        (2, "78702", None),
        (4, "78701-1234", 100),
    ]
    assert tuples(summaries.home_summary(town.select("78701")), *columns) == [
        (1, "78701", 800),
        (2, "78701", None),
    ]


@pytest.mark.parametrize("code", ["78701", "78701-1234"])
def test_zip_summary_matches_filtered_full_summary(town, code):
    expected = summaries.home_summary(town).filter(f"situs_zip = '{code}'")
    assert tuples(summaries.summarize_homes_in_zips(town, code)) == tuples(expected)


def test_floor_summary(spark):
    records = [
        (1, "1ST", 1990, 800),
        (1, "1ST", 2005, 200),
        (1, "2ND", 1990, 500),
        (1, "095", 1985, 1500),
        (1, "011", 1970, 90),
        (2, "ADDL", 0, 900),
        (2, "3RD", 2000, 400),
        (2, "1ST", None, None),
        (3, "095", None, 700),
        (4, "1st", 1990, 100),
        (4, "95", 1990, 100),
    ]
    details = make_roll(
        spark, details=[(n, 1, *record) for n, record in enumerate(records)]
    ).details
    columns = (
        "hvac_area",
        "floor_area_1st",
        "num_floors",
        "highest_floor",
        "main_area",
        "yr_built",
    )
    assert tuples(summaries.floor_summary(details), "imprv_id", *columns) == [
        (1, 1500, 1000, 2, "2ND", 1500, 1985),
        (2, 0, 0, 2, "ADDL", 1300, 0),
        (3, 700, 0, 0, None, 0, None),
    ]


def test_attribute_summary(spark):
    attributes_by_floor = {
        # Duplicate attributes are ambiguous even when equal, so the roof covering comes from the second floor.
        (1, 10, 800): [("Floor Factor", "1ST"), *[("Roof Covering", "METAL")] * 2],
        (2, 10, 900): [
            ("Floor Factor", "2ND"),
            ("Roof Covering", "TILE"),
            ("Foundation", "SLAB"),
        ],
        # Only the larger of two first floors is used.
        (3, 20, 800): [("Floor Factor", "1ST")],
        (4, 20, 200): [("Floor Factor", "1ST"), ("Foundation", "SLAB")],
        (5, 30, 500): [("Floor Factor", "ADDL"), ("Foundation", "SLAB")],
    }
    roll = make_roll(
        spark,
        details=[
            (detail_id, 1, imprv_id, "1ST", 1990, area)
            for detail_id, imprv_id, area in attributes_by_floor
        ],
        attributes=[
            (d, 1, b, *entry)
            for (d, b, _), entries in attributes_by_floor.items()
            for entry in entries
        ]
        + [(99, 1, 40, "Floor Factor", "1ST")],
    )
    assert tuples(
        summaries.summarize_attributes(roll), "imprv_id", "foundation", "roof_covering"
    ) == [
        (10, "SLAB", "TILE"),
        (20, None, None),
    ]


def test_summary_selects_largest_house_and_breaks_ties_by_lowest_id(spark):
    roll = make_roll(
        spark,
        properties=[(1, None)],
        buildings=[(imprv_id, 1, SINGLE_FAMILY) for imprv_id in (9, 3, 7)],
        details=[(1, 1, 9, "1ST", 1990, 1500), (2, 1, 7, "1ST", 1990, 1500)],
    )
    assert tuples(summaries.home_summary(roll), "imprv_id") == [(7,)]


def test_duplicate_keys_are_reported(town):
    require_unique(town.properties, ["rec_no"])
    with pytest.raises(ValueError, match="'prop_id': 2"):
        require_unique(town.properties, ["prop_id"])
