"""Test jobs on the village dataset against manually computed rows and schemas."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.sql.types import StructType

from parcelwatt.cli import discover_jobs
from parcelwatt.functions.vocabulary import ROOF_MATERIALS
from parcelwatt.models.raking import rake
from parcelwatt.operators.match_rules import MatchRules
from parcelwatt.plans import ingest, load, matching, quality
from parcelwatt.storage.parquet import read_table
from tests.support import assert_same_rows, at, make_df, tuples
from tests.village import FEB, HOUSE, JAN, SATURDAY, A, B

# Job name -> (DDL schema of the columns to compare, expected rows).
EXPECTED = {
    "summary_from_export": (
        "prop_id long, prop_val_yr int, appraised_val long, num_floors int, main_area long, foundation string",
        [(1, 2023, 130, 1, 1700, "WOOD POST"), (8, 2023, 800, 1, 950, None)],
    ),
    "ingest_properties_all_fields": (
        "field_name string, column_pos int, type_name string, n_rows long, n_filled long",
        [
            ("prop_id", 1, "bigint", 6, 5),
            ("prop_val_yr", 2, "smallint", 6, 6),
            ("situs_zip", 3, "string", 6, 6),
            ("appraised_val", 4, "bigint", 6, 6),
            ("py_owner", 5, "string", 6, 1),
        ],
    ),
    "ingest_parcel_pages": (
        "feature_no int, objectid long, prop_id long",
        [(1, None, None), (2, 9, 7)],
    ),
    "store_selection": (
        "table_name string, n_rows long, n_properties long",
        [
            ("roll_properties", 6, 5),
            ("roll_improvements", 6, 5),
            ("roll_details", 6, 5),
            ("roll_attributes", 9, 3),
        ],
    ),
    "detail_attribute_table": (
        "imprv_det_id long, imprv_id long, imprv_det_area long, foundation string, roof_covering string",
        [
            (100, 10, 1500, "SLAB", "TILE"),
            (200, 20, 1999, "WOOD POST", None),
            (999, None, None, None, None),
        ],
    ),
    "building_hierarchy": (
        """prop_id long, imprv_id long, has_property boolean, situs_zip string, property_state_cd string,
           imprv_type_desc string, building_state_cd string, main_area long, yr_built int, foundation string""",
        [
            (1, 10, True, A, "A1", HOUSE, "A2", 1500, 1995, "SLAB"),
            (1, 11, True, A, "A1", "SHOP", "A2", None, None, None),
            (2, 20, True, A, "A1", HOUSE, "A2", 1999, 1999, "WOOD POST"),
            (3, 30, True, A, "A1", HOUSE, "A2", 6000, 2021, None),
            (4, 40, True, B, "A1", HOUSE, "A2", 800, 1950, None),
            (5, None, True, None, "C1", None, None, None, None, None),
            (6, 60, True, B, "A1", HOUSE, "A2", 900, 0, None),
            (9, 90, False, None, None, HOUSE, "A2", None, None, None),
            (None, 70, False, None, None, None, None, 100, 1980, None),
        ],
    ),
    "filter_homes": (
        "filter_name string, prop_id long",
        [
            ("on_street", 1),
            ("on_street", 4),
            ("typical_1990s", 1),
            ("typical_1990s", 2),
            ("new", 3),
            ("oversized", 3),
        ],
    ),
    "validate_export_lines": (
        "file_name string, line_no long, problem string",
        [
            ("p1", 3, "blank"),
            ("p1", 4, "bad_id"),
            ("p2", 3, "short"),
            ("p2", 3, "wrong_year"),
            ("i2", 2, "repeat"),
            ("a2", 2, "long"),
        ],
    ),
    "validate_roll": (
        "rule_name string, record_id long, n_rows long",
        [
            ("repeated_property", 1, 2),
            ("property_without_building", 5, 1),
            ("building_without_property", 90, 1),
            ("building_without_floor", 11, 1),
            ("building_without_floor", 90, 1),
            ("detail_without_building", 700, 1),
            ("detail_on_other_property", 301, 1),
            ("detail_without_year", 600, 1),
            ("attribute_without_detail", 999, 2),
        ],
    ),
    "catalog_domains": (
        "domain_name string, sort_pos long, domain_value string, n_rows long",
        [
            ("zip", 1, B, 3),
            ("zip", 2, A, 3),
            ("zip", 3, None, 1),
            ("building_type", 1, HOUSE, 7),
            ("building_type", 2, "SHOP", 1),
            ("detail_type", 1, "Floor", 6),
            ("detail_type", 2, "floor", 1),
            ("foundation", 1, "SLAB", 1),
            ("foundation", 2, "WOOD POST", 1),
            ("foundation", 3, None, 2),
            ("roof", 1, "METAL", 1),
            ("roof", 2, "TILE", 2),
        ],
    ),
    "duplicate_key_counts": (
        "table_name string, n_rows long, n_keys long, surplus_rows long, repeated_keys long, max_rows long",
        [
            ("roll_properties", 7, 6, 1, 1, 2),
            ("roll_improvements", 8, 7, 1, 1, 2),
            ("roll_details", 7, 7, 0, 0, 1),
            ("roll_attributes", 9, 7, 2, 2, 2),
            ("parcels", 5, 4, 1, 1, 2),
            ("footprints", 0, 0, 0, 0, 0),
        ],
    ),
    "flag_repeated_roofs": (
        "prop_id long, occurrence long, imprv_attr_cd string, is_repeat boolean",
        [(1, 1, "TILE", False), (2, 1, "METAL", False), (2, 2, "TILE", True)],
    ),
    "ambiguous_attributes": (
        "imprv_det_id long, imprv_attr_desc string, n_rows long, n_codes long, codes string, conflicting boolean",
        [
            (200, "Roof Covering", 2, 2, "METAL|TILE", True),
            (999, "Foundation", 2, 0, "", False),
        ],
    ),
    "unmatched_homes": (
        "prop_id long, yr_built int, reason string",
        [(4, 1950, "no_candidate"), (6, 0, "no_year")],
    ),
    "candidate_sets": (
        "tier int, vintage string, area_bin string, foundation_type string, n_homes long, bldg_id long",
        [
            (1, "1990s", "1500-1999", "Slab", 1, 1),
            (1, "1990s", "1500-1999", "Slab", 1, 2),
            (3, "1990s", "1500-1999", "Ambient", 1, 5),
            (6, "2010s", None, None, 1, 3),
        ],
    ),
    "archetype_type_counts": (
        "in_city string, n_archetypes long, n_detached long, n_attached long, n_large long, n_schemes_differ long",
        [("TX, Austin", 4, 4, 0, 1, 1), ("TX, Waco", 1, 0, 1, 0, 0)],
    ),
    "candidate_varying_columns": (
        "first_bldg_id long, column_name string, n_archetypes long, n_values long",
        [(1, "in_roof_material", 2, 2), (1, "in_sqft", 2, 2)],
    ),
    "archetype_shares": (
        "zip string, bldg_id long, n_homes long, home_share double, share_rank long, cumulative_share double",
        [
            (A, 1, 1, 1 / 3, 1, 1 / 3),
            (A, 3, 1, 1 / 3, 2, 2 / 3),
            (A, 5, 1, 1 / 3, 3, 1.0),
        ],
    ),
    "vintage_mix": (
        "zip string, vintage string, n_homes long, n_after_2020 long, n_oversized long",
        [(A, "1990s", 2, 0, 0), (A, "2010s", 1, 1, 1), (B, "1950s", 1, 0, 0)],
    ),
    "spot_check_homes": (
        "n_candidates long, home_pos long, n_homes long, prop_id long, tier int, in_sqft double",
        [
            (0, 1, 1, 4, None, None),
            (1, 1, 2, 2, 3, 2000.0),
            (1, 2, 2, 3, 6, 4500.0),
            (2, 1, 1, 1, 1, 1600.0),
        ],
    ),
    "seasonal_load_shape": (
        "in_vintage string, is_weekend boolean, hour_no int, n_readings long, mean_kwh double, "
        "kwh_per_1000_sqft double",
        [
            ("1990s", False, 4, 4, 3.0, 4 / 5.5),
            ("1990s", True, 4, 2, 2.0, 4 / 3.6),
            ("1990s", False, 0, 3, 4.0, 12 / 5.5),
            ("2010s", False, 4, 1, 4.0, 4 / 4.5),
            ("2010s", True, 4, 1, 6.0, 6 / 4.5),
            ("2010s", False, 0, 1, 10.0, 10 / 4.5),
        ],
    ),
    "two_zone_comparison": (
        f"ts timestamp_ntz, metered_{A} double, model_{A} double, metered_{B} double, model_{B} double",
        [
            (at("1904-01-01 04:00"), 13.0, 6.0, 5.0, None),
            (at("1904-01-06 04:00"), 21.0, 10.0, None, None),
        ],
    ),
    "map_load_density": (
        "cell_x long, cell_y long, n_homes long, n_modelled long, annual_kwh double, peak_kwh double, "
        "peak_ts timestamp_ntz",
        [(768, 256, 2, 2, 10.0, 4.0, SATURDAY), (-256, -256, 1, 0, None, None, None)],
    ),
    "expected_zone_energy": (
        "zip string, n_homes long, n_left_out long, expected_kwh double, stddev_kwh double",
        [(A, 3, 0, 32.0, 2.0)],
    ),
    "rake_archetype_weights": (
        "zip string, vintage string, area_bin string, n_archetypes long, cell_weight double",
        [(A, "1990s", "1500-1999", 3, 2.0)],
    ),
    "calibrate_zone_load": (
        "n_train long, intercept double, slope double, n_test long, rmse_raw double, rmse_calibrated double",
        [(2, 1.0, 2.0, 1, 4.0, 3.0)],
    ),
    "property_value_history": (
        "prop_id long, version_no int, appraised_val long, valid_from timestamp_ntz, valid_to timestamp_ntz",
        [
            (1, 1, 100, None, at(FEB)),
            (1, 2, 130, at(FEB), None),
            (2, 1, 200, None, None),
            (3, 1, 300, None, None),
            (4, 1, None, None, None),
            (5, 1, 500, None, None),
            (6, 1, 600, None, None),
            (8, 1, 800, at(JAN), None),
        ],
    ),
    "merge_detail_supplements": (
        "imprv_det_id long, imprv_id long, imprv_det_area long, outcome string",
        [
            (100, 10, 1700, "updated"),
            (101, 10, 400, "inserted"),
            (600, 80, 950, "updated"),
            (200, 20, 1999, "kept"),
            (300, 30, 4000, "kept"),
            (301, 30, 2000, "kept"),
            (400, 40, 800, "kept"),
            (700, 70, 100, "kept"),
        ],
    ),
    "refresh_floor_summary": (
        "imprv_id long, main_area long, refreshed boolean",
        [
            (10, 2100, True),
            (80, 950, True),
            (20, 1999, False),
            (30, 6000, False),
            (40, 800, False),
            (70, 100, False),
        ],
    ),
    "merge_meter_files": (
        "spid long, month_start date, n_entries long, n_updated long, n_inserted long, kwh double",
        [
            (1, date(2017, 1, 1), 2, 0, 0, 33.0),
            (1, date(2018, 1, 1), 1, 0, 0, 14.0),
            (1, date(2021, 1, 1), 1, 0, 0, 10.0),
            (2, date(2017, 1, 1), 1, 0, 0, 5.0),
            (2, date(2017, 2, 1), 2, 1, 1, 10.0),
        ],
    ),
    "update_roll_catalog": (
        "prop_id long, outcome string, appraised_val long, main_area long, roof_covering string",
        [
            (1, "changed", 130, 1700, None),
            (2, "same", 200, 1999, None),
            (3, "changed", 300, 4000, None),
            (4, "same", None, 800, None),
            (6, "changed", 600, None, None),
            (8, "added", 800, 950, None),
        ],
    ),
    "refresh_load_study": (
        "zip string, homes_before long, n_entered long, n_rematched long, kwh_before double, kwh_after double",
        [(A, 3, 0, 2, 30.0, 28.0), (B, 0, 1, 0, None, 20.0)],
    ),
    "stream_building_upserts": (
        "imprv_id long, imprv_val long, n_changes long, changed_at timestamp_ntz",
        [
            (10, 222, 3, at(FEB)),
            (80, 888, 1, at(JAN)),
            *((n, 50, 0, None) for n in (11, 20, 30, 40, 60, 90)),
        ],
    ),
    "stream_meter_latest": (
        "spid long, kwh double, received_at timestamp_ntz",
        [
            (1, 1.0, at(FEB)),
            *(
                (*row, at(JAN))
                for row in [(1, 12.0), (1, 14.0), (1, 10.0), (2, 5.0), (2, 7.0)]
            ),
        ],
    ),
    "stream_load_residuals": (
        "load_date date, metered_kwh double, model_kwh double, alert boolean",
        [
            (date(2017, 1, 1), 12.0, 6.0, False),
            (date(2018, 1, 1), 14.0, 6.0, True),
            (date(2021, 1, 1), 10.0, 6.0, False),
            (date(2017, 1, 6), 21.0, 10.0, True),
        ],
    ),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, village):
    """Run and check the selected jobs concurrently, returning futures keyed by job name."""

    def assert_job_output(job_name: str) -> None:
        schema_ddl, expected_rows = EXPECTED[job_name]
        schema = StructType.fromDDL(schema_ddl)
        result_df = discover_jobs()[job_name](spark, village).select(schema.names)
        assert result_df.schema.simpleString() == schema.simpleString()
        assert_same_rows(result_df.collect(), expected_rows)

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job_by_hand
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job_name: pool.submit(assert_job_output, job_name) for job_name in job_names
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_by_hand(comparisons, name):
    comparisons[name].result()


def test_archetype_domains(spark, village):
    roofs_df = matching.archetype_domains(spark, village).filter(
        "domain_name = 'in_roof_material'"
    )
    assert tuples(roofs_df.drop("domain_name")) == [
        (1, "Tile, Clay or Ceramic", 1),
        (2, "Tile, Concrete", 1),
        (3, None, 3),
    ]


def test_raking_uniform_pool_gives_product_of_marginals(spark):
    small_bin, large_bin = "0-499", "4000+"
    homes = [
        (A, "1950s", small_bin),
        (A, "1950s", small_bin),
        (A, "1950s", large_bin),
        (A, "1990s", large_bin),
    ]
    archetypes = [
        (vintage, area_bin)
        for vintage in ("1950s", "1990s")
        for area_bin in (small_bin, large_bin)
    ]
    raked_df = rake(
        make_df(spark, "zip string, vintage string, area_bin string", homes),
        make_df(spark, "in_vintage string, in_geometry_floor_area string", archetypes),
    )
    assert (
        tuples(raked_df, "vintage", "cell_weight")
        == [("1950s", 1.5)] * 2 + [("1990s", 0.5)] * 2
    )


def test_custom_tiers_and_roof_codes_change_assignment(spark, village):
    roof_materials = ROOF_MATERIALS | {"TILE": "Tile, Clay or Ceramic"}
    rules = MatchRules(
        tiers=("R", "VF", "S"), roof_materials=roof_materials, merged_roofs={}
    )
    assignment_df = matching.assign_archetypes(spark, village, rules=rules)
    assert tuples(assignment_df, "prop_id", "tier", "n_candidates") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, None, 0),
        (4, 3, 4),
    ]
    assert tuples(assignment_df.filter("prop_id < 3"), "selected_bldg_id") == [
        (2,),
        (5,),
    ]
    with pytest.raises(ValueError, match="letters"):
        MatchRules(tiers=("VX",))


def test_compare_archetypes_reports_differing_columns_for_given_ids(spark, village):
    diff_df = matching.compare_archetypes(spark, village, bldg_ids=[1, 2, 4, 77])
    assert {name for (name,) in tuples(diff_df, "column_name")} == {
        "in_city",
        "in_geometry_building_type_height",
        "in_geometry_building_type_recs",
        "in_roof_material",
        "in_sqft",
    }
    sqft_df = diff_df.filter("column_name = 'in_sqft'").drop("column_name")
    assert tuples(sqft_df) == [(1, None, 1600.0), (2, None, 1900.0), (4, None, None)]


@pytest.mark.parametrize("zips", [A, [A, A], [A, B, "78701"]])
def test_two_zone_comparison_requires_two_distinct_zips(spark, village, zips):
    with pytest.raises(ValueError, match="two different"):
        load.two_zone_comparison(spark, village, zips=zips)


def test_jobs_write_expected_side_outputs(spark, village, tmp_path):
    def run_and_read_table(job, table_name: str):
        job(spark, village, str(tmp_path))
        return read_table(spark, tmp_path, table_name)

    lines_df = run_and_read_table(quality.validate_export_lines, "checked_lines")
    assert tuples(lines_df.groupBy("status").count()) == [
        ("quarantined", 5),
        ("sound", 14),
    ]
    assert tuples(
        run_and_read_table(ingest.ingest_parcel_pages, "quarantined_pages"), "file_name"
    ) == [("g2",)]
    assert tuples(
        run_and_read_table(ingest.ingest_meter_files, "quarantined_meter_lines"),
        "line_text",
    ) == [("soon,1,",)]
    columns = set(
        run_and_read_table(
            quality.summary_constant_columns, "informative_home_summary"
        ).columns
    )
    assert {"prop_val_yr", "foundation"} <= columns and not {
        "hvac_area",
        "roof_covering",
    } & columns
