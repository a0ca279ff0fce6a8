"""Tests for parsing raw source files. All input lines, including malformed ones, are synthetic."""

import json
import os
from collections import defaultdict

import pytest

from parcelwatt.operators.summaries import BASE_COLUMNS
from parcelwatt.plans import homes, ingest, ingest_sql
from parcelwatt.sources import exports
from parcelwatt.sources.delimited import parse_zone_counties
from parcelwatt.sources.fixed_width import Field, to_spark_type, parse_fixed_width
from parcelwatt.sources.geojson import split_pages
from parcelwatt.sources.landing import read_landing_folder
from parcelwatt.sources.meter_files import parse_meter_groups, split_meter_lines
from parcelwatt.sources.simulations import read_archetypes, read_profiles
from parcelwatt.storage.parquet import read_table
from tests.exact_geometry import box, multi_polygon
from tests.support import (
    assert_matches_sql,
    at,
    make_landing_rows,
    query_duckdb,
    make_df,
    store,
    tuples,
)
from tests.village import format_detail_line


def make_landing_lines_df(spark, **files):
    rows = [
        row
        for name, lines in files.items()
        for row in make_landing_rows(name, "", "2024-01-01", lines)
    ]
    return make_df(spark, "landing_lines", rows)


def parse_field_values(spark, field, lines):
    records = parse_fixed_width(
        make_landing_lines_df(spark, f=lines), [field], ["line_text"]
    )
    return {text: value for value, text in records.collect()}


@pytest.mark.parametrize(
    ("name", "datatype", "expected"),
    [
        ("count", "int(4)", "smallint"),
        ("count", "int(5)", "int"),
        ("count", "int(9)", "int"),
        ("count", "int(10)", "bigint"),
        ("prop_val_yr", "numeric(5)", "smallint"),
        ("acres", "numeric(20)", "double"),
        ("zip", "char(5)", "string"),
    ],
)
def test_declared_types_map_to_spark_types(name, datatype, expected):
    assert to_spark_type(name, datatype) == expected


def test_optional_fields_are_identified_by_name():
    names = [
        "hs_exempt",
        "py_owner_id",
        "eco_exempt",
        "so_exempt",
        "appraised_val",
        "FLAG",
    ]
    assert [name for name in names if not exports.is_optional(name)] == names[2:]


def test_integers_are_parsed_strictly(spark):
    expected = {
        "00012": 12,
        "\t+7 \t": 7,
        "-3.9": -3,
        "32767": 32767,
        "32768": None,
        "1e3": None,
        ".5": None,
        "5.": None,
        "1 2": None,
        "٣": None,
        "12 ": None,
        "00000-123": None,
    }
    assert (
        parse_field_values(spark, Field("n", 1, 10, "smallint"), expected) == expected
    )


def test_amount_repair_strips_minus_inside_zero_padding(spark):
    expected = {
        "00000-123": 123.0,
        "-0012.50": -12.5,
        "NaN": None,
        "1d": None,
        "0-5": None,
    }
    assert (
        parse_field_values(
            spark, Field("v", 1, 10, "double", repair_amount=True), expected
        )
        == expected
    )


def test_string_fields_use_character_offsets_and_are_not_coerced(spark):
    expected = {
        "abNA  x": "NA",
        "éé08\t x": "08",
        "🏠.ñu": "ñu",
        "ab": None,
        "ab \t  x": None,
    }
    assert (
        parse_field_values(
            spark, Field("odd.name", 3, 6, "string"), [*expected, "", " \t "]
        )
        == expected
    )


def test_zone_counties_are_parsed_with_per_file_headers(spark):
    lines = make_landing_lines_df(
        spark,
        a=[
            "GEOID_ZCTA5_20|X|NAMELSAD_COUNTY_20",
            "1203||Elm",
            "||Elm",
            "123456||Elm",
            "7 ||Elm",
            "8",
        ],
        b=["NAMELSAD_COUNTY_20|GEOID_ZCTA5_20", "Oak |78701"],
        c=["other|columns", "11111|Elm"],
    )
    assert set(tuples(parse_zone_counties(lines))) == {
        ("01203", "Elm"),
        ("00008", None),
        ("78701", "Oak "),
    }


def test_meter_lines_are_parsed_or_quarantined(spark):
    header = '"-12 kWh DateTime","-12 kWh Value"'
    valid = [
        '"2021-03-14 02:30:00","-1.5",E',
        "2020-02-29 00:00:07,n/a,",
        "2020-02-29 00:00:07",
    ]
    invalid = [
        header,
        "2021-02-29 00:00:00,1,",
        " 2021-01-01 00:00:00,1,",
        "2021-01-01 24:00:00,1,",
    ]
    lines = make_landing_lines_df(
        spark, a=[header, *valid, "", *invalid], b=["2021-01-01 00:00:00,1,"]
    )
    readings, rejected = split_meter_lines(lines)
    assert tuples(readings, "spid", "ts", "kwh") == [
        (12, at("2020-02-29 00:00:07"), None),
        (12, at("2020-02-29 00:00:07"), None),
        (12, at("2021-03-14 02:30:00"), -1.5),
    ]
    assert dict(tuples(rejected, "line_text", "problem")) == {
        **dict.fromkeys(invalid, "bad_time"),
        "2021-01-01 00:00:00,1,": "no_header",
    }


def test_meter_groups_use_last_valid_entry(spark):
    listing = [
        '"-1","Total 01203_RES (5) meters",1',
        '"-1","Total 01203_RES (1,204) meters",2',
        '"-1","Street lights",3',
        "-2,Total 78701_RES (7) meters",
        '"3","Total 78701_RES (7) meters",4',
        "",
    ]
    groups = parse_meter_groups(make_landing_lines_df(spark, groups=listing))
    assert tuples(groups) == [(1, "01203", 1204), (2, "78701", 7)]


def test_geojson_pages_are_parsed_or_quarantined(spark):
    ring = [[0, 0], [2, 0, 99], [2, 1], [0, 1], [0, 0]]
    geometries = [
        {"type": "Polygon", "coordinates": [ring]},
        {"coordinates": [[ring], [ring]], "type": "MultiPolygon"},
        None,
        {"type": "Polygon", "coordinates": [[[0, 0], [1], [0, None]]]},
        {"type": "Point", "coordinates": [0, 0]},
    ]
    features = [
        {
            "geometry": geometry,
            "properties": {"OBJECTID": n, "PROP_ID": "?", "situs_city": 'é"'},
        }
        for n, geometry in enumerate(geometries)
    ]
    valid = json.dumps({"features": features})
    invalid = {
        "cut": valid[:-1],
        "longer": valid + "x",
        "error": '{"error": 1}',
        "flat": '{"features": 1}',
    }
    pages = {"good": valid, "empty": '{"features": []}', **invalid}
    parsed, rejected = split_pages(
        make_landing_lines_df(spark, **{name: [text] for name, text in pages.items()})
    )
    rectangle = box(0, 0, 2, 1)
    expected_geoms = [rectangle, multi_polygon(rectangle, rectangle), None, None, None]
    assert tuples(
        parsed, "feature_no", "objectid", "prop_id", "situs_city", "geom"
    ) == [(n + 1, n, None, 'é"', geom) for n, geom in enumerate(expected_geoms)]
    assert {row.file_name for row in rejected.collect()} == set(invalid)


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "PROP").mkdir()
    for name in "ab":
        path = tmp_path / "PROP" / name
        path.write_bytes("".join(f"ñ{n}\r\n" for n in range(1, 401)).encode("latin-1"))
        os.utime(path, (86400, 86400))
    lines = read_landing_folder(
        spark, str(tmp_path), ["PROP", "IMP_DET"], "ISO-8859-1"
    ).collect()
    assert len(lines) == 800
    assert all(line.line_text == f"ñ{line.line_no}" for line in lines)
    assert {(line.feed, line.delivered_at) for line in lines} == {
        ("PROP", at("1970-01-02"))
    }


@pytest.mark.parametrize(
    "name", ["ingest_properties", "ingest_meter_files", "ingest_parcel_pages"]
)
def test_raw_file_ingest_matches_landing_table_ingest(
    spark, small_data, tmp_path, name
):
    lines_by_path = defaultdict(list)
    for feed, file_name, text in query_duckdb(
        small_data,
        "SELECT feed, file_name, line_text FROM landing_lines ORDER BY line_no",
    ):
        lines_by_path[tmp_path / "landing" / feed / file_name].append(text)
    for path, lines in lines_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    store(
        tmp_path,
        "export_layout",
        query_duckdb(small_data, "SELECT * FROM export_layout"),
    )
    result = getattr(ingest, name)(spark, str(tmp_path)).drop("file_name")
    sql = (
        f"SELECT {', '.join(result.columns)} FROM ({getattr(ingest_sql, name.upper())})"
    )
    assert_matches_sql(result, small_data, sql)


def test_ingest_creates_directories_and_overwrites_output(spark, small_data, tmp_path):
    output_dir = str(tmp_path / "new" / "catalog")
    counts = [
        ingest.ingest_details(spark, small_data, output_dir).count() for _ in range(2)
    ]
    assert counts == [read_table(spark, output_dir, "roll_details").count()] * 2


@pytest.mark.parametrize(
    "names",
    [("properties", "improvements", "details", "attributes"), ("export_resumable",)],
)
def test_ingested_catalog_summary_matches_export_summary(
    spark, data_dir, tmp_path, names
):
    for name in names:
        getattr(ingest, f"ingest_{name}")(spark, data_dir, str(tmp_path))
    summary = homes.single_family_summary(spark, str(tmp_path)).select(*BASE_COLUMNS)
    assert_matches_sql(summary, data_dir, ingest_sql.SUMMARY_FROM_EXPORT)


def test_non_utf8_file_requires_explicit_encoding(spark, tmp_path):
    (tmp_path / "landing" / "IMP_DET").mkdir(parents=True)
    line = format_detail_line(1, 10, 100, "1ST", 1990, 1234, "é ß°")
    (tmp_path / "landing" / "IMP_DET" / "details.txt").write_bytes(
        line.encode("latin-1")
    )
    records = ingest.ingest_details(spark, str(tmp_path), encoding="ISO-8859-1")
    assert tuples(records, "imprv_det_type_desc", "yr_built", "imprv_det_area") == [
        ("é ß°", 1990, 1234)
    ]
    with pytest.raises(Exception, match="details.txt is not UTF-8"):
        ingest.ingest_details(spark, str(tmp_path))


def test_simulation_readers_normalize_column_names(spark, tmp_path):
    schema = "timestamp timestamp_ntz, other int, `out.electricity.total.energy_consumption` double"
    for bldg_id in (7, 31):
        store(
            tmp_path / "profile_files",
            f"{bldg_id}-0",
            [(at("2018-03-11 02:15"), 0, 0.5)],
            schema,
        )
    assert set(tuples(read_profiles(spark, str(tmp_path)))) == {
        (bldg_id, at("2018-03-11 02:15"), 0.5) for bldg_id in (7, 31)
    }
    partition = tmp_path / "archetypes.parquet" / "state=TX"
    store(partition, "part", [(7, 900.0)], "bldg_id bigint, `in.sqft` double")
    archetype = read_archetypes(spark, str(tmp_path)).first()
    assert archetype.asDict() == {"bldg_id": 7, "in_sqft": 900.0, "in_state": "TX"}
