"""A synthetic dataset small enough to compute every job's expected output by hand.

Home 1 matches archetypes 1 and 2 on all join keys, and sampling selects 1. Home 2 has an ambiguous
roof and matches only 5. Home 3 has a floor record under property 1, and matches 3 by vintage alone.
Home 4 has no candidate archetype, home 6 has no year built, and property 5 has no building.
"""

from parcelwatt.defaults import ATTACHED, CITY, DETACHED
from parcelwatt.defaults import SINGLE_FAMILY as HOUSE
from parcelwatt.sources.schemas import SCHEMAS
from tests.exact_geometry import box
from tests.support import at, make_landing_rows, store

A, B = "78741", "78733"
MONDAY = at("2018-01-01 04:00")
SATURDAY = at("2018-01-06 04:00")
NEW_YEAR = at("2019-01-01 00:00")
JAN, FEB = "2024-01-01", "2024-02-01"

LAYOUTS = {
    "PROP": """prop_id int(12) 2, prop_val_yr numeric(5) 4, situs_zip char(5) 5, appraised_val int(15) 3,
               filler char(1) 1, py_owner char(1) 1""",
    "IMP_INFO": """prop_id int(12) 2, prop_val_yr numeric(5) 4, imprv_id int(12) 2, imprv_type_desc char(14) 14,
                   imprv_state_cd char(2) 2, imprv_homesite char(1) 1, imprv_homesite_pct numeric(3) 3,
                   imprv_val int(14) 3""",
    "IMP_ATR": """prop_id int(12) 2, prop_val_yr numeric(5) 4, imprv_id int(12) 2, imprv_det_id int(12) 3,
                  imprv_attr_desc char(13) 13, imprv_attr_cd char(10) 10""",
}


def format_detail_line(
    prop_id, imprv_id, det_id, type_code, year, area, description="Floor"
) -> str:
    return f"{prop_id:012}2023{imprv_id:012}{det_id:012}{type_code:10}{description:35}{year:4}{year:4}{area:15}{0:14}"


def write_village(folder) -> str:
    _write_roll(folder)
    _write_deliveries(folder)
    _write_load_tables(folder)
    parcels = [
        (1, box(0, 0, 1, 1)),
        (1, box(2, 0, 3, 1)),
        (2, box(1, 0, 2, 1)),
        (4, box(-1, -1, 0, 0)),
        (3, None),
    ]
    store(folder, "parcels", [(n, *parcel) for n, parcel in enumerate(parcels)])
    return store(folder, "footprints", [])


def _write_roll(folder) -> None:
    def write_table(name: str, extra_columns: str, rows) -> None:
        store(
            folder,
            name,
            [(*row[:2], 2023, *row[2:]) for row in rows],
            SCHEMAS[name] + extra_columns,
        )

    write_table(
        "roll_properties",
        ", situs_street string, situs_street_suffix string, imprv_state_cd string, appraised_val bigint",
        [
            (1, 1, A, "ELM", "ST", "A1", 100),
            (2, 1, B, "OAK", "AVE", "B1", 150),
            (3, 2, A, "ELM", "st", "A1", 200),
            (4, 3, A, "ASH", None, "A1", 300),
            (5, 4, B, "FIR", "ST", "A1", None),
            (6, 5, None, None, None, "C1", 500),
            (7, 6, B, "FIR", "LN", "A1", 600),
        ],
    )
    buildings = [
        (10, 1, HOUSE),
        (11, 1, "SHOP"),
        *((10 * n, n, HOUSE) for n in (1, 2, 3, 4, 6, 9)),
    ]
    write_table(
        "roll_improvements",
        ", imprv_state_cd string, imprv_homesite string, imprv_homesite_pct double, imprv_val bigint",
        [(*building, "A2", "Y", 100.0, 50) for building in buildings],
    )
    write_table(
        "roll_details",
        ", imprv_det_type_desc string",
        [
            (100, 1, 10, "1ST", 1995, 1500, "Floor"),
            (200, 2, 20, "1ST", 1999, 1999, "Floor"),
            (300, 3, 30, "1ST", 2021, 4000, "Floor"),
            (301, 1, 30, "2ND", 2021, 2000, "floor"),
            (400, 4, 40, "1ST", 1950, 800, "Floor"),
            (600, 6, 60, "1ST", 0, 900, "Floor"),
            (700, 7, 70, "1ST", 1980, 100, "Floor"),
        ],
    )
    write_table(
        "roll_attributes",
        "",
        [
            (100, 1, 10, "Floor Factor", "1ST"),
            (100, 1, 10, "Foundation", "SLAB"),
            (100, 1, 10, "Roof Covering", "TILE"),
            (200, 2, 20, "Floor Factor", "1ST"),
            (200, 2, 20, "Foundation", "WOOD POST"),
            (200, 2, 20, "Roof Covering", "TILE"),
            (200, 2, 20, "Roof Covering", "METAL"),
            (999, 3, 30, "Foundation", None),
            (999, 3, 30, "Foundation", None),
        ],
    )


def _write_deliveries(folder) -> None:
    layout = []
    for feed, fields in LAYOUTS.items():
        end = 0
        for name, datatype, width in map(str.split, fields.split(",")):
            layout.append((feed, name, datatype, end + 1, end := end + int(width)))
    store(folder, "export_layout", layout)

    ground_floor = "01202310100Floor Factor 1ST       "
    january_details = [
        (1, 10, 100, "1ST", 1995, 1600),
        (1, 10, 101, "2ND", 1995, 400),
        (8, 80, 600, "1ST", 2022, 950),
    ]
    readings = [
        '"-2 kWh DateTime","-2 kWh Value"',
        "2017-02-01 04:00:00,9,",
        "2017-02-02 04:00:00,1,",
        "soon,1,",
    ]
    files = [
        (
            "p1",
            "PROP",
            JAN,
            [f"012023{A}100 x", f"082023{B}800  ", "", f"0x2023{A}111  "],
        ),
        ("p2", "PROP", FEB, [f"012023{A}120  ", f"012023{A}130  ", f"022022{A}999"]),
        (
            "i1",
            "IMP_INFO",
            JAN,
            [f"01202310{HOUSE}A2Y100111", f"08202380{HOUSE}A2Y100888"],
        ),
        ("i2", "IMP_INFO", FEB, [f"01202310{HOUSE}A2Y100222"] * 2),
        (
            "d1",
            "IMP_DET",
            JAN,
            [format_detail_line(*detail) for detail in january_details],
        ),
        ("d2", "IMP_DET", FEB, [format_detail_line(1, 10, 100, "1ST", 1995, 1700)]),
        ("a1", "IMP_ATR", JAN, [ground_floor, "01202310100Foundation   SLAB      "]),
        (
            "a2",
            "IMP_ATR",
            FEB,
            [ground_floor, "01202310100Foundation   WOOD POST and more"],
        ),
        ("m1", "METER_CSV", JAN, readings),
        (
            "g1",
            "PARCEL_PAGE",
            JAN,
            ['{"features": [3, {"properties": {"OBJECTID": 9, "PROP_ID": 7.0}}]}'],
        ),
        ("g2", "PARCEL_PAGE", JAN, ['{"features": [']),
    ]
    store(
        folder,
        "landing_lines",
        [line for file in files for line in make_landing_rows(*file)],
    )


def _write_load_tables(folder) -> None:
    store(
        folder,
        "archetypes",
        [
            (
                1,
                "TX",
                CITY,
                DETACHED,
                "1990s",
                "1",
                "1500-1999",
                "Slab",
                "Tile, Concrete",
                1600,
                DETACHED,
                None,
            ),
            (
                2,
                "TX",
                CITY,
                DETACHED,
                "1990s",
                "1",
                "1500-1999",
                "Slab",
                "Tile, Clay or Ceramic",
                1900,
                None,
                None,
            ),
            (
                3,
                "TX",
                CITY,
                DETACHED,
                "2010s",
                "1",
                "3000-3999",
                "Slab",
                None,
                4500,
                DETACHED,
                "2 Unit",
            ),
            (
                4,
                "TX",
                "TX, Waco",
                ATTACHED,
                "1990s",
                "1",
                "1500-1999",
                "Slab",
                None,
                None,
                ATTACHED,
                ATTACHED,
            ),
            (
                5,
                "TX",
                CITY,
                DETACHED,
                "1990s",
                "1",
                "1500-1999",
                "Ambient",
                None,
                2000,
                DETACHED,
                None,
            ),
        ],
        SCHEMAS["archetypes"]
        + ", in_geometry_building_type_recs string, in_geometry_building_type_acs string",
    )
    series = {1: (1, 2, 3), 2: (2, None, 8), 3: (4, 6, 10), 4: (8,), 5: (1, 2, 1)}
    timestamps = (MONDAY, SATURDAY, NEW_YEAR)
    store(
        folder,
        "load_profiles",
        [
            (n, *pair)
            for n in series
            for pair in zip(timestamps, series[n], strict=False)
        ],
    )
    readings = [
        (1, A, "2017-01-01", 12, JAN),
        (1, A, "2018-01-01", 14, JAN),
        (1, A, "2021-01-01", 10, JAN),
        (1, A, "2017-01-06", 1, FEB),
        (1, A, "2017-01-06", 20, JAN),
        (1, A, None, 99, JAN),
        (2, B, "2017-01-01", 5, JAN),
        (2, B, "2017-02-01", 7, JAN),
    ]
    rows = [
        (spid, code, day and at(f"{day} 04:00"), kwh, at(received))
        for spid, code, day, kwh, received in readings
    ]
    store(folder, "meter_readings", rows)
