"""Edge-case variants of a directory of tables: one randomly corrupted, and one with empty tables.

Corruption preserves only the table constraints: key columns are non-null, and rows that share a
primary key are exact duplicates. Other values get collisions, dangling references, nulls or negatives.
All corruption is synthetic and exists only for the tests.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (primary key columns, other non-null columns).
TABLE_CONSTRAINTS = {
    "roll_properties": (["rec_no"], ["prop_id", "prop_val_yr"]),
    "roll_improvements": (["imprv_id"], ["prop_id", "prop_val_yr"]),
    "roll_details": (["imprv_det_id"], ["imprv_id", "prop_id", "prop_val_yr"]),
    "roll_attributes": ([], ["imprv_det_id", "imprv_id", "prop_id", "prop_val_yr"]),
    "zip_zones": (["zip"], ["geom"]),
    "parcels": (["objectid"], []),
    "footprints": (["osmid", "element_type"], []),
    "archetypes": (["bldg_id"], ["in_state"]),
    "load_profiles": (["bldg_id", "ts"], []),
    "meter_readings": ([], ["spid", "received_at"]),
}
TABLES_WITHOUT_DUPLICATES = (
    "roll_properties",
    "zip_zones",
    "archetypes",
    "load_profiles",
)


def write_empty(source: Path, target: Path) -> None:
    for name in (*TABLE_CONSTRAINTS, "landing_lines"):
        pq.write_table(
            _read_table(source, name).slice(0, 0), target / f"{name}.parquet"
        )
    pq.write_table(
        _read_table(source, "export_layout"), target / "export_layout.parquet"
    )


def write_scrambled(source: Path, target: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for name in (*TABLE_CONSTRAINTS, "landing_lines", "export_layout"):
        table = _read_table(source, name)
        rows = table.to_pylist()
        if name == "landing_lines":
            _corrupt_lines(rows, rng)
        elif name in TABLE_CONSTRAINTS:
            key_columns, non_null_columns = TABLE_CONSTRAINTS[name]
            if key_columns:
                rows = list(
                    {tuple(row[c] for c in key_columns): row for row in rows}.values()
                )
            # A single missing reading makes a ZIP's modelled total null, so corrupt profiles at a lower rate.
            corruption_rate = 0.01 if name == "load_profiles" else 0.12
            _corrupt_values(rows, key_columns, non_null_columns, rng, corruption_rate)
            if name not in TABLES_WITHOUT_DUPLICATES:
                rows += rng.choices(rows, k=len(rows) // 15) + [rng.choice(rows)] * 40
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _read_table(data_dir: Path, name: str) -> pa.Table:
    return pq.read_table(data_dir / f"{name}.parquet")


def _corrupt_values(
    rows, key_columns, non_null_columns, rng: random.Random, corruption_rate: float
) -> None:
    for row in rows:
        for column, value in row.items():
            if column in key_columns or rng.random() > corruption_rate:
                continue
            choices = [
                rng.choice(rows)[column],
                rows[0][column],
                _perturb_value(value, rng),
            ]
            row[column] = rng.choice(
                choices if column in non_null_columns else [*choices, None]
            )


def _perturb_value(value, rng: random.Random):
    if isinstance(value, int | float):
        return rng.choice([-value, value * 0, value + 1])
    if isinstance(value, str):
        return rng.choice([value.lower(), value + " ", "", "é'\\" + value])
    if isinstance(value, bytes | list):
        return value[:-1]
    offsets = [
        timedelta(microseconds=1),
        timedelta(seconds=59),
        timedelta(hours=2),
        timedelta(days=-400),
    ]
    return value and value + rng.choice(offsets)


def _corrupt_lines(lines, rng: random.Random) -> None:
    for line in lines:
        if (
            line["feed"] in ("PARCEL_PAGE", "ZONE_COUNTY", "METER_GROUPS")
            or rng.random() > 0.3
        ):
            continue
        text = line["line_text"]
        other_text = rng.choice(
            [x["line_text"] for x in lines if x["feed"] == line["feed"]]
        )
        pos = rng.randrange(min(len(text), 125) + 1)
        noise_char = rng.choice("\t .-+é🏠x0")
        line["line_text"] = rng.choice(
            [
                text[:pos],
                other_text,
                text[:pos] + other_text[pos:],
                text[:pos] + noise_char + text[pos + 1 :],
            ]
        )
