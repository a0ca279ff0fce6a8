"""Schemas that define the required columns of each input table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SCHEMAS = {
    "export_layout": "feed string, field_name string, datatype string, start_pos int, end_pos int",
    "landing_lines": """
        file_name string, line_no bigint, feed string, delivered_at timestamp_ntz,
        line_text string""",
    "roll_properties": "rec_no bigint, prop_id bigint, prop_val_yr int, situs_zip string",
    "roll_improvements": "imprv_id bigint, prop_id bigint, prop_val_yr int, imprv_type_desc string",
    "roll_details": """
        imprv_det_id bigint, prop_id bigint, prop_val_yr int, imprv_id bigint,
        imprv_det_type_cd string, yr_built int, imprv_det_area bigint""",
    "roll_attributes": """
        imprv_det_id bigint, prop_id bigint, prop_val_yr int, imprv_id bigint,
        imprv_attr_desc string, imprv_attr_cd string""",
    "zip_zones": "zip string, geom binary",
    "parcels": "objectid bigint, prop_id bigint, geom binary",
    "footprints": """
        osmid bigint, element_type string, tags array<struct<k: string, v: string>>, geom binary""",
    "archetypes": """
        bldg_id bigint, in_state string, in_city string, in_geometry_building_type_height string,
        in_vintage string, in_geometry_stories string, in_geometry_floor_area string,
        in_geometry_foundation_type string, in_roof_material string, in_sqft double""",
    "load_profiles": "bldg_id bigint, ts timestamp_ntz, kwh double",
    "meter_readings": """
        spid bigint, zip string, ts timestamp_ntz, kwh double, received_at timestamp_ntz""",
}


def require_columns(tables: Mapping[str, DataFrame]) -> None:
    """Validate the input tables, raising a ValueError that lists all missing required columns."""
    missing_columns = [
        f"{name}.{column}"
        for name, df in tables.items()
        for column in StructType.fromDDL(SCHEMAS[name]).names
        if column not in df.columns
    ]
    if missing_columns:
        raise ValueError(f"Missing input columns: {', '.join(missing_columns)}")
