"""Parser for GeoJSON polygon feature collections, one document per line."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from parcelwatt.functions.geometry import polygons_to_wkb
from parcelwatt.functions.text import quoted

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class Property(NamedTuple):
    """A mapping from a feature property to its output column and type."""

    key: str
    column: str
    sql_type: str


_PARCEL_TEXT = (
    "geo_id",
    "situs_num",
    "situs_street_prefx",
    "situs_street",
    "situs_street_suffix",
    "situs_city",
    "situs_zip",
    "situs_address",
    "sub_dec",
    "entities",
    "legal_desc",
    "hyperlink",
)
PARCEL_PROPERTIES = (
    Property("OBJECTID", "objectid", "bigint"),
    Property("PROP_ID", "prop_id", "bigint"),
    *[Property(name, name, "string") for name in _PARCEL_TEXT],
    Property("deed_acres", "deed_acres", "double"),
    Property("SHAPE.STArea()", "shape_area", "double"),
    Property("SHAPE.STLength()", "shape_length", "double"),
)


def split_pages(
    pages_df: DataFrame, properties: Sequence[Property] = PARCEL_PROPERTIES
) -> tuple[DataFrame, DataFrame]:
    """Return the features parsed from valid pages (with WKB in ``geom``) and the malformed pages.

    A valid page is a single complete JSON object with an array of features. Each feature is parsed
    and each property is cast independently, so a type error nulls only the affected values.
    """
    feature_array = _extract_feature_json()
    exploded_df = pages_df.select(
        "delivered_at", "file_name", posexplode(feature_array)
    )
    features_df = exploded_df.withColumn(
        "col", _parse_feature(col("col"), properties)
    ).select(
        "delivered_at",
        "file_name",
        (col("pos") + 1).alias("feature_no"),
        *[
            _cast_json_value(col("col.properties")[key], sql_type).alias(column)
            for key, column, sql_type in properties
        ],
        col("col.geometry.type").alias("kind"),
        _parse_polygon_coordinates(col("col.geometry")).alias("polygons"),
    )
    geom = polygons_to_wkb(col("polygons"), col("kind") == "MultiPolygon")
    return features_df.withColumn("geom", geom).drop(
        "kind", "polygons"
    ), pages_df.filter(feature_array.isNull())


def _extract_feature_json() -> Column:
    # from_json ignores trailing text. Wrapping the document in an array makes it a syntax error.
    is_single_document = expr("json_array_length(concat('[', line_text, ', 0]')) = 2")
    return when(
        is_single_document,
        from_json("line_text", "features array<string>", _STRICT_JSON)["features"],
    )


def _parse_feature(feature_json: Column, properties: Sequence[Property]) -> Column:
    properties_ddl = ", ".join(f"{quoted(p.key)}: string" for p in properties)
    schema = f"geometry struct<type: string, coordinates: string>, properties struct<{properties_ddl}>"
    return from_json(feature_json, schema, _STRICT_JSON)


def _cast_json_value(text: Column, sql_type: str) -> Column:
    """Cast a JSON value to ``sql_type``, accepting values like 7.0 as bigint because JSON has one number type."""
    return (
        regexp_replace(text, r"\.0+$", "") if sql_type == "bigint" else text
    ).try_cast(sql_type)


def _parse_polygon_coordinates(geometry: Column) -> Column:
    """Parse Polygon or MultiPolygon coordinates into arrays nested by polygon, ring and point."""
    geom_type = geometry["type"]
    coordinates = geometry["coordinates"]
    multipolygon_json = when(
        geom_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    ).when(geom_type == "MultiPolygon", coordinates)
    return from_json(
        multipolygon_json, "array<array<array<array<double>>>>", _STRICT_JSON
    )
