"""Jobs that publish geometries as GeoParquet for GIS tools. A rerun replaces existing or partial output.

``storage.geoparquet.latest_version_path`` returns the directory to open.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from parcelwatt.defaults import STUDY_ZIPS
from parcelwatt.operators import density, spatial, zones
from parcelwatt.operators import footprints as matching
from parcelwatt.operators.filters import Labels
from parcelwatt.operators.footprints import BUILDING_KEY, LINK_COLUMNS
from parcelwatt.operators.profiling import union_with_labels
from parcelwatt.operators.roll import filter_zip
from parcelwatt.operators.validation import require_unique
from parcelwatt.session import map_concurrently, run_concurrently
from parcelwatt.sources.catalog import open_catalog
from parcelwatt.sources.map_area import MapArea, Rectangle
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.geoparquet import read_geoparquet, write_geoparquet
from parcelwatt.storage.parquet import cluster_by_key, read_table, write_clustered
from parcelwatt.study import Study

_LINK_SHAPES = ["footprint_geom", "parcel_geom"]


def publish_map_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **area
) -> DataFrame:
    """Publish the boundaries, parcels and buildings of ZIP areas, and summarize the written files.

    Each layer is written to ``<layer>.geoparquet``, clustered by the string column ``zip``. Features
    keep all columns and their unclipped geometries. Returns one row per area and layer, including
    empty layers. ``zips`` or ``rectangle`` selects the areas, as in ``MapArea``.
    """
    map_area = MapArea(spark, data_dir, **area)
    folder = resolve_output_folder(spark, output_dir)
    layer_builders = {
        "zones": lambda: spatial.filter_parseable_geometries(map_area.zones),
        "parcels": map_area.parcels_by_zone,
        "footprints": map_area.buildings_by_zone,
    }

    def publish_layer(name: str) -> DataFrame:
        write_geoparquet(
            cluster_by_key(layer_builders[name](), "zip"), f"{folder}/{name}.geoparquet"
        )
        return read_geoparquet(spark, f"{folder}/{name}.geoparquet", "geom").select(
            "zip", "geom"
        )

    published_layers = dict(
        zip(
            layer_builders,
            map_concurrently(spark, publish_layer, layer_builders),
            strict=True,
        )
    )
    expected_layers = published_layers["zones"].select(
        "zip", explode(lit(list(layer_builders))).alias("layer_name")
    )
    return zones.summarize_layers(
        union_with_labels(published_layers, "layer_name"), expected_layers
    )


def zip_map_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zips: Labels = STUDY_ZIPS,
    rectangle: Rectangle | None = None,
) -> DataFrame:
    """Extract the parcels and buildings of selected ZIP areas, link them to homes, and publish the links.

    Each area is matched independently from its own extract, so a link at a boundary can differ
    from that of ``match_footprints``. A home must have an address in one of ``zips``. A ``rectangle``
    replaces the geometry of a single ZIP. ``zone_links.geoparquet`` has one row per link and
    parcel part; the returned DataFrame has one row per link.
    """
    map_area = MapArea(spark, data_dir, zips, rectangle)
    folder = resolve_output_folder(spark, output_dir)
    parcels, buildings = run_concurrently(
        spark,
        lambda: write_clustered(
            map_area.parcels_by_zone(), folder, "zone_parcels", "zip"
        ),
        lambda: write_clustered(
            map_area.buildings_by_zone(), folder, "zone_footprints", "zip"
        ),
    )
    catalog = open_catalog(spark, data_dir)
    homes = matching.get_home_ids(
        filter_zip(catalog.properties, zips), catalog.improvements
    )
    links = matching.link_homes_by_zone(buildings, parcels, homes)
    links = require_unique(links, ["zip", "prop_id"], ["zip", *BUILDING_KEY])
    parcel_geoms = matching.get_parcel_geometries(parcels, "zip").withColumnRenamed(
        "geom", "parcel_geom"
    )
    footprint_geoms = buildings.selectExpr(
        "zip", *BUILDING_KEY, "geom AS footprint_geom"
    )
    links_with_geoms = links.join(footprint_geoms, ["zip", *BUILDING_KEY]).join(
        parcel_geoms, ["zip", "prop_id"]
    )
    return (
        write_geoparquet(
            links_with_geoms, f"{folder}/zone_links.geoparquet", _LINK_SHAPES
        )
        .select(links.columns)
        .distinct()
    )


def export_footprint_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **area
) -> DataFrame:
    """Publish the ``match_footprints`` links with both geometries, after validating that they are one-to-one."""
    links = matching.link_homes_with_geometries(
        *MapArea(spark, data_dir, **area).match_inputs()
    )
    path = f"{resolve_output_folder(spark, output_dir)}/footprint_links.geoparquet"
    return write_geoparquet(links, path, _LINK_SHAPES).select(LINK_COLUMNS)


def map_load_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cells_per_degree: float = density.CELLS_PER_DEGREE,
    **settings,
) -> DataFrame:
    """Aggregate the modelled load by grid cell: home count, annual energy and coincident peak.

    Each home is located at the center of its parcel's bounding box; homes without a parseable parcel
    geometry are excluded. Cells are published with their geometries. ``settings`` are the fields of ``Study``.
    """
    study = Study(spark, data_dir, **settings)
    cells = density.assign_property_cells(
        read_table(spark, data_dir, "parcels"), cells_per_degree
    )
    homes = materialize(
        study.assignment.select("prop_id", "selected_bldg_id").join(cells, "prop_id")
    )
    loads = density.with_cell_geometry(
        density.aggregate_cell_loads(homes, study.profiles_for(homes)), cells_per_degree
    )
    return write_geoparquet(
        loads, f"{resolve_output_folder(spark, output_dir)}/load_density.geoparquet"
    ).drop("geom")
