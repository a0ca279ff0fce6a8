"""Data quality checks and profiling for raw and stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from parcelwatt.defaults import ENCODING, ROLL_YEAR
from parcelwatt.operators import meter_repair, meters, profiling, validation
from parcelwatt.plans.homes import single_family_summary
from parcelwatt.session import map_concurrently
from parcelwatt.sources.catalog import (
    ROLL_TABLES,
    open_catalog,
    read_inputs,
    read_roll_table,
)
from parcelwatt.sources.exports import Export
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.parquet import read_table, write_table

# The columns expected to uniquely identify a row in each table.
EXPECTED_KEYS = {
    "roll_properties": ["prop_id"],
    "roll_improvements": ["imprv_id"],
    "roll_details": ["imprv_det_id"],
    "roll_attributes": ["imprv_det_id", "imprv_attr_desc"],
    "parcels": ["prop_id"],
    "footprints": ["osmid"],
}


def validate_export_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = ROLL_YEAR,
    encoding: str = ENCODING,
) -> DataFrame:
    """Validate export lines, quarantine the invalid ones, and return one row per problem found.

    Valid and quarantined lines are partitions of one table, written in a single commit, so each line
    is in exactly one partition.
    """
    validated = validation.validate_lines(
        Export.open(spark, data_dir, encoding=encoding), year
    ).withColumn("status", expr("IF(size(problems) = 0, 'sound', 'quarantined')"))
    stored = write_table(
        validated, resolve_output_folder(spark, output_dir), "checked_lines", ["status"]
    )
    return stored.filter("status = 'quarantined'").select(
        "file_name", "line_no", explode("problems").alias("problem"), "feed"
    )


def validate_roll(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a table of the referential integrity violations and invalid records in the roll.

    One row per rule and record id. The rules detect duplicate properties, orphaned records, records
    without children, details linked to the wrong property, and missing years.
    """
    findings = validation.roll_findings(open_catalog(spark, data_dir))
    return write_table(
        findings, resolve_output_folder(spark, output_dir), "roll_findings"
    )


def meter_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate, late and negative readings for each meter group.

    A reading is late if it arrives more than two days after its event time. An empty slot is a
    four-hour interval with no value between the group's first and last reading.
    """
    return meters.build_quality_report(read_table(spark, data_dir, "meter_readings"))


def repair_meter_series(
    spark: SparkSession,
    data_dir: str,
    *,
    spike_factor: float = meter_repair.SPIKE_FACTOR,
    max_gap_days: int = meter_repair.MAX_GAP_DAYS,
) -> DataFrame:
    """Return one value per meter group and period, interpolating spikes, non-positive readings and short gaps.

    Every row keeps the raw value and records its ``fault``, so each change can be audited. The load
    jobs use this series when called with ``repair_meters=True``.
    """
    return meter_repair.repair_readings(
        read_table(spark, data_dir, "meter_readings"), spike_factor, max_gap_days
    )


def catalog_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct ZIPs, building types, detail types, foundations and roofs in the roll.

    Filters and label mappings must match these values exactly. Nulls sort last.
    """
    roll = open_catalog(spark, data_dir)

    def select_attribute_codes(attribute: str) -> DataFrame:
        return roll.attributes.filter(col("imprv_attr_desc") == attribute).select(
            "imprv_attr_cd"
        )

    domain_columns = {
        "zip": roll.properties.select("situs_zip"),
        "building_type": roll.improvements.select("imprv_type_desc"),
        "detail_type": roll.details.select("imprv_det_type_desc"),
        "foundation": select_attribute_codes("Foundation"),
        "roof": select_attribute_codes("Roof Covering"),
    }
    domain_values = {
        name: df.toDF("domain_value") for name, df in domain_columns.items()
    }
    return profiling.count_domain_values(
        profiling.union_with_labels(domain_values, "domain_name")
    )


def narrow_numeric_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the roll with numeric columns downcast to the smallest lossless type, and report the types.

    One row per numeric column, with its range. Whole numbers use the smallest integer type that
    fits; other columns become ``float`` only if no value loses precision.
    """
    folder = resolve_output_folder(spark, output_dir)

    def downcast_table(name: str) -> tuple[str, DataFrame]:
        table = read_roll_table(spark, data_dir, name)
        profile = materialize(profiling.profile_numeric_columns(table))
        write_table(profiling.downcast_numeric_columns(table, profile), folder, name)
        return name, profile

    return profiling.union_with_labels(
        dict(map_concurrently(spark, downcast_table, ROLL_TABLES))
    )


def summary_constant_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the home summary without its constant columns, and return a profile of every column.

    A column is constant if it has at most one distinct non-null value. The valuation year is always kept.
    """
    homes = materialize(single_family_summary(spark, data_dir))
    profile = materialize(
        profiling.profile_variation(homes, always_keep=["prop_val_yr"])
    )
    pruned_homes = profiling.drop_constant_columns(homes, profile)
    write_table(
        pruned_homes,
        resolve_output_folder(spark, output_dir),
        "informative_home_summary",
    )
    return profile


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates of the expected key in each roll and geospatial table.

    One row per table. Shows which joins would fan out, and the row count of the most skewed key.
    """
    tables = dict(
        zip(EXPECTED_KEYS, read_inputs(spark, data_dir, *EXPECTED_KEYS), strict=True)
    )
    return profiling.union_with_labels(
        {
            name: profiling.count_duplicate_keys(tables[name], key)
            for name, key in EXPECTED_KEYS.items()
        }
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every roll column, to distinguish categorical codes from identifiers.

    One row per column. Row counts are exact; the estimate is normally within two percent.
    """
    tables = dict(zip(ROLL_TABLES, open_catalog(spark, data_dir).tables, strict=True))
    return profiling.union_with_labels(
        {name: profiling.profile_cardinality(table) for name, table in tables.items()}
    )


def flag_repeated_roofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each property's roof records and flag all but the first.

    One row per roof record, numbered in order of building, detail and code.
    """
    attributes = read_roll_table(spark, data_dir, "roll_attributes")
    return validation.number_attribute_occurrences(attributes, "Roof Covering")


def ambiguous_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate attributes that summaries discard, flagging those with conflicting codes.

    One row per detail and attribute that occurs more than once, with its distinct codes.
    """
    return validation.find_duplicate_attributes(
        read_roll_table(spark, data_dir, "roll_attributes")
    )
