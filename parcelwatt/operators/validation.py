"""Data quality checks for raw export lines and the appraisal roll."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    expr,
    lit,
    when,
)

from parcelwatt.defaults import ROLL_YEAR
from parcelwatt.functions.text import is_blank
from parcelwatt.operators.filters import matching_condition_names, tag_matches
from parcelwatt.operators.joins import materialize_lookup, join_lookup, union_all
from parcelwatt.operators.ranking import number_rows
from parcelwatt.operators.roll import Roll
from parcelwatt.operators.summaries import ATTRIBUTE_OWNER, FLOOR_CODES
from parcelwatt.session import map_concurrently
from parcelwatt.sources.exports import FEEDS, Export
from parcelwatt.storage.checkpoints import materialize


def require_unique(df: DataFrame, *keys: Sequence[str]) -> DataFrame:
    """Materialize ``df``, check that it is unique on each of ``keys``, and return it.

    Raises ValueError with an example duplicate if any key is not unique.
    """
    df = materialize(df)
    duplicates = map_concurrently(
        df.sparkSession,
        lambda key: df.groupBy(*key).count().filter("count > 1").first(),
        keys,
    )
    for key, duplicate in zip(keys, duplicates, strict=True):
        if duplicate is not None:
            raise ValueError(
                f"Expected one row per {', '.join(key)}, but found {duplicate.asDict()}"
            )
    return df


def validate_lines(export: Export, year: int = ROLL_YEAR) -> DataFrame:
    """Return the export's lines with a ``problems`` array of failed checks, empty for valid lines."""
    # Shuffle only the digests to detect duplicates, and join back only the duplicated ones.
    digest = expr(
        "unhex(sha2(concat(length(file_name), ':', file_name, line_text), 256))"
    )
    lines = export.lines.withColumn("digest", digest)
    duplicate_digests = materialize_lookup(
        lines.groupBy("digest")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    lines = lines.join(duplicate_digests, "digest", "left")

    expected_widths = {}
    null_id_exprs = {}
    year_exprs = {}
    for feed in FEEDS:
        fields = {field.name: field for field in export.layouts[feed.name]}
        expected_widths[feed.name] = str(
            max(field.end for field in export.layouts[feed.name])
        )
        null_id_exprs[feed.name] = " OR ".join(
            f"{fields[name].value_sql()} IS NULL" for name in feed.ids
        )
        year_exprs[feed.name] = fields["prop_val_yr"].value_sql()
    error_conditions = {
        "short": f"length(line_text) < {_case_by_feed_sql(expected_widths)}",
        "long": f"length(line_text) > {_case_by_feed_sql(expected_widths)}",
        "bad_id": _case_by_feed_sql(null_id_exprs),
        "wrong_year": f"NOT ({_case_by_feed_sql(year_exprs)} <=> {year})",
        "repeat": "line_no > first_line_no",
    }
    problems = when(is_blank("line_text"), lit(["blank"])).otherwise(
        matching_condition_names(error_conditions)
    )
    return lines.select(*export.lines.columns, problems.alias("problems"))


def _case_by_feed_sql(sql_by_feed: Mapping[str, str]) -> str:
    cases = " ".join(f"WHEN '{feed}' THEN {sql}" for feed, sql in sql_by_feed.items())
    return f"CASE feed {cases} END"


def roll_findings(roll: Roll) -> DataFrame:
    """Return one row per violated rule and record ID, with the row count for that ID."""

    def count_rows_by_key(
        table: DataFrame, child_table: DataFrame, key: str, *extra_columns: str
    ) -> DataFrame:
        """Count rows per key in both tables with one aggregation; a join would buffer and sort both sides."""
        combined = union_all(
            [
                table.selectExpr(key, *extra_columns, "true AS own"),
                child_table.selectExpr(key, "false AS own"),
            ]
        )
        # Group each table's null keys separately so that they never match.
        return combined.groupBy(key, expr(f"own AND {key} IS NULL AS lacks_id")).agg(
            expr("count_if(own) AS n_rows"),
            expr("count_if(NOT own) AS n_linked"),
            *[F.max(column).alias(column) for column in extra_columns],
        )

    def find_violations(df: DataFrame, key: str, **rules: str) -> DataFrame:
        violations = tag_matches(df, rules, "rule_name")
        return violations.selectExpr("rule_name", f"{key} AS record_id", "n_rows")

    floors = roll.details.filter(col("imprv_det_type_cd").isin(*FLOOR_CODES))
    building_to_property = roll.improvements.groupBy("imprv_id").agg(
        F.max("prop_id").alias("owner_id")
    )

    properties = count_rows_by_key(
        roll.properties, roll.improvements, "prop_id"
    ).filter("n_rows > 0")
    buildings = join_lookup(
        count_rows_by_key(roll.improvements, floors, "imprv_id", "prop_id").filter(
            "n_rows > 0"
        ),
        roll.properties.select("prop_id")
        .distinct()
        .withColumn("has_property", lit(True)),
        "prop_id",
    )
    details = count_rows_by_key(
        roll.details, roll.attributes, "imprv_det_id", "imprv_id", "prop_id", "yr_built"
    ).withColumns(
        {
            "is_detail": expr("n_rows > 0"),
            "n_rows": expr("IF(n_rows > 0, n_rows, n_linked)"),
        }
    )
    return union_all(
        [
            find_violations(
                properties,
                "prop_id",
                repeated_property="n_rows > 1",
                property_without_building="n_linked = 0",
            ),
            find_violations(
                buildings,
                "imprv_id",
                building_without_property="has_property IS NULL",
                building_without_floor="n_linked = 0",
            ),
            find_violations(
                join_lookup(details, building_to_property, "imprv_id"),
                "imprv_det_id",
                detail_without_building="is_detail AND owner_id IS NULL",
                detail_on_other_property="owner_id != prop_id",
                detail_without_year="is_detail AND coalesce(yr_built, 0) = 0",
                attribute_without_detail="NOT is_detail",
            ),
        ]
    )


def find_duplicate_attributes(attributes: DataFrame) -> DataFrame:
    """Find attributes that occur more than once per detail, and flag conflicting codes."""
    return (
        attributes.filter("imprv_attr_desc IS NOT NULL")
        .groupBy(*ATTRIBUTE_OWNER, "imprv_attr_desc")
        .agg(count("*").alias("n_rows"), collect_set("imprv_attr_cd").alias("codes"))
        .filter("n_rows > 1")
        .selectExpr(
            "prop_id",
            "prop_val_yr",
            "imprv_id",
            "imprv_det_id",
            "imprv_attr_desc",
            "n_rows",
            "bigint(size(codes)) AS n_codes",
            "array_join(sort_array(codes), '|') AS codes",
            "size(codes) > 1 AS conflicting",
        )
    )


def number_attribute_occurrences(
    attributes: DataFrame, attribute_name: str
) -> DataFrame:
    """Number an attribute's occurrences within each property, and flag all but the first as duplicates."""
    occurrences = attributes.filter(col("imprv_attr_desc") == attribute_name).select(
        "prop_id", "imprv_id", "imprv_det_id", "imprv_attr_cd"
    )
    order_by = ["imprv_id", "imprv_det_id", asc_nulls_last("imprv_attr_cd")]
    return number_rows(occurrences, ["prop_id"], order_by, "occurrence").selectExpr(
        "prop_id",
        "occurrence",
        "imprv_id",
        "imprv_det_id",
        "imprv_attr_cd",
        "occurrence > 1 AS is_repeat",
    )
