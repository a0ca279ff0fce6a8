"""Jobs that assign each home an archetype (a simulated building) and report on match quality.

``settings`` are the fields of ``Study``, such as ``city``, ``seed`` and ``rules``.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit, when

from parcelwatt.functions.vocabulary import (
    AREA_BINS,
    FOUNDATION_TYPES,
    OVERSIZED,
    ROOF_MATERIALS,
)
from parcelwatt.operators import archetypes
from parcelwatt.operators.archetypes import INPUT_PREFIX
from parcelwatt.operators.filters import get_first_rows, lookup_by_key, get_nth_row
from parcelwatt.operators.histograms import (
    compute_auto_range_histogram,
    compute_fixed_width_histogram,
)
from parcelwatt.operators.joins import union_all
from parcelwatt.operators.match_rules import MATCH_KEYS, MatchRules
from parcelwatt.operators.profiles import compute_annual_energy
from parcelwatt.operators.profiling import count_domain_values
from parcelwatt.operators.ranking import number_rows
from parcelwatt.storage.checkpoints import materialize
from parcelwatt.storage.folders import resolve_output_folder
from parcelwatt.storage.parquet import read_or_build_table, write_table
from parcelwatt.study import Study

# Latest construction year covered by the archetypes.
LAST_ARCHETYPE_YEAR = 2020
# The default rules and three variants, each changing one aspect of the matching.
RULE_SETS = {
    "default": MatchRules(),
    "five_tiers": MatchRules(tiers=("VSAFR", "VSAR", "VSAF", "VA", "V")),
    "plain_bins": MatchRules(area_bins=AREA_BINS | {OVERSIZED: 4000}),
    "other_codes": MatchRules(
        roof_materials=ROOF_MATERIALS | {"ROLLED": "Rolled Sheet"},
        foundation_types=FOUNDATION_TYPES | {"PIER AND B": "Crawl Space"},
    ),
}


def archetype_pool(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Prepare one city's archetypes for matching, from an on-disk cache of the state's rows.

    A later run with the same ``output_dir`` reuses the cache if it is complete.
    """
    study = Study(spark, data_dir, **settings)
    state_archetypes = read_or_build_table(
        spark,
        resolve_output_folder(spark, output_dir),
        f"archetypes_{quote(study.state, safe='')}",
        lambda: archetypes.filter_by_state(study.archetypes, study.state),
    )
    pool_members = archetypes.pool_members(
        state_archetypes, study.state, study.city, study.building_type
    )
    return archetypes.prepare_pool(pool_members, study.rules)


def home_match_keys(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Map each home's year built, size, foundation and roof to the archetype labels.

    Homes with an unknown year are excluded. An unmapped code becomes null, which matches no
    archetype.
    """
    homes = Study(spark, data_dir, **settings).keyed_homes
    return homes.select("prop_id", "zip", *[key.home for key in MATCH_KEYS])


def assign_archetypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **settings
) -> DataFrame:
    """Sample an archetype for each home from its best match tier, and write it with the home summary.

    Tier 1 matches on vintage, stories, size, foundation and roof, and tier 6 on vintage alone.
    Sampling is deterministic for a given seed.
    """
    assignment = Study(spark, data_dir, **settings).assignment
    output_df = write_table(
        assignment, resolve_output_folder(spark, output_dir), "assignment"
    )
    return output_df.select(
        "prop_id", "zip", "area_bin", "tier", "n_candidates", "selected_bldg_id"
    )


def unmatched_homes(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the homes excluded from the load estimate because they have no year built or no candidate."""
    study = Study(spark, data_dir, **settings)
    matches = archetypes.match_tiers(
        archetypes.with_labels(study.homes, study.rules), study.pool, study.rules
    )
    reason_expr = """CASE WHEN coalesce(yr_built, 0) = 0 THEN 'no_year'
                     WHEN n_candidates = 0 THEN 'no_candidate' END AS reason"""
    homes_with_reason = matches.selectExpr(
        "prop_id", "zip", "yr_built", "main_area", reason_expr
    )
    return homes_with_reason.filter("reason IS NOT NULL")


def candidate_sets(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """List the candidate archetypes, once per distinct candidate set instead of once per home."""
    study = Study(spark, data_dir, **settings)
    return archetypes.candidate_sets(study.matches, study.pool, study.rules)


def nearest_archetypes(
    spark: SparkSession, data_dir: str, *, n: int = 3, **settings
) -> DataFrame:
    """Find each home's nearest archetypes by floor area within the same vintage.

    Returns up to ``n`` rows per home, ranked nearest first. The area differences show the precision
    lost to the coarse size bins.
    """
    study = Study(spark, data_dir, **settings)
    return archetypes.nearest_by_area(study.keyed_homes, study.pool, n)


def archetype_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sorted distinct values and row counts of each string input column of the archetypes."""
    archetypes_df = Study(spark, data_dir).archetypes
    input_cols = [
        c
        for c, dtype in archetypes_df.dtypes
        if c.startswith(INPUT_PREFIX) and dtype == "string"
    ]
    return count_domain_values(
        archetypes_df.unpivot([], input_cols, "domain_name", "domain_value")
    )


def archetype_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's archetypes by building type, and those with conflicting type classifications.

    Use it to check whether a city has enough detached houses to serve as a pool.
    """
    return archetypes.type_counts(Study(spark, data_dir).archetypes)


def candidate_varying_columns(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Find the input columns that vary among archetypes sharing all five match keys.

    Returns one row per archetype group and varying column. These attributes are determined by
    random sampling.
    """
    study = Study(spark, data_dir, **settings)
    return archetypes.varying_inputs(study.pool_members, study.rules)


def compare_archetypes(
    spark: SparkSession,
    data_dir: str,
    *,
    bldg_ids: Sequence[int] | None = None,
    top: int = 4,
    **settings,
) -> DataFrame:
    """Compare the input values of each ZIP's ``top`` most assigned archetypes, or of ``bldg_ids`` if given.

    Returns one row per archetype and input column that varies within its group. Explicit IDs need not
    be in the pool; they form a single group, without ``zip`` and ``share_rank``.
    """
    study = Study(spark, data_dir, **settings)
    if bldg_ids is not None:
        requested_archetypes = lookup_by_key(study.archetypes, "bldg_id", bldg_ids)
        return archetypes.differing_inputs(
            requested_archetypes.select("bldg_id"), requested_archetypes
        )
    top_archetypes = archetypes.zone_shares(study.assignment).filter(
        col("share_rank") <= top
    )
    diffs = archetypes.differing_inputs(
        top_archetypes.select("zip", "bldg_id", "share_rank"), study.archetypes, ["zip"]
    )
    return diffs.select(
        "zip", "bldg_id", "column_name", "share_rank", "text_value", "number_value"
    )


def compare_match_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rule_sets: Mapping[str, MatchRules] = RULE_SETS,
    **settings,
) -> DataFrame:
    """Measure the sensitivity of each ZIP's estimate to the match tiers, bins and crosswalks.

    Returns one row per rule set and ZIP, all using the same pool and seed. ``n_changed`` counts the
    homes whose assigned archetype differs from that under the first rule set.
    """
    study = Study(spark, data_dir, **settings)
    annual_energy = compute_annual_energy(study.profiles)
    return archetypes.compare_rules(
        study.homes, study.pool_members, annual_energy, rule_sets, study.seed
    )


def spot_check_homes(
    spark: SparkSession, data_dir: str, *, first: int = 2, nth: int = 6, **settings
) -> DataFrame:
    """Select the ``first`` homes and the ``nth`` home for each candidate count, for manual match review.

    Homes are numbered by ascending ID. Each row has the home's year and size, and its archetype's size.
    """
    study = Study(spark, data_dir, **settings)
    report_cols = [
        "prop_id",
        "zip",
        "yr_built",
        "main_area",
        "tier",
        "selected_bldg_id",
    ]
    homes = materialize(study.assignment.select("n_candidates", *report_cols))
    ranked_homes = number_rows(homes, ["n_candidates"], ["prop_id"], "home_pos")
    sample = (
        get_first_rows(ranked_homes, first, "home_pos")
        .union(get_nth_row(ranked_homes, nth, "home_pos"))
        .distinct()
    )
    return (
        sample.join(
            homes.groupBy("n_candidates").agg(count("*").alias("n_homes")),
            "n_candidates",
        )
        .join(
            study.pool.selectExpr("bldg_id AS selected_bldg_id", "in_sqft"),
            "selected_bldg_id",
            "left",
        )
        .select("n_candidates", "home_pos", "n_homes", *report_cols, "in_sqft")
    )


def candidate_count_distribution(
    spark: SparkSession, data_dir: str, **settings
) -> DataFrame:
    """Count each ZIP's homes by tier and number of candidates; tier 0 means no match.

    Many homes in the looser tiers, or with a single candidate, indicate that the pool fits the ZIP poorly.
    """
    return (
        Study(spark, data_dir, **settings)
        .matches.filter("zip IS NOT NULL")
        .groupBy("zip", expr("coalesce(tier, 0) AS tier"), "n_candidates")
        .agg(count("*").alias("n_homes"))
    )


def archetype_shares(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Measure how concentrated each ZIP's estimate is in a few archetypes.

    Returns one row per ZIP and assigned archetype, ranked by descending home count, with its share
    of the homes and the cumulative share.
    """
    return archetypes.zone_shares(Study(spark, data_dir, **settings).assignment)


def vintage_mix(spark: SparkSession, data_dir: str, **settings) -> DataFrame:
    """Count each ZIP's homes by vintage, with counts of those too new or too large to match well.

    Archetype vintages end with the 2010s and coverage of very large houses is sparse, so these counts
    help to explain a ZIP's model error.
    """
    return (
        Study(spark, data_dir, **settings)
        .keyed_homes.filter("zip IS NOT NULL")
        .groupBy("zip", "vintage")
        .agg(
            count("*").alias("n_homes"),
            expr(
                f"count_if(yr_built > {LAST_ARCHETYPE_YEAR}) AS n_after_{LAST_ARCHETYPE_YEAR}"
            ),
            count_if(col("area_bin") == OVERSIZED).alias("n_oversized"),
        )
    )


def floor_area_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    width: int = 500,
    n_bins: int = 20,
    **settings,
) -> DataFrame:
    """Compare the floor area distribution of homes, overall and per ZIP, with that of the archetypes.

    Every population uses the same ``n_bins`` bins of ``width`` square feet, including empty bins.
    ``zip`` is an empty string except for the 'zip_homes' population.
    """
    study = Study(spark, data_dir, **settings)
    home_areas = study.keyed_homes.selectExpr(
        "stack(2, 'all_homes', '', 'zip_homes', zip) AS (population, zip)",
        "main_area AS value",
    )
    city_label = when(col("in_city") == study.city, "city_archetypes")
    archetype_areas = archetypes.filter_by_state(study.archetypes, study.state).select(
        explode(array(lit("state_archetypes"), city_label)).alias("population"),
        lit("").alias("zip"),
        col("in_sqft").alias("value"),
    )
    required_populations = spark.range(1, numPartitions=1).selectExpr(
        "explode(array('all_homes', 'state_archetypes', 'city_archetypes')) AS population",
        "'' AS zip",
    )
    group_cols = ["population", "zip"]
    floor_areas = union_all([home_areas, archetype_areas, required_populations]).dropna(
        subset=group_cols
    )
    return compute_fixed_width_histogram(floor_areas, group_cols, width, n_bins)


def equal_width_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    home_bins: int = 20,
    archetype_bins: int = 50,
    candidate_bins: int = 123,
    **settings,
) -> DataFrame:
    """Compute histograms of home sizes, archetype sizes and candidate counts.

    Returns one row per series and bin. Each series has equal-width bins from its minimum to its maximum.
    """
    study = Study(spark, data_dir, **settings)
    home_series = study.matches.selectExpr(
        f"""stack(2, 'main_area', {home_bins}, double(main_area),
                     'n_candidates', {candidate_bins}, double(n_candidates))
            AS (series_name, n_bins, value)"""
    )
    archetype_series = study.pool.selectExpr(
        "'in_sqft' AS series_name", f"{archetype_bins} AS n_bins", "in_sqft AS value"
    )
    return compute_auto_range_histogram(
        union_all([home_series, archetype_series]), ["series_name"]
    )
