"""Match real homes to simulated buildings (archetypes)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
)
from pyspark.sql.types import NumericType

from parcelwatt import defaults
from parcelwatt.functions.text import literal, quoted
from parcelwatt.operators.filters import select_existing_columns
from parcelwatt.operators.joins import (
    broadcast_if_small,
    join_lookup,
    filter_by_keys,
    union_all,
)
from parcelwatt.operators.match_rules import DEFAULT_RULES, MATCH_KEYS, ROOF, MatchRules
from parcelwatt.operators.ranking import (
    number_rows,
    compute_running_totals,
    top_n_per_key,
)
from parcelwatt.session import map_concurrently
from parcelwatt.storage.checkpoints import materialize

# Archetype columns retained in the pool.
POOL_COLUMNS = (
    "bldg_id",
    "in_sqft",
    "in_vintage",
    "in_geometry_stories",
    "in_geometry_floor_area",
    "in_geometry_foundation_type",
    "in_geometry_building_type_height",
    "in_city",
    "in_has_pv",
    "in_cooling_setpoint",
    "in_federal_poverty_level",
    "in_income",
    "in_roof_material",
)
INPUT_PREFIX = "in_"


def filter_by_state(archetypes: DataFrame, state: str = defaults.STATE) -> DataFrame:
    return archetypes.filter(col("in_state") == state)


def pool_members(
    archetypes: DataFrame,
    state: str = defaults.STATE,
    city: str = defaults.CITY,
    building_type: str = defaults.DETACHED,
) -> DataFrame:
    """Filter archetypes to one city and building type, leaving the rows unchanged."""
    return filter_by_state(archetypes, state).filter(
        (col("in_city") == city)
        & (col("in_geometry_building_type_height") == building_type)
    )


def prepare_pool(archetypes: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Select the columns needed for matching and merge roof types the appraisal roll does not distinguish."""
    return select_existing_columns(
        archetypes.withColumn(ROOF.archetype, rules.archetype_roof()), POOL_COLUMNS
    )


def with_match_keys(homes: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add match keys, dropping homes whose year built is unknown (0 or null)."""
    return with_labels(homes.filter("yr_built != 0"), rules)


def with_labels(homes: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Add each home's ``zip`` and map its vintage, size, foundation and roof to archetype labels."""
    return homes.withColumns({"zip": col("situs_zip"), **rules.home_labels()})


def candidate_groups(pool: DataFrame, rules: MatchRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``group_id`` that each archetype (``bldg_id``) belongs to in each tier."""
    encoded = pool.selectExpr("bldg_id", f"{rules.code_sql('archetype')} AS _code")
    return rules.by_tier(encoded).select("group_id", "bldg_id")


def match_tiers(
    homes: DataFrame, pool: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Add the first ``tier`` with candidates, ``n_candidates`` and ``group_id`` to homes with match keys.

    The tier fallback is precomputed as a lookup table over all label combinations, which avoids
    shuffling the homes or fanning them out by candidate.
    """
    group_sizes = (
        candidate_groups(pool, rules)
        .groupBy("group_id")
        .agg(count("*").alias("n_candidates"))
    )
    codes = homes.sparkSession.range(rules.n_codes, numPartitions=1).selectExpr(
        "int(id) AS _code"
    )
    tier_lookup = (
        rules.by_tier(codes)
        .join(broadcast_if_small(group_sizes, rules.n_codes), "group_id")
        .groupBy("_code")
        .agg(
            F.min("tier").alias("tier"),
            min_by("n_candidates", "tier").alias("n_candidates"),
            min_by("group_id", "tier").alias("group_id"),
        )
    )
    return (
        homes.withColumn("_code", expr(rules.code_sql("home")))
        .join(broadcast_if_small(tier_lookup, rules.n_codes), "_code", "left")
        .selectExpr(
            *map(quoted, homes.columns),
            "tier",
            "coalesce(n_candidates, 0) AS n_candidates",
            "group_id",
        )
    )


def number_candidates(groups: DataFrame) -> DataFrame:
    """Add ``candidate_no``, each archetype's 1-based row number in its group, ordered by id."""
    return number_rows(groups, ["group_id"], ["bldg_id"], "candidate_no")


def assign_archetypes(
    homes: DataFrame,
    pool: DataFrame,
    seed: int = defaults.SEED,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Match homes on their match keys and sample a ``selected_bldg_id`` from each home's candidates."""
    return sample_candidates(
        match_tiers(homes, pool, rules),
        number_candidates(candidate_groups(pool, rules)),
        seed,
    )


def sample_candidates(
    matched: DataFrame, candidates: DataFrame, seed: int = defaults.SEED
) -> DataFrame:
    """Sample one numbered candidate per matched home, replacing ``group_id`` with ``selected_bldg_id``.

    Sampling hashes the seed and property id, so it is independent of row order and partitioning
    and stable across task retries. Homes without candidates are kept with a null selection.
    """
    hash_expr = (
        f"bigint(conv(left(md5(concat('{int(seed)}:', string(prop_id))), 8), 16, 10))"
    )
    sampled = matched.withColumn(
        "candidate_no", expr(f"try_mod({hash_expr}, n_candidates) + 1")
    )
    return join_lookup(sampled, candidates, ["group_id", "candidate_no"]).selectExpr(
        *(quoted(column) for column in matched.columns if column != "group_id"),
        "bldg_id AS selected_bldg_id",
    )


def compare_rules(
    homes: DataFrame,
    archetypes: DataFrame,
    annual_energy: DataFrame,
    rule_sets: Mapping[str, MatchRules],
    seed: int = defaults.SEED,
) -> DataFrame:
    """Summarize matches and annual energy per rule set and ZIP, counting changes against the first rule set."""
    if not rule_sets:
        raise ValueError("Give at least one rule set")
    home_columns = (
        "prop_id",
        "situs_zip",
        "yr_built",
        "num_floors",
        "main_area",
        "foundation",
        "roof_covering",
    )
    homes = materialize(homes.select(*home_columns))

    def apply_rule_set(name: str) -> DataFrame:
        rules = rule_sets[name]
        assigned = assign_archetypes(
            with_match_keys(homes, rules), prepare_pool(archetypes, rules), seed, rules
        )
        is_full_match = col("tier").isin(rules.tiers_with(*MATCH_KEYS)).alias("is_full")
        return assigned.filter("zip IS NOT NULL").select(
            lit(name).alias("rule_set"),
            "zip",
            "prop_id",
            col("selected_bldg_id").alias("bldg_id"),
            is_full_match,
        )

    assignments = map_concurrently(homes.sparkSession, apply_rule_set, rule_sets)
    comparison = union_all(assignments).join(
        assignments[0].selectExpr("prop_id", "bldg_id AS first_id"), "prop_id"
    )
    return (
        join_lookup(comparison, annual_energy, "bldg_id")
        .groupBy("rule_set", "zip")
        .agg(
            count("*").alias("n_homes"),
            count("bldg_id").alias("n_assigned"),
            count_if("is_full").alias("n_full_match"),
            expr("count_if(NOT bldg_id <=> first_id) AS n_changed"),
            count("energy").alias("n_covered"),
            F.sum("energy").alias("annual_kwh"),
        )
    )


def candidate_sets(
    matched: DataFrame, pool: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Return the archetypes in each matched candidate set, with the number of homes that share the set.

    A set is identified by its tier and labels; labels that the tier ignores are null.
    """
    labels = []
    for key in MATCH_KEYS:
        labels.append(
            when(col("tier").isin(rules.tiers_with(key)), col(key.home)).alias(key.home)
        )
    matched_groups = matched.groupBy("group_id", "tier", *labels).agg(
        count("*").alias("n_homes")
    )
    candidates = candidate_groups(pool, rules).join(
        broadcast_if_small(matched_groups, rules.n_codes), "group_id"
    )
    return candidates.select(*matched_groups.drop("group_id").columns, "bldg_id")


def homes_per_archetype(assignment: DataFrame, *keys: str) -> DataFrame:
    """Count ``n_homes`` by ``keys`` and assigned ``bldg_id``, excluding rows where any of them is null."""
    assigned = assignment.selectExpr(*keys, "selected_bldg_id AS bldg_id").dropna()
    return assigned.groupBy(*keys, "bldg_id").agg(count("*").alias("n_homes"))


def zone_shares(assignment: DataFrame) -> DataFrame:
    """Compute each archetype's share of a ZIP's homes, with rank and cumulative share by descending count."""
    running_totals = compute_running_totals(
        materialize(homes_per_archetype(assignment, "zip")),
        ["zip"],
        [desc("n_homes"), "bldg_id"],
        {"share_rank": lit(1), "homes": col("n_homes")},
    )
    return running_totals.selectExpr(
        "zip",
        "bldg_id",
        "n_homes",
        "n_homes / homes_total AS home_share",
        "share_rank",
        "homes / homes_total AS cumulative_share",
    )


def nearest_by_area(homes: DataFrame, pool: DataFrame, n: int = 3) -> DataFrame:
    """For each home with match keys, find the ``n`` archetypes of its vintage nearest in floor area.

    Home and archetype sizes are sorted together, and only the ``n`` archetype sizes on either side
    of each home are searched. This avoids joining a home to every archetype of its vintage.
    """
    homes = materialize(homes.select("prop_id", "vintage", "main_area"))
    archetypes = pool.selectExpr(
        "in_vintage AS vintage", "in_sqft AS sqft", "bldg_id"
    ).dropna()
    archetype_sizes = (
        top_n_per_key(archetypes, ["vintage", "sqft"], ["bldg_id"], n)
        .groupBy("vintage", "sqft")
        .agg(collect_list("bldg_id").alias("bldg_ids"))
    )
    home_sizes = homes.selectExpr(
        "vintage", "double(main_area) AS sqft", "main_area"
    ).distinct()
    ranked_sizes = materialize(
        compute_running_totals(
            union_all([archetype_sizes, home_sizes.dropna()]),
            ["vintage"],
            ["sqft"],
            {"rung": expr("int(bldg_ids IS NOT NULL)")},
        )
    )
    archetype_ranks = ranked_sizes.filter("bldg_ids IS NOT NULL").select(
        "vintage", "rung", "sqft", "bldg_ids"
    )
    nearby_ranks = ranked_sizes.filter("bldg_ids IS NULL").selectExpr(
        "vintage", "main_area", f"explode(sequence(rung - {n - 1}, rung + {n})) AS rung"
    )
    distances = join_lookup(
        nearby_ranks, archetype_ranks, ["vintage", "rung"], "inner"
    ).selectExpr(
        "vintage",
        "main_area",
        "explode(bldg_ids) AS bldg_id",
        "abs(sqft - main_area) AS area_gap",
    )
    join_keys = ["vintage", "main_area"]
    nearest = (
        top_n_per_key(
            distances, join_keys, ["area_gap", "bldg_id"], n, rank="closeness_rank"
        )
        .groupBy(join_keys)
        .agg(expr("collect_list(struct(closeness_rank, bldg_id, area_gap)) AS closest"))
    )
    return join_lookup(homes, nearest, join_keys, "inner").selectExpr(
        "prop_id", "inline(closest)"
    )


def varying_inputs(
    archetypes: DataFrame, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Find the input columns that vary among archetypes with identical match keys."""
    keys = [
        rules.archetype_roof() if key is ROOF else col(key.archetype)
        for key in MATCH_KEYS
    ]
    input_columns = [
        column for column in archetypes.columns if column.startswith(INPUT_PREFIX)
    ]
    labelled = archetypes.withColumn("labels", array(*keys)).filter(
        "forall(labels, label -> label IS NOT NULL)"
    )
    unpivoted = labelled.selectExpr(
        "labels",
        "bldg_id",
        *[f"string({quoted(c)}) AS {quoted(c)}" for c in input_columns],
    ).unpivot(["labels", "bldg_id"], None, "column_name", "value")
    return (
        unpivoted.groupBy("labels", "column_name")
        .agg(
            F.min("bldg_id").alias("first_bldg_id"),
            count("*").alias("n_archetypes"),
            count_distinct("value").alias("n_values"),
        )
        .filter("n_values > 1")
        .select("first_bldg_id", "column_name", "n_archetypes", "n_values")
    )


def differing_inputs(
    groups: DataFrame, archetypes: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the input values that differ within each group of archetypes.

    ``groups`` has one row per ``bldg_id`` and group, identified by ``keys``. Each row is repeated for
    every input with at least two distinct non-null values in its group, with ``column_name`` and the
    archetype's own ``text_value`` or ``number_value``.
    """
    input_fields = [
        field for field in archetypes.schema if field.name.startswith(INPUT_PREFIX)
    ]
    text_sql = "{}, string({}), double(NULL)"
    number_sql = "{}, string(NULL), double({})"
    stack_args = ", ".join(
        (number_sql if isinstance(f.dataType, NumericType) else text_sql).format(
            literal(f.name), quoted(f.name)
        )
        for f in input_fields
    )
    unpivoted = join_lookup(
        materialize(groups), archetypes, "bldg_id", "inner"
    ).selectExpr(
        *groups.columns,
        f"stack({len(input_fields)}, {stack_args}) AS (column_name, text_value, number_value)",
    )
    varies = expr(
        "min(text_value) != max(text_value) OR min(number_value) != max(number_value) AS varies"
    )
    return filter_by_keys(
        unpivoted,
        unpivoted.groupBy(*keys, "column_name")
        .agg(varies)
        .filter("varies")
        .drop("varies"),
    )


def type_counts(archetypes: DataFrame, large_sqft: float = 4000) -> DataFrame:
    """Count each city's archetypes by type, and those on which the three classification schemes disagree."""
    type_columns = [
        f"in_geometry_building_type_{scheme}" for scheme in ("height", "recs", "acs")
    ]
    return (
        archetypes.filter("in_city IS NOT NULL")
        .groupBy("in_city")
        .agg(
            count("*").alias("n_archetypes"),
            count_if(col(type_columns[0]) == defaults.DETACHED).alias("n_detached"),
            count_if(col(type_columns[0]) == defaults.ATTACHED).alias("n_attached"),
            count_if(col("in_sqft") > large_sqft).alias("n_large"),
            count_if(least(*type_columns) != greatest(*type_columns)).alias(
                "n_schemes_differ"
            ),
        )
    )
