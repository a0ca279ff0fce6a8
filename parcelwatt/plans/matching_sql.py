"""DuckDB SQL implementations of archetype matching and its reports."""

from parcelwatt.plans.homes_sql import SINGLE_FAMILY_SUMMARY

ARCHETYPE_POOL = """
SELECT bldg_id, in_sqft, in_vintage, in_geometry_stories, in_geometry_floor_area,
       in_geometry_foundation_type, in_geometry_building_type_height, in_city, in_has_pv,
       in_cooling_setpoint, in_federal_poverty_level, in_income,
       if(in_roof_material IN ('Tile, Clay or Ceramic', 'Tile, Concrete'), 'Tile, all',
          in_roof_material) AS in_roof_material
FROM archetypes
WHERE in_state = 'TX' AND in_city = 'TX, Austin'
  AND in_geometry_building_type_height = 'Single-Family Detached'
"""


def keyed_homes_sql(
    summary_sql: str,
    oversized_from: int = 6000,
    pier_and_beam: str = "'Ambient'",
    rolled: str = "NULL",
) -> str:
    return f"""
    SELECT prop_id, situs_zip AS zip,
           CASE WHEN yr_built < 1940 THEN '<1940'
                ELSE least(yr_built // 10, 201) || '0s' END AS vintage,
           num_floors,
           CASE WHEN main_area < 500 THEN '0-499' WHEN main_area < 750 THEN '500-749'
                WHEN main_area < 1000 THEN '750-999' WHEN main_area < 1500 THEN '1000-1499'
                WHEN main_area < 2000 THEN '1500-1999' WHEN main_area < 2500 THEN '2000-2499'
                WHEN main_area < 3000 THEN '2500-2999' WHEN main_area < {oversized_from} THEN '3000-3999'
                ELSE '4000+' END AS area_bin,
           CASE foundation WHEN 'SLAB' THEN 'Slab' WHEN 'PIER AND B' THEN {pier_and_beam}
                           WHEN 'WOOD POST' THEN 'Ambient' END AS foundation_type,
           CASE roof_covering WHEN 'COMPOSITIO' THEN 'Composition Shingles'
                              WHEN 'WOOD SHING' THEN 'Wood Shingles'
                              WHEN 'METAL' THEN 'Metal, Dark'
                              WHEN 'TILE' THEN 'Tile, all' WHEN 'ROLLED' THEN {rolled} END AS roof_material,
           yr_built, main_area
    FROM ({summary_sql}) WHERE yr_built <> 0"""


def _candidates_sql(
    homes_sql: str, tiers: str = "s a f r, s a r, s a f, s a, a, v"
) -> str:
    """Build a query joining each home to its best-tier candidates; an unmatched home gets one row with nulls."""
    tier_cases = " ".join(
        f"WHEN {' AND '.join(keys.split())} THEN {n}"
        for n, keys in enumerate(tiers.split(","), 1)
    )
    return f"""
    SELECT * FROM (
        SELECT h.*, bldg_id, bldg_id IS NOT NULL AS v,
               num_floors::TEXT = in_geometry_stories AS s, area_bin = in_geometry_floor_area AS a,
               foundation_type = in_geometry_foundation_type AS f,
               roof_material = in_roof_material AS r, CASE {tier_cases} END AS tier
        FROM ({homes_sql}) h LEFT JOIN ({ARCHETYPE_POOL}) ON vintage = in_vintage)
    QUALIFY rank() OVER (PARTITION BY prop_id ORDER BY tier) = 1"""


def assignment_of(homes_sql: str, **tiers: str) -> str:
    return f"""
    SELECT prop_id, zip, area_bin, tier, count(bldg_id) AS n_candidates,
           list(bldg_id ORDER BY bldg_id)[
               1 + ('0x' || left(md5('2024:' || prop_id), 8))::BIGINT % count(*)] AS selected_bldg_id
    FROM ({_candidates_sql(homes_sql, **tiers)}) GROUP BY prop_id, zip, area_bin, tier"""


KEYED_HOMES = keyed_homes_sql(SINGLE_FAMILY_SUMMARY)
HOME_MATCH_KEYS = f"SELECT * EXCLUDE (yr_built, main_area) FROM ({KEYED_HOMES})"
CANDIDATES = _candidates_sql(KEYED_HOMES)
ASSIGN_ARCHETYPES = assignment_of(KEYED_HOMES)

_ALTERNATE_CROSSWALK_HOMES = keyed_homes_sql(
    "FROM homes", pier_and_beam="'Crawl Space'", rolled="'Rolled Sheet'"
)

COMPARE_MATCH_RULES = f"""
WITH homes AS MATERIALIZED ({SINGLE_FAMILY_SUMMARY}),
usual AS ({assignment_of(keyed_homes_sql("FROM homes"))}),
drawn AS (
    SELECT 'default' AS rule_set, * FROM usual
    UNION ALL SELECT 'five_tiers', *
    FROM ({assignment_of(keyed_homes_sql("FROM homes"), tiers="s a f r, s a r, s a f, a, v")})
    UNION ALL SELECT 'plain_bins', * FROM ({assignment_of(keyed_homes_sql("FROM homes", oversized_from=4000))})
    UNION ALL SELECT 'other_codes', * FROM ({assignment_of(_ALTERNATE_CROSSWALK_HOMES)}))
SELECT rule_set, d.zip, count(*) AS n_homes, count(d.selected_bldg_id) AS n_assigned,
       count(*) FILTER (d.tier = 1) AS n_full_match,
       count(*) FILTER (d.selected_bldg_id IS DISTINCT FROM u.selected_bldg_id) AS n_changed,
       count(energy) AS n_covered, sum(energy) AS annual_kwh
FROM drawn d JOIN usual u USING (prop_id)
LEFT JOIN (SELECT bldg_id, sum(kwh) AS energy FROM load_profiles GROUP BY ALL) ON bldg_id = d.selected_bldg_id
WHERE d.zip IS NOT NULL GROUP BY ALL
"""

SPOT_CHECK_HOMES = f"""
SELECT n_candidates, row_number() OVER (PARTITION BY n_candidates ORDER BY prop_id) AS home_pos,
       count(*) OVER (PARTITION BY n_candidates) AS n_homes, prop_id, zip, yr_built, main_area, tier,
       selected_bldg_id, in_sqft
FROM ({ASSIGN_ARCHETYPES}) JOIN ({SINGLE_FAMILY_SUMMARY}) USING (prop_id)
LEFT JOIN archetypes ON bldg_id = selected_bldg_id QUALIFY home_pos IN (1, 2, 6)
"""

UNMATCHED_HOMES = f"""
SELECT prop_id, situs_zip AS zip, yr_built, main_area,
       if(n_candidates IS NULL, 'no_year', 'no_candidate') AS reason
FROM ({SINGLE_FAMILY_SUMMARY}) LEFT JOIN ({ASSIGN_ARCHETYPES}) USING (prop_id)
WHERE selected_bldg_id IS NULL
"""

CANDIDATE_SETS = f"""
SELECT tier, vintage, if(tier <= 4, num_floors, NULL) AS num_floors,
       if(tier <= 5, area_bin, NULL) AS area_bin,
       if(tier IN (1, 3), foundation_type, NULL) AS foundation_type,
       if(tier <= 2, roof_material, NULL) AS roof_material, count(*) AS n_homes, bldg_id
FROM ({CANDIDATES}) WHERE bldg_id IS NOT NULL GROUP BY ALL
"""

ARCHETYPE_DOMAINS = """
SELECT domain_name,
       row_number() OVER (PARTITION BY domain_name ORDER BY domain_value NULLS LAST) AS sort_pos,
       domain_value, count(*) AS n_rows
FROM (SELECT * EXCLUDE (in_sqft) FROM archetypes)
UNPIVOT INCLUDE NULLS (domain_value FOR domain_name IN (COLUMNS('^in_')))
GROUP BY domain_name, domain_value
"""

NEAREST_ARCHETYPES = f"""
SELECT prop_id,
       (row_number() OVER (PARTITION BY prop_id ORDER BY abs(in_sqft - main_area), bldg_id))::INT
           AS closeness_rank,
       bldg_id, abs(in_sqft - main_area) AS area_gap
FROM ({KEYED_HOMES}) JOIN ({ARCHETYPE_POOL}) ON vintage = in_vintage AND in_sqft IS NOT NULL
QUALIFY closeness_rank <= 3
"""

ARCHETYPE_TYPE_COUNTS = """
SELECT in_city, count(*) AS n_archetypes,
       count(*) FILTER (in_geometry_building_type_height = 'Single-Family Detached') AS n_detached,
       count(*) FILTER (in_geometry_building_type_height = 'Single-Family Attached') AS n_attached,
       count(*) FILTER (in_sqft > 4000) AS n_large,
       count(*) FILTER (list_unique([in_geometry_building_type_height,
           in_geometry_building_type_recs, in_geometry_building_type_acs]) > 1) AS n_schemes_differ
FROM archetypes WHERE in_city IS NOT NULL GROUP BY in_city
"""

CANDIDATE_VARYING_COLUMNS = f"""
WITH members AS (
    SELECT bldg_id, min(bldg_id) OVER alike AS first_bldg_id, count(*) OVER alike AS n_archetypes
    FROM ({ARCHETYPE_POOL})
    WHERE in_vintage || in_geometry_stories || in_geometry_floor_area
          || in_geometry_foundation_type || in_roof_material IS NOT NULL
    WINDOW alike AS (PARTITION BY in_vintage, in_geometry_stories, in_geometry_floor_area,
                                  in_geometry_foundation_type, in_roof_material)),
inputs AS (
    SELECT * FROM (SELECT bldg_id, COLUMNS('^in_')::TEXT FROM archetypes)
    UNPIVOT (x FOR column_name IN (COLUMNS('^in_'))))
SELECT first_bldg_id, column_name, n_archetypes, count(DISTINCT x) AS n_values
FROM members JOIN inputs USING (bldg_id) GROUP BY ALL HAVING n_values > 1
"""

CANDIDATE_COUNT_DISTRIBUTION = f"""
SELECT zip, coalesce(tier, 0) AS tier, n_candidates, count(*) AS n_homes
FROM ({ASSIGN_ARCHETYPES}) WHERE zip IS NOT NULL GROUP BY ALL
"""

ARCHETYPE_SHARES = f"""
SELECT *, n_homes / sum(n_homes) OVER (PARTITION BY zip) AS home_share,
       row_number() OVER ranked AS share_rank,
       sum(n_homes) OVER ranked / sum(n_homes) OVER (PARTITION BY zip) AS cumulative_share
FROM (SELECT zip, selected_bldg_id AS bldg_id, count(*) AS n_homes FROM ({ASSIGN_ARCHETYPES})
      WHERE zip IS NOT NULL AND selected_bldg_id IS NOT NULL GROUP BY ALL)
WINDOW ranked AS (PARTITION BY zip ORDER BY n_homes DESC, bldg_id)
"""

VINTAGE_MIX = f"""
SELECT zip, vintage, count(*) AS n_homes, count(*) FILTER (yr_built > 2020) AS n_after_2020,
       count(*) FILTER (area_bin = '4000+') AS n_oversized
FROM ({KEYED_HOMES}) WHERE zip IS NOT NULL GROUP BY ALL
"""

FLOOR_AREA_HISTOGRAM = f"""
WITH homes AS ({KEYED_HOMES}),
areas AS (
    SELECT 'all_homes' AS population, '' AS zip, main_area::DOUBLE AS x FROM homes
    UNION ALL SELECT 'zip_homes', zip, main_area FROM homes WHERE zip IS NOT NULL
    UNION ALL SELECT 'state_archetypes', '', in_sqft FROM archetypes WHERE in_state = 'TX'
    UNION ALL SELECT 'city_archetypes', '', in_sqft FROM archetypes
              WHERE in_state = 'TX' AND in_city = 'TX, Austin'
    UNION ALL SELECT unnest(['all_homes', 'state_archetypes', 'city_archetypes']), '', NULL)
SELECT population, zip, lo::INT AS bin_lo, (lo + 500)::INT AS bin_hi,
       count(*) FILTER (x >= lo AND (x < lo + 500 OR (x = 10000 AND lo = 9500))) AS n_values
FROM (SELECT *, unnest(range(0, 10000, 500)) AS lo FROM areas) GROUP BY ALL
"""

EQUAL_WIDTH_HISTOGRAMS = f"""
WITH series AS (
    SELECT 'main_area' AS series_name, 20 AS bins, main_area::DOUBLE AS x FROM ({KEYED_HOMES})
    UNION ALL SELECT 'in_sqft', 50, in_sqft FROM ({ARCHETYPE_POOL})
    UNION ALL SELECT 'n_candidates', 123, n_candidates FROM ({ASSIGN_ARCHETYPES})),
ranges AS (
    SELECT series_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
           max(x) + if(min(x) = max(x), 0.5, 0) AS hi, unnest(range(max(bins))) AS n
    FROM series WHERE x IS NOT NULL GROUP BY series_name)
SELECT series_name, n::INT AS bin_no, lo + (hi - lo) * n / bins AS bin_lo,
       lo + (hi - lo) * (n + 1) / bins AS bin_hi,
       count(*) FILTER (n = if(x = hi, bins - 1, floor((x - lo) * bins / (hi - lo)))) AS n_values
FROM series JOIN ranges USING (series_name) GROUP BY ALL
"""

COMPARE_ARCHETYPES = f"""
WITH listed AS (
    SELECT zip, bldg_id, share_rank, COLUMNS('^in_')::TEXT
    FROM ({ARCHETYPE_SHARES}) JOIN archetypes USING (bldg_id) WHERE share_rank <= 4)
SELECT zip, bldg_id, column_name, share_rank, if(column_name = 'in_sqft', NULL, cell) AS text_value,
       if(column_name = 'in_sqft', cell, NULL)::DOUBLE AS number_value
FROM listed UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^in_')))
QUALIFY count(DISTINCT cell) OVER (PARTITION BY zip, column_name) > 1
"""
