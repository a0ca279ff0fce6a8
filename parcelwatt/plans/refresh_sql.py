"""DuckDB SQL equivalents of the refresh jobs, fully recomputed from the roll before and after supplements."""

from parcelwatt.plans.homes_sql import SINGLE_FAMILY_SUMMARY, home_summary_sql
from parcelwatt.plans.ingest_sql import RESTATED_TABLES
from parcelwatt.plans.matching_sql import (
    ASSIGN_ARCHETYPES,
    assignment_of,
    keyed_homes_sql,
)


def _updated_table_cte(table: str, key: str = "prop_id") -> str:
    return f"""updated_{table} AS MATERIALIZED (
        SELECT * FROM roll_{table}
        WHERE prop_id NOT IN (SELECT prop_id FROM new_{table}) AND {key} NOT IN (SELECT {key} FROM new_{table})
        UNION ALL BY NAME SELECT * FROM new_{table})"""


_UPDATED_TABLES = f"""{RESTATED_TABLES}, {_updated_table_cte("properties")}, {_updated_table_cte("improvements", "imprv_id")},
{_updated_table_cte("details", "imprv_det_id")}, {_updated_table_cte("attributes")}"""
_COMPARED_COLUMNS = "imprv_id, situs_zip, appraised_val, num_floors, main_area, yr_built, foundation, roof_covering"

UPDATE_ROLL_CATALOG = f"""
WITH {_UPDATED_TABLES},
earlier AS (SELECT prop_id, {_COMPARED_COLUMNS} FROM ({SINGLE_FAMILY_SUMMARY})),
later AS (SELECT prop_id, {_COMPARED_COLUMNS} FROM ({home_summary_sql("updated")}))
SELECT prop_id,
       CASE WHEN prop_id NOT IN (SELECT prop_id FROM earlier) THEN 'added'
            WHEN prop_id NOT IN (SELECT prop_id FROM later) THEN 'removed'
            WHEN prop_id IN (SELECT prop_id FROM (FROM earlier INTERSECT FROM later)) THEN 'same'
            ELSE 'changed' END AS outcome, {_COMPARED_COLUMNS}
FROM (SELECT prop_id FROM earlier UNION SELECT prop_id FROM later) LEFT JOIN later USING (prop_id)
"""

REFRESH_LOAD_STUDY = f"""
WITH {_UPDATED_TABLES},
homes AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY is_after, zip) AS n_homes,
           count(*) OVER (PARTITION BY zip, prop_id) AS n_times,
           count(*) OVER (PARTITION BY zip, prop_id, area_bin, selected_bldg_id) AS n_alike
    FROM (SELECT false AS is_after, * FROM ({ASSIGN_ARCHETYPES})
          UNION ALL SELECT true, * FROM ({assignment_of(keyed_homes_sql(home_summary_sql("updated")))}))
    WHERE zip IS NOT NULL AND selected_bldg_id IS NOT NULL),
loads AS (
    SELECT is_after, zip, ts, sum(kwh) AS kwh FROM homes JOIN load_profiles ON bldg_id = selected_bldg_id
    GROUP BY is_after, zip, ts HAVING count(kwh) = max(n_homes)),
moves AS (
    SELECT zip, count(*) FILTER (NOT is_after) AS homes_before, count(*) FILTER (is_after) AS homes_after,
           count(*) FILTER (is_after AND n_times = 1) AS n_entered,
           count(*) FILTER (NOT is_after AND n_times = 1) AS n_left,
           count(*) FILTER (is_after AND n_times > n_alike) AS n_rematched, min(n_alike) = 1 AS refreshed
    FROM homes GROUP BY zip)
SELECT moves.*, count(*) FILTER (NOT is_after) AS periods_before, count(*) FILTER (is_after) AS periods_after,
       sum(kwh) FILTER (NOT is_after) AS kwh_before, sum(kwh) FILTER (is_after) AS kwh_after
FROM moves LEFT JOIN loads USING (zip) GROUP BY ALL
"""
