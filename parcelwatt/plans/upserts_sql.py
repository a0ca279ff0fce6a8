"""DuckDB SQL equivalents of the upsert jobs, computing each output table from scratch."""

from parcelwatt.plans.homes_sql import floor_summary_sql
from parcelwatt.plans.ingest_sql import (
    DETAIL_RECORDS,
    METER_FILE_READINGS,
    NEWEST_FIRST,
    PROPERTY_RECORDS,
)

MERGE_DETAIL_SUPPLEMENTS = f"""
WITH winners AS (
    SELECT * EXCLUDE (delivered_at, file_name, line_no) FROM ({DETAIL_RECORDS})
    WHERE prop_val_yr = 2023 AND prop_id + imprv_id + imprv_det_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imprv_det_id {NEWEST_FIRST}) = 1)
SELECT *, if(imprv_det_id IN (SELECT imprv_det_id FROM roll_details), 'updated', 'inserted')
              AS outcome
FROM winners
UNION ALL BY NAME
SELECT DISTINCT *, 'kept' AS outcome FROM roll_details ANTI JOIN winners USING (imprv_det_id)
"""

REFRESH_FLOOR_SUMMARY = f"""
WITH merged_details AS ({MERGE_DETAIL_SUPPLEMENTS}),
changed AS (SELECT * FROM merged_details WHERE outcome <> 'kept')
SELECT *, imprv_id IN (SELECT imprv_id FROM changed UNION
                       SELECT imprv_id FROM roll_details SEMI JOIN changed USING (imprv_det_id))
              AS refreshed
FROM ({floor_summary_sql("merged")})
"""

PROPERTY_VALUE_HISTORY = f"""
WITH states AS (
    SELECT prop_id, first(appraised_val ORDER BY rec_no) AS appraised_val,
           NULL::TIMESTAMP AS valid_from
    FROM roll_properties GROUP BY prop_id
    UNION ALL
    SELECT prop_id, first(appraised_val {NEWEST_FIRST}), delivered_at FROM ({PROPERTY_RECORDS})
    WHERE prop_val_yr = 2023 AND prop_id IS NOT NULL GROUP BY prop_id, delivered_at),
versions AS (
    SELECT * FROM states WINDOW w AS (PARTITION BY prop_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR appraised_val IS DISTINCT FROM lag(appraised_val) OVER w)
SELECT prop_id, (row_number() OVER w)::INT AS version_no, appraised_val, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(prop_id) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY prop_id ORDER BY valid_from NULLS FIRST)
"""

MERGE_METER_FILES = f"""
WITH originals AS (
    SELECT spid, ts, sum(kwh) AS old_kwh, true AS was_stored FROM meter_readings
    WHERE ts IS NOT NULL GROUP BY spid, ts),
revisions AS (
    SELECT spid, ts, sum(kwh) AS new_kwh, true AS is_revised FROM ({METER_FILE_READINGS})
    GROUP BY spid, ts, delivered_at, file_name
    QUALIFY row_number() OVER (PARTITION BY spid, ts ORDER BY delivered_at DESC, file_name DESC) = 1)
SELECT spid, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_entries,
       count(*) FILTER (is_revised AND was_stored) AS n_updated,
       count(*) FILTER (was_stored IS NULL) AS n_inserted,
       sum(if(is_revised, new_kwh, old_kwh)) AS kwh
FROM originals FULL JOIN revisions USING (spid, ts) GROUP BY ALL
"""
