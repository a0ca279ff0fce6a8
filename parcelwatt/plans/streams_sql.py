"""DuckDB SQL equivalents of the streaming jobs, computing each output table in a single batch."""

from parcelwatt.plans.ingest_sql import IMPROVEMENT_RECORDS, NEWEST_FIRST
from parcelwatt.plans.load_sql import MODEL_WITHOUT_LAST_READING

_BUILDING = """imprv_id, prop_id, imprv_type_desc, imprv_state_cd, imprv_homesite,
               imprv_homesite_pct, imprv_val"""

STREAM_BUILDING_UPSERTS = f"""
WITH winners AS (
    SELECT {_BUILDING}, count(*) OVER (PARTITION BY imprv_id) AS n_changes,
           delivered_at AS changed_at
    FROM ({IMPROVEMENT_RECORDS}) WHERE prop_val_yr = 2023 AND prop_id + imprv_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY imprv_id {NEWEST_FIRST}) = 1)
SELECT * FROM winners
UNION SELECT {_BUILDING}, 0, NULL FROM roll_improvements ANTI JOIN winners USING (imprv_id)
"""

STREAM_METER_DAILY_TOTALS = """
SELECT zip, ts::DATE AS load_date, count(*) AS n_readings,
       count(*) FILTER (received_at > ts + INTERVAL 48 HOUR) AS n_late, coalesce(sum(kwh), 0) AS kwh
FROM meter_readings WHERE zip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

STREAM_METER_LATEST = """
SELECT DISTINCT ON (spid, ts) spid, ts, zip, kwh, received_at
FROM meter_readings WHERE ts IS NOT NULL
ORDER BY received_at DESC, kwh DESC NULLS LAST, zip DESC NULLS LAST
"""

STREAM_METER_RUNS = """
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY spid ORDER BY ts) + INTERVAL 6 HOUR AS after_outage
    FROM meter_readings WHERE ts IS NOT NULL AND kwh IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_outage) OVER (PARTITION BY spid ORDER BY ts) AS run_no
    FROM marked)
SELECT spid, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, sum(kwh) AS kwh,
       date_sub('second', lag(max(ts)) OVER (PARTITION BY spid ORDER BY run_no), min(ts))
           AS gap_seconds
FROM numbered GROUP BY spid, run_no
"""

STREAM_LOAD_RESIDUALS = f"""
WITH modelled AS (
    SELECT zip, strftime(ts, '%m-%d') AS month_day, sum(model_kwh) AS model_kwh
    FROM ({MODEL_WITHOUT_LAST_READING}) GROUP BY ALL HAVING bool_and(model_kwh IS NOT NULL))
SELECT zip, ts::DATE AS load_date, sum(kwh) AS metered_kwh, model_kwh,
       sum(kwh) / model_kwh AS load_ratio, round(load_ratio, 6) NOT BETWEEN 0.5 AND 2 AS alert
FROM (SELECT *, strftime(ts, '%m-%d') AS month_day FROM meter_readings)
JOIN modelled USING (zip, month_day)
WHERE kwh IS NOT NULL AND model_kwh > 0 GROUP BY zip, load_date, model_kwh
"""
