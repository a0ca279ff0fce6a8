"""DuckDB SQL implementations of the electricity load jobs."""

from parcelwatt.plans.ingest_sql import NEWEST_FIRST
from parcelwatt.plans.matching_sql import ASSIGN_ARCHETYPES, KEYED_HOMES

_COMMON_CALENDAR_TS = (
    "make_timestamp(1904, month(ts), day(ts), hour(ts), minute(ts), 0)"
)
_ASSIGNED_ARCHETYPE_COUNTS = f"""
SELECT selected_bldg_id AS bldg_id, count(*) AS n_homes FROM ({ASSIGN_ARCHETYPES})
WHERE selected_bldg_id IS NOT NULL GROUP BY ALL
"""

STAGE_PROFILE_FILES = f"""
SELECT bldg_id, bldg_id || '-0.parquet' AS file_name, n_homes, count(ts) AS n_readings,
       sum(kwh) AS total_kwh
FROM ({_ASSIGNED_ARCHETYPE_COUNTS}) LEFT JOIN load_profiles USING (bldg_id) GROUP BY ALL
"""

PROFILE_MATRIX = f"""
SELECT ts, {", ".join(f"max(kwh) FILTER (place = {n}) AS kwh_{n}" for n in range(1, 11))}
FROM (SELECT *, row_number() OVER (ORDER BY n_homes DESC, bldg_id) AS place FROM ({_ASSIGNED_ARCHETYPE_COUNTS}))
JOIN load_profiles USING (bldg_id) WHERE place <= 10 GROUP BY ts
"""

SEASONAL_LOAD_SHAPE = """
SELECT in_vintage, month(ts)::INT AS month_no, isodow(ts) > 5 AS is_weekend,
       hour(ts)::INT AS hour_no, count(DISTINCT bldg_id) AS n_archetypes, count(*) AS n_readings,
       avg(kwh) AS mean_kwh,
       1000 * sum(kwh) FILTER (in_sqft > 0) / sum(in_sqft) FILTER (in_sqft > 0) AS kwh_per_1000_sqft
FROM load_profiles JOIN archetypes USING (bldg_id)
WHERE kwh IS NOT NULL AND in_vintage IS NOT NULL GROUP BY ALL
"""

METER_YEAR_PIVOT = f"""
SELECT *, list_avg([kwh_2017, kwh_2018, kwh_2019, kwh_2020]) AS baseline_kwh
FROM (SELECT zip, {_COMMON_CALENDAR_TS} AS ts,
             sum(kwh) FILTER (year(ts) = 2017) AS kwh_2017,
             sum(kwh) FILTER (year(ts) = 2018) AS kwh_2018,
             sum(kwh) FILTER (year(ts) = 2019) AS kwh_2019,
             sum(kwh) FILTER (year(ts) = 2020) AS kwh_2020,
             sum(kwh) FILTER (year(ts) = 2021) AS kwh_2021
      FROM meter_readings WHERE zip IS NOT NULL AND year(ts) BETWEEN 2017 AND 2021 GROUP BY 1, 2)
"""

_ZONE_LOADS = """
SELECT zip, date_trunc('minute', ts) AS ts, year(ts)::INT AS reading_year, round(sum(kwh), 6) AS kwh
FROM meter_readings WHERE zip IS NOT NULL AND ts IS NOT NULL AND kwh IS NOT NULL GROUP BY 1, 2, 3
"""

ZONE_PEAK_LOAD = f"""
WITH loads AS ({_ZONE_LOADS}),
system_peaks AS (
    SELECT reading_year, first(ts ORDER BY total DESC, ts) AS system_peak_ts
    FROM (SELECT reading_year, ts, round(sum(kwh), 6) AS total FROM loads GROUP BY ALL)
    GROUP BY reading_year)
SELECT zip, reading_year, max(kwh) AS peak_kwh, first(ts ORDER BY kwh DESC, ts) AS peak_ts,
       if(max(kwh) > 0, avg(kwh) / max(kwh), NULL) AS load_factor, system_peak_ts,
       max(kwh) FILTER (ts = system_peak_ts) AS coincident_kwh
FROM loads JOIN system_peaks USING (reading_year) GROUP BY ALL
"""

LOAD_DURATION_CURVE = f"""
SELECT zip, pct::INT AS pct_of_time, len(loads) AS n_periods,
       loads[greatest(1, ceil(pct * len(loads) / 100))::BIGINT] AS kwh
FROM (SELECT zip, list(kwh ORDER BY kwh DESC) AS loads, unnest(range(0, 101, 5)) AS pct
      FROM ({_ZONE_LOADS}) GROUP BY zip)
"""

ZONE_MODEL_LOAD = f"""
WITH drawing AS (
    SELECT *, area_bin <> '4000+' AS clean, count(*) OVER (PARTITION BY zip) AS n_homes,
           count(*) FILTER (area_bin <> '4000+') OVER (PARTITION BY zip) AS n_clean
    FROM ({ASSIGN_ARCHETYPES}) WHERE zip IS NOT NULL AND selected_bldg_id IS NOT NULL)
SELECT zip, ts, n_homes, count(kwh) AS n_covered,
       if(count(kwh) = n_homes, sum(kwh), NULL) AS model_kwh,
       if(count(kwh) FILTER (clean) = n_clean, sum(kwh) FILTER (clean), NULL) AS clean_kwh
FROM drawing JOIN load_profiles ON bldg_id = selected_bldg_id GROUP BY zip, ts, n_homes, n_clean
"""

PEAK_LOAD_SHARES = f"""
WITH drawing AS MATERIALIZED (
    SELECT zip, vintage, selected_bldg_id AS bldg_id
    FROM ({ASSIGN_ARCHETYPES}) JOIN ({KEYED_HOMES}) USING (prop_id, zip) WHERE selected_bldg_id IS NOT NULL),
peaks AS (
    SELECT zip, ts, sum(kwh) AS total FROM drawing JOIN load_profiles USING (bldg_id) WHERE kwh IS NOT NULL
    GROUP BY zip, ts QUALIFY row_number() OVER (PARTITION BY zip ORDER BY round(sum(kwh), 6) DESC, ts) = 1)
SELECT zip, vintage, ts AS peak_ts, count(*) AS n_homes, count(kwh) AS n_covered, sum(kwh) AS kwh_at_peak,
       sum(kwh) / nullif(total, 0) AS peak_share
FROM drawing JOIN peaks USING (zip) LEFT JOIN load_profiles USING (bldg_id, ts) GROUP BY zip, vintage, ts, total
"""

MODEL_WITHOUT_LAST_READING = f"""
SELECT * FROM ({ZONE_MODEL_LOAD}) QUALIFY ts < max(ts) OVER (PARTITION BY zip)
"""

COMPARISON_WITH_BASELINE = f"""
SELECT * FROM ({METER_YEAR_PIVOT})
LEFT JOIN (SELECT zip, moved AS ts, model_kwh, clean_kwh
           FROM (SELECT *, {_COMMON_CALENDAR_TS} AS moved FROM ({MODEL_WITHOUT_LAST_READING})
                 QUALIFY row_number() OVER (PARTITION BY zip, moved ORDER BY ts) = 1))
USING (zip, ts)
"""
ZONE_LOAD_COMPARISON = (
    f"SELECT * EXCLUDE (baseline_kwh) FROM ({COMPARISON_WITH_BASELINE})"
)

_DATE_SPINE = (
    "unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS d"
)
_TOTALS = "coalesce(sum(COLUMNS('kwh')), 0)"


def _period_totals_sql(period_expr: str) -> str:
    return f"""
    WITH series AS ({ZONE_LOAD_COMPARISON})
    SELECT days.zip, {period_expr}, {_TOTALS}
    FROM (SELECT zip, {_DATE_SPINE} FROM series GROUP BY zip) days
    LEFT JOIN series ON series.zip = days.zip AND ts::DATE = d GROUP BY 1, 2"""


DAILY_LOAD_COMPARISON = _period_totals_sql("d AS load_date")
MONTHLY_LOAD_COMPARISON = _period_totals_sql("last_day(d) AS month_end")

TWO_ZONE_COMPARISON = f"""
WITH compared AS ({COMPARISON_WITH_BASELINE})
SELECT a.ts, a.baseline_kwh AS metered_78741, a.model_kwh AS model_78741,
       b.baseline_kwh AS metered_78733, b.model_kwh AS model_78733
FROM compared a LEFT JOIN compared b ON a.ts = b.ts AND b.zip = '78733' WHERE a.zip = '78741'
"""

TWO_ZONE_PERIOD_MEANS = f"""
WITH series AS ({TWO_ZONE_COMPARISON}),
dated AS (SELECT * FROM (SELECT {_DATE_SPINE} FROM series) LEFT JOIN series ON ts::DATE = d)
SELECT 'day' AS grain, d AS period_end, avg(COLUMNS('_787')) FROM dated GROUP BY 2
UNION ALL SELECT 'month', last_day(d), avg(COLUMNS('_787')) FROM dated GROUP BY 2
"""

MODEL_ERROR_METRICS = f"""
SELECT zip, count(*) AS n_periods, avg(abs(m - o)) AS mae, sqrt(avg(pow(m - o, 2))) AS rmse,
       avg(m - o) / nullif(avg(o), 0) AS nmbe, rmse / nullif(avg(o), 0) AS cv_rmse,
       if(count(DISTINCT m) > 1 AND count(DISTINCT o) > 1, corr(m, o), NULL) AS correlation
FROM (SELECT zip, model_kwh AS m, baseline_kwh AS o FROM ({COMPARISON_WITH_BASELINE}))
WHERE m + o IS NOT NULL GROUP BY zip
"""

HOMES_VERSUS_METERS = rf"""
WITH labelled AS (
    SELECT *, regexp_extract(
        line_text, '^"?-([0-9]+)"?,"Total ([0-9]{{5}})_RES \(([0-9][0-9,]*)\) meters"(,|$)',
        ['spid', 'zip', 'meters']) AS g
    FROM landing_lines WHERE feed = 'METER_GROUPS'),
listed AS (
    SELECT * FROM labelled WHERE g.spid <> ''
    QUALIFY row_number() OVER (PARTITION BY g.spid::BIGINT {NEWEST_FIRST}) = 1)
SELECT zip, coalesce(homes, 0) AS n_homes, coalesce(spids, 0) AS n_groups,
       coalesce(meters, 0)::BIGINT AS n_meters, n_homes - n_meters AS surplus_homes
FROM (SELECT zip, count(*) AS homes FROM ({KEYED_HOMES}) WHERE zip IS NOT NULL GROUP BY zip)
FULL JOIN (SELECT g.zip AS zip, count(*) AS spids, sum(replace(g.meters, ',', '')::BIGINT) AS meters
           FROM listed GROUP BY 1) USING (zip)
"""
