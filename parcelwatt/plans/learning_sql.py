"""DuckDB SQL equivalents of the estimation jobs that have exact, deterministic results."""

from parcelwatt.plans.load_sql import COMPARISON_WITH_BASELINE
from parcelwatt.plans.matching_sql import ARCHETYPE_POOL, CANDIDATES, KEYED_HOMES

CANDIDATE_ENERGIES = f"""
SELECT zip, prop_id, energy FROM ({CANDIDATES})
LEFT JOIN (SELECT bldg_id, sum(kwh) AS energy FROM load_profiles GROUP BY bldg_id) USING (bldg_id)
WHERE zip IS NOT NULL
"""

EXPECTED_ZONE_ENERGY = f"""
SELECT zip, count(centre) AS n_homes, count(*) - count(centre) AS n_left_out,
       sum(centre) AS expected_kwh, sqrt(sum(spread)) AS stddev_kwh
FROM (SELECT zip, avg(energy) AS centre, var_pop(energy) AS spread FROM ({CANDIDATE_ENERGIES})
      GROUP BY zip, prop_id)
GROUP BY zip HAVING count(centre) > 0
"""

RAKE_ARCHETYPE_WEIGHTS = f"""
WITH RECURSIVE homes AS ({KEYED_HOMES}),
sweeps AS (
    SELECT 0 AS sweep, zip, vintage, area_bin, n_archetypes, per_vintage, per_area,
           n_archetypes::DOUBLE AS w
    FROM (SELECT in_vintage AS vintage, in_geometry_floor_area AS area_bin, count(*) AS n_archetypes
          FROM ({ARCHETYPE_POOL}) GROUP BY ALL)
    JOIN (SELECT zip, vintage, count(*) AS per_vintage FROM homes GROUP BY ALL) USING (vintage)
    JOIN (SELECT zip, area_bin, count(*) AS per_area FROM homes GROUP BY ALL) USING (zip, area_bin)
    UNION ALL
    SELECT * REPLACE (sweep + 1 AS sweep,
                      w * per_area / sum(w) OVER (PARTITION BY zip, area_bin) AS w)
    FROM (SELECT * REPLACE (w * per_vintage / sum(w) OVER (PARTITION BY zip, vintage) AS w)
          FROM sweeps WHERE sweep < 20))
SELECT zip, vintage, area_bin, n_archetypes, w AS cell_weight FROM sweeps WHERE sweep = 20
"""

CALIBRATE_ZONE_LOAD = f"""
WITH compared AS ({COMPARISON_WITH_BASELINE}),
fitted AS (
    SELECT zip, count(*) AS n_train,
           covar_pop(baseline_kwh, model_kwh) / var_pop(model_kwh) AS slope,
           avg(baseline_kwh) - slope * avg(model_kwh) AS intercept
    FROM compared WHERE baseline_kwh + model_kwh IS NOT NULL
    GROUP BY zip HAVING count(DISTINCT model_kwh) > 1)
SELECT zip, n_train, intercept, slope, count(model_kwh + kwh_2021) AS n_test,
       sqrt(avg(pow(model_kwh - kwh_2021, 2))) AS rmse_raw,
       sqrt(avg(pow(intercept + slope * model_kwh - kwh_2021, 2))) AS rmse_calibrated
FROM compared JOIN fitted USING (zip) GROUP BY ALL
"""
