"""DuckDB SQL equivalents of the data quality and profiling jobs."""

from parcelwatt.plans.homes_sql import SINGLE_FAMILY_SUMMARY
from parcelwatt.plans.ingest_sql import FIELD_VALUES, LAYOUT

VALIDATE_EXPORT_LINES = f"""
WITH export_lines AS (
    SELECT *, trim(line_text, ' ' || chr(9)) = '' AS is_blank,
           min(line_no) OVER (PARTITION BY file_name, line_text) AS first_line_no
    FROM landing_lines
    JOIN (SELECT feed, max(end_pos) AS width FROM ({LAYOUT}) GROUP BY feed) USING (feed)),
filled AS (SELECT * FROM export_lines WHERE NOT is_blank),
fields AS ({FIELD_VALUES})
SELECT file_name, line_no, 'blank' AS problem, feed FROM export_lines WHERE is_blank
UNION SELECT file_name, line_no, 'short', feed FROM filled WHERE length(line_text) < width
UNION SELECT file_name, line_no, 'long', feed FROM filled WHERE length(line_text) > width
UNION SELECT file_name, line_no, 'repeat', feed FROM filled WHERE line_no > first_line_no
UNION SELECT file_name, line_no, 'bad_id', feed FROM fields
      WHERE field_name IN ('prop_id', 'imprv_id', 'imprv_det_id') AND field_value IS NULL
UNION SELECT file_name, line_no, 'wrong_year', feed FROM fields
      WHERE field_name = 'prop_val_yr' AND field_value IS DISTINCT FROM '2023'
"""


def _rule_violations_sql(
    rule_name: str, table: str, key: str, violation_predicate: str
) -> str:
    return f"""SELECT '{rule_name}' AS rule_name, {key} AS record_id, count(*) AS n_rows
               FROM {table} t WHERE {violation_predicate} GROUP BY {key}"""


VALIDATE_ROLL = "\nUNION ALL\n".join(
    [
        _rule_violations_sql(
            "repeated_property",
            "roll_properties",
            "prop_id",
            "(SELECT count(*) FROM roll_properties p WHERE p.prop_id = t.prop_id) > 1",
        ),
        _rule_violations_sql(
            "property_without_building",
            "roll_properties",
            "prop_id",
            "prop_id NOT IN (SELECT prop_id FROM roll_improvements)",
        ),
        _rule_violations_sql(
            "building_without_property",
            "roll_improvements",
            "imprv_id",
            "prop_id NOT IN (SELECT prop_id FROM roll_properties)",
        ),
        _rule_violations_sql(
            "building_without_floor",
            "roll_improvements",
            "imprv_id",
            """imprv_id NOT IN (SELECT imprv_id FROM roll_details
                   WHERE imprv_det_type_cd IN ('1ST', '2ND', '3RD', '4TH', '5TH', 'ADDL'))""",
        ),
        _rule_violations_sql(
            "detail_without_building",
            "roll_details",
            "imprv_det_id",
            "imprv_id NOT IN (SELECT imprv_id FROM roll_improvements)",
        ),
        _rule_violations_sql(
            "detail_on_other_property",
            "roll_details",
            "imprv_det_id",
            """EXISTS (SELECT 1 FROM roll_improvements b
                       WHERE b.imprv_id = t.imprv_id AND b.prop_id <> t.prop_id)""",
        ),
        _rule_violations_sql(
            "detail_without_year",
            "roll_details",
            "imprv_det_id",
            "yr_built IS NULL OR yr_built = 0",
        ),
        _rule_violations_sql(
            "attribute_without_detail",
            "roll_attributes",
            "imprv_det_id",
            "imprv_det_id NOT IN (SELECT imprv_det_id FROM roll_details)",
        ),
    ]
)

METER_QUALITY_REPORT = """
SELECT spid, count(*) AS n_rows,
       count(*) FILTER (zip IS NULL OR ts IS NULL OR kwh IS NULL) AS n_incomplete,
       count(*) FILTER (kwh < 0) AS n_negative,
       count(*) FILTER (received_at > ts + INTERVAL 48 HOUR) AS n_late,
       count(ts) - count(DISTINCT ts) AS n_surplus, min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(max(slot) - min(slot) + 1 - count(DISTINCT slot) FILTER (kwh IS NOT NULL), 0)
           AS n_empty_slots
FROM (SELECT *, floor(epoch(ts) / 14400)::BIGINT AS slot FROM meter_readings)
GROUP BY spid
"""

CATALOG_DOMAINS = """
SELECT domain_name,
       row_number() OVER (PARTITION BY domain_name ORDER BY domain_value NULLS LAST) AS sort_pos,
       domain_value, count(*) AS n_rows
FROM (SELECT 'zip' AS domain_name, situs_zip AS domain_value FROM roll_properties
      UNION ALL SELECT 'building_type', imprv_type_desc FROM roll_improvements
      UNION ALL SELECT 'detail_type', imprv_det_type_desc FROM roll_details
      UNION ALL SELECT 'foundation', imprv_attr_cd FROM roll_attributes
                WHERE imprv_attr_desc = 'Foundation'
      UNION ALL SELECT 'roof', imprv_attr_cd FROM roll_attributes
                WHERE imprv_attr_desc = 'Roof Covering')
GROUP BY domain_name, domain_value
"""

# Append an all-null row so that unpivoting an empty table still yields its columns.
_UNION_NULL_ROW = "UNION ALL BY NAME SELECT NULL AS prop_id"


def _unpivot_numeric_sql(table: str, column_pattern: str) -> str:
    return f"""SELECT '{table}' AS table_name, *
               FROM (SELECT COLUMNS('{column_pattern}')::DOUBLE FROM {table} {_UNION_NULL_ROW})
               UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))"""


NARROW_NUMERIC_TYPES = f"""
SELECT table_name, column_name, count(x) AS n_filled, min(x) AS min_value, max(x) AS max_value,
       CASE WHEN count(x) = 0 THEN 'tinyint'
            WHEN bool_and(x = floor(x) AND x BETWEEN -128 AND 127) THEN 'tinyint'
            WHEN bool_and(x = floor(x) AND x BETWEEN -32768 AND 32767) THEN 'smallint'
            WHEN bool_and(x = floor(x) AND x BETWEEN -2147483648 AND 2147483647) THEN 'int'
            WHEN bool_and(x = floor(x) AND abs(x) < pow(2, 63)) THEN 'bigint'
            WHEN bool_and(x = x::FLOAT::DOUBLE) THEN 'float'
            ELSE 'double' END AS narrow_type
FROM ({_unpivot_numeric_sql("roll_properties", "_(no|id|yr|val|value|cap|acres)$")}
      UNION ALL {_unpivot_numeric_sql("roll_improvements", "_(id|yr|val|pct)$")}
      UNION ALL {_unpivot_numeric_sql("roll_details", "_(id|yr|val|built|area)$")}
      UNION ALL {_unpivot_numeric_sql("roll_attributes", "_(id|yr)$")})
GROUP BY table_name, column_name
"""

SUMMARY_CONSTANT_COLUMNS = f"""
SELECT column_name, count(x) AS n_filled, count(DISTINCT x) > 1 AS varies,
       count(DISTINCT x) > 1 OR column_name = 'prop_val_yr' AS kept
FROM (SELECT COLUMNS(*)::TEXT FROM ({SINGLE_FAMILY_SUMMARY}) {_UNION_NULL_ROW})
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""


def _duplicate_keys_sql(table: str, key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
           n_rows - n_keys AS surplus_rows, count(*) FILTER (n > 1) AS repeated_keys,
           coalesce(max(n), 0) AS max_rows
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {key})"""


DUPLICATE_KEY_COUNTS = f"""
{_duplicate_keys_sql("roll_properties", "prop_id")}
UNION ALL {_duplicate_keys_sql("roll_improvements", "imprv_id")}
UNION ALL {_duplicate_keys_sql("roll_details", "imprv_det_id")}
UNION ALL {_duplicate_keys_sql("roll_attributes", "imprv_det_id, imprv_attr_desc")}
UNION ALL {_duplicate_keys_sql("parcels", "prop_id")}
UNION ALL {_duplicate_keys_sql("footprints", "osmid")}
"""

FLAG_REPEATED_ROOFS = """
SELECT prop_id,
       row_number() OVER (PARTITION BY prop_id
                          ORDER BY imprv_id, imprv_det_id, imprv_attr_cd NULLS LAST) AS occurrence,
       imprv_id, imprv_det_id, imprv_attr_cd, occurrence > 1 AS is_repeat
FROM roll_attributes WHERE imprv_attr_desc = 'Roof Covering'
"""

AMBIGUOUS_ATTRIBUTES = """
SELECT prop_id, prop_val_yr, imprv_id, imprv_det_id, imprv_attr_desc, count(*) AS n_rows,
       count(DISTINCT imprv_attr_cd) AS n_codes,
       coalesce(string_agg(DISTINCT imprv_attr_cd, '|' ORDER BY imprv_attr_cd), '') AS codes,
       n_codes > 1 AS conflicting
FROM roll_attributes WHERE imprv_attr_desc IS NOT NULL
GROUP BY prop_id, prop_val_yr, imprv_id, imprv_det_id, imprv_attr_desc HAVING count(*) > 1
"""

REPAIR_METER_SERIES = """
WITH periods AS (
    SELECT spid, t, hour(t) AS h, max(zip) AS zip, first(kwh ORDER BY received_at DESC, kwh DESC) AS kwh
    FROM (SELECT *, time_bucket(INTERVAL 4 HOURS, ts + INTERVAL 2 HOURS) AS t FROM meter_readings)
    WHERE ts IS NOT NULL AND kwh IS NOT NULL GROUP BY spid, t),
positive AS (SELECT * FROM periods WHERE kwh > 0),
located AS (SELECT * FROM periods WHERE zip IS NOT NULL),
judged AS (
    SELECT p.*, CASE WHEN p.kwh <= 0 THEN 'not_positive'
                     WHEN p.kwh > 3 * greatest(a.kwh, b.kwh) THEN 'spike' END AS fault
    FROM periods p
    ASOF LEFT JOIN positive a ON p.spid = a.spid AND p.h = a.h AND p.t > a.t
    ASOF LEFT JOIN positive b ON p.spid = b.spid AND p.h = b.h AND p.t < b.t),
steps AS (
    SELECT *, lead(kwh) OVER days AS next_kwh, date_diff('day', t, lead(t) OVER days) AS n_days
    FROM judged WHERE fault IS NULL WINDOW days AS (PARTITION BY spid, h ORDER BY t)),
estimates AS (
    SELECT spid, h, t + to_days(d::INT) AS t, kwh + (next_kwh - kwh) * d / n_days AS estimate
    FROM (SELECT *, unnest(range(1, n_days)) AS d FROM steps WHERE n_days <= 8)),
series AS (SELECT * FROM judged FULL JOIN estimates USING (spid, h, t))
SELECT s.spid, coalesce(a.zip, b.zip) AS zip, s.t AS ts,
       coalesce(s.estimate, if(s.fault IS NULL, s.kwh, NULL)) AS kwh, s.kwh AS raw_kwh,
       if(s.kwh IS NULL, 'missing', s.fault) AS fault
FROM series s
ASOF LEFT JOIN located a ON s.spid = a.spid AND s.h = a.h AND s.t >= a.t
ASOF LEFT JOIN located b ON s.spid = b.spid AND s.h = b.h AND s.t < b.t
"""
