"""DuckDB SQL equivalents of the ingest jobs."""

from parcelwatt.plans.homes_sql import BASE_COLUMNS, home_summary_sql

_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
_PADDING = "' ' || chr(9)"

LAYOUT = """
SELECT feed, field_name, start_pos, end_pos, contains(field_name, '_val') AS repaired,
       CASE WHEN datatype LIKE 'int(%' AND digits < 5 THEN 'smallint'
            WHEN datatype LIKE 'int(%' AND digits < 10 THEN 'int'
            WHEN datatype LIKE 'int(%' THEN 'bigint'
            WHEN datatype LIKE 'numeric(%' AND contains(field_name, '_yr') THEN 'smallint'
            WHEN datatype LIKE 'numeric(%' THEN 'double'
            ELSE 'string' END AS type_name
FROM (SELECT *, regexp_extract(datatype, '[0-9]+')::INT AS digits FROM export_layout)
UNION ALL
SELECT 'IMP_DET', field_name, start_pos, end_pos, false, type_name
FROM (VALUES ('prop_id', 1, 12, 'bigint'), ('prop_val_yr', 13, 16, 'int'),
             ('imprv_id', 17, 28, 'bigint'), ('imprv_det_id', 29, 40, 'bigint'),
             ('imprv_det_type_cd', 41, 50, 'string'), ('imprv_det_type_desc', 51, 75, 'string'),
             ('imprv_det_class_cd', 76, 85, 'string'), ('yr_built', 86, 89, 'int'),
             ('depreciation_yr', 90, 93, 'int'), ('imprv_det_area', 94, 108, 'bigint'),
             ('imprv_det_val', 109, 122, 'bigint')) AS t(field_name, start_pos, end_pos, type_name)
"""

# One row per line and field, with the field's text if it is valid for the field's type.
FIELD_VALUES = f"""
SELECT feed, delivered_at, file_name, line_no, field_name,
       CASE WHEN type_name = 'string' THEN nullif(cut, '')
            WHEN NOT regexp_full_match(cut, '{_NUMBER}') THEN NULL
            WHEN type_name = 'double' THEN cut
            WHEN type_name = 'smallint' THEN try_cast(split_part(cut, '.', 1) AS SMALLINT)::TEXT
            WHEN type_name = 'int' THEN try_cast(split_part(cut, '.', 1) AS INT)::TEXT
            ELSE try_cast(split_part(cut, '.', 1) AS BIGINT)::TEXT END AS field_value
FROM (SELECT *, trim(substr(line_text, start_pos, end_pos - start_pos + 1), {_PADDING}) AS raw,
             if(repaired, replace(raw, '00-', ''), raw) AS cut
      FROM landing_lines JOIN ({LAYOUT}) USING (feed)
      WHERE trim(line_text, {_PADDING}) <> '')
"""


def _records_sql(feed: str, columns: str) -> str:
    field_exprs = [
        f"(max(field_value) FILTER (field_name = '{name}'))::{sql_type} AS {name}"
        for name, sql_type in map(str.split, columns.split(","))
    ]
    return f"""SELECT {", ".join(field_exprs)}, delivered_at, file_name, line_no
               FROM ({FIELD_VALUES}) WHERE feed = '{feed}' GROUP BY ALL"""


PROPERTY_RECORDS = _records_sql(
    "PROP",
    """prop_id BIGINT, prop_type_cd TEXT, prop_val_yr SMALLINT, geo_id TEXT,
    situs_street_prefx TEXT, situs_street TEXT, situs_street_suffix TEXT, situs_city TEXT,
    situs_zip TEXT, legal_desc TEXT, abs_subdv_cd TEXT, hood_cd TEXT, block TEXT,
    land_hstd_val BIGINT, land_non_hstd_val BIGINT, imprv_hstd_val BIGINT,
    imprv_non_hstd_val BIGINT, appraised_val BIGINT, ten_percent_cap BIGINT, assessed_val BIGINT,
    deed_page INT, en_exempt TEXT, pc_exempt TEXT, so_exempt TEXT, eco_exempt TEXT,
    imprv_state_cd TEXT, land_acres DOUBLE, market_value BIGINT, situs_num TEXT, situs_unit TEXT""",
)
IMPROVEMENT_RECORDS = _records_sql(
    "IMP_INFO",
    """prop_id BIGINT, prop_val_yr SMALLINT, imprv_id BIGINT, imprv_type_cd TEXT,
    imprv_type_desc TEXT, imprv_state_cd TEXT, imprv_homesite TEXT, imprv_val BIGINT,
    imprv_homesite_pct DOUBLE, unit_count SMALLINT, omitted TEXT, omitted_val DOUBLE""",
)
DETAIL_RECORDS = _records_sql(
    "IMP_DET",
    """prop_id BIGINT, prop_val_yr INT, imprv_id BIGINT, imprv_det_id BIGINT,
    imprv_det_type_cd TEXT, imprv_det_type_desc TEXT, imprv_det_class_cd TEXT, yr_built INT,
    depreciation_yr INT, imprv_det_area BIGINT, imprv_det_val BIGINT""",
)
ATTRIBUTE_RECORDS = _records_sql(
    "IMP_ATR",
    """prop_id BIGINT, prop_val_yr SMALLINT, imprv_id BIGINT, imprv_det_id BIGINT,
    imprv_attr_id INT, imprv_attr_desc TEXT, imprv_attr_cd TEXT, imprv_attr_val DOUBLE""",
)

_FIELDS = "* EXCLUDE (delivered_at, file_name, line_no)"
INGEST_PROPERTIES = f"SELECT {_FIELDS} FROM ({PROPERTY_RECORDS})"
INGEST_IMPROVEMENTS = f"SELECT {_FIELDS} FROM ({IMPROVEMENT_RECORDS})"
INGEST_DETAILS = f"SELECT {_FIELDS} FROM ({DETAIL_RECORDS})"
INGEST_ATTRIBUTES = f"SELECT {_FIELDS} FROM ({ATTRIBUTE_RECORDS})"

INGEST_PROPERTIES_ALL_FIELDS = f"""
SELECT field_name, (row_number() OVER (ORDER BY start_pos))::INT AS column_pos, type_name,
       count(line_no) AS n_rows, count(field_value) AS n_filled
FROM ({LAYOUT}) LEFT JOIN ({FIELD_VALUES}) USING (feed, field_name)
WHERE feed = 'PROP' AND field_name NOT IN ('filler', 'mineral_lease_name', 'mineral_lease_operator')
GROUP BY field_name, start_pos, type_name
"""

INGEST_EXPORT_RESUMABLE = f"""
SELECT file_name, feed, count(line_no) AS n_rows, count(DISTINCT field_value) AS n_properties,
       count(line_no) - count(field_value) AS n_without_id
FROM (SELECT DISTINCT file_name, feed FROM landing_lines
      WHERE feed IN ('PROP', 'IMP_INFO', 'IMP_DET', 'IMP_ATR'))
LEFT JOIN (SELECT * FROM ({FIELD_VALUES}) WHERE field_name = 'prop_id') USING (file_name, feed)
GROUP BY ALL
"""

NEWEST_FIRST = "ORDER BY delivered_at DESC, file_name DESC, line_no DESC"


def _restated_records_sql(
    records_query: str, ids: str, dedup_key: str | None = None
) -> str:
    latest_delivery_query = f"""
        SELECT * REPLACE (prop_val_yr::INT AS prop_val_yr), line_no AS rec_no FROM ({records_query})
        WHERE prop_val_yr = 2023 AND {ids} IS NOT NULL
        QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY prop_id)"""
    if dedup_key is None:
        return latest_delivery_query
    return f"""SELECT * FROM ({latest_delivery_query})
               QUALIFY row_number() OVER (PARTITION BY {dedup_key} {NEWEST_FIRST}) = 1"""


RESTATED_TABLES = f"""
new_properties AS ({_restated_records_sql(PROPERTY_RECORDS, "prop_id", "prop_id")}),
new_improvements AS ({_restated_records_sql(IMPROVEMENT_RECORDS, "prop_id + imprv_id", "imprv_id")}),
new_details AS ({_restated_records_sql(DETAIL_RECORDS, "prop_id + imprv_id + imprv_det_id", "imprv_det_id")}),
new_attributes AS ({_restated_records_sql(ATTRIBUTE_RECORDS, "prop_id + imprv_id + imprv_det_id")})
"""
SUMMARY_FROM_EXPORT = (
    f"WITH {RESTATED_TABLES} SELECT {BASE_COLUMNS} FROM ({home_summary_sql('new')})"
)

PAGE_FEATURES = r"""
WITH features AS (
    SELECT delivered_at, file_name, generate_subscripts(members, 1) AS feature_no,
           unnest(members) AS feature
    FROM (SELECT *, if(json_valid(line_text), json_extract(line_text, '$.features[*]'), NULL)
                 AS members
          FROM landing_lines WHERE feed = 'PARCEL_PAGE')),
points AS (
    SELECT *, list_transform(
        regexp_extract_all(feature ->> '$.geometry.coordinates', '\[[^\[\]]+\]'),
        lambda pair: pair::DOUBLE[]) AS pairs,
        list_transform(pairs, lambda pair: pair[1]) AS xs,
        list_transform(pairs, lambda pair: pair[2]) AS ys
    FROM features)
SELECT file_name, feature_no::INT AS feature_no,
       (feature ->> '$.properties.OBJECTID')::BIGINT AS objectid,
       (feature ->> '$.properties.PROP_ID')::BIGINT AS prop_id,
       feature ->> '$.properties.situs_zip' AS situs_zip,
       feature ->> '$.properties.situs_address' AS situs_address,
       (feature ->> '$.properties.deed_acres')::DOUBLE AS deed_acres,
       feature ->> '$.geometry.type' AS geom_type, len(pairs)::INT AS n_points,
       list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax,
       delivered_at
FROM points
"""
INGEST_PARCEL_PAGES = f"SELECT * EXCLUDE (delivered_at) FROM ({PAGE_FEATURES})"

METER_FILE_READINGS = rf"""
WITH fields AS (
    SELECT *, regexp_replace(split_part(line_text, ',', 1), '^"(.*)"$', '\1') AS field_1,
              regexp_replace(split_part(line_text, ',', 2), '^"(.*)"$', '\1') AS field_2
    FROM landing_lines WHERE feed = 'METER_CSV'),
headers AS (
    SELECT file_name, regexp_extract(field_1, '[0-9]+')::BIGINT AS spid FROM fields
    WHERE line_no = 1 AND regexp_full_match(field_1, '-[0-9]+ kWh DateTime')
                      AND regexp_full_match(field_2, '-[0-9]+ kWh Value'))
SELECT file_name, spid, try_strptime(field_1, '%Y-%m-%d %H:%M:%S') AS ts,
       year(ts)::INT AS reading_year,
       if(regexp_full_match(field_2, '{_NUMBER}'), try_cast(field_2 AS DOUBLE), NULL) AS kwh,
       delivered_at
FROM fields JOIN headers USING (file_name)
WHERE line_no > 1 AND strftime(ts, '%Y-%m-%d %H:%M:%S') = field_1
"""
INGEST_METER_FILES = f"SELECT * EXCLUDE (delivered_at) FROM ({METER_FILE_READINGS})"
