"""DuckDB SQL for filtering and summarizing the appraisal roll.

The functions take the common prefix of the four tables that they read, such as ``roll``.
"""

BASE_COLUMNS = """
    prop_id, imprv_id, prop_val_yr, situs_num, situs_street_prefx, situs_street,
    situs_street_suffix, situs_unit, situs_city, situs_zip, appraised_val, hvac_area,
    floor_area_1st, floor_area_2nd, floor_area_3rd, floor_area_4th, floor_area_5th,
    floor_area_addl, num_floors, highest_floor, main_area, yr_built, foundation, grade_factor,
    roof_covering, roof_style, shape_factor, ceiling_factor"""
_STUDY_ZIPS = "situs_zip IN ('78733', '78741')"


def _selection_ctes(source: str, target: str, zip_predicate: str = "true") -> str:
    child_predicate = f"""prop_id IN (SELECT prop_id FROM {target}_ids)
                AND imprv_id IN (SELECT imprv_id FROM {target}_houses)"""
    return f"""
    {target}_houses AS (
        SELECT * FROM {source}_improvements WHERE imprv_type_desc = '1 FAM DWELLING'),
    {target}_ids AS (
        SELECT prop_id FROM {source}_properties WHERE {zip_predicate}
        INTERSECT SELECT prop_id FROM {target}_houses),
    {target}_properties AS (
        SELECT * FROM {source}_properties
        WHERE {zip_predicate} AND prop_id IN (SELECT prop_id FROM {target}_ids)),
    {target}_improvements AS (SELECT * FROM {source}_improvements WHERE {child_predicate}),
    {target}_details AS (SELECT * FROM {source}_details WHERE {child_predicate}),
    {target}_attributes AS (SELECT * FROM {source}_attributes WHERE {child_predicate})"""


def floor_summary_sql(source: str) -> str:
    def sum_area(type_code: str) -> str:
        return f"coalesce(sum(imprv_det_area) FILTER (imprv_det_type_cd = '{type_code}'), 0)::BIGINT"

    return f"""
    SELECT imprv_id, hvac_area, a[1] AS floor_area_1st, a[2] AS floor_area_2nd,
           a[3] AS floor_area_3rd, a[4] AS floor_area_4th, a[5] AS floor_area_5th,
           a[6] AS floor_area_addl, len(list_filter(a, lambda x: x > 0))::INT AS num_floors,
           list_filter(['1ST', '2ND', '3RD', '4TH', '5TH', 'ADDL'], lambda x, i: a[i] <> 0)[-1]
               AS highest_floor,
           list_sum(a)::BIGINT AS main_area, yr_built
    FROM (SELECT imprv_id, {sum_area("095")} AS hvac_area, min(yr_built) AS yr_built,
                 [{sum_area("1ST")}, {sum_area("2ND")}, {sum_area("3RD")},
                  {sum_area("4TH")}, {sum_area("5TH")}, {sum_area("ADDL")}] AS a
          FROM {source}_details
          WHERE imprv_det_type_cd IN ('1ST', '2ND', '3RD', '4TH', '5TH', 'ADDL', '095')
          GROUP BY imprv_id)"""


def _detail_attributes_sql(source: str) -> str:
    return f"""
    SELECT imprv_det_id,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Floor Factor') AS floor_factor,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Foundation') AS foundation,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Grade Factor') AS grade_factor,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Roof Covering') AS roof_covering,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Roof Style') AS roof_style,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Shape Factor') AS shape_factor,
           max(imprv_attr_cd) FILTER (imprv_attr_desc = 'Ceiling Factor') AS ceiling_factor
    FROM (SELECT * FROM {source}_attributes
          QUALIFY count(*) OVER (
              PARTITION BY prop_id, prop_val_yr, imprv_id, imprv_det_id, imprv_attr_desc) = 1)
    GROUP BY imprv_det_id"""


def _attribute_summary_sql(source: str) -> str:
    def first_non_null(column: str) -> str:
        return f"""first({column} ORDER BY floor_factor, imprv_det_area DESC NULLS LAST,
                         imprv_det_id) FILTER ({column} IS NOT NULL) AS {column}"""

    return f"""
    SELECT imprv_id, {first_non_null("foundation")}, {first_non_null("grade_factor")}, {first_non_null("roof_covering")},
           {first_non_null("roof_style")}, {first_non_null("shape_factor")}, {first_non_null("ceiling_factor")}
    FROM (SELECT * FROM ({_detail_attributes_sql(source)}) JOIN {source}_details USING (imprv_det_id)
          WHERE floor_factor IN ('1ST', '2ND', '3RD', '4TH', '5TH')
          QUALIFY row_number() OVER (PARTITION BY prop_id, imprv_id, floor_factor
                                     ORDER BY imprv_det_area DESC NULLS LAST, imprv_det_id) = 1)
    GROUP BY imprv_id"""


def home_summary_sql(source: str) -> str:
    return f"""
    WITH {_selection_ctes(source, "kept")},
    largest AS (
        SELECT * EXCLUDE (prop_val_yr) FROM kept_improvements
        LEFT JOIN ({floor_summary_sql("kept")}) USING (imprv_id)
        LEFT JOIN ({_attribute_summary_sql("kept")}) USING (imprv_id)
        QUALIFY row_number() OVER (
            PARTITION BY prop_id ORDER BY main_area DESC NULLS LAST, imprv_id) = 1),
    first_record AS (
        SELECT * EXCLUDE (imprv_state_cd) FROM kept_properties
        QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY rec_no) = 1)
    SELECT {BASE_COLUMNS}, land_acres, imprv_val, imprv_state_cd, abs_subdv_cd, hood_cd, block,
           land_hstd_val, land_non_hstd_val, imprv_hstd_val, imprv_non_hstd_val, market_value,
           ten_percent_cap, assessed_val, imprv_homesite, imprv_homesite_pct, en_exempt, pc_exempt,
           so_exempt, eco_exempt
    FROM first_record JOIN largest USING (prop_id)"""


CASCADE_SELECT = f"""
WITH {_selection_ctes("roll", "kept", _STUDY_ZIPS)}
SELECT prop_id,
       (SELECT count(*) FROM kept_properties t WHERE t.prop_id = k.prop_id) AS property_rows,
       (SELECT count(*) FROM kept_improvements t WHERE t.prop_id = k.prop_id) AS improvement_rows,
       (SELECT count(*) FROM kept_details t WHERE t.prop_id = k.prop_id) AS detail_rows,
       (SELECT count(*) FROM kept_attributes t WHERE t.prop_id = k.prop_id) AS attribute_rows,
       (SELECT coalesce(sum(imprv_det_area), 0)::BIGINT FROM kept_details t
        WHERE t.prop_id = k.prop_id) AS detail_area
FROM kept_ids k
"""

STORE_SELECTION = f"""
WITH {_selection_ctes("roll", "kept")}
SELECT 'roll_properties' AS table_name, count(*) AS n_rows, count(DISTINCT prop_id) AS n_properties
FROM kept_properties
UNION ALL SELECT 'roll_improvements', count(*), count(DISTINCT prop_id) FROM kept_improvements
UNION ALL SELECT 'roll_details', count(*), count(DISTINCT prop_id) FROM kept_details
UNION ALL SELECT 'roll_attributes', count(*), count(DISTINCT prop_id) FROM kept_attributes
"""

DETAIL_ATTRIBUTE_TABLE = f"""
SELECT DISTINCT imprv_det_id, imprv_id, prop_id, imprv_det_area, a.* EXCLUDE (imprv_det_id)
FROM (SELECT imprv_det_id FROM roll_attributes
      WHERE imprv_attr_desc IN ('Floor Factor', 'Foundation', 'Grade Factor', 'Roof Covering',
                                'Roof Style', 'Shape Factor', 'Ceiling Factor'))
LEFT JOIN ({_detail_attributes_sql("roll")}) a USING (imprv_det_id)
LEFT JOIN roll_details USING (imprv_det_id)
"""

BUILDING_FLOOR_SUMMARY = floor_summary_sql("roll")
BUILDING_ATTRIBUTE_SUMMARY = _attribute_summary_sql("roll")
SINGLE_FAMILY_SUMMARY = home_summary_sql("roll")

ZIP_HOME_SUMMARY = f"""
WITH {_selection_ctes("roll", "chosen", _STUDY_ZIPS)}
SELECT {BASE_COLUMNS} FROM ({home_summary_sql("chosen")})
"""

BUILDING_HIERARCHY = f"""
SELECT prop_id, imprv_id, p.rec_no IS NOT NULL AS has_property, situs_zip,
       p.imprv_state_cd AS property_state_cd, imprv_type_desc,
       b.imprv_state_cd AS building_state_cd, main_area, yr_built, foundation
FROM (SELECT * FROM (SELECT DISTINCT * FROM roll_improvements)
      FULL JOIN ({BUILDING_FLOOR_SUMMARY}) USING (imprv_id)
      FULL JOIN ({BUILDING_ATTRIBUTE_SUMMARY}) USING (imprv_id)) b
FULL JOIN (SELECT * FROM roll_properties
           QUALIFY row_number() OVER (PARTITION BY prop_id ORDER BY rec_no) = 1) p USING (prop_id)
"""

FILTER_HOMES = f"""
WITH homes AS ({SINGLE_FAMILY_SUMMARY})
SELECT filter_name, prop_id, situs_zip, situs_street, yr_built, main_area
FROM (SELECT 'on_street' AS filter_name, * FROM homes WHERE situs_street_suffix = 'ST'
      UNION ALL
      SELECT 'typical_1990s', * FROM homes
      WHERE yr_built BETWEEN 1990 AND 1999 AND num_floors = 1 AND main_area BETWEEN 1500 AND 1999
      UNION ALL SELECT 'new', * FROM homes WHERE yr_built > 2020
      UNION ALL SELECT 'oversized', * FROM homes WHERE main_area >= 6000)
"""

HOMES_BY_SIZE = f"""
SELECT row_number() OVER (ORDER BY situs_zip NULLS LAST, main_area DESC NULLS LAST, prop_id)
           AS sort_pos,
       prop_id, situs_zip, main_area
FROM ({SINGLE_FAMILY_SUMMARY})
"""

LOOKUP_PROPERTY_DETAILS = """
SELECT value_rank, prop_id, best AS appraised_val, imprv_id, imprv_det_id, imprv_det_type_cd,
       yr_built, imprv_det_area
FROM (SELECT prop_id, max(appraised_val) AS best,
             (row_number() OVER (ORDER BY best DESC, prop_id))::INT AS value_rank
      FROM roll_properties WHERE appraised_val IS NOT NULL GROUP BY prop_id)
JOIN roll_details USING (prop_id)
WHERE value_rank <= 100
"""
