"""DuckDB reference queries for the data quality jobs."""

from harvestry.jobs import loading_sql, staging_sql
from harvestry.jobs import shared_sql as shared

STAGING_COUNTS = """
SELECT *, num_records > 0 AS passed FROM (
    SELECT 'temperature_readings' AS table_name, count(*) AS num_records FROM temperature_readings
    UNION ALL SELECT 'crop_records', count(*) FROM crop_records
    UNION ALL SELECT 'flag_definitions', count(*) FROM flag_definitions
    UNION ALL SELECT 'chem_index_points', count(*) FROM chem_index_points)"""

DIMENSION_COUNTS = f"""
SELECT *, num_records > 0 AS passed FROM (
    SELECT 'temperature' AS table_name, count(*) AS num_records FROM {shared.TEMPERATURE_YEARS}
    UNION ALL SELECT 'agri_chem_prod_index', count(*) FROM {shared.INDEX_ROWS}
    UNION ALL SELECT 'item', count(*) FROM ({loading_sql.ITEM_DIMENSION})
    UNION ALL SELECT 'element', count(*) FROM ({loading_sql.ELEMENT_DIMENSION})
    UNION ALL SELECT 'flag', count(*) FROM ({loading_sql.FLAG_DIMENSION}))"""

KEY_VIOLATIONS = f"""
SELECT table_name, key_value, count(*) AS num_rows FROM (
    SELECT 'item' AS table_name, item_code::VARCHAR AS key_value FROM ({loading_sql.ITEM_DIMENSION})
    UNION ALL SELECT 'element', element_code::VARCHAR FROM ({loading_sql.ELEMENT_DIMENSION})
    UNION ALL SELECT 'flag', flag_code FROM ({loading_sql.FLAG_DIMENSION})
    UNION ALL SELECT 'agri_chem_prod_index', year::VARCHAR FROM {shared.INDEX_ROWS})
GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1"""

NULL_COUNTS = f"""
WITH candidates AS {shared.fact_candidates("crop_records")}
SELECT *, null_rows = 0 AS passed FROM (
    SELECT 'item_code' AS column_name, count(*) AS num_rows,
           count(*) - count(item_code) AS null_rows FROM candidates
    UNION ALL SELECT 'element_code', count(*), count(*) - count(element_code) FROM candidates
    UNION ALL SELECT 'year', count(*), count(*) - count(year) FROM candidates
    UNION ALL SELECT 'flag_code', count(*), count(*) - count(flag_code) FROM candidates)"""

ORPHAN_CODES = f"""
WITH candidates AS {shared.fact_candidates(
    "(SELECT * FROM crop_records UNION ALL BY NAME SELECT * FROM crop_revisions)"
)}
SELECT column_name, orphan_code, count(*) AS num_rows FROM (
    SELECT 'item_code' AS column_name, item_code::VARCHAR AS orphan_code
    FROM candidates ANTI JOIN crop_records USING (item_code)
    UNION ALL SELECT 'element_code', element_code::VARCHAR
    FROM candidates ANTI JOIN (SELECT DISTINCT element_code FROM crop_records) USING (element_code)
    UNION ALL SELECT 'flag_code', flag_code
    FROM candidates ANTI JOIN flag_definitions USING (flag_code))
WHERE orphan_code IS NOT NULL GROUP BY ALL"""

FACT_RECONCILIATION = f"""
WITH classified AS (
    SELECT *, CASE
        WHEN area IS DISTINCT FROM 'United States of America' THEN 'other'
        WHEN item_code IS NULL OR element_code IS NULL OR year IS NULL OR flag_code IS NULL
            THEN 'rejected'
        ELSE 'kept' END AS fate
    FROM crop_records),
years AS (
    SELECT year, count(*) AS staged_rows, count(*) FILTER (fate = 'other') AS other_area_rows,
           count(*) FILTER (fate = 'rejected') AS rejected_rows,
           count(DISTINCT (item_code, element_code, value, flag_code)) FILTER (fate = 'kept')
               AS distinct_facts
    FROM classified GROUP BY year)
SELECT year, staged_rows, other_area_rows, rejected_rows,
       staged_rows - other_area_rows - rejected_rows - distinct_facts AS repeated_rows,
       distinct_facts,
       (SELECT count(*) FROM {shared.INDEX_ROWS} i WHERE i.year = y.year) AS index_rows,
       (SELECT count(*) FROM ({loading_sql.CROP_FACT}) f WHERE f.year = y.year) AS fact_rows,
       EXISTS (SELECT 1 FROM {shared.TEMPERATURE_YEARS} t WHERE t.year = y.year) AS has_temperature
FROM years y"""

DUPLICATE_FIGURES = f"""
SELECT {shared.FIGURE_KEY}, count(*) AS num_rows,
       count(DISTINCT (value, flag_code)) AS num_versions,
       min(value) AS min_value, max(value) AS max_value
FROM crop_records WHERE {shared.HAS_FIGURE_KEY} GROUP BY ALL HAVING count(*) > 1"""

TEMPERATURE_COVERAGE = """
WITH dated AS (
    SELECT *, year(dt) AS year FROM temperature_readings
    WHERE country IS NOT NULL AND year(dt) > 1960),
spans AS (
    SELECT country, unnest(generate_series(min(year), max(year))) AS year
    FROM dated GROUP BY country),
years AS (
    SELECT country, year, count(dt) AS num_readings,
           coalesce(list(DISTINCT month(dt)) FILTER (dt IS NOT NULL), []) AS months
    FROM spans LEFT JOIN (SELECT * FROM dated WHERE average_temperature IS NOT NULL)
        USING (country, year)
    GROUP BY ALL)
SELECT country, year::INT AS year, num_readings, len(months)::INT AS num_months,
       coalesce(array_to_string(
           list_filter(range(1, 13), lambda m: NOT list_contains(months, m)), ','), '')
           AS missing_months
FROM years WHERE num_months < 12 OR num_readings > num_months"""

YIELD_CONSISTENCY = """
WITH figures AS (
    SELECT area_code, item_code, year,
           max(value) FILTER (element = 'Production') AS production,
           max(value) FILTER (element = 'Area harvested') AS area_harvested,
           max(value) FILTER (element = 'Yield') AS reported_yield
    FROM crop_records
    WHERE element IN ('Production', 'Area harvested', 'Yield')
      AND area_code IS NOT NULL AND item_code IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL)
SELECT *, CASE WHEN area_harvested > 0 THEN production * 10000 / area_harvested END
              AS implied_yield,
       CASE WHEN implied_yield IS NULL OR reported_yield IS NULL THEN 'incomplete'
            WHEN abs(implied_yield - reported_yield) > 1 + 0.01 * abs(implied_yield) THEN 'mismatch'
            ELSE 'ok' END AS status
FROM figures"""

FLAG_MIX = f"""
SELECT year, element_code, flag_code, flag_description, count(*) AS num_facts,
       count(*) / sum(count(*)) OVER (PARTITION BY year, element_code) AS share
FROM {shared.FACTS} LEFT JOIN {shared.FLAG_NAMES} USING (flag_code)
GROUP BY year, element_code, flag_code, flag_description"""

FREQUENT_KEYS = """
SELECT column_name, key_value, count(*) AS approx_rows FROM (
    SELECT 'area_code' AS column_name, area_code AS key_value FROM crop_records
    UNION ALL SELECT 'item_code', item_code FROM crop_records
    UNION ALL SELECT 'element_code', element_code FROM crop_records
    UNION ALL SELECT 'year', year FROM crop_records)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM crop_records)"""

DATA_ENTRY_ERRORS = f"""
WITH reports AS (
    SELECT DISTINCT {shared.FIGURE_KEY}, value FROM crop_records
    WHERE {shared.HAS_FIGURE_KEY} AND value <> 0),
levels AS (
    SELECT {shared.FIGURE_KEY},
           CASE WHEN count(*) OVER nearby >= 3 THEN median(size) OVER nearby END AS usual_value
    FROM (SELECT {shared.FIGURE_KEY}, max(abs(value)) AS size FROM reports GROUP BY ALL)
    WINDOW nearby AS (
        PARTITION BY area_code, item_code, element_code ORDER BY year
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)),
compared AS (
    SELECT *, abs(value) >= 100 * usual_value OR usual_value >= 100 * abs(value) AS is_far_off
    FROM reports JOIN levels USING ({shared.FIGURE_KEY}))
SELECT * EXCLUDE (is_far_off),
       abs(value) / if(is_far_off, 10 ** round(log10(abs(value) / usual_value)), 1)
           AS suggested_value
FROM compared WHERE value < 0 OR is_far_off"""

DELIVERY_DIFFERENCES = f"""
SELECT year, element_code, count(*) FILTER (stored.value IS NULL) AS num_added,
       count(*) FILTER (delivered.value IS NULL) AS num_lost,
       count(*) FILTER (stored.value <> delivered.value) AS num_changed,
       count(*) FILTER (stored.value = delivered.value) AS num_unchanged
FROM {shared.max_figures_query("crop_records")} AS stored
FULL JOIN {shared.max_figures_query(f"({staging_sql.STAGED_CROPS})")} AS delivered
    USING ({shared.FIGURE_KEY})
GROUP BY ALL"""
