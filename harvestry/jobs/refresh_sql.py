"""DuckDB reference queries for the refresh jobs."""

from harvestry.jobs import loading_sql, staging_sql
from harvestry.jobs import shared_sql as shared

_WAREHOUSE = f"""
WITH stage_crop_production AS ({staging_sql.STAGED_CROPS}),
stage_temperature AS ({staging_sql.STAGED_TEMPERATURES}),
stage_flag AS ({staging_sql.STAGED_FLAGS}),
stage_agri_chemical AS ({staging_sql.STAGED_INDEX}),
temperature AS {loading_sql.temperature_dimension("stage_temperature")},
agri_chem_prod_index AS {loading_sql.index_dimension("stage_agri_chemical")},
item AS (SELECT DISTINCT item_code, item AS item_name FROM stage_crop_production),
element AS (SELECT DISTINCT element_code, element AS element_name FROM stage_crop_production),
flag AS (SELECT DISTINCT * FROM stage_flag),
crop_production AS
{loading_sql.resolved_fact("stage_crop_production", "stage_agri_chemical", "stage_temperature")}"""

REFRESHED_FACT = f"""{_WAREHOUSE}
SELECT * EXCLUDE (chem_production_id, temperature_id) FROM crop_production"""

TABLE_COUNTS = f"""{_WAREHOUSE}
SELECT 'stage_crop_production' AS table_name, count(*) AS num_records FROM stage_crop_production
UNION ALL SELECT 'stage_temperature', count(*) FROM stage_temperature
UNION ALL SELECT 'stage_flag', count(*) FROM stage_flag
UNION ALL SELECT 'stage_agri_chemical', count(*) FROM stage_agri_chemical
UNION ALL SELECT 'temperature', count(*) FROM temperature
UNION ALL SELECT 'agri_chem_prod_index', count(*) FROM agri_chem_prod_index
UNION ALL SELECT 'item', count(*) FROM item
UNION ALL SELECT 'element', count(*) FROM element
UNION ALL SELECT 'flag', count(*) FROM flag
UNION ALL SELECT 'crop_production', count(*) FROM crop_production"""

KEY_VIOLATIONS = f"""{_WAREHOUSE},
keys AS (
    SELECT 'item' AS table_name, 'item_code' AS column_name, item_code::VARCHAR AS key_value
    FROM item
    UNION ALL SELECT 'element', 'element_code', element_code::VARCHAR FROM element
    UNION ALL SELECT 'flag', 'flag_code', flag_code FROM flag),
used AS (
    SELECT 'item_code' AS column_name, item_code::VARCHAR AS key_value FROM crop_production
    UNION ALL SELECT 'element_code', element_code::VARCHAR FROM crop_production
    UNION ALL SELECT 'flag_code', flag_code FROM crop_production)
SELECT table_name, 'primary_key' AS key_kind, column_name, key_value, count(*) AS num_rows
FROM keys GROUP BY ALL HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'crop_production', 'foreign_key', column_name, key_value, count(*)
FROM used ANTI JOIN keys USING (column_name, key_value) GROUP BY ALL"""

DECADE_REPORT = f"""{_WAREHOUSE},
chem_index_points AS (SELECT * FROM stage_agri_chemical),
totals AS (
    SELECT item_code, year, sum(value) AS total FROM {shared.facts("stage_crop_production")}
    WHERE value IS NOT NULL
      AND element_code IN (SELECT element_code FROM element WHERE element_name = 'Production')
    GROUP BY ALL)
SELECT item_code, item_name, {shared.DECADE} AS decade, count(*) AS num_years,
       avg(total) AS yearly_mean, avg(average_temperature) AS average_temperature,
       avg(chem_index) AS chem_index
FROM totals LEFT JOIN temperature USING (year) LEFT JOIN {shared.CURRENT_INDEX} USING (year)
LEFT JOIN (SELECT item_code, min(item_name) AS item_name FROM item GROUP BY ALL) USING (item_code)
GROUP BY ALL"""

CROP_CLIMATE = f"""{_WAREHOUSE}
SELECT item_code, element_code, year, max(f.value) AS max_value, max(i.value) AS chem_index,
       a.average_temperature, b.average_temperature AS second_temperature
FROM {shared.facts("stage_crop_production")} f
LEFT JOIN stage_agri_chemical i USING (year)
LEFT JOIN {shared.temperature_years(f"({staging_sql.STAGED_ARCHIVE})")} a USING (year)
LEFT JOIN temperature b USING (year)
GROUP BY ALL"""
