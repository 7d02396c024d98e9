"""DuckDB reference queries for the loading jobs. Surrogate keys follow the stored row order."""

from harvestry.jobs import shared_sql as shared


def dense_id(*order: str) -> str:
    """Return a SQL expression for zero-based sequential IDs in the given order, nulls first."""
    return f"row_number() OVER (ORDER BY {', '.join(f'{column} NULLS FIRST' for column in order)}) - 1"


def temperature_dimension(readings_table: str) -> str:
    """Return a subquery that builds the temperature dimension from a table of readings."""
    return f"""(
        SELECT {dense_id("year")} AS temperature_id, * FROM {shared.temperature_years(readings_table)})"""


def index_dimension(points_table: str) -> str:
    """Return a subquery that builds the chemical index dimension from a table of data points."""
    production_id = dense_id(
        "year", "units", "value", "last_historical_period", "last_updated"
    )
    return f"(SELECT {production_id} AS production_id, * FROM {shared.index_rows(points_table)})"


def resolved_fact(crops_table: str, points_table: str, readings_table: str) -> str:
    """Return a subquery that builds crop facts from staging and joins the yearly dimensions."""
    fact_id = dense_id(
        "year", "item_code", "element_code", "f.value", "flag_code", "production_id"
    )
    return f"""(
        SELECT {fact_id} AS crop_production_id, f.*, production_id AS chem_production_id,
               temperature_id, i.value AS chem_value, last_updated AS chem_last_updated,
               average_temperature, average_temperature_uncertainty
        FROM {shared.facts(crops_table)} f
        LEFT JOIN {index_dimension(points_table)} i USING (year)
        LEFT JOIN {temperature_dimension(readings_table)} USING (year))"""


_FIRST_LOAD = resolved_fact("crop_records", "chem_index_points", "temperature_readings")
_SECOND_LOAD = resolved_fact(
    "crop_revisions", "chem_index_points", "temperature_readings"
)

TEMPERATURE_DIMENSION = f"SELECT * FROM {temperature_dimension('temperature_readings')}"

INDEX_DIMENSION = f"SELECT * FROM {index_dimension('chem_index_points')}"

ITEM_DIMENSION = "SELECT DISTINCT item_code, item AS item_name FROM crop_records"

ELEMENT_DIMENSION = """
SELECT DISTINCT element_code, element AS element_name, NULL::VARCHAR AS unit FROM crop_records"""

FLAG_DIMENSION = "SELECT DISTINCT flag_code, flag_description FROM flag_definitions"

CROP_FACT = f"SELECT * EXCLUDE (average_temperature_uncertainty) FROM {_FIRST_LOAD}"

APPENDED_FACTS = f"""
SELECT {dense_id("load_no", "crop_production_id")} AS crop_production_id,
       load_no, item_code, element_code, year, value, flag_code
FROM (SELECT 1 AS load_no, * FROM {_FIRST_LOAD} UNION ALL SELECT 2, * FROM {_SECOND_LOAD})"""

TEMPERATURE_ANOMALIES = f"""
WITH years AS {shared.COUNTRY_YEARS},
baselines AS (
    SELECT country, avg(average_temperature) AS baseline FROM years
    WHERE year BETWEEN 1961 AND 1990 GROUP BY country)
SELECT years.*, baseline, average_temperature - baseline AS anomaly
FROM years LEFT JOIN baselines USING (country)"""

WORLD_FACT = f"""
WITH temperature AS (
    SELECT {dense_id("year", "country")} AS temperature_id, * FROM {shared.COUNTRY_YEARS}),
facts AS (
    SELECT DISTINCT area, item_code, element_code, year, value, flag_code FROM crop_records
    WHERE area IS NOT NULL AND item_code IS NOT NULL AND element_code IS NOT NULL
      AND year IS NOT NULL AND flag_code IS NOT NULL)
SELECT {dense_id("f.year", "item_code", "element_code", "value", "area", "flag_code")}
       AS crop_production_id, f.*, temperature_id, average_temperature
FROM facts f LEFT JOIN temperature t ON t.year = f.year AND country = {shared.COUNTRY_OF_AREA}"""

WIDE_FACTS = f"""
SELECT f.*, item_name, element_name, flag_description, i.value AS chem_value,
       last_updated AS chem_last_updated, average_temperature
FROM {shared.FACTS} f
LEFT JOIN {shared.INDEX_ROWS} i USING (year)
LEFT JOIN {shared.TEMPERATURE_YEARS} USING (year)
LEFT JOIN {shared.ITEM_NAMES} USING (item_code)
LEFT JOIN {shared.FLAG_NAMES} USING (flag_code)
LEFT JOIN (SELECT element_code, min(element) AS element_name FROM crop_records GROUP BY ALL)
    USING (element_code)"""

FACTS_OF_THE_NINETIES = f"SELECT * FROM {shared.FACTS} WHERE year BETWEEN 1990 AND 1999"

CURRENT_ITEMS = """
WITH uses AS (
    SELECT item_code, item, year, count(*) AS reports FROM crop_records
    WHERE item_code IS NOT NULL GROUP BY ALL),
names AS (
    SELECT *, sum(reports) OVER named AS total,
           min(year) FILTER (item IS NOT NULL) OVER named AS named_since
    FROM uses WINDOW named AS (PARTITION BY item_code, item))
SELECT item_code, item AS item_name, named_since,
       count(DISTINCT item) OVER (PARTITION BY item_code) AS num_names
FROM names
QUALIFY row_number() OVER (
    PARTITION BY item_code
    ORDER BY item IS NULL, year DESC NULLS LAST, reports DESC, total DESC, item DESC) = 1"""

ELEMENT_UNITS = """
WITH usual AS (
    SELECT element_code, element AS element_name, unit, count(*) AS usual_rows FROM crop_records
    WHERE element IS NOT NULL AND unit IS NOT NULL GROUP BY element_code, element, unit
    QUALIFY row_number() OVER (
        PARTITION BY element_code ORDER BY usual_rows DESC, element DESC, unit DESC) = 1)
SELECT element_code, element_name, unit, num_rows,
       num_rows - coalesce(usual_rows, 0) AS deviating_rows
FROM (SELECT element_code, count(*) AS num_rows FROM crop_records GROUP BY ALL)
LEFT JOIN usual USING (element_code) WHERE element_code IS NOT NULL"""
