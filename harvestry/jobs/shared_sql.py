"""DuckDB subqueries shared by the reference queries of several jobs."""


def fact_candidates(table: str) -> str:
    """The distinct fact columns of a table's United States rows, nulls included."""
    return f"""(
        SELECT DISTINCT item_code, element_code, year, value, flag_code
        FROM {table} WHERE area = 'United States of America')"""


def facts(table: str) -> str:
    """Select the fact candidates whose required columns are all non-null."""
    return f"""(
        SELECT * FROM {fact_candidates(table)}
        WHERE item_code IS NOT NULL AND element_code IS NOT NULL
          AND year IS NOT NULL AND flag_code IS NOT NULL)"""


def index_rows(table: str) -> str:
    """Select the chemical index dimension rows, without surrogate keys."""
    return f"""(
        SELECT DISTINCT units, year, value, last_historical_period, last_updated FROM {table})"""


def country_years(table: str) -> str:
    """Aggregate temperature readings after 1960 by country and year."""
    return f"""(
        SELECT country, year(dt)::INT AS year, count(average_temperature) AS num_readings,
               avg(average_temperature) AS average_temperature,
               sum(average_temperature_uncertainty) AS average_temperature_uncertainty
        FROM {table} WHERE country IS NOT NULL AND year(dt) > 1960 GROUP BY ALL)"""


def temperature_years(table: str) -> str:
    """Select the temperature dimension rows, without surrogate keys."""
    return f"""(
        SELECT year, average_temperature, average_temperature_uncertainty
        FROM {country_years(table)} WHERE country = 'United States')"""


def max_measure_query(element: str, alias: str, area_col: str = "area_code") -> str:
    """Select the maximum reported value of a measure per area, crop and year."""
    return f"""(
        SELECT {area_col}, item_code, year, max(value) AS {alias} FROM crop_records
        WHERE element = '{element}' AND {area_col} IS NOT NULL AND item_code IS NOT NULL
          AND year IS NOT NULL AND value IS NOT NULL
        GROUP BY ALL)"""


def max_figures_query(table: str) -> str:
    """Select the maximum reported value of each figure with no null key columns."""
    return f"""(
        SELECT {FIGURE_KEY}, max(value) AS value FROM {table}
        WHERE {HAS_FIGURE_KEY} AND value IS NOT NULL GROUP BY ALL)"""


def pearson(x: str, y: str) -> str:
    """Build a Pearson correlation expression; null if a column is constant over non-null pairs."""
    return f"""CASE
        WHEN count(DISTINCT round({x}, 10)) FILTER ({y} IS NOT NULL) > 1
         AND count(DISTINCT round({y}, 10)) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""


FACTS = facts("crop_records")
INDEX_ROWS = index_rows("chem_index_points")
COUNTRY_YEARS = country_years("temperature_readings")
TEMPERATURE_YEARS = temperature_years("temperature_readings")
AREA_PRODUCTION = max_measure_query("Production", "production")

COUNTRY_OF_AREA = (
    "CASE area WHEN 'United States of America' THEN 'United States' ELSE area END"
)
DECADE = "(floor(year / 10) * 10)::INT"
FIGURE_KEY = "area_code, item_code, element_code, year"
HAS_FIGURE_KEY = """
    area_code IS NOT NULL AND item_code IS NOT NULL
    AND element_code IS NOT NULL AND year IS NOT NULL"""

ITEM_NAMES = "(SELECT item_code, min(item) AS item_name FROM crop_records GROUP BY ALL)"
FLAG_NAMES = """(
    SELECT flag_code, min(flag_description) AS flag_description
    FROM flag_definitions GROUP BY ALL)"""

NATIONAL_PRODUCTION = f"""(
    SELECT item_code, year, sum(value) AS production
    FROM {facts("(SELECT * FROM crop_records WHERE element = 'Production')")}
    WHERE value IS NOT NULL GROUP BY ALL)"""

CURRENT_INDEX = """(
    SELECT year, value AS chem_index FROM chem_index_points
    WHERE year IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY year ORDER BY last_updated DESC NULLS LAST, value DESC) = 1)"""
