"""Analytical Spark SQL reports over the star schema."""

from pyspark.sql import DataFrame

from harvestry.domain import FIRST_TEMPERATURE_YEAR, HOME_COUNTRY, PRODUCTION
from harvestry.schemas import BIGINT, DOUBLE, INT, schema
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.user_tables import QueryTable

# The fact table repeats a figure for each release of its year's index, and dimensions repeat a code
# for each of its names. Both are deduplicated to avoid double counting.
_DECADE_REPORT_SQL = """
WITH figures AS (
    SELECT f.item_code, f.year, f.value,
           max(t.average_temperature) AS temperature,
           max_by(i.value, (i.last_updated, i.value)) FILTER (WHERE i.value IS NOT NULL)
               AS chem_index
    FROM crop_production f
    LEFT JOIN temperature t ON t.temperature_id = f.temperature_id
    LEFT JOIN agri_chem_prod_index i ON i.production_id = f.chem_production_id
    WHERE f.value IS NOT NULL
      AND f.element_code IN (SELECT element_code FROM element WHERE element_name = :measure)
    GROUP BY f.item_code, f.element_code, f.year, f.value, f.flag_code
), years AS (
    SELECT item_code, year, sum(value) AS total,
           max(temperature) AS temperature, max(chem_index) AS chem_index
    FROM figures GROUP BY item_code, year
), decades AS (
    SELECT item_code, year - pmod(year, 10) AS decade, count(*) AS num_years,
           avg(total) AS yearly_mean, avg(temperature) AS average_temperature,
           avg(chem_index) AS chem_index
    FROM years GROUP BY item_code, decade
), names AS (
    SELECT item_code, min(item_name) AS item_name FROM item GROUP BY item_code
)
SELECT * FROM decades LEFT JOIN names USING (item_code)
"""

# Maximum value per crop, element and year, with that year's temperature from two sources.
CROP_CLIMATE = QueryTable(
    TableSpec(
        "crop_climate",
        schema(
            schema(item_code=BIGINT, element_code=BIGINT, year=INT, max_value=DOUBLE),
            schema(
                chem_index=DOUBLE, average_temperature=DOUBLE, second_temperature=DOUBLE
            ),
        ),
    ),
    """
    WITH figures AS (
        SELECT f.item_code, f.element_code, f.year, max(f.value) AS max_value,
               max(i.value) AS chem_index, max(t.average_temperature) AS average_temperature
        FROM crop_production f
        LEFT JOIN agri_chem_prod_index i ON i.production_id = f.chem_production_id
        LEFT JOIN temperature t ON t.temperature_id = f.temperature_id
        GROUP BY ALL
    ), second_source AS (
        SELECT year(dt) AS year, avg(average_temperature) AS second_temperature
        FROM stage_second_temperature
        WHERE country = :country AND dt >= make_date(:first_year, 1, 1) GROUP BY ALL
    )
    SELECT * FROM figures LEFT JOIN second_source USING (year)
    """,
    {"country": HOME_COUNTRY, "first_year": FIRST_TEMPERATURE_YEAR},
)


def load_decade_report(warehouse: Warehouse, measure: str = PRODUCTION) -> DataFrame:
    """Overwrite the report of mean yearly value, temperature and index per crop and decade."""
    parameters = {"measure": measure}
    return warehouse.insert_select(
        tables.DECADE_REPORT, _DECADE_REPORT_SQL, parameters, truncate=True
    )
