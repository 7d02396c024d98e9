"""DuckDB reference queries for the climate jobs."""

from harvestry.jobs import shared_sql as shared

YIELDS_WITH_COUNTRY = f"""(
    SELECT *, {shared.COUNTRY_OF_AREA} AS country
    FROM {shared.max_measure_query("Yield", "crop_yield", "area")})"""

TEMPERATURE_CORRELATION = f"""
SELECT item_code, count(average_temperature) AS num_years,
       {shared.pearson("production", "average_temperature")} AS correlation
FROM {shared.NATIONAL_PRODUCTION} LEFT JOIN {shared.TEMPERATURE_YEARS} USING (year)
GROUP BY item_code"""

INDEX_CORRELATION = f"""
SELECT item_code, count(chem_index) AS num_years,
       {shared.pearson("production", "chem_index")} AS correlation
FROM {shared.NATIONAL_PRODUCTION} LEFT JOIN {shared.CURRENT_INDEX} USING (year)
GROUP BY item_code"""

LAGGED_CORRELATION = f"""
WITH crops AS {shared.NATIONAL_PRODUCTION},
influences AS (
    SELECT 'temperature' AS driver, year, average_temperature AS figure
    FROM {shared.TEMPERATURE_YEARS} WHERE average_temperature IS NOT NULL
    UNION ALL SELECT 'chem_index', year, chem_index FROM {shared.CURRENT_INDEX}),
crop_changes AS (
    SELECT a.item_code, a.year, a.production - b.production AS change
    FROM crops a JOIN crops b ON a.item_code = b.item_code AND a.year - 1 = b.year),
influence_changes AS (
    SELECT a.driver, a.year, a.figure - b.figure AS change, unnest([0, 1, 2]) AS lag_years
    FROM influences a JOIN influences b ON a.driver = b.driver AND a.year - 1 = b.year)
SELECT item_code, driver, lag_years, count(*) AS num_pairs,
       {shared.pearson("c.change", "i.change")} AS correlation
FROM crop_changes c JOIN influence_changes i ON c.year - lag_years = i.year
GROUP BY item_code, driver, lag_years HAVING count(*) >= 10"""

RANK_CORRELATION = f"""
WITH pairs AS (
    SELECT area, item_code, crop_yield, round(average_temperature, 6) AS temperature
    FROM {YIELDS_WITH_COUNTRY} JOIN {shared.COUNTRY_YEARS} USING (country, year)
    WHERE average_temperature IS NOT NULL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY area, item_code ORDER BY crop_yield) AS by_yield,
           row_number() OVER (PARTITION BY area, item_code ORDER BY temperature) AS by_temperature
    FROM pairs),
ranked AS (
    SELECT area, item_code, avg(by_yield) OVER (PARTITION BY area, item_code, crop_yield) AS x,
           avg(by_temperature) OVER (PARTITION BY area, item_code, temperature) AS y
    FROM numbered)
SELECT area, item_code, count(*) AS num_years, {shared.pearson("x", "y")} AS rank_correlation
FROM ranked GROUP BY area, item_code HAVING count(*) >= 10"""

MONTHLY_SENSITIVITY = f"""
WITH months AS (
    SELECT country, year(dt) AS year, month(dt)::INT AS month,
           avg(average_temperature) AS temperature
    FROM temperature_readings WHERE year(dt) > 1960 AND average_temperature IS NOT NULL
    GROUP BY ALL)
SELECT area, item_code, month, count(*) AS num_years,
       {shared.pearson("crop_yield", "temperature")} AS correlation
FROM {YIELDS_WITH_COUNTRY} JOIN months USING (country, year)
GROUP BY area, item_code, month HAVING count(*) >= 10"""

SHOCK_YEARS = f"""
WITH yields AS {shared.max_measure_query("Yield", "crop_yield")},
compared AS (
    SELECT y.*, median(e.crop_yield) AS usual_yield
    FROM yields y JOIN yields e
      ON e.area_code = y.area_code AND e.item_code = y.item_code
     AND e.year BETWEEN y.year - 5 AND y.year - 1
    GROUP BY ALL HAVING count(*) >= 3)
SELECT *, 1 - crop_yield / usual_yield AS shortfall
FROM compared WHERE usual_yield > 0 AND crop_yield < 0.75 * usual_yield"""

_NORMALIZED_NAME_TEMPLATE = """
    regexp_replace(lower(strip_accents(regexp_extract({}, '^[^,(]*'))), '[^a-z0-9]', '', 'g')"""

AREA_MATCHES = f"""
WITH countries AS (
    SELECT DISTINCT country, {_NORMALIZED_NAME_TEMPLATE.format("country")} AS plain FROM temperature_readings),
areas AS (
    SELECT area, {shared.COUNTRY_OF_AREA} AS name, {_NORMALIZED_NAME_TEMPLATE.format("name")} AS plain
    FROM (SELECT DISTINCT area FROM crop_records WHERE area IS NOT NULL)),
found AS (
    SELECT area, (SELECT country FROM countries WHERE country = a.name) AS same,
           (SELECT min(country) FROM countries c WHERE c.plain = a.plain AND a.plain <> '') AS alike
    FROM areas a)
SELECT area, coalesce(same, alike) AS country,
       CASE WHEN same IS NOT NULL THEN 'exact' WHEN alike IS NOT NULL THEN 'plain' ELSE 'none' END
           AS match_kind
FROM found"""

ADJUSTED_YEARS = """
WITH months AS (
    SELECT country, year(dt)::INT AS year, month(dt) AS month, avg(average_temperature) AS mean
    FROM temperature_readings
    WHERE country IS NOT NULL AND year(dt) > 1960 AND average_temperature IS NOT NULL GROUP BY ALL),
usual_months AS (SELECT country, month, avg(mean) AS usual FROM months GROUP BY ALL),
usual_years AS (
    SELECT country, avg(usual) AS usual_year FROM usual_months GROUP BY ALL HAVING count(*) = 12)
SELECT country, year, count(*)::INT AS num_months, avg(mean - usual) AS departure,
       any_value(usual_year) + departure AS adjusted_temperature
FROM months JOIN usual_months USING (country, month) LEFT JOIN usual_years USING (country)
GROUP BY country, year"""

WARMING_TRENDS = f"""
SELECT country, min(year) AS first_year, max(year) AS last_year, count(*) AS num_years,
       10 * regr_slope(departure, year) AS degrees_per_decade
FROM ({ADJUSTED_YEARS}) GROUP BY country HAVING count(*) >= 10"""
