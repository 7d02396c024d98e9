"""DuckDB reference queries for the production jobs."""

from harvestry.jobs import shared_sql as shared

_YEARLY_TOP_CROPS = f"""(
    SELECT *, (rank() OVER (PARTITION BY year ORDER BY production DESC))::INT AS crop_rank
    FROM {shared.NATIONAL_PRODUCTION} QUALIFY crop_rank <= 10)"""

YEARLY_CHANGE = f"""
SELECT *, lag(year) OVER years AS previous_year, total - lag(total) OVER years AS change,
       (total - lag(total) OVER years) / nullif(lag(total) OVER years, 0) AS relative_change
FROM (SELECT item_code, element_code, year, sum(value) AS total FROM {shared.FACTS} GROUP BY ALL)
WINDOW years AS (PARTITION BY item_code, element_code ORDER BY year)"""

GROWTH_RATES = f"""
SELECT item_code, min(year) AS first_year, max(year) AS last_year,
       arg_min(production, year) AS first_production, arg_max(production, year) AS last_production,
       CASE WHEN first_year < last_year
            THEN pow(last_production / first_production, 1 / (last_year::BIGINT - first_year)) - 1
       END AS growth_rate,
       first(year ORDER BY production DESC, year) AS peak_year, max(production) AS peak_production
FROM {shared.NATIONAL_PRODUCTION} WHERE production > 0 GROUP BY item_code"""

MOVING_AVERAGE = f"""
WITH figures AS {shared.AREA_PRODUCTION}
SELECT f.*, count(*)::INT AS num_years, avg(s.production) AS moving_average
FROM figures f JOIN figures s
  ON s.area_code = f.area_code AND s.item_code = f.item_code
 AND s.year BETWEEN f.year - 4 AND f.year
GROUP BY ALL"""

GROWTH_SOURCES = f"""
SELECT area_code, item_code, {shared.DECADE} AS decade,
       min(year) AS first_year, max(year) AS last_year,
       arg_max(production, year) / arg_min(production, year) AS production_ratio,
       arg_max(land, year) / arg_min(land, year) AS land_ratio,
       production_ratio / land_ratio AS yield_ratio
FROM {shared.AREA_PRODUCTION}
JOIN {shared.max_measure_query("Area harvested", "land")} USING (area_code, item_code, year)
WHERE production > 0 AND land > 0
GROUP BY area_code, item_code, decade HAVING count(*) >= 2"""

PRODUCTION_CUBE = f"""
SELECT area_code, item_code, decade, count(*) AS num_figures, sum(production) AS total_production
FROM (SELECT *, {shared.DECADE} AS decade FROM {shared.AREA_PRODUCTION})
GROUP BY CUBE (area_code, item_code, decade) HAVING count(*) > 0"""

FILLED_SERIES = f"""
WITH figures AS {shared.AREA_PRODUCTION},
gaps AS (
    SELECT *, lead(year) OVER years AS next_year, lead(production) OVER years AS next_production
    FROM figures WINDOW years AS (PARTITION BY area_code, item_code ORDER BY year)
    QUALIFY next_year - year BETWEEN 2 AND 6)
SELECT *, false AS is_filled FROM figures
UNION ALL
SELECT area_code, item_code, missing::INT,
       production + (next_production - production) * (missing - year) / (next_year - year), true
FROM (SELECT *, unnest(range(year + 1, next_year)) AS missing FROM gaps)"""

NATIONAL_OVERVIEW = f"""
WITH years AS (
    SELECT year, count(*) AS num_crops, sum(production) AS total_production,
           CASE WHEN total_production > 0 THEN max(production) / total_production END
               AS top_crop_share
    FROM {shared.NATIONAL_PRODUCTION} GROUP BY year)
SELECT years.*, average_temperature, chem_index FROM years
LEFT JOIN {shared.TEMPERATURE_YEARS} USING (year) LEFT JOIN {shared.CURRENT_INDEX} USING (year)"""

TOP_CROPS = f"""
SELECT year, item_code, item_name, production, crop_rank
FROM {_YEARLY_TOP_CROPS} LEFT JOIN {shared.ITEM_NAMES} USING (item_code)"""

TOP_CROPS_TURNOVER = f"""
WITH ranks AS (
    SELECT decade, item_code, (rank() OVER (PARTITION BY decade ORDER BY total DESC))::INT AS place
    FROM (SELECT {shared.DECADE} AS decade, item_code, sum(production) AS total
          FROM {shared.NATIONAL_PRODUCTION} GROUP BY ALL))
SELECT decade, item_code, crop_rank, previous_rank,
       CASE WHEN crop_rank <= 10 AND previous_rank <= 10 THEN 'stayed'
            WHEN crop_rank <= 10 THEN 'entered' ELSE 'left' END AS movement
FROM (SELECT decade, item_code, place AS crop_rank FROM ranks)
FULL JOIN (SELECT try(decade + 10) AS decade, item_code, place AS previous_rank FROM ranks)
    USING (decade, item_code)
WHERE (crop_rank <= 10 OR previous_rank <= 10) AND decade IN (SELECT decade FROM ranks)"""

TOP_CROP_STREAKS = f"""
WITH marked AS (
    SELECT *, CASE WHEN lag(year) OVER (PARTITION BY item_code ORDER BY year) = year - 1
                   THEN NULL ELSE year END AS run_start
    FROM {_YEARLY_TOP_CROPS})
SELECT item_code, first_year, max(year) AS last_year, count(*)::INT AS num_years,
       min(crop_rank) AS best_rank
FROM (SELECT *, max(run_start) OVER (PARTITION BY item_code ORDER BY year) AS first_year
      FROM marked)
GROUP BY ALL"""

WORLD_SHARES = f"""
SELECT *, sum(production) OVER (PARTITION BY item_code, year) AS world_production,
       CASE WHEN world_production > 0 THEN production / world_production END AS share,
       (rank() OVER (PARTITION BY item_code, year ORDER BY production DESC))::INT AS area_rank
FROM {shared.AREA_PRODUCTION}"""

TREND_BREAKS = f"""
WITH figures AS (
    SELECT area_code, item_code, year, ln(production) AS y
    FROM {shared.AREA_PRODUCTION} WHERE production > 0),
parts AS (
    SELECT area_code, item_code, cut.year AS break_year, f.year < cut.year AS is_before,
           count(*) AS years, regr_slope(f.y, f.year) AS slope,
           regr_syy(f.y, f.year) - slope * regr_sxy(f.y, f.year) AS squares
    FROM figures cut JOIN figures f USING (area_code, item_code) GROUP BY 1, 2, 3, 4),
whole AS (
    SELECT area_code, item_code, max(years) AS num_years, max_by(squares, years) AS single_error
    FROM parts GROUP BY ALL),
splits AS (
    SELECT area_code, item_code, break_year, a.slope AS growth_before, b.slope AS growth_after,
           a.squares + b.squares AS split_error
    FROM parts a JOIN parts b USING (area_code, item_code, break_year)
    WHERE a.is_before AND NOT b.is_before AND a.years >= 10 AND b.years >= 10
    QUALIFY split_error <= min(split_error) OVER (PARTITION BY area_code, item_code) + 1e-6)
SELECT area_code, item_code, num_years, break_year, growth_before, growth_after, split_error,
       single_error
FROM splits JOIN whole USING (area_code, item_code)
QUALIFY break_year = min(break_year) OVER (PARTITION BY area_code, item_code)"""
