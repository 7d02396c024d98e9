"""DuckDB reference queries for the bulk file jobs."""

from harvestry.jobs import shared_sql as shared
from harvestry.jobs.staging_sql import RECORDS, WELL_FORMED_PAIRS, try_cast_sql

_CURRENT_POINTS = f"""(
    SELECT (record ->> 'series_id') AS series_id, period, year, value,
           {try_cast_sql("(record ->> 'last_updated')", "time")} AS last_updated
    FROM {WELL_FORMED_PAIRS} WHERE series_id IS NOT NULL AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY series_id, period ORDER BY last_updated DESC NULLS LAST, value DESC) = 1)"""

SERIES_POINTS = f"""
SELECT line_id, pair_no, (record ->> 'series_id') AS series_id, record ->> 'name' AS name,
       record ->> 'units' AS units, year,
       CASE WHEN period[5] = 'Q' THEN period[6]::INT END AS quarter,
       TRY_CAST(period[5:6] AS INT) AS month, value
FROM {WELL_FORMED_PAIRS} WHERE series_id IS NOT NULL"""

ANNUAL_ROLLUP = f"""
SELECT series_id, CASE WHEN period[5] = 'Q' THEN 'Q' ELSE 'M' END AS frequency, year,
       count(*)::INT AS num_periods, avg(value) AS annual_value,
       count(*) = CASE frequency WHEN 'Q' THEN 4 ELSE 12 END AS is_complete
FROM {_CURRENT_POINTS} WHERE length(period) = 6 GROUP BY series_id, frequency, year"""

PRODUCTION_SCREEN = f"""
SELECT series_id, count(*) AS num_years, {shared.pearson("value", "total")} AS correlation
FROM {_CURRENT_POINTS}
JOIN (SELECT year, sum(production) AS total FROM {shared.NATIONAL_PRODUCTION} GROUP BY year)
    USING (year)
WHERE length(period) = 4 GROUP BY series_id HAVING count(*) >= 10"""

CATEGORY_ROLLUP = f"""
WITH RECURSIVE categories AS MATERIALIZED (
    SELECT (record ->> 'category_id') AS id, record ->> 'parent_category_id' AS parent,
           record ->> '$.childseries[*]' AS series
    FROM {RECORDS} WHERE id IS NOT NULL),
walks AS (
    SELECT id AS root, id, [id] AS path FROM categories
    UNION
    SELECT root, c.id, list_append(path, c.id)
    FROM walks w JOIN categories c ON c.parent = w.id WHERE NOT list_contains(path, c.id)),
reached AS (SELECT root, id, min(len(path)) - 1 AS steps FROM walks GROUP BY ALL)
SELECT root AS category_id, count(DISTINCT id) - 1 AS num_subcategories,
       count(DISTINCT series_id) AS num_series, max(steps)::INT AS levels_below
FROM reached LEFT JOIN (SELECT id, unnest(series) AS series_id FROM categories) USING (id)
GROUP BY root"""
