"""DuckDB reference queries for the final output tables of the streaming jobs."""

from harvestry.jobs import shared_sql as shared
from harvestry.jobs.revisions_sql import DEDUPLICATED_REVISIONS

YEARLY_TEMPERATURES = f"SELECT * FROM {shared.COUNTRY_YEARS}"

LIVE_FACTS = f"""
SELECT f.*, i.value AS chem_value, last_updated AS chem_last_updated, average_temperature
FROM {shared.FACTS} f
LEFT JOIN {shared.INDEX_ROWS} i USING (year) LEFT JOIN {shared.TEMPERATURE_YEARS} USING (year)"""

LATEST_REVISIONS = f"""
SELECT {shared.FIGURE_KEY}, revision_id, released_at, value, flag_code FROM {DEDUPLICATED_REVISIONS}"""

DAILY_DELIVERIES = """
SELECT released_at::DATE AS release_day, count(*) AS num_rows,
       count(DISTINCT revision_id) AS num_revisions,
       count(DISTINCT revision_id) FILTER (received_at > released_at + INTERVAL 24 HOURS)
           AS num_late,
       count(DISTINCT revision_id) FILTER (
           item_code IS NULL OR element_code IS NULL OR year IS NULL OR flag_code IS NULL)
           AS num_incomplete
FROM crop_revisions GROUP BY ALL"""

REVISED_TOP_CROPS = """
WITH national AS (
    SELECT * FROM (SELECT * FROM crop_records UNION ALL BY NAME SELECT * FROM crop_revisions)
    WHERE area = 'United States of America' AND element = 'Production'
      AND item_code IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code, year
        ORDER BY released_at DESC NULLS LAST, revision_id DESC, value DESC NULLS LAST) = 1)
SELECT year, item_code, value AS production,
       (rank() OVER (PARTITION BY year ORDER BY value DESC))::INT AS crop_rank
FROM national WHERE value IS NOT NULL QUALIFY crop_rank <= 10"""
