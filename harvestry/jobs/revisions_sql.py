"""DuckDB reference queries for the revision jobs."""

from harvestry.jobs.loading_sql import CROP_FACT, resolved_fact
from harvestry.jobs.shared_sql import FACTS, FIGURE_KEY, HAS_FIGURE_KEY


def _latest_revisions_query(condition: str) -> str:
    return f"""(
        SELECT {FIGURE_KEY}, value, flag_code, revision_id, released_at
        FROM crop_revisions WHERE {HAS_FIGURE_KEY} AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY {FIGURE_KEY} ORDER BY released_at DESC, revision_id DESC) = 1)"""


def _upsert_figures_query(latest_revisions: str) -> str:
    return f"""
        SELECT * FROM {latest_revisions}
        UNION ALL
        SELECT {FIGURE_KEY}, value, flag_code, NULL, NULL
        FROM crop_records ANTI JOIN {latest_revisions} USING ({FIGURE_KEY}) WHERE {HAS_FIGURE_KEY}
        QUALIFY row_number() OVER (
            PARTITION BY {FIGURE_KEY} ORDER BY value DESC NULLS LAST, flag_code DESC NULLS LAST) = 1
    """


DEDUPLICATED_REVISIONS = _latest_revisions_query("true")

MERGED_FIGURES = _upsert_figures_query(DEDUPLICATED_REVISIONS)

FIGURES_AS_OF_APRIL = _upsert_figures_query(
    _latest_revisions_query(
        "greatest(released_at, received_at) <= TIMESTAMP '2024-04-01 00:00:00'"
    )
)

_LATEST_NATIONAL_REVISIONS_CTE = """
WITH winners AS (
    SELECT item_code, element_code, year, value, flag_code FROM crop_revisions
    WHERE area = 'United States of America' AND item_code IS NOT NULL
      AND element_code IS NOT NULL AND year IS NOT NULL AND flag_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY item_code, element_code, year ORDER BY released_at DESC, revision_id DESC) = 1)
"""

REVISED_FACTS = f"""{_LATEST_NATIONAL_REVISIONS_CTE}
SELECT *, year IN (SELECT year FROM winners) AS year_rewritten FROM (
    SELECT * FROM {FACTS} ANTI JOIN winners USING (item_code, element_code, year)
    UNION ALL SELECT * FROM winners)"""

UPDATED_FACTS = f"""{_LATEST_NATIONAL_REVISIONS_CTE},
first_load AS ({CROP_FACT}),
updated AS (
    SELECT *, false AS is_revised
    FROM first_load ANTI JOIN winners USING (item_code, element_code, year)
    UNION ALL BY NAME
    SELECT * REPLACE (crop_production_id + (SELECT count(*) FROM first_load) AS crop_production_id),
           true AS is_revised
    FROM {resolved_fact(
        "(SELECT *, 'United States of America' AS area FROM winners)",
        "chem_index_points",
        "temperature_readings",
    )}),
names AS (
    SELECT item_code, min(item) AS item_name
    FROM (FROM crop_records UNION ALL BY NAME FROM crop_revisions) GROUP BY ALL)
SELECT crop_production_id, item_code, element_code, year, value, flag_code, is_revised, item_name,
       chem_value, average_temperature
FROM updated LEFT JOIN names USING (item_code)"""

FIGURE_HISTORY = f"""
WITH releases AS (
    SELECT * FROM crop_revisions WHERE {HAS_FIGURE_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY {FIGURE_KEY}, released_at ORDER BY revision_id DESC) = 1),
changes AS (
    SELECT * FROM releases WINDOW released AS (PARTITION BY {FIGURE_KEY} ORDER BY released_at)
    QUALIFY row_number() OVER released = 1 OR value IS DISTINCT FROM lag(value) OVER released
         OR flag_code IS DISTINCT FROM lag(flag_code) OVER released)
SELECT {FIGURE_KEY}, (row_number() OVER versions)::INT AS version_no, value, flag_code,
       released_at AS valid_from, lead(released_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY {FIGURE_KEY} ORDER BY released_at)"""

REVISION_IMPACT = f"""
WITH outcomes AS (
    SELECT *, CASE WHEN old IS NULL AND value IS NOT NULL THEN 'added'
                   WHEN old IS NOT NULL AND value IS NULL THEN 'withdrawn'
                   WHEN old <> value THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM {DEDUPLICATED_REVISIONS}
    LEFT JOIN (SELECT {FIGURE_KEY}, max(value) AS old FROM crop_records GROUP BY ALL)
        USING ({FIGURE_KEY}))
SELECT area_code, element_code, count(*) FILTER (outcome = 'added') AS num_added,
       count(*) FILTER (outcome = 'withdrawn') AS num_withdrawn,
       count(*) FILTER (outcome = 'changed') AS num_changed,
       count(*) FILTER (outcome = 'unchanged') AS num_unchanged,
       coalesce(sum(abs(value - old)) FILTER (outcome = 'changed'), 0) AS absolute_change
FROM outcomes GROUP BY ALL"""

FLAG_RELIABILITY = f"""
WITH reported AS (
    SELECT * FROM crop_records WHERE {HAS_FIGURE_KEY} AND value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {FIGURE_KEY} ORDER BY value DESC, flag_code DESC NULLS LAST) = 1)
SELECT r.flag_code, count(*) AS num_figures,
       count(w.revision_id) - count(w.value) AS num_withdrawn,
       count(*) FILTER (r.value <> w.value) AS num_changed,
       avg(abs(w.value - r.value) / greatest(abs(r.value), abs(w.value)))
           FILTER (r.value <> w.value) AS mean_change
FROM reported r LEFT JOIN {DEDUPLICATED_REVISIONS} w USING ({FIGURE_KEY}) GROUP BY r.flag_code"""
