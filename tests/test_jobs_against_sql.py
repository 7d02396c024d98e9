"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

import pytest

from harvestry.jobs import (
    climate,
    climate_sql,
    loading,
    loading_sql,
    production,
    production_sql,
    quality,
    quality_sql,
    refresh,
    refresh_sql,
    revisions,
    revisions_sql,
    series,
    series_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
)
from harvestry.operators.checks import EmptyTableError
from tests.comparing import assert_matches_sql

EXPECTED_SQL_BY_JOB = {
    refresh.warehouse_full_refresh: refresh_sql.REFRESHED_FACT,
    refresh.warehouse_refresh_restart: refresh_sql.TABLE_COUNTS,
    refresh.warehouse_user_tables: refresh_sql.CROP_CLIMATE,
    revisions.warehouse_daily_update: revisions_sql.UPDATED_FACTS,
    refresh.warehouse_key_audit: refresh_sql.KEY_VIOLATIONS,
    refresh.warehouse_decade_report: refresh_sql.DECADE_REPORT,
    staging.extract_chem_index: staging_sql.INDEX_EXTRACT,
    staging.stage_chem_index: staging_sql.STAGED_INDEX,
    staging.stage_crop_production: staging_sql.STAGED_CROPS,
    staging.stage_temperature: staging_sql.STAGED_TEMPERATURES,
    staging.stage_flags: staging_sql.STAGED_FLAGS,
    staging.stage_custom_layout: staging_sql.STAGED_ARCHIVE,
    staging.stage_files_all_or_nothing: staging_sql.FILE_REPORT,
    staging.stage_load_errors: staging_sql.LOAD_ERRORS,
    staging.append_staging_load: staging_sql.APPENDED_CROPS,
    loading.load_temperature_dim: loading_sql.TEMPERATURE_DIMENSION,
    loading.load_chem_index_dim: loading_sql.INDEX_DIMENSION,
    loading.load_item_dim: loading_sql.ITEM_DIMENSION,
    loading.load_element_dim: loading_sql.ELEMENT_DIMENSION,
    loading.load_flag_dim: loading_sql.FLAG_DIMENSION,
    loading.load_current_items: loading_sql.CURRENT_ITEMS,
    loading.load_element_units: loading_sql.ELEMENT_UNITS,
    loading.load_crop_fact: loading_sql.CROP_FACT,
    loading.append_fact_load: loading_sql.APPENDED_FACTS,
    loading.load_temperature_all_countries: loading_sql.TEMPERATURE_ANOMALIES,
    loading.load_fact_all_areas: loading_sql.WORLD_FACT,
    loading.star_join_export: loading_sql.WIDE_FACTS,
    loading.year_range_search: loading_sql.FACTS_OF_THE_NINETIES,
    quality.check_staging_tables: quality_sql.STAGING_COUNTS,
    quality.check_dimension_tables: quality_sql.DIMENSION_COUNTS,
    quality.check_primary_keys: quality_sql.KEY_VIOLATIONS,
    quality.check_not_null: quality_sql.NULL_COUNTS,
    quality.check_foreign_keys: quality_sql.ORPHAN_CODES,
    quality.reconcile_fact_load: quality_sql.FACT_RECONCILIATION,
    quality.check_repeated_figures: quality_sql.DUPLICATE_FIGURES,
    quality.check_temperature_coverage: quality_sql.TEMPERATURE_COVERAGE,
    quality.check_yield_consistency: quality_sql.YIELD_CONSISTENCY,
    quality.check_typing_slips: quality_sql.DATA_ENTRY_ERRORS,
    quality.compare_crop_delivery: quality_sql.DELIVERY_DIFFERENCES,
    quality.flag_mix_by_year: quality_sql.FLAG_MIX,
    quality.approx_skewed_keys: quality_sql.FREQUENT_KEYS,
    production.production_yearly_change: production_sql.YEARLY_CHANGE,
    production.production_growth_rates: production_sql.GROWTH_RATES,
    production.production_trend_breaks: production_sql.TREND_BREAKS,
    production.production_moving_average: production_sql.MOVING_AVERAGE,
    production.production_growth_sources: production_sql.GROWTH_SOURCES,
    production.production_rollup: production_sql.PRODUCTION_CUBE,
    production.fill_production_gaps: production_sql.FILLED_SERIES,
    production.national_yearly_overview: production_sql.NATIONAL_OVERVIEW,
    production.top_crops_per_year: production_sql.TOP_CROPS,
    production.top_crops_turnover: production_sql.TOP_CROPS_TURNOVER,
    production.top_crop_streaks: production_sql.TOP_CROP_STREAKS,
    production.world_production_share: production_sql.WORLD_SHARES,
    climate.production_temperature_correlation: climate_sql.TEMPERATURE_CORRELATION,
    climate.production_chem_correlation: climate_sql.INDEX_CORRELATION,
    climate.production_lagged_correlation: climate_sql.LAGGED_CORRELATION,
    climate.yield_rank_correlation: climate_sql.RANK_CORRELATION,
    climate.yield_monthly_sensitivity: climate_sql.MONTHLY_SENSITIVITY,
    climate.yield_shock_years: climate_sql.SHOCK_YEARS,
    climate.temperature_adjusted_years: climate_sql.ADJUSTED_YEARS,
    climate.temperature_warming_trends: climate_sql.WARMING_TRENDS,
    climate.match_area_countries: climate_sql.AREA_MATCHES,
    series.extract_all_series: series_sql.SERIES_POINTS,
    series.series_annual_rollup: series_sql.ANNUAL_ROLLUP,
    series.series_production_screen: series_sql.PRODUCTION_SCREEN,
    series.series_category_rollup: series_sql.CATEGORY_ROLLUP,
    revisions.upsert_crop_revisions: revisions_sql.MERGED_FIGURES,
    revisions.refresh_fact_changed_years: revisions_sql.REVISED_FACTS,
    revisions.revision_history: revisions_sql.FIGURE_HISTORY,
    revisions.figures_as_of: revisions_sql.FIGURES_AS_OF_APRIL,
    revisions.revision_impact: revisions_sql.REVISION_IMPACT,
    revisions.flag_reliability: revisions_sql.FLAG_RELIABILITY,
    streams.stream_stage_crop_files: staging_sql.STAGED_CROP_LINES,
    streams.stream_annual_temperature: streams_sql.YEARLY_TEMPERATURES,
    streams.stream_fact_load: streams_sql.LIVE_FACTS,
    streams.stream_latest_revisions: streams_sql.LATEST_REVISIONS,
    streams.stream_daily_delivery_check: streams_sql.DAILY_DELIVERIES,
    streams.stream_top_crops: streams_sql.REVISED_TOP_CROPS,
}

JOBS_WITH_QUALITY_CHECKS = {
    refresh.warehouse_full_refresh,
    refresh.warehouse_refresh_restart,
    refresh.warehouse_user_tables,
    revisions.warehouse_daily_update,
    refresh.warehouse_key_audit,
    refresh.warehouse_decade_report,
    loading.load_crop_fact,
    loading.load_fact_all_areas,
}

YEAR_ARITHMETIC_JOBS = [
    production.fill_production_gaps,
    production.production_growth_rates,
    production.production_growth_sources,
    production.production_moving_average,
    production.production_rollup,
    production.top_crop_streaks,
    production.top_crops_turnover,
    climate.production_lagged_correlation,
    climate.yield_shock_years,
    series.series_production_screen,
]

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_sample_data(spark, small_data, job):
    assert_matches_sql(job(spark, small_data), EXPECTED_SQL_BY_JOB[job], small_data)


@parametrize_jobs
def test_matches_sql_on_messy_data_with_many_partitions(
    spark, messy_data, scattered, job
):
    result = job(spark, messy_data)
    assert assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], messy_data) > 0


@pytest.mark.parametrize("job", YEAR_ARITHMETIC_JOBS, ids=lambda job: job.__name__)
def test_matches_sql_on_placeholder_years(spark, extreme_data, job):
    assert_matches_sql(job(spark, extreme_data), EXPECTED_SQL_BY_JOB[job], extreme_data)


@parametrize_jobs
def test_matches_sql_or_fails_quality_check_on_empty_tables(spark, empty_data, job):
    if job in JOBS_WITH_QUALITY_CHECKS:
        with pytest.raises(EmptyTableError):
            job(spark, empty_data)
    else:
        assert_matches_sql(job(spark, empty_data), EXPECTED_SQL_BY_JOB[job], empty_data)
