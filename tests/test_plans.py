"""Check that physical plans scale to large inputs."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrame

from harvestry import Dataset
from harvestry.domain import FIGURE_KEY, HOME_COUNTRY
from harvestry.jobs import (
    climate,
    loading,
    models,
    production,
    quality,
    revisions,
    series,
)
from harvestry.operators.crowding import has_skewed_key
from harvestry.plans import audits, dimensions, facts, figures, leaders, yields
from tests.building import make_crop_row, write_dataset

# Jobs whose main computation appears in the plan of the returned DataFrame.
ANALYSIS_JOBS = [
    quality.check_primary_keys,
    quality.check_foreign_keys,
    quality.check_repeated_figures,
    quality.check_temperature_coverage,
    quality.check_typing_slips,
    quality.check_yield_consistency,
    quality.compare_crop_delivery,
    quality.flag_mix_by_year,
    quality.reconcile_fact_load,
    production.fill_production_gaps,
    production.national_yearly_overview,
    production.production_growth_rates,
    production.production_growth_sources,
    production.production_moving_average,
    production.production_trend_breaks,
    production.production_yearly_change,
    production.top_crop_streaks,
    production.top_crops_per_year,
    production.top_crops_turnover,
    production.world_production_share,
    climate.approx_yield_quantiles,
    climate.link_renamed_areas,
    climate.match_area_countries,
    climate.production_chem_correlation,
    climate.production_lagged_correlation,
    climate.production_temperature_correlation,
    climate.temperature_warming_trends,
    climate.yield_monthly_sensitivity,
    climate.yield_rank_correlation,
    climate.yield_shock_years,
    series.series_annual_rollup,
    series.series_category_rollup,
    series.series_production_screen,
    revisions.figures_as_of,
    revisions.flag_reliability,
    revisions.revision_impact,
    models.impute_missing_yields,
    models.production_driver_regression,
    models.yield_temperature_panel,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return Dataset(spark, small_data)


@pytest.mark.parametrize("job", ANALYSIS_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_unscalable_operators_or_forced_broadcasts(
    spark, small_data, scattered, plan_of, job
):
    plan = plan_of(job(spark, small_data))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop|BatchEvalPython", plan
    )
    assert "Broadcast" not in plan


def test_facts_push_down_area_filter_prune_columns_and_shuffle_once(data, plan_of):
    plan = plan_of(facts.get_distinct_facts(data.read("crop_records")))
    assert "EqualTo(area,United States of America)" in plan
    assert re.search("ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert plan.count("Exchange") == 1


def test_country_and_date_filters_are_pushed_down_to_temperature_scan(data, plan_of):
    plan = plan_of(
        dimensions.get_country_temperatures(data.read("temperature_readings"))
    )
    assert "EqualTo(country,United States)" in plan
    assert "GreaterThanOrEqual(dt,1961-01-01)" in plan


def test_duplicates_are_partially_aggregated_before_shuffle(data, plan_of):
    plan = plan_of(figures.get_area_production(data.read("crop_records")))
    assert plan.index("partial_max") > plan.index("Exchange")
    assert "EqualTo(element,Production)" in plan


def test_duplicate_check_uses_one_shuffle_and_one_sort(data, plan_of):
    plan = plan_of(quality.check_repeated_figures(data.spark, data.folder))
    assert plan.count("Exchange") == plan.count("Sort") == 1


def test_duplicate_check_distributes_skewed_key_across_partitions(spark, plan_of):
    records_df = spark.range(300_000).selectExpr(
        "1L AS area_code",
        "IF(id < 299000, -1, id DIV 2) AS item_code",
        "3L AS element_code",
        "2000 AS year",
        "double(id % 5000) AS value",
        "'' AS flag_code",
    )
    non_skewed_rows = records_df.filter(
        ~has_skewed_key(records_df, FIGURE_KEY)
    ).collect()
    assert len(non_skewed_rows) > 800 and all(
        row.item_code != -1 for row in non_skewed_rows
    )
    duplicates_df = audits.find_duplicate_figures(records_df)
    assert re.search(r"Exchange hashpartitioning\(.*value", plan_of(duplicates_df))
    counts = Counter(
        (row.num_rows, row.num_versions) for row in duplicates_df.collect()
    )
    assert counts == {(299_000, 5000): 1, (2, 2): 500}


def test_filter_on_parsed_fields_does_not_reparse_csv(data, plan_of):
    plan = plan_of(quality.compare_crop_delivery(data.spark, data.folder))
    assert plan.count("from_csv") == 1


def test_raw_lines_are_read_without_shuffle_at_any_scale(spark, samples, plan_of):
    for scale in ("sf0.001", "sf0.1"):
        assert "Exchange" not in plan_of(
            Dataset(spark, str(samples / scale)).read("crop_lines")
        )


def test_top_crops_applies_window_group_limit_before_shuffle(data, plan_of):
    plan = plan_of(production.top_crops_per_year(data.spark, data.folder))
    assert re.search(
        r"Exchange hashpartitioning\(year.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_year_range_filter_is_pushed_down_to_fact_scan(data, plan_of):
    plan = plan_of(loading.year_range_search(data.spark, data.folder))
    assert "GreaterThanOrEqual(year,1990), LessThanOrEqual(year,1999)" in plan
    assert "Exchange" not in plan


def test_ranking_small_groups_uses_one_shuffle_and_no_join(data, plan_of):
    plan = plan_of(production.world_production_share(data.spark, data.folder))
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.fixture
def skewed(spark, scattered, configure, tmp_path):
    """Lower the AQE skew thresholds and return a dataset skewed on one area-year and one crop."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    crops = [
        row
        for i in range(3000)
        for row in (make_crop_row(i, 2000, i, "Yield"), make_crop_row(1, i, i))
    ]
    readings = [(date(2000, 1, 1), 9.0, 0.5, HOME_COUNTRY)]
    data_dir = write_dataset(
        tmp_path, crop_records=crops, temperature_readings=readings
    )
    return Dataset(spark, data_dir)


def test_skewed_area_uses_skew_join_when_temperatures_cannot_be_broadcast(
    skewed, plan_of
):
    crops_df = skewed.read("crop_records")
    readings_df = skewed.read("temperature_readings")
    effects_df = yields.estimate_temperature_effect(crops_df, readings_df)
    effects_df.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[country", plan_of(effects_df))


def test_yields_are_not_shuffled_after_monthly_temperature_join(
    data, scattered, plan_of
):
    plan = plan_of(climate.yield_monthly_sensitivity(data.spark, data.folder))
    assert "Exchange" not in plan[: plan.index("Join")]
    assert plan.count("Exchange") == 4 and "Sort" not in plan


def test_monthly_temperature_join_distributes_skewed_area_across_partitions(
    spark, scattered, tmp_path
):
    years = range(2000, 2010)
    crops = [
        make_crop_row(item, year, item * year, "Yield")
        for item in range(1, 6001)
        for year in years
    ]
    readings = [(date(year, 6, 1), -year / 100, 0.5, HOME_COUNTRY) for year in years]
    data_dir = write_dataset(
        tmp_path, crop_records=crops, temperature_readings=readings
    )
    result = climate.yield_monthly_sensitivity(spark, data_dir)
    rows = result.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(row.item_code for row in rows) == list(range(1, 6001))
    assert {(row.month, row.num_years, round(row.correlation, 9)) for row in rows} == {
        (6, 10, -1)
    }
    assert max(Counter(row.task for row in rows).values()) < 3500


def test_top_crops_uses_skew_join_for_large_tie(spark, skewed, plan_of):
    crops_df = spark.range(6000).selectExpr(
        "2000 AS year", "id", "greatest(3 - id, 0D) AS production"
    )
    top_df = leaders.get_top_crops_per_year(crops_df)
    assert Counter(row.crop_rank for row in top_df.collect()) == {
        1: 1,
        2: 1,
        3: 1,
        4: 5997,
    }
    assert re.search(r"SortMergeJoin\(skew=true\) \[year", plan_of(top_df))


def test_large_top_n_splits_year_across_window_partitions(spark, scattered, plan_of):
    crops_df = spark.range(210_000).selectExpr(
        "2000 AS year", "id", "double(id DIV 2) AS production"
    )
    top_df = leaders.get_top_crops_per_year(crops_df, top=1501)
    rank_counts = Counter(row.crop_rank for row in top_df.collect())
    assert rank_counts == dict.fromkeys(range(1, 1502, 2), 2)
    assert top_df.dtypes == leaders.get_top_crops_per_year(crops_df).dtypes
    assert re.search(
        r"windowspecdefinition\(year#\d+, _slice#\d+, production", plan_of(top_df)
    )


def test_skewed_crop_uses_skew_join_when_item_names_cannot_be_broadcast(
    skewed, plan_of
):
    input_tables = (
        "crop_records",
        "flag_definitions",
        "chem_index_points",
        "temperature_readings",
    )
    wide_df = facts.build_wide_facts(*map(skewed.read, input_tables))
    wide_df.collect()
    assert re.search(r"SortMergeJoin\(skew=true\) \[item_code", plan_of(wide_df))
