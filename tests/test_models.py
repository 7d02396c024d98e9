"""Validate jobs with no SQL equivalent against brute force, error bounds or holdout data."""

import math
from collections import defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from harvestry import schemas
from harvestry.jobs import climate, models, quality
from harvestry.jobs import shared_sql as shared
from harvestry.jobs.climate_sql import YIELDS_WITH_COUNTRY
from harvestry.plans.forecast import forecast_production
from harvestry.plans.imputation import impute_yields
from tests.brute_force import (
    assert_valid_clusters,
    fit_linear_regression,
    fit_panel_regression,
)
from tests.building import make_crop_row, create_df, write_dataset
from tests.comparing import assert_rows_equal, connect_duckdb

PRODUCTION_SCHEMA = "area_code long, item_code long, year int, production double"


@pytest.fixture(params=["medium_data", "messy_data", "extreme_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def query_grouped_rows(
    data_dir: str, sql: str, num_key_columns: int
) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    with connect_duckdb(data_dir) as connection:
        for row in connection.sql(sql).fetchall():
            groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


def load_yearly_series(data_dir: str, subquery: str) -> dict[tuple, dict[int, float]]:
    return {
        key: dict(rows)
        for key, rows in query_grouped_rows(data_dir, f"FROM {subquery}", 2).items()
    }


def mean_absolute_log_error(pairs) -> float:
    return fmean(abs(math.log(predicted / actual)) for predicted, actual in pairs)


def test_driver_regression_matches_numpy(spark, data):
    sql = f"""
        SELECT item_code, year - 2000, average_temperature, chem_index, ln(production)
        FROM {shared.NATIONAL_PRODUCTION}
        JOIN {shared.TEMPERATURE_YEARS} USING (year) JOIN {shared.CURRENT_INDEX} USING (year)
        WHERE production > 0 AND average_temperature IS NOT NULL"""
    rows_by_item = {
        item: np.array(rows)
        for (item,), rows in query_grouped_rows(data, sql, 1).items()
    }
    expected = [
        (item, len(rows), *fit_linear_regression(rows[:, :3], rows[:, 3]))
        for item, rows in rows_by_item.items()
        if len(rows) >= 10
    ]
    assert_rows_equal(
        models.production_driver_regression(spark, data), expected, tolerance=1e-8
    )


def test_panel_regression_matches_dummy_variable_fit(spark, data):
    sql = f"""
        SELECT item_code, area, year, average_temperature, ln(crop_yield)
        FROM {YIELDS_WITH_COUNTRY} JOIN {shared.COUNTRY_YEARS} USING (country, year)
        WHERE crop_yield > 0 AND average_temperature IS NOT NULL"""
    expected = [
        (*key, *fit_panel_regression(rows, 0.01))
        for key, rows in query_grouped_rows(data, sql, 1).items()
    ]
    assert_rows_equal(
        models.yield_temperature_panel(spark, data), expected, tolerance=1e-8
    )


def test_series_with_enough_history_get_five_valid_forecasts(spark, data):
    expected = [
        (*key, year, values_by_year.get(year))
        for key, values_by_year in load_yearly_series(
            data, shared.AREA_PRODUCTION
        ).items()
        if sum(year <= 2017 and value > 0 for year, value in values_by_year.items())
        >= 10
        for year in range(2018, 2023)
    ]
    rows = models.production_forecast(spark, data).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 < row.forecast < math.inf for row in rows)


@pytest.mark.parametrize("last_known_year", [1995, 2007, 2017])
def test_forecast_outperforms_last_value_baseline(spark, medium_data, last_known_year):
    series = load_yearly_series(medium_data, shared.AREA_PRODUCTION)
    result = models.production_forecast(
        spark, medium_data, last_known_year=last_known_year
    )
    rows = result.filter("actual > 0").collect()

    def get_last_value(key: tuple) -> float:
        values = series[key]
        return values[
            max(year for year in values if year <= last_known_year and values[year] > 0)
        ]

    assert len(rows) >= 1000
    error = mean_absolute_log_error((row.forecast, row.actual) for row in rows)
    assert error < 0.95 * mean_absolute_log_error(
        (get_last_value(row[:2]), row.actual) for row in rows
    )


def test_forecast_is_stable_when_other_series_are_added(spark):
    def run_forecast(num_series: int) -> float:
        years = range(1980, 2011)
        rows = [
            (area, 1, year, 1.04 ** (year - 1980))
            for area in range(num_series)
            for year in years
        ]
        result = forecast_production(create_df(spark, rows, PRODUCTION_SCHEMA), 2010)
        return result.filter("area_code = 0 AND year = 2015").first().forecast

    assert run_forecast(20) == pytest.approx(run_forecast(19), rel=0.002)


def test_future_values_do_not_leak_into_forecast(spark):
    def run_forecast(future_factor: float):
        rows = [
            (area, 1, year, (50 + (year * area) % 17 + year - 1990.0) * factor)
            for area in range(40)
            for year in range(1990, 2016)
            if (factor := future_factor if year > 2010 else 1)
        ]
        return (
            forecast_production(create_df(spark, rows, PRODUCTION_SCHEMA), 2010)
            .drop("actual")
            .collect()
        )

    assert_rows_equal(run_forecast(1000), run_forecast(0))


def test_forecast_is_robust_to_outliers_and_extreme_magnitudes(spark):
    rows = [
        (1, 1, year, 100_000.0 if year == 2010 else 100.0) for year in range(1995, 2011)
    ]
    rows += [(2, 1, year, 10.0 ** (30 * (year - 2000))) for year in range(2001, 2011)]
    result = forecast_production(
        create_df(spark, rows, PRODUCTION_SCHEMA), 2010
    ).collect()
    assert all(80 < row.forecast < 130 for row in result if row.area_code == 1)
    assert all(0 < row.forecast < math.inf for row in result)


def load_training_yields(data_dir: str) -> tuple[dict, dict]:
    yields_sql = """(
        SELECT area_code, item_code, year, max(value) FILTER (value > 0) FROM crop_records
        WHERE element = 'Yield' AND area_code IS NOT NULL AND item_code IS NOT NULL
          AND year IS NOT NULL GROUP BY ALL)"""
    series = load_yearly_series(data_dir, yields_sql)
    training = {
        key: {
            year: actual
            for year, actual in yields_by_year.items()
            if actual and year % 10 != 5
        }
        for key, yields_by_year in series.items()
    }
    return series, training


def test_invalid_and_holdout_yields_get_valid_estimates(spark, data):
    series, training = load_training_yields(data)
    expected = [
        (*key, year, actual)
        for key, yields_by_year in series.items()
        for year, actual in yields_by_year.items()
        if len(training[key]) >= 5 and year not in training[key]
    ]
    rows = models.impute_missing_yields(spark, data).collect()
    assert_rows_equal([row[:4] for row in rows], expected)
    assert all(0 < row.estimate < math.inf for row in rows)


def test_imputation_outperforms_median_baseline_on_holdout(spark, medium_data):
    _, training = load_training_yields(medium_data)
    rows = (
        models.impute_missing_yields(spark, medium_data).filter("actual > 0").collect()
    )
    assert len(rows) >= 1000
    error = mean_absolute_log_error((row.estimate, row.actual) for row in rows)
    assert error < 0.6 * mean_absolute_log_error(
        (median(training[row[:2]].values()), row.actual) for row in rows
    )


def test_imputation_excludes_holdout_yields_and_other_measures_from_training(
    spark, tmp_path
):
    def trend(year: int) -> float:
        return 100 * 1.02 ** (year - 2000)

    rows = [
        make_crop_row(1, year, trend(year), "Yield")
        for year in range(2000, 2010)
        if year != 2005
    ]
    rows += [
        make_crop_row(1, 2005, 1e6, "Yield"),
        make_crop_row(1, 2010, -1.0, "Yield"),
        make_crop_row(1, 2005, 3.0),
    ]
    result = models.impute_missing_yields(
        spark, write_dataset(tmp_path, crop_records=rows)
    )
    assert_rows_equal(
        result, [(1, 1, 2005, 1e6, trend(2005)), (1, 1, 2010, None, trend(2010))]
    )
    no_holdout_df = impute_yields(create_df(spark, rows, schemas.CROP_RECORD))
    assert_rows_equal(no_holdout_df.select("year"), [(2010,)])


def test_trajectories_have_expected_shares_and_converged_clusters(spark, data):
    sql = f"""
        SELECT area_code, item_code, {shared.DECADE} AS decade, avg(production)
        FROM {shared.AREA_PRODUCTION} WHERE production > 0 AND year BETWEEN 1960 AND 2019
        GROUP BY ALL ORDER BY decade"""
    expected = [
        (
            *key,
            *(
                mean / sum(value for _, value in decade_means)
                for _, mean in decade_means
            ),
        )
        for key, decade_means in query_grouped_rows(data, sql, 2).items()
        if len(decade_means) == 6
    ]
    rows = models.crop_trajectory_clusters(spark, data).collect()
    assert_rows_equal([row[:8] for row in rows], expected)
    assert_valid_clusters([(row[2:8], row.cluster_id, row.distance) for row in rows], 5)


def test_approx_yield_quantiles_are_observed_values_within_rank_tolerance(spark, data):
    sql = f"SELECT item_code, {shared.DECADE}, y FROM {shared.max_measure_query('Yield', 'y')}"
    groups = {
        key: np.array(rows).ravel()
        for key, rows in query_grouped_rows(data, sql, 2).items()
    }
    rows = climate.approx_yield_quantiles(spark, data).collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        yields = groups[row[:2]]
        assert row.p10 <= row.p50 <= row.p90
        for probability, quantile in zip((0.1, 0.5, 0.9), row[3:]):
            assert quantile in yields
            assert sum(yields < quantile) <= (probability + 0.01) * len(yields) + 1
            assert sum(yields <= quantile) >= (probability - 0.01) * len(yields) - 1


def test_approx_staging_profile_is_close_to_exact_counts(spark, data):
    rows = quality.approx_staging_profile(spark, data).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 16
    with connect_duckdb(data) as connection:
        for table, column, *profile in rows:
            count_exprs = (
                f"count(*), count(*) - count({column}), count(DISTINCT {column})"
            )
            [(total, nulls, distinct)] = connection.sql(
                f"SELECT {count_exprs} FROM {table}"
            ).fetchall()
            assert profile == [total, nulls, pytest.approx(distinct, rel=0.05, abs=2)]
