"""Edge-case tests for jobs, using small synthetic inputs with hand-computed expected results."""

import json
from datetime import date, datetime

import pytest

from harvestry.domain import HOME_AREA, HOME_COUNTRY, MONTHS
from harvestry.jobs import climate, production, quality, revisions, series
from tests.building import (
    make_crop_row,
    make_line_rows,
    make_revision_row,
    write_dataset,
)
from tests.comparing import assert_rows_equal

JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
AREA_HARVESTED = "Area harvested"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, crops=(), options=None, **tables):
        return job(
            spark,
            write_dataset(tmp_path, crop_records=crops, **tables),
            **(options or {}),
        )

    return run_job


def make_crop_history(
    item_code: int, values_by_year: dict, element: str = "Production"
) -> list[dict]:
    return [
        make_crop_row(item_code, year, value, element)
        for year, value in values_by_year.items()
    ]


def make_temperature_reading(year: int, value: float | None, month: int = 1) -> tuple:
    return date(year, month, 1), value, None, HOME_COUNTRY


def make_index_point(
    year: int, value: float, last_updated: datetime | None = None
) -> dict:
    return {"year": year, "value": value, "last_updated": last_updated}


def make_bulk_file_rows(*records: dict) -> list[tuple]:
    return list(enumerate(map(json.dumps, records)))


def test_growth_rates_use_positive_production_years_and_earliest_peak(run):
    rows = (
        make_crop_history(1, {2000: 100, 2001: 300, 2002: 400, 2003: 0})
        + [make_crop_row(1, 2001, 100)] * 2
    )
    assert_rows_equal(
        run(
            production.production_growth_rates,
            [*rows, make_crop_row(2, 2000, 5), make_crop_row(3, 2000, -1)],
        ),
        [
            (1, 2000, 2002, 100, 400, 1.0, 2001, 400),
            (2, 2000, 2000, 5, 5, None, 2000, 5),
        ],
    )


def test_growth_decomposes_into_area_and_yield_between_valid_years(run):
    rows = make_crop_history(1, {2000: 10, 2008: 60, 2009: 99, 2010: 1}) + [
        make_crop_row(1, 2008, 20)
    ]
    rows += make_crop_history(1, {2000: 5, 2008: 10, 2009: 0, 2010: 1}, AREA_HARVESTED)
    expected = [(1, 1, 2000, 2000, 2008, 6.0, 2.0, 3.0)]
    assert_rows_equal(run(production.production_growth_sources, rows), expected)


def test_missing_years_do_not_extend_moving_average_window(run):
    rows = make_crop_history(1, {2000: 10, 2001: 20, 2004: 60, 2005: 40, 2010: 7}) + [
        make_crop_row(1, 2001, 5)
    ]
    assert_rows_equal(
        run(production.production_moving_average, rows),
        [
            (1, 1, 2000, 10, 1, 10.0),
            (1, 1, 2001, 20, 2, 15.0),
            (1, 1, 2004, 60, 3, 30.0),
            (1, 1, 2005, 40, 3, 40.0),
            (1, 1, 2010, 7, 1, 7.0),
        ],
    )


def test_rollup_includes_all_subtotals(run):
    rows = [
        make_crop_row(1, 1999, 1),
        make_crop_row(1, 2000, 2),
        make_crop_row(1, 2000, 1.5),
        make_crop_row(1, 2000, 4, area_code=2),
    ]
    subtotals = [
        (1, 1990, 1, 1),
        (1, 2000, 1, 2),
        (2, 2000, 1, 4),
        (1, None, 2, 3),
        (2, None, 1, 4),
        (None, 1990, 1, 1),
        (None, 2000, 2, 6),
        (None, None, 3, 7),
    ]
    expected = [(area, item, *rest) for area, *rest in subtotals for item in (1, None)]
    assert_rows_equal(run(production.production_rollup, rows), expected)


def test_interpolates_five_year_gap_but_not_six_year_gap(run):
    rows = make_crop_history(1, {2000: 0, 2003: None, 2006: 60, 2013: 1, 2014: None})
    interpolated = {2001: 10.0, 2002: 20.0, 2003: 30.0, 2004: 40.0, 2005: 50.0}
    expected = [
        (1, 1, 2000, 0.0, False),
        (1, 1, 2006, 60.0, False),
        (1, 1, 2013, 1.0, False),
    ]
    expected += [(1, 1, year, value, True) for year, value in interpolated.items()]
    assert_rows_equal(run(production.fill_production_gaps, rows), expected)


def test_yearly_overview_uses_mean_temperature_and_latest_index(run):
    overview_df = run(
        production.national_yearly_overview,
        make_crop_history(1, {2000: 30, 2001: 5})
        + make_crop_history(2, {2000: 10, 2001: -5}),
        temperature_readings=[
            make_temperature_reading(2000, value) for value in (1, 1, 4, None)
        ],
        chem_index_points=[
            make_index_point(2000, 9),
            make_index_point(2000, 3, JANUARY),
            make_index_point(2000, 4, JANUARY),
        ],
    )
    assert_rows_equal(
        overview_df, [(2000, 2, 40.0, 0.75, 2.0, 4.0), (2001, 2, 0.0, None, None, None)]
    )


def test_turnover_handles_tie_at_rank_ten_and_missing_decade(run):
    top_items = range(1, 10)
    rows = [
        make_crop_row(item, year, 100 - item)
        for item in top_items
        for year in (1999, 2000)
    ]
    rows += make_crop_history(10, {1990: 20, 1991: 30, 2000: 5}) + make_crop_history(
        12, {1990: 1, 2009: 60}
    )
    assert_rows_equal(
        run(
            production.top_crops_turnover,
            [*rows, make_crop_row(11, 1995, 50), make_crop_row(1, 2020, 1)],
        ),
        [
            *((1990, item, item, None, "entered") for item in top_items),
            (1990, 10, 10, None, "entered"),
            (1990, 11, 10, None, "entered"),
            *((2000, item, item, item, "stayed") for item in top_items),
            (2000, 10, 11, 10, "left"),
            (2000, 11, None, 10, "left"),
            (2000, 12, 10, 12, "entered"),
            (2020, 1, 1, None, "entered"),
        ],
    )


def test_streak_ends_on_low_rank_or_missing_year(run):
    rows = make_crop_history(1, {2000: 3, 2001: 1, 2002: 5, 2004: 5})
    rows += make_crop_history(2, {2000: 2, 2001: 3}) + make_crop_history(
        3, {2000: 2, 2001: 2}
    )
    expected = [(1, year, year, 1, 1) for year in (2000, 2002, 2004)]
    expected += [(2, 2000, 2001, 2, 1), (3, 2000, 2001, 2, 2)]
    assert_rows_equal(run(production.top_crop_streaks, rows, {"top": 2}), expected)


def test_trend_break_ties_resolve_to_earliest_year(run):
    log_2 = 0.6931471805599453
    rows = make_crop_history(1, dict(enumerate([1, 1, 1, 2, 4, 0], 2000)))
    rows += make_crop_history(2, dict.fromkeys(range(2000, 2007), 7))
    rows += make_crop_history(3, {2000: 1, 2001: 1, 2002: 1})
    assert_rows_equal(
        run(production.production_trend_breaks, rows, {"min_years": 2}),
        [
            (1, 1, 5, 2002, 0.0, log_2, 0.0, 0.7 * log_2**2),
            (1, 2, 7, 2002, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_alternating_series_correlate_positively_at_lag_zero_and_negatively_at_lag_one(
    run,
):
    years = range(2000, 2012)
    correlations_df = run(
        climate.production_lagged_correlation,
        make_crop_history(1, {year: year % 2 for year in years}),
        temperature_readings=[
            make_temperature_reading(year, 2 * (year % 2)) for year in years
        ],
        chem_index_points=[make_index_point(year, year) for year in range(1998, 2012)],
    )
    expected = [(1, "temperature", 0, 11, 1.0), (1, "temperature", 1, 10, -1.0)]
    assert_rows_equal(
        correlations_df,
        expected + [(1, "chem_index", lag, 11, None) for lag in range(3)],
    )


def test_rank_correlation_of_rising_tied_constant_and_short_series(run):
    yields = {
        1: [2**t for t in range(10)],
        2: [0] * 5 + [1] * 5,
        3: [4] * 10,
        4: range(9),
    }
    correlations_df = run(
        climate.yield_rank_correlation,
        [
            make_crop_row(i, year, y, "Yield")
            for i in yields
            for year, y in enumerate(yields[i], 2000)
        ],
        temperature_readings=[make_temperature_reading(2000 + t, t) for t in range(10)],
    )
    expected = {1: 1.0, 2: (62.5 / 82.5) ** 0.5, 3: None}
    assert_rows_equal(
        correlations_df,
        [(HOME_AREA, item, 10, value) for item, value in expected.items()],
    )


def test_monthly_sensitivity_correlates_each_month_independently(run):
    temps_by_month = {1: range(10), 2: range(0, -10, -1), 3: [5] * 10, 4: range(9)}
    readings = [
        make_temperature_reading(year, t, m)
        for m in temps_by_month
        for year, t in enumerate(temps_by_month[m], 2000)
    ]
    rows = make_crop_history(1, {2000 + t: 3 * t + 1 for t in range(10)}, "Yield")
    assert_rows_equal(
        run(climate.yield_monthly_sensitivity, rows, temperature_readings=readings),
        [
            (HOME_AREA, 1, 1, 10, 1.0),
            (HOME_AREA, 1, 2, 10, -1.0),
            (HOME_AREA, 1, 3, 10, None),
        ],
    )


def test_monthly_sensitivity_handles_nulls_duplicates_and_missing_readings(run):
    readings = [
        make_temperature_reading(2000 + t, value)
        for t in range(10)
        for value in (t - 1, t + 1, None)
    ]
    readings += [
        make_temperature_reading(1960, 50),
        make_temperature_reading(2010, None),
        (None, 50, None, HOME_COUNTRY),
    ]
    readings += [(date(2000 + t, 1, 1), t, None, None) for t in range(10)]
    slopes = {HOME_AREA: 2, HOME_COUNTRY: -2, "Nowhere": 1, None: 1}
    rows = [
        make_crop_row(item, 2000 + t, value, "Yield", area=area)
        for area, slope in slopes.items()
        for item in (1, None)
        for t in range(10)
        for value in (slope * t, slope * t, -100, None)
    ]
    rows += make_crop_history(1, {1960: 7, 2010: 7, 2011: 7, None: 7}, "Yield")
    assert_rows_equal(
        run(climate.yield_monthly_sensitivity, rows, temperature_readings=readings),
        [(HOME_AREA, 1, 1, 10, 1.0), (HOME_COUNTRY, 1, 1, 10, -1.0)],
    )


def test_yield_shock_requires_three_recent_years_and_drop_over_25_percent(run):
    rows = make_crop_history(
        1, {2000: 100, 2001: 10, 2002: 100, 2003: 75, 2004: 35, 2008: 1}, "Yield"
    )
    assert_rows_equal(
        run(climate.yield_shock_years, rows), [(1, 1, 2004, 35.0, 87.5, 0.6)]
    )


def test_duplicate_check_counts_null_values_and_ignores_null_keys(run):
    reports = {
        1: [(5.0, "")],
        2: [(5.0, ""), (5.0, "")],
        3: [(None, None), (None, None)],
        4: [(7.0, "F"), (None, ""), (7.0, "f"), (2.0, None), (7.0, "F"), (2.0, "")],
        5: [(-0.0, "a"), (0.0, "b"), (0.0, "a"), (-0.0, "b")],
        None: [(5.0, ""), (6.0, "")],
    }
    rows = [
        make_crop_row(i, 2000, value, flag_code=flag)
        for i in reports
        for value, flag in reports[i]
    ]
    duplicates = run(
        quality.check_repeated_figures,
        [*rows, make_crop_row(1, None), make_crop_row(1, None)],
    ).collect()
    assert sorted(duplicates) == [
        (1, 2, 3, 2000, 2, 1, 5.0, 5.0),
        (1, 3, 3, 2000, 2, 1, None, None),
        (1, 4, 3, 2000, 6, 5, 2.0, 7.0),
        (1, 5, 3, 2000, 4, 2, 0.0, 0.0),
    ]
    assert "-0.0" not in str(duplicates)


def test_reconciliation_accounts_for_every_staged_row(run):
    rows = [
        make_crop_row(1),
        make_crop_row(1),
        make_crop_row(2, value=None),
        make_crop_row(flag_code=None),
        make_crop_row(area=None),
    ]
    reconciliation_df = run(
        quality.reconcile_fact_load,
        [*rows, make_crop_row(year=1960), make_crop_row(year=None)],
        temperature_readings=[
            make_temperature_reading(1960, 5),
            make_temperature_reading(2000, None),
        ],
        chem_index_points=[
            make_index_point(2000, 1),
            make_index_point(2000, 1),
            make_index_point(2000, 2),
            make_index_point(None, 3),
        ],
    )
    assert_rows_equal(
        reconciliation_df,
        [
            (2000, 5, 1, 1, 1, 2, 2, 4, True),
            (1960, 1, 0, 0, 0, 1, 0, 1, False),
            (None, 1, 0, 1, 0, 0, 0, 0, False),
        ],
    )


def test_temperature_coverage_flags_missing_years_duplicates_and_missing_months(run):
    readings = [
        make_temperature_reading(year, 1, month)
        for year in (2000, 2002)
        for month in MONTHS
    ]
    readings += [
        make_temperature_reading(2003, 1 if month <= 10 else None, month)
        for month in MONTHS
    ]
    readings += [make_temperature_reading(1960, 1), make_temperature_reading(2002, 2)]
    assert_rows_equal(
        run(quality.check_temperature_coverage, temperature_readings=readings),
        [
            (HOME_COUNTRY, 2001, 0, 0, "1,2,3,4,5,6,7,8,9,10,11,12"),
            (HOME_COUNTRY, 2002, 13, 12, ""),
            (HOME_COUNTRY, 2003, 10, 10, "11,12"),
        ],
    )


def test_yield_consistency_tolerance_is_one_unit_plus_one_percent(run):
    rows = make_crop_history(1, {2000: 1, 2001: 1, 2002: 1})
    rows += make_crop_history(1, {2000: 100, 2001: 100, 2002: 0}, AREA_HARVESTED)
    rows += make_crop_history(1, {2000: 102, 2001: 102.5, 2002: 100}, "Yield")
    assert_rows_equal(
        run(quality.check_yield_consistency, rows),
        [
            (1, 1, 2000, 1.0, 100.0, 102.0, 100.0, "ok"),
            (1, 1, 2001, 1.0, 100.0, 102.5, 100.0, "mismatch"),
            (1, 1, 2002, 1.0, 0.0, 100.0, None, "incomplete"),
        ],
    )


def test_flag_mix_is_case_sensitive_and_deduplicates_facts(run):
    rows = [
        make_crop_row(1),
        make_crop_row(2, value=None),
        *[make_crop_row(3, flag_code="F")] * 2,
        make_crop_row(4, flag_code="f"),
    ]
    definitions = [("", "Official"), ("F", "b"), ("F", "a"), ("F", None)]
    expected = [("", "Official", 2, 0.5), ("F", "a", 1, 0.25), ("f", None, 1, 0.25)]
    flag_mix_df = run(quality.flag_mix_by_year, rows, flag_definitions=definitions)
    assert_rows_equal(flag_mix_df, [(2000, 3, *row) for row in expected])


def test_delivery_diff_counts_added_removed_changed_and_unchanged_records(run):
    incoming = [(1, "5"), (1, "4"), (2, "6"), (3, "broken on purpose"), (4, "1")]
    lines = [
        f"1,a,{item},i,3,Production,2000,2000,t,{value},," for item, value in incoming
    ]
    existing_rows = [make_crop_row(item, value=5) for item in (1, 2, 3)]
    changes_df = run(
        quality.compare_crop_delivery,
        existing_rows,
        crop_lines=make_line_rows({"f": ["", *lines]}),
    )
    assert_rows_equal(changes_df, [(2000, 3, 1, 1, 1, 1)])


def test_revision_impact_classifies_changes_using_latest_release(run):
    latest_values = {1: 14, 2: None, 3: 10, 4: 1, 5: None}
    revision_rows = [
        make_revision_row(item, FEBRUARY, item_code=item, value=latest_values[item])
        for item in latest_values
    ]
    revision_rows.append(make_revision_row(9, JANUARY, item_code=1, value=99))
    original_rows = [make_crop_row(item, value=10) for item in (1, 2, 3)]
    impact_df = run(
        revisions.revision_impact, original_rows, crop_revisions=revision_rows
    )
    assert_rows_equal(impact_df, [(1, 3, 1, 1, 1, 2, 4.0)])


def test_flag_reliability_attributes_revisions_to_original_flag(run):
    latest_values = {1: 20, 2: None, 3: -10, 5: 10}
    revision_rows = [
        make_revision_row(item, JANUARY, item_code=item, value=latest_values[item])
        for item in latest_values
    ]
    original_rows = [
        make_crop_row(item, value=10, flag_code="F" if item <= 3 else "")
        for item in range(1, 6)
    ]
    reliability_df = run(
        revisions.flag_reliability, original_rows, crop_revisions=revision_rows
    )
    assert_rows_equal(reliability_df, [("F", 3, 1, 2, 1.25), ("", 2, 0, 0, None)])


def test_newer_series_version_overrides_only_periods_it_provides(run):
    old_points = [
        ["2000Q1", 1],
        ["2000Q2", 2],
        ["2000Q3", 3],
        ["2000Q4", 4],
        ["2000", 99],
    ]
    new_points = [["2000Q1", 5], ["2000Q2", None], ["200001", 7], ["200002", 9]]
    lines = make_bulk_file_rows(
        {"series_id": "S", "data": new_points, "last_updated": "2020-01-01T00:00:00Z"},
        {"series_id": "S", "data": old_points},
    )
    assert_rows_equal(
        run(series.series_annual_rollup, series_lines=lines),
        [("S", "Q", 2000, 4, 3.5, True), ("S", "M", 2000, 2, 8.0, False)],
    )


def test_category_rollup_does_not_double_count_shared_descendants_or_cycles(run):
    series_by_category = {"b": ["x", "y"], "c": ["y"], "e": ["z", None]}
    records = (
        {
            "category_id": child,
            "parent_category_id": parent,
            "childseries": series_by_category.get(child),
        }
        for parent, child in ["?a", "ab", "ac", "bd", "cd", "de", "ed", "ff"]
    )
    expected = {
        "a": (4, 3, 3),
        "b": (2, 3, 2),
        "c": (2, 2, 2),
        "d": (1, 1, 1),
        "e": (1, 1, 1),
    }
    assert_rows_equal(
        run(series.series_category_rollup, series_lines=make_bulk_file_rows(*records)),
        [("f", 0, 0, 0), *((category, *row) for category, row in expected.items())],
    )
