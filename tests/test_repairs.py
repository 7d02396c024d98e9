"""Test the jobs that detect or correct source data errors, on cases small enough to verify by hand.

All names and data entry errors are synthetic.
"""

from datetime import date

from harvestry import schemas
from harvestry.domain import MONTHS
from harvestry.plans import audits, dimensions, warming
from tests.building import make_crop_row, create_df
from tests.comparing import assert_rows_equal


def crops(spark, *rows: dict):
    return create_df(spark, [*rows, {}], schemas.CROP_RECORD)


def test_current_items_use_latest_name_and_ignore_rare_misspelling(spark):
    old_rows = [make_crop_row(1, year, item="Rye") for year in range(1960, 2000)]
    new_rows = [
        make_crop_row(1, year, item="Rye, all kinds") for year in (2000, 2001, 2001)
    ]
    df = crops(
        spark,
        *old_rows,
        *new_rows,
        make_crop_row(1, 2001, item="rye"),
        make_crop_row(1, 2002, item=None),
    )
    assert_rows_equal(
        dimensions.get_current_items(df), [(1, "Rye, all kinds", 2000, 3)]
    )


def test_current_items_keep_all_codes_and_break_ties_by_longest_used_name(spark):
    rye_rows = [
        *(make_crop_row(1, year, item="Rye") for year in range(1960, 2002)),
        make_crop_row(1, 2001, item="Rye "),
    ]
    df = crops(
        spark,
        *rye_rows,
        make_crop_row(2, item=None),
        make_crop_row(3, None, item="Oats"),
    )
    expected = [(1, "Rye", 1960, 2), (2, None, None, 0), (3, "Oats", None, 1)]
    assert_rows_equal(dimensions.get_current_items(df), expected)


def test_element_unit_resolves_to_most_frequent_unit_or_null(spark):
    units = ["tonnes", "tonnes", "t", None, None, None]
    df = crops(
        spark,
        *(make_crop_row(unit=unit) for unit in units),
        make_crop_row(element="Yield", unit=None),
    )
    expected = [(3, "Production", "tonnes", 6, 4), (2, None, None, 1, 1)]
    assert_rows_equal(dimensions.resolve_element_units(df), expected)


def test_detects_outliers_without_flagging_adjacent_values_or_level_shifts(spark):
    values_by_item = {
        1: [52_000.0, 50.0, 0.0, 51.0, -49.0, 50.0, 0.048],
        2: [1.0, 1.0, 1.0, 900.0, 900.0, 900.0],
        3: [1.0, 1000.0],
    }
    rows = [
        make_crop_row(item, year, value)
        for item, values in values_by_item.items()
        for year, value in enumerate(values, 2000)
    ]
    outliers_df = audits.find_value_outliers(crops(spark, *rows)).select(
        "item_code", "year", "suggested_value"
    )
    assert_rows_equal(outliers_df, [(1, 2000, 52.0), (1, 2004, 49.0), (1, 2006, 48.0)])


def test_detects_outliers_in_duplicate_records_and_short_series(spark):
    valid_rows = [make_crop_row(1, year, 50.0) for year in range(2000, 2009)]
    outlier_rows = [
        make_crop_row(1, 2001, -50.0),
        make_crop_row(1, 2007, 0.05),
        make_crop_row(2, 2000, -7.0),
    ]
    df = crops(spark, *valid_rows, *outlier_rows, *outlier_rows)
    outliers_df = audits.find_value_outliers(df).select(
        "value", "usual_value", "suggested_value"
    )
    assert_rows_equal(
        outliers_df, [(-50.0, 50.0, 50.0), (0.05, 50.0, 50.0), (-7.0, None, 7.0)]
    )


def test_missing_and_duplicate_months_do_not_bias_adjusted_temperature(spark):
    months_by_year = {year: list(MONTHS) for year in range(2000, 2009)} | {
        2009: [6, 7, 7, 8]
    }
    rows = [
        (date(year, month, 1), 20.0 if month in (6, 7, 8) else 0.0, None, "Evenia")
        for year, months in months_by_year.items()
        for month in months
    ]
    readings_df = create_df(spark, [*rows, {}], schemas.TEMPERATURE_READING)
    adjusted_df = warming.compute_adjusted_temperatures(readings_df).select(
        "year", "adjusted_temperature"
    )
    assert_rows_equal(adjusted_df, [(year, 5.0) for year in months_by_year])
    assert_rows_equal(
        warming.fit_warming_trends(readings_df), [("Evenia", 2000, 2009, 10, 0.0)]
    )
