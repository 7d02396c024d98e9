"""Tests for linking areas to countries when their names differ."""

from datetime import date

from harvestry import schemas
from harvestry.jobs import climate, loading
from harvestry.plans.areas import link_countries
from tests.building import create_df, write_dataset
from tests.comparing import assert_rows_equal

# (area code, area name, expected country, expected match kind)
LABELLED_MATCHES = [
    (1, "United States of America", "United States", "exact"),
    (1, "UNITED STATES OF AMERICA", "United States", "renamed"),
    (2, "Côte d'Ivoire", "Cote D'Ivoire", "form"),
    (3, "Viet Nam", "Vietnam", "form"),
    (4, "Bolivia (Plurinational State of)", "Bolivia", "title"),
    (5, "Republic of Moldova", "Moldova", "title"),
    (6, "Tobago and Trinidad", "Trinidad And Tobago", "title"),
    (7, "Swaziland", "Swaziland", "exact"),
    (7, "Eswatini", "Swaziland", "renamed"),
    (8, "Kazakstan", "Kazakhstan", "spelling"),
    (None, "KAZAKSTAN ", "Kazakhstan", "spelling"),
    (9, "Kyrgyz Republic", "Kyrgyzstan", "stem"),
    (10, "東島", "東島", "exact"),
    (11, "Iceland", "Iceland", "exact"),
    (12, "Ireland", None, "none"),
    (13, "Iraq", None, "none"),
    (14, "Korea", None, "none"),
    (15, "United Kingdom", None, "none"),
    (16, "北島", None, "none"),
    (17, "", None, "none"),
    (7, "Shared name", None, "none"),
    (11, "Shared name", None, "none"),
    (20, "China, mainland", "China", "title"),
    (21, "China, Taiwan Province of", "Taiwan", "part"),
    (22, "China, Hong Kong SAR", "Hong Kong", "part"),
    (23, "China, Macao SAR", None, "none"),
    (24, "Congo", "Congo", "exact"),
    (
        25,
        "Congo, Democratic Republic of the",
        "Democratic Republic of the Congo",
        "title",
    ),
    (26, "Virgin Islands (British)", None, "none"),
    (27, "United Republic of Tanzania", "Tanzania", "title"),
    (28, "Falkland Islands (Malvinas)", "Falkland Islands", "qualifier"),
    (29, "Surotevir", None, "none"),
]
NON_MATCHING_COUNTRIES = [
    "Iran",
    "Korea, North",
    "Korea, South",
    "西島",
    " bolivia",
    None,
]
NON_MATCHING_COUNTRIES += ["Virgin Islands (U.S.)", "Surosuzisk"]


def test_links_match_labelled_examples(spark):
    areas = [
        {"area_code": code, "area": area} for code, area, _, _ in LABELLED_MATCHES
    ] * 2 + [{}]
    countries = [
        country for _, _, country, _ in LABELLED_MATCHES
    ] * 2 + NON_MATCHING_COUNTRIES
    links = link_countries(
        create_df(spark, areas, schemas.CROP_RECORD),
        create_df(
            spark,
            [{"country": name} for name in countries],
            schemas.TEMPERATURE_READING,
        ),
    ).collect()
    assert_rows_equal(
        [link[:3] for link in links], {label[1:] for label in LABELLED_MATCHES}
    )
    for link in links:
        assert link.needs_review == (
            link.match_kind in ("qualifier", "spelling", "stem")
        )
        assert (
            link.similarity is None
            if link.country is None
            else 0 <= link.similarity <= 1
        )


def test_title_match_needs_review_when_another_area_code_has_the_name(spark):
    names = [
        (1, "China"),
        (2, "Republic of China"),
        (2, "Formosa"),
        (3, "Mali"),
        (3, "Mali State"),
    ]
    links_df = link_countries(
        create_df(spark, names, schemas.CROP_RECORD),
        create_df(
            spark,
            [{"country": "China"}, {"country": "Mali"}],
            schemas.TEMPERATURE_READING,
        ),
    )
    confident_df = links_df.filter("country IS NOT NULL AND NOT needs_review").select(
        "area", "country"
    )
    assert_rows_equal(
        confident_df, [("China", "China"), ("Mali", "Mali"), ("Mali State", "Mali")]
    )


def test_linking_preserves_exact_matches_and_reduces_unmatched_areas(
    spark, medium_data
):
    matches = {
        row.area: row
        for row in climate.match_area_countries(spark, medium_data).collect()
    }
    links = climate.link_renamed_areas(spark, medium_data).collect()
    assert sorted(link.area for link in links) == sorted(matches)
    for link in links:
        if matches[link.area].match_kind == "exact":
            assert link[:3] == matches[link.area][:3]
    unmatched = {area for area, match in matches.items() if match.country is None}
    assert {link.area for link in links if link.country is None} < unmatched


def test_area_temperatures_use_only_confident_matches(spark, tmp_path):
    areas = [{"area_code": code, "area": area} for code, area, _, _ in LABELLED_MATCHES]
    readings = [
        (
            date(year, month, 1),
            None if year == 2001 else len(country) + month,
            None,
            country,
        )
        for country in {country for _, _, country, _ in LABELLED_MATCHES if country}
        for year in (1960, 2000, 2001)
        for month in (1, 2)
    ]
    data_dir = write_dataset(
        tmp_path, crop_records=areas * 2, temperature_readings=[*readings, {}]
    )
    expected = [
        (area, 2000, country, match_kind, len(country) + 1.5)
        for _, area, country, match_kind in LABELLED_MATCHES
        if match_kind in ("exact", "form", "title", "part", "renamed")
    ]
    assert_rows_equal(loading.load_area_temperatures(spark, data_dir), expected)


def test_empty_input_returns_no_links(spark, empty_data):
    assert climate.link_renamed_areas(spark, empty_data).collect() == []
