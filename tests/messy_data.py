"""Generate a small dataset with frequent nulls, duplicates, ties, gaps and malformed lines.

All names, values and corrupted lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta

from harvestry.domain import CHEM_INDEX_SERIES, HOME_AREA, HOME_COUNTRY
from harvestry.schemas import CROP_RECORD
from tests.building import ELEMENT_CODES, make_crop_row, make_line_rows

_AREAS = {
    1: HOME_AREA,
    2: "Nórdland",
    3: "Southmark, Republic of",
    4: "Evenia",
    5: "東島",
    6: "",
}
_COUNTRIES = (
    HOME_COUNTRY,
    "Nordland",
    "nordland ",
    "Southmark",
    "Evenia",
    "東島",
    "西島",
    HOME_AREA,
)

# The 1970s are missing altogether.
_YEARS = [*range(1959, 1970), *range(1985, 2004)]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for all ten input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "crop_records": _add_nulls_and_duplicates(rng, _generate_crop_records(rng)),
        "crop_revisions": _generate_crop_revisions(rng),
        "temperature_readings": _add_nulls_and_duplicates(
            rng, _generate_temperature_readings(rng)
        ),
        "chem_index_points": _add_nulls_and_duplicates(
            rng, _generate_index_points(rng)
        ),
        "flag_definitions": [
            ("", "Reported"),
            ("", "Reported"),
            ("E", "estimated"),
            ("E", "Évalué"),
            ("X", None),
            (None, "Withdrawn"),
            (None, None),
        ],
        "crop_lines": _generate_crop_lines(),
        "temperature_lines": _generate_temperature_lines(),
        "temperature_alt_lines": _generate_archive_lines(),
        "flag_lines": make_line_rows(
            {
                "flags.csv": [
                    "code,text",
                    '"",Reported',
                    ",",
                    "E, a ",
                    "E,b",
                    "E",
                    '"E,c',
                    b"L,\xe9",
                ]
            }
        ),
        "series_lines": list(enumerate(_generate_series_lines(rng), 1)),
    }


def with_boundary_values(tables: dict[str, list]) -> dict[str, list]:
    """Return the tables with extra rows whose years and codes are near their type limits."""
    years = (-(2**31) + 8, -5, 0, 9999, 2**31 - 2, 2**31 - 1)
    crops = [
        make_crop_row(item_code, year, 3.0, element)
        for item_code in (2, 2**63 - 1)
        for element in ELEMENT_CODES
        for year in years
    ]
    points = [{"year": year, "value": 1.0} for year in years]
    return {
        **tables,
        "crop_records": tables["crop_records"] + crops,
        "chem_index_points": tables["chem_index_points"] + points,
    }


def _add_nulls_and_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Inject random nulls, duplicate rows and one all-null row, then shuffle."""
    rows = [
        {k: None if rng.random() < 0.02 else v for k, v in row.items()} for row in rows
    ]
    rows += [*rng.choices(rows, k=len(rows) // 10), {}]
    rng.shuffle(rows)
    return rows


def _generate_crop_value(rng: random.Random, item_code: int) -> float:
    if item_code == 1:
        return 7.0
    return rng.choice([0.0, -0.0, -4.0, 9000.0, *(n / 2 for n in range(1, 25))])


def _generate_crop_records(rng: random.Random) -> list[dict]:
    return [
        make_crop_row(
            item_code,
            year,
            _generate_crop_value(rng, item_code),
            element,
            area_code=area_code,
            area=area if rng.random() < 0.99 else area.upper(),
            item=rng.choice(["rye", "Rye", "rye ", "ﬀ", "🌾"]) + str(item_code),
            flag_code="" if item_code == 1 else rng.choice(["", "", "E", "e", "?"]),
        )
        for area_code, area in _AREAS.items()
        for item_code in range(1, 16 if area == HOME_AREA else 4)
        for element in ELEMENT_CODES
        for year in _YEARS
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2]))
    ]


def _generate_crop_revisions(rng: random.Random) -> list[dict]:
    rows = []
    for revision_id in range(400):
        # This date range spans a daylight saving time transition in the test time zone.
        released_at = datetime(2024, 3, 7, 2, 30) + timedelta(
            hours=8 * rng.randrange(15)
        )
        delay = timedelta(hours=24, minutes=rng.choice([-1400, -30, 0, 1, 30, 9000]))
        area_code = rng.choice([1, 1, 2])
        item_code = rng.choice([1, 2, 3, 99])
        record = make_crop_row(
            item_code,
            rng.choice([2002, 2003, 2004]),
            rng.choice([None, 0.0, 7.0, 7.0, 12.0]),
            rng.choice(["Production", "Production", "Yield"]),
            area_code=area_code,
            area=_AREAS[area_code],
            flag_code=rng.choice(["", "", "", "N"]),
        )
        record = {k: None if rng.random() < 0.03 else v for k, v in record.items()}
        timestamps = {"released_at": released_at, "received_at": released_at + delay}
        rows += [{"revision_id": revision_id, **timestamps, **record}] * rng.choice(
            [1, 1, 2]
        )
    rng.shuffle(rows)
    return rows


def _generate_temperature_readings(rng: random.Random) -> list[dict]:
    def generate_temperature(country: str, year: int) -> float | None:
        if year == 1990:
            return None
        return 0.1 if country == "Evenia" else rng.randrange(-40, 200) / 8

    return [
        {
            "dt": date(year, month, rng.choice([1, 1, 28])),
            "average_temperature": generate_temperature(country, year),
            "average_temperature_uncertainty": None if year == 1991 else rng.random(),
            "country": country,
        }
        for country in _COUNTRIES
        for year in _YEARS
        for month in range(1, 13)
        if year != 1995 and (year > 1990 or country != "東島") and rng.random() < 0.97
    ]


def _generate_index_points(rng: random.Random) -> list[dict]:
    update_times = [None, datetime(2023, 3, 12, 2, 30), datetime(2023, 9, 1)]
    return [
        {
            "units": "points",
            "last_historical_period": 2002,
            "last_updated": rng.choice(update_times),
            "year": year,
            "value": None if rng.random() < 0.1 else rng.randrange(400, 800) / 8,
        }
        for year in [None, *range(1962, 2004)]
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]


def _generate_crop_lines() -> list[tuple]:
    header = ",".join(CROP_RECORD.names)
    area_prefix = f"1,{HOME_AREA}"
    clean_lines = [
        f'{area_prefix},1,"Rye, ""dark""",3,Production,1961,1961,t,1.5E+2,,',
        f'{area_prefix},1,"Rye, ""dark""",3,Production,1961,1961,t,150,"",another note',
        f'"1","{HOME_AREA}","1","Rye","3","Production","1962","1962","t","","Z",""',
        f'{area_prefix},2,5" oats\\,3,Production,1960,1960,t,-0.5,E,back\\slash',
        f"{area_prefix},,Oats,3,Production,1963,1963,t,4,,",
        f"{area_prefix},2,Oats,3,Production,,,t,4,,",
        b"2,N\xf3rdland,1,Rye,2,Yield,1961,1961,hg/ha,9,,\xf0\x9f\x8c \xef\xbf\xbd",
        ",,,,,,,,,,,",
    ]
    dirty_lines = [
        "",
        header,
        f'{area_prefix},1,"Rye',
        f'{area_prefix},1,"Rye"x,3,Production,1961,1961,t,1,,',
        f"{area_prefix},1,Rye,3,Production,1961,1961,t,1,",
        f"{area_prefix},1,Rye,3,Production,1961,1961,t,1,,,",
        f"{area_prefix},1,Rye,3,Production,2147483648,19x1,t,1,,",
        f"{area_prefix},1,Rye,3,Production,1961,1961,t,1e999,,",
        f"{area_prefix},1,Rye,3,Production,1961,1961,t, 1,,",
        b"2,N\xf3rdland,\xe9,Rye,2,Yield,1961,1961,hg/ha,9,,",
        f"{area_prefix},3,Hay,3,Production,1963,1963,t,8,,",
    ]
    return make_line_rows(
        {
            "a.csv": [header, *clean_lines],
            "b.csv": [header, *dirty_lines],
            "c.csv": [header],
        }
    )


def _generate_temperature_lines() -> list[tuple]:
    days = [
        "1960-12-31",
        "1961-01-01",
        "1961-01-01",
        "1964-02-29",
        "1963-02-29",
        "1963-2-01",
        "",
    ]
    lines = [f"{day},{i}.25,0.5,{HOME_COUNTRY}" for i, day in enumerate(days)]
    edge_cases = [
        f"1962-01-01,,,{HOME_COUNTRY}",
        "1961-01-01,NaN,1,X",
        '1961-01-01,1,"0,4",X',
        ",,,",
    ]
    return make_line_rows(
        {"t.csv": ["dt,mean,uncertainty,country", *lines, *edge_cases]}
    )


def _generate_archive_lines() -> list[tuple]:
    lines = [
        "01/02/1961|1|2|Upper, Lower",
        '"13/01/1961"|""||"a|b"',
        "01/13/1961|1|2|X",
        "|||",
    ]
    lines += [
        f"01/03/{year}|{year % 4 or ''}||{HOME_COUNTRY}"
        for year in (*_YEARS[1:6], 1961)
    ]
    return make_line_rows(
        {"old.txt": [*lines, "1961-01-01|1|2|X", "01/02/1961,1,2,X", ""]}
    )


def _generate_series_lines(rng: random.Random) -> list[str]:
    def generate_annual_data(constant: bool = False) -> list:
        return [
            [str(year), 5 if constant else rng.randrange(100) / 4] for year in _YEARS
        ]

    index = {
        "series_id": "CHEM",
        "name": CHEM_INDEX_SERIES,
        "source": ' a, "b"\\ ',
        "end": "1962",
    }
    edge_cases = [
        [1961, "2.5"],
        ["1962", None],
        ["1963"],
        ["1964", "NA"],
        ["1961Q1", 1],
        "x",
        None,
    ]
    monthly_data = [[f"2020{month:02}", month] for month in range(14)]
    records = [
        {
            **index,
            "last_updated": "2024-03-10T02:30:00-04:00",
            "data": [["1961", 1], ["1961", 1]],
        },
        {**index, "last_updated": "2024-03-10 06:30:00", "data": [["1961", 1.0]]},
        {
            **index,
            "last_updated": "soon",
            "start": "1961Q1",
            "units": None,
            "data": edge_cases,
        },
        {**index, "data": []},
        {**index, "data": "none"},
        {**index, "name": f"{CHEM_INDEX_SERIES} ", "data": [["1999", 1]]},
        {"name": CHEM_INDEX_SERIES, "data": [["1965", 3, "extra"]]},
        {
            "series_id": "A",
            "last_updated": "2024-01-01T10:00:00+05:30",
            "data": generate_annual_data(),
        },
        {
            "series_id": "A",
            "last_updated": "2024-01-01T05:00:00Z",
            "data": generate_annual_data()[:9],
        },
        {"series_id": "A", "data": generate_annual_data()},
        {"series_id": "a", "data": generate_annual_data(constant=True)},
        {
            "series_id": "M",
            "data": [*monthly_data, ["2020Q4", 1], ["2020Q5", 2], ["2020", 3]],
        },
        {
            "series_id": "M",
            "last_updated": "2024-01-01 00:00:00",
            "data": [["202001", None]],
        },
        {
            "series_id": "M",
            "last_updated": "2024-02-30 00:00:00",
            "data": [["202002", 99]],
        },
        {
            "category_id": "root",
            "parent_category_id": "nobody",
            "childseries": ["A", "A", None],
        },
        {"category_id": "x", "parent_category_id": "root", "childseries": ["A", "B"]},
        {"category_id": "x", "parent_category_id": "z", "childseries": ["C"]},
        {"category_id": "y", "parent_category_id": "x"},
        {"category_id": "z", "parent_category_id": "y", "childseries": "none"},
        {"category_id": "self", "parent_category_id": "self", "childseries": []},
        {"category_id": None, "parent_category_id": "root", "childseries": ["D"]},
    ]
    lines = [json.dumps(record) for record in records]
    escaped_key = '{"\\u0063ategory_id": "hidden"}'
    return [
        *lines,
        escaped_key,
        "",
        "null",
        lines[0][:-3],
        lines[0] + "x",
        f"[{lines[0]}]",
    ]
