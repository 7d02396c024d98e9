"""Four small synthetic source files for tests, including some deliberately malformed lines."""

import json
from pathlib import Path

from harvestry import Sources
from harvestry.domain import CHEM_INDEX_SERIES

TEMPERATURES = """\
dt,mean,uncertainty,country
1960-12-01,1.0,0.9,United States
1961-01-01,2.0,0.5,United States
1961-02-01,4.0,0.25,United States
1961-03-01,,,United States
1962-01-01,,,United States
1963-01-01,7.5,0.125,United States
1961-01-01,99.0,9.0,Canada
"""

CROPS = """\
area_code,area,item_code,item,element_code,element,year_code,year,unit,value,flag,note
231,United States of America,15,Wheat,5510,Production,1960,1960,tonnes,10.0,,
231,United States of America,15,Wheat,5510,Production,1961,1961,tonnes,20.0,,
231,United States of America,15,Wheat,5510,Production,1961,1961,tonnes,20.0,,only the note differs
231,United States of America,15,Wheat,5510,Production,1962,1962,tonnes,30.0,F,
231,United States of America,15,Wheat,5510,Production,1963,1963,tonnes,15.0,F,
231,United States of America,56,"Maize, green",5510,Production,1961,1961,tonnes,20.0,*,
231,United States of America,56,"Maize, green",5510,Production,1962,1962,tonnes,,M,
231,United States of America,56,"Maize, green",5312,Area harvested,1962,1962,ha,5.0,,
33,Canada,27,"Rice, paddy",5510,Production,1961,1961,tonnes,1.0,,
231,United States of America,15,Wheat,5510,Production,,,tonnes,3.0,,
231,United States of America,xx,Wheat,5510,Production,1964,1964,tonnes,3.0,,
"""

FLAGS = """\
flag,meaning
"",Official data
F,Estimate
*,Unofficial figure
"""

SERIES = [
    {"category_id": "1", "parent_category_id": "0", "notes": ""},
    {
        "series_id": "S.A",
        "name": CHEM_INDEX_SERIES,
        "units": "Index",
        "last_historical_period": "1962",
        "last_updated": "2020-04-07T12:44:58-04:00",
        "data": [["1963", 103.5], ["1962", None], ["1961", 100.25], ["1960"]],
    },
    {"series_id": "S.Q", "name": "Another index, Quarterly", "data": [["1961Q1", 1.0]]},
]


def write_sources(directory: Path) -> Sources:
    """Write the source files and return their paths."""
    contents = {
        "crops": CROPS,
        "temperatures": TEMPERATURES,
        "flags": FLAGS,
        "series": "\n".join(map(json.dumps, SERIES)),
    }
    paths = {name: directory / f"{name}_(all).txt" for name in contents}
    for name, path in paths.items():
        path.write_text(contents[name])
    return Sources(**{name: str(path) for name, path in paths.items()})
