"""Specs for all built-in warehouse tables."""

from dataclasses import replace
from functools import partial

from harvestry import schemas
from harvestry.domain import FIGURE_KEY, REQUIRED_FACT_COLUMNS
from harvestry.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from harvestry.storage.spec import TableSpec

_REJECTED_LINE = schema(schemas.DELIMITED_LINE, reason=STRING, column_name=STRING)
_REJECTED_POINT = schema(line_id=BIGINT, pair_no=INT, reason=STRING, raw_text=STRING)
_FACT = schema(
    item_code=BIGINT, element_code=BIGINT, year=INT, value=DOUBLE, flag_code=STRING
)
_FACT_ID = schema(crop_production_id=BIGINT)
_FACT_ORDER = ("year", "item_code", "element_code", "value")
_YEAR_CONTEXT = schema(
    chem_value=DOUBLE, chem_last_updated=TIMESTAMP, average_temperature=DOUBLE
)
_TEMPERATURES = schema(
    average_temperature=DOUBLE, average_temperature_uncertainty=DOUBLE
)
_COUNTRY_YEAR = schema(
    schema(country=STRING, year=INT, num_readings=BIGINT), _TEMPERATURES
)
_FIGURE_KEY = schema(area_code=BIGINT, item_code=BIGINT, element_code=BIGINT, year=INT)
_FIGURE = schema(value=DOUBLE, flag_code=STRING)
_REVISION = schema(revision_id=BIGINT, released_at=TIMESTAMP)

# Staging tables: raw source data with types applied.

STAGE_CROP_PRODUCTION = TableSpec(
    "stage_crop_production", schemas.CROP_RECORD, reject_schema=_REJECTED_LINE
)
STAGE_TEMPERATURE = TableSpec(
    "stage_temperature", schemas.TEMPERATURE_READING, reject_schema=_REJECTED_LINE
)
STAGE_FLAG = TableSpec(
    "stage_flag", schemas.FLAG_DEFINITION, reject_schema=_REJECTED_LINE
)
STAGE_AGRI_CHEMICAL = TableSpec("stage_agri_chemical", schemas.INDEX_POINT)

# Star schema: five dimensions and the national crop fact table.

TEMPERATURE = TableSpec(
    "temperature",
    schema(schema(temperature_id=BIGINT, year=INT), _TEMPERATURES),
    identity="temperature_id",
    primary_key="temperature_id",
    order_by=("year",),
)
CHEM_INDEX = TableSpec(
    "agri_chem_prod_index",
    schema(
        production_id=BIGINT,
        units=STRING,
        year=INT,
        value=DOUBLE,
        last_historical_period=INT,
        last_updated=TIMESTAMP,
    ),
    identity="production_id",
    primary_key="production_id",
    order_by=("year",),
)
ITEM = TableSpec(
    "item",
    schema(item_code=BIGINT, item_name=STRING),
    primary_key="item_code",
    order_by=("item_code", "item_name"),
)
ELEMENT = TableSpec(
    "element",
    schema(element_code=BIGINT, element_name=STRING, unit=STRING),
    primary_key="element_code",
    order_by=("element_code", "element_name"),
)
FLAG = TableSpec(
    "flag",
    schemas.FLAG_DEFINITION,
    primary_key="flag_code",
    order_by=("flag_code", "flag_description"),
)
CROP_PRODUCTION = TableSpec(
    "crop_production",
    schema(_FACT_ID, _FACT, chem_production_id=BIGINT, temperature_id=BIGINT),
    identity="crop_production_id",
    required=REQUIRED_FACT_COLUMNS,
    primary_key="crop_production_id",
    references={
        "item_code": ITEM,
        "element_code": ELEMENT,
        "flag_code": FLAG,
        "chem_production_id": CHEM_INDEX,
        "temperature_id": TEMPERATURE,
    },
    order_by=_FACT_ORDER,
)

STAGING_TABLES = (
    STAGE_TEMPERATURE,
    STAGE_CROP_PRODUCTION,
    STAGE_FLAG,
    STAGE_AGRI_CHEMICAL,
)
DIMENSION_TABLES = (TEMPERATURE, CHEM_INDEX, ITEM, ELEMENT, FLAG)
REFRESHED_TABLES = (*STAGING_TABLES, *DIMENSION_TABLES, CROP_PRODUCTION)

# Reject tables for quarantined input.

_reject_table_spec = partial(TableSpec, sparse=True)

LOAD_ERRORS = _reject_table_spec(
    "load_errors", schema(schema(source_table=STRING), _REJECTED_LINE)
)
EXTRACT_REJECTS = _reject_table_spec("chem_index_extract_rejects", _REJECTED_POINT)
FACT_REJECTS = _reject_table_spec(
    "crop_production_rejects", schema(_FACT, area=STRING, reason=STRING)
)
WORLD_FACT_REJECTS = replace(FACT_REJECTS, name="world_crop_production_rejects")
INITIAL_FIGURE_REJECTS = _reject_table_spec(
    "crop_figures_rejects", schema(_FIGURE_KEY, _FIGURE, reason=STRING)
)
REVISION_REJECTS = _reject_table_spec(
    "revision_rejects", schema(schemas.CROP_REVISION, reason=STRING)
)
DELIVERY_REJECTS = replace(REVISION_REJECTS, name="delivery_rejects")

# Variants of the fact and dimension tables.

CROP_PRODUCTION_BY_LOAD = replace(
    CROP_PRODUCTION,
    name="crop_production_by_load",
    schema=schema(CROP_PRODUCTION.schema, load_no=INT),
)
COUNTRY_TEMPERATURE = replace(
    TEMPERATURE,
    name="country_temperature",
    schema=schema(schema(temperature_id=BIGINT), _COUNTRY_YEAR),
    order_by=("year", "country"),
)
WORLD_CROP_PRODUCTION = replace(
    CROP_PRODUCTION,
    name="world_crop_production",
    schema=schema(_FACT_ID, schema(area=STRING), _FACT, temperature_id=BIGINT),
    required=("area", *REQUIRED_FACT_COLUMNS),
    references={"temperature_id": COUNTRY_TEMPERATURE},
)
CROP_ARCHIVE = TableSpec("crop_archive", schemas.CROP_RECORD)
PLAIN_FACTS = TableSpec("crop_facts", _FACT, order_by=_FACT_ORDER)
WIDE_FACTS = TableSpec(
    "crop_production_wide",
    schema(
        _FACT,
        schema(item_name=STRING, element_name=STRING, flag_description=STRING),
        _YEAR_CONTEXT,
    ),
)
TEMPERATURE_ANOMALIES = TableSpec(
    "temperature_anomalies",
    schema(_COUNTRY_YEAR, baseline=DOUBLE, anomaly=DOUBLE),
    order_by=("year", "country"),
)
AREA_TEMPERATURE = TableSpec(
    "area_temperature",
    schema(
        area=STRING,
        year=INT,
        country=STRING,
        match_kind=STRING,
        average_temperature=DOUBLE,
    ),
)
CURRENT_ITEM = replace(
    ITEM,
    name="current_item",
    schema=schema(ITEM.schema, named_since=INT, num_names=BIGINT),
)
ELEMENT_UNIT = replace(
    ELEMENT,
    name="element_unit",
    schema=schema(ELEMENT.schema, num_rows=BIGINT, deviating_rows=BIGINT),
)

# Summaries and extracts.

PRODUCTION_SUMMARY = TableSpec(
    "production_summary",
    schema(
        area_code=BIGINT,
        item_code=BIGINT,
        decade=INT,
        num_figures=BIGINT,
        total_production=DOUBLE,
    ),
)
DECADE_REPORT = TableSpec(
    "decade_report",
    schema(
        item_code=BIGINT,
        item_name=STRING,
        decade=INT,
        num_years=BIGINT,
        yearly_mean=DOUBLE,
        average_temperature=DOUBLE,
        chem_index=DOUBLE,
    ),
)
SERIES_POINTS = TableSpec(
    "series_points",
    schema(
        line_id=BIGINT,
        pair_no=INT,
        series_id=STRING,
        name=STRING,
        units=STRING,
        year=INT,
        quarter=INT,
        month=INT,
        value=DOUBLE,
    ),
    reject_schema=_REJECTED_POINT,
)

# Merge targets for revisions.

CROP_FIGURES = TableSpec(
    "crop_figures",
    schema(_FIGURE_KEY, _FIGURE, _REVISION),
    partition_by="year",
    order_by=FIGURE_KEY,
)
REVISED_FACTS = TableSpec(
    "revised_facts", schema(_FACT, _REVISION), partition_by="year", order_by=_FACT_ORDER
)
APPLIED_REVISIONS = TableSpec(
    "applied_revisions",
    schema(schema(item_code=BIGINT, element_code=BIGINT, year=INT), _REVISION),
    order_by=("year", "item_code", "element_code"),
)
FIGURE_HISTORY = TableSpec(
    "figure_history",
    schema(
        _FIGURE_KEY,
        schema(version_no=INT),
        _FIGURE,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)

# Tables maintained by streaming queries.

LIVE_STAGE_CROP_PRODUCTION = replace(
    STAGE_CROP_PRODUCTION,
    name="live_stage_crop_production",
    schema=schema(schema(line_id=BIGINT, file_name=STRING), schemas.CROP_RECORD),
)
LIVE_FACTS = TableSpec(
    "live_crop_production",
    schema(_FACT, _YEAR_CONTEXT),
    reject_schema=schema(_FACT, reason=STRING),
)
LIVE_TEMPERATURE = TableSpec(
    "live_country_temperature",
    _COUNTRY_YEAR,
    partition_by="year",
    order_by=("country",),
)
LATEST_REVISIONS = replace(
    CROP_FIGURES,
    name="latest_revisions",
    schema=schema(_FIGURE_KEY, _REVISION, _FIGURE),
)
DAILY_DELIVERIES = TableSpec(
    "daily_deliveries",
    schema(
        release_day=DATE,
        num_rows=BIGINT,
        num_revisions=BIGINT,
        num_late=BIGINT,
        num_incomplete=BIGINT,
    ),
)
REPORTED_PRODUCTION = TableSpec(
    "reported_production",
    schema(year=INT, item_code=BIGINT, production=DOUBLE),
    order_by=("year", "item_code"),
)
REVISED_PRODUCTION = TableSpec(
    "revised_production",
    schema(REPORTED_PRODUCTION.schema, _REVISION),
    partition_by="year",
    order_by=("item_code",),
)
LIVE_TOP_CROPS = TableSpec(
    "live_top_crops", schema(REPORTED_PRODUCTION.schema, crop_rank=INT)
)

BY_NAME = {
    spec.name: spec for spec in list(globals().values()) if isinstance(spec, TableSpec)
}
