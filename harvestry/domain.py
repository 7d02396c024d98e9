"""Domain constants: the names, years and key columns used across the warehouse."""

# Default source filter values. They are matched exactly, including case and whitespace.
HOME_AREA = "United States of America"
HOME_COUNTRY = "United States"
CHEM_INDEX_SERIES = "Agricultural Chemicals Production Index, Annual"

# Temperatures before this year are not loaded.
FIRST_TEMPERATURE_YEAR = 1961

MONTHS = range(1, 13)

# The measures ("elements") of the crop source.
PRODUCTION = "Production"
AREA_HARVESTED = "Area harvested"
YIELD = "Yield"

# Production is reported in tonnes, yield in hectograms per hectare.
HECTOGRAMS_PER_TONNE = 10_000

# A fact is one distinct combination of these columns; only the value may be null.
FACT_COLUMNS = ("item_code", "element_code", "year", "value", "flag_code")
REQUIRED_FACT_COLUMNS = ("item_code", "element_code", "year", "flag_code")

# Natural keys of a reported value, and the sort columns that order its revisions oldest first.
FIGURE_KEY = ("area_code", "item_code", "element_code", "year")
FACT_KEY = ("item_code", "element_code", "year")
REVISION_ORDER = ("released_at", "revision_id")
