"""Data quality and reconciliation reports for the sources and their loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry import domain
from harvestry.domain import MONTHS
from harvestry.functions.columns import all_not_null, safe_ratio
from harvestry.functions.statistics import median_of_sorted
from harvestry.operators.checks import find_key_violations, find_orphan_keys, union_all
from harvestry.operators.crowding import has_skewed_key
from harvestry.operators.lookup import join_lookup
from harvestry.plans import dimensions
from harvestry.plans.facts import get_distinct_facts, select_fact_candidates
from harvestry.plans.figures import pivot_measures, series_year_window

# Reported yields are rounded, so they may differ from the implied yield by the absolute plus the
# relative tolerance.
_YIELD_ABS_TOLERANCE = 1.0
_YIELD_REL_TOLERANCE = 0.01

# Outlier detection compares each value with this many reported years on either side.
_NUM_NEIGHBOURS = 2


def audit_file_quality(
    lines: DataFrame, malformed: DataFrame, header_lines: int
) -> DataFrame:
    """Count the data lines, malformed lines and lines with invalid UTF-8 in each file.

    Header-only files are included.
    """
    is_data = F.col("line_no") > header_lines
    is_repaired = is_data & ~F.is_valid_utf8(F.col("raw_line").cast("string"))
    line_flags = lines.select(
        "file_name", is_data.alias("is_data"), is_repaired.alias("is_repaired")
    )
    return (
        line_flags.unionByName(
            malformed.select("file_name", "line_no"), allowMissingColumns=True
        )
        .groupBy("file_name")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.count("line_no").alias("bad_lines"),
            F.min("line_no").alias("first_bad_line_no"),
            F.count_if("is_repaired").alias("repaired_lines"),
        )
    )


def find_dimension_key_violations(
    crops: DataFrame, flag_definitions: DataFrame, index_points: DataFrame
) -> DataFrame:
    """Find null or duplicate dimension keys. A duplicate index year fans out that year's facts."""
    dimension_tables = {
        "item": (dimensions.items(crops), "item_code"),
        "element": (dimensions.get_distinct_elements(crops), "element_code"),
        "flag": (dimensions.flags(flag_definitions), "flag_code"),
        "agri_chem_prod_index": (
            dimensions.get_distinct_index_points(index_points),
            "year",
        ),
    }
    return union_all(
        find_key_violations(df, key).select(F.lit(name).alias("table_name"), "*")
        for name, (df, key) in dimension_tables.items()
    )


def find_unknown_codes(
    crops: DataFrame, delivery: DataFrame, flag_definitions: DataFrame
) -> DataFrame:
    """Find codes in the loaded facts or a new delivery that the loaded dimensions lack."""
    candidates = (
        select_fact_candidates(crops)
        .unionByName(select_fact_candidates(delivery))
        .distinct()
    )
    known_codes = {
        "item_code": crops.select("item_code"),
        "element_code": crops.select("element_code"),
        "flag_code": flag_definitions.select("flag_code"),
    }
    return find_orphan_keys(candidates, known_codes)


def reconcile_facts(
    crops: DataFrame, index_points: DataFrame, readings: DataFrame
) -> DataFrame:
    """Count the staged rows the fact load filters, rejects, deduplicates and fans out, per year."""
    is_home = F.col("area").eqNullSafe(domain.HOME_AREA)
    is_fact = is_home & all_not_null(*domain.REQUIRED_FACT_COLUMNS)
    # Only fact rows need distinct grouping keys; the rest are pre-aggregated before the shuffle.
    fact_columns = (
        F.when(is_fact, F.col(name)).alias(name)
        for name in domain.FACT_COLUMNS
        if name != "year"
    )
    row_counts = crops.groupBy(
        "year", is_home.alias("is_home"), is_fact.alias("is_fact"), *fact_columns
    ).agg(F.count("*").alias("copies"))
    is_home_col = F.col("is_home")
    is_fact_col = F.col("is_fact")
    num_rows = F.col("copies")
    yearly_counts = row_counts.groupBy("year").agg(
        F.sum(num_rows).alias("staged_rows"),
        F.sum(F.when(~is_home_col, num_rows).otherwise(0)).alias("other_area_rows"),
        F.sum(F.when(is_home_col & ~is_fact_col, num_rows).otherwise(0)).alias(
            "rejected_rows"
        ),
        F.sum(F.when(is_fact_col, num_rows - 1).otherwise(0)).alias("repeated_rows"),
        F.count_if(is_fact_col).alias("distinct_facts"),
    )
    index_counts = (
        dimensions.get_distinct_index_points(index_points)
        .groupBy("year")
        .agg(F.count("*").alias("issues"))
    )
    temperature_years = dimensions.get_country_temperatures(readings).select(
        "year", F.lit(True).alias("measured")
    )
    return (
        yearly_counts.join(index_counts, "year", "left")
        .join(temperature_years, "year", "left")
        .select(
            *yearly_counts.columns,
            F.zeroifnull("issues").alias("index_rows"),
            (F.col("distinct_facts") * F.coalesce("issues", F.lit(1))).alias(
                "fact_rows"
            ),
            F.col("measured").isNotNull().alias("has_temperature"),
        )
    )


def find_duplicate_figures(crops: DataFrame) -> DataFrame:
    """Find duplicate figure keys. ``num_versions`` above 1 means that the records conflict."""
    records = crops.filter(all_not_null(*domain.FIGURE_KEY))
    is_skewed = has_skewed_key(records, domain.FIGURE_KEY)
    non_skewed = records.filter(~is_skewed)
    skewed = records.filter(is_skewed)
    return _find_duplicates_by_sorting(non_skewed).unionByName(
        _find_duplicates_by_version(skewed)
    )


def _find_duplicates_by_sorting(records: DataFrame) -> DataFrame:
    """Find duplicates in one shuffle using windows, keeping each key's last row as its summary."""
    ordered_window = Window.partitionBy(*domain.FIGURE_KEY).orderBy(
        "value", "flag_code"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Adding zero normalizes -0.0 to 0.0, consistent with grouping by the value.
    value = F.col("value") + 0
    return (
        records.withColumn("num_rows", F.count("*").over(unbounded_window))
        .filter(F.col("num_rows") > 1)
        .select(
            *domain.FIGURE_KEY,
            "num_rows",
            F.dense_rank().over(ordered_window).cast("long").alias("num_versions"),
            F.min(value).over(unbounded_window).alias("min_value"),
            F.max(value).over(unbounded_window).alias("max_value"),
            F.row_number().over(ordered_window).alias("place"),
        )
        .filter(F.col("place") == F.col("num_rows"))
        .drop("place")
    )


def _find_duplicates_by_version(records: DataFrame) -> DataFrame:
    """Find duplicates in two shuffles, combining identical rows and spreading versions by task."""
    return (
        records.groupBy(*domain.FIGURE_KEY, "value", "flag_code")
        .agg(F.count("*").alias("copies"))
        .groupBy(*domain.FIGURE_KEY)
        .agg(
            F.sum("copies").alias("num_rows"),
            F.count("*").alias("num_versions"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(F.col("num_rows") > 1)
    )


def audit_temperature_coverage(readings: DataFrame) -> DataFrame:
    """Find years with missing or duplicate monthly readings within each country's year range."""
    month_bit = F.when(
        all_not_null("average_temperature"), F.expr("shiftleft(1, month(dt))")
    )
    country_years = (
        dimensions.filter_dated_readings(readings)
        .groupBy("country", "year")
        .agg(F.count(month_bit).alias("readings"), F.bit_or(month_bit).alias("months"))
        .withColumn("next_year", F.lead("year").over(series_year_window("country")))
    )
    # Fill gaps by expanding each year to include the missing years that follow it.
    year_range = F.sequence("year", F.coalesce(F.col("next_year") - 1, F.col("year")))
    is_source_year = F.col("checked") == F.col("year")
    coverage = country_years.withColumn("checked", F.explode(year_range)).select(
        "country",
        F.col("checked").alias("year"),
        F.zeroifnull(F.when(is_source_year, F.col("readings"))).alias("num_readings"),
        F.zeroifnull(F.when(is_source_year, F.col("months"))).alias("months"),
    )
    num_months = F.bit_count("months")
    missing_months = (
        F.when(F.getbit("months", F.lit(month)) == 0, str(month)) for month in MONTHS
    )
    return coverage.filter(
        (num_months < len(MONTHS)) | (F.col("num_readings") > num_months)
    ).select(
        "country",
        "year",
        "num_readings",
        num_months.alias("num_months"),
        F.concat_ws(",", *missing_months).alias("missing_months"),
    )


def audit_yield_consistency(crops: DataFrame) -> DataFrame:
    """Check each reported yield against production divided by harvested area."""
    measures = pivot_measures(
        crops,
        production=domain.PRODUCTION,
        area_harvested=domain.AREA_HARVESTED,
        reported_yield=domain.YIELD,
    )
    hectograms = F.col("production") * domain.HECTOGRAMS_PER_TONNE
    difference = F.abs(F.col("implied_yield") - F.col("reported_yield"))
    tolerance = _YIELD_ABS_TOLERANCE + _YIELD_REL_TOLERANCE * F.abs("implied_yield")
    status = F.when(difference.isNull(), "incomplete").when(
        difference > tolerance, "mismatch"
    )
    return measures.withColumn(
        "implied_yield", safe_ratio(hectograms, F.col("area_harvested"))
    ).withColumn("status", status.otherwise("ok"))


def find_value_outliers(crops: DataFrame, factor: float = 100.0) -> DataFrame:
    """Find distinct values that are negative or at least ``factor`` times too large or small.

    ``usual_value`` is the rolling median magnitude of the year and its neighbours, ignoring zeros.
    Each year contributes its maximum magnitude; the median is null for series under three years.
    ``suggested_value`` is the absolute value, rescaled for magnitude outliers by the power of ten
    that brings it closest to the median.
    """
    value = F.col("value")
    magnitude = F.abs("value")
    rolling_median = F.col("usual_value")
    records = crops.filter(all_not_null(*domain.FIGURE_KEY) & (value != 0))
    yearly_stats = records.groupBy(*domain.FIGURE_KEY).agg(
        F.max(magnitude).alias("size"), F.min(value).alias("lowest")
    )
    series_window = series_year_window("area_code", "item_code", "element_code")
    nearby_magnitudes = (
        F.lag("size", offset).over(series_window)
        for offset in range(-_NUM_NEIGHBOURS, _NUM_NEIGHBOURS + 1)
    )
    # Cheap prefilter: very few years pass, so few need a median or a join back to their records.
    is_candidate = F.array_max("nearby") >= factor * F.least(
        "lowest", F.array_min("nearby")
    )
    median = F.when(
        F.size("nearby") > _NUM_NEIGHBOURS, median_of_sorted(F.col("nearby"))
    )
    candidates = (
        yearly_stats.withColumn("nearby", F.array(*nearby_magnitudes))
        .filter(is_candidate)
        .withColumn("nearby", F.sort_array(F.array_compact("nearby")))
        .select(*domain.FIGURE_KEY, median.alias("usual_value"))
    )
    is_outlier = (magnitude >= factor * rolling_median) | (
        rolling_median >= factor * magnitude
    )
    decimal_shift = F.when(
        is_outlier, F.round(F.log10(magnitude) - F.log10(rolling_median))
    ).otherwise(0)
    suggested_value = (magnitude / F.pow(10, decimal_shift)).alias("suggested_value")
    return (
        join_lookup(records, candidates, domain.FIGURE_KEY, "inner")
        .filter((value < 0) | is_outlier)
        .select(*domain.FIGURE_KEY, value, rolling_median, suggested_value)
        .distinct()
    )


def diff_delivery(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count the figures an overwrite would add, remove or change, per year and measure.

    Duplicate keys on either side resolve to their maximum value.
    """

    def select_values(df: DataFrame, value_alias: str) -> DataFrame:
        complete_rows = df.filter(all_not_null(*domain.FIGURE_KEY, "value"))
        return complete_rows.select(
            *domain.FIGURE_KEY, F.col("value").alias(value_alias)
        )

    old, new = F.col("old"), F.col("new")
    return (
        select_values(existing, "old")
        .unionByName(select_values(incoming, "new"), allowMissingColumns=True)
        .groupBy(*domain.FIGURE_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .groupBy("year", "element_code")
        .agg(
            F.count_if(old.isNull()).alias("num_added"),
            F.count_if(new.isNull()).alias("num_lost"),
            F.count_if(old != new).alias("num_changed"),
            F.count_if(old == new).alias("num_unchanged"),
        )
    )


def compute_flag_distribution(
    crops: DataFrame, flag_definitions: DataFrame
) -> DataFrame:
    """Compute the share of facts with each flag, per year and measure."""
    counts = (
        get_distinct_facts(crops)
        .groupBy("year", "element_code", "flag_code")
        .agg(F.count("*").alias("num_facts"))
    )
    total_facts = F.sum("num_facts").over(Window.partitionBy("year", "element_code"))
    descriptions = dimensions.one_name_per_code(dimensions.flags(flag_definitions))
    return (
        counts.withColumn("share", F.col("num_facts") / total_facts)
        .join(descriptions, "flag_code", "left")
        .select(
            "year",
            "element_code",
            "flag_code",
            "flag_description",
            "num_facts",
            "share",
        )
    )
