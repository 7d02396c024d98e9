"""Apply and analyze revisions to reported figures, ordered by release time, not arrival time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.domain import FIGURE_KEY, REVISION_ORDER
from harvestry.functions.columns import all_not_null
from harvestry.operators.latest import get_latest_per_key
from harvestry.operators.versions import build_version_history
from harvestry.plans.facts import filter_year_range
from harvestry.plans.figures import get_max_figures

_FIGURE_COLUMNS = ("value", "flag_code")


def get_initial_figures(crops: DataFrame) -> DataFrame:
    """Deduplicate unrevised figures per non-null key by largest value, then largest flag."""
    keyed = crops.filter(all_not_null(*FIGURE_KEY)).select(
        *FIGURE_KEY, *_FIGURE_COLUMNS
    )
    return get_latest_per_key(keyed, FIGURE_KEY, _FIGURE_COLUMNS)


def get_latest_revisions(
    revisions: DataFrame, key_cols: Sequence[str] = FIGURE_KEY
) -> DataFrame:
    """Return the latest released revision per non-null key, breaking ties by highest id."""
    keyed = revisions.filter(all_not_null(*key_cols)).select(
        *key_cols, *REVISION_ORDER, *_FIGURE_COLUMNS
    )
    return get_latest_per_key(keyed, key_cols, REVISION_ORDER)


def build_figure_history(revisions: DataFrame) -> DataFrame:
    """Build each figure's version history. No-op revisions don't create a new version."""
    keyed = revisions.filter(all_not_null(*FIGURE_KEY)).select(
        *FIGURE_KEY, *REVISION_ORDER, *_FIGURE_COLUMNS
    )
    releases = get_latest_per_key(keyed, [*FIGURE_KEY, "released_at"], ["revision_id"])
    return build_version_history(releases, FIGURE_KEY, "released_at", _FIGURE_COLUMNS)


def get_figures_as_of(crops: DataFrame, revisions: DataFrame, as_of: str) -> DataFrame:
    """Return one row per key as of a UTC timestamp such as ``2024-03-31 12:00:00``.

    A revision applies once both released and received, so late arrivals don't alter past snapshots.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    known_revisions = revisions.filter(
        (F.col("released_at") <= cutoff) & (F.col("received_at") <= cutoff)
    )
    # Initial reports have a null release time, so any revision takes precedence.
    published = crops.unionByName(known_revisions, allowMissingColumns=True)
    return get_latest_revisions(published).select(
        *FIGURE_KEY, *_FIGURE_COLUMNS, "revision_id", "released_at"
    )


def summarize_revision_impact(crops: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count the figures that revisions add, withdraw, change or leave as is, by area and measure."""
    old, new = F.col("old"), F.col("value")
    # Revisions cover recent years, so filtering by year drops most reports before the shuffle.
    revised_year_range = revisions.agg(F.min("year"), F.max("year")).first()
    reported = get_max_figures(filter_year_range(crops, *revised_year_range))
    return (
        get_latest_revisions(revisions)
        .join(reported.withColumnRenamed("value", "old"), list(FIGURE_KEY), "left")
        .groupBy("area_code", "element_code")
        .agg(
            F.count_if(old.isNull() & new.isNotNull()).alias("num_added"),
            F.count_if(old.isNotNull() & new.isNull()).alias("num_withdrawn"),
            F.count_if(old != new).alias("num_changed"),
            F.count_if(old.eqNullSafe(new)).alias("num_unchanged"),
            F.zeroifnull(F.sum(F.abs(new - old))).alias("absolute_change"),
        )
    )


def compute_flag_reliability(crops: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the frequency and size of revisions, grouped by the initial report's flag.

    ``mean_change`` averages, over the changed figures, the absolute difference divided by the larger
    of the two magnitudes. This bounds each term, so one mistyped figure can't dominate the mean.
    """
    initial, latest = F.col("value"), F.col("latest")
    revised = get_latest_revisions(revisions).select(
        *FIGURE_KEY, "revision_id", initial.alias("latest")
    )
    relative_change = F.abs(latest - initial) / F.greatest(
        F.abs(initial), F.abs(latest)
    )
    return (
        get_initial_figures(crops.filter(initial.isNotNull()))
        .join(revised, list(FIGURE_KEY), "left")
        .groupBy("flag_code")
        .agg(
            F.count("*").alias("num_figures"),
            F.count_if(all_not_null("revision_id") & latest.isNull()).alias(
                "num_withdrawn"
            ),
            F.count_if(initial != latest).alias("num_changed"),
            F.avg(F.when(initial != latest, relative_change)).alias("mean_change"),
        )
    )
