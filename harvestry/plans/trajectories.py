"""Clustering of production series by their normalized trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import all_not_null, decade_of
from harvestry.operators.clustering import with_clusters
from harvestry.plans.figures import SERIES_KEY

DECADES = range(1960, 2020, 10)


def compute_decade_shares(production: DataFrame, decades: range = DECADES) -> DataFrame:
    """Compute the normalized trajectory of each series with positive production in every decade.

    ``share_<decade>`` is the decade's mean positive production divided by the sum of these means.
    """
    share_cols = {decade: f"share_{decade}" for decade in decades}
    decade_means = (
        F.avg(F.when(decade_of(F.col("year")) == decade, F.col("production"))).alias(
            name
        )
        for decade, name in share_cols.items()
    )
    total = sum(F.col(name) for name in share_cols.values())
    return (
        production.filter(F.col("production") > 0)
        .groupBy(*SERIES_KEY)
        .agg(*decade_means)
        .filter(all_not_null(*share_cols.values()))
        .withColumns({name: F.col(name) / total for name in share_cols.values()})
    )


def cluster_trajectories(production: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Cluster series by trajectory, such as rising, falling or peaking."""
    shares = compute_decade_shares(production)
    return with_clusters(
        shares,
        [name for name in shares.columns if name not in SERIES_KEY],
        num_clusters,
    )
