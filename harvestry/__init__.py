"""A farm-statistics warehouse on Spark: crop data, land temperatures and index series."""

from harvestry.session import build_session
from harvestry.sources.dataset import Dataset
from harvestry.sources.delimited import Layout
from harvestry.storage.spec import TableSpec
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.daily import apply_delivery
from harvestry.warehouse.refresh import (
    Delimited,
    Refresh,
    RetryPolicy,
    Sources,
    Subject,
    refresh_warehouse,
)
from harvestry.warehouse.user_tables import QueryTable, StagedTable

__all__ = [
    "Dataset",
    "Delimited",
    "Layout",
    "QueryTable",
    "Refresh",
    "RetryPolicy",
    "Sources",
    "StagedTable",
    "Subject",
    "TableSpec",
    "Warehouse",
    "apply_delivery",
    "build_session",
    "refresh_warehouse",
]
