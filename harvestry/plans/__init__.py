"""Warehouse business logic and analyses, implemented as DataFrame transformations.

Duplicates are aggregated before any window or join. Each series then has one row per year, so its
window partition stays small regardless of the number of source rows.
"""
