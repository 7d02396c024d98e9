"""Warehouse table definitions and the loads that populate them."""
