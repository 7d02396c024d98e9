"""Sinks: spec-defined Parquet tables, the run log and scratch space in the shared directory."""
