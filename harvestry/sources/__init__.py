"""Readers for the typed input tables, delimited files and the JSON-lines bulk file."""
