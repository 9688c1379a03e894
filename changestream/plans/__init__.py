"""Whole jobs over a folder of tables, each returning a DataFrame."""
